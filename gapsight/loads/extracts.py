"""Parse raw CSV order extracts into the typed order schema and quarantine invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.functions.csv_text import has_fields, parse_value, split_fields
from gapsight.functions.predicates import any_of
from gapsight.schemas import (
    BIGINT,
    ORDER,
    ORDER_COLUMNS,
    ORDER_EXTRACT_LINES,
    TEXT,
    conform_to_schema,
    schema_of,
)
from gapsight.sources.tables import load_table
from gapsight.storage.scratch import materialize, new_scratch_path
from gapsight.storage.versioned import VersionedTable

INGESTED_ORDERS = schema_of(*ORDER, line_id=BIGINT, file_name=TEXT)
QUARANTINED_LINES = schema_of(*ORDER_EXTRACT_LINES, line_status=TEXT)


def parse_extract_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_status`` and the typed order columns, which are null unless the status is ``ok``.

    The status is the first that applies: ``blank``; ``header``; ``malformed``, if the line does not
    have exactly 24 well-formed fields; ``bad_value``, if a number or date fails strict parsing;
    otherwise ``ok``. Values are not trimmed, and empty fields become null.
    """
    raw_text = F.col("raw_text")
    status = F.col("line_status")
    format_status = (
        F.when(raw_text.isNull() | (F.trim(raw_text) == ""), "blank")
        .when(raw_text == ",".join(ORDER_COLUMNS), "header")
        .when(~has_fields(raw_text, len(ORDER_COLUMNS)), "malformed")
    )
    raw_values = {
        name: F.get("_texts", position) for position, name in enumerate(ORDER_COLUMNS)
    }
    values = {
        field.name: parse_value(raw_values[field.name], field.dataType)
        for field in ORDER
    }
    has_bad_value = any_of(
        raw_values[field.name].isNotNull() & F.isnull(field.name)
        for field in ORDER
        if field.dataType != TEXT
    )
    return (
        lines.withColumn("line_status", format_status)
        .withColumn("_texts", F.when(status.isNull(), split_fields(raw_text)))
        .withColumns(values)
        .withColumn(
            "line_status",
            F.coalesce(status, F.when(has_bad_value, "bad_value"), F.lit("ok")),
        )
        .select(
            *lines.columns,
            status,
            *(
                F.when(status == "ok", F.col(name)).alias(name)
                for name in ORDER_COLUMNS
            ),
        )
    )


def ingested_orders_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the table of all typed orders ingested so far, with their source file and line id."""
    return VersionedTable(spark, f"{job_dir}/orders", INGESTED_ORDERS)


def quarantined_lines_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the quarantine table of raw lines that are malformed or contain a bad value."""
    return VersionedTable(spark, f"{job_dir}/quarantine", QUARANTINED_LINES)


def ingest_extracts(lines: DataFrame, job_dir: str) -> DataFrame:
    """Append ``lines`` to the order or quarantine table in ``job_dir`` and return the parsed lines.

    Previously ingested lines are skipped. Identical records on different lines are all kept.
    """
    spark = lines.sparkSession
    status = F.col("line_status")
    is_rejected = status.isin("malformed", "bad_value")
    parsed = parse_extract_lines(conform_to_schema(lines, "order_extract_lines"))
    parsed = materialize(
        parsed.withColumn("raw_text", F.when(is_rejected, F.col("raw_text")))
    )
    _add_new_lines(parsed.filter(status == "ok"), ingested_orders_table(spark, job_dir))
    _add_new_lines(parsed.filter(is_rejected), quarantined_lines_table(spark, job_dir))
    return parsed.select("line_id", status, *ORDER_COLUMNS)


def _add_new_lines(lines: DataFrame, table: VersionedTable) -> None:
    table.commit(lines.join(table.read(), ["file_name", "line_id"], "left_anti"))


def order_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw order extracts and return each line's status and, if valid, its order."""
    lines = load_table(spark, data_dir, "order_extract_lines")
    return ingest_extracts(lines, new_scratch_path(spark, "extracts"))
