"""Validate the report inputs for data quality issues that silently create or hide gaps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.schemas import BIGINT, TEXT, schema_of
from gapsight.sources.tables import ReportInputs
from gapsight.storage.scratch import new_scratch_path
from gapsight.storage.versioned import VersionedTable

DUPLICATE_ROW_CHECK = "repeated_row"

# Failure condition for each check, by table. DUPLICATE_ROW_CHECK also runs on every table.
CHECKS = {
    "service_orders": {
        "null_customer": "customer_id IS NULL",
        "null_item": "order_item_suffix IS NULL",
        "null_created_date": "created_date IS NULL",
        "null_call_type": "call_type IS NULL",
    },
    "product_contracts": {
        "null_customer": "customer_key IS NULL",
        "null_item": "item_suffix IS NULL",
        "null_contract_id": "contract_id IS NULL",
        "null_start": "product_start_date IS NULL",
        "null_end": "product_end_date IS NULL",
        "end_before_start": "product_end_date < product_start_date",
    },
    "customer_contracts": {
        "null_customer": "customer_key IS NULL",
        "null_agreement_suffix": "agreement_suffix IS NULL",
        "null_start": "start_date IS NULL",
        "null_end": "expire_date IS NULL",
        "end_before_start": "expire_date < start_date",
    },
}


def find_failing_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row for each distinct input row and check that it fails.

    Rows are compared ignoring ``loaded_at``. ``failed_rows`` is the number of occurrences of the
    row, excluding the first for the ``repeated_row`` check.
    """
    row_count = F.col("count")
    failure_counts = {
        check: F.when(F.expr(condition), row_count)
        for check, condition in CHECKS[table_name].items()
    }
    failure_counts[DUPLICATE_ROW_CHECK] = row_count - 1
    check_results = [
        F.struct(F.lit(check).alias("check_name"), count.alias("failed_rows"))
        for check, count in failure_counts.items()
    ]
    columns = df.drop("loaded_at").columns
    distinct_rows = df.groupBy(*columns).count()
    return distinct_rows.select(F.inline(F.array(*check_results)), *columns).filter(
        "failed_rows > 0"
    )


def failures_table(
    inputs: ReportInputs, output_dir: str, table_name: str
) -> VersionedTable:
    """Return the table that stores the latest :func:`find_failing_rows` output for an input."""
    input_schema = getattr(inputs, table_name).drop("loaded_at").schema
    schema = schema_of(*input_schema, check_name=TEXT, failed_rows=BIGINT)
    return VersionedTable(inputs.spark, f"{output_dir}/{table_name}_failures", schema)


def validate_inputs(inputs: ReportInputs, output_dir: str) -> DataFrame:
    """Write each table's failing rows under ``output_dir`` and return failure counts by check."""
    summaries = []
    for table_name in CHECKS:
        df = getattr(inputs, table_name)
        failures = failures_table(inputs, output_dir, table_name)
        failures.replace(find_failing_rows(df, table_name))
        summaries.append(_summarize_failures(failures.read(), table_name, df.count()))
    return reduce(DataFrame.unionByName, summaries)


def _summarize_failures(
    failures: DataFrame, table_name: str, total_rows: int
) -> DataFrame:
    checks = [*CHECKS[table_name], DUPLICATE_ROW_CHECK]
    count_exprs = [
        F.sum(F.when(F.col("check_name") == check, F.col("failed_rows"))).alias(check)
        for check in checks
    ]
    counts = (
        failures.agg(*count_exprs)
        .fillna(0)
        .unpivot([], checks, "check_name", "failed_rows")
    )
    return counts.select(
        F.lit(table_name).alias("table_name"),
        "*",
        F.lit(total_rows).cast("long").alias("total_rows"),
    )


def input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failing rows for each input table and check."""
    inputs = ReportInputs.from_folder(spark, data_dir)
    return validate_inputs(inputs, new_scratch_path(spark, "validation"))


def _check_sql(table: str, check: str, failed_rows_sql: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{check}' AS check_name, "
        f"{failed_rows_sql} AS failed_rows, count(*) AS total_rows FROM {table}"
    )


_DUPLICATE_COUNT_SQL = (
    "count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM {}))"
)

VALIDATION_SQL = "\nUNION ALL ".join(
    [
        _check_sql(table, DUPLICATE_ROW_CHECK, _DUPLICATE_COUNT_SQL.format(table))
        for table in CHECKS
    ]
    + [
        _check_sql(table, check, f"count(*) FILTER ({condition})")
        for table, checks in CHECKS.items()
        for check, condition in checks.items()
    ]
)
