"""Load orders into a catalog table partitioned by creation date, so a daily run scans one partition."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import BATCH_BOUNDARIES
from gapsight.functions.dates import collect_distinct_days, is_in_days
from gapsight.functions.predicates import is_true
from gapsight.loads.batches import split_by_load_day
from gapsight.operators.equality import null_safe_join
from gapsight.plans import sql_terms as terms
from gapsight.schemas import ORDER_COLUMNS, SchemaError, conform_to_schema
from gapsight.session import session_settings
from gapsight.sources.catalog import create_scratch_database
from gapsight.sources.tables import load_table
from gapsight.storage.scratch import staged

_PARTITION_COLUMN = "created_date"


def load_orders(batch: DataFrame, table_name: str) -> None:
    """Load a batch of orders into ``table_name`` (a qualified name), creating the table if needed.

    Rows are deduplicated on all order columns, keeping the earliest ``loaded_at``, so the load is
    idempotent. New rows are appended, however late they arrive. A partition is overwritten only
    if the batch contains a duplicate of a stored row with an earlier ``loaded_at``.
    """
    spark = batch.sparkSession
    batch = conform_to_schema(batch, "service_orders")
    incoming = _deduplicate_orders(batch)
    if not spark.catalog.tableExists(table_name):
        writer = incoming.hint("rebalance", _PARTITION_COLUMN).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.saveAsTable(table_name, format="parquet", partitionBy=_PARTITION_COLUMN)
        return

    # With any other partitioning, overwriting one date would replace other dates as well.
    if [
        column.name
        for column in spark.catalog.listColumns(table_name)
        if column.isPartition
    ] != [_PARTITION_COLUMN]:
        raise SchemaError(
            f"{table_name} must be partitioned by {_PARTITION_COLUMN} alone"
        )

    stored = spark.table(table_name).filter(
        is_in_days(_PARTITION_COLUMN, collect_distinct_days(batch, _PARTITION_COLUMN))
    )
    joined = null_safe_join(
        incoming,
        stored.withColumnRenamed("loaded_at", "stored_at"),
        ORDER_COLUMNS,
        "left",
    )
    with staged(
        joined.filter(~is_true(F.col("stored_at") <= F.col("loaded_at")))
    ) as upserts:
        overwrite_days = collect_distinct_days(
            upserts.dropna(subset="stored_at"), _PARTITION_COLUMN
        )
        needs_overwrite = is_in_days(_PARTITION_COLUMN, overwrite_days)
        _insert(upserts.filter(~is_true(needs_overwrite)), table_name, overwrite=False)
        if overwrite_days:
            merged = stored.unionByName(upserts.drop("stored_at")).filter(
                needs_overwrite
            )
            with staged(_deduplicate_orders(merged)) as rebuilt_partitions:
                _insert(rebuilt_partitions, table_name, overwrite=True)


def _deduplicate_orders(orders: DataFrame) -> DataFrame:
    return orders.groupBy(*ORDER_COLUMNS).agg(F.min("loaded_at").alias("loaded_at"))


def _insert(df: DataFrame, table_name: str, overwrite: bool) -> None:
    """Append ``df`` to the table, or overwrite only the partitions present in ``df``."""
    spark = df.sparkSession
    aligned = df.select(*spark.table(table_name).columns).hint(
        "rebalance", _PARTITION_COLUMN
    )
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        aligned.write.insertInto(table_name, overwrite)


def summarize_loads(received: DataFrame, stored: DataFrame) -> DataFrame:
    """Return received, stored and late row counts and the latest load time per creation date."""
    received_stats = received.groupBy(_PARTITION_COLUMN).agg(
        F.count("*").alias("received_rows")
    )
    stored_stats = stored.groupBy(_PARTITION_COLUMN).agg(
        F.count("*").alias("stored_rows"),
        F.count_if(F.to_date("loaded_at") > F.col(_PARTITION_COLUMN)).alias(
            "late_rows"
        ),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return null_safe_join(received_stats, stored_stats, [_PARTITION_COLUMN], "left")


def orders_by_day_load(
    spark: SparkSession, data_dir: str, borders: Sequence[date] = BATCH_BOUNDARIES
) -> DataFrame:
    """Load all orders batch by batch into a date-partitioned table and summarize each partition."""
    orders = load_table(spark, data_dir, "service_orders")
    table_name = f"{create_scratch_database(spark)}.orders_by_day"
    for batch in split_by_load_day(orders, borders):
        load_orders(batch, table_name)
    return summarize_loads(orders, spark.table(table_name))


LOAD_SUMMARY_SQL = f"""
SELECT created_date, sum(copies)::BIGINT AS received_rows, count(*) AS stored_rows,
       count(*) FILTER (loaded_at::DATE > created_date) AS late_rows,
       max(loaded_at) AS last_loaded_at
FROM (
    SELECT {terms.ORDER_COLUMN_LIST}, min(loaded_at) AS loaded_at, count(*) AS copies
    FROM service_orders GROUP BY ALL
)
GROUP BY created_date
"""
