"""Maintain a table with the current version of each order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import BATCH_BOUNDARIES
from gapsight.loads.batches import split_by_load_day
from gapsight.schemas import SERVICE_ORDERS, TIMESTAMP, conform_to_schema, schema_of
from gapsight.sources.tables import load_table
from gapsight.storage.scratch import new_scratch_path
from gapsight.storage.versioned import MergePolicy, VersionedTable

CURRENT_ORDERS = schema_of(*SERVICE_ORDERS, first_loaded_at=TIMESTAMP)

# The current version is the one that sorts highest by these columns, in order. Nulls sort lowest.
PRECEDENCE = ("status_date", "loaded_at", "status_code", "scheduled_date")


def current_orders_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the table holding each order's current version and first load time."""
    merge_policy = MergePolicy(greatest=PRECEDENCE, least=["first_loaded_at"])
    return VersionedTable(
        spark,
        f"{job_dir}/orders",
        CURRENT_ORDERS,
        ["order_no"],
        settlement=merge_policy,
    )


def unnumbered_orders_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the deduplicated quarantine table for rows without an order number."""
    return VersionedTable(
        spark, f"{job_dir}/quarantine", SERVICE_ORDERS, SERVICE_ORDERS.names
    )


def upsert_orders(batch: DataFrame, job_dir: str) -> None:
    """Upsert a batch of order versions into the table in ``job_dir`` without reading the table.

    The batch's highest-precedence version of each order is appended, and the table's merge policy
    resolves which is current. The upsert is idempotent and independent of batch order.
    """
    spark = batch.sparkSession
    batch = conform_to_schema(batch, "service_orders")
    unnumbered_orders_table(spark, job_dir).commit(
        batch.filter(F.isnull("order_no")).distinct()
    )

    # Break ties on the remaining columns so that a retried task picks the same version.
    tiebreakers = [
        name for name in SERVICE_ORDERS.names if name not in ("order_no", *PRECEDENCE)
    ]
    current_orders_table(spark, job_dir).commit(
        batch.dropna(subset="order_no")
        .groupBy("order_no")
        .agg(
            F.max(F.struct(*PRECEDENCE, *tiebreakers)).alias("current"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
        .select("order_no", "current.*", "first_loaded_at")
    )


def current_orders_upsert(
    spark: SparkSession, data_dir: str, borders: Sequence[date] = BATCH_BOUNDARIES
) -> DataFrame:
    """Upsert all order versions batch by batch and return the current status of each order."""
    job_dir = new_scratch_path(spark, "current-orders")
    for batch in split_by_load_day(
        load_table(spark, data_dir, "service_orders"), borders
    ):
        upsert_orders(batch, job_dir)
    return (
        current_orders_table(spark, job_dir)
        .read()
        .select("order_no", *PRECEDENCE, "first_loaded_at")
    )


CURRENT_ORDERS_SQL = """
SELECT order_no, status_date, loaded_at, status_code, scheduled_date,
       min(loaded_at) OVER (PARTITION BY order_no) AS first_loaded_at
FROM service_orders WHERE order_no IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_no
    ORDER BY status_date DESC NULLS LAST, loaded_at DESC,
             status_code DESC NULLS LAST, scheduled_date DESC NULLS LAST
) = 1
"""
