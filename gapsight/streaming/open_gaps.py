"""Maintain a table of open gaps from the order and contract streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapsight.loads.arrivals import ORDER_ARRIVALS, ArrivalStore
from gapsight.plans.orders import ORDER_KEY, ORDER_KEY_FIELDS, filter_partner_rows
from gapsight.plans.verdicts import with_batch_verdict
from gapsight.schemas import PRODUCT_CONTRACTS, TEXT, schema_of
from gapsight.storage.versioned import VersionedTable
from gapsight.streaming.job import StreamJob, start_job

OPEN_GAPS = schema_of(*ORDER_KEY_FIELDS, gap_kind=TEXT)


def start_open_gaps(
    orders: DataFrame,
    contracts: DataFrame,
    keyword: str,
    job_dir: str,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Start a job that tracks which orders are gaps, based on all data received from both streams.

    A late-arriving contract can close a gap, or open one if it has no ID. A stream-stream join
    cannot retract rows, so the streams are unioned into one query that re-evaluates the orders
    affected by each batch.
    """
    spark = orders.sparkSession
    table = VersionedTable(spark, f"{job_dir}/gaps", OPEN_GAPS, ORDER_KEY)
    arrival_store = ArrivalStore(spark, job_dir)
    gap_kind = F.when(
        F.col("has_unidentified_match"), "unidentified_contract"
    ).otherwise("no_match")

    def update_gaps(batch_df: DataFrame, batch_id: int) -> None:
        new_orders = batch_df.filter("is_order").select(*ORDER_ARRIVALS.names)
        new_contracts = batch_df.filter("NOT is_order").select(*PRODUCT_CONTRACTS.names)
        with arrival_store.receive(new_orders, new_contracts) as affected_orders:
            classified_df = with_batch_verdict(
                affected_orders, arrival_store.contracts_for(affected_orders)
            )
            gaps = classified_df.filter("is_gap").select(
                *ORDER_KEY, gap_kind.alias("gap_kind")
            )
            table.replace_matching(
                affected_orders.filter("seen_before"), gaps, version=batch_id
            )

    partner_orders = filter_partner_rows(orders, keyword).select(*ORDER_ARRIVALS.names)
    combined_stream = partner_orders.withColumn("is_order", F.lit(True)).unionByName(
        contracts.withColumn("is_order", F.lit(False)), allowMissingColumns=True
    )
    return StreamJob(
        start_job(combined_stream, job_dir, update_gaps, trigger_interval), table
    )
