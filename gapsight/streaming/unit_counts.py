"""Streaming daily counts of partner records and gaps for each service unit."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gapsight.plans.orders import ITEM_KEY, filter_partner_rows, record_digest
from gapsight.plans.verdicts import gap_count_aggregates, with_batch_verdict
from gapsight.schemas import BIGINT, DATE, TEXT, schema_of
from gapsight.storage.versioned import MergePolicy, VersionedTable
from gapsight.streaming.job import StreamJob, deduplicate_stream, start_job

UNIT_COUNTS = schema_of(
    created_date=DATE, service_unit_no=TEXT, record_count=BIGINT, gap_count=BIGINT
)

_UNIT_DAY_KEY = ("created_date", "service_unit_no")


def start_unit_counts(
    orders: DataFrame,
    product_contracts: DataFrame,
    keyword: str,
    job_dir: str,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Start a job that counts records and gaps by creation date and unit, including all late data.

    Records are deduplicated by keeping a SHA-256 digest of each one in the state store. Each batch
    appends partial counts without reading the existing ones; the table sums them on read.
    """
    spark = orders.sparkSession
    merge_policy = MergePolicy(summed=["record_count", "gap_count"])
    table = VersionedTable(
        spark, f"{job_dir}/counts", UNIT_COUNTS, _UNIT_DAY_KEY, settlement=merge_policy
    )

    def append_counts(batch_df: DataFrame, batch_id: int) -> None:
        classified_df = with_batch_verdict(batch_df, product_contracts)
        table.commit(
            classified_df.groupBy(*_UNIT_DAY_KEY).agg(
                *gap_count_aggregates("record_count")
            ),
            version=batch_id,
        )

    partner_orders = filter_partner_rows(orders, keyword).select(
        *ITEM_KEY, *_UNIT_DAY_KEY, record_digest()
    )
    new_records = deduplicate_stream(partner_orders).drop("digest")
    return StreamJob(
        start_job(new_records, job_dir, append_counts, trigger_interval), table
    )
