"""Detect items that are repeatedly serviced without coverage in a stream of orders.

An item's consecutive gaps are grouped into an *episode* when they are at most 14 days apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapsight.operators.interval_joins import FIRST_DAY, LAST_DAY
from gapsight.operators.spans import merge_intervals
from gapsight.plans.orders import CUSTOMER_KEY, ITEM_KEY, ORDER_KEY, filter_partner_rows
from gapsight.plans.verdicts import with_batch_verdict
from gapsight.schemas import BIGINT, DATE, ORDER, schema_of
from gapsight.storage.scratch import staged
from gapsight.storage.versioned import VersionedTable
from gapsight.streaming.job import StreamJob, deduplicate_stream, start_job

MAX_DAYS_APART = 14

EPISODES = schema_of(
    *(ORDER[key] for key in ITEM_KEY), first_date=DATE, last_date=DATE, gap_count=BIGINT
)
_EPISODE_KEY = (*ITEM_KEY, "first_date")


def start_gap_episodes(
    orders: DataFrame,
    product_contracts: DataFrame,
    keyword: str,
    job_dir: str,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Start a job that maintains the episodes table, replacing episodes a batch extends or merges.

    The state store deduplicates orders by key, so each gap is counted once. Merging a late-arriving
    gap then requires only each episode's start date, end date and gap count.
    """
    table = VersionedTable(
        orders.sparkSession,
        f"{job_dir}/episodes",
        EPISODES,
        _EPISODE_KEY,
        clustered_by=CUSTOMER_KEY,
    )

    def extend_episodes(batch_df: DataFrame, batch_id: int) -> None:
        gaps = with_batch_verdict(batch_df, product_contracts).filter("is_gap")
        single_gap_episodes = gaps.select(
            *ITEM_KEY, "created_date", "created_date", F.lit(1)
        )
        with staged(table.read_matching(batch_df, ITEM_KEY)) as existing_episodes:
            merged_episodes = merge_intervals(
                existing_episodes.union(single_gap_episodes).toDF(
                    *ITEM_KEY, FIRST_DAY, LAST_DAY, "gap_count"
                ),
                ITEM_KEY,
                reach=MAX_DAYS_APART,
                sums=["gap_count"],
            )
            table.replace_matching(
                existing_episodes,
                merged_episodes.toDF(*EPISODES.names),
                version=batch_id,
            )

    partner_orders = filter_partner_rows(orders, keyword).dropna(subset=ITEM_KEY)
    new_orders = deduplicate_stream(partner_orders.select(*ORDER_KEY))
    return StreamJob(
        start_job(new_orders, job_dir, extend_episodes, trigger_interval), table
    )


def filter_repeat_episodes(episodes: DataFrame) -> DataFrame:
    """Return episodes with at least two gaps. Single-gap ones are stored only in case they grow."""
    return episodes.filter(F.col("gap_count") >= 2)
