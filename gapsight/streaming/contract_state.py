"""Track each contract line's latest state from a change feed with duplicate and late events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapsight.loads.contract_merge import line_states_table, rejected_changes_table
from gapsight.plans.changes import (
    CONTRACT_DATES,
    DELETE,
    compact_changes,
    is_valid_change,
)
from gapsight.plans.contracts import CONTRACT_LINE_KEY
from gapsight.streaming.job import StreamJob, start_job


def start_contract_state(
    changes: DataFrame, job_dir: str, trigger_interval: str | None = None
) -> StreamJob:
    """Start a job that upserts each line's latest valid change and quarantines invalid changes.

    The state store holds the latest change for every line, including deletes, so an older change
    that arrives out of order is ignored. Each batch writes only its own lines and reads no table.
    """
    spark = changes.sparkSession
    state_table = line_states_table(spark, job_dir)
    rejected_table = rejected_changes_table(spark, job_dir)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_table.commit(batch_df.filter(~is_valid_change()), version=batch_id)
        state_table.commit(batch_df.filter(is_valid_change()), version=batch_id)

    return StreamJob(
        start_job(compact_changes(changes), job_dir, upsert_batch, trigger_interval),
        state_table,
    )


def to_line_states(latest_changes: DataFrame) -> DataFrame:
    """Convert each line's latest change to a state row, flagging deletes and nulling their dates."""
    is_deleted = F.col("change_type") == DELETE
    return latest_changes.select(
        *CONTRACT_LINE_KEY,
        "change_id",
        "changed_at",
        is_deleted.alias("is_deleted"),
        *(F.when(~is_deleted, F.col(name)).alias(name) for name in CONTRACT_DATES),
    )
