"""Streaming gap report, including late-arriving orders that a daily run would miss."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gapsight.plans.gap_report import report_on
from gapsight.plans.orders import filter_partner_rows
from gapsight.schemas import ORDER_COLUMNS, REPORT
from gapsight.sources.tables import ReportInputs
from gapsight.storage.scratch import staged
from gapsight.storage.versioned import VersionedTable
from gapsight.streaming.job import StreamJob, start_job


def start_gap_report(
    inputs: ReportInputs,
    keyword: str,
    job_dir: str,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Stream the orders in ``inputs`` and append each report row to a persistent table once.

    The query is stateless because it deduplicates against the target table. Each batch is compared
    only with the existing rows for its creation dates and order numbers.
    """
    table = VersionedTable(
        inputs.spark,
        f"{job_dir}/report",
        REPORT,
        clustered_by=["created_date", "order_no"],
    )

    def append_new_gaps(batch_df: DataFrame, batch_id: int) -> None:
        with staged(report_on(inputs, batch_df)) as report:
            table.add_missing(report, version=batch_id)

    partner_orders = filter_partner_rows(inputs.service_orders, keyword).select(
        *ORDER_COLUMNS
    )
    return StreamJob(
        start_job(partner_orders, job_dir, append_new_gaps, trigger_interval), table
    )
