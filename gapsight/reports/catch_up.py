"""Resume daily reporting after an interruption, backfilling only the unfinished days."""

from __future__ import annotations

from datetime import date
from itertools import batched

from pyspark.sql import DataFrame

from gapsight.functions.dates import DayRange, is_in_days
from gapsight.functions.literals import literal_table
from gapsight.plans.gap_report import report_on
from gapsight.plans.orders import filter_partner_rows
from gapsight.schemas import BIGINT, DATE, INT, schema_of
from gapsight.sinks.archive import ReportArchive
from gapsight.sources.tables import ReportInputs
from gapsight.storage.scratch import staged

FINISHED_DAYS = schema_of(report_date=DATE, run_no=INT, row_count=BIGINT)

# An interruption loses at most this many days of work. Each batch reads the contract tables once.
DAYS_PER_STEP = 62


def run_catch_up(
    inputs: ReportInputs,
    keyword: str,
    archive: ReportArchive,
    first_day: date,
    last_day: date,
    days_per_step: int = DAYS_PER_STEP,
) -> DataFrame:
    """Write reports for the days in the range that the archive has not marked as finished.

    Existing files for those days are treated as partial writes and overwritten. Finished days are
    skipped. Returns each day in the range with its row count and the run that finished it.
    Catch-up runs are numbered from 1; days written by another job have run number 0.
    """
    spark = inputs.spark
    days = DayRange(first_day, last_day)
    finished_days = archive.finished_days(spark)
    run_no = max((record.run_no for record in finished_days.values()), default=0) + 1

    for batch in batched(
        (day for day in days if day not in finished_days), days_per_step
    ):
        orders = filter_partner_rows(inputs.service_orders, keyword).filter(
            is_in_days("created_date", batch)
        )
        with staged(report_on(inputs, orders)) as report:
            archive.write_days(report, "created_date", batch, run_no)

    finished_days = archive.finished_days(spark)
    return literal_table(
        spark, [(day, *finished_days[day]) for day in days], FINISHED_DAYS
    )
