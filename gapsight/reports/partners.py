"""Generate the daily report for every partner program in one run."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import AS_OF
from gapsight.functions.dates import get_report_day
from gapsight.functions.literals import literal_rows
from gapsight.plans import sql_terms as terms
from gapsight.plans.gap_report import report_on
from gapsight.reports.daily import Publication, scratch_archive
from gapsight.schemas import PARTNER_PROGRAMS
from gapsight.sinks.archive import ReportArchive
from gapsight.sources.tables import ReportInputs, load_table
from gapsight.storage.scratch import materialize

# Programs are embedded in the query plan as literals, so longer lists are processed in batches.
PROGRAMS_PER_BATCH = 1_000


def build_partner_reports(
    inputs: ReportInputs, programs: Sequence[Row], day: date
) -> DataFrame:
    """Build each program's report for ``day``, with ``program_code`` as the first column.

    Each order is joined to the contracts once, then exploded to one row per matching program.
    """
    codes = _matching_codes(programs)
    orders = inputs.service_orders.filter(
        (F.col("created_date") == day) & (F.size(codes) > 0)
    )
    return report_on(inputs, orders).select(F.explode(codes).alias("program_code"), "*")


def run_partner_reports(
    inputs: ReportInputs,
    programs: DataFrame,
    archive: ReportArchive,
    as_of: date | None = None,
    programs_per_batch: int = PROGRAMS_PER_BATCH,
) -> Publication:
    """Write one dated CSV per program for the day before ``as_of``, which defaults to today.

    A program with no gaps gets a header-only file. A rerun overwrites only that day's outputs.
    """
    day = get_report_day(inputs.spark, as_of)
    reports = []
    for batch in _batch_programs(programs, programs_per_batch):
        report = materialize(build_partner_reports(inputs, batch, day))
        archive.write_groups(
            report, "program_code", [program.program_code for program in batch], day
        )
        reports.append(report)
    return Publication(archive.path, reduce(DataFrame.unionByName, reports))


def _batch_programs(programs: DataFrame, batch_size: int) -> Iterator[list[Row]]:
    """Yield batches of at most ``batch_size`` programs, or one empty batch if there are none."""
    program_iter = programs.select(*PARTNER_PROGRAMS.names).toLocalIterator()
    yield list(islice(program_iter, batch_size))
    while batch := list(islice(program_iter, batch_size)):
        yield batch


def _matching_codes(programs: Sequence[Row]) -> Column:
    """Return an array of the program codes whose keyword appears in ``call_type``, ignoring case.

    Each string is uppercased only once.
    """
    normalized = (
        (program.program_code, F.upper(F.lit(program.call_keyword)))
        for program in programs
    )
    program_array = literal_rows(normalized, PARTNER_PROGRAMS)

    def filter_programs(call_type: Column) -> Column:
        return F.filter(
            program_array, lambda program: call_type.contains(program["call_keyword"])
        )

    return F.transform(F.array(F.upper("call_type")), filter_programs)[0][
        "program_code"
    ]


def gap_report_all_partners(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the previous day's gap report for every partner program."""
    inputs = ReportInputs.from_folder(spark, data_dir)
    programs = load_table(spark, data_dir, "partner_programs")
    return run_partner_reports(inputs, programs, scratch_archive(spark), as_of).rows


PARTNER_REPORTS_SQL = f"""
SELECT program_code, report.*
FROM {terms.report_sql(terms.ON_REPORT_DAY)} report
JOIN partner_programs ON contains(upper(call_type), upper(call_keyword))
"""
