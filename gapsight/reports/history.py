"""Read published reports as raw CSV records or as a single typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapsight.defaults import KEYWORD, PERIOD
from gapsight.functions.dates import DayRange
from gapsight.plans import sql_terms as terms
from gapsight.reports.daily import run_backfill, scratch_archive
from gapsight.schemas import REPORT, REPORT_COLUMNS
from gapsight.session import session_settings
from gapsight.sinks.archive import REPORT_DATE, ReportArchive
from gapsight.sources.tables import ReportInputs
from gapsight.storage.scratch import new_scratch_path
from gapsight.storage.versioned import VersionedTable


def read_delivered_records(spark: SparkSession, archive: ReportArchive) -> DataFrame:
    """Read every raw CSV data record in the archive, with the ``file_label`` of its report date."""
    file_label = archive.file_label(REPORT_DATE).alias("file_label")
    return archive.read_records(spark).select(file_label, "csv_record")


def load_report_history(
    spark: SparkSession, archive: ReportArchive, table_dir: str
) -> DataFrame:
    """Load the whole archive into the typed table at ``table_dir`` and return that table.

    A header mismatch or malformed value fails the load and leaves the existing table unchanged.
    Empty strings are read as null, since CSV does not distinguish the two.
    """
    with session_settings(spark, {"spark.sql.caseSensitive": "true"}):
        reports = archive.read(spark, REPORT)
        history = VersionedTable(spark, table_dir, reports.schema)
        history.replace(reports)
    return history.read()


def _publish_archive(
    spark: SparkSession, data_dir: str, keyword: str, days: DayRange
) -> ReportArchive:
    archive = scratch_archive(spark)
    run_backfill(
        ReportInputs.from_folder(spark, data_dir),
        keyword,
        archive,
        days.first,
        days.last,
    )
    return archive


def gap_report_csv_export(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD, days: DayRange = PERIOD
) -> DataFrame:
    """Publish the reports for a date range and return their raw CSV records."""
    return read_delivered_records(
        spark, _publish_archive(spark, data_dir, keyword, days)
    )


def gap_report_archive_load(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD, days: DayRange = PERIOD
) -> DataFrame:
    """Publish the reports for a date range as CSV and load them into a typed history table."""
    archive = _publish_archive(spark, data_dir, keyword, days)
    return load_report_history(
        spark, archive, new_scratch_path(spark, "report-history")
    )


_CSV_FIELD = """
    CASE WHEN regexp_matches({0}::VARCHAR, '[,"\\r\\n]')
         THEN '"' || replace({0}::VARCHAR, '"', '""') || '"'
         ELSE coalesce({0}::VARCHAR, '') END"""

CSV_RECORDS_SQL = f"""
SELECT 'coverage_gaps_' || created_date || '.csv' AS file_label,
       concat_ws(',', {", ".join(map(_CSV_FIELD.format, REPORT_COLUMNS))}) AS csv_record
FROM {terms.PERIOD_REPORTS}
"""

REPORT_HISTORY_SQL = f"""
SELECT created_date AS report_date, {terms.columns_from_csv_sql(REPORT)}
FROM {terms.PERIOD_REPORTS}
"""
