"""Restate published reports to account for late-arriving orders and contracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gapsight.defaults import KEYWORD, PERIOD
from gapsight.functions.dates import DayRange, is_in_days
from gapsight.plans import sql_terms as terms
from gapsight.plans.gap_report import gap_report, gap_report_as_first_run
from gapsight.reports.daily import scratch_archive
from gapsight.schemas import DATE, INT, REPORT, REPORT_COLUMNS, TEXT, schema_of
from gapsight.sinks.archive import REPORT_DATE, ReportArchive
from gapsight.sources.tables import ReportInputs
from gapsight.storage.scratch import materialize, staged
from gapsight.storage.versioned import VersionedTable

_COUNT_COLUMNS = ("published_rows", "restated_rows", "added_rows", "removed_rows")


def corrections_table(
    spark: SparkSession, archive: ReportArchive, report_schema: StructType = REPORT
) -> VersionedTable:
    """Return the audit table of rows that restatements ``added`` or ``removed`` in the archive.

    ``restatement_no`` numbers the runs that found a change, starting at 1. Added rows preserve
    empty strings. Removed rows are read from the CSV files, so their empty strings are null.
    """
    schema = schema_of(
        *report_schema, report_date=DATE, correction=TEXT, restatement_no=INT
    )
    return VersionedTable(spark, f"{archive.path}_corrections", schema)


def compare_reports(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Return each distinct report row with its published, restated, added and removed counts.

    Empty strings are normalized to null to match the CSV output. This cannot hide a change: rows
    that are otherwise identical have the same coverage result, and duplicates are counted.
    ``_blanks`` holds a bitmask per restated occurrence, with a bit set for each string column that
    is empty rather than null.
    """
    text_columns = _text_columns(restated)
    blank_mask = sum(
        F.when(F.col(name) == "", 1 << bit).otherwise(0)
        for bit, name in enumerate(text_columns)
    )
    combined = published.unionByName(
        restated.withColumn("_blank", blank_mask), allowMissingColumns=True
    )
    count_delta = F.col("restated_rows") - F.col("published_rows")
    return (
        combined.withColumns({name: F.nullif(name, F.lit("")) for name in text_columns})
        .groupBy(*REPORT_COLUMNS)
        .agg(
            F.count_if(F.isnull("_blank")).alias("published_rows"),
            F.count("_blank").alias("restated_rows"),
            F.sort_array(F.collect_list("_blank"), asc=False).alias("_blanks"),
        )
        .withColumn("added_rows", F.greatest(count_delta, F.lit(0)))
        .withColumn("removed_rows", F.greatest(-count_delta, F.lit(0)))
    )


def run_restatement(
    inputs: ReportInputs,
    keyword: str,
    archive: ReportArchive,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Recompute the reports from the current inputs and rewrite the archived days that differ.

    Added and removed rows are committed to :func:`corrections_table` before any file changes, so
    an interruption loses none of them; the next run records any unapplied corrections again.
    Returns the row counts for each day in the range and whether that day was rewritten.
    """
    spark = inputs.spark
    days = DayRange(first_day, last_day)
    restated = gap_report(inputs, keyword, days)
    published = archive.read(spark, restated.schema).filter(days.contains(REPORT_DATE))

    with staged(compare_reports(published.drop(REPORT_DATE), restated)) as diff:
        summary = materialize(_summarize_restatement(diff, days))
        changed_days = [
            row[0] for row in summary.filter("rewritten").select(REPORT_DATE).collect()
        ]
        if changed_days:
            _record_corrections(
                diff, corrections_table(spark, archive, restated.schema)
            )
            rows = _replicate_rows(
                diff.filter(is_in_days("created_date", changed_days)), "restated_rows"
            )
            archive.write_days(rows, "created_date", changed_days)
    return summary


def _summarize_restatement(diff: DataFrame, days: DayRange) -> DataFrame:
    return (
        diff.select(F.col("created_date").alias(REPORT_DATE), *_COUNT_COLUMNS)
        .unionByName(
            days.calendar(diff.sparkSession, REPORT_DATE), allowMissingColumns=True
        )
        .groupBy(REPORT_DATE)
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS)
        )
        .withColumn("rewritten", F.col("added_rows") + F.col("removed_rows") > 0)
    )


def _text_columns(df: DataFrame) -> list[str]:
    return [name for name in REPORT_COLUMNS if df.schema[name].dataType == TEXT]


def _replicate_rows(diff: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times, restoring empty strings except in removed rows."""
    copies = F.posexplode(
        F.array_repeat(F.lit(0), F.col(count_column).cast("int"))
    ).alias("_copy", "_")
    blank_mask = F.when(
        F.lit(count_column != "removed_rows"), F.get("_blanks", "_copy")
    )
    restored_columns = {
        name: F.when(F.getbit(blank_mask, F.lit(bit)) == 1, "").otherwise(F.col(name))
        for bit, name in enumerate(_text_columns(diff))
    }
    return (
        diff.select("*", copies).withColumns(restored_columns).select(*REPORT_COLUMNS)
    )


def _record_corrections(diff: DataFrame, table: VersionedTable) -> None:
    added, removed = (
        _replicate_rows(diff, f"{change_type}_rows").select(
            F.col("created_date").alias(REPORT_DATE),
            F.lit(change_type).alias("correction"),
            "*",
        )
        for change_type in ("added", "removed")
    )
    prior_run_count = table.last_version() + 1
    table.commit(
        added.unionByName(removed).withColumn(
            "restatement_no", F.lit(prior_run_count + 1)
        )
    )


def gap_report_restatement(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD, days: DayRange = PERIOD
) -> DataFrame:
    """Summarize how late-arriving rows change each day's originally published report."""
    inputs = ReportInputs.from_folder(spark, data_dir)
    archive = scratch_archive(spark)
    with staged(gap_report_as_first_run(inputs, keyword, days)) as original_report:
        archive.write_days(original_report, "created_date", days)
    return run_restatement(inputs, keyword, archive, days.first, days.last)


RESTATEMENT_SQL = f"""
WITH published AS {terms.report_sql(f"{terms.IS_PARTNER} AND {terms.IN_REPORT_PERIOD}", True)},
restated AS {terms.PERIOD_REPORTS},
added AS (FROM restated EXCEPT FROM published),
removed AS (FROM published EXCEPT FROM restated)
SELECT *, added_rows + removed_rows > 0 AS rewritten
FROM (
    SELECT day AS report_date,
           (SELECT count(*) FROM published WHERE created_date = day) AS published_rows,
           (SELECT count(*) FROM restated WHERE created_date = day) AS restated_rows,
           (SELECT count(*) FROM added WHERE created_date = day) AS added_rows,
           (SELECT count(*) FROM removed WHERE created_date = day) AS removed_rows
    FROM {terms.REPORT_DAYS}
)
"""
