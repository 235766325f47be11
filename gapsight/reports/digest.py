"""Summary metrics for the notification sent with each report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import KEYWORD, PERIOD
from gapsight.functions.dates import DayRange, format_day_label
from gapsight.plans import sql_terms as terms
from gapsight.plans.gap_report import gap_report
from gapsight.sinks.archive import REPORT_DATE, REPORT_PREFIX
from gapsight.sources.tables import ReportInputs


def summarize_reports(
    report: DataFrame, days: DayRange, prefix: str = REPORT_PREFIX
) -> DataFrame:
    """Aggregate ``report`` to one row per day in ``days``, including days with no gaps.

    ``fallback_rows`` counts rows with an active customer contract. ``unidentified_rows`` counts
    rows reported because they match a product contract with a null ID.
    """
    daily_metrics = report.groupBy(F.col("created_date").alias(REPORT_DATE)).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_no").alias("order_numbers"),
        F.count("customer_key").alias("fallback_rows"),
        F.count("product_start_date").alias("unidentified_rows"),
    )
    return (
        days.calendar(report.sparkSession, REPORT_DATE)
        .withColumn("file_label", format_day_label(prefix, REPORT_DATE, ".csv"))
        .join(daily_metrics, REPORT_DATE, "left")
        .fillna(0)
    )


def gap_report_digest(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD, days: DayRange = PERIOD
) -> DataFrame:
    """Return the file name and summary metrics for each daily report."""
    inputs = ReportInputs.from_folder(spark, data_dir)
    return summarize_reports(gap_report(inputs, keyword, days), days)


DIGEST_SQL = f"""
SELECT day AS report_date, 'coverage_gaps_' || day || '.csv' AS file_label,
       count(created_date) AS row_count, count(DISTINCT order_no) AS order_numbers,
       count(customer_key) AS fallback_rows, count(product_start_date) AS unidentified_rows
FROM {terms.REPORT_DAYS} LEFT JOIN {terms.PERIOD_REPORTS} ON created_date = day
GROUP BY day
"""
