"""Standalone queries for inspecting the output of each step of the daily report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import AS_OF, KEYWORD
from gapsight.functions.dates import DayRange, format_day_label, get_report_day, today
from gapsight.functions.text import contains_keyword
from gapsight.plans import sql_terms as terms
from gapsight.plans.gap_report import report_columns_of
from gapsight.plans.orders import ORDER_KEY, filter_partner_rows
from gapsight.reports.daily import scratch_archive
from gapsight.schemas import ORDER, ORDER_COLUMNS
from gapsight.sinks.archive import REPORT_PREFIX
from gapsight.sinks.csv_files import read_csv, write_csv
from gapsight.sources.tables import load_table
from gapsight.storage.scratch import new_scratch_path


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 24 order columns used by the report, in report order."""
    return load_table(spark, data_dir, "service_orders").select(*ORDER_COLUMNS)


ORDER_COLUMNS_SQL = f"SELECT {terms.ORDER_COLUMN_LIST} FROM service_orders"


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the order columns to their report column names."""
    return report_columns_of(project_columns(spark, data_dir))


RENAMED_COLUMNS_SQL = f"SELECT {terms.RENAMED_COLUMN_LIST} FROM service_orders"


def project_derived_table(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Select the key and appliance columns of the partner's orders through aliased subqueries."""
    selected = filter_partner_rows(project_columns(spark, data_dir), keyword).alias(
        "selected"
    )
    renamed = report_columns_of(selected.select("selected.*")).alias("renamed")
    return renamed.select(
        *(f"renamed.{name}" for name in (*ORDER_KEY, "model_no", "serial_no"))
    )


PARTNER_APPLIANCES_SQL = f"""
SELECT {terms.ORDER_KEY_LIST}, model_no, serial_no
FROM (SELECT {terms.RENAMED_COLUMN_LIST} FROM {terms.PARTNER_ROWS} selected) renamed
"""


def filter_contains_ci(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Return order rows whose call type contains the keyword (case-insensitive)."""
    return project_columns(spark, data_dir).filter(
        contains_keyword("call_type", keyword)
    )


KEYWORD_ROWS_SQL = f"{ORDER_COLUMNS_SQL} WHERE upper(call_type) LIKE '%PARTNER%'"


def filter_previous_day(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return order rows created on the day before the run date."""
    return project_columns(spark, data_dir).filter(
        F.col("created_date") == get_report_day(spark, as_of)
    )


PREVIOUS_DAY_ROWS_SQL = (
    f"{ORDER_COLUMNS_SQL} WHERE created_date = DATE '2024-03-01' - 1"
)


def filter_before_date(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return order rows created before the run date."""
    return project_columns(spark, data_dir).filter(F.col("created_date") < as_of)


EARLIER_ROWS_SQL = f"{ORDER_COLUMNS_SQL} WHERE created_date < DATE '2024-03-01'"


def filter_conjunction(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD, as_of: date = AS_OF
) -> DataFrame:
    """Return the partner's order rows created on the day before the run date."""
    day = get_report_day(spark, as_of)
    return filter_partner_rows(
        project_columns(spark, data_dir), keyword, DayRange(day, day)
    )


DAILY_SLICE_SQL = (
    f"{ORDER_COLUMNS_SQL} WHERE {terms.IS_PARTNER} AND {terms.ON_REPORT_DAY}"
)


def filter_between(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return product contract rows active on the report date, start and end dates inclusive."""
    day = F.lit(get_report_day(spark, as_of))
    is_active = day.between(F.col("product_start_date"), F.col("product_end_date"))
    return load_table(spark, data_dir, "product_contracts").filter(is_active)


CONTRACTS_IN_FORCE_SQL = """
SELECT * FROM product_contracts
WHERE product_start_date <= DATE '2024-02-29' AND DATE '2024-02-29' <= product_end_date
"""


def filter_is_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product contract rows with a null ID. Orders that match them are reported as gaps."""
    return load_table(spark, data_dir, "product_contracts").filter(
        F.col("contract_id").isNull()
    )


UNIDENTIFIED_CONTRACTS_SQL = "SELECT * FROM product_contracts WHERE contract_id IS NULL"


def agg_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum agreement suffix per customer, including inactive agreements."""
    agreements = load_table(spark, data_dir, "customer_contracts")
    min_suffix = F.min("agreement_suffix").alias("min_agreement_suffix")
    return agreements.groupBy("customer_key").agg(min_suffix)


LOWEST_SUFFIX_SQL = """
SELECT customer_key, min(agreement_suffix) AS min_agreement_suffix
FROM customer_contracts GROUP BY customer_key
"""


def agg_group_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order rows to the grain of the report."""
    return project_columns(spark, data_dir).distinct()


DISTINCT_ROWS_SQL = f"{ORDER_COLUMNS_SQL} GROUP BY ALL"


def fn_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's uppercased call type, as used for keyword matching."""
    upper_call_type = F.upper("call_type").alias("upper_call_type")
    return project_columns(spark, data_dir).select(
        "order_no", "call_type", upper_call_type
    )


UPPER_CALL_TYPES_SQL = "SELECT order_no, call_type, upper(call_type) AS upper_call_type FROM service_orders"


def fn_current_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag order rows created before the current date as due for reporting."""
    is_due = (F.col("created_date") < today(spark)).alias("is_due")
    return project_columns(spark, data_dir).select("order_no", "created_date", is_due)


DUE_ORDERS_SQL = "SELECT order_no, created_date, created_date < current_date AS is_due FROM service_orders"


def fn_date_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's report run date, which is the day after it was created."""
    run_date = F.date_add("created_date", 1).alias("run_date")
    return project_columns(spark, data_dir).select("order_no", "created_date", run_date)


RUN_DATES_SQL = (
    "SELECT order_no, created_date, created_date + 1 AS run_date FROM service_orders"
)


def fn_date_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report file name for each order row's creation date."""
    file_label = format_day_label(REPORT_PREFIX, "created_date", ".csv").alias(
        "file_label"
    )
    return project_columns(spark, data_dir).select(
        "order_no", "created_date", file_label
    )


FILE_LABELS_SQL = """
SELECT order_no, created_date,
       'coverage_gaps_' || strftime(created_date, '%Y-%m-%d') || '.csv' AS file_label
FROM service_orders
"""


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all order rows through the report's CSV format."""
    orders = project_columns(spark, data_dir)
    return read_csv(
        spark, write_csv(orders, new_scratch_path(spark, "orders-csv")), orders.schema
    )


ORDERS_FROM_CSV_SQL = f"SELECT {terms.columns_from_csv_sql(ORDER)} FROM service_orders"


def sink_dated_csv(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Round-trip the previous day's order rows through a date-partitioned CSV archive."""
    orders = filter_previous_day(spark, data_dir, as_of)
    archive = scratch_archive(spark)
    archive.write_days(orders, "created_date", [get_report_day(spark, as_of)])
    return archive.read(spark, orders.schema)


DATED_ORDERS_FROM_CSV_SQL = f"""
SELECT created_date AS report_date, {terms.columns_from_csv_sql(ORDER)}
FROM service_orders WHERE {terms.ON_REPORT_DAY}
"""
