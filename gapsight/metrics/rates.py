"""Gap rates (the share of orders that are gaps) by day and by dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapsight.defaults import KEYWORD
from gapsight.plans import sql_terms as terms
from gapsight.plans.orders import (
    ORDER_KEY,
    compute_item_and_customer_stats,
    filter_partner_rows,
)
from gapsight.plans.verdicts import (
    gap_count_aggregates,
    classify_records,
    with_customer_contract,
    with_verdict,
)
from gapsight.sources.tables import ReportInputs, load_orders_and_contracts


def gap_rate_by_day(inputs: ReportInputs, keyword: str) -> DataFrame:
    """Return order, gap and fallback counts and gap rates for each day that has orders."""
    partner_rows = filter_partner_rows(inputs.service_orders, keyword)
    key_stats = compute_item_and_customer_stats(partner_rows)
    classified = with_verdict(
        partner_rows.select(*ORDER_KEY).distinct(), inputs.product_contracts, key_stats
    )
    has_fallback = F.col("is_gap") & F.col("has_customer_contract")
    daily_counts = (
        with_customer_contract(classified, inputs.customer_contracts, key_stats)
        .groupBy("created_date")
        .agg(
            *gap_count_aggregates("order_count"),
            F.count_if(has_fallback).alias("fallback_count"),
        )
    )

    # An unpartitioned window is safe here because there is only one row per day.
    window_7d = Window.orderBy(F.unix_date("created_date")).rangeBetween(
        -6, Window.currentRow
    )
    return daily_counts.withColumns(
        {
            "gap_rate": F.col("gap_count") / F.col("order_count"),
            "gap_rate_7d": F.sum("gap_count").over(window_7d)
            / F.sum("order_count").over(window_7d),
        }
    )


def gap_rate_by_dimension(
    service_orders: DataFrame, product_contracts: DataFrame, keyword: str
) -> DataFrame:
    """Count records, gaps and customers with gaps over a cube of month, provider and merchandise.

    ``total_mask`` is the grouping ID: bits 4, 2 and 1 mark the respective dimension as rolled up.
    """
    dimensions = ("provider_code", "merchandise_code")
    month = F.trunc("created_date", "month").alias("created_month")
    gap_customer = F.when(F.col("is_gap"), F.col("customer_id")).alias("gap_customer")

    # Pre-aggregate the records because the cube expands each input row into eight.
    group_counts = (
        classify_records(service_orders, product_contracts, keyword, *dimensions)
        .groupBy(month, *dimensions, gap_customer)
        .agg(*gap_count_aggregates("record_count"))
    )
    return (
        group_counts.cube("created_month", *dimensions)
        .agg(
            F.grouping_id().cast("int").alias("total_mask"),
            F.sum("record_count").alias("record_count"),
            F.sum("gap_count").alias("gap_count"),
            F.count_distinct("gap_customer").alias("gap_customers"),
        )
        .select(
            "total_mask",
            "created_month",
            *dimensions,
            "record_count",
            "gap_count",
            "gap_customers",
            (F.col("gap_count") / F.col("record_count")).alias("gap_rate"),
        )
    )


def daily_gap_rate(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Return the daily and trailing 7-day share of partner orders without product coverage."""
    return gap_rate_by_day(ReportInputs.from_folder(spark, data_dir), keyword)


def gap_rate_cube(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Return gap rates by month, provider and appliance type, with all subtotals."""
    return gap_rate_by_dimension(*load_orders_and_contracts(spark, data_dir), keyword)


DAILY_RATE_SQL = f"""
WITH daily AS (
    SELECT created_date, count(*) AS order_count, count(*) FILTER (is_gap) AS gap_count,
           count(*) FILTER (is_gap AND has_fallback) AS fallback_count
    FROM (
        SELECT *, EXISTS (FROM customer_contracts c WHERE {terms.IS_ACTIVE}) AS has_fallback
        FROM {terms.JUDGED_ORDERS} o
    )
    GROUP BY created_date
)
SELECT *, gap_count / order_count AS gap_rate,
       (SELECT sum(gap_count) / sum(order_count) FROM daily recent
        WHERE daily.created_date - recent.created_date BETWEEN 0 AND 6) AS gap_rate_7d
FROM daily
"""

RATE_CUBE_SQL = f"""
SELECT grouping(created_month, provider_code, merchandise_code)::INT AS total_mask,
       created_month, provider_code, merchandise_code,
       count(*) AS record_count, count(*) FILTER (is_gap) AS gap_count,
       count(DISTINCT customer_id) FILTER (is_gap) AS gap_customers,
       count(*) FILTER (is_gap) / count(*) AS gap_rate
FROM (
    SELECT *, date_trunc('month', created_date)::DATE AS created_month FROM {terms.JUDGED_RECORDS}
)
GROUP BY CUBE (created_month, provider_code, merchandise_code)
HAVING count(*) > 0
"""
