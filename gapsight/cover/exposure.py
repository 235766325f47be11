"""Service order rates for covered items, by coverage age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import KEYWORD, PERIOD
from gapsight.functions.dates import DayRange, day_count
from gapsight.operators.interval_joins import FIRST_DAY, LAST_DAY
from gapsight.operators.spans import clip_intervals, with_total_within
from gapsight.plans import sql_terms as terms
from gapsight.plans.contracts import (
    COVERED_ITEM_KEY,
    get_coverage_spans,
    keyed_as_contracts,
)
from gapsight.plans.orders import count_orders_per_item_day, filter_partner_rows
from gapsight.sources.tables import load_orders_and_contracts

BAND_DAYS = 30
MAX_AGE_BAND = 24


def compute_order_rate_by_coverage_age(
    service_orders: DataFrame,
    product_contracts: DataFrame,
    keyword: str,
    days: DayRange,
) -> DataFrame:
    """Compute covered item-days, order count and annual order rate per age band within ``days``.

    A day's age band is the number of full 30-day periods since its span started, capped at 24.
    """

    def get_age_band(date_col: str) -> Column:
        uncapped_band = F.floor(F.datediff(date_col, "cover_start") / BAND_DAYS).cast(
            "int"
        )
        return F.least(uncapped_band, F.lit(MAX_AGE_BAND))

    spans = get_coverage_spans(product_contracts).withColumn(
        "cover_start", F.col(FIRST_DAY)
    )
    band = F.col("age_band")
    band_start = F.date_add("cover_start", band * BAND_DAYS)
    band_end = F.when(band < MAX_AGE_BAND, F.date_add(band_start, BAND_DAYS - 1))
    band_intervals = (
        clip_intervals(spans, days)
        .withColumn(
            "age_band",
            F.explode(F.sequence(get_age_band(FIRST_DAY), get_age_band(LAST_DAY))),
        )
        .select(
            *COVERED_ITEM_KEY,
            band,
            F.greatest(FIRST_DAY, band_start).alias(FIRST_DAY),
            F.least(LAST_DAY, band_end).alias(LAST_DAY),
        )
    )
    order_counts = keyed_as_contracts(
        count_orders_per_item_day(filter_partner_rows(service_orders, keyword, days))
    )
    return (
        with_total_within(
            band_intervals,
            order_counts,
            COVERED_ITEM_KEY,
            "created_date",
            "order_count",
        )
        .groupBy(band)
        .agg(
            F.sum(day_count(FIRST_DAY, LAST_DAY)).alias("item_days"),
            F.sum("order_count").alias("order_count"),
        )
        .withColumn("orders_per_year", F.col("order_count") * 365 / F.col("item_days"))
    )


def orders_per_covered_year(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD, days: DayRange = PERIOD
) -> DataFrame:
    """Compute partner orders per covered item-year to show whether they peak early in coverage."""
    return compute_order_rate_by_coverage_age(
        *load_orders_and_contracts(spark, data_dir), keyword, days
    )


ORDER_RATE_BY_COVERAGE_AGE_SQL = f"""
WITH item_days AS (
    SELECT least((day - first_day) // 30, 24)::INT AS age_band, coalesce(o.orders, 0) AS orders
    FROM {terms.SPANS} p
    JOIN {terms.REPORT_DAYS} ON day BETWEEN first_day AND last_day
    LEFT JOIN (SELECT * EXCLUDE (order_no), count(*) AS orders FROM {terms.ORDERS} GROUP BY ALL) o
      ON {terms.SAME_ITEM} AND created_date = day
)
SELECT age_band, count(*) AS item_days, sum(orders)::BIGINT AS order_count,
       365 * sum(orders) / count(*) AS orders_per_year
FROM item_days GROUP BY age_band
"""
