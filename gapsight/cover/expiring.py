"""Find items whose coverage is about to expire."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapsight.defaults import AS_OF
from gapsight.functions.dates import DayRange
from gapsight.operators.interval_joins import LAST_DAY
from gapsight.operators.spans import SPAN_START, label_spans
from gapsight.plans import sql_terms as terms
from gapsight.plans.contracts import (
    COVERED_ITEM_KEY,
    get_coverage_periods,
    keyed_as_contracts,
)
from gapsight.sources.tables import load_orders_and_contracts

NOTICE_DAYS = 30
RECENT_DAYS = 90


def find_expiring_items(
    service_orders: DataFrame,
    product_contracts: DataFrame,
    as_of: date,
    notice_days: int = NOTICE_DAYS,
) -> DataFrame:
    """Return one row per item covered on ``as_of`` by a span that ends within ``notice_days``.

    Each row includes the lowest id of the contracts ending with the span, the next coverage start
    date (if any), and the item's order count across all call types in the 90 days before ``as_of``.
    """
    # Expired periods affect neither the end of the current span nor the start of the next.
    periods = get_coverage_periods(product_contracts).filter(F.col(LAST_DAY) >= as_of)
    latest_expiry_key = F.struct(-F.unix_date(LAST_DAY), "contract_id")
    item_window = Window.partitionBy(*COVERED_ITEM_KEY).orderBy(SPAN_START)
    expiring_items = (
        label_spans(
            periods, COVERED_ITEM_KEY, F.min(latest_expiry_key).alias("closing")
        )
        .groupBy(*COVERED_ITEM_KEY, SPAN_START)
        .agg(F.max(LAST_DAY).alias("cover_end"), F.min("closing").alias("closing"))
        .withColumn("next_cover_start", F.lead(SPAN_START).over(item_window))
        .filter(F.col(SPAN_START) <= as_of)
        .filter(F.col("cover_end") <= as_of + timedelta(days=notice_days))
    )
    recent_order_counts = (
        keyed_as_contracts(service_orders)
        .filter(DayRange.before(as_of, RECENT_DAYS).contains("created_date"))
        .groupBy(*COVERED_ITEM_KEY)
        .agg(F.count_distinct("order_no").alias("recent_orders"))
    )
    return expiring_items.join(
        recent_order_counts, list(COVERED_ITEM_KEY), "left"
    ).select(
        *COVERED_ITEM_KEY,
        "cover_end",
        F.datediff("cover_end", F.lit(as_of)).alias("days_left"),
        "closing.contract_id",
        "next_cover_start",
        F.coalesce("recent_orders", F.lit(0)).alias("recent_orders"),
    )


def expiring_cover_worklist(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List items whose coverage expires within 30 days without a contiguous renewal."""
    return find_expiring_items(*load_orders_and_contracts(spark, data_dir), as_of)


EXPIRING_ITEMS_SQL = f"""
WITH spans AS {terms.SPANS}
SELECT customer_key, item_suffix, last_day AS cover_end,
       (last_day - DATE '2024-03-01')::INT AS days_left,
       (SELECT min(contract_id) FROM {terms.PERIODS} q
        WHERE q.customer_key = p.customer_key AND q.item_suffix = p.item_suffix
          AND q.last_day = p.last_day) AS contract_id,
       (SELECT min(first_day) FROM spans q
        WHERE q.customer_key = p.customer_key AND q.item_suffix = p.item_suffix
          AND q.first_day > p.last_day) AS next_cover_start,
       (SELECT count(DISTINCT order_no) FROM service_orders o
        WHERE {terms.SAME_ITEM}
          AND DATE '2024-03-01' - created_date BETWEEN 1 AND 90) AS recent_orders
FROM spans p
WHERE DATE '2024-03-01' BETWEEN first_day AND last_day AND last_day <= DATE '2024-03-31'
"""
