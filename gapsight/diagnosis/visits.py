"""Orders whose coverage ends between order creation and the scheduled visit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import KEYWORD
from gapsight.functions.dates import day_count
from gapsight.functions.predicates import all_not_null
from gapsight.operators.interval_joins import FIRST_DAY, LAST_DAY
from gapsight.operators.skew import find_hot_keys, salted_join
from gapsight.operators.spans import collect_spans
from gapsight.plans import sql_terms as terms
from gapsight.plans.contracts import (
    COVERED_ITEM_KEY,
    get_coverage_spans,
    rename_to_order_keys,
)
from gapsight.plans.orders import ITEM_KEY, ORDER_KEY, filter_partner_rows
from gapsight.sources.tables import load_orders_and_contracts


def find_uncovered_visits(
    service_orders: DataFrame, product_contracts: DataFrame, keyword: str
) -> DataFrame:
    """Return one row per uncovered scheduled visit whose order was covered at creation."""
    created_date = F.col("created_date")
    scheduled_date = F.col("scheduled_date")
    order_rows = filter_partner_rows(service_orders, keyword).filter(
        all_not_null(*ITEM_KEY) & (scheduled_date > created_date)
    )
    visits = order_rows.select(*ORDER_KEY, scheduled_date).distinct()
    spans = rename_to_order_keys(
        collect_spans(get_coverage_spans(product_contracts), COVERED_ITEM_KEY, "spans")
    )

    def overlaps_wait_period(span: Column) -> Column:
        return (span[FIRST_DAY] <= scheduled_date) & (span[LAST_DAY] >= created_date)

    def subtract_covered_days(acc: Column, span: Column) -> Column:
        return acc - day_count(
            F.greatest(span[FIRST_DAY], created_date), span[LAST_DAY]
        )

    coverage_start = F.array_min(f"spans.{FIRST_DAY}")
    coverage_end = F.array_max(f"spans.{LAST_DAY}")
    uncovered_days = F.aggregate(
        "spans", day_count(created_date, scheduled_date), subtract_covered_days
    )
    return (
        salted_join(
            visits, spans, ITEM_KEY, left_hot=find_hot_keys(order_rows, ITEM_KEY)
        )
        .withColumn("spans", F.filter("spans", overlaps_wait_period))
        .filter((coverage_start <= created_date) & (coverage_end < scheduled_date))
        .select(
            *visits.columns,
            coverage_end.alias("last_covered_date"),
            uncovered_days.alias("uncovered_days"),
        )
    )


def cover_lost_before_visit(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Return partner orders covered on their creation date but not on the scheduled visit date."""
    return find_uncovered_visits(*load_orders_and_contracts(spark, data_dir), keyword)


UNCOVERED_VISITS_SQL = f"""
WITH visits AS (
    SELECT DISTINCT {terms.ORDER_KEY_LIST}, scheduled_date
    FROM {terms.PARTNER_ROWS} WHERE scheduled_date > created_date
),
days AS (
    SELECT *, EXISTS (
        SELECT 1 FROM {terms.PERIODS} p
        WHERE {terms.SAME_ITEM} AND day BETWEEN first_day AND last_day
    ) AS covered
    FROM (
        SELECT *, created_date + unnest(range(scheduled_date - created_date + 1))::INT AS day
        FROM visits
    ) o
)
SELECT {terms.ORDER_KEY_LIST}, scheduled_date,
       max(day) FILTER (covered) AS last_covered_date,
       (count(*) FILTER (NOT covered))::INT AS uncovered_days
FROM days
GROUP BY {terms.ORDER_KEY_LIST}, scheduled_date
HAVING bool_or(covered AND day = created_date) AND NOT bool_or(covered AND day = scheduled_date)
"""
