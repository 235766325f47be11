"""Continuous coverage spans and the lapses between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import KEYWORD
from gapsight.functions.dates import day_count
from gapsight.operators.interval_joins import FIRST_DAY, LAST_DAY
from gapsight.operators.skew import salted_join
from gapsight.operators.spans import (
    SPAN_START,
    find_gaps_between_spans,
    label_spans,
    with_total_within,
)
from gapsight.plans import sql_terms as terms
from gapsight.plans.contracts import (
    COVERED_ITEM_KEY,
    get_coverage_periods,
    get_coverage_spans,
    keyed_as_contracts,
)
from gapsight.plans.orders import count_orders_per_item_day, filter_partner_rows
from gapsight.sources.tables import load_orders_and_contracts, load_table


def describe_spans(product_contracts: DataFrame) -> DataFrame:
    """Return one row per coverage span with its length and distinct contract count."""
    periods = get_coverage_periods(product_contracts)
    span_lookup = label_spans(periods, COVERED_ITEM_KEY).drop(LAST_DAY)
    return (
        salted_join(periods, span_lookup, [*COVERED_ITEM_KEY, FIRST_DAY])
        .groupBy(*COVERED_ITEM_KEY, SPAN_START)
        .agg(
            F.max(LAST_DAY).alias("span_end"),
            day_count(SPAN_START, F.max(LAST_DAY)).alias("covered_days"),
            F.count_distinct("contract_id").alias("contract_count"),
        )
    )


def find_lapses(
    service_orders: DataFrame, product_contracts: DataFrame, keyword: str
) -> DataFrame:
    """Return one row per uncovered interval between two spans, with its partner order count."""
    lapses = find_gaps_between_spans(
        get_coverage_spans(product_contracts), COVERED_ITEM_KEY
    )
    order_counts = keyed_as_contracts(
        count_orders_per_item_day(filter_partner_rows(service_orders, keyword))
    )
    return with_total_within(
        lapses, order_counts, COVERED_ITEM_KEY, "created_date", "order_count"
    ).select(
        *COVERED_ITEM_KEY,
        F.col(FIRST_DAY).alias("lapse_start"),
        F.col(LAST_DAY).alias("lapse_end"),
        day_count(FIRST_DAY, LAST_DAY).alias("lapse_days"),
        "order_count",
    )


def coverage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each item's overlapping and adjacent contracts into continuous coverage spans."""
    return describe_spans(load_table(spark, data_dir, "product_contracts"))


def coverage_lapses(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Find each item's coverage lapses and count the partner orders created during each."""
    return find_lapses(*load_orders_and_contracts(spark, data_dir), keyword)


SPANS_SQL = f"""
SELECT customer_key, item_suffix, s.first_day AS span_start, s.last_day AS span_end,
       (s.last_day - s.first_day + 1)::INT AS covered_days,
       count(DISTINCT contract_id) AS contract_count
FROM {terms.SPANS} s JOIN {terms.PERIODS} p USING (customer_key, item_suffix)
WHERE p.first_day BETWEEN s.first_day AND s.last_day
GROUP BY ALL
"""

LAPSES_SQL = f"""
WITH lapses AS (
    SELECT customer_key, item_suffix, earlier.last_day + 1 AS lapse_start,
           min(later.first_day) - 1 AS lapse_end
    FROM {terms.SPANS} earlier JOIN {terms.PERIODS} later USING (customer_key, item_suffix)
    WHERE later.first_day > earlier.last_day
    GROUP BY ALL
)
SELECT *, (lapse_end - lapse_start + 1)::INT AS lapse_days,
       (SELECT count(*) FROM {terms.ORDERS} o
        WHERE {terms.SAME_ITEM} AND created_date BETWEEN lapse_start AND lapse_end) AS order_count
FROM lapses p
"""
