"""Customer agreement timelines and product coverage without an active agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapsight.functions.dates import day_count
from gapsight.operators.interval_joins import FIRST_DAY, LAST_DAY
from gapsight.operators.skew import find_hot_keys
from gapsight.operators.spans import build_min_value_timeline, subtract_intervals
from gapsight.plans import sql_terms as terms
from gapsight.plans.contracts import get_agreement_periods, get_coverage_spans
from gapsight.sources.tables import load_table


def build_suffix_timeline(customer_contracts: DataFrame) -> DataFrame:
    """Return one row per customer and maximal interval with the same minimum active suffix."""
    agreements = get_agreement_periods(customer_contracts)
    return build_min_value_timeline(
        agreements, ["customer_key"], "agreement_suffix"
    ).selectExpr(
        "customer_key", FIRST_DAY, LAST_DAY, "agreement_suffix AS min_agreement_suffix"
    )


def find_coverage_without_agreement(
    product_contracts: DataFrame, customer_contracts: DataFrame
) -> DataFrame:
    """Return one row per item and maximal covered interval with no active customer agreement."""
    hot_keys = find_hot_keys(product_contracts, ["customer_key"])
    agreements = get_agreement_periods(customer_contracts)
    intervals = subtract_intervals(
        get_coverage_spans(product_contracts), agreements, ["customer_key"], hot_keys
    )
    return intervals.withColumn("unbacked_days", day_count(FIRST_DAY, LAST_DAY))


def agreement_suffix_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's minimum active agreement suffix (the report's fallback) over time."""
    return build_suffix_timeline(load_table(spark, data_dir, "customer_contracts"))


def cover_outside_agreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals when an item is covered but its customer has no active agreement."""
    return find_coverage_without_agreement(
        load_table(spark, data_dir, "product_contracts"),
        load_table(spark, data_dir, "customer_contracts"),
    )


# Values are constant between adjacent boundaries, so only each segment's first day is checked.
# Gaps and islands: contiguous segments share the same start date minus total preceding days.
SUFFIX_TIMELINE_SQL = """
WITH edges AS (
    SELECT DISTINCT customer_key, unnest([start_date, expire_date + 1]) AS start
    FROM customer_contracts WHERE start_date <= expire_date
),
stretches AS (
    SELECT customer_key, start, stop, min(agreement_suffix) AS min_agreement_suffix
    FROM (SELECT *, lead(start) OVER (PARTITION BY customer_key ORDER BY start) AS stop FROM edges)
    JOIN customer_contracts USING (customer_key)
    WHERE start BETWEEN start_date AND expire_date
    GROUP BY ALL
)
SELECT customer_key, min(start) AS first_day, max(stop) - 1 AS last_day, min_agreement_suffix
FROM (
    SELECT *, stop - (sum(stop - start) OVER so_far)::INT AS run FROM stretches
    WINDOW so_far AS (PARTITION BY customer_key, min_agreement_suffix ORDER BY start)
)
GROUP BY customer_key, min_agreement_suffix, run
"""

COVERAGE_WITHOUT_AGREEMENT_SQL = f"""
WITH periods AS {terms.PERIODS},
edges AS (
    SELECT DISTINCT customer_key, item_suffix,
           unnest([first_day, last_day + 1, start_date, expire_date + 1]) AS start
    FROM periods LEFT JOIN customer_contracts USING (customer_key)
),
unbacked AS (
    SELECT * FROM (
        SELECT *, lead(start) OVER (PARTITION BY customer_key, item_suffix ORDER BY start) AS stop
        FROM edges WHERE start IS NOT NULL
    ) s
    WHERE EXISTS (
        SELECT 1 FROM periods p
        WHERE p.customer_key = s.customer_key AND p.item_suffix = s.item_suffix
          AND start BETWEEN first_day AND last_day
    ) AND NOT EXISTS (
        SELECT 1 FROM customer_contracts c
        WHERE c.customer_key = s.customer_key AND start BETWEEN start_date AND expire_date
    )
)
SELECT customer_key, item_suffix, min(start) AS first_day, max(stop) - 1 AS last_day,
       sum(stop - start)::INT AS unbacked_days
FROM (
    SELECT *, stop - (sum(stop - start) OVER so_far)::INT AS run FROM unbacked
    WINDOW so_far AS (PARTITION BY customer_key, item_suffix ORDER BY start)
)
GROUP BY customer_key, item_suffix, run
"""
