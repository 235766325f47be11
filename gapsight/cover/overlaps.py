"""Detect duplicate coverage from overlapping contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.functions.dates import day_count
from gapsight.operators.interval_joins import (
    FIRST_DAY,
    LAST_DAY,
    interval_join,
    compute_fact_stats,
)
from gapsight.operators.spans import merge_intervals
from gapsight.plans import sql_terms as terms
from gapsight.plans.contracts import (
    CONTRACT_LINE_KEY,
    COVERED_ITEM_KEY,
    get_coverage_periods,
)
from gapsight.sources.tables import load_table
from gapsight.storage.scratch import materialize

# Contracts last for years and their start dates are widely spread, so the join uses larger bins.
_BIN_SIZE_DAYS = 512


def find_overlaps(product_contracts: DataFrame) -> DataFrame:
    """Return the overlap's day count and date range for each item and overlapping contract pair.

    Two intervals overlap if and only if one starts inside the other. This allows a
    point-in-interval join, which avoids comparing contracts that are far apart in time.
    """
    intervals = materialize(
        merge_intervals(get_coverage_periods(product_contracts), CONTRACT_LINE_KEY)
    )
    starts = intervals.withColumnsRenamed(
        {"contract_id": "later_id", FIRST_DAY: "later_start", LAST_DAY: "later_end"}
    )
    fact_stats = compute_fact_stats(starts, "later_start", COVERED_ITEM_KEY)
    pairs = interval_join(
        starts,
        intervals,
        COVERED_ITEM_KEY,
        fact_stats,
        "inner",
        block_days=_BIN_SIZE_DAYS,
    )

    # Drop self-matches and deduplicate pairs with the same start date, which match both ways.
    is_canonical_pair = (F.col(FIRST_DAY) < F.col("later_start")) | (
        F.col("contract_id") < F.col("later_id")
    )
    overlap_end = F.least(LAST_DAY, "later_end")
    return (
        pairs.filter(is_canonical_pair)
        .groupBy(
            *COVERED_ITEM_KEY,
            F.least("contract_id", "later_id").alias("first_contract_id"),
            F.greatest("contract_id", "later_id").alias("second_contract_id"),
        )
        .agg(
            F.sum(day_count("later_start", overlap_end))
            .cast("int")
            .alias("overlap_days"),
            F.min("later_start").alias("first_day"),
            F.max(overlap_end).alias("last_day"),
        )
    )


def overlapping_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of distinct contracts that cover the same item on the same days."""
    return find_overlaps(load_table(spark, data_dir, "product_contracts"))


OVERLAPS_SQL = f"""
WITH shared AS (
    SELECT customer_key, item_suffix,
           a.contract_id AS first_contract_id, b.contract_id AS second_contract_id,
           greatest(a.first_day, b.first_day) AS start, least(a.last_day, b.last_day) AS stop
    FROM {terms.PERIODS} a JOIN {terms.PERIODS} b USING (customer_key, item_suffix)
    WHERE a.contract_id < b.contract_id AND a.first_day <= b.last_day AND b.first_day <= a.last_day
)
SELECT customer_key, item_suffix, first_contract_id, second_contract_id,
       count(DISTINCT day)::INT AS overlap_days, min(day) AS first_day, max(day) AS last_day
FROM (SELECT *, start + unnest(range(stop - start + 1))::INT AS day FROM shared)
GROUP BY ALL
"""
