"""Sensitivity of the gap count to more lenient coverage rules."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import KEYWORD
from gapsight.functions.predicates import any_of
from gapsight.operators.interval_joins import LAST_DAY, with_match_flags
from gapsight.plans import sql_terms as terms
from gapsight.plans.contracts import get_product_intervals
from gapsight.plans.orders import (
    ITEM_KEY,
    ORDER_KEY,
    compute_item_stats,
    filter_partner_rows,
)
from gapsight.plans.verdicts import is_gap
from gapsight.sources.tables import load_orders_and_contracts

GRACE_DAYS = (0, 7, 30, 90)


def count_gaps_by_rule(
    service_orders: DataFrame,
    product_contracts: DataFrame,
    keyword: str,
    grace_days: Sequence[int] = GRACE_DAYS,
) -> DataFrame:
    """Count gaps per grace period, with and without treating null end dates as open-ended.

    ``cleared_count`` is the number of reported gaps the rule would clear. All rules share one join.
    """
    order_rows = filter_partner_rows(service_orders, keyword)
    stats = compute_item_stats(order_rows)

    # Each scenario gives a contract its own effective end date, or null if it does not apply.
    end_date = F.col("product_end_date")
    scenario_end_dates = {
        f"grace_{days}": F.date_add(end_date, days) for days in (0, *grace_days)
    }
    scenario_end_dates["open"] = F.when(end_date.isNull(), stats.latest())
    end_date_map = F.map_from_arrays(
        F.lit(list(scenario_end_dates)), F.array(*scenario_end_dates.values())
    )
    intervals = (
        get_product_intervals(product_contracts)
        .drop(LAST_DAY)
        .select("*", F.explode(end_date_map).alias("reading", LAST_DAY))
    )

    has_id = F.col("contract_id").isNotNull()
    flags = {}
    for scenario in scenario_end_dates:
        flags[f"{scenario}_with_id"] = (F.col("reading") == scenario) & has_id
        flags[f"{scenario}_without_id"] = (F.col("reading") == scenario) & ~has_id
    orders = with_match_flags(
        order_rows.select(*ORDER_KEY).distinct(), intervals, ITEM_KEY, stats, flags
    )

    rule_counts = [
        _aggregate_rule_counts(*rule) for rule in product(grace_days, (False, True))
    ]
    return orders.agg(F.array(*rule_counts).alias("rules")).select(F.inline("rules"))


def _is_gap_under_rule(grace_days: int, open_ended: bool) -> Column:
    scenarios = (
        [f"grace_{grace_days}", "open"] if open_ended else [f"grace_{grace_days}"]
    )
    return is_gap(
        any_of(F.col(f"{scenario}_with_id") for scenario in scenarios),
        any_of(F.col(f"{scenario}_without_id") for scenario in scenarios),
    )


def _aggregate_rule_counts(grace_days: int, open_ended: bool) -> Column:
    gap_condition = _is_gap_under_rule(grace_days, open_ended)
    return F.struct(
        F.lit(grace_days).alias("grace_days"),
        F.lit(open_ended).alias("open_ended"),
        F.count("*").alias("order_count"),
        F.count_if(gap_condition).alias("gap_count"),
        F.count_if(_is_gap_under_rule(0, False) & ~gap_condition).alias(
            "cleared_count"
        ),
    )


def grace_period_sensitivity(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Count the gaps that would remain with a grace period or with open-ended contracts."""
    return count_gaps_by_rule(*load_orders_and_contracts(spark, data_dir), keyword)


_MATCHES_UNDER_RULE = f"""{terms.SAME_ITEM} AND created_date >= product_start_date
    AND coalesce(created_date <= product_end_date + grace_days, open_ended)"""

GAPS_BY_RULE_SQL = f"""
WITH rules AS (
    FROM (VALUES (0), (7), (30), (90)) g(grace_days), (VALUES (false), (true)) e(open_ended)
),
verdicts AS (
    SELECT grace_days, open_ended, is_gap,
           {terms.is_gap_sql(matches=_MATCHES_UNDER_RULE)} AS stays_gap
    FROM rules, {terms.JUDGED_ORDERS} o
)
SELECT grace_days, open_ended, count(is_gap) AS order_count,
       count(*) FILTER (stays_gap) AS gap_count,
       count(*) FILTER (is_gap AND NOT stays_gap) AS cleared_count
FROM rules LEFT JOIN verdicts USING (grace_days, open_ended)
GROUP BY ALL
"""
