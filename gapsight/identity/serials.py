"""Use serial numbers to detect typos and coverage recorded under another key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import KEYWORD
from gapsight.functions.predicates import all_of, is_true
from gapsight.operators.interval_joins import prune_intervals, with_min_value
from gapsight.operators.similarity import find_one_edit_pairs
from gapsight.operators.skew import find_hot_keys, salted_join
from gapsight.plans import sql_terms as terms
from gapsight.plans.contracts import get_coverage_periods, rename_to_order_keys
from gapsight.plans.orders import (
    APPLIANCE_KEY,
    ITEM_KEY,
    ORDER_KEY,
    compute_item_stats,
    filter_partner_rows,
    with_appliance,
)
from gapsight.plans.verdicts import with_verdict
from gapsight.sources.tables import load_orders_and_contracts, load_table
from gapsight.storage.scratch import materialize

_PAIR_KEY = ("model_no", "serial_a", "serial_b")
_HOLDER_ALIASES = {
    "customer_id": "holder_customer_id",
    "order_item_suffix": "holder_item_suffix",
}


def find_typo_pairs(service_orders: DataFrame) -> DataFrame:
    """Return one row per model and pair of its serials at edit distance 1.

    ``same_item`` is true if any item appears with both serials, which almost certainly means a typo.
    """
    item_counts = materialize(
        with_appliance(service_orders).groupBy(*APPLIANCE_KEY, *ITEM_KEY).count()
    )
    appliances = item_counts.groupBy(*APPLIANCE_KEY).agg(F.sum("count").alias("rows"))
    pairs = materialize(
        find_one_edit_pairs(appliances, ["model_no"], "serial_no").selectExpr(
            "a.model_no",
            "a.serial_no AS serial_a",
            "b.serial_no AS serial_b",
            "a.rows AS rows_a",
            "b.rows AS rows_b",
        )
    )
    same_item_pairs = _find_same_item_pairs(
        pairs, item_counts.dropna(subset=ITEM_KEY).drop("count")
    )
    return pairs.join(
        same_item_pairs.withColumn("shared", F.lit(True)), list(_PAIR_KEY), "left"
    ).select(*pairs.columns, is_true(F.col("shared")).alias("same_item"))


def _find_same_item_pairs(pairs: DataFrame, holders: DataFrame) -> DataFrame:
    """Find serial pairs that share an item, joining on the rarer serial first to avoid fan-out."""
    a_is_rarer = F.col("rows_a") <= F.col("rows_b")
    serial_a = F.col("serial_a")
    serial_b = F.col("serial_b")
    ordered_pairs = pairs.select(
        *_PAIR_KEY,
        F.when(a_is_rarer, serial_a).otherwise(serial_b).alias("serial_no"),
        F.when(a_is_rarer, serial_b).otherwise(serial_a).alias("other_serial"),
    )
    return (
        salted_join(holders, ordered_pairs, APPLIANCE_KEY)
        .withColumn("serial_no", F.col("other_serial"))
        .join(holders, [*APPLIANCE_KEY, *ITEM_KEY], "left_semi")
        .select(*_PAIR_KEY)
        .distinct()
    )


def find_coverage_under_other_keys(
    service_orders: DataFrame, product_contracts: DataFrame, keyword: str
) -> DataFrame:
    """For each gap, find other items with the same appliance that were covered on the gap's date."""
    appliance_orders = with_appliance(service_orders)
    partner_orders = filter_partner_rows(appliance_orders, keyword).select(
        *ORDER_KEY, *APPLIANCE_KEY
    )
    item_stats = compute_item_stats(filter_partner_rows(service_orders, keyword))
    classified = with_verdict(partner_orders, product_contracts, item_stats)
    gaps = materialize(
        classified.filter("is_gap").select(*partner_orders.columns).distinct()
    )

    join_keys = [*APPLIANCE_KEY, "created_date"]
    holders = appliance_orders.dropna(subset=ITEM_KEY).select(*APPLIANCE_KEY, *ITEM_KEY)
    covered = materialize(
        _find_covered_holders(gaps.select(*join_keys), holders, product_contracts)
    )
    is_own_item = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in _HOLDER_ALIASES.items()
    )
    return (
        salted_join(
            gaps, covered, join_keys, right_hot=find_hot_keys(covered, join_keys)
        )
        .filter(~is_own_item)
        .select("order_no", "created_date", *_HOLDER_ALIASES.values(), "contract_id")
        .distinct()
    )


def _find_covered_holders(
    gap_dates: DataFrame, holders: DataFrame, product_contracts: DataFrame
) -> DataFrame:
    """Return the covered holders, with their minimum contract id, per appliance and gap date.

    Each holder is checked once per date rather than once per gap. Only covered holders are joined
    back to the gaps, so that join produces very few rows that are later discarded.
    """
    hot_keys = find_hot_keys(holders, APPLIANCE_KEY)
    holder_dates = materialize(
        salted_join(
            holders.distinct(), gap_dates.distinct(), APPLIANCE_KEY, left_hot=hot_keys
        )
    )
    item_stats = compute_item_stats(holder_dates)
    periods = rename_to_order_keys(get_coverage_periods(product_contracts))
    periods = prune_intervals(periods, holder_dates, ITEM_KEY, item_stats)
    holder_contracts = with_min_value(
        holder_dates, periods, ITEM_KEY, item_stats, "contract_id"
    )
    return holder_contracts.dropna(subset="contract_id").withColumnsRenamed(
        _HOLDER_ALIASES
    )


def serial_typo_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serial numbers of the same model that differ by a single edit."""
    return find_typo_pairs(load_table(spark, data_dir, "service_orders"))


def serial_cover_candidates(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Find gaps whose appliance is covered under another customer or item number."""
    return find_coverage_under_other_keys(
        *load_orders_and_contracts(spark, data_dir), keyword
    )


# Two serials are one edit apart if they share the prefix and suffix around a single position.
TYPO_PAIRS_SQL = f"""
WITH appliances AS (
    SELECT model_no, serial_no, count(*) AS row_count,
           list(DISTINCT customer_id || '/' || order_item_suffix) AS items
    FROM {terms.appliance_rows_sql()} GROUP BY ALL
),
cuts AS (
    SELECT *, serial_no[:kept] AS head, serial_no[kept + skipped + 1:] AS tail
    FROM (SELECT *, unnest(range(length(serial_no) + 1)) AS kept FROM appliances),
         range(2) t(skipped)
)
SELECT DISTINCT model_no, a.serial_no AS serial_a, b.serial_no AS serial_b,
       a.row_count AS rows_a, b.row_count AS rows_b, list_has_any(a.items, b.items) AS same_item
FROM cuts a JOIN cuts b USING (model_no, head, tail)
WHERE a.serial_no < b.serial_no
"""

COVERAGE_UNDER_OTHER_KEYS_SQL = f"""
SELECT gap.order_no, gap.created_date, o.customer_id AS holder_customer_id,
       o.order_item_suffix AS holder_item_suffix, min(contract_id) AS contract_id
FROM {terms.appliance_rows_sql(terms.JUDGED_RECORDS)} gap
JOIN (
    SELECT DISTINCT model_no, serial_no, customer_id, order_item_suffix
    FROM {terms.appliance_rows_sql()}
) o USING (model_no, serial_no)
JOIN {terms.PERIODS} p ON {terms.SAME_ITEM} AND gap.created_date BETWEEN first_day AND last_day
WHERE is_gap AND (gap.customer_id IS DISTINCT FROM o.customer_id
                  OR gap.order_item_suffix IS DISTINCT FROM o.order_item_suffix)
GROUP BY ALL
"""
