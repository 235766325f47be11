"""Contract rows with a null id, which cause every matching order to be reported as a gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import KEYWORD
from gapsight.operators.interval_joins import FIRST_DAY, LAST_DAY, interval_join
from gapsight.plans import sql_terms as terms
from gapsight.plans.contracts import keyed_as_contracts, get_product_intervals
from gapsight.plans.orders import (
    ITEM_KEY,
    compute_item_stats,
    count_orders_per_item_day,
    filter_partner_rows,
)
from gapsight.plans.verdicts import with_verdict
from gapsight.sources.tables import load_orders_and_contracts
from gapsight.storage.scratch import materialize


def find_missing_contract_ids(
    service_orders: DataFrame, product_contracts: DataFrame, keyword: str
) -> DataFrame:
    """Return one row per item and interval that has a null contract id and matches partner orders.

    ``covered_anyway`` counts the matched orders that are also covered by a contract with an id.
    ``twin_contract_id`` is the minimum id with the same item and dates, and the likely missing id.
    """
    null_id_intervals = materialize(
        get_product_intervals(product_contracts)
        .groupBy(*ITEM_KEY, FIRST_DAY, LAST_DAY)
        .agg(
            F.min("contract_id").alias("twin_contract_id"),
            F.bool_or(F.isnull("contract_id")).alias("lacks_id"),
        )
        .filter("lacks_id")
    )
    order_rows = filter_partner_rows(service_orders, keyword)
    stats = compute_item_stats(order_rows)
    item_days = with_verdict(
        count_orders_per_item_day(order_rows), product_contracts, stats
    )
    affected_item_days = item_days.filter("has_unidentified_match")

    covered_count = F.when(
        F.col("has_identified_match"), F.col("order_count")
    ).otherwise(0)
    return (
        interval_join(affected_item_days, null_id_intervals, ITEM_KEY, stats, "inner")
        .groupBy(*ITEM_KEY, FIRST_DAY, LAST_DAY, "twin_contract_id")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum(covered_count).alias("covered_anyway"),
        )
        .withColumnsRenamed(
            {FIRST_DAY: "product_start_date", LAST_DAY: "product_end_date"}
        )
        .transform(keyed_as_contracts)
    )


def unidentified_contract_worklist(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Return the contract rows whose missing id causes gaps, with a suggested id if available."""
    return find_missing_contract_ids(
        *load_orders_and_contracts(spark, data_dir), keyword
    )


MISSING_IDS_SQL = f"""
WITH nameless AS (
    SELECT customer_key, item_suffix, product_start_date, product_end_date,
           min(contract_id) AS twin_contract_id
    FROM product_contracts GROUP BY ALL HAVING count(contract_id) < count(*)
),
orders AS (
    SELECT *, EXISTS (
        SELECT 1 FROM product_contracts p WHERE {terms.MATCHES} AND contract_id IS NOT NULL
    ) AS covered
    FROM {terms.ORDERS} o
)
SELECT p.*, count(*) AS order_count, count(*) FILTER (covered) AS covered_anyway
FROM nameless p JOIN orders o ON {terms.MATCHES}
GROUP BY ALL
"""
