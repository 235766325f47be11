"""Reason codes that explain why an order is not covered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import KEYWORD
from gapsight.operators.interval_joins import FIRST_DAY, LAST_DAY
from gapsight.operators.skew import salted_join
from gapsight.plans import sql_terms as terms
from gapsight.plans.contracts import get_product_intervals
from gapsight.plans.orders import (
    CUSTOMER_KEY,
    ITEM_KEY,
    ORDER_KEY,
    compute_item_and_customer_stats,
    filter_partner_rows,
)
from gapsight.plans.verdicts import with_customer_contract, with_verdict
from gapsight.sources.tables import ReportInputs


def explain_orders(inputs: ReportInputs, keyword: str) -> DataFrame:
    """Return one row per partner order with the first matching ``reason`` from the rules below.

    Orders whose reason is not ``covered`` are exactly those in the gap reports.
    """
    order_rows = filter_partner_rows(inputs.service_orders, keyword)
    stats = compute_item_and_customer_stats(order_rows)

    intervals = get_product_intervals(inputs.product_contracts)
    is_valid_interval = F.col(FIRST_DAY) <= F.col(LAST_DAY)
    items = intervals.groupBy(*ITEM_KEY).agg(
        F.lit(True).alias("known_item"),
        F.min(F.when(is_valid_interval, F.col(LAST_DAY))).alias("earliest_end"),
        F.max(F.when(is_valid_interval, F.col(FIRST_DAY))).alias("latest_start"),
    )
    customers = (
        intervals.select(*CUSTOMER_KEY)
        .distinct()
        .withColumn("known_customer", F.lit(True))
    )

    orders = with_verdict(
        order_rows.select(*ORDER_KEY).distinct(), inputs.product_contracts, stats
    )
    orders = salted_join(orders, items, ITEM_KEY, "left", left_hot=stats.hot(ITEM_KEY))
    orders = salted_join(
        orders, customers, CUSTOMER_KEY, "left", left_hot=stats.hot(CUSTOMER_KEY)
    )
    orders = with_customer_contract(orders, inputs.customer_contracts, stats)

    ended_before = F.col("earliest_end") < F.col("created_date")
    starts_after = F.col("latest_start") > F.col("created_date")
    reason = (
        F.when(F.isnull("customer_id") | F.isnull("order_item_suffix"), "missing_key")
        .when(F.col("has_unidentified_match"), "unidentified_contract")
        .when(F.col("has_identified_match"), "covered")
        .when(F.isnull("known_customer"), "unknown_customer")
        .when(F.isnull("known_item"), "unknown_item")
        .when(F.isnull("earliest_end"), "bad_dates")
        .when(ended_before & starts_after, "between_contracts")
        .when(ended_before, "expired")
        .otherwise("not_started")
    )
    return orders.select(*ORDER_KEY, reason.alias("reason"), "has_customer_contract")


def order_coverage_reasons(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Label each partner order as covered or with the reason it is not."""
    return explain_orders(ReportInputs.from_folder(spark, data_dir), keyword)


_CONTRACT_EXISTS = "EXISTS (SELECT 1 FROM product_contracts p WHERE {})".format
_IS_VALID_CONTRACT = f"{terms.SAME_ITEM} AND product_start_date <= product_end_date"
_ENDED_BEFORE = _CONTRACT_EXISTS(
    f"{_IS_VALID_CONTRACT} AND product_end_date < created_date"
)
_STARTS_AFTER = _CONTRACT_EXISTS(
    f"{_IS_VALID_CONTRACT} AND product_start_date > created_date"
)

REASONS_SQL = f"""
SELECT o.*,
       CASE WHEN customer_id IS NULL OR order_item_suffix IS NULL THEN 'missing_key'
            WHEN {_CONTRACT_EXISTS(f"{terms.MATCHES} AND contract_id IS NULL")} THEN 'unidentified_contract'
            WHEN {_CONTRACT_EXISTS(terms.MATCHES)} THEN 'covered'
            WHEN NOT {_CONTRACT_EXISTS("customer_key = customer_id")} THEN 'unknown_customer'
            WHEN NOT {_CONTRACT_EXISTS(terms.SAME_ITEM)} THEN 'unknown_item'
            WHEN NOT {_CONTRACT_EXISTS(_IS_VALID_CONTRACT)} THEN 'bad_dates'
            WHEN {_ENDED_BEFORE} AND {_STARTS_AFTER} THEN 'between_contracts'
            WHEN {_ENDED_BEFORE} THEN 'expired'
            ELSE 'not_started' END AS reason,
       EXISTS (SELECT 1 FROM customer_contracts c WHERE {terms.IS_ACTIVE}) AS has_customer_contract
FROM {terms.ORDERS} o
"""
