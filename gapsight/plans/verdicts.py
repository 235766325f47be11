"""Classify orders as covered or as coverage gaps.

A product contract row *matches* an order if it has the same customer and item and its date range
contains the creation date. An order is a *gap* if it has no match, or if any match has a null
contract ID: the report lists such an order even when another contract covers it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapsight.operators.interval_joins import (
    FIRST_DAY,
    LAST_DAY,
    FactStats,
    prune_intervals,
    with_match_flags,
)
from gapsight.plans.contracts import get_agreement_intervals, get_product_intervals
from gapsight.plans.orders import (
    CUSTOMER_KEY,
    ITEM_KEY,
    ORDER_KEY,
    deduplicate_records,
    compute_item_stats,
    filter_partner_rows,
)


def is_gap(has_identified_match: Column, has_unidentified_match: Column) -> Column:
    """Return true if a contract without an ID matches, or if no contract with an ID does."""
    return has_unidentified_match | ~has_identified_match


def with_verdict(
    orders: DataFrame, product_contracts: DataFrame, stats: FactStats
) -> DataFrame:
    """Add ``has_identified_match``, ``has_unidentified_match`` and ``is_gap`` to each row."""
    return _add_verdict_columns(orders, get_product_intervals(product_contracts), stats)


def with_customer_contract(
    orders: DataFrame, customer_contracts: DataFrame, stats: FactStats
) -> DataFrame:
    """Add ``has_customer_contract``: whether any agreement was active on the creation day."""
    flags = {"has_customer_contract": F.lit(True)}
    return with_match_flags(
        orders, get_agreement_intervals(customer_contracts), CUSTOMER_KEY, stats, flags
    )


def with_batch_verdict(batch: DataFrame, product_contracts: DataFrame) -> DataFrame:
    """Add gap flags to a materialized order batch, which is usually far smaller than the table."""
    stats = compute_item_stats(batch)
    intervals = get_product_intervals(product_contracts).select(
        *ITEM_KEY, "contract_id", FIRST_DAY, LAST_DAY
    )
    return _add_verdict_columns(
        batch, prune_intervals(intervals, batch, ITEM_KEY, stats), stats
    )


def _add_verdict_columns(
    orders: DataFrame, intervals: DataFrame, stats: FactStats
) -> DataFrame:
    has_id = F.col("contract_id").isNotNull()
    flags = {"has_identified_match": has_id, "has_unidentified_match": ~has_id}
    gap_flag = is_gap(F.col("has_identified_match"), F.col("has_unidentified_match"))
    return with_match_flags(orders, intervals, ITEM_KEY, stats, flags).withColumn(
        "is_gap", gap_flag
    )


def classify_orders(
    service_orders: DataFrame, product_contracts: DataFrame, keyword: str
) -> DataFrame:
    """Return one row per partner order with its gap flags."""
    partner_rows = filter_partner_rows(service_orders, keyword)
    return with_verdict(
        partner_rows.select(*ORDER_KEY).distinct(),
        product_contracts,
        compute_item_stats(partner_rows),
    )


def classify_records(
    service_orders: DataFrame, product_contracts: DataFrame, keyword: str, *columns: str
) -> DataFrame:
    """Return each partner record's customer, item, creation date, ``columns`` and gap flags."""
    partner_rows = filter_partner_rows(service_orders, keyword)
    return with_verdict(
        deduplicate_records(partner_rows, *columns),
        product_contracts,
        compute_item_stats(partner_rows),
    )


def gap_count_aggregates(total_col: str) -> list[Column]:
    """Return aggregates that count classified rows as ``total_col`` and gaps as ``gap_count``."""
    return [F.count("*").alias(total_col), F.count_if("is_gap").alias("gap_count")]
