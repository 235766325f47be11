"""Convert the product and customer contract tables to date intervals.

* A *period* is a product contract row with an ID, an item and a valid date range.
* A *span* is a maximal range of consecutive days on which some period covers an item.
* An *agreement* is a customer contract, which is not tied to an item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapsight.functions.predicates import all_not_null
from gapsight.operators.interval_joins import FIRST_DAY, LAST_DAY
from gapsight.operators.spans import merge_intervals

COVERED_ITEM_KEY = ("customer_key", "item_suffix")
CONTRACT_LINE_KEY = ("contract_id", "customer_key", "item_suffix")

# Maps the contract tables' key columns to their names in the order system.
_CONTRACT_TO_ORDER_COLUMNS = {
    "customer_key": "customer_id",
    "item_suffix": "order_item_suffix",
}


def rename_to_order_keys(contracts: DataFrame) -> DataFrame:
    """Rename the customer and item columns to their names in the order table."""
    return contracts.withColumnsRenamed(_CONTRACT_TO_ORDER_COLUMNS)


def keyed_as_contracts(orders: DataFrame) -> DataFrame:
    """Rename the customer and item columns to their names in the contract tables."""
    return orders.withColumnsRenamed(
        {
            order_col: contract_col
            for contract_col, order_col in _CONTRACT_TO_ORDER_COLUMNS.items()
        }
    )


def _with_bounds(contracts: DataFrame, start_col: str, end_col: str) -> DataFrame:
    return contracts.withColumns(
        {FIRST_DAY: F.col(start_col), LAST_DAY: F.col(end_col)}
    )


def get_product_intervals(product_contracts: DataFrame) -> DataFrame:
    """Return all product contract rows, with or without an ID, as intervals to join to orders."""
    intervals = _with_bounds(
        product_contracts, "product_start_date", "product_end_date"
    )
    return rename_to_order_keys(intervals)


def get_agreement_intervals(customer_contracts: DataFrame) -> DataFrame:
    """Return all customer contract rows as intervals to join to orders."""
    return rename_to_order_keys(
        _with_bounds(customer_contracts, "start_date", "expire_date")
    )


def get_coverage_periods(product_contracts: DataFrame) -> DataFrame:
    """Return the contract line key, ``first_day`` and ``last_day`` of each coverage period."""
    return (
        _with_bounds(product_contracts, "product_start_date", "product_end_date")
        .filter(
            all_not_null(*CONTRACT_LINE_KEY) & (F.col(FIRST_DAY) <= F.col(LAST_DAY))
        )
        .select(*CONTRACT_LINE_KEY, FIRST_DAY, LAST_DAY)
    )


def get_coverage_spans(product_contracts: DataFrame) -> DataFrame:
    """Return the customer, item, ``first_day`` and ``last_day`` of each merged coverage span."""
    return merge_intervals(get_coverage_periods(product_contracts), COVERED_ITEM_KEY)


def get_agreement_periods(customer_contracts: DataFrame) -> DataFrame:
    """Return agreements with a customer key and a valid date range. The suffix may be null."""
    return (
        _with_bounds(customer_contracts, "start_date", "expire_date")
        .filter(all_not_null("customer_key") & (F.col(FIRST_DAY) <= F.col(LAST_DAY)))
        .select("customer_key", "agreement_suffix", FIRST_DAY, LAST_DAY)
    )
