"""Compact the product contract change feed (CDC) and apply it to the contract table.

A change is *valid* if its contract line key has no nulls and its type is exactly ``upsert`` or
``delete``. Only the latest valid change per line applies, ordered by ``changed_at`` and then
``change_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapsight.functions.predicates import all_not_null, is_true
from gapsight.operators.skew import salted_join
from gapsight.plans.contracts import CONTRACT_LINE_KEY

UPSERT, DELETE = "upsert", "delete"
CONTRACT_DATES = ("product_start_date", "product_end_date")


def is_valid_change() -> Column:
    """Return whether a change is valid. The result is never null."""
    return all_not_null(*CONTRACT_LINE_KEY) & is_true(
        F.col("change_type").isin(UPSERT, DELETE)
    )


def compact_changes(changes: DataFrame) -> DataFrame:
    """Keep the latest valid change per line and deduplicate invalid ones. Supports streaming."""
    invalid_change_id = F.when(~is_valid_change(), F.col("change_id")).alias(
        "_invalid_id"
    )
    latest_change = F.max(
        F.struct("changed_at", "change_id", "change_type", *CONTRACT_DATES)
    )
    return (
        changes.groupBy(*CONTRACT_LINE_KEY, invalid_change_id)
        .agg(latest_change.alias("_last"))
        .select(*CONTRACT_LINE_KEY, "_last.*")
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each contract line."""
    return compact_changes(changes.filter(is_valid_change()))


def apply_changes(product_contracts: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the latest change for each contract line to the contract table.

    All existing rows of a changed line are removed. An upsert replaces them with one row that
    carries its ``change_id`` and uses ``changed_at`` as ``loaded_at``. Other rows are unchanged.
    """
    unchanged = salted_join(
        product_contracts,
        latest_changes.select(*CONTRACT_LINE_KEY),
        CONTRACT_LINE_KEY,
        "left_anti",
    )
    upserted = latest_changes.filter(F.col("change_type") == UPSERT).select(
        *CONTRACT_LINE_KEY,
        *CONTRACT_DATES,
        F.col("changed_at").alias("loaded_at"),
        "change_id",
    )
    return unchanged.unionByName(upserted, allowMissingColumns=True)
