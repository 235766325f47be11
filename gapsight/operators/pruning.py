"""Prune a large table to the keys of a small batch before more expensive operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapsight.operators.skew import scan_keys, salted_join
from gapsight.schemas import require_same_key_type

# Maximum number of key hashes to broadcast, at eight bytes each.
MAX_BROADCAST_KEYS = 1_000_000

# Minimum ratio of table rows to batch rows that justifies a shuffle just for pruning.
MIN_SIZE_RATIO = 10

# Maximum number of values per column to inline as literals in a query plan.
MAX_PUSHED_VALUES = 10_000


def prune_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str], batch_row_count: int
) -> DataFrame:
    """Drop rows of ``table`` whose key does not occur in ``batch``, when it is cost-effective.

    Use it ahead of a join on ``keys``, whose result it does not change. ``batch_row_count`` is the
    actual size of the batch. A small batch's keys are broadcast, and rows are filtered at the scan.
    A larger batch takes one shuffle of the table, or skips pruning if it nears the table's size.
    """
    for key in keys:
        require_same_key_type(table, key, batch, key)
    if batch_row_count <= MAX_BROADCAST_KEYS:
        hashes = F.broadcast(batch.select(F.xxhash64(*keys).alias("_wanted")))
        return table.join(hashes, F.xxhash64(*keys) == F.col("_wanted"), "left_semi")

    (hot_keys,), summary = scan_keys(table, [keys])
    if summary["rows"] < batch_row_count * MIN_SIZE_RATIO:
        return table
    return salted_join(
        table, batch.select(*keys).distinct(), keys, "left_semi", left_hot=hot_keys
    )


def build_pushdown_filter(batch: DataFrame, columns: Sequence[str]) -> Column:
    """Build a predicate that selects a superset of the rows matching ``batch`` on ``columns``.

    The batch's values, including null, are inlined as literals, which enables data skipping on
    files sorted by these columns. Columns that are missing from the batch or have too many distinct
    values are ignored.
    """
    condition = F.lit(True)
    for name in (name for name in columns if name in batch.columns):
        values = {
            value
            for (value,) in batch.select(name).distinct().take(MAX_PUSHED_VALUES + 1)
        }
        if len(values) <= MAX_PUSHED_VALUES:
            in_filter = _is_in(name, sorted(values - {None}))
            condition &= in_filter | F.isnull(name) if None in values else in_filter
    return condition


def _is_in(name: str, values: Sequence) -> Column:
    if values and isinstance(values[0], int):
        # A SQL string sends all the integers to the JVM in one call.
        return F.expr(f"`{name}` IN ({', '.join(map(str, values))})")
    return F.col(name).isin(values)
