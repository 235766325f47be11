"""Salted equi-joins for tables with skewed join keys.

Rows with a hot key are spread across several salt buckets, matching rows on the other side are
replicated to each bucket, and the salt becomes an extra join key. All other keys use salt 0 and
are not replicated.

Keys below the threshold are left to Spark's AQE skew join. It only applies when both sides read
directly from a shuffle, which is not the case if one side is already grouped by the join keys.
The salt column forces that shuffle, because no input is already partitioned by it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gapsight.schemas import require_same_key_type
from gapsight.storage.scratch import materialize

# A key is hot if it has at least MIN_HOT_ROWS rows and holds 1% of the table or fills a partition.
# Skew beyond the 2,000 most frequent keys is left to AQE.
HOT_KEY_RANGE = (100, 2_000)
MIN_HOT_ROWS = 1_000

# Salt buckets are hash-partitioned, so each partition needs several for the load to balance.
_SALTS_PER_PARTITION = 8
_PAIRS_PER_CELL = 100_000

_SKETCH_ITEMS_PER_KEY = 10
_PARTITIONS_PER_MERGE = 200


@dataclass(frozen=True)
class HotKeys:
    """Hot keys of ``columns``. ``lanes`` maps each key's hash to its number of salt buckets."""

    columns: tuple[str, ...]
    lanes: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.lanes)

    def deal(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        return _assign_salt(df, salt_col, self._lane_count())

    def copy(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        return _replicate_per_salt(df, salt_col, self._lane_count())

    def sharing_with(self, other: HotKeys) -> HotKeys:
        """Reduce the salt counts of keys that are hot on both sides, since the counts multiply."""
        salt_counts = {
            key: math.ceil(math.sqrt(count)) if key in other.lanes else count
            for key, count in self.lanes.items()
        }
        return HotKeys(self.columns, salt_counts)

    def _lane_count(self) -> Column:
        # The salt must never be a constant, or the optimizer would drop it from the join.
        salt_counts = self.lanes or {0: 1}
        hash_expr = f"xxhash64({', '.join(f'`{name}`' for name in self.columns)})"
        in_list = ", ".join(f"{key_hash}L" for key_hash in salt_counts)
        entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in salt_counts.items()
        )
        # Map lookups are linear scans, so the hash-based IN check lets non-hot keys skip them.
        return F.expr(f"IF({hash_expr} IN ({in_list}), map({entries})[{hash_expr}], 1)")


def _assign_salt(df: DataFrame, salt_col: str, num_salts: Column) -> DataFrame:
    """Assign each row to one of ``num_salts`` salt buckets.

    Adding the partition ID spreads exact duplicates. A retried task reads the same rows with the
    same partition ID, so it assigns the same salts.
    """
    salt = (F.pmod(F.hash("*"), num_salts) + F.spark_partition_id()) % num_salts
    return df.withColumn(salt_col, F.when(num_salts > 1, salt).otherwise(0))


def _replicate_per_salt(df: DataFrame, salt_col: str, num_salts: Column) -> DataFrame:
    return df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1)))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_frequent_items(
    df: DataFrame,
    items: Sequence[Column],
    top_k: int,
    sketch_size: int,
    **distinct_cols: Column,
) -> DataFrame:
    """Return one row with the approximate ``top_k`` values and counts for each of ``items``.

    The row also has the total count in ``rows`` and the distinct values of each of
    ``distinct_cols``, which must have low cardinality. Each task builds sketches that track
    ``sketch_size`` values. They are merged in two stages if the session has too many partitions
    for a single task to merge them all.
    """

    def build_aggregates(k: int) -> list[Column]:
        sketch_args = (F.lit(k), F.lit(sketch_size))
        top_k_exprs = (
            F.call_function("approx_top_k", item, *sketch_args) for item in items
        )
        return [
            *(expr.alias(f"top_{i}") for i, expr in enumerate(top_k_exprs)),
            F.count("*").alias("rows"),
            *(
                F.collect_set(column).alias(name)
                for name, column in distinct_cols.items()
            ),
        ]

    num_groups = get_shuffle_partitions(df) // _PARTITIONS_PER_MERGE
    if num_groups < 2:
        return df.agg(*build_aggregates(top_k))

    grouped = df.withColumn("_merger", F.spark_partition_id() % num_groups).groupBy(
        "_merger"
    )
    partials = materialize(grouped.agg(*build_aggregates(sketch_size)))

    def merge_top_k(name: str) -> Column:
        counts = (
            partials.select(F.inline(name))
            .groupBy("item")
            .agg(F.sum("count").alias("count"))
        )
        top_items = counts.orderBy(F.desc("count")).limit(top_k)
        return (
            top_items.agg(F.collect_list(F.struct("item", "count")))
            .scalar()
            .alias(name)
        )

    merged_sets = (
        F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
        for name in distinct_cols
    )
    totals = partials.agg(F.zeroifnull(F.sum("rows")).alias("rows"), *merged_sets)
    return totals.select(*(merge_top_k(f"top_{i}") for i in range(len(items))), "*")


def scan_keys(
    df: DataFrame, key_sets: Sequence[Sequence[str]], **distinct_cols: Column
) -> tuple[list[HotKeys], Row]:
    """Return the hot keys of each key set and the summary row from :func:`find_frequent_items`.

    Scans the input once. Frequencies are approximate, but they only affect how work is
    distributed, never the join result.
    """
    num_partitions = get_shuffle_partitions(df)
    top_k = min(max(num_partitions, HOT_KEY_RANGE[0]), HOT_KEY_RANGE[1])
    hashes = [F.xxhash64(*keys) for keys in key_sets]
    summary = find_frequent_items(
        df, hashes, top_k, top_k * _SKETCH_ITEMS_PER_KEY, **distinct_cols
    ).first()

    rows_per_salt = summary["rows"] / (num_partitions * _SALTS_PER_PARTITION)
    threshold = max(MIN_HOT_ROWS, summary["rows"] / top_k)
    hot_keys = []
    for keys, frequent_items in zip(key_sets, summary):
        salt_counts = {
            key: min(math.ceil(count / rows_per_salt), count)
            for key, count in frequent_items
            if count >= threshold and count > rows_per_salt
        }
        hot_keys.append(HotKeys(tuple(keys), salt_counts))
    return hot_keys, summary


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the hot values of ``keys``. Triggers one Spark job over ``df``."""
    (hot_keys,), _ = scan_keys(df, [keys])
    return hot_keys


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    left_hot: HotKeys | None = None,
    right_hot: HotKeys | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Join on the shared columns ``keys`` and an optional ``condition``, salting hot keys.

    Null keys never match. If ``left_hot`` is omitted, the left side is first scanned for hot keys;
    pass it if that side is expensive to compute. Only inner joins support ``right_hot``, because
    other join types need all matches for a left row in the same partition.
    """
    for key in keys:
        require_same_key_type(left, key, right, key)
    if right_hot and how != "inner":
        raise ValueError(f"a {how} join cannot spread the hot keys of its right side")
    if left_hot is None:
        left_hot = find_hot_keys(left, keys)

    salt_cols = ["_lane"]
    if right_hot:
        left_hot, right_hot = left_hot.sharing_with(right_hot), right_hot.sharing_with(
            left_hot
        )
        left, right = right_hot.copy(left, "_cross_lane"), right_hot.deal(
            right, "_cross_lane"
        )
        salt_cols.append("_cross_lane")
    left, right = left_hot.deal(left, "_lane"), left_hot.copy(right, "_lane")

    renames = {key: f"_right_{key}" for key in (*keys, *salt_cols)}
    right = right.toDF(*(renames.get(name, name) for name in right.columns))
    join_condition = F.expr(
        " AND ".join(f"`{key}` = `{alias}`" for key, alias in renames.items())
    )
    if condition is not None:
        join_condition &= condition
    return left.join(right, join_condition, how).drop(*renames.values(), *salt_cols)


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_count_col: str,
    right_count_col: str,
) -> DataFrame:
    """Inner join on ``keys``, salting each key according to its number of row pairs.

    Both sides must have ``left_count_col`` and ``right_count_col``, which hold upper bounds on the
    key's left and right row counts. Each key's pairs are split into a grid of roughly square cells
    to minimize replication. Both count columns are dropped from the result.
    """
    num_partitions = get_shuffle_partitions(left)
    left_count = F.col(left_count_col).cast("double")
    right_count = F.col(right_count_col)
    num_cells = F.least(
        left_count * right_count / _PAIRS_PER_CELL,
        F.lit(num_partitions * _SALTS_PER_PARTITION),
    )
    left_salts = F.ceil(
        F.least(F.sqrt(num_cells * left_count / right_count), num_cells)
    ).cast("int")
    right_salts = F.ceil(num_cells / left_salts).cast("int")

    join_keys = [*keys, "_lane", "_cross_lane"]
    salted_dfs = (
        _replicate_per_salt(
            _assign_salt(left, "_lane", left_salts), "_cross_lane", right_salts
        ),
        _replicate_per_salt(
            _assign_salt(right, "_cross_lane", right_salts), "_lane", left_salts
        ),
    )
    # Repartition explicitly: AQE would coalesce by input size, ignoring the join's fan-out.
    left, right = (df.drop(left_count_col, right_count_col) for df in salted_dfs)
    left = left.repartition(num_partitions, *join_keys)
    right = right.repartition(num_partitions, *join_keys)
    return left.join(right.hint("merge"), join_keys).drop("_lane", "_cross_lane")
