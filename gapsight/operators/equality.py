"""Null-safe equality joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapsight.schemas import require_same_key_type


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys``, treating nulls as equal, and keep the left side's key columns.

    The keys are compared as one struct, because per-column null-safe comparisons on a wide row
    generate code too large for the JVM to compile. The leading hash only speeds up sorting.
    """
    for key in keys:
        require_same_key_type(left, key, right, key)
    key_struct = F.struct(*keys)
    right_key = F.col("_right_key")
    right = right.withColumn("_right_key", key_struct).drop(*keys)
    condition = (F.xxhash64(key_struct) == F.xxhash64(right_key)) & (
        key_struct == right_key
    )
    return left.join(right, condition, how).drop("_right_key")
