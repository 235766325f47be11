"""An exact similarity self-join on strings with an edit distance of 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapsight.storage.scratch import materialize


def find_one_edit_pairs(
    df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    probe_filter: Column | None = None,
) -> DataFrame:
    """Pair the rows with equal ``keys`` whose ``text_col`` differs by one code point edit.

    ``df`` must be unique and non-null in ``keys`` and ``text_col``. Each pair appears once, as the
    structs ``a`` and ``b``, with the string that sorts first in ``a``. If ``probe_filter`` is
    given, only pairs in which at least one row satisfies it are generated.

    Symmetric deletion avoids an all-pairs comparison within a key: each string is indexed under
    itself and every single-character deletion. A substitution leaves two strings equal after
    deleting the same position, and an insertion makes one a deletion of the other, so no pair is
    missed. How many strings share an index entry depends on the alphabet and their length, not on
    the key's row count. Entries are hashed to keep the shuffle small; candidate pairs are then
    verified against the original strings.
    """
    with_ids = materialize(df.withColumn("_id", F.xxhash64(*keys, text_col)))

    # Position 0 represents the original string, with nothing deleted.
    position = F.col("position")
    variant = F.concat(F.left(text_col, position - 1), F.substr(text_col, position + 1))
    is_probe = (F.lit(True) if probe_filter is None else probe_filter).alias("searched")
    entries = with_ids.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.length(text_col)))
    ).select(F.xxhash64(*keys, variant).alias("entry"), "position", "_id", is_probe)

    # Size estimates ignore the explode, so the merge hint prevents a broadcast join.
    position_a = F.col("position_a")
    position_b = F.col("position_b")
    candidates = (
        entries.filter("searched")
        .drop("searched")
        .toDF("entry", "position_a", "id_a")
        .hint("merge")
        .join(entries.toDF("entry", "position_b", "id_b", "searched"), "entry")
        .filter((F.col("id_a") < F.col("id_b")) | ~F.col("searched"))
        .filter((position_a == position_b) | (position_a == 0) | (position_b == 0))
        .select("id_a", "id_b")
        .distinct()
    )

    # In memory these rows take many times their stored size, so they are not broadcast either.
    records = with_ids.select("_id", F.struct(*df.columns)).hint("merge")
    left, right = F.col("one"), F.col("other")
    is_match = F.levenshtein(left[text_col], right[text_col], 1) == 1
    for key in keys:
        is_match &= left[key] == right[key]
    is_ordered = left[text_col] < right[text_col]
    return (
        candidates.join(records.toDF("id_a", "one"), "id_a")
        .join(records.toDF("id_b", "other"), "id_b")
        .filter(is_match)
        .select(
            F.when(is_ordered, left).otherwise(right).alias("a"),
            F.when(is_ordered, right).otherwise(left).alias("b"),
        )
    )
