"""Join a narrow lookup table to a wide DataFrame, avoiding a shuffle when the lookup is small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapsight.operators.skew import salted_join
from gapsight.storage.scratch import materialize

# About 20 MB at up to ten numeric columns per row.
MAX_BROADCAST_ROWS = 250_000


class Lookup:
    """A materialized lookup table with a few numeric columns and a known row count."""

    def __init__(self, lookup_df: DataFrame) -> None:
        self.facts = materialize(lookup_df)
        self._rows = self.facts.count()

    def __len__(self) -> int:
        return self._rows

    def join(self, df: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
        """Join the lookup table to ``df`` on ``keys``.

        A small table is broadcast. A larger one uses a shuffle join that salts the hot keys of
        ``df``. The result is the same either way.
        """
        if len(self) <= MAX_BROADCAST_ROWS:
            return df.join(F.broadcast(self.facts), list(keys), how)
        return salted_join(df, self.facts, keys, how)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` through a single-use :class:`Lookup`."""
    return Lookup(lookup_df).join(df, keys, how)
