"""Split historical data into load batches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_load_day(df: DataFrame, boundaries: Sequence[date]) -> list[DataFrame]:
    """Split ``df`` into batches by ``loaded_at``, starting a new batch at each boundary date."""
    batches, remaining = [], df
    for boundary in sorted(boundaries):
        cutoff = F.lit(boundary).cast(df.schema["loaded_at"].dataType)
        batches.append(remaining.filter(F.col("loaded_at") < cutoff))
        remaining = remaining.filter(F.col("loaded_at") >= cutoff)
    return [*batches, remaining]
