"""Split overlapping ranges within a bounded block into disjoint segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_into_disjoint_ranges(
    ranges: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    value_col: str,
    count_col: str,
) -> DataFrame:
    """Split each key's inclusive integer ranges into disjoint segments at every range endpoint.

    Returns one row per covered segment, with the minimum non-null ``value_col`` and the count of
    the ranges covering it. ``keys`` must confine the ranges to a block with a fixed number ``n`` of
    possible endpoints. Identical ranges are aggregated first, so at most ``n * n / 2`` are held in
    memory per key, and each is scanned once for each of the at most ``n`` segments.
    """
    blocks = (
        ranges.groupBy(
            *keys, F.col(start_col).alias("start"), (F.col(end_col) + 1).alias("stop")
        )
        .agg(F.min(value_col).alias("lowest"), F.count("*").alias("ranges"))
        .groupBy(*keys)
        .agg(
            F.collect_list(F.struct("start", "stop", "lowest", "ranges")).alias(
                "_folded"
            )
        )
        .withColumn(
            "_edges", F.sort_array(F.array_union("_folded.start", "_folded.stop"))
        )
    )

    def build_segment(endpoint: Column, index: Column) -> Column:
        def summarize(active_ranges: Column) -> Column:
            count = F.aggregate(
                active_ranges, F.lit(0).cast("long"), lambda acc, r: acc + r["ranges"]
            )
            return F.struct(
                endpoint.alias(start_col),
                (F.get("_edges", index + 1) - 1).alias(end_col),
                F.array_min(active_ranges["lowest"]).alias(value_col),
                count.alias(count_col),
            )

        # Reduce each endpoint's active ranges immediately, so only one such array exists at a time.
        active_ranges = F.filter(
            "_folded", lambda r: (r["start"] <= endpoint) & (endpoint < r["stop"])
        )
        return F.transform(F.array(active_ranges), summarize)[0]

    segments = blocks.select(*keys, F.inline(F.transform("_edges", build_segment)))
    return segments.filter(F.col(count_col) > 0)
