"""Merge, subtract, flatten and count date intervals.

Intervals run from ``first_day`` to ``last_day`` inclusive; both must be non-null, with
``first_day <= last_day``. No operator explodes an interval into individual days. Each aggregates
by day before sorting a key's rows, so the data a task holds per key is bounded by the number of
calendar days rather than the number of intervals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapsight.functions.dates import DayRange
from gapsight.functions.literals import literal_rows
from gapsight.functions.predicates import is_in_date_range
from gapsight.operators.interval_joins import FIRST_DAY, LAST_DAY
from gapsight.operators.skew import HotKeys, salted_join
from gapsight.operators.stretches import split_into_disjoint_ranges
from gapsight.schemas import INT, schema_of

SPAN_START = "span_start"

_EDGES_PER_BLOCK = 256


def label_spans(
    intervals: DataFrame, keys: Sequence[str], *aggregates: Column, reach: int = 1
) -> DataFrame:
    """Return one row per key and start date, labeled with the ``span_start`` of its merged span.

    Each row has the latest ``last_day`` and the ``aggregates`` of the intervals starting on that
    date. An interval belongs to a span if it starts at most ``reach`` days after the span ends.
    """
    by_start = intervals.groupBy(*keys, FIRST_DAY).agg(
        F.max(LAST_DAY).alias(LAST_DAY), *aggregates
    )
    window = Window.partitionBy(*keys).orderBy(FIRST_DAY)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    continues_span = (
        F.datediff(FIRST_DAY, F.max(LAST_DAY).over(preceding_window)) <= reach
    )
    new_span_start = F.when(continues_span, None).otherwise(F.col(FIRST_DAY))
    return by_start.withColumn(SPAN_START, new_span_start).withColumn(
        SPAN_START, F.max(SPAN_START).over(running_window)
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    *,
    reach: int = 1,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's intervals into maximal spans, summing the columns in ``sums``.

    The default ``reach`` merges overlapping and adjacent intervals.
    """
    totals = [F.sum(name).alias(name) for name in sums]
    return (
        label_spans(intervals, keys, *totals, reach=reach)
        .groupBy(*keys, F.col(SPAN_START).alias(FIRST_DAY))
        .agg(F.max(LAST_DAY).alias(LAST_DAY), *totals)
    )


def find_gaps_between_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the date ranges between each key's consecutive merged ``spans``."""
    next_start = F.lead(FIRST_DAY).over(Window.partitionBy(*keys).orderBy(FIRST_DAY))
    return (
        spans.withColumn("_next", next_start)
        .filter(F.col("_next").isNotNull())
        .select(
            *keys,
            F.date_add(LAST_DAY, 1).alias(FIRST_DAY),
            F.date_sub("_next", 1).alias(LAST_DAY),
        )
    )


def with_total_within(
    spans: DataFrame,
    daily_totals: DataFrame,
    keys: Sequence[str],
    day: str,
    amount_col: str,
) -> DataFrame:
    """Add the sum of ``amount_col`` over each span's dates, or 0 if no daily rows match.

    A key's spans must not overlap and ``daily_totals`` must have one row per key and day, so that
    both sides of the join are bounded per key by the number of calendar days.
    """
    renames = {key: f"_daily_{key}" for key in keys}
    join_conditions = [F.col(key) == F.col(alias) for key, alias in renames.items()]
    join_conditions.append(is_in_date_range(FIRST_DAY, LAST_DAY, day))
    return (
        spans.join(daily_totals.withColumnsRenamed(renames), join_conditions, "left")
        .groupBy(*spans.columns)
        .agg(F.coalesce(F.sum(amount_col), F.lit(0)).alias(amount_col))
    )


def collect_spans(spans: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Collect each key's merged ``spans`` into a sorted array.

    Merged spans are never adjacent, so a key has at most one span for every two calendar days.
    """
    sorted_spans = F.sort_array(F.collect_list(F.struct(FIRST_DAY, LAST_DAY)))
    return spans.groupBy(*keys).agg(sorted_spans.alias(name))


def subtract_intervals(
    spans: DataFrame,
    exclusions: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Subtract the intervals in ``exclusions`` from the ``spans`` with the same key.

    Each row is split into one row per maximal remaining interval and keeps its other columns.
    ``hot_keys`` describes the skew in ``spans``.
    """
    exclusions_by_key = collect_spans(
        merge_intervals(exclusions, keys), keys, "_removed"
    )
    joined = salted_join(spans, exclusions_by_key, keys, "left", left_hot=hot_keys)

    start, end = F.col(FIRST_DAY), F.col(LAST_DAY)
    overlaps = F.filter(
        "_removed", lambda x: (x[FIRST_DAY] <= end) & (x[LAST_DAY] >= start)
    )
    overlaps = F.coalesce(overlaps, F.array())
    starts = F.array_prepend(
        F.transform(overlaps, lambda x: F.date_add(x[LAST_DAY], 1)), start
    )
    ends = F.array_append(
        F.transform(overlaps, lambda x: F.date_sub(x[FIRST_DAY], 1)), end
    )
    remaining = F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias(FIRST_DAY), b.alias(LAST_DAY))
    )

    other_cols = [name for name in spans.columns if name not in (FIRST_DAY, LAST_DAY)]
    return joined.select(*other_cols, F.inline(remaining)).filter(start <= end)


def build_min_value_timeline(
    intervals: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Flatten overlapping intervals into maximal spans with the same minimum ``value_col``.

    A span's value is null if it is null in all of its intervals. The timeline is split into blocks
    that are processed independently, and adjacent segments are then merged. A first pass chooses
    the boundaries so that each block has a fixed number of distinct interval endpoints. Far-future
    end dates such as 9999-12-31 therefore add no cost.
    """
    start = F.unix_date(FIRST_DAY)
    end = F.unix_date(LAST_DAY)
    endpoints_df = intervals.select(F.explode(F.array(start, end + 1))).distinct()
    endpoints = sorted(endpoint for (endpoint,) in endpoints_df.collect())
    boundaries = sorted({*endpoints[::_EDGES_PER_BLOCK], *endpoints[-1:]})
    blocks = literal_rows(pairwise(boundaries), schema_of(_start=INT, _stop=INT))

    overlapping_blocks = F.filter(
        blocks, lambda block: (start < block["_stop"]) & (end >= block["_start"])
    )
    segments = intervals.select("*", F.inline(overlapping_blocks)).withColumns(
        {
            FIRST_DAY: F.greatest(start, "_start"),
            LAST_DAY: F.least(end, F.col("_stop") - 1),
        }
    )
    disjoint_ranges = split_into_disjoint_ranges(
        segments, [*keys, "_start"], FIRST_DAY, LAST_DAY, value_col, "_count"
    )
    date_cols = {day: F.date_from_unix_date(day) for day in (FIRST_DAY, LAST_DAY)}
    return merge_intervals(disjoint_ranges.withColumns(date_cols), [*keys, value_col])


def clip_intervals(intervals: DataFrame, days: DayRange) -> DataFrame:
    """Clip ``intervals`` to the range ``days``, dropping any that end before they start."""
    start, end = F.col(FIRST_DAY), F.col(LAST_DAY)
    return intervals.filter(
        (start <= end) & (start <= days.last) & (end >= days.first)
    ).withColumns(
        {
            FIRST_DAY: F.greatest(start, F.lit(days.first)),
            LAST_DAY: F.least(end, F.lit(days.last)),
        }
    )


def count_per_day(
    intervals: DataFrame, days: DayRange, name: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the active intervals that meet each condition on each date in ``days``.

    The result has the date column ``name`` and one count column per entry in ``conditions``,
    including zero counts. Each interval emits +1 on its first day and -1 on the day after its last.
    The running sum only processes the net deltas, one row per day.
    """
    deltas = F.array(
        F.struct(F.col(FIRST_DAY).alias(name), F.lit(1).alias("_step")),
        F.struct(F.date_add(LAST_DAY, 1).alias(name), F.lit(-1).alias("_step")),
    )
    daily_deltas = (
        clip_intervals(intervals, days)
        .select("*", F.inline(deltas))
        .select(
            name,
            *(F.when(cond, F.col("_step")).alias(c) for c, cond in conditions.items()),
        )
        .unionByName(
            days.calendar(intervals.sparkSession, name), allowMissingColumns=True
        )
        .filter(days.contains(name))
        .groupBy(name)
        .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in conditions))
    )
    running_window = Window.orderBy(name).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_deltas.select(
        name, *(F.sum(c).over(running_window).alias(c) for c in conditions)
    )
