"""Range joins that match each fact to the intervals with the same key that contain its date.

Intervals run from ``first_day`` through ``last_day`` inclusive and use the same key column names as
the facts. Null keys, null bounds and reversed bounds match nothing.

A plain join compares every fact of a key with every interval of that key, in one task. Here the
calendar is divided into blocks of 128 days, counted back from the latest fact, and the block
becomes part of the join key:

* Intervals are split across the blocks that contain facts. All others are dropped at the scan.
* Within a block, an interval's days are encoded as a bitmap of two longs. Any number of intervals
  is therefore aggregated to a bounded size before the shuffle, and facts join only that aggregate.
* Facts with hot keys are salted (see :mod:`gapsight.operators.skew`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapsight.functions.predicates import all_not_null, is_in_date_range, is_true
from gapsight.operators.lookup import Lookup
from gapsight.operators.pruning import prune_by_keys
from gapsight.operators.skew import HotKeys, grid_join, scan_keys, salted_join
from gapsight.operators.stretches import split_into_disjoint_ranges

FIRST_DAY, LAST_DAY = "first_day", "last_day"

# Keys with more intervals than this are joined separately, capping failed comparisons per fact.
CROWDED_INTERVALS = 32

BLOCK_DAYS = 128
_WORD_DAYS = 64

# An interval segment covers offsets _FROM through _TO of its _BLOCK; offset 0 is the latest day.
_BLOCK, _FROM, _TO = "_block", "_from", "_to"


@dataclass(frozen=True)
class FactStats:
    """Statistics for a fact table: its row count, distinct dates and hot keys.

    ``days`` holds the sorted values of the column ``day`` as days since the Unix epoch. The stats
    also apply to any table derived from the facts by filtering, grouping or joining, as long as no
    new dates appear. Compute them on the cheapest form of the facts and reuse them.
    """

    rows: int
    day: str
    days: Sequence[int]
    hot_keys: Mapping[tuple[str, ...], HotKeys]

    def hot(self, keys: Sequence[str]) -> HotKeys:
        """Return the hot keys for one of the profiled key sets."""
        return self.hot_keys[tuple(keys)]

    def earliest(self) -> Column:
        """Return the earliest fact date."""
        return F.date_from_unix_date(F.lit(self.days[0]))

    def latest(self) -> Column:
        """Return the latest fact date."""
        return F.date_from_unix_date(F.lit(self.days[-1]))

    def age(self, day: str) -> Column:
        """Return the number of days from the column ``day`` to the latest fact date."""
        return F.datediff(self.latest(), day)

    @property
    def greatest_age(self) -> int:
        """The age of the earliest fact, in days."""
        return self.days[-1] - self.days[0]

    def blocks(self, block_days: int) -> list[int]:
        """Return the sorted indexes of the blocks that contain facts."""
        return sorted({(self.days[-1] - day) // block_days for day in self.days})


def compute_fact_stats(
    facts: DataFrame, day: str, *key_sets: Sequence[str]
) -> FactStats:
    """Compute statistics for ``facts`` in one pass over the date and key columns.

    The result size is bounded by the number of distinct dates and of keys that can be hot.
    """
    hot_keys, summary = scan_keys(facts, key_sets, days=F.unix_date(day))
    days = sorted(summary["days"]) or [0]
    return FactStats(
        summary["rows"], day, days, {keys.columns: keys for keys in hot_keys}
    )


def prune_intervals(
    intervals: DataFrame, facts: DataFrame, keys: Sequence[str], stats: FactStats
) -> DataFrame:
    """Drop intervals that cannot match any of the ``facts``. Most useful when facts are few."""
    return prune_by_keys(
        _filter_valid_intervals(intervals, keys, stats), facts, keys, stats.rows
    )


def interval_join(
    facts: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    stats: FactStats,
    how: str = "left",
    *,
    guard: Column | None = None,
    block_days: int = BLOCK_DAYS,
) -> DataFrame:
    """Join each fact to every interval containing its date. Duplicates on either side multiply.

    ``how`` is ``"left"`` or ``"inner"``. A fact for which ``guard`` is not true matches nothing.
    Raising ``block_days`` splits long intervals into fewer segments, which helps if the facts span
    years. Intervals are counted per key up front. Regardless of skew in either table, the work per
    key is linear in its input rows and matches.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"an interval join is 'left' or 'inner', not {how!r}")
    is_eligible = F.lit(True) if guard is None else is_true(guard)
    intervals = _filter_valid_intervals(intervals, keys, stats)
    key_hash = F.xxhash64(*keys).alias("_key")
    counts = intervals.groupBy(key_hash).agg(F.count("*").alias("_intervals"))
    hot_interval_keys = Lookup(counts.filter(F.col("_intervals") > CROWDED_INTERVALS))

    def exclude_hot_keys(df: DataFrame) -> DataFrame:
        if not hot_interval_keys:
            return df
        return hot_interval_keys.join(
            df.select("*", key_hash), ["_key"], "left_anti"
        ).drop("_key")

    pairs = salted_join(
        _with_block(exclude_hot_keys(facts), stats, block_days),
        _split_into_blocks(exclude_hot_keys(intervals), keys, stats, block_days).drop(
            _FROM, _TO
        ),
        [*keys, _BLOCK],
        how,
        left_hot=stats.hot(keys),
        condition=is_in_date_range(FIRST_DAY, LAST_DAY, stats.day) & is_eligible,
    ).drop(_BLOCK)
    if not hot_interval_keys:
        return pairs

    facts = hot_interval_keys.join(facts.select("*", key_hash), ["_key"], "inner")
    intervals = hot_interval_keys.join(
        intervals.select("*", key_hash), ["_key"], "left_semi"
    )
    segments = _split_into_blocks(intervals, keys, stats, block_days).drop(_FROM, _TO)
    eligible_facts = _with_block(facts.filter(is_eligible), stats, block_days)
    pairs = pairs.unionByName(
        _join_hot_keys_by_day(eligible_facts, segments, keys, stats.day)
    )
    if how == "inner":
        return pairs
    unmatched = _filter_unmatched_facts(
        facts.drop("_key", "_intervals"), intervals, keys, stats, is_eligible
    )
    return pairs.unionByName(unmatched, allowMissingColumns=True)


def uncovered_join(
    facts: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    stats: FactStats,
    id_col: str,
) -> DataFrame:
    """Return the rows of a left :func:`interval_join` whose ``id_col`` is null.

    These are the unmatched facts and, unlike in an anti join, the matches with an interval whose
    id is null. Matches that would be filtered out are never generated.
    """
    null_id_intervals = intervals.filter(F.col(id_col).isNull())
    pairs = interval_join(facts, null_id_intervals, keys, stats, "inner")
    unmatched = _filter_unmatched_facts(facts, intervals, keys, stats, F.lit(True))
    return pairs.unionByName(unmatched, allowMissingColumns=True)


def join_distinct_matches(
    facts: DataFrame, intervals: DataFrame, keys: Sequence[str], stats: FactStats
) -> DataFrame:
    """Left join each fact to the distinct payloads of the intervals that contain its date.

    The payload is all columns of ``intervals`` other than keys and bounds. Intervals with equal
    payloads are merged before the join, however many there are.
    """
    bitmaps = (
        _split_into_blocks(intervals, keys, stats)
        .groupBy(*intervals.drop(FIRST_DAY, LAST_DAY).columns, _BLOCK)
        .agg(F.array(*map(F.bit_or, _build_day_bitmap(stats))).alias("_days"))
    )
    contains_day = _bitmap_contains_day("_days", stats)
    return _join_by_block(facts, bitmaps, keys, stats, contains_day).drop("_days")


def with_match_flags(
    facts: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    stats: FactStats,
    flags: Mapping[str, Column],
) -> DataFrame:
    """Add a column per entry in ``flags``, true if any matching interval meets its condition.

    Every fact appears once, and the new columns are never null.
    """
    words = _build_day_bitmap(stats)
    masks = [
        F.array(*(F.bit_or(F.when(condition, word)) for word in words)).alias(name)
        for name, condition in flags.items()
    ]
    bitmaps = (
        _split_into_blocks(intervals, keys, stats).groupBy(*keys, _BLOCK).agg(*masks)
    )
    return _join_by_block(facts, bitmaps, keys, stats).withColumns(
        {name: is_true(_bitmap_contains_day(name, stats)) for name in flags}
    )


def with_min_value(
    facts: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    stats: FactStats,
    value_col: str,
    count_col: str | None = None,
) -> DataFrame:
    """Add the minimum non-null ``value_col`` across each fact's matching intervals, or null.

    Every fact appears once. ``count_col`` names an extra column for the number of those intervals.
    """
    segments = _split_into_blocks(intervals, keys, stats)
    if len(stats.days) == 1:
        # All segments cover the same single day, so grouping is enough to remove overlaps.
        disjoint_ranges = segments.groupBy(*keys, _BLOCK, _FROM, _TO).agg(
            F.min(value_col).alias(value_col), F.count("*").alias("_count")
        )
    else:
        disjoint_ranges = split_into_disjoint_ranges(
            segments, [*keys, _BLOCK], _FROM, _TO, value_col, "_count"
        )

    contains_day = _day_offset_in_block(stats).between(F.col(_FROM), F.col(_TO))
    joined = _join_by_block(facts, disjoint_ranges, keys, stats, contains_day)
    if count_col:
        joined = joined.withColumn(count_col, F.zeroifnull("_count"))
    return joined.drop(_FROM, _TO, "_count")


def _join_hot_keys_by_day(
    facts: DataFrame, segments: DataFrame, keys: Sequence[str], day: str
) -> DataFrame:
    """Return the matches for keys with more than ``CROWDED_INTERVALS`` intervals.

    Intervals are first joined to the distinct fact dates of their key. The facts are then
    equi-joined on the date, so every generated pair belongs to the result.
    """
    day_keys = ["_key", "_intervals", _BLOCK, day]
    fact_days = Lookup(facts.groupBy(*day_keys).agg(F.count("*").alias("_facts")))
    day_matches = fact_days.join(segments, ["_key", _BLOCK], "inner").filter(
        is_in_date_range(FIRST_DAY, LAST_DAY, day)
    )
    sides = (
        side.drop("_key", _BLOCK)
        for side in (fact_days.join(facts, day_keys, "inner"), day_matches)
    )
    return grid_join(*sides, [*keys, day], "_facts", "_intervals")


def _filter_unmatched_facts(
    facts: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    stats: FactStats,
    is_eligible: Column,
) -> DataFrame:
    flagged = with_match_flags(facts, intervals, keys, stats, {"_matched": F.lit(True)})
    return flagged.filter(~(F.col("_matched") & is_eligible)).drop("_matched")


def _block_index(age: Column, block_days: int) -> Column:
    return F.floor(age / block_days).cast("int")


def _with_block(facts: DataFrame, stats: FactStats, block_days: int) -> DataFrame:
    """Add each fact's block. A fact outside ``stats`` fails the job: its intervals were pruned."""
    age = stats.age(stats.day)
    blocks_sql = ", ".join(map(str, stats.blocks(block_days)))
    is_in_range = age.between(0, stats.greatest_age) & F.expr(
        f"{_BLOCK} IN ({blocks_sql})"
    )
    error = F.raise_error(f"a {stats.day} lies outside the measured footprint")
    return facts.withColumn(_BLOCK, _block_index(age, block_days)).withColumn(
        _BLOCK, F.when(~is_in_range, error).otherwise(F.col(_BLOCK))
    )


def _day_offset_in_block(stats: FactStats) -> Column:
    return stats.age(stats.day) % BLOCK_DAYS


def _filter_valid_intervals(
    intervals: DataFrame, keys: Sequence[str], stats: FactStats
) -> DataFrame:
    """Keep valid intervals that overlap the fact date range. The filter is pushed down to scans."""
    first, last = F.col(FIRST_DAY), F.col(LAST_DAY)
    overlaps_facts = (first <= stats.latest()) & (last >= stats.earliest())
    return intervals.filter(all_not_null(*keys) & (first <= last) & overlaps_facts)


def _split_into_blocks(
    intervals: DataFrame,
    keys: Sequence[str],
    stats: FactStats,
    block_days: int = BLOCK_DAYS,
) -> DataFrame:
    """Explode each valid interval into one row per overlapping block that contains facts."""
    blocks = stats.blocks(block_days)
    blocks_sql = ", ".join(map(str, blocks))
    min_age = F.greatest(stats.age(LAST_DAY), F.lit(0))
    max_age = F.least(stats.age(FIRST_DAY), F.lit(stats.greatest_age))
    min_block = _block_index(min_age, block_days)
    max_block = _block_index(max_age, block_days)
    # Exploding the shorter of the two arrays keeps sentinel dates such as 1900-01-01 cheap.
    candidates = F.when(
        max_block - min_block < len(blocks), F.sequence(min_block, max_block)
    )
    candidates = candidates.otherwise(F.expr(f"array({blocks_sql})"))

    block_start = F.col(_BLOCK) * block_days
    offsets = {
        _FROM: F.greatest(min_age - block_start, F.lit(0)),
        _TO: F.least(max_age - block_start, F.lit(block_days - 1)),
    }
    return (
        _filter_valid_intervals(intervals, keys, stats)
        .withColumn(_BLOCK, F.explode(candidates))
        .filter(
            F.col(_BLOCK).between(min_block, max_block)
            & F.expr(f"{_BLOCK} IN ({blocks_sql})")
        )
        .withColumns(offsets)
    )


def _build_day_bitmap(stats: FactStats) -> list[Column]:
    """Build 64-bit words with one bit set per day of an interval segment; null stands for 0."""
    num_bits = min(stats.greatest_age + 1, BLOCK_DAYS)
    words = []
    for low in range(0, num_bits, _WORD_DAYS):
        high = low + _WORD_DAYS - 1
        from_mask = f"shiftleft(-1L, greatest({_FROM} - {low}, 0))"
        to_mask = f"shiftrightunsigned(-1L, greatest({high} - {_TO}, 0))"
        words.append(
            F.expr(
                f"IF({_FROM} <= {high} AND {_TO} >= {low}, {from_mask} & {to_mask}, NULL)"
            )
        )
    return words


def _bitmap_contains_day(bitmap_col: str, stats: FactStats) -> Column:
    """Check whether the bit for the fact's date is set in ``bitmap_col``, an array of longs."""
    offset = _day_offset_in_block(stats)
    word = F.get(bitmap_col, _block_index(offset, _WORD_DAYS))
    return F.getbit(word, offset % _WORD_DAYS) == 1


def _join_by_block(
    facts: DataFrame,
    aggregates: DataFrame,
    keys: Sequence[str],
    stats: FactStats,
    condition: Column | None = None,
) -> DataFrame:
    return salted_join(
        _with_block(facts, stats, BLOCK_DAYS),
        aggregates,
        [*keys, _BLOCK],
        "left",
        left_hot=stats.hot(keys),
        condition=condition,
    ).drop(_BLOCK)
