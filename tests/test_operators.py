"""Test the generic operators against brute-force reference implementations."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import combinations, groupby

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from gapsight.functions.dates import DayRange
from gapsight.operators import interval_joins as joins
from gapsight.operators import spans
from gapsight.operators.graph import connected_components, find_chain_ends
from gapsight.operators.nearest import with_nearest_intervals
from gapsight.operators.ordered import OrderedGroups
from gapsight.operators.similarity import find_one_edit_pairs
from gapsight.session import session_settings
from tests.support import day, make_df, sort_rows, collect_sorted

pytestmark = pytest.mark.usefixtures("shuffled_joins")

ONE_DAY = timedelta(days=1)
FACT_SCHEMA = "n int, k int, day date"
INTERVAL_SCHEMA = "k int, v int, first_day date, last_day date"


def generate_facts_and_intervals():
    """Generate facts and intervals around the epoch, with nulls, reversed bounds and duplicates."""
    rng = random.Random(3)
    calendar = [day("1969-08-01") + ONE_DAY * n for n in range(400)]
    facts = [
        (n, key, date)
        for n, date in enumerate([*calendar, None])
        for key in (1, 2, 3, None)
    ]
    facts += [(-1, 1, day("0001-01-01")), (-2, 2, day("1900-01-01")), *facts[:40]]
    intervals = [
        (2, 9, day("0001-01-01"), day("1969-09-01")),
        (1, 0, None, calendar[-1]),
    ]
    for start in rng.choices(calendar, k=60):
        end = start + ONE_DAY * rng.choice([-2, 0, 0, 1, 5, 5, 20, 63, 64, 130])
        intervals.append(
            (rng.choice([1, 2, 4, None]), rng.choice([1, 2, 3, None]), start, end)
        )
    return facts, intervals + intervals[-8:]


FACTS, INTERVALS = generate_facts_and_intervals()
VALID_INTERVALS = [
    row for row in INTERVALS[2:] if row[0] is not None and row[2] <= row[3]
]

# With this threshold, exactly one of the two keys with both facts and intervals counts as skewed.
MIN_INTERVALS_PER_KEY = min(
    sum(row[0] == key for row in [INTERVALS[0], *VALID_INTERVALS]) for key in (1, 2)
)


def find_enclosing_intervals(key, date, intervals=INTERVALS):
    return [
        (value, start, end)
        for interval_key, value, start, end in intervals
        if None not in (key, date, start)
        and interval_key == key
        and start <= date <= end
    ]


def min_match_value(matches):
    return min((value for value, *_ in matches if value is not None), default=None)


def find_consecutive_runs(labelled_days):
    """Return maximal runs of consecutive days with the same label, as (*label, start, end)."""
    runs = []
    for label, entries in groupby(
        sort_rows(set(labelled_days)), key=lambda entry: entry[:-1]
    ):
        indexed_days = enumerate(entry[-1] for entry in entries)
        for _, run in groupby(
            indexed_days, key=lambda pair: pair[1].toordinal() - pair[0]
        ):
            days = [date for _, date in run]
            runs.append((*label, days[0], days[-1]))
    return runs


def expand_to_days(intervals):
    return {
        (key, date) for key, _, start, end in intervals for date in DayRange(start, end)
    }


@pytest.fixture(params=["cold keys", "hot keys"])
def sides(request, spark, monkeypatch):
    """Return the leading arguments shared by all interval joins."""
    if request.param == "hot keys":
        monkeypatch.setattr("gapsight.operators.skew.MIN_HOT_ROWS", 1)
        monkeypatch.setattr(joins, "CROWDED_INTERVALS", MIN_INTERVALS_PER_KEY)
    facts_df = make_df(spark, FACT_SCHEMA, FACTS)
    fact_stats = joins.compute_fact_stats(facts_df, "day", ["k"])
    assert bool(fact_stats.hot(["k"])) == (request.param == "hot keys")
    return facts_df, make_df(spark, INTERVAL_SCHEMA, INTERVALS), ["k"], fact_stats


@pytest.fixture
def valid(spark):
    return make_df(spark, INTERVAL_SCHEMA, VALID_INTERVALS)


def reference_left_join(guard=lambda n: True):
    return sort_rows(
        (n, key, date, *match)
        for n, key, date in FACTS
        for match in (guard(n) and find_enclosing_intervals(key, date))
        or [(None, None, None)]
    )


def test_guarded_left_join(sides):
    joined_df = joins.interval_join(*sides, guard=F.col("n") < 300)
    assert collect_sorted(joined_df) == reference_left_join(lambda n: n < 300)


def test_inner_join(sides):
    expected = [row for row in reference_left_join() if row[-1] is not None]
    assert (
        collect_sorted(joins.interval_join(*sides, "inner", block_days=7)) == expected
    )


def test_uncovered_join(sides):
    expected = [row for row in reference_left_join() if row[3] is None]
    assert collect_sorted(joins.uncovered_join(*sides, "v")) == expected


def test_distinct_matches(sides):
    expected = [
        (*f, v)
        for f in FACTS
        for v in {match[0] for match in find_enclosing_intervals(*f[1:])} or [None]
    ]
    assert collect_sorted(joins.join_distinct_matches(*sides)) == sort_rows(expected)


def test_match_flags(sides):
    flagged_df = joins.with_match_flags(
        *sides, {"any": F.lit(True), "two": F.col("v") == 2}
    )
    fact_matches = [
        (fact, [match[0] for match in find_enclosing_intervals(*fact[1:])])
        for fact in FACTS
    ]
    assert collect_sorted(flagged_df) == sort_rows(
        (*fact, bool(values), 2 in values) for fact, values in fact_matches
    )


@pytest.mark.parametrize("only_day", [None, day("1970-01-20")])
def test_min_value_and_match_count(spark, only_day):
    facts = [fact for fact in FACTS if only_day in (None, fact[2])]
    facts_df = make_df(spark, FACT_SCHEMA, facts)
    intervals_df = make_df(spark, INTERVAL_SCHEMA, INTERVALS)
    fact_stats = joins.compute_fact_stats(facts_df, "day", ["k"])
    result_df = joins.with_min_value(
        facts_df, intervals_df, ["k"], fact_stats, "v", "count"
    )
    fact_matches = [(fact, find_enclosing_intervals(*fact[1:])) for fact in facts]
    assert collect_sorted(result_df) == sort_rows(
        (*fact, min_match_value(matches), len(matches))
        for fact, matches in fact_matches
    )


@pytest.mark.parametrize("unmeasured", ["1950-01-01", "2024-01-01"])
def test_fact_outside_stats_date_range_raises(spark, valid, unmeasured):
    fact_stats = joins.compute_fact_stats(
        make_df(spark, FACT_SCHEMA, FACTS), "day", ["k"]
    )
    out_of_range_df = make_df(spark, FACT_SCHEMA, [(0, 1, unmeasured)])
    with pytest.raises(PySparkException, match="outside the measured footprint"):
        joins.with_match_flags(
            out_of_range_df, valid, ["k"], fact_stats, {"any": F.lit(True)}
        ).collect()


def test_nearest_intervals(spark, valid):
    facts_df = make_df(spark, FACT_SCHEMA, FACTS)
    result_df = with_nearest_intervals(facts_df, valid.dropna(), ["k"], "day", "v")

    def find_nearest(key, date):
        candidates = [
            row
            for row in VALID_INTERVALS
            if row[0] == key and None not in (row[1], date)
        ]
        before = [(date - end, v, end) for _, v, _, end in candidates if end < date]
        after = [
            (start - date, v, start) for _, v, start, _ in candidates if start > date
        ]
        return [
            x
            for side in (before, after)
            for x in min(side, default=(0, None, None))[1:]
        ]

    columns = ("n", "k", "previous.value", "previous.day", "next.value", "next.day")
    assert collect_sorted(result_df, *columns) == sort_rows(
        (n, k, *find_nearest(k, d)) for n, k, d in FACTS
    )


def test_merge_intervals_and_find_gaps(valid):
    merged_df = spans.merge_intervals(valid, ["k"])
    covered_days = expand_to_days(VALID_INTERVALS)
    assert collect_sorted(merged_df) == find_consecutive_runs(covered_days)

    adjacent_spans = zip(
        find_consecutive_runs(covered_days), find_consecutive_runs(covered_days)[1:]
    )
    expected_gaps = [
        (a[0], a[2] + ONE_DAY, b[1] - ONE_DAY)
        for a, b in adjacent_spans
        if a[0] == b[0]
    ]
    assert (
        collect_sorted(spans.find_gaps_between_spans(merged_df, ["k"])) == expected_gaps
    )


def test_subtract_intervals(spark):
    base = VALID_INTERVALS[:25]
    excluded = [row for row in VALID_INTERVALS[25:] if row[0] != 4]
    merged_df = spans.merge_intervals(make_df(spark, INTERVAL_SCHEMA, base), ["k"])
    remaining_df = spans.subtract_intervals(
        merged_df, make_df(spark, INTERVAL_SCHEMA, excluded), ["k"]
    )
    assert collect_sorted(remaining_df) == find_consecutive_runs(
        expand_to_days(base) - expand_to_days(excluded)
    )


@pytest.mark.parametrize("edges_per_block", [1, 7, 512])
def test_min_value_timeline(valid, monkeypatch, edges_per_block):
    monkeypatch.setattr(spans, "_EDGES_PER_BLOCK", edges_per_block)
    expected = find_consecutive_runs(
        (k, min_match_value(find_enclosing_intervals(k, d, VALID_INTERVALS)), d)
        for k, d in expand_to_days(VALID_INTERVALS)
    )
    assert collect_sorted(spans.build_min_value_timeline(valid, ["k"], "v")) == expected


def test_count_per_day(valid):
    days = DayRange(day("1969-07-01"), day("1970-03-01"))
    counts_df = spans.count_per_day(valid, days, "day", {"ones": F.col("k") == 1})
    assert collect_sorted(counts_df) == [
        (date, len(find_enclosing_intervals(1, date, VALID_INTERVALS))) for date in days
    ]


def test_sliced_windows_match_native_window_functions(spark):
    df = make_df(spark, "k int, t int", [(max(t - 280, 0) // 7, t) for t in range(400)])
    groups = OrderedGroups(["k"], ["t"])
    row_filter = ~F.col("t").between(60, 190)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sliced_df = groups.sliced(df)
    assert sliced_df.filter("k = 0").drop("t").distinct().count() > 4

    is_late = F.col("t") > 20
    result_df = groups.with_previous(
        sliced_df.filter(row_filter), "previous", F.col("t")
    )
    result_df = groups.with_next(result_df, "next", F.col("t"))
    result_df = groups.with_running_count(result_df, "late", is_late)
    window = Window.partitionBy("k").orderBy("t")
    native_exprs = [
        F.lag("t").over(window),
        F.lead("t").over(window),
        F.count_if(is_late).over(window),
    ]
    expected = collect_sorted(df.filter(row_filter), "t", *native_exprs)
    assert collect_sorted(result_df, "t", "previous", "next", "late") == expected


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((5000, n) for n in range(3000, 4500)),
        (9000, 9000),
        (1, None),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]

    components = defaultdict(set)
    for src, dst in edges:
        if dst not in (src, None):
            merged = components[src] | components[dst] | {src, dst}
            components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(make_df(spark, "a int, b int", edges), "a", "b")
    assert collect_sorted(result_df) == sorted(
        (node, min(members)) for node, members in components.items()
    )


def test_find_chain_ends_handles_long_chains_and_cycles(spark):
    chain = [(0, None), *((n, n - 1) for n in range(1, 70))]
    cycle_with_tail = [
        (100, 101),
        (101, 102),
        (102, 100),
        *((n, n - 1) for n in range(103, 140)),
    ]
    nodes_df = make_df(spark, "id int, successor int", chain + cycle_with_tail)
    expected = [(n, 0, n) for n, _ in chain] + [
        (n, None, None) for n, _ in cycle_with_tail
    ]
    assert collect_sorted(find_chain_ends(nodes_df, "id", "successor")) == expected


def test_one_edit_pairs(spark):
    rng = random.Random(9)
    texts = {"".join(rng.choices("ab🔧", k=rng.randrange(6))) for _ in range(150)}
    rows = sorted((rng.choice([1, 1, 2]), text) for text in texts)
    rows += [(3, "x" * 2_000), (3, "x" * 1_999 + "y")]

    def is_one_edit_apart(a, b):
        shorter, longer = sorted((a, b), key=len)
        if len(shorter) == len(longer):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    expected = [
        (k, a, b)
        for (k, a), (j, b) in combinations(rows, 2)
        if k == j and is_one_edit_apart(a, b)
    ]
    pairs_df = find_one_edit_pairs(
        make_df(spark, "k int, text string", rows), ["k"], "text"
    )
    assert collect_sorted(pairs_df, "a.k", "a.text", "b.text") == expected
