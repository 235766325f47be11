"""Attribute a change in the gap rate to the few order segments that drive it.

A segment is defined by the values of one or two attributes. Its *contribution* is how much it
moved the overall rate, either because its own rate changed (``rate_effect``) or because its share
changed while its rate differs from the average (``mix_effect``). The search is greedy: it selects
the segment whose contribution deviates most significantly from that of the other records, removes
its records, and repeats until no statistically significant segment remains. Reported segments are
therefore disjoint. Together with the last row, which holds all remaining records, their
contributions sum to the total change.

There is no minimum segment size. An attribute value is pruned from pair generation only if an
upper bound shows that no subset of its records could be selected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import KEYWORD
from gapsight.functions.dates import DayRange
from gapsight.functions.text import clean_code
from gapsight.operators.lookup import Lookup
from gapsight.plans.orders import plan_state
from gapsight.plans.verdicts import classify_records
from gapsight.sources.tables import load_orders_and_contracts
from gapsight.storage.scratch import materialize, staged

EARLIER_MONTH = DayRange(date(2024, 1, 1), date(2024, 1, 31))
LATER_MONTH = DayRange(date(2024, 2, 1), date(2024, 2, 29))

MAX_SEGMENTS = 5
REMAINDER_LABEL = "all other records"

# Upper bound on the probability that a search step reports a segment when nothing has changed.
SIGNIFICANCE_LEVEL = 0.05

_CODED_ATTRIBUTES = (
    "customer_id",
    "order_item_suffix",
    "order_agreement_suffix",
    "service_unit_no",
    "plan_code",
    "original_third_party_id",
    "combined_third_party_id",
    "merchandise_code",
    "origin_code",
    "created_unit_no",
    "created_employee_no",
    "status_code",
    "provider_code",
)
_FREE_TEXT_ATTRIBUTES = ("call_type", "item_model_no", "brand_name")
_DERIVED_ATTRIBUTES = ("plan_state", "weekday")
_ATTRIBUTE_COUNT = len(_CODED_ATTRIBUTES + _FREE_TEXT_ATTRIBUTES + _DERIVED_ATTRIBUTES)
_COUNT_COLUMNS = ("records_before", "gaps_before", "records_after", "gaps_after")


@dataclass(frozen=True)
class _PeriodTotals:
    """Record and gap counts for both periods, used as the baseline for a segment's counts."""

    records_before: int
    gaps_before: int
    records_after: int
    gaps_after: int

    @property
    def records(self) -> int:
        return self.records_before + self.records_after

    @property
    def gaps(self) -> int:
        return self.gaps_before + self.gaps_after

    @property
    def rate(self) -> float:
        return self.gaps / max(self.records, 1)

    def without(self, segment: Row) -> _PeriodTotals:
        return _PeriodTotals(
            *(
                total - segment[name]
                for total, name in zip(astuple(self), _COUNT_COLUMNS)
            )
        )

    def contribution(self, counts: Sequence[Column]) -> Column:
        """Return the change in a segment's gaps above the average rate, as a share of all records."""
        records_before, gaps_before, records_after, gaps_after = counts
        excess_after = F.try_divide(
            gaps_after - records_after * self.rate, F.lit(self.records_after)
        )
        excess_before = F.try_divide(
            gaps_before - records_before * self.rate, F.lit(self.records_before)
        )
        return excess_after - excess_before


@dataclass(frozen=True)
class _SegmentScorer:
    """Scores a segment's deviation from ``rest``, the records not yet assigned to a segment.

    Under the null hypothesis, the segment's gaps and covered records are as likely to fall in the
    later period as those of ``rest``. Its *strength* is the deviation of its contribution from that
    expectation, scaled so that ``2 * exp(-strength^2 / 2)`` bounds the p-value by Hoeffding's
    inequality. The bound holds even for very small segments.
    """

    rest: _PeriodTotals
    rate: float

    def strength(self) -> Column:
        return self._strength_of(*self._kinds())

    def bound(self) -> Column:
        """Return the maximum strength of any subset of a segment's records.

        Squared strength is convex in the four counts, so the best subset includes all or none of
        each record category, and never combines categories whose effects have opposite signs.
        """
        gaps_after, covered_before, gaps_before, covered_after = categories = (
            self._kinds()
        )
        return F.greatest(
            *map(self._strength_of, categories),
            self._strength_of(gaps_after, covered_before),
            self._strength_of(gaps_before, covered_after),
        )

    def _kinds(self) -> list[tuple[Column, float, float]]:
        """Return the count, weight and period residual (observed - expected) per record category."""
        records_before, gaps_before, records_after, gaps_after = map(
            F.col, _COUNT_COLUMNS
        )
        baseline = self.rest
        p_after_given_gap = baseline.gaps_after / max(baseline.gaps, 1)
        p_after_given_covered = (baseline.records_after - baseline.gaps_after) / max(
            baseline.records - baseline.gaps, 1
        )
        return [
            (gaps_after, 1 - self.rate, 1 - p_after_given_gap),
            (records_before - gaps_before, -self.rate, -p_after_given_covered),
            (gaps_before, 1 - self.rate, -p_after_given_gap),
            (records_after - gaps_after, -self.rate, 1 - p_after_given_covered),
        ]

    @staticmethod
    def _strength_of(*categories: tuple[Column, float, float]) -> Column:
        deviation = sum(
            count * (weight * residual) for count, weight, residual in categories
        )
        scale = F.sqrt(sum(count * weight**2 for count, weight, _ in categories)) / 2
        return F.zeroifnull(F.try_divide(F.abs(deviation), scale))


def explain_rate_change(
    service_orders: DataFrame,
    product_contracts: DataFrame,
    keyword: str,
    before: DayRange,
    after: DayRange,
    segments: int = MAX_SEGMENTS,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Return up to ``segments`` drivers of the change from ``before`` to ``after``, plus a remainder.

    ``strength`` approximates a segment's unexplained contribution in standard deviations. A segment
    is reported only if it is significant at level ``alpha`` after correcting for multiple testing.
    """
    records = materialize(
        _build_labeled_records(
            service_orders, product_contracts, keyword, before, after
        )
    )
    totals = _PeriodTotals(*records.agg(*_sum_counts()).fillna(0).first())

    selected = []
    remaining = records
    remaining_totals = totals
    while len(selected) < segments and remaining_totals.records:
        best = _find_strongest_segment(
            remaining, _SegmentScorer(remaining_totals, totals.rate), alpha
        )
        if best.margin <= 0:
            break
        selected.append(best)
        remaining = remaining.filter(~_is_in_segment(best))
        remaining_totals = remaining_totals.without(best)
    return _decompose_rate_change(records, selected, totals)


def _build_labeled_records(
    service_orders: DataFrame,
    product_contracts: DataFrame,
    keyword: str,
    before: DayRange,
    after: DayRange,
) -> DataFrame:
    """Return the records of both periods, with a 0/1 indicator in each count column.

    ``labels`` holds one string per attribute, e.g. ``plan_code=Y01``; ``values`` holds their hashes.
    """
    attributes = {name: F.col(name).cast("string") for name in _CODED_ATTRIBUTES}
    attributes |= {name: clean_code(name) for name in _FREE_TEXT_ATTRIBUTES}
    attributes |= dict(
        zip(_DERIVED_ATTRIBUTES, (plan_state(), F.dayname("created_date")))
    )
    labels = [
        F.coalesce(F.concat(F.lit(f"{name}="), value), F.lit(f"{name} missing"))
        for name, value in attributes.items()
    ]
    is_after = after.contains("created_date")
    period_orders = service_orders.filter(before.contains("created_date") | is_after)
    input_columns = (
        *_CODED_ATTRIBUTES,
        *_FREE_TEXT_ATTRIBUTES,
        "plan_start_date",
        "plan_expire_date",
    )
    indicators = (
        ~is_after,
        ~is_after & F.col("is_gap"),
        is_after,
        is_after & F.col("is_gap"),
    )
    return (
        classify_records(period_orders, product_contracts, keyword, *input_columns)
        .select(
            F.monotonically_increasing_id().alias("record"),
            F.array(*labels).alias("labels"),
            *(
                indicator.cast("int").alias(name)
                for name, indicator in zip(_COUNT_COLUMNS, indicators)
            ),
        )
        .withColumn("values", F.transform("labels", lambda label: F.xxhash64(label)))
    )


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _is_in_segment(segment: Row) -> Column:
    return F.array_contains("values", segment.one) & F.array_contains(
        "values", segment.other
    )


def _find_strongest_segment(
    records: DataFrame, scorer: _SegmentScorer, alpha: float
) -> Row:
    """Return the segment of ``records`` with the largest ``margin`` over its significance threshold.

    A segment is identified by the value hashes ``one`` and ``other``, which are equal for a
    single-attribute segment. There are more candidate pairs than single values, so the
    Bonferroni-corrected threshold is higher for pairs.
    """

    def compute_margin(strength: Column, num_tests: int) -> Column:
        return strength**2 - 2 * math.log(2 * num_tests / (alpha / 2))

    def select_best(segment_counts: DataFrame, num_tests: int) -> Row | None:
        scored = segment_counts.withColumn("strength", scorer.strength())
        scored = scored.withColumn(
            "margin", compute_margin(F.col("strength"), num_tests)
        )
        return scored.orderBy(F.desc("margin"), "one", "other").first()

    exploded = records.select(
        "record", F.explode("values").alias("one"), *_COUNT_COLUMNS
    )
    with staged(exploded.groupBy("one").agg(*_sum_counts())) as counts_by_value:
        num_values = counts_by_value.count()
        best_single = select_best(
            counts_by_value.withColumn("other", F.col("one")), num_values
        )
        max_observed_pairs = scorer.rest.records * math.comb(_ATTRIBUTE_COUNT, 2)
        num_pairs = min(math.comb(num_values, 2), max_observed_pairs)
        is_candidate = compute_margin(scorer.bound(), num_pairs) > max(
            best_single.margin, 0
        )
        candidate_values = Lookup(counts_by_value.filter(is_candidate).select("one"))
    if len(candidate_values) < 2:
        return best_single

    pairs = (
        candidate_values.join(exploded, ["one"], "left_semi")
        .groupBy("record", *_COUNT_COLUMNS)
        .agg(F.sort_array(F.collect_list("one")).alias("values"))
        .select("*", F.posexplode("values").alias("position", "one"))
        .withColumn(
            "other",
            F.explode(F.slice("values", F.col("position") + 2, _ATTRIBUTE_COUNT)),
        )
    )
    best_pair = select_best(
        pairs.groupBy("one", "other").agg(*_sum_counts()), num_pairs
    )
    return (
        best_pair
        if best_pair and best_pair.margin > best_single.margin
        else best_single
    )


def _decompose_rate_change(
    records: DataFrame, selected: Sequence[Row], totals: _PeriodTotals
) -> DataFrame:
    """Assign each record to its first matching segment and compute the rate and mix effects."""

    def build_segment_name(segment: Row) -> Column:
        segment_labels = F.filter(
            "labels", lambda label: F.xxhash64(label).isin(segment.one, segment.other)
        )
        return F.array_join(segment_labels, " and ")

    def build_segment_struct(
        rank: int, name: Column | str, strength: float | None
    ) -> Column:
        segment_struct = F.struct(F.lit(rank), F.lit(name), F.lit(strength))
        return segment_struct.cast(
            "struct<rank_no: int, segment: string, strength: double>"
        )

    segment_matches = [
        F.when(
            _is_in_segment(segment),
            build_segment_struct(rank, build_segment_name(segment), segment.strength),
        )
        for rank, segment in enumerate(selected, start=1)
    ]
    assigned_segment = F.coalesce(
        *segment_matches, build_segment_struct(len(selected) + 1, REMAINDER_LABEL, None)
    )

    mean_share = (
        F.try_divide("records_before", F.lit(totals.records_before))
        + F.try_divide("records_after", F.lit(totals.records_after))
    ) / 2
    rate_effect = mean_share * F.coalesce(
        F.col("rate_after") - F.col("rate_before"), F.lit(0.0)
    )
    return (
        records.groupBy(assigned_segment.alias("owner"))
        .agg(*_sum_counts())
        .select("owner.*", *_COUNT_COLUMNS)
        .withColumn("rate_before", F.try_divide("gaps_before", "records_before"))
        .withColumn("rate_after", F.try_divide("gaps_after", "records_after"))
        .withColumn(
            "contribution",
            totals.contribution([F.col(name) for name in _COUNT_COLUMNS]),
        )
        .withColumn("rate_effect", rate_effect)
        .withColumn("mix_effect", F.col("contribution") - F.col("rate_effect"))
    )


def gap_rate_change_drivers(
    spark: SparkSession,
    data_dir: str,
    keyword: str = KEYWORD,
    before: DayRange = EARLIER_MONTH,
    after: DayRange = LATER_MONTH,
) -> DataFrame:
    """Return the order segments that drive the change in the gap rate between two months."""
    return explain_rate_change(
        *load_orders_and_contracts(spark, data_dir), keyword, before, after
    )
