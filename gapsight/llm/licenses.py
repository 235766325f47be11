"""Detect licence notices by Dice similarity of word bigrams, using only built-in Spark functions.

A notice may start and end anywhere, so templates are compared with word spans that can cross line,
sentence and paragraph boundaries. Three bounds prune nearly all comparisons without false
negatives. A span can reach coefficient ``t`` against a template of ``n`` bigrams only if it has at
most ``n * (2 - t) / t`` bigrams. It must contain a fraction ``t / (2 - t)`` of the template's
bigrams, and therefore at least one of a subset used as a prefilter. Finally, a first or last bigram
cannot improve the score if it is repeated in the span or absent from the template.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.llm.license_templates import TEMPLATES

MIN_DICE = 0.8

_WORD = r"[\p{L}\p{N}]+"
_WORD_SEPARATOR = r"[^\p{L}\p{N}]+"
_SENTENCE_BREAK = r"\R|(?<=[.!?;])\s"

_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Scan each row's full ``text`` for ``templates``, given as (licence, notice) pairs.

    Returns ``doc_id``, the best-matching ``license``, its ``dice`` coefficient, and the sorted
    ``licenses`` of all detected notices. Matches below ``min_dice`` are discarded, and ties are
    broken alphabetically. Matching ignores case, punctuation and line wrapping, and treats
    "licence" and "license" as equal.

    A span with fewer bigrams than the template is padded up to that size from the rest of its first
    and last sentence or line, so it cannot match by stopping short of another licence's name.
    Overlapping spans count as one notice, assigned to the template that maximizes shared bigrams
    minus missing and extra ones. This avoids mistaking a notice for a shorter one it contains.

    Each input row produces one output row, regardless of its id. Null, empty and unmatched texts
    get a null ``license`` and ``dice`` and empty ``licenses``. Other columns are ignored. No
    shuffle is required.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    min_coverage = min_dice / (2 - min_dice) * (1 - _EPSILON)
    normalized_templates = _normalize_templates(docs.sparkSession, templates)
    template_array = F.from_json(
        F.lit(json.dumps(normalized_templates)),
        "array<struct<license: string, bigrams: array<string>>>",
    )
    prefilter = _build_prefilter_pattern(
        [template["bigrams"] for template in normalized_templates], min_coverage
    )

    def filter_candidate_templates(shared_bigrams: Column) -> Column:
        def has_min_coverage(template: Column) -> Column:
            bigrams = template["bigrams"]
            return F.size(
                F.array_intersect(bigrams, shared_bigrams)
            ) >= min_coverage * F.size(bigrams)

        return F.when(
            F.size(shared_bigrams) > 0, F.filter(template_array, has_min_coverage)
        ).otherwise(F.array())

    text = _normalize_text(F.col("text"))
    candidate_sentences = F.when(
        text.rlike(prefilter), F.split(text, _SENTENCE_BREAK)
    ).otherwise(F.array())
    sentences_df = docs.select(
        "doc_id", _evaluate_once(sentences=F.transform(candidate_sentences, _words))
    )

    sentence_indices = F.transform(
        "sentences", lambda words, i: F.array_repeat(i, F.size(words))
    )
    text_features = _evaluate_once(
        bigrams=_let(F.flatten("sentences"), _bigram_sequence),
        sentence_of_word=F.flatten(sentence_indices),
        sentence_bigrams=F.transform("sentences", _distinct_bigrams),
    )
    shared_bigrams = F.array_intersect(
        "bigrams", F.array_distinct(F.flatten(template_array["bigrams"]))
    )
    return (
        sentences_df.select("doc_id", text_features)
        .select(
            "*",
            _evaluate_once(templates=_let(shared_bigrams, filter_candidate_templates)),
        )
        .select(
            "doc_id",
            _evaluate_once(matches=_find_template_matches(min_dice, min_coverage)),
        )
        .select(
            "doc_id",
            F.inline(
                F.transform(F.array(_select_non_overlapping_licenses()), _build_summary)
            ),
        )
    )


def _find_template_matches(min_dice: float, min_coverage: float) -> Column:
    """Find the best span for each start position in ``bigrams`` and each of ``templates``."""
    bigrams = F.col("bigrams")

    def match_at_position(start: Column, end: Column) -> Column:
        def match_templates(span: Column, distinct_bigrams: Column) -> Column:
            def match_template(template: Column) -> Column:
                best_match = _find_best_match(
                    template, start, span, distinct_bigrams, min_dice, min_coverage
                )
                return F.when(
                    F.array_contains(template["bigrams"], span[0]), best_match
                )

            return F.array_compact(F.transform("templates", match_template))

        return _let(
            F.slice(bigrams, start + 1, end - start),
            lambda span: _let(
                F.array_distinct(span), lambda distinct: match_templates(span, distinct)
            ),
        )

    # End each span before its first bigram recurs, so repeated notices cost no more than others.
    def match_at_positions(positions: Column) -> Column:
        def match_until_next(start: Column, i: Column) -> Column:
            return match_at_position(
                start, F.coalesce(F.get(positions, i + 1), F.size(bigrams))
            )

        return F.flatten(F.transform(positions, match_until_next))

    def match_from_bigrams(start_bigrams: Column) -> Column:
        def group_by_bigram(positions: Column) -> Column:
            return F.transform(
                start_bigrams,
                lambda bigram: F.filter(positions, lambda pos: bigrams[pos] == bigram),
            )

        return F.flatten(
            F.transform(
                _let(_find_positions(bigrams, start_bigrams), group_by_bigram),
                match_at_positions,
            )
        )

    return _let(
        F.array_intersect(bigrams, F.flatten("templates.bigrams")), match_from_bigrams
    )


def _find_best_match(
    template: Column,
    start: Column,
    span: Column,
    distinct_bigrams: Column,
    min_dice: float,
    min_coverage: float,
) -> Column:
    """Return the best match, if any, among the prefixes of the bigram ``span`` at ``start``.

    ``distinct_bigrams`` lists the span's bigrams in order of first occurrence.
    """
    template_size = F.size(template["bigrams"])

    def get_sentence_bigrams(word_index: Column) -> Column:
        return F.slice(
            F.col("sentence_bigrams")[F.col("sentence_of_word")[word_index]],
            1,
            template_size,
        )

    def score_prefix(end_position: Column, i: Column) -> Column:
        num_distinct, num_shared = end_position + 1, i + 1

        def build_match(length: Column, padding: Column) -> Column:
            dice = 2 * num_shared / (num_distinct + padding + template_size)
            num_missing = template_size - num_shared
            num_extra = length + padding - num_shared
            match = F.struct(
                (-dice).alias("loss"),
                template["license"].alias("license"),
                start.alias("first"),
                length.alias("length"),
                (num_missing + num_extra - num_shared).alias("misfit"),
            )
            return F.when(dice >= min_dice, match)

        def build_padded_match(length: Column) -> Column:
            context = F.concat(
                get_sentence_bigrams(start), get_sentence_bigrams(start + length)
            )
            size_with_context = F.size(
                F.array_union(F.slice(distinct_bigrams, 1, num_distinct), context)
            )
            padding = F.greatest(
                F.least(size_with_context, template_size) - num_distinct, F.lit(0)
            )
            return _let(padding, lambda count: build_match(length, count))

        length = F.array_position(span, distinct_bigrams[end_position]).cast("int")
        return F.when(
            2 * num_shared / (num_distinct + template_size) >= min_dice,
            _let(length, build_padded_match),
        )

    max_distinct = F.least(template_size / min_coverage, F.size(distinct_bigrams)).cast(
        "int"
    )
    end_positions = _find_positions(
        F.slice(distinct_bigrams, 1, max_distinct), template["bigrams"]
    )
    return F.array_min(F.transform(end_positions, score_prefix))


def _select_non_overlapping_licenses() -> Column:
    """Greedily select non-overlapping ``matches``, best first, and return their licences."""

    def build_state(mask: Column, licenses: Column) -> Column:
        return F.struct(mask.alias("taken"), licenses.alias("licenses"))

    def build_mask(flag: str, length: Column) -> Column:
        return F.repeat(F.lit(flag), length).cast("binary")

    def add_if_disjoint(acc: Column, match: Column) -> Column:
        start = match["first"] + 1
        length = match["length"]
        is_disjoint = F.substring(acc["taken"], start, length) == build_mask(
            "0", length
        )
        mask = F.overlay(acc["taken"], build_mask("1", length), start)
        licenses = F.array_union(acc["licenses"], F.array(match["license"]))
        return F.when(is_disjoint, build_state(mask, licenses)).otherwise(acc)

    max_end = F.array_max(
        F.transform("matches", lambda match: match["first"] + match["length"])
    )
    initial_state = build_state(
        build_mask("0", max_end), F.array().cast("array<string>")
    )
    keyed_matches = F.transform(
        "matches", lambda match: F.struct(match["misfit"], match.alias("match"))
    )
    return F.aggregate(
        F.sort_array(keyed_matches)["match"], initial_state, add_if_disjoint
    )["licenses"]


def _build_summary(licenses: Column) -> Column:
    selected_matches = F.filter(
        "matches", lambda match: F.array_contains(licenses, match["license"])
    )
    best_match = F.array_min(selected_matches)
    return F.struct(
        best_match["license"].alias("license"),
        (-best_match["loss"]).alias("dice"),
        F.array_sort(licenses).alias("licenses"),
    )


def _evaluate_once(**columns: Column) -> Column:
    """Wrap the named ``columns`` in a generator so Spark evaluates them once for all references."""
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _normalize_text(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def _bigram_sequence(words: Column) -> Column:
    bigrams = F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )
    return F.array_compact(bigrams)


def _distinct_bigrams(words: Column) -> Column:
    return F.array_distinct(_bigram_sequence(words))


def _find_positions(values: Column, targets: Column) -> Column:
    """Return the zero-based positions of the ``values`` that appear in ``targets``."""
    positions = F.transform(
        values, lambda value, i: F.when(F.array_contains(targets, value), i)
    )
    return F.array_compact(positions)


def _normalize_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Extract each template's bigrams with the same expressions used for document text."""
    template_array = F.from_json(
        F.lit(json.dumps(list(templates))), "array<array<string>>"
    )
    pairs_df = spark.range(1, numPartitions=1).select(
        F.explode(template_array).alias("pair")
    )
    bigrams = _let(_words(_normalize_text(F.col("pair")[1])), _distinct_bigrams)
    rows = pairs_df.select(
        F.col("pair")[0].alias("license"), bigrams.alias("bigrams")
    ).collect()
    return [row.asDict() for row in rows if row.bigrams]


def _build_prefilter_pattern(
    templates: Sequence[Sequence[str]], min_coverage: float
) -> str:
    """Build a regex matching every text that contains ``min_coverage`` of any template's bigrams.

    For each template, it includes one more bigram than such a text can be missing, choosing the
    longest because they tend to be the rarest. Alternatives are grouped by first letter so that
    few are tried at each word.
    """
    prefilter_bigrams = set()
    for bigrams in templates:
        max_missing = len(bigrams) - math.ceil(min_coverage * len(bigrams))
        prefilter_bigrams.update(
            sorted(bigrams, key=len, reverse=True)[: max_missing + 1]
        )
    alternatives = (
        f"{letter}(?:{'|'.join(bigram[1:] for bigram in group)})"
        for letter, group in groupby(
            sorted(prefilter_bigrams), key=lambda bigram: bigram[0]
        )
    )
    return f"(?<![a-z])(?:{'|'.join(alternatives)})".replace(" ", _WORD_SEPARATOR)
