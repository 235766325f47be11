"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from gapsight.llm import queries, token_groups
from gapsight.llm.jaccard_join import cluster_by_jaccard
from gapsight.operators import lookup
from tests.llm.support import (
    make_documents_df,
    compute_degrees_and_components,
    prose,
    words,
)
from tests.support import sort_rows, collect_sorted


def brute_force_jaccard_join(rows, shingle_size=5, min_percent=80):
    def make_shingles(text):
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        return {tuple(tokens[start : start + shingle_size]) for start in starts}

    ids, shingle_sets = zip(
        *((doc_id, make_shingles(text)) for doc_id, text in rows if doc_id is not None)
    )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a
        and b
        and 100 * (overlap := len(a & b)) >= min_percent * (len(a) + len(b) - overlap)
    ]
    nodes = zip(ids, shingle_sets, compute_degrees_and_components(ids, edges))
    return sort_rows(
        (doc_id, len(shingles), component, degree)
        for doc_id, shingles, (degree, component) in nodes
    )


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randint(0, 2)] = words(rng, rng.randint(0, 2))
    return " ".join(edited)


def make_corpus():
    rng = random.Random(4)
    numbered_words = [f"w{n}" for n in range(400)]
    passage = words(rng, 60)
    long_passage = words(rng, 30_000)
    texts = [
        None,
        "",
        " \n",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
        "É a",
        "é a",
        "a b",
    ]
    texts += [" ".join(numbered_words[:size]) for size in (14, 12, 11)]
    texts += [
        " ".join(numbered_words[start : start + 100]) for start in range(20, 300, 10)
    ]
    texts += [
        "x y " * 50,
        "x y " * 9,
        " ".join(long_passage),
        apply_random_edits(rng, long_passage, 300),
    ]
    texts += [apply_random_edits(rng, passage, rng.randint(0, 3)) for _ in range(120)]
    texts += [
        f"{prose(rng, rng.randint(1, 30))} {' '.join(passage)}" for _ in range(60)
    ]
    for _ in range(25):
        original = words(rng, rng.randint(6, 150))
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 4))
            for _ in range(rng.randint(1, 5))
        ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    return [*rows, rows[20], (None, texts[20]), (rows[30][0], prose(rng, 20))]


def test_clusters_and_link_counts_match_brute_force(spark):
    rows = make_corpus()
    assert collect_sorted(
        cluster_by_jaccard(make_documents_df(spark, rows), count_links=True)
    ) == brute_force_jaccard_join(rows)


def test_matches_brute_force_with_small_groups_custom_params_and_shuffled_lookups(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", -1)
    rows = make_corpus()
    result_df = cluster_by_jaccard(
        make_documents_df(spark, rows), 3, 65, count_links=True, group_sets=4
    )
    assert collect_sorted(result_df) == brute_force_jaccard_join(rows, 3, 65)


def test_components_stay_exact_when_connected_groups_are_not_compared(
    spark, monkeypatch
):
    rng = random.Random(6)
    original = words(rng, 100)
    variants = [
        apply_random_edits(rng, original, rng.randint(0, 2)) for _ in range(400)
    ]
    # Each outlier is too dissimilar to the original and matches only its source variant.
    outliers = [f"{text} {prose(rng, 22)}" for text in variants[:6]]
    rows = list(
        enumerate(outliers + variants + [text for _, text in make_corpus()[:41]])
    )
    comparison_counts = []
    original_links = token_groups._links

    def links_spy(groups_df, candidate_pairs_df, percent):
        comparison_counts.append(
            candidate_pairs_df.select("one", "other").distinct().count()
        )
        return original_links(groups_df, candidate_pairs_df, percent)

    monkeypatch.setattr(token_groups, "_links", links_spy)
    result_df = cluster_by_jaccard(make_documents_df(spark, rows), group_sets=4)
    assert collect_sorted(result_df) == [
        row[:3] for row in brute_force_jaccard_join(rows)
    ]
    assert sum(comparison_counts) < (len(variants) / 4) ** 2 / 4


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_jaccard(make_documents_df(spark, [])).isEmpty()


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="min_percent"):
        cluster_by_jaccard(make_documents_df(spark, []), min_percent=0)


def test_query_matches_brute_force_on_sample_data(spark, small_dir):
    rows = collect_sorted(
        queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted(queries.ngram_jaccard_join(spark, small_dir)) == [
        r[:3] for r in brute_force_jaccard_join(rows)
    ]
