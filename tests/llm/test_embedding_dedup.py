"""Test embedding near-deduplication against brute-force pairwise cosine similarity."""

import math
from itertools import combinations

import numpy as np
import pytest

from gapsight.llm import queries
from gapsight.llm.embedding_dedup import HyperplaneLSH, find_near_duplicate_vectors
from tests.llm.support import compute_degrees_and_components, with_clashing_columns
from tests.support import make_df, sort_rows, collect_sorted


def embeddings(spark, rows):
    df = make_df(spark, "vec_id long, embedding array<double>, label int", rows)
    return with_clashing_columns(df)


def brute_force_dedup(rows):
    def normalize(vector):
        is_valid = (
            vector
            and None not in vector
            and any(vector)
            and all(map(math.isfinite, vector))
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else None

    rows = [
        (vec_id, normalize(vector), label)
        for vec_id, vector, label in rows
        if vec_id is not None
    ]
    valid_rows = [
        (index, vector, label)
        for index, (_, vector, label) in enumerate(rows)
        if vector is not None and label is not None
    ]
    edges = [
        (i, j)
        for (i, a, label_a), (j, b, label_b) in combinations(valid_rows, 2)
        if label_a == label_b and len(a) == len(b) and a @ b >= 0.98
    ]
    ids = [vec_id for vec_id, _, _ in rows]
    nodes = zip(ids, compute_degrees_and_components(ids, edges))
    return sort_rows(
        (vec_id, degree, component, vec_id == component)
        for vec_id, (degree, component) in nodes
    )


def make_vectors():
    rng = np.random.default_rng(1)
    centroid = rng.normal(size=16)
    cluster = [
        ((centroid + rng.normal(size=16) * 0.13).tolist(), 1) for _ in range(150)
    ]
    unrelated = [(rng.normal(size=16).tolist(), n % 3) for n in range(100)]
    chain = [([math.cos(n * 0.19), math.sin(n * 0.19)], 2) for n in range(12)]
    duplicates = [(centroid.tolist(), label) for label in (1, 1, 1, 2, None, None)]
    scaled = [([1e300, 1e300, 0.0], 0), ([1e-300, 1e-300, 0.0], 0), ([1.0, 1.0], 0)]
    invalid_vectors = (
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    )
    invalid_samples = [(vector, 1) for vector in invalid_vectors] * 2
    samples = [*cluster, *unrelated, *chain, *duplicates, *scaled, *invalid_samples]
    rows = [
        (int(vec_id), *sample)
        for vec_id, sample in zip(rng.permutation(len(samples)), samples)
    ]
    return [*rows, rows[160], (None, centroid.tolist(), 1)]


@pytest.mark.parametrize("block_rows", [1_024, 10])
def test_near_duplicates_match_brute_force(spark, block_rows):
    rows = make_vectors()
    result_df = find_near_duplicate_vectors(
        embeddings(spark, rows), miss_chance=1e-9, block_rows=block_rows
    )
    assert collect_sorted(result_df) == brute_force_dedup(rows)


def test_lsh_meets_recall_target_at_similarity_threshold():
    rng = np.random.default_rng(2)
    base, orthogonal = np.moveaxis(
        np.linalg.qr(rng.normal(size=(2_000, 64, 2)))[0], 2, 0
    )
    similar = 0.98 * base + math.sqrt(1 - 0.98**2) * orthogonal
    lsh = HyperplaneLSH.sized(10**9, 0.98, 0.01)
    scopes = np.zeros(2_000, np.int64)

    def compute_collision_rate(a, b):
        return (lsh.buckets(a, scopes) == lsh.buckets(b, scopes)).any(axis=1).mean()

    assert compute_collision_rate(base, similar) >= 0.98
    assert compute_collision_rate(base, orthogonal) == 0


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, small_dir):
    rows = collect_sorted(queries.read_table(spark, small_dir, "embeddings"))
    assert collect_sorted(
        queries.embedding_near_dedup(spark, small_dir)
    ) == brute_force_dedup(rows)
