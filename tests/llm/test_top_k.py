"""Tests that compare M-tree top-k search with a brute-force baseline."""

import math

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gapsight.llm import queries
from gapsight.llm.mtree import NO_SCORE, MTree
from gapsight.llm.top_k import quantize, top_k_search
from tests.llm.support import with_clashing_columns
from tests.support import make_df, collect_sorted


def brute_force_top_k(vectors, query_ids, k):
    expected = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(x * y for x, y in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        ranked = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked, 1)
        ]
    return expected


def search_top_k(tree, vectors, query_ids, k):
    results = zip(query_ids, *tree.search(np.array(query_ids), vectors[query_ids], k))
    return [
        (query_id, rank, vec_id, score)
        for query_id, vec_ids, scores in results
        for rank, (vec_id, score) in enumerate(
            zip(vec_ids.tolist(), scores.tolist()), 1
        )
        if score != NO_SCORE
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*[st.integers(-3, 3) | st.integers(-(2**30), 2**30)] * 3), min_size=1
    ),
    st.integers(1, 6),
)
def test_mtree_returns_top_k_and_breaks_ties_by_id(rows, k):
    vectors = np.array(rows * 3)
    ids = list(range(3 * len(rows)))
    tree = MTree(np.array(ids), vectors, page_entries=3)
    assert search_top_k(tree, vectors, ids, k) == brute_force_top_k(
        dict(enumerate(rows * 3)), ids, k
    )


def test_bounds_prune_most_candidates_on_clustered_vectors():
    rng = np.random.default_rng(3)
    vectors = (
        rng.normal(size=(40, 8)).repeat(100, axis=0) * 500
        + rng.normal(size=(4_000, 8)) * 9
    )
    vectors = vectors.astype(np.int64)
    tree = MTree(np.arange(4_000), vectors, page_entries=16)
    assert search_top_k(tree, vectors, [7], 5) == brute_force_top_k(
        dict(enumerate(vectors.tolist())), [7], 5
    )
    assert tree.scores_computed < 1_000


@pytest.mark.parametrize(("k", "shard_rows"), [(5, 25), (500, 16_384)])
def test_sharded_search_matches_brute_force_on_edge_cases(spark, k, shard_rows):
    rng = np.random.default_rng(4)
    valid = dict(enumerate(rng.integers(-4, 5, (90, 3)).astype(float).tolist()))
    valid |= {vec_id: [1.0, 1.0, 1.0] for vec_id in range(90, 140)} | {
        140: [],
        150: [-0.3],
    }
    invalid = [None, [1.0, None], [math.nan], [-math.inf], [1e300], [2.0**40]]
    rows = [
        *valid.items(),
        (0, valid[0]),
        (None, [9.0]),
        *zip(range(160, 300, 10), invalid),
    ]
    df = make_df(spark, "vec_id long, embedding array<double>", rows)
    df = with_clashing_columns(df.withColumn("vector", quantize("embedding", 2.5)))

    result_df = top_k_search(df, df.filter("vec_id % 10 = 0"), k, shard_rows)
    quantized = {
        vec_id: [math.floor(2.5 * x) for x in vector]
        for vec_id, vector in valid.items()
    }
    assert collect_sorted(result_df) == brute_force_top_k(
        quantized, range(0, 160, 10), k
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, "vec_id long, vector array<long>", [])
    assert top_k_search(empty_df, empty_df, 3).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/embeddings.parquet").create_view("embeddings")
        expected = sorted(conn.sql(queries.BEST_INNER_PRODUCTS_SQL).fetchall())
    assert collect_sorted(queries.exact_top_k(spark, sample_dir)) == expected
