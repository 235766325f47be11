"""Test suffix sorting against sorted(), and substring deduplication against a brute-force scan."""

import hashlib
import os
import random
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from gapsight.llm import queries
from gapsight.llm.suffix_array import build_lcp_array, build_suffix_array
from gapsight.llm.suffix_dedup import drop_repeated_passages, remove_repeats
from gapsight.operators import lookup
from gapsight.storage.scratch import materialize
from tests.llm.support import make_documents_df, prose, with_clashing_columns
from tests.support import make_df, sort_rows, get_query_plan, collect_sorted


def brute_force_dedup(rows, window_size=50):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - window_size + 1):
            min_doc_id_by_window.setdefault(data[start : start + window_size], doc_id)

    expected = []
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1 if doc_id is not None else 0):
            if min_doc_id_by_window[data[start : start + window_size]] < doc_id:
                duplicate_mask[start : start + window_size] = b"\x01" * window_size
        spans = [match.span() for match in re.finditer(b"\x01+", duplicate_mask)]
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        expected.append((doc_id, len(data), spans, retained))
    return sort_rows(expected)


def collect_dedup_results(result_df):
    rows = result_df.collect()
    return sort_rows(
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


def make_corpus():
    rng = random.Random(5)
    digits = "".join(map(str, range(100)))
    shared_line = prose(rng, 14)
    long_text = prose(rng, 25_000)
    texts = [
        None,
        "",
        "short",
        "short",
        f"a{digits[:49]}a",
        f"b{digits[:49]}b",
        digits[100:150],
    ]
    texts += [
        f"c{digits[100:150]}c",
        digits[100:125],
        digits[125:150],
        "\0" * 70,
        "\0" * 51 + "x",
    ]
    texts += [
        "a" * 9_000,
        "b" + "a" * 60,
        "ab" * 5_000,
        "ba" * 40,
        prose(rng, 20) * 3,
        long_text,
        long_text,
    ]
    texts += [
        f"{prose(rng, rng.randint(0, 9))}\n{shared_line}\n{prose(rng, 5)}"
        for _ in range(200)
    ]
    for _ in range(60):
        starts = (rng.randrange(len(long_text)) for _ in range(3))
        texts.append(
            "é".join(
                long_text[start : start + rng.randint(30, 300)] for start in starts
            )
        )
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    duplicate_id_rows = [
        (rows[40][0], text)
        for text in (long_text[:300], shared_line * 2, long_text, "short")
    ]
    return [*rows, rows[30], (None, long_text[:200]), *duplicate_id_rows]


@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from(b"\x00ab\xff"), max_size=200).map(bytes)
)
def test_suffix_and_lcp_arrays_match_brute_force(data):
    depth = 6
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8), depth)
    prefixes = [
        data[start : start + depth].ljust(depth, b"\x00") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(data)))
    assert prefixes == sorted(prefixes)

    suffix_array = suffix_array[suffix_array + depth <= len(data)]
    windows = [data[start : start + depth] for start in suffix_array]
    expected = [len(os.path.commonprefix(pair)) for pair in zip(windows, windows[1:])]
    assert (
        build_lcp_array(np.frombuffer(data, np.uint8), suffix_array, depth).tolist()
        == expected
    )


def test_removed_spans_match_brute_force(spark):
    rows = make_corpus()
    assert collect_dedup_results(
        remove_repeats(make_documents_df(spark, rows))
    ) == brute_force_dedup(rows)


def test_text_is_scanned_and_shuffled_once_across_three_joins(spark, shuffled_joins):
    result_df = remove_repeats(materialize(make_documents_df(spark, make_corpus())))
    result_df.collect()
    executed_plan = get_query_plan(result_df).partition("Initial Plan")[0]
    assert len(re.findall(r"FileScan parquet \[[^]]*text#", executed_plan)) == 1
    assert len(re.findall(r"ReusedExchange \[[^]]*text#", executed_plan)) == 2


def test_matches_brute_force_with_custom_window_and_shuffled_lookups(
    spark, shuffled_joins, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", -1)
    rows = make_corpus()
    assert collect_dedup_results(
        remove_repeats(make_documents_df(spark, rows, 8), 21)
    ) == brute_force_dedup(rows, 21)


def test_passage_removal_preserves_character_boundaries_and_schema(spark):
    shared_text = "x" * 49
    rows = [
        (1, f"{shared_text}é", 50),
        (2, f"<{shared_text}è>", 52),
        (3, None, 7),
        (None, "", None),
    ]
    docs_df = with_clashing_columns(
        make_df(spark, "doc_id int, text string, n_chars long", rows)
    )
    deduped_df = drop_repeated_passages(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted(deduped_df, "doc_id", "text", "n_chars") == [
        rows[0],
        (2, "<>", 2),
        *rows[2:],
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).isEmpty()


def test_query_hashes_retained_bytes(spark, small_dir):
    rows = collect_sorted(
        queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted(queries.suffix_array_dedup(spark, small_dir)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in brute_force_dedup(rows)
    ]
