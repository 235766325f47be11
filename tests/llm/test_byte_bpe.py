"""Test byte-level BPE encoding against tiktoken, and the encode/decode round trip."""

import hashlib
import random
from array import array

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gapsight.llm import queries
from gapsight.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairEncoding,
    decode_documents,
    encode_documents,
)
from tests.llm.support import make_documents_df, prose
from tests.support import make_df, sort_rows, collect_sorted


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def encoding(request, spark):
    return BytePairEncoding.load(
        spark, queries.vocabulary_path(f"{request.param}.tiktoken")
    )


def make_reference_encoder(encoding):
    ranks = {token.encode("latin-1"): rank for token, rank in encoding.ranks.items()}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return reference.encode_ordinary


@pytest.fixture(scope="module")
def expected_ids(encoding):
    return make_reference_encoder(encoding)


@settings(max_examples=300, deadline=None)
@given(
    text=st.text(st.characters(max_codepoint=0x2FF))
    | st.text("ab e's\n\t=-0日本😀  ", max_size=200)
)
def test_backtracking_encoder_matches_tiktoken(encoding, expected_ids, text):
    assert list(array("i", encoding.encode(text))) == expected_ids(text)


def test_merge_rank_takes_precedence_over_longest_match():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"bc": 256, b"ab": 257}
    assert list(array("i", BytePairEncoding(ranks).encode("abc"))) == [ord("a"), 256]


def test_edge_case_rows_round_trip(spark, encoding, expected_ids):
    rows = [
        (1, None),
        (2, ""),
        (3, "It's  a test,\n\n  naïve <|endoftext|> \x00 😀 "),
        (3, "It's  a test,\n\n  naïve <|endoftext|> \x00 😀 "),
        (None, "no id"),
        (4, "ab" * 10_000 + " " * 5_000),
        (5, prose(random.Random(1), 100_000)),
    ]
    decoded_df = decode_documents(
        encode_documents(make_documents_df(spark, rows), encoding), encoding
    )
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert collect_sorted(decoded_df) == sort_rows(expected)


def test_handles_empty_input_and_null_token_ids(spark, encoding):
    assert encode_documents(make_documents_df(spark, []), encoding).isEmpty()
    encoded_df = make_df(spark, "doc_id long, ids array<int>", [(1, None)])
    assert collect_sorted(decode_documents(encoded_df, encoding)) == [(1, [], b"")]


def test_query_hashes_token_ids_and_decoded_text(spark, small_dir):
    path = queries.vocabulary_path("byte_bpe_50k.tiktoken")
    encode = make_reference_encoder(BytePairEncoding.load(spark, path))

    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = collect_sorted(
        queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted(queries.byte_bpe_round_trip(spark, small_dir)) == [
        (
            doc_id,
            len(encode(text)),
            hash_text(" ".join(map(str, encode(text)))),
            hash_text(text),
        )
        for doc_id, text in rows
    ]
