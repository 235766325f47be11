"""Test sequence packing against the tokenizers library and a deficit round-robin simulation."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gapsight.llm import queries
from gapsight.llm.packing import (
    TOKEN_PARTS,
    DeficitRoundRobinSchedule,
    assemble_sequences,
    pack_documents,
)
from gapsight.llm.word_tokens import WordTokenizer
from gapsight.storage.files import read_text
from tests.llm.support import make_documents_df, prose
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def tokenizer(spark):
    return queries.packing_tokenizer(spark)


@pytest.fixture(scope="module")
def expected_ids(spark):
    reference = Tokenizer.from_str(
        read_text(spark, queries.vocabulary_path("word_bpe_49k.json"))
    )
    return lambda text: [*reference.encode(text or "", add_special_tokens=False).ids, 2]


def decode_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def group_and_check_sequences(pieces, window):
    """Group pieces by sequence, asserting that every sequence but the last is full, with no gaps."""
    sequences, position = defaultdict(list), 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, window)
        assert 0 < piece.length <= window - piece.offset
        position += piece.length
        sequences[piece.sequence_id].append(piece)
    return list(sequences.values())


def count_tokens_by_source(sequence):
    return sum((Counter({piece.source: piece.length}) for piece in sequence), Counter())


@given(
    st.lists(st.tuples(st.integers(0, 60), st.integers(1, 40)), min_size=1, max_size=5)
)
def test_schedule_matches_deficit_round_robin_simulation(queues):
    schedule = DeficitRoundRobinSchedule.of(*zip(*queues), window=8)
    deficits = [0] * len(queues)
    sent = [0] * len(queues)
    position = 0
    while position < schedule.totals.sum():
        for queue, total in enumerate(schedule.totals):
            deficits[queue] += schedule.quanta[queue]
            while deficits[queue] >= TOKEN_PARTS and sent[queue] < total:
                round_index = schedule.round_of(queue, sent[queue])
                assert (
                    schedule.sent_by_others(queue, round_index) + sent[queue]
                    == position
                )
                deficits[queue] -= TOKEN_PARTS
                sent[queue] += 1
                position += 1


def test_packs_each_token_exactly_once_for_edge_case_rows(
    spark, tokenizer, expected_ids
):
    rng = random.Random(2)
    rows = [
        (1, None, "a"),
        (2, "", None),
        (3, " \n\t", "rare"),
        (4, "İT'S é ́x ΟΔΟΣ a b \x1c 日本語 <|endoftext|> x<|startoftext|>y 1.5", "b"),
        (None, "no id", "b"),
        (5, prose(rng, 20_000) + " " + "z" * 500, "a"),
        *((doc_id, prose(rng, 40), rng.choice("abcd")) for doc_id in range(10, 60)),
    ]
    pieces = pack_documents(
        make_documents_df(spark, rows), tokenizer, window=64, max_queues=3
    ).collect()
    group_and_check_sequences(pieces, 64)

    packed_ids = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(packed_ids[piece.doc_id])
        packed_ids[piece.doc_id] += decode_token_ids(piece)
    assert packed_ids == {doc_id: expected_ids(text) for doc_id, text, _ in rows}
    assert all(piece.doc_tokens == len(packed_ids[piece.doc_id]) for piece in pieces)


def test_sequences_match_corpus_mixture_by_default(spark, tokenizer):
    rows = [(doc_id, "cat " * 99, "aaaaaabbbc"[doc_id % 10]) for doc_id in range(100)]
    pieces = pack_documents(
        make_documents_df(spark, rows, 7), tokenizer, window=128
    ).collect()
    for sequence in group_and_check_sequences(pieces, 128)[:-1]:
        assert count_tokens_by_source(sequence) == pytest.approx(
            {"a": 76.8, "b": 38.4, "c": 12.8}, abs=2
        )


def test_preserves_mixture_with_hundreds_of_sources(spark, tokenizer):
    rows = [(doc_id, "cat " * 59, f"site {doc_id // 2}") for doc_id in range(600)]
    rows += [
        (600, "cat " * 11_999, "books"),
        (601, "cat " * 119, None),
        (602, "cat " * 59, ""),
    ]
    pieces = pack_documents(make_documents_df(spark, rows), tokenizer).collect()
    totals = count_tokens_by_source(pieces)
    targets = {
        source: 4096 * total / totals.total() for source, total in totals.items()
    }
    # A source's quantum can fall on either side of a window boundary, but errors must not accumulate.
    tolerance = np.ceil(targets["site 0"])
    cumulative_counts = Counter()
    for num_sequences, sequence in enumerate(
        group_and_check_sequences(pieces, 4096)[:-1], 1
    ):
        mixture = count_tokens_by_source(sequence)
        cumulative_counts += mixture
        for source, target in targets.items():
            assert abs(mixture[source] - target) <= tolerance
            assert abs(cumulative_counts[source] - num_sequences * target) <= tolerance


def test_unweighted_sources_keep_their_corpus_proportions(spark, tokenizer):
    rows = [
        (doc_id, "cat " * 999, source)
        for doc_id, source in enumerate(["a", "a", "b", None])
    ]
    pieces = pack_documents(
        make_documents_df(spark, rows), tokenizer, {"a": 1}, window=100
    ).collect()
    mixtures = [
        count_tokens_by_source(sequence)
        for sequence in group_and_check_sequences(pieces, 100)
    ]
    assert mixtures == [{"a": 50, "b": 25, None: 25}] * 40


def test_explicit_weights_apply_until_source_is_exhausted(spark, tokenizer):
    rows = [(doc_id, "cat " * 99, "ab"[doc_id % 2]) for doc_id in range(12)]
    pieces_df = pack_documents(
        make_documents_df(spark, rows), tokenizer, {"a": 3, "b": 1, "c": 9}, window=100
    )
    mixtures = [
        count_tokens_by_source(sequence)
        for sequence in group_and_check_sequences(pieces_df.collect(), 100)
    ]
    assert mixtures == [{"a": 75, "b": 25}] * 8 + [{"b": 100}] * 4


@pytest.mark.parametrize(("copies", "padding"), [(2, 0), (3, 10)])
def test_packs_duplicate_rows_and_pads_unless_length_is_power_of_two(
    spark, tokenizer, expected_ids, copies, padding
):
    pieces_df = pack_documents(
        make_documents_df(spark, [(1, "cat", "a")] * copies), tokenizer, window=16
    )
    (sequence,) = assemble_sequences(pieces_df, pad_id=7, window=16).collect()
    assert decode_token_ids(sequence) == expected_ids("cat") * copies + [7] * padding


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert pack_documents(make_documents_df(spark, []), tokenizer).isEmpty()


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer.load(spark, queries.vocabulary_path("byte_bpe_50k.json"), 2)


def test_query_returns_checksum_per_piece(spark, small_dir, expected_ids):
    rows = collect_sorted(
        queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    token_ids = {doc_id: np.array(expected_ids(text), "<u4") for doc_id, text in rows}
    pieces = queries.mixture_packing(spark, small_dir).collect()
    group_and_check_sequences(pieces, 4096)
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
