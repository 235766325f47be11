"""Byte-level BPE encoding and decoding, using longest matches with backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*, meaning the pair is the encoding of its own bytes. The encoder therefore never runs
merges over a whole text. An Aho-Corasick automaton finds the longest token at each position, and
the encoder backtracks to shorter tokens when a pair is incompatible. It never advances to the same
position twice, so it runs in linear time.

The automaton operates on strings, so bytes are represented as the corresponding Latin-1 characters.
"""

from __future__ import annotations

import base64
from array import array
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    flatten_bytes,
)
from gapsight.llm.tasks import long_id, map_chunks, map_partitions, sanitize_text
from gapsight.storage.files import read_text

# Matches contractions, then runs of letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Cache limits per Python worker: about 100 MB of short pieces and 50 MB of token pairs.
_PIECE_CACHE_SIZE = 1 << 19
_PAIR_CACHE_SIZE = 1 << 18
_MAX_CACHED_PIECE_LENGTH = 64

_DECODE_BATCH_ROWS = 500


class BytePairEncoding:
    """A BPE tokenizer defined by a map of token bytes to ranks and a pre-tokenization pattern."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.pattern = regex.compile(pattern)
        if self.pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")

    def __getstate__(self) -> dict:
        """Serialize only the ranks and pattern; executors rebuild the automaton and caches."""
        return {"ranks": self.ranks, "pattern": self.pattern}

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> BytePairEncoding:
        """Read a rank file, which has a Base64 token and its rank on each line."""
        lines = map(str.split, read_text(spark, path).strip().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: str) -> bytes:
        """Encode ``text`` as packed 32-bit token ids. Each piece is encoded independently."""
        pieces = self.pattern.findall(text)
        encode_cached = self._remembered_piece
        max_length = _MAX_CACHED_PIECE_LENGTH
        if max(map(len, pieces), default=0) <= max_length:
            return b"".join(map(encode_cached, pieces))
        return b"".join(
            encode_cached(p) if len(p) <= max_length else self._piece(p) for p in pieces
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ``ids`` to bytes."""
        flat_ids, offsets = flatten_lists(ids)
        tokens = self._token_of_id.take(flat_ids)
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        data, token_offsets = flatten_bytes(tokens)
        return to_binary_array(token_offsets[offsets], data)

    def _piece(self, piece: str) -> bytes:
        data = piece if piece.isascii() else piece.encode().decode("latin-1")
        longest_matches: list[str | None] = [None] * (len(data) + 1)
        for last_idx, token in self._automaton.iter(data):
            longest_matches[last_idx + 1 - len(token)] = token

        is_compatible = self._compatible
        longest_prefixes = self._shorter
        tokens: list[str] = []
        failed_positions = set()
        position, token = 0, longest_matches[0]
        while position < len(data):
            if token is None:
                failed_positions.add(position)
                token = tokens.pop()
                position -= len(token)
            end = position + len(token)
            if end not in failed_positions and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                position, token = end, longest_matches[end]
            else:
                token = longest_prefixes[token]
        return array("i", map(self.ranks.__getitem__, tokens)).tobytes()

    def _survives_merging(self, left: str, right: str) -> bool:
        """Check whether merging the pair's bytes, lowest rank first, reproduces the same pair."""
        parts, ranks = list(left + right), self.ranks
        while merges := [
            (ranks[pair], i)
            for i, pair in enumerate(map(str.__add__, parts, parts[1:]))
            if pair in ranks
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == [left, right]

    @cached_property
    def _remembered_piece(self):
        return lru_cache(_PIECE_CACHE_SIZE)(self._piece)

    @cached_property
    def _compatible(self):
        return lru_cache(_PAIR_CACHE_SIZE)(self._survives_merging)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token in self.ranks:
            automaton.add_word(token, token)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _shorter(self) -> dict[str, str | None]:
        """Map each token to its longest proper prefix in the vocabulary, if any."""

        def find_longest_prefix(token: str) -> str | None:
            prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
            return next((prefix for prefix in prefixes if prefix in self.ranks), None)

        return {token: find_longest_prefix(token) for token in self.ranks}

    @cached_property
    def _token_of_id(self) -> pa.Array:
        tokens_by_id = {
            rank: token.encode("latin-1") for token, rank in self.ranks.items()
        }
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
        )


def encode_documents(docs: DataFrame, encoding: BytePairEncoding) -> DataFrame:
    """Tokenize each row's full ``text``, returning ``doc_id`` and ``ids`` without special tokens.

    Each input row yields one output row regardless of its id, so duplicates are preserved. Null or
    empty text yields no ids. Other columns are ignored. No shuffle is required.
    """
    broadcast_encoding = docs.sparkSession.sparkContext.broadcast(encoding)

    def encode_batch(batch: pa.RecordBatch) -> list:
        packed = list(map(broadcast_encoding.value.encode, batch["text"].to_pylist()))
        ids = np.frombuffer(b"".join(packed), np.int32)
        return [
            batch["doc_id"],
            to_list_array(lengths_to_offsets(list(map(len, packed))) // 4, ids),
        ]

    return map_chunks(
        docs.select(long_id(), sanitize_text()),
        encode_batch,
        "doc_id long, ids array<int>",
    )


def decode_documents(encoded: DataFrame, encoding: BytePairEncoding) -> DataFrame:
    """Return each row's ``doc_id``, ``ids`` and ``decoded`` bytes, treating null ``ids`` as empty.

    The result is binary because a slice of a document's ids may end mid-character. An
    out-of-vocabulary id fails the job.
    """
    broadcast_encoding = encoded.sparkSession.sparkContext.broadcast(encoding)

    def decode_batches(batches):
        for batch in batches:
            for offset in range(0, len(batch), _DECODE_BATCH_ROWS):
                chunk = batch.slice(offset, _DECODE_BATCH_ROWS)
                yield [*chunk.columns, broadcast_encoding.value.decode(chunk["ids"])]

    ids = F.coalesce(F.col("ids"), F.array()).cast("array<int>").alias("ids")
    schema = "doc_id long, ids array<int>, decoded binary"
    return map_partitions(encoded.select(long_id(), ids), decode_batches, schema)
