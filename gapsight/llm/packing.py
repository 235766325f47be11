"""Pack documents into training windows that each contain the sources in their target proportions.

Each source is a token queue, scheduled by deficit round-robin: in each round, a queue is credited
with its share of one window, emits as many whole tokens as its credit allows, and carries over the
remainder as its deficit. After ``r`` rounds it has emitted ``floor(r * quantum)`` tokens, so a task
can compute every deficit at any round. All partitions therefore follow one global schedule without
synchronization and without shuffling tokens.

Every task holds a copy of the schedule, so only the largest sources get dedicated queues. All other
sources share one queue through a second deficit round-robin, whose totals and quanta stay in a
table. Only their tokens are shuffled, to sort their turns.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapsight.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    flatten_bytes,
)
from gapsight.llm.tasks import (
    iter_chunks,
    long_id,
    map_chunks,
    map_partitions,
    sanitize_text,
)
from gapsight.llm.word_tokens import WordTokenizer
from gapsight.operators.lookup import join_lookup
from gapsight.operators.ordered import OrderedGroups
from gapsight.storage.scratch import materialize

WINDOW = 4096
MAX_QUEUES = 256

# Fixed-point units per token for quanta and deficits, so that all arithmetic is exact.
TOKEN_PARTS = 1 << 16

_PIECE_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
_TURN_SCHEMA = (
    "doc_id long, source string, key string, doc_tokens long, "
    "round long, ahead long, start long, tokens long, ids binary"
)


@dataclass(frozen=True)
class DeficitRoundRobinSchedule:
    """Deficit round-robin over queues of ``totals`` tokens, credited with ``quanta`` per round.

    The initial ``deficits`` are each less than one token.
    """

    totals: np.ndarray
    quanta: np.ndarray
    deficits: np.ndarray

    @classmethod
    def of(
        cls, totals: Sequence[int], weights: Sequence[float], window: int
    ) -> DeficitRoundRobinSchedule:
        """Build a schedule in which each round fills one window in proportion to ``weights``."""
        total_weight = (
            sum(Fraction(weight) for weight, total in zip(weights, totals) if total)
            or 1
        )
        quanta = [
            math.ceil(Fraction(weight) / total_weight * window * TOKEN_PARTS)
            for weight in weights
        ]
        quanta = np.clip(quanta, 1, window * TOKEN_PARTS)
        return cls(np.array(totals, np.int64), quanta, np.zeros(len(totals), np.int64))

    def round_of(self, queues, offsets):
        """Return the zero-based round in which each queue emits the token at ``offsets``."""
        return ((offsets + 1) * TOKEN_PARTS - self.deficits[queues] - 1) // self.quanta[
            queues
        ]

    def sent(self, queues, rounds):
        """Count the tokens each queue emits in the first ``rounds`` rounds."""
        totals = self.totals[queues]
        rounds = np.minimum(rounds, self.round_of(queues, totals - 1) + 1)
        credit = self.deficits[queues] + rounds * self.quanta[queues]
        return np.minimum(credit // TOKEN_PARTS, totals)

    def turns(
        self, queues: np.ndarray, offsets: np.ndarray, token_counts: np.ndarray
    ) -> tuple:
        """Split documents into turns, returning document index, round and queue start and end."""
        first_round = self.round_of(queues, offsets)
        turn_counts = np.minimum(
            self.round_of(queues, offsets + token_counts - 1) - first_round + 1,
            token_counts,
        )
        doc_idx = parent_indices(turn_counts)
        turn_idx = concat_ranges(0, turn_counts)
        # A queue whose quantum is less than one token emits single tokens and skips rounds.
        start = np.maximum(
            self.sent(queues[doc_idx], first_round[doc_idx] + turn_idx),
            offsets[doc_idx] + turn_idx,
        )
        rounds = self.round_of(queues[doc_idx], start)
        end = np.minimum(
            self.sent(queues[doc_idx], rounds + 1), (offsets + token_counts)[doc_idx]
        )
        return doc_idx, rounds, start, end

    def sent_by_others(self, queues: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Count the tokens emitted by all other queues before a queue's turn in the given round."""
        total = -self.sent(queues, rounds)
        for other_queue in range(len(self.totals)):
            total += self.sent(other_queue, rounds + (other_queue < queues))
        return total


def pack_documents(
    docs: DataFrame,
    tokenizer: WordTokenizer,
    weights: Mapping[str, float] | None = None,
    window: int = WINDOW,
    max_queues: int = MAX_QUEUES,
) -> DataFrame:
    """Tokenize documents, split them into pieces, and assign each piece to a sequence.

    Returns one row per piece: ``doc_id``, ``source``, ``start`` and ``length`` within the
    document's ``doc_tokens``, ``sequence_id``, the ``offset`` in that sequence, and ``ids`` as
    little-endian 32-bit integers. Every sequence except the last has exactly ``window`` tokens.

    ``weights`` sets each source's target share; an exhausted source's share goes to the remaining
    sources. Targets default to each source's share of all tokens, so that all are exhausted
    together. The same default applies to a source without a weight; null counts as one source.
    The weighted sources, or else the ``max_queues`` largest by token count, are placed without a
    sort. Every source is scheduled at its own target share either way.

    Every row is packed, including duplicates and rows with a null id. Null or empty text produces
    only the end token, and long text spans multiple sequences. Other columns are ignored. Within a
    source, documents keep their input partition order.
    """
    if weights is not None and not all(weight > 0 for weight in weights.values()):
        raise ValueError("weights must be positive, since every source is packed")
    docs = docs.select(long_id(), F.col("source").cast("string"), sanitize_text())
    tokenized = materialize(_tokenize(docs, tokenizer))

    tokens_by_partition = tokenized.groupBy("source", "part").agg(
        F.sum("tokens").alias("tokens")
    )
    partition_totals = materialize(tokens_by_partition)
    dedicated_sources = sorted(
        weights
        if weights is not None
        else _get_largest_sources(partition_totals, max_queues)
    )
    # Use a non-null join key so that null sources also match.
    join_key = F.coalesce(F.concat(F.lit("+"), "source"), F.lit(""))
    routing_cols = {"queue": _queue_index(dedicated_sources), "key": join_key}
    queued_docs = tokenized.withColumns(routing_cols)
    partition_totals = partition_totals.withColumns(routing_cols)

    totals = [0] * (len(dedicated_sources) + 1)
    has_shared_queue = False
    queue_stats = partition_totals.groupBy("queue").agg(
        F.sum("tokens"), F.min("key") < F.max("key")
    )
    for queue, total, has_multiple_sources in queue_stats.collect():
        totals[queue] = total
        has_shared_queue |= has_multiple_sources
    schedule = DeficitRoundRobinSchedule.of(
        totals, _compute_queue_weights(dedicated_sources, totals, weights), window
    )

    id_type = tokenizer.id_type
    has_own_queue = F.col("queue") > 0 if has_shared_queue else F.lit(True)
    positioned = _with_source_offsets(
        queued_docs.filter(has_own_queue), partition_totals.filter(has_own_queue)
    )
    if has_shared_queue:
        shared_docs = _with_source_offsets(
            queued_docs.filter(~has_own_queue), partition_totals.filter(~has_own_queue)
        )
        positioned = positioned.unionByName(
            _schedule_shared_queue(shared_docs, schedule, id_type),
            allowMissingColumns=True,
        )
    positioned = positioned.drop("key", "total")
    return map_chunks(
        positioned,
        lambda chunk: _split_into_pieces(chunk, schedule, window, id_type),
        _PIECE_SCHEMA,
        "ids",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Concatenate pieces into ``sequence_id``, ``n_tokens`` and ``ids``, keeping their encoding.

    A short sequence is padded to ``window``, unless its length is a power of two.
    """
    ordered_ids = F.array_sort(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(window)
        .cast("int")
    )
    return sequences.withColumn(
        "ids", F.rpad("ids", 4 * padded_length, F.lit(pad_id.to_bytes(4, "little")))
    )


def _get_largest_sources(partition_totals: DataFrame, limit: int) -> list[str]:
    by_source = partition_totals.filter(F.col("source").isNotNull()).groupBy("source")
    source_totals = by_source.agg(F.sum("tokens").alias("tokens"))
    return [
        row.source
        for row in source_totals.orderBy(F.desc("tokens"), "source").take(limit)
    ]


def _queue_index(dedicated_sources: Sequence[str]) -> Column:
    """Return the source's one-based index in ``dedicated_sources``, or 0 for the shared queue."""
    position = F.array_position(
        F.lit(list(dedicated_sources)).cast("array<string>"), F.col("source")
    )
    return F.coalesce(position, F.lit(0)).cast("int")


def _compute_queue_weights(
    dedicated_sources: Sequence[str],
    totals: Sequence[int],
    weights: Mapping[str, float] | None,
) -> Sequence[float]:
    if weights is None or not any(totals[1:]):
        return totals
    active_weight = sum(
        weights[source] for source, total in zip(dedicated_sources, totals[1:]) if total
    )
    return [
        active_weight * totals[0] / sum(totals[1:]),
        *(weights[source] for source in dedicated_sources),
    ]


def _tokenize(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Tokenize each document, recording its offset within its source and partition as ``ahead``."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    passthrough_cols = ("doc_id", "source", "part")

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        tokens_by_source = Counter()
        for chunk in iter_chunks(batches, "text"):
            ids, doc_offsets = broadcast_tokenizer.value.encode(chunk["text"])
            token_counts = np.diff(doc_offsets)
            source_offsets = []
            for source, token_count in zip(
                chunk["source"].cast(pa.binary()).to_pylist(), token_counts.tolist()
            ):
                source_offsets.append(tokens_by_source[source])
                tokens_by_source[source] += token_count
            yield [
                *chunk.select(passthrough_cols).columns,
                source_offsets,
                token_counts,
                to_binary_array(doc_offsets, ids),
            ]

    schema = "doc_id long, source string, part int, ahead long, tokens long, ids binary"
    return map_partitions(
        docs.withColumn("part", F.spark_partition_id()), tokenize_partition, schema
    )


def _with_source_offsets(docs: DataFrame, partition_totals: DataFrame) -> DataFrame:
    """Add each source's ``total`` token count and convert ``ahead`` to a source-wide offset."""
    source_window = Window.partitionBy("key")
    base_offset = F.sum("tokens").over(source_window.orderBy("part")) - F.col("tokens")
    source_total = F.sum("tokens").over(source_window)
    partition_offsets = partition_totals.select(
        "key", "part", base_offset.alias("base"), source_total.alias("total")
    )
    positioned = join_lookup(docs, partition_offsets, ["key", "part"]).withColumn(
        "ahead", F.expr("base + ahead")
    )
    full_doc_cols = {"start": F.lit(0).cast("long"), "doc_tokens": F.col("tokens")}
    return positioned.withColumns(full_doc_cols).drop("part", "base")


def _schedule_shared_queue(
    docs: DataFrame, schedule: DeficitRoundRobinSchedule, id_type: np.dtype
) -> DataFrame:
    """Interleave the shared queue's sources, setting ``ahead`` to each turn's queue offset."""

    def split_into_turns(chunk: pa.RecordBatch) -> list:
        totals, deficits, offsets, token_counts = (
            chunk[name].to_numpy() for name in ("total", "deficit", "ahead", "tokens")
        )
        quanta = np.ceil(totals / schedule.totals[0] * schedule.quanta[0]).astype(
            np.int64
        )
        source_schedule = DeficitRoundRobinSchedule(totals, quanta, deficits)
        doc_idx, rounds, start, end = source_schedule.turns(
            np.arange(len(chunk)), offsets, token_counts
        )
        passthrough_cols = (
            chunk.select(["doc_id", "source", "key", "doc_tokens"])
            .take(doc_idx)
            .columns
        )
        ids = to_binary_array(
            lengths_to_offsets(end - start),
            flatten_bytes(chunk["ids"])[0].view(id_type),
        )
        return [
            *passthrough_cols,
            rounds,
            start,
            start - offsets[doc_idx],
            end - start,
            ids,
        ]

    # Stagger the initial deficits so small sources don't all emit in, and overload, the same round.
    staggered = docs.withColumn("deficit", F.pmod(F.xxhash64("key"), TOKEN_PARTS))
    turns = map_chunks(staggered, split_into_turns, _TURN_SCHEMA, "ids").withColumn(
        "queue", F.lit(0)
    )
    turn_order = OrderedGroups(["queue"], ["round", "key", "ahead"])
    running_totals = turn_order.with_running_sum(
        turn_order.sliced(turns), "sent", F.col("tokens")
    )
    return (
        running_totals.withColumn("ahead", F.expr("sent - tokens"))
        .select(turns.columns)
        .drop("round")
    )


def _split_into_pieces(
    docs: pa.RecordBatch,
    schedule: DeficitRoundRobinSchedule,
    window: int,
    id_type: np.dtype,
) -> list:
    """Split documents or document fragments at turn boundaries, then at window boundaries."""
    queues, offsets, token_counts = (
        docs[name].to_numpy() for name in ("queue", "ahead", "tokens")
    )

    doc_idx, rounds, start, end = schedule.turns(queues, offsets, token_counts)
    shift = schedule.sent_by_others(queues[doc_idx], rounds)
    start, end = start + shift, end + shift

    window_counts = (end - 1) // window - start // window + 1
    turn_idx = parent_indices(window_counts)
    sequence_ids = concat_ranges(start // window, window_counts)
    global_offsets = np.maximum(start[turn_idx], sequence_ids * window)
    lengths = np.minimum(end[turn_idx], (sequence_ids + 1) * window) - global_offsets
    doc_idx = doc_idx[turn_idx]

    ids = flatten_bytes(docs["ids"])[0].view(id_type).astype("<u4")
    return [
        docs["doc_id"].take(doc_idx),
        docs["source"].take(doc_idx),
        docs["start"].to_numpy()[doc_idx]
        + global_offsets
        - shift[turn_idx]
        - offsets[doc_idx],
        lengths,
        docs["doc_tokens"].take(doc_idx),
        sequence_ids,
        global_offsets % window,
        to_binary_array(lengths_to_offsets(lengths), ids),
    ]
