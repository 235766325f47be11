"""Find fixed-width byte windows that also occur in an earlier document.

A suffix array of the whole corpus does not fit in one task, so candidate pieces of text are
partitioned such that identical windows are co-located (see :mod:`gapsight.llm.anchors`).

1. Bucket the pieces by their routing key. Pieces with a hot anchor are instead deduplicated to the
   earliest document, then exploded into single windows that are bucketed by their own hash.
2. Build a suffix array per bucket. Adjacent suffixes start with identical windows if their common
   prefix covers a full window. The windows in the earliest document are the first occurrences.
3. Subtract the first occurrences from the candidates. The remaining windows are duplicates.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapsight.llm.arrays import (
    to_list_array,
    flatten_lists,
    group_indices,
    parent_indices,
    flatten_bytes,
    run_offsets,
    mix64,
)
from gapsight.llm.suffix_array import build_lcp_array, build_suffix_array
from gapsight.llm.tasks import bucket_count, map_buckets, map_chunks

_SORT_BATCH_BYTES = 1 << 19
_PIECE_BYTES_PER_BUCKET = 16 << 20
_PIECES_PER_BUCKET = 2_000_000


def find_repeated_spans(
    texts: DataFrame, pieces: DataFrame, known_duplicates: DataFrame, width: int
) -> DataFrame:
    """Return the ``spans`` of each ``doc_id`` covered by windows that occur in an earlier document.

    ``pieces`` holds the candidate pieces of ``texts``. ``known_duplicates`` holds the ``doc_id``,
    ``start`` and number of ``windows`` of additional pieces already known to be duplicates. Spans
    are sorted structs of ``start`` and ``end`` that are neither adjacent nor overlapping. Documents
    without spans are omitted.
    """
    max_bytes = F.expr(f"sum(if(is_crowded, windows * {width}, windows + {width}))")
    piece_count, piece_bytes = pieces.agg(F.count("*"), max_bytes).first()

    regular_pieces = _with_piece_text(texts, pieces.filter("NOT is_crowded"), width)
    hot_pieces = _keep_earliest_pieces(
        _with_piece_text(texts, pieces.filter("is_crowded"), width)
    )
    first_occurrences = map_buckets(
        regular_pieces.unionByName(
            _keep_earliest_pieces(_explode_windows(hot_pieces, width))
        ),
        F.col("route"),
        bucket_count(texts, piece_bytes, _PIECE_BYTES_PER_BUCKET),
        lambda bucket: _find_first_occurrences(bucket, width),
        "doc_id long, start int, windows int",
    )

    candidates = (
        pieces.select(*first_occurrences.columns)
        .unionByName(known_duplicates)
        .withColumn("sign", F.lit(1))
    )
    spans = map_buckets(
        candidates.union(first_occurrences.withColumn("sign", F.lit(-1))),
        F.xxhash64("doc_id"),
        bucket_count(texts, piece_count, _PIECES_PER_BUCKET),
        lambda signed_runs: _compute_duplicate_spans(signed_runs, width),
        "doc_id long, start array<long>, end array<long>",
    )
    return spans.select("doc_id", F.arrays_zip("start", "end").alias("spans"))


def _with_piece_text(texts: DataFrame, pieces: DataFrame, width: int) -> DataFrame:
    """Return the bytes of each distinct ``piece`` per document, with its offsets in ``starts``."""

    def extract_pieces(chunk: pa.RecordBatch) -> list:
        doc_ids = chunk["doc_id"].to_pylist()
        contents = chunk["text"].to_pylist()
        rows = parent_indices(chunk["places"].value_lengths().to_numpy())
        starts, windows, routes = (
            field.to_numpy() for field in chunk["places"].flatten().flatten()
        )
        local_starts = starts - chunk["base"].to_numpy()[rows]
        slice_columns = (
            rows,
            starts,
            routes,
            local_starts,
            local_starts + windows + width - 1,
        )

        starts_by_piece = defaultdict(list)
        for row, start, route, begin, end in zip(
            *(column.tolist() for column in slice_columns)
        ):
            if begin >= 0 and end <= len(contents[row]):
                starts_by_piece[doc_ids[row], route, contents[row][begin:end]].append(
                    start
                )
        return [
            *(list(zip(*starts_by_piece)) or [[], [], []]),
            list(starts_by_piece.values()),
        ]

    locations = F.collect_list(F.struct("start", "windows", "route")).alias("places")
    texts_with_locations = texts.join(pieces.groupBy("doc_id").agg(locations), "doc_id")
    return map_chunks(
        texts_with_locations,
        extract_pieces,
        "doc_id long, route int, piece binary, starts array<int>",
    )


def _keep_earliest_pieces(pieces: DataFrame) -> DataFrame:
    """Keep each piece only in its earliest document. Spark also applies this before the shuffle."""
    rank = F.rank().over(Window.partitionBy("piece").orderBy("doc_id"))
    return pieces.withColumn("rank", rank).filter(F.col("rank") == 1).drop("rank")


def _explode_windows(pieces: DataFrame, width: int) -> DataFrame:
    window = F.substring("piece", F.col("skip") + 1, F.lit(width))
    offsets = F.explode(F.sequence(F.lit(0), F.length("piece") - width))
    return pieces.withColumn("skip", offsets).select(
        "doc_id",
        F.hash(window).alias("route"),
        window.alias("piece"),
        F.transform("starts", lambda start: start + F.col("skip")).alias("starts"),
    )


def _find_first_occurrences(bucket: pa.RecordBatch, width: int) -> Iterator[list]:
    """Yield runs of windows that occur in no earlier document, as doc id, start and count."""
    doc_ids = bucket["doc_id"].to_numpy()
    codes = bucket["piece"].dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(bucket), doc_ids.max())
    np.minimum.at(min_doc_ids, codes, doc_ids)
    bucket = bucket.filter(doc_ids == min_doc_ids[codes])

    num_batches = math.ceil(bucket["piece"].nbytes / _SORT_BATCH_BYTES)
    batch_ids = mix64(bucket["route"].to_numpy().astype(np.uint64)) % np.uint64(
        num_batches
    )
    for rows in group_indices(batch_ids):
        pieces = bucket.take(rows)
        (data, offsets), doc_ids = (
            flatten_bytes(pieces["piece"]),
            pieces["doc_id"].to_numpy(),
        )
        piece_idx = parent_indices(np.diff(offsets))
        suffixes = build_suffix_array(data, width)
        suffixes = suffixes[suffixes + width <= offsets[piece_idx[suffixes] + 1]]

        group_starts = np.flatnonzero(
            np.append(True, build_lcp_array(data, suffixes, width) < width)
        )
        suffix_docs = doc_ids[piece_idx[suffixes]]
        group_sizes = np.diff(group_starts, append=len(suffixes))
        is_first = np.zeros(len(data), bool)
        is_first[suffixes] = suffix_docs == np.repeat(
            np.minimum.reduceat(suffix_docs, group_starts), group_sizes
        )

        begin, end = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
        starts, list_offsets = flatten_lists(pieces["starts"].take(piece_idx[begin]))
        run_idx = parent_indices(np.diff(list_offsets))
        offset_in_piece = begin - offsets[piece_idx[begin]]
        yield [
            doc_ids[piece_idx[begin]][run_idx],
            starts + offset_in_piece[run_idx],
            (end - begin)[run_idx],
        ]


def _compute_duplicate_spans(signed_runs: pa.RecordBatch, width: int) -> Iterator[list]:
    """Yield each document's spans covered by candidate windows that are not first occurrences."""
    doc_id, start, windows, sign = (
        column.to_numpy().astype(np.int64) for column in signed_runs.columns
    )
    doc_ids, doc_idx = np.unique(doc_id, return_inverse=True)
    # Pack the document index into the high bits so one sweep never merges spans across documents.
    endpoints = np.concatenate(
        [(doc_idx << 32) + start, (doc_idx << 32) + start + windows]
    )
    order = np.argsort(endpoints)
    endpoints = endpoints[order]
    coverage = np.cumsum(np.concatenate([sign, -sign])[order])
    duplicate_idx = np.flatnonzero(
        (coverage[:-1] > 0) & (endpoints[1:] > endpoints[:-1])
    )
    if not len(duplicate_idx):
        return
    begin, end = endpoints[duplicate_idx], endpoints[duplicate_idx + 1] + width - 1
    is_gap = begin[1:] > end[:-1]
    begin, end = begin[np.append(True, is_gap)], end[np.append(is_gap, True)]
    offsets = run_offsets(begin >> 32)
    spans = (to_list_array(offsets, endpoint & 0xFFFFFFFF) for endpoint in (begin, end))
    yield [doc_ids[begin[offsets[:-1]] >> 32], *spans]
