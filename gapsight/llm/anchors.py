"""Split texts into pieces and partition them so identical fixed-width byte windows are colocated.

A window's *anchor* is its minimizer: the minimum hash over its substrings of about half its length.
Adjacent windows usually share an anchor and form one *piece*. Only the anchors are shuffled, since
a piece whose anchor appears in no other document cannot be a duplicate.

A shared anchor derives its partition key (``route``) from one of the positions where it occurs. The
anchors of a repeated passage usually pick the same position, so it merges into one long piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapsight.llm.arrays import (
    GOLDEN_RATIO_64,
    parent_indices,
    concat_ranges,
    flatten_bytes,
    mix64,
)
from gapsight.llm.shared_keys import find_shared_keys
from gapsight.llm.tasks import bucket_count, map_buckets
from gapsight.storage.scratch import materialize

MIN_WIDTH = 16
HOT_ANCHOR_THRESHOLD = 1_024

# Bin size for document positions. With the hot anchor threshold, it bounds the data routed per bin.
_POSITION_BIN_BYTES = 2_048

_MAX_PIECE_WINDOWS = 127
_HASH_BATCH_BYTES = 1 << 16
_ANCHORS_PER_BUCKET = 2_000_000


def find_candidate_pieces(
    texts: DataFrame, distinct_bytes: int | None, width: int
) -> DataFrame:
    """Materialize the ``doc_id``, ``start`` and ``windows`` count of each candidate duplicate piece.

    ``texts`` has ``doc_id``, the binary ``text``, and the ``base`` offset added to its positions.
    Pieces containing identical windows have the same ``is_crowded`` and, if false, the same ``route``.
    """
    estimated_anchors = 4 * (distinct_bytes or 0) / width
    shared_anchors = find_shared_keys(
        texts,
        lambda batch: _split_by_anchor(batch, width),
        {"start": "int", "windows": "tinyint"},
        estimated_anchors,
        label=_position_key,
    )
    is_hot = F.col("uses") >= HOT_ANCHOR_THRESHOLD
    return materialize(
        map_buckets(
            shared_anchors.select(
                "holder", "start", "windows", F.hash("lowest_label"), is_hot
            ),
            F.xxhash64("holder"),
            bucket_count(texts, estimated_anchors, _ANCHORS_PER_BUCKET),
            _merge_adjacent_pieces,
            "doc_id long, start int, windows int, route int, is_crowded boolean",
        )
    )


def _compute_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Compute the anchor of each sliding window over ``data``."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * GOLDEN_RATIO_64
    words ^= words >> np.uint64(32)
    ngram_size = 8 * (width // 16)
    hashes = np.zeros(len(data) - ngram_size + 1, np.uint64)
    for offset in range(0, ngram_size, 8):
        hashes += words[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    span, num_ngrams = 1, width - ngram_size + 1
    while step := min(span, num_ngrams - span):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def _split_by_anchor(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    """Split texts into pieces and return each one's row, anchor, doc id, start and window count."""
    data, offsets = flatten_bytes(batch["text"])
    ends = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    boundaries = np.union1d(offsets, ends)
    splits = [np.zeros(0, np.intp)]
    anchors = [np.zeros(0, np.uint64)]
    for block_start in range(0, len(data) - width + 1, _HASH_BATCH_BYTES):
        min_hashes = _compute_anchors(
            data[block_start : block_start + _HASH_BATCH_BYTES + width - 1], width
        )
        is_split = np.append(True, min_hashes[1:] != min_hashes[:-1])
        low, high = np.searchsorted(
            boundaries, [block_start, block_start + len(min_hashes)]
        )
        is_split[boundaries[low:high] - block_start] = True
        splits.append(block_start + np.flatnonzero(is_split))
        anchors.append(min_hashes[splits[-1] - block_start])

    starts = np.concatenate(splits)
    anchors = np.concatenate(anchors)
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    windows = np.diff(starts, append=len(data) - width + 1) * (starts < ends[doc_idx])
    piece_counts = -(-windows // _MAX_PIECE_WINDOWS)
    run_idx = parent_indices(piece_counts)
    offset_in_run = concat_ranges(0, piece_counts) * _MAX_PIECE_WINDOWS
    start = starts - offsets[doc_idx] + batch["base"].to_numpy()[doc_idx]
    return [
        doc_idx[run_idx],
        mix64(anchors[run_idx]),
        batch["doc_id"].to_numpy()[doc_idx[run_idx]],
        (start[run_idx] + offset_in_run).astype(np.int32),
        np.minimum(windows[run_idx] - offset_in_run, _MAX_PIECE_WINDOWS).astype(
            np.int8
        ),
    ]


def _position_key(
    doc_id: np.ndarray, start: np.ndarray, _windows: np.ndarray
) -> np.ndarray:
    """Return a key for each piece's position bin. Bins of one document get consecutive keys."""
    return (
        mix64(doc_id.view(np.uint64)).view(np.int64) >> 32 << 32
    ) + start // _POSITION_BIN_BYTES


def _merge_adjacent_pieces(pieces: pa.RecordBatch) -> Iterator[list]:
    """Merge contiguous pieces of a document that share a partition key and are not hot."""
    columns = [column.to_numpy(zero_copy_only=False) for column in pieces.columns]
    order = np.lexsort((columns[1], columns[0]))
    doc_id, start, windows, partition_key, is_hot = (
        column[order] for column in columns
    )
    is_adjacent = (doc_id[1:] == doc_id[:-1]) & (start[1:] == start[:-1] + windows[:-1])
    can_merge = (
        is_adjacent
        & (partition_key[1:] == partition_key[:-1])
        & ~is_hot[1:]
        & ~is_hot[:-1]
    )
    first_idx = np.flatnonzero(np.append(True, ~can_merge))
    windows = np.add.reduceat(windows, first_idx, dtype=np.int32)
    yield [
        doc_id[first_idx],
        start[first_idx],
        windows,
        partition_key[first_idx],
        is_hot[first_idx],
    ]
