"""Build suffix arrays by two-stage sorting (Itoh and Tanaka, 1999), and their LCP arrays."""

from __future__ import annotations

import numpy as np

from gapsight.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

_COMPARE_BATCH_SIZE = 1 << 15


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of the suffixes of ``data``, sorted by their first ``depth`` bytes.

    Only *S-type* suffixes, those smaller than their successor, are sorted directly. They fill the
    end of their first byte's bucket. The remaining L-type suffixes sort after their successors, so
    their order is induced: one scan over the buckets visits the successors in order and writes each
    L-type suffix to the next free slot in its own bucket.
    """
    runs = run_offsets(data)
    run_values = data[runs[:-1]]
    is_s_type = np.repeat(run_values < np.append(run_values[1:], 0), np.diff(runs))
    s_starts = np.flatnonzero(is_s_type)

    suffixes = np.empty(len(data), np.intp)
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    counts = np.bincount(data[s_starts], minlength=256)
    suffixes[concat_ranges(bucket_offsets[1:] - counts, counts)] = s_starts[
        np.argsort(_prefix_view(data, depth)[s_starts])
    ]

    next_free = bucket_offsets[:-1].copy()

    def induce_from(successors: np.ndarray) -> None:
        starts = successors[successors > 0] - 1
        starts = starts[~is_s_type[starts]]
        counts = np.bincount(data[starts], minlength=256)
        suffixes[concat_ranges(next_free, counts)] = starts[
            np.argsort(data[starts], kind="stable")
        ]
        next_free[:] += counts

    induce_from(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[byte]
        # A run of this byte appends to the bucket currently being scanned.
        while scan_start < (scan_end := next_free[byte]):
            induce_from(suffixes[scan_start:scan_end])
            scan_start = scan_end
        induce_from(suffixes[scan_start : bucket_offsets[byte + 1]])
    return suffixes


def build_lcp_array(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix length of each adjacent suffix pair, capped at ``depth``.

    Each suffix must be at least ``depth`` bytes long.
    """
    prefixes = _prefix_view(data, depth)
    lengths = [np.zeros(0, np.intp)]
    for offset in range(0, len(starts) - 1, _COMPARE_BATCH_SIZE):
        batch = prefixes[starts[offset : offset + _COMPARE_BATCH_SIZE + 1]]
        batch = batch.view(np.uint8).reshape(-1, depth)
        mismatches = batch[1:] != batch[:-1]
        lengths.append(
            np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
        )
    return np.concatenate(lengths)


def _prefix_view(data: np.ndarray, depth: int) -> np.ndarray:
    """Return a strided view of the ``depth``-byte string at each offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    return np.ndarray(len(data), f"S{depth}", padded, strides=(1,))
