"""Small NumPy and Arrow helpers for runs, ragged arrays, hashes and words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit ``values``."""
    for shift in (32, 29):
        values = (values ^ (values >> np.uint64(shift))) * GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(32))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert run ``lengths`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``values``, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the ``lengths`` of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Find the root of each node by pointer jumping. A root is its own parent."""
    for _ in range(len(parents).bit_length()):
        parents = parents[parents]
    return parents


def group_indices(keys: np.ndarray) -> list[np.ndarray]:
    """Return the indices of each distinct value in ``keys``."""
    order = np.argsort(keys, kind="stable")
    return np.split(order, run_offsets(keys[order]))[1:-1]


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build a list array by slicing ``values`` at consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten ``lists`` into one array of values and the offsets of each list."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten ``texts`` into one byte array and the offsets of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a binary array by slicing ``data`` at consecutive element ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    cumulative_words = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))
    offsets = cumulative_words[lengths_to_offsets(tokens.value_lengths().to_numpy())]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)
