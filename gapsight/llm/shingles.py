"""Represent texts as sets of 64-bit word shingle hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gapsight.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    split_words,
)


class ShingleSets(NamedTuple):
    """Distinct shingle hashes per text, with text ``i`` at ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Hash ASCII-lowercased shingles of ``width`` words. Shorter texts yield one shingle."""
        words = split_words(pc.ascii_lower(texts))
        vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)

        # Zero-pad each text so that shingles do not cross text boundaries.
        word_counts = np.diff(words.bounds)
        starts = lengths_to_offsets(word_counts + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = word_hashes[words.codes]
        hashes = np.zeros(starts[-1], np.uint64)
        for position in range(width):
            hashes = (
                hashes * GOLDEN_RATIO_64 + padded[position : position + len(hashes)]
            )

        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        hashes = mix64(hashes[concat_ranges(starts[:-1], shingle_counts)])
        offsets = lengths_to_offsets(shingle_counts)
        for text_hashes in np.split(hashes, offsets):
            text_hashes.sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return cls(hashes[is_first[:-1]], lengths_to_offsets(is_first)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    @property
    def digests(self) -> np.ndarray:
        """A signed 64-bit hash of each set."""
        return self.total(self.hashes.view(np.int64))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-shingle ``values`` within each set."""
        return np.diff(lengths_to_offsets(values)[self.bounds])
