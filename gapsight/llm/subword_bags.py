"""A binary text classifier: mean-pooled subword embeddings followed by a linear softmax layer.

Each word is represented by its hashed character n-grams, so a misspelling unseen in training still
shares most of its embeddings with the correctly spelled word.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gapsight.llm.arrays import GOLDEN_RATIO_64, Words, parent_indices, split_words

NGRAM_SIZES = range(3, 7)
BUCKET_BITS = 22
DIMENSIONS = 8

# A subword that shifts the logit by ``x`` incurs a penalty of ``log(1 + x / PENALTY_KNEE)``, with
# an initial slope of ``PENALTY`` times its gradient noise. This keeps spurious effects at zero
# while barely shrinking real ones.
PENALTY = 0.25
PENALTY_KNEE = 30

STEPS = 300
LEARNING_RATE = 4
WEIGHT_DECAY = 1e-8

_PUNCTUATION = ".,;:!?\"'()[]"
_WORD_BATCH_SIZE = 20_000
_STEPS_PER_CHUNK = 20


@dataclass
class SubwordClassifier:
    """A classifier where ``embeddings[i]`` is shared by subwords that hash to ``buckets[i]``."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, buckets: Sequence[int]) -> SubwordClassifier:
        """Create the initial model, which predicts class 0 for every text."""
        embeddings = np.zeros((len(buckets), DIMENSIONS))
        bias = np.array([2.0, -2.0])
        weights = np.random.default_rng(0).normal(size=(DIMENSIONS, 2))
        return cls(np.array(buckets, np.intp), embeddings, weights, bias)

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, sample_weights: np.ndarray
    ) -> SubwordClassifier:
        """Jointly train embeddings and softmax on cross-entropy weighted by ``sample_weights``.

        Every subword in the texts is trained, with a sparsity penalty on the embeddings.
        Unless both classes are present, the model predicts a constant score: close to 1 if all
        labels are 1, and close to 0 otherwise.
        """
        words = _tokenize(texts)
        model = cls.untrained(
            _get_used_buckets(words) if len(np.unique(labels)) > 1 else []
        )
        bags = _EmbeddingBags(words, model._row_of_bucket, len(model.buckets))
        norm_weights = sample_weights / sample_weights.sum()
        penalties = PENALTY * bags.noise(norm_weights)

        momentum = np.zeros_like(model.embeddings)
        first_moments = [0.0] * 3
        second_moments = [0.0] * 3
        for start_step in range(0, STEPS, _STEPS_PER_CHUNK):
            # A zero embedding stays zero while its penalty exceeds its gradient. Exclude such rows
            # from the active set for a few steps, then recompute the gradient of all rows.
            abs_gradient = np.abs(
                bags.share_out((model._chances(bags) - labels) * norm_weights)
            )
            is_active = model.embeddings.any(axis=1) | (abs_gradient > penalties)
            active_model = cls(
                model.buckets[is_active],
                model.embeddings[is_active],
                model.weights,
                model.bias,
            )
            active_bags, first_moments[0] = bags.only(is_active), momentum[is_active]
            for step in range(start_step, min(start_step + _STEPS_PER_CHUNK, STEPS)):
                errors = (active_model._chances(active_bags) - labels) * norm_weights
                learning_rate = LEARNING_RATE * (1 - step / STEPS)
                active_model._descend(
                    active_bags, errors, learning_rate, first_moments, second_moments
                )
                active_model._shrink(
                    penalties[is_active]
                    * learning_rate
                    / (np.sqrt(second_moments[0]) + 1e-30)
                )
            model.embeddings[is_active], momentum[is_active] = (
                active_model.embeddings,
                first_moments[0],
            )

        is_used = model.embeddings.any(axis=1)
        return cls(
            model.buckets[is_used], model.embeddings[is_used], model.weights, model.bias
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of class 1. Texts without words use only the bias."""
        return self._chances(
            _EmbeddingBags(_tokenize(texts), self._row_of_bucket, len(self.buckets))
        )

    def _descend(
        self,
        bags: _EmbeddingBags,
        errors: np.ndarray,
        learning_rate: float,
        first_moments: list,
        second_moments: list,
    ) -> None:
        """Apply a momentum update to each parameter array, scaled by its running gradient norm."""
        # The two classes' errors differ only in sign, so one product covers both.
        subword_grads = np.outer(bags.share_out(errors), [-1, 1])
        parameters = (self.embeddings, self.weights, self.bias)
        gradients = (
            subword_grads @ self.weights.T + WEIGHT_DECAY * self.embeddings,
            self.embeddings.T @ subword_grads + WEIGHT_DECAY * self.weights,
            errors.sum() * np.array([-1, 1]),
        )
        for i, (parameter, gradient) in enumerate(zip(parameters, gradients)):
            first_moments[i] = 0.9 * first_moments[i] + 0.1 * gradient
            second_moments[i] = 0.9 * second_moments[i] + 0.1 * np.sum(gradient**2)
            parameter -= (
                learning_rate * first_moments[i] / (np.sqrt(second_moments[i]) + 1e-30)
            )

    def _shrink(self, penalties: np.ndarray) -> None:
        """Soft-threshold each embedding, shrinking it towards zero without overshooting."""
        scale = np.linalg.norm(self.weights[:, 1] - self.weights[:, 0])
        norms = np.linalg.norm(self.embeddings, axis=1)
        thresholds = penalties * scale / (1 + norms * scale / PENALTY_KNEE)
        self.embeddings *= np.maximum(1 - thresholds / (norms + 1e-30), 0)[:, None]

    def _chances(self, bags: _EmbeddingBags) -> np.ndarray:
        # Mean pooling is linear, so the embeddings can be projected before pooling.
        projected = self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        logits = bags.average(projected) + self.bias[1] - self.bias[0]
        return np.exp(-np.logaddexp(0, -logits))

    @cached_property
    def _row_of_bucket(self) -> np.ndarray:
        rows = np.full(1 << BUCKET_BITS, -1, np.int32)
        rows[self.buckets] = np.arange(len(self.buckets))
        return rows


class _EmbeddingBags:
    """A sparse mapping from texts to words to embedding rows, used for mean pooling."""

    def __init__(self, words: Words, bucket_to_row: np.ndarray, num_rows: int) -> None:
        self._rows = num_rows
        self._words = len(words.vocabulary)
        subword_counts = np.zeros(self._words)
        self._links = [np.zeros((2, 0), np.int32)]
        for word_idx, bucket in _hash_subwords(words.vocabulary):
            np.add.at(subword_counts, word_idx, 1.0)
            row_idx = bucket_to_row[bucket]
            self._links.append(
                np.stack(
                    [word_idx[row_idx >= 0], row_idx[row_idx >= 0]], dtype=np.int32
                )
            )

        text_idx = parent_indices(np.diff(words.bounds))
        self._sizes = np.maximum(
            np.bincount(text_idx, subword_counts[words.codes], len(words.bounds) - 1), 1
        )
        self._link_texts(text_idx, words.codes)

    def only(self, row_mask: np.ndarray) -> _EmbeddingBags:
        """Return a copy restricted to the rows in ``row_mask``, treating all others as zero."""
        filtered_links = [links[:, row_mask[links[1]]] for links in self._links]
        word_idx, row_idx = np.concatenate(filtered_links, axis=1)
        bags = copy.copy(self)
        bags._rows = np.count_nonzero(row_mask)
        bags._links = [np.stack([word_idx, np.cumsum(row_mask)[row_idx] - 1])]
        bags._link_texts(self._text, self._code)
        return bags

    def average(self, row_values: np.ndarray) -> np.ndarray:
        """Average ``row_values``, one per embedding row, over the subwords of each text."""
        word_sums = np.zeros(self._words)
        for word_idx, row_idx in self._links:
            np.add.at(word_sums, word_idx, row_values[row_idx])
        return (
            np.bincount(self._text, word_sums[self._code], len(self._sizes))
            / self._sizes
        )

    def share_out(self, text_values: np.ndarray) -> np.ndarray:
        """Backpropagate a per-text gradient to the rows (the transpose of :meth:`average`)."""
        return self._sum_by_row(self._code, (text_values / self._sizes)[self._text])

    def noise(self, text_values: np.ndarray) -> np.ndarray:
        """Return the standard deviation of :meth:`share_out` under random (text, word) signs."""
        pairs, counts = np.unique(
            self._text * self._words + self._code, return_counts=True
        )
        text_idx, codes = np.divmod(pairs, self._words)
        return np.sqrt(
            self._sum_by_row(
                codes, (counts * (text_values / self._sizes)[text_idx]) ** 2
            )
        )

    def _sum_by_row(self, codes: np.ndarray, values: np.ndarray) -> np.ndarray:
        word_sums = np.bincount(codes, values, self._words)
        row_sums = np.zeros(self._rows)
        for word_idx, row_idx in self._links:
            np.add.at(row_sums, row_idx, word_sums[word_idx])
        return row_sums

    def _link_texts(self, text_idx: np.ndarray, codes: np.ndarray) -> None:
        has_row = np.zeros(self._words, bool)
        for word_idx, _ in self._links:
            has_row[word_idx] = True
        is_linked = has_row[codes]
        self._text, self._code = text_idx[is_linked], codes[is_linked]


def _tokenize(texts: pa.Array) -> Words:
    words = split_words(pc.utf8_lower(texts))
    trimmed = pc.utf8_trim(words.vocabulary, _PUNCTUATION).dictionary_encode()
    return Words(
        trimmed.dictionary, trimmed.indices.to_numpy()[words.codes], words.bounds
    )


def _hash_subwords(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word index and hash bucket of each character n-gram of ``<word>``, in batches."""
    for start in range(0, len(vocabulary), _WORD_BATCH_SIZE):
        batch = vocabulary.slice(start, _WORD_BATCH_SIZE)
        delimited = f"<{'><'.join(batch.to_numpy(zero_copy_only=False))}>"
        code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        word_idx = start + parent_indices(pc.utf8_length(batch).to_numpy() + 2)
        hashes = code_points * GOLDEN_RATIO_64
        for size in range(2, NGRAM_SIZES.stop):
            hashes = (hashes[:-1] + code_points[size - 1 :]) * GOLDEN_RATIO_64
            if size in NGRAM_SIZES:
                valid_idx = np.flatnonzero(word_idx[: 1 - size] == word_idx[size - 1 :])
                yield word_idx[valid_idx], (
                    hashes[valid_idx] >> np.uint64(64 - BUCKET_BITS)
                ).astype(np.intp)


def _get_used_buckets(words: Words) -> np.ndarray:
    is_used = np.zeros(1 << BUCKET_BITS, bool)
    for _, bucket in _hash_subwords(words.vocabulary):
        is_used[bucket] = True
    return np.flatnonzero(is_used)
