"""Tokenize texts word by word, caching token ids and calling the tokenizer only on cache misses."""

from __future__ import annotations

from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gapsight.llm.arrays import lengths_to_offsets, flatten_bytes, split_words
from gapsight.storage.files import read_text

# Cache limits per Python worker: about 150 MB of short words.
_MAX_CACHED_WORDS = 900_000
_MAX_CACHED_WORD_LENGTH = 64

_WORDS_PER_CALL = 256


class WordTokenizer:
    """A caching tokenizer built from a ``tokenizers`` definition and an end-of-document token id.

    The tokenizer must split on whitespace and drop it, so that a text's token ids are the
    concatenation of its words' ids. Other tokenizers are rejected.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self._definition = definition
        self._end_id = end_id
        self._known: dict[str, bytes] = {}

        tokenizer = self._build()
        text_encoding = tokenizer.encode(" one  two\nthree ", add_special_tokens=False)
        word_encoding = tokenizer.encode(
            ["one", "two", "three"], None, True, add_special_tokens=False
        )
        if text_encoding.ids != word_encoding.ids:
            raise ValueError("the tokenizer must split at white space and drop it")
        self.id_type = np.min_scalar_type(max(end_id, *tokenizer.get_vocab().values()))

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> WordTokenizer:
        """Load a tokenizer from its JSON file."""
        return cls(read_text(spark, path), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, appending the end id to each text."""
        words = split_words(texts)
        packed = self._packed_ids(
            words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        )
        data, word_offsets = flatten_bytes(
            pa.array(packed, pa.large_binary()).take(words.codes)
        )
        offsets = word_offsets[words.bounds] // self.id_type.itemsize
        ids = np.insert(data.view(self.id_type), offsets[1:], self._end_id)
        return ids, offsets + np.arange(len(offsets))

    def _packed_ids(self, words: list[str]) -> list[bytes]:
        if len(self._known) > _MAX_CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._known = dict(islice(self._known.items(), _MAX_CACHED_WORDS // 2))
        cache = self._known
        packed = list(map(cache.get, words))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]

        for batch_start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[batch_start : batch_start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                [words[i] for i in indices],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            data = np.array(encoded.ids, self.id_type).tobytes()
            token_counts = np.bincount(
                np.array(encoded.word_ids, np.intp), minlength=len(indices)
            )
            offsets = lengths_to_offsets(token_counts * self.id_type.itemsize).tolist()
            for i, start, end in zip(indices, offsets, offsets[1:]):
                packed[i] = data[start:end]
                if len(words[i]) <= _MAX_CACHED_WORD_LENGTH:
                    cache[words[i]] = packed[i]
        return packed

    def _build(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._build()
