"""Find hash keys that occur in more than one document, shuffling only a few bytes per key.

Keys are shuffled as arrays, one row per text chunk and bucket. The high 32 bits select the bucket
and only the low 32 bits are sent, so about one key in 4,000 is a false positive, but there are no
false negatives. A hot key, one that occurs in many texts of a chunk, is already known to be shared.
One occurrence marks it as hot in its own bucket, and the rest are salted across all buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapsight.llm.arrays import to_list_array, parent_indices, run_offsets, mix64
from gapsight.llm.tasks import bucket_count, map_buckets, map_chunks

# Sentinel occurrence count reported for a key that is hot in any chunk.
UNBOUNDED_COUNT = 2**31 - 1

_HOT_KEY_THRESHOLD = 32
_KEYS_PER_BUCKET = 1_000_000


def find_shared_keys(
    docs: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    extra_fields: Mapping[str, str],
    expected_keys: float | None,
    label: Callable[..., np.ndarray] | None = None,
) -> DataFrame:
    """Return one row per occurrence of a key that is hot or has multiple ``holder`` values.

    ``extract_keys`` takes a chunk of ``docs``, which has ``doc_id`` and ``text``. It returns arrays
    with one entry per occurrence: the row index, the unsigned 64-bit key, its owner (``holder``),
    and the ``extra_fields``, declared by name and type. The result has the low 32 bits of the
    ``key``, ``holder``, the extra fields, and the key's occurrence count in ``uses``. If given,
    ``label`` maps each occurrence's owner and extra fields to a number, and the result also has the
    key's ``lowest_label``, which is undefined where ``uses`` is ``UNBOUNDED_COUNT``.
    """
    num_buckets = bucket_count(docs, expected_keys, _KEYS_PER_BUCKET)
    fields = {"key": "int", "holder": "long", **extra_fields}
    array_fields = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in fields.items()
    )
    # Sort so that a retried task sees the same chunks and partitions the keys deterministically.
    bucketed = map_chunks(
        docs.sortWithinPartitions("doc_id", "text"),
        lambda chunk: _partition_by_bucket(num_buckets, *extract_keys(chunk)),
        f"bucket int, crowded array<boolean>, {array_fields}",
    )
    fields |= {"uses": "int", "lowest_label": "long"} if label else {"uses": "int"}
    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    return map_buckets(
        bucketed,
        F.col("bucket"),
        num_buckets,
        partial(_filter_shared_keys, label=label),
        schema,
    )


def _is_hot_key(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return a mask of the occurrences whose key appears in many distinct ``rows``."""

    def is_frequent_in(values: np.ndarray) -> np.ndarray:
        ordered = np.sort(values)
        frequent = np.unique(
            ordered[_HOT_KEY_THRESHOLD:][
                ordered[_HOT_KEY_THRESHOLD:] == ordered[:-_HOT_KEY_THRESHOLD]
            ]
        )
        return np.searchsorted(frequent, keys, "right") > np.searchsorted(
            frequent, keys
        )

    candidate_idx = np.flatnonzero(is_frequent_in(keys))
    _, first_idx = np.unique(
        keys[candidate_idx] + rows[candidate_idx].view(np.uint64), return_index=True
    )
    return is_frequent_in(keys[candidate_idx[first_idx]])


def _partition_by_bucket(
    num_buckets: int,
    rows: np.ndarray,
    keys: np.ndarray,
    owners: np.ndarray,
    *extra_columns,
) -> list:
    is_hot = _is_hot_key(keys, rows)
    routing_keys = keys >> np.uint64(32)
    salted_idx = np.flatnonzero(is_hot)
    salted_idx = np.delete(
        salted_idx, np.unique(keys[salted_idx], return_index=True)[1]
    )
    routing_keys[salted_idx] = mix64(
        keys[salted_idx] + (owners[salted_idx] + salted_idx).view(np.uint64)
    )
    bucket = (routing_keys % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )

    order = np.argsort(bucket, kind="stable")
    offsets = run_offsets(bucket[order])
    columns = (is_hot, keys.astype(np.int32), owners, *extra_columns)
    return [
        bucket[order[offsets[:-1]]],
        *(to_list_array(offsets, column[order]) for column in columns),
    ]


def _filter_shared_keys(
    bucket: pa.RecordBatch, label: Callable[..., np.ndarray] | None
) -> Iterator[list]:
    list_columns = bucket.drop_columns("bucket").columns
    hot_flags, *columns = (
        column.flatten().to_numpy(zero_copy_only=False) for column in list_columns
    )
    keys, owners = columns[:2]
    indexed_keys = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    order = indexed_keys & 0xFFFFFFFF
    offsets = run_offsets(indexed_keys >> 32)
    starts = offsets[:-1]
    counts = np.diff(offsets)
    owners = owners[order]

    is_hot = np.logical_or.reduceat(hot_flags[order], starts)
    owner_differs = owners != np.repeat(owners[starts], counts)
    is_shared = is_hot | np.logical_or.reduceat(owner_differs, starts)
    key_stats = [np.where(is_hot, UNBOUNDED_COUNT, counts)]
    if label:
        key_stats.append(np.minimum.reduceat(label(*columns[1:])[order], starts))

    key_idx = np.empty(len(keys), np.intp)
    key_idx[order] = parent_indices(counts)
    shared_mask = is_shared[key_idx]
    yield [
        *(column[shared_mask] for column in columns),
        *(stat[key_idx[shared_mask]] for stat in key_stats),
    ]
