"""Exact top-k inner product search, using one M-tree per vector shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
searches one shard's tree for one query block, and Spark merges the per-shard top ``k`` results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapsight.llm.arrays import flatten_lists
from gapsight.llm.mtree import NO_SCORE, MTree
from gapsight.llm.tasks import long_id, map_buckets

SHARD_ROWS = 16_384

# Inner products of vectors up to this squared norm do not overflow a long.
MAX_SQUARED_LENGTH = 2.0**62

_QUERY_BATCH_SIZE = 1_024


def quantize(embedding: str, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if non-finite or out of range."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < MAX_SQUARED_LENGTH, F.floor(scaled))

    return F.transform(embedding, quantize_component)


def top_k_search(
    vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Find the ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both inputs have ``vec_id`` and an integer ``vector``. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``. Ties go to the smaller id. A query never matches its own id, and
    returns fewer than ``k`` rows if there are not enough candidates.

    A row is excluded if its id, its vector or any component is null, or if its squared norm exceeds
    ``MAX_SQUARED_LENGTH``. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping
    the greatest vector. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Create enough tasks to use every core while keeping each tree within its row limit.
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(vectors.count() / shard_rows), 1)
    num_blocks = max(
        math.ceil(queries.count() / shard_rows), math.ceil(num_cores / num_shards)
    )

    id_hash = F.xxhash64("vec_id")
    num_tasks = num_shards * num_blocks
    shard_cells = F.explode(
        F.sequence(F.pmod(id_hash, num_shards), F.lit(num_tasks - 1), F.lit(num_shards))
    )
    block_start = F.pmod(id_hash, num_blocks) * num_shards
    block_cells = F.explode(F.sequence(block_start, block_start + num_shards - 1))
    cells = (
        _get_valid_vectors(vectors)
        .select("*", F.lit(False).alias("is_query"), shard_cells.alias("cell"))
        .union(_get_valid_vectors(queries).select("*", F.lit(True), block_cells))
    )

    schema = "query_id long, vec_id long, score long"
    candidates = map_buckets(
        cells, F.col("cell"), num_tasks, lambda batch: _search_shard(batch, k), schema
    )
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.select(
        "query_id", F.row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(long_id("vec_id"), F.col("vector").cast("array<long>"))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = df.filter(F.col("vec_id").isNotNull() & (squared_norm <= MAX_SQUARED_LENGTH))
    return df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _search_shard(batch: pa.RecordBatch, k: int) -> Iterator[list]:
    batch = batch.take(pc.sort_indices(batch["vec_id"]))
    ids = batch["vec_id"].to_numpy()
    is_query = batch["is_query"].to_numpy(zero_copy_only=False)
    if is_query.all() or not is_query.any():
        return
    components, offsets = flatten_lists(batch["vector"])
    lengths = np.diff(offsets)
    vectors = np.zeros((len(batch), lengths.max()), np.int64)
    vectors[np.arange(lengths.max()) < lengths[:, None]] = components

    tree = MTree(ids[~is_query], vectors[~is_query])
    query_indices = np.flatnonzero(is_query)
    for indices in np.array_split(
        query_indices, math.ceil(len(query_indices) / _QUERY_BATCH_SIZE)
    ):
        neighbor_ids, scores = tree.search(ids[indices], vectors[indices], k)
        has_score = scores != NO_SCORE
        yield [
            np.repeat(ids[indices], has_score.sum(axis=1)),
            neighbor_ids[has_score],
            scores[has_score],
        ]
