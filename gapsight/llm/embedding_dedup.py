"""Find near-duplicate embeddings using random-hyperplane LSH and exact cosine similarity.

Each hash table assigns a vector one sign bit per hyperplane. Similar vectors collide in at least
one table with a known probability, and only colliding vectors are compared. Vectors are shuffled
only to buckets with more than one member, and large buckets are compared in blocks.

Thousands of near duplicates would create a hot bucket in every table. They are therefore grouped
into a cluster (the ``crowd`` column). Pairs within a cluster are compared once, as a bucket of
table 0. In the other tables, its members are compared only with vectors outside the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapsight.llm.arrays import to_list_array, flatten_lists, group_indices, mix64
from gapsight.llm.links import (
    LINK_SUMMARY_SCHEMA,
    concat_summaries,
    summarise_links,
    with_components,
)
from gapsight.llm.tasks import bucket_count, long_id, map_buckets, map_partitions
from gapsight.operators.lookup import Lookup, join_lookup
from gapsight.storage.scratch import materialize

MIN_COSINE = 0.98
FALSE_NEGATIVE_RATE = 1e-5
BLOCK_ROWS = 1_024

# Signature bits beyond log2 of the vector count, to keep random bucket collisions rare.
_EXTRA_HASH_BITS = 5
_ROWS_PER_TASK = 20_000
_SAMPLES_PER_BLOCK = 16
_HASH_BATCH_ROWS = 1_024


@dataclass(frozen=True)
class HyperplaneLSH:
    """LSH with ``tables`` tables of ``bits`` random hyperplanes, identical on every executor."""

    bits: int
    tables: int

    @classmethod
    def sized(
        cls, num_vectors: int, min_cosine: float, miss_chance: float
    ) -> HyperplaneLSH:
        """Size the tables so the false negative rate at ``min_cosine`` is at most ``miss_chance``."""
        bits = num_vectors.bit_length() + _EXTRA_HASH_BITS
        collision_prob = (1 - math.acos(min_cosine) / math.pi) ** bits
        return cls(bits, math.ceil(math.log(miss_chance) / math.log1p(-collision_prob)))

    def buckets(self, vectors: np.ndarray, scopes: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in each table. Different ``scopes`` never share a bucket."""
        planes = np.random.default_rng(0).normal(
            size=(vectors.shape[1], self.tables * self.bits)
        )
        signatures = np.empty((len(vectors), self.tables), np.int64)
        for start in range(0, len(vectors), _HASH_BATCH_ROWS):
            batch_slice = slice(start, start + _HASH_BATCH_ROWS)
            sign_bits = (vectors[batch_slice] @ planes > 0).reshape(
                -1, self.tables, self.bits
            )
            signatures[batch_slice] = sign_bits @ (1 << np.arange(self.bits))
        bucket_keys = (signatures * self.tables + np.arange(self.tables)).view(
            np.uint64
        )
        return mix64(bucket_keys + scopes.view(np.uint64)[:, None]).view(np.int64)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_chance: float = FALSE_NEGATIVE_RATE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` similarity of at least ``min_cosine``.

    Returns ``vec_id``, ``n_links`` (the number of linked rows), ``component_id`` (the smallest id in
    the connected component) and ``kept`` (whether the row has that id) for each row. There are no
    false positives. A pair exactly at the threshold is missed with probability at most
    ``miss_chance``, and more similar pairs far less often.

    A row has no links if its label is null, or its vector is null, empty, all zeros, or contains a
    null, infinite or NaN value. Vectors of different dimensions never link. Rows with a null id are
    dropped, and repeated rows count as duplicates of each other. Other columns are ignored.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    is_valid = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda x: F.abs(x) < math.inf)
        & F.exists("embedding", lambda x: x != 0)
    )
    rows = embeddings.filter(F.col("vec_id").isNotNull()).select(
        long_id("vec_id"),
        F.when(is_valid, F.xxhash64("label", "embedding")).alias("node"),
        F.xxhash64("label", F.size("embedding")).alias("scope"),
        "embedding",
    )
    nodes = materialize(
        rows.filter(F.col("node").isNotNull())
        .groupBy("node", "scope")
        .agg(
            F.min("vec_id").alias("first"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )
    lsh = HyperplaneLSH.sized(nodes.count(), min_cosine, miss_chance)
    block_pairs, row_count = _build_block_pairs(nodes, lsh, block_rows)

    def verify_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return concat_summaries(_verify_candidates(batch, lsh, min_cosine))

    num_tasks = bucket_count(block_pairs, row_count, _ROWS_PER_TASK)
    links = map_buckets(
        block_pairs, F.col("cell"), num_tasks, verify_batch, LINK_SUMMARY_SCHEMA
    )
    return with_components(
        rows.select("vec_id", "node"), "vec_id", nodes, links
    ).select(
        "vec_id",
        "n_links",
        "component_id",
        F.expr("vec_id = component_id").alias("kept"),
    )


def _assign_buckets(vectors: DataFrame, lsh: HyperplaneLSH) -> DataFrame:
    """Return the ``bucket`` of each ``node`` in each ``table``, with tables numbered from 1."""

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for rows, matrix in _group_by_dimension(batch):
                buckets = lsh.buckets(matrix, rows["scope"].to_numpy())
                offsets = np.arange(len(rows) + 1) * lsh.tables
                yield [rows["node"], to_list_array(offsets, buckets.ravel())]

    hashed = map_partitions(vectors, hash_vectors, "node long, buckets array<long>")
    assignments = hashed.select(
        "node", F.posexplode("buckets").alias("table", "bucket")
    )
    return assignments.withColumn("table", F.col("table") + 1)


def _cluster_hot_buckets(
    vectors: DataFrame, lsh: HyperplaneLSH, block_rows: int
) -> Lookup:
    """Map each ``node`` to a cluster id (``crowd``): the smallest sampled node in its hot buckets.

    Sampling is only used to detect hot buckets. Every pair that shares a bucket is still compared.
    """
    sample_step = math.ceil(block_rows / _SAMPLES_PER_BLOCK)
    hot_buckets = (
        _assign_buckets(vectors.filter(F.col("node") % sample_step == 0), lsh)
        .groupBy("bucket")
        .agg(F.min("node").alias("crowd"), F.count("*").alias("sampled"))
        .filter(F.col("sampled") * sample_step > block_rows)
    )
    hot_assignments = join_lookup(
        _assign_buckets(vectors, lsh), hot_buckets, ["bucket"], "inner"
    )
    return Lookup(hot_assignments.groupBy("node").agg(F.min("crowd").alias("crowd")))


def _build_block_pairs(
    nodes: DataFrame, lsh: HyperplaneLSH, block_rows: int
) -> tuple[DataFrame, int]:
    """Return the vectors of each block pair (``cell``) within a bucket, and the total row count.

    A bucket's largest cluster (``settled``) is already compared with itself in table 0. Its blocks
    are numbered last and paired only with the remaining (``open``) blocks.
    """
    vectors = nodes.drop("first")
    clusters = _cluster_hot_buckets(vectors, lsh, block_rows)
    assignments = clusters.join(_assign_buckets(vectors, lsh), ["node"])
    largest_clusters = (
        assignments.filter(F.col("crowd").isNotNull())
        .groupBy("bucket", "crowd")
        .count()
        .groupBy("bucket")
        .agg(
            F.max("count").alias("settled"),
            F.max_by("crowd", "count").alias("settled_crowd"),
        )
    )
    cluster_buckets = clusters.facts.withColumns(
        {"table": F.lit(0), "bucket": F.col("crowd")}
    )
    assignments = assignments.unionByName(cluster_buckets)
    candidate_buckets = Lookup(
        assignments.groupBy("bucket")
        .count()
        .filter(F.col("count") > 1)
        .join(largest_clusters, "bucket", "left")
        .fillna({"settled": 0})
        .withColumn("open", F.ceil((F.col("count") - F.col("settled")) / block_rows))
        .withColumn("blocks", F.col("open") + F.ceil(F.col("settled") / block_rows))
        .filter(F.col("open") > 0)
    )

    block = F.expr(
        "if(crowd = settled_crowd, open + pmod(node, blocks - open), pmod(node, open))"
    )
    other_blocks = F.sequence(
        F.lit(0), F.expr("if(crowd = settled_crowd, open, blocks) - 1")
    )
    block_pairs = (
        candidate_buckets.join(assignments, ["bucket"], "inner")
        .join(vectors, "node")
        .withColumn("other", F.explode(other_blocks))
        .select(
            F.xxhash64(
                "bucket", F.least(block, "other"), F.greatest(block, "other")
            ).alias("cell"),
            (block <= F.col("other")).alias("is_left"),
            (block >= F.col("other")).alias("is_right"),
            "table",
            F.coalesce("crowd", "node").alias("crowd"),
            *vectors.columns,
        )
    )
    row_count = F.expr("sum((count - settled) * blocks + settled * open)")
    return block_pairs, candidate_buckets.facts.agg(row_count).first()[0]


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the rows of each dimension and their vectors as a losslessly scaled float64 matrix."""
    for indices in group_indices(batch["embedding"].value_lengths().to_numpy()):
        rows = batch.take(indices)
        vectors = (
            flatten_lists(rows["embedding"])[0]
            .astype(np.float64)
            .reshape(len(rows), -1)
        )
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        yield rows, np.ldexp(vectors, -exponents)


def _verify_candidates(
    batch: pa.RecordBatch, lsh: HyperplaneLSH, min_cosine: float
) -> Iterator[np.ndarray]:
    """Yield link summaries per block pair, counting a link only in the first table it collides in."""
    for rows, vectors in _group_by_dimension(batch):
        cell, is_left, is_right, table, node, scope, copies = (
            rows[name].to_numpy(zero_copy_only=False)
            for name in (
                "cell",
                "is_left",
                "is_right",
                "table",
                "node",
                "scope",
                "copies",
            )
        )
        norms = np.linalg.norm(vectors, axis=1)
        buckets = np.vstack([rows["crowd"].to_numpy(), lsh.buckets(vectors, scope).T])
        for members in group_indices(cell):
            left_pos = np.flatnonzero(is_left[members])
            right_pos = np.flatnonzero(is_right[members])
            left = members[left_pos]
            right = members[right_pos]
            cosines = (
                vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            )
            is_match = cosines >= min_cosine
            i, j = np.nonzero(
                np.triu(is_match, 1) if is_right[left].any() else is_match
            )
            for earlier_buckets in buckets[: table[members[0]]]:
                if not len(i):
                    break
                is_new_pair = earlier_buckets[left][i] != earlier_buckets[right][j]
                i, j = i[is_new_pair], j[is_new_pair]
            if len(i):
                yield summarise_links(
                    node[members], copies[members], left_pos[i], right_pos[j]
                )
