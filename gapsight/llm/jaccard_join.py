"""Exact Jaccard similarity self-join over shingle sets, using a token-group matrix.

1. Identical sets are deduplicated into one node. Sets with too many unique shingles cannot match
   and are pruned, first using a fixed range of hash values and then using all shingles of the
   remaining sets.
2. Similar sets are assigned to groups of bounded size, and each group's token union is stored.
3. Two groups form a candidate pair if they share one of their members' rarest tokens (prefix
   filtering). A set's overlap with the other group's union is an upper bound on its overlap with
   each member, so only sets whose bound reaches the threshold are compared with the members.

No step prunes a true match. Shingles and sets are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapsight.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
)
from gapsight.llm.links import with_components
from gapsight.llm.shared_keys import find_shared_keys
from gapsight.llm.shingles import ShingleSets
from gapsight.llm.tasks import (
    bucket_count,
    long_id,
    map_buckets,
    map_chunks,
    task_count,
    sanitize_text,
)
from gapsight.llm.token_groups import GROUP_SETS, summarize_similar_pairs
from gapsight.operators.lookup import join_lookup
from gapsight.storage.scratch import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# The prefilter samples this multiple of the largest unique-shingle fraction a match can have.
_PREFILTER_FACTOR = 1.6
_SHINGLES_PER_BUCKET = 1_000_000


@dataclass(frozen=True)
class _SimilarityRule:
    """The shingle size and Jaccard threshold, with the batch transforms that depend on them."""

    words: int
    percent: int

    def screened(self, sets: ShingleSets) -> np.ndarray:
        sample_fraction = _PREFILTER_FACTOR * (100 - self.percent) / 100
        return sets.hashes >> np.uint64(48) <= int(sample_fraction * 2**16)

    def describe(self, chunk: pa.RecordBatch) -> list:
        sets = ShingleSets.of(chunk["text"], self.words)
        node = pa.array(sets.digests, mask=sets.sizes == 0)
        return [chunk["doc_id"], node, sets.sizes, sets.total(self.screened(sets))]

    def screened_shingles(self, chunk: pa.RecordBatch) -> list[np.ndarray]:
        sets = ShingleSets.of(chunk["text"], self.words)
        is_sampled = self.screened(sets)
        row = parent_indices(sets.total(is_sampled))
        return [row, sets.hashes[is_sampled], sets.digests[row]]

    def all_shingles(self, chunk: pa.RecordBatch) -> list[np.ndarray]:
        sets = ShingleSets.of(chunk["text"], self.words)
        row = parent_indices(sets.sizes)
        high_bits = (sets.hashes >> np.uint64(32)).astype(np.int32)
        return [row, sets.hashes, sets.digests[row], high_bits, sets.sizes[row]]

    def linkable_sets(self, batch: pa.RecordBatch) -> Iterator[list]:
        """Yield the sets with enough shared tokens to match, with those tokens sorted rarest first.

        ``probes`` is the prefix length: matching sets have a common token in their prefixes.
        ``family`` is the minimum hash of a set's frequent tokens, so near duplicates usually share
        it. ``closeness`` is the number of frequent tokens minus the number of other tokens.
        """
        low_bits, node, high_bits, size, freq = (
            column.to_numpy() for column in batch.columns
        )
        token = high_bits.astype(np.int64) << 32 | low_bits.view(np.uint32)
        order = np.lexsort((token, freq, node))
        order = order[
            np.union1d(run_offsets(node[order]), run_offsets(token[order]))[:-1]
        ]
        node = node[order]
        token = token[order]
        size = size[order]
        freq = freq[order]

        offsets = run_offsets(node)
        starts, counts = offsets[:-1], np.diff(offsets)
        size = size[starts].astype(np.int64)
        prefix_len = counts + 1 - -(-size * self.percent // 100)
        is_frequent = freq >= np.repeat(freq[starts + counts // 2] // 2, counts)
        min_hash = np.minimum.reduceat(
            np.where(is_frequent, token, token.max()), starts
        )
        closeness = 2 * np.add.reduceat(is_frequent, starts, dtype=np.int64) - size

        mask = prefix_len > 0
        tokens = to_list_array(
            lengths_to_offsets(counts[mask]), token[np.repeat(mask, counts)]
        )
        yield [
            node[starts][mask],
            size[mask],
            min_hash[mask],
            closeness[mask],
            prefix_len[mask],
            tokens,
        ]


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    count_links: bool = False,
    group_sets: int = GROUP_SETS,
) -> DataFrame:
    """Cluster rows by linking full texts with a Jaccard similarity of at least ``min_percent``.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the connected
    component) for each row. Text is split on ASCII whitespace, and A to Z are lowercased. A text
    with fewer than ``shingle_words`` words is a single shingle.

    ``count_links`` adds each row's exact ``n_links``. This requires comparing all groups within a
    family of near duplicates pairwise, which is otherwise skipped.

    A text that is null or has no words has no shingles and no links. Rows with a null id are
    dropped, and repeated rows count as duplicates of each other. Other columns are ignored.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    rule = _SimilarityRule(shingle_words, min_percent)
    docs = docs.select(long_id(), sanitize_text()).filter(F.col("doc_id").isNotNull())
    rows = materialize(
        map_chunks(
            docs,
            rule.describe,
            "doc_id long, node long, n_shingles long, screened long",
        )
    )
    nodes = materialize(
        rows.filter(F.col("node").isNotNull())
        .groupBy("node", "n_shingles", "screened")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    )
    candidate_sets = _build_candidate_sets(
        docs, _prefilter_nodes(docs, rows, nodes, rule), rule
    )
    links = summarize_similar_pairs(
        candidate_sets, min_percent, group_sets, every_link=count_links
    )
    components = with_components(rows, "doc_id", nodes, links)
    components = components.select("doc_id", "n_shingles", "component_id", "n_links")
    return components if count_links else components.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the rows of ``docs`` with the smallest id in each component, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id are kept without comparison.
    """
    duplicate_ids = materialize(
        cluster_by_jaccard(docs, shingle_words, min_percent)
        .groupBy("doc_id")
        .agg(
            F.expr("any(doc_id = component_id)").alias("stays"),
            F.count("*").alias("rows"),
        )
        .filter("NOT stays OR rows > 1")
    )
    rows = docs.select(long_id(), F.struct("*").alias("row"))
    unique = join_lookup(rows, duplicate_ids.select("doc_id"), ["doc_id"], "left_anti")
    repeated = join_lookup(
        rows, duplicate_ids.filter("stays").select("doc_id"), ["doc_id"], "left_semi"
    )
    return unique.select("row.*").union(
        repeated.select("row.*").dropDuplicates(["doc_id", "text"])
    )


def _prefilter_nodes(
    docs: DataFrame, rows: DataFrame, nodes: DataFrame, rule: _SimilarityRule
) -> DataFrame:
    """Prune nodes whose sample already has too many unique shingles to reach the threshold."""
    shared = find_shared_keys(
        docs, rule.screened_shingles, {}, rows.agg(F.sum("screened")).first()[0]
    )
    shared_counts = shared.groupBy(F.col("holder").alias("node")).count()
    unique_count = F.col("screened") - F.coalesce(
        F.col("count") / F.col("copies"), F.lit(0)
    )
    is_candidate = 100 * unique_count <= (100 - rule.percent) * F.col("n_shingles")
    return materialize(nodes.join(shared_counts, "node", "left").filter(is_candidate))


def _build_candidate_sets(
    docs: DataFrame, nodes: DataFrame, rule: _SimilarityRule
) -> DataFrame:
    """Return the ``nodes`` with enough shared shingles to match, along with those shingles."""
    num_shingles = nodes.agg(F.sum("n_shingles")).first()[0]
    num_buckets = bucket_count(docs, num_shingles, _SHINGLES_PER_BUCKET)
    texts = join_lookup(
        docs, nodes.select(F.col("first").alias("doc_id")), ["doc_id"], "left_semi"
    )
    # Shuffle by id so that only globally frequent shingles are frequent within a chunk.
    shuffled = texts.repartition(task_count(docs, num_buckets), "doc_id")
    shared = find_shared_keys(
        shuffled, rule.all_shingles, {"high": "int", "size": "int"}, num_shingles
    )
    schema = "node long, size long, family long, closeness long, probes long, tokens array<long>"
    candidate_sets = map_buckets(
        shared, F.col("holder"), num_buckets, rule.linkable_sets, schema
    )
    copy_counts = nodes.filter(F.col("copies") > 1).select("node", "copies")
    return materialize(
        join_lookup(candidate_sets, copy_counts, ["node"]).fillna({"copies": 1})
    )
