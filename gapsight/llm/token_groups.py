"""The token-group matrix: groups of similar sets, each stored with the union of its tokens."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapsight.llm.arrays import (
    flatten_lists,
    group_indices,
    parent_indices,
    concat_ranges,
)
from gapsight.llm.links import LINK_SUMMARY_SCHEMA, concat_summaries, summarise_links
from gapsight.llm.tasks import bucket_count, map_buckets, map_partitions
from gapsight.operators.graph import connected_components
from gapsight.operators.lookup import join_lookup
from gapsight.operators.skew import find_hot_keys, salted_join
from gapsight.storage.scratch import materialize

# Approximate maximum number of sets and tokens per group when splitting a family.
GROUP_SETS = 256
GROUP_TOKENS = 1 << 18

# For families with more groups than this, it is cheaper to find connected components first.
LARGE_FAMILY_THRESHOLD = 16

_TOKENS_PER_BUCKET = 2_000_000
_TOKEN_BATCH_SIZE = 8_192

_GROUP_SCHEMA = (
    "group long, parts long, label long, closeness long, probes array<long>, "
    "tokens array<long>, nodes array<long>, sizes array<long>, copies array<long>, bits binary"
)


class _TokenGroup(NamedTuple):
    """A group's sorted union of ``tokens``, its members, and a token-by-member bitmap."""

    tokens: np.ndarray
    nodes: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    bits: np.ndarray

    @classmethod
    def each_of(cls, column: pa.StructArray) -> Iterator[_TokenGroup]:
        *list_columns, bitmaps = column.flatten()
        arrays = (np.split(*flatten_lists(values))[1:-1] for values in list_columns)
        for tokens, *member_fields, bits in zip(*arrays, bitmaps.to_pylist()):
            yield cls(
                tokens,
                *member_fields,
                np.frombuffer(bits, np.uint8).reshape(len(tokens), -1),
            )

    def holdings(self, token_idx: np.ndarray) -> Iterator[np.ndarray]:
        """Yield 0/1 token-by-member matrices for the tokens at ``token_idx``, in batches."""
        for start in range(0, len(token_idx), _TOKEN_BATCH_SIZE):
            bits = self.bits[token_idx[start : start + _TOKEN_BATCH_SIZE]]
            yield np.unpackbits(bits, axis=1, count=len(self.nodes))


def summarize_similar_pairs(
    sets: DataFrame, min_percent: int, group_sets: int, every_link: bool
) -> DataFrame:
    """Summarize the pairs of ``sets`` with a Jaccard similarity of at least ``min_percent``.

    Each set is a ``node`` with its ``size``, its ``copies``, its potentially shared ``tokens``, and
    its prefix-filter length in ``probes``: any matching set shares one of that many leading tokens.
    Sets in the same ``family`` are similar, and one with high ``closeness`` is likely their
    original. The result has the schema ``LINK_SUMMARY_SCHEMA``.

    Unless ``every_link`` is set, links between nodes already known to be connected are skipped. The
    groups of a large family are first compared only with its likely original. Each resulting large
    component is then labelled so that it is not compared with itself. This keeps the cost roughly
    linear in the family size, while the connected components remain exact.
    """
    groups = _build_groups(
        sets.withColumn("label", F.lit(None).cast("long")), group_sets
    )
    hot_groups = groups.filter(F.col("parts") > LARGE_FAMILY_THRESHOLD)
    if every_link or hot_groups.isEmpty():
        return _links(
            groups,
            _find_candidate_group_pairs(
                _explode_probe_tokens(groups), groups, min_percent
            ),
            min_percent,
        )

    representative = F.max_by("one", F.struct("closeness", "one")).alias("other")
    seed_pairs = join_lookup(
        _explode_probe_tokens(hot_groups),
        _explode_probe_tokens(hot_groups).groupBy("token").agg(representative),
        ["token"],
    )
    seed_links = materialize(
        _links(hot_groups, seed_pairs.filter("one != other"), min_percent)
    )

    components = materialize(
        connected_components(seed_links, "node", "root").toDF("node", "label")
    )
    large_components = (
        components.groupBy("label").count().filter(F.col("count") > group_sets)
    )
    labelled = join_lookup(
        sets,
        join_lookup(components, large_components, ["label"], "left_semi"),
        ["node"],
    )
    groups = _build_groups(
        labelled.withColumn("family", F.coalesce("label", "family")), group_sets
    )

    # Exclude each token's most frequent label from the probe side; all others still match it.
    label_modes = (
        _explode_probe_tokens(groups)
        .dropna()
        .groupBy("token")
        .agg(F.mode("label").alias("usual"))
    )
    probes = join_lookup(_explode_probe_tokens(groups), label_modes, ["token"]).filter(
        "label IS NULL OR label != usual"
    )
    return seed_links.union(
        _links(
            groups,
            _find_candidate_group_pairs(probes, groups, min_percent),
            min_percent,
        )
    )


def _build_groups(sets: DataFrame, group_sets: int) -> DataFrame:
    """Materialize the groups of ``sets``, with the group count of a split family in ``parts``."""
    groups_needed = F.greatest(
        F.count("*") / group_sets, F.sum(F.size("tokens")) / GROUP_TOKENS
    )
    split_families = (
        sets.groupBy("family")
        .agg(F.ceil(groups_needed).alias("parts"))
        .filter(F.col("parts") > 1)
    )
    grouped = join_lookup(sets, split_families, ["family"]).withColumn(
        "group", F.xxhash64("family", F.pmod(F.xxhash64("node"), "parts"))
    )
    num_buckets = bucket_count(
        sets, sets.agg(F.sum("size")).first()[0], _TOKENS_PER_BUCKET
    )
    return materialize(
        map_buckets(grouped, F.col("group"), num_buckets, _build, _GROUP_SCHEMA)
    )


def _explode_probe_tokens(groups: DataFrame) -> DataFrame:
    return groups.select(
        F.explode("probes").alias("token"),
        F.col("group").alias("one"),
        F.array_min("sizes").alias("least"),
        F.array_max("sizes").alias("most"),
        "label",
        "closeness",
    )


def _find_candidate_group_pairs(
    probes: DataFrame, groups: DataFrame, min_percent: int
) -> DataFrame:
    """Pair groups (``one``, ``other``) of compatible size that share a probe token but no label."""
    targets = _explode_probe_tokens(groups).select(
        "token", F.struct("*").alias("sought")
    )
    is_candidate = F.expr(
        f"100 * most >= {min_percent} * sought.least AND 100 * sought.most >= {min_percent} * least"
        " AND coalesce(label != sought.label, one != sought.one)"
    )
    hot_keys = find_hot_keys(targets, ["token"])
    candidates = salted_join(
        probes,
        targets,
        ["token"],
        left_hot=hot_keys,
        right_hot=hot_keys,
        condition=is_candidate,
    )
    return candidates.select("one", F.col("sought.one").alias("other"))


def _links(groups: DataFrame, meetings: DataFrame, min_percent: int) -> DataFrame:
    """Find links between the group pairs in ``meetings`` and within each unlabelled group."""
    group_data = groups.select("group", F.struct(*_TokenGroup._fields).alias("content"))
    group_pairs = (
        meetings.select(F.least("one", "other"), F.greatest("one", "other"))
        .toDF("one", "other")
        .distinct()
        .join(group_data.toDF("one", "queries"), "one")
        .join(group_data.toDF("other", "target"), "other")
    )
    unlabelled_groups = groups.filter("label IS NULL AND size(nodes) > 1").select(
        F.struct(*_TokenGroup._fields)
    )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            pairs = zip(
                _TokenGroup.each_of(batch.columns[0]),
                _TokenGroup.each_of(batch.columns[-1]),
            )
            yield from concat_summaries(
                summary
                for pair in pairs
                for summary in _compare_groups(*pair, min_percent)
            )

    cross_group_links = map_partitions(
        group_pairs.select("queries", "target"), compare_batches, LINK_SUMMARY_SCHEMA
    )
    return cross_group_links.union(
        map_partitions(unlabelled_groups, compare_batches, LINK_SUMMARY_SCHEMA)
    )


def _build(sets: pa.RecordBatch) -> Iterator[list]:
    node, size, copies, probes, closeness = (
        sets[name].to_numpy()
        for name in ("node", "size", "copies", "probes", "closeness")
    )
    tokens, offsets = flatten_lists(sets["tokens"])
    starts = offsets[:-1]
    counts = np.diff(offsets)
    representatives = []
    rows = []
    for members in group_indices(sets["group"].to_numpy()):
        member_tokens = tokens[concat_ranges(starts[members], counts[members])]
        token_union, token_idx = np.unique(member_tokens, return_inverse=True)
        member_idx = parent_indices(counts[members])
        bits = np.zeros((len(token_union), (len(members) + 7) // 8), np.uint8)
        np.bitwise_or.at(
            bits, (token_idx, member_idx // 8), (128 >> member_idx % 8).astype(np.uint8)
        )
        probe_tokens = np.unique(
            tokens[concat_ranges(starts[members], probes[members])]
        )
        member_fields = (node[members], size[members], copies[members])
        rows.append((probe_tokens, token_union, *member_fields, bits.tobytes()))
        representatives.append(members[closeness[members].argmax()])
    group_metadata = sets.select(["group", "parts", "label", "closeness"]).take(
        representatives
    )
    yield [*group_metadata.columns, *zip(*rows)]


def _compare_groups(
    queries: _TokenGroup, target: _TokenGroup, min_percent: int
) -> Iterator[np.ndarray]:
    _, query_token_idx, target_token_idx = np.intersect1d(
        queries.tokens, target.tokens, True, return_indices=True
    )
    max_overlap = sum(
        query_bits.sum(axis=0, dtype=np.int64)
        for query_bits in queries.holdings(query_token_idx)
    )
    candidate_idx = np.flatnonzero(100 * max_overlap >= min_percent * queries.sizes)
    if not len(candidate_idx):
        return

    overlap = sum(
        (
            query_bits[:, candidate_idx].T.astype(np.float32)
            @ target_bits.astype(np.float32)
        ).astype(np.int64)
        for query_bits, target_bits in zip(
            queries.holdings(query_token_idx), target.holdings(target_token_idx)
        )
    )
    union_sizes = queries.sizes[candidate_idx, None] + target.sizes - overlap
    left, right = np.nonzero(100 * overlap >= min_percent * union_sizes)
    left = candidate_idx[left]
    if queries.nodes[0] == target.nodes[0]:
        yield summarise_links(
            target.nodes, target.copies, left[left < right], right[left < right]
        )
    else:
        nodes = np.concatenate([queries.nodes, target.nodes])
        copies = np.concatenate([queries.copies, target.copies])
        yield summarise_links(nodes, copies, left, len(queries.nodes) + right)
