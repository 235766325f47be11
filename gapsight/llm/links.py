"""Compute link counts and connected components from verified links without materializing pairs.

Rows with identical content form one *node*. After comparing a block of nodes, a task emits one row
per linked node, with its number of linked rows and the smallest reachable node in that block. These
summary rows preserve the connectivity of the pairs, but never outnumber the nodes in the block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapsight.llm.arrays import find_roots
from gapsight.operators.graph import connected_components
from gapsight.operators.lookup import join_lookup
from gapsight.storage.scratch import materialize

LINK_SUMMARY_SCHEMA = "node long, partners long, root long"


def summarise_links(
    nodes: np.ndarray, row_counts: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return ``LINK_SUMMARY_SCHEMA`` columns for links between ``nodes[src]`` and ``nodes[dst]``.

    Each link must appear once. ``row_counts`` is the number of rows each node represents.
    """
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, src, row_counts[dst])
    np.add.at(link_counts, dst, row_counts[src])

    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        roots = find_roots(roots)
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    return np.stack([nodes, link_counts, min_nodes[roots]])[:, link_counts > 0]


def concat_summaries(summaries: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate per-block ``summaries`` into one batch, yielding nothing if there are none."""
    if summaries := list(summaries):
        yield np.concatenate(summaries, axis=1)


def with_components(
    df: DataFrame, id_col: str, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id``, the smallest ``id_col`` in the connected component.

    ``df`` has a ``node`` column, which may be null for unlinked rows. ``nodes`` lists each ``node``
    with its row count (``copies``) and smallest row id (``first``). ``links`` follows
    ``LINK_SUMMARY_SCHEMA``.
    """
    links = materialize(
        links.groupBy("node", "root").agg(F.sum("partners").alias("partners"))
    )
    node_components = (
        links.groupBy("node")
        .agg(F.sum("partners").alias("partners"))
        .join(connected_components(links, "node", "root"), "node")
    )
    linked_nodes = materialize(
        nodes.join(node_components, "node", "left")
        .select(
            "node",
            "first",
            F.expr("copies - 1 + coalesce(partners, 0)").alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
        .filter(F.col("n_links") > 0)
    )
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    node_lookup = join_lookup(linked_nodes, component_ids, ["component"]).select(
        "node", "n_links", "component_id"
    )
    singleton_defaults = {
        "n_links": F.coalesce("n_links", F.lit(0)),
        "component_id": F.coalesce("component_id", id_col),
    }
    return join_lookup(df, node_lookup, ["node"]).withColumns(singleton_defaults)
