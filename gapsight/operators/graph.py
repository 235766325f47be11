"""Connected components and chain traversal in a logarithmic number of iterations.

Each iteration is materialized in the shared checkpoint directory, so query plans stay short and a
lost executor costs only part of one iteration. Joins on a node are salted, since one high-degree
node may have most of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapsight.operators.skew import scan_keys, salted_join
from gapsight.storage.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label every non-isolated node with the smallest node in its connected component.

    Returns ``node`` and ``component``. Edges are rewired until each component is a star around its
    smallest node, using the alternating algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increases the edge count.
    """
    current_edges = materialize(
        edges.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(_rewire_edges(current_edges))

    members = F.explode(F.array("high", "low")).alias("node")
    return current_edges.select(members, F.col("low").alias("component")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()


def _rewire_edges(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbors, then its smaller ones, to its minimum neighbor."""
    (hot_low, hot_high), _ = scan_keys(edges, [["low"], ["high"]])

    min_neighbors = (
        edges.groupBy("high").agg(F.min("low").alias("lowest")).toDF("low", "lowest")
    )
    large_star_edges = (
        salted_join(edges, min_neighbors, ["low"], "left", left_hot=hot_low)
        .select("high", F.coalesce("lowest", "low").alias("low"))
        .distinct()
    )

    min_neighbors = large_star_edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        salted_join(large_star_edges, min_neighbors, ["high"], left_hot=hot_high)
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def find_chain_ends(nodes: DataFrame, node_col: str, successor_col: str) -> DataFrame:
    """Follow each node's successors to the terminal node of its chain.

    ``nodes`` has one row per node, including those that only occur as a successor. Returns
    ``node``, ``end`` and ``hops``; the last two are null if the chain runs into a cycle.

    Uses pointer jumping: in each iteration an unresolved node advances to its target's target,
    doubling its reach. Once an iteration resolves no node, only cycles and chains into them remain.
    """
    is_terminal = F.col(successor_col).isNull()
    state = materialize(
        nodes.select(
            F.col(node_col).alias("node"),
            F.coalesce(successor_col, node_col).alias("end"),
            F.when(is_terminal, 0).otherwise(1).cast("long").alias("hops"),
            is_terminal.alias("done"),
        )
    )
    resolved = state.filter("done")
    unresolved = state.filter("NOT done")

    prev_unresolved_count = None
    while True:
        (hot_keys,), summary = scan_keys(unresolved, [["end"]])
        if summary["rows"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = summary["rows"]

        targets = resolved.unionByName(unresolved).toDF(
            "end", "onward", "onward_hops", "done"
        )
        joined = salted_join(
            unresolved.drop("done"), targets, ["end"], left_hot=hot_keys
        )
        hops = F.col("hops") + F.col("onward_hops")
        state = materialize(
            joined.select(
                "node", F.col("onward").alias("end"), hops.alias("hops"), "done"
            )
        )
        resolved = resolved.unionByName(state.filter("done"))
        unresolved = state.filter("NOT done")

    return resolved.drop("done").unionByName(
        unresolved.select("node"), allowMissingColumns=True
    )
