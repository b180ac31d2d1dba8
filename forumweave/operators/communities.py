"""Community detection on a weighted graph using the Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain; each community is then
collapsed into a node and the process repeats. This implementation updates all nodes synchronously.
To stop neighbours from swapping communities, iterations alternate between allowing moves to lower
and to higher community labels. Gains are integers, so the result does not depend on row order.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from forumweave.operators.graph import symmetrize_edges, relabel
from forumweave.operators.joins import lookup
from forumweave.storage.scratch import materialize, materialize_if_costly


def find_communities(edges: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Return each ``node`` with its ``strength`` (weighted degree) and ``community`` label.

    ``edges`` has ``source``, ``target`` and an integer ``weight``, with one row per pair. A level
    ends when an iteration improves modularity by less than ``tolerance``.
    """
    adjacency = materialize(symmetrize_edges(edges))
    nodes = adjacency.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    total_weight = adjacency.agg(F.sum("weight")).first()[0] or 0
    memberships = level_nodes = materialize(nodes.withColumn("community", col("node")))
    while (
        total_weight
        and (reassigned := _move_nodes(adjacency, level_nodes, total_weight, tolerance))
        is not level_nodes
    ):
        labels = reassigned.select("node", "community")
        memberships = materialize_if_costly(
            lookup(
                memberships,
                labels.toDF("community", "merged"),
                "community",
                row_id="node",
            ).select("node", "strength", col("merged").alias("community"))
        )
        adjacency = materialize(
            relabel(adjacency, labels)
            .filter(col("source") != col("target"))
            .groupBy("source", "target")
            .agg(F.sum("weight").alias("weight"))
        )
        communities = reassigned.groupBy("community").agg(
            F.sum("strength").alias("strength")
        )
        level_nodes = materialize(communities.withColumn("node", col("community")))
    return memberships


def _move_nodes(
    adjacency: DataFrame, initial: DataFrame, total_weight: int, tolerance: float
) -> DataFrame:
    """Return the best assignment found by local moves, or ``initial`` itself if none is better."""
    best = initial
    best_modularity = None
    current = initial
    for to_lower_label in itertools.cycle((True, False)):
        proposed = materialize(
            _propose_moves(adjacency, current, total_weight, to_lower_label)
        )
        # The stay gains sum to the current assignment's modularity, up to a constant.
        modularity = int(proposed.agg(F.sum("stay_gain")).first()[0]) / total_weight**2
        if best_modularity is not None and modularity < best_modularity + tolerance:
            return current if modularity > best_modularity else best
        best = current
        best_modularity = modularity
        current = proposed


def _propose_moves(
    adjacency: DataFrame, nodes: DataFrame, total_weight: int, to_lower_label: bool
) -> DataFrame:
    """Return each node's best ``community`` in the allowed direction, and its gain from staying.

    The gain is the edge weight between the node and a community minus the weight expected by
    chance, scaled by ``total_weight`` to keep it an integer.
    """
    neighbours = nodes.selectExpr("node AS target", "community")
    community_weights = lookup(
        adjacency, neighbours, "target", row_id="source"
    ).selectExpr("source AS node", "community", "weight")
    candidates = (
        community_weights.union(nodes.selectExpr("node", "community", "0L"))
        .groupBy("node", "community")
        .agg(F.sum("weight").alias("weight"))
    )
    candidates = materialize_if_costly(candidates)
    community_strengths = nodes.groupBy("community").agg(
        F.sum("strength").alias("size")
    )
    current_memberships = nodes.selectExpr("node", "strength", "community AS home")
    enriched_candidates = lookup(
        lookup(candidates, community_strengths, "community", row_id="node"),
        current_memberships,
        "node",
        row_id="community",
        keys_like=candidates,
    )

    community = col("community")
    current = col("home")
    is_current = community == current
    weight, strength = (
        col(name).cast("decimal(18,0)") for name in ("weight", "strength")
    )
    strength_excluding_node = col("size") - when(is_current, col("strength")).otherwise(
        0
    )
    gain = weight * total_weight - strength * strength_excluding_node
    return (
        enriched_candidates.filter(
            community <= current if to_lower_label else community >= current
        )
        .groupBy("node", "strength")
        .agg(
            F.min(struct(-gain, ~is_current, community))["community"].alias(
                "community"
            ),
            F.max(when(is_current, gain)).alias("stay_gain"),
        )
    )
