"""Iterative graph algorithms on edge tables with the columns ``source`` and ``target``.

State is checkpointed to shared scratch space every iteration or every few iterations. This keeps
query plans short and limits recomputation after executor loss to the work since the last write.
"""

from __future__ import annotations

import contextlib
import itertools
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    xxhash64,
)

from forumweave.operators.frames import union_all
from forumweave.operators.joins import SALT, KeyProbe, Salting, lookup
from forumweave.storage.scratch import materialize, materialize_if_costly
from forumweave.storage.sizes import shuffle_partitions, will_broadcast

_ENDPOINT_COLUMNS = ("source", "target")
_BROADCAST_STEPS_PER_WRITE = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, dropping self-loops and keeping other columns."""
    reversed_edge = struct(col("target").alias("source"), col("source").alias("target"))
    other_columns = [
        column for column in edges.columns if column not in _ENDPOINT_COLUMNS
    ]
    non_loop_edges = edges.filter(col("source") != col("target"))
    return non_loop_edges.select(
        inline(array(struct(*_ENDPOINT_COLUMNS), reversed_edge)), *other_columns
    )


def relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge using ``labels``, a two-column (node, label) table."""
    relabelled = edges
    key_probe = KeyProbe(edges, ([endpoint] for endpoint in _ENDPOINT_COLUMNS))
    for endpoint, other_endpoint in (_ENDPOINT_COLUMNS, _ENDPOINT_COLUMNS[::-1]):
        endpoint_labels = labels.toDF(endpoint, f"{endpoint}_label")
        relabelled = lookup(
            relabelled,
            endpoint_labels,
            endpoint,
            row_id=other_endpoint,
            keys_like=key_probe,
        )
    return relabelled.drop(*_ENDPOINT_COLUMNS).withColumnsRenamed(
        {f"{endpoint}_label": endpoint for endpoint in _ENDPOINT_COLUMNS}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by a representative node.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). In each iteration, every node
    merges into its neighbour with the lowest hash. The graph shrinks by a constant factor
    regardless of topology, so long chains need few iterations, and the total cost is little more
    than that of the first iteration.
    """
    remaining_edges = materialize(
        symmetrize_edges(edges.select(*_ENDPOINT_COLUMNS)).distinct()
    )
    contractions = []
    while not contractions or not remaining_edges.isEmpty():
        priority = xxhash64("leader", lit(len(contractions)))
        representatives = (
            remaining_edges.select(
                col("source").alias("node"),
                explode(array(*_ENDPOINT_COLUMNS)).alias("leader"),
            )
            .groupBy("node")
            .agg(min_by("leader", priority).alias("leader"))
        )
        contractions.append(materialize_if_costly(representatives))
        remaining_edges = materialize(
            symmetrize_edges(relabel(remaining_edges, contractions[-1])).distinct()
        )

    components = contractions.pop()
    for representatives in reversed(contractions):
        resolved = lookup(
            representatives,
            components.toDF("leader", "final"),
            "leader",
            "left",
            row_id="node",
        )
        components = materialize_if_costly(
            resolved.select("node", coalesce("final", "leader").alias("leader"))
        )
    return components.toDF("node", "component")


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each ``source`` to its terminal node (``end``) and the number of ``hops`` to it.

    Each source must have exactly one outgoing edge. Both outputs are null for a path that enters
    a cycle. Pointer jumping doubles the distance covered in every iteration. Once an iteration
    resolves no path, no longer terminating path can exist, so all remaining paths are cyclic.
    """
    non_terminal_nodes = edges.select(
        col("source").alias("target"), lit(True).alias("goes_on")
    )
    paths = materialize(
        lookup(edges, non_terminal_nodes, "target", "left", row_id="source").select(
            *_ENDPOINT_COLUMNS,
            lit(1).cast("bigint").alias("hops"),
            isnull("goes_on").alias("ended"),
        )
    )
    resolved = paths.filter("ended")
    while all(paths.agg(count_if("ended"), count_if(~col("ended"))).first()):
        unresolved = paths.filter(~col("ended"))
        successors = resolved.union(unresolved).toDF(
            "target", "beyond", "further", "ends"
        )
        paths = materialize(
            lookup(unresolved, successors, "target", row_id="source").selectExpr(
                "source", "beyond AS target", "hops + further AS hops", "ends AS ended"
            )
        )
        resolved = resolved.union(paths.filter("ended"))
    cyclic_sources = paths.filter(~col("ended")).select("source")
    terminating_paths = resolved.selectExpr("source", "target AS `end`", "hops")
    return terminating_paths.unionByName(cyclic_sources, allowMissingColumns=True)


def page_rank(
    edges: DataFrame, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank: each ``node`` with ``weight_in``, ``weight_out`` and ``rank``.

    ``edges`` must have a ``weight`` column. In each iteration, every node receives the same
    teleport mass, from random jumps and dangling nodes, and propagates its previous mass along its
    edges. The final rank is therefore a sum over walks, where a walk of ``k`` steps carries the
    teleport mass from ``k`` iterations ago. This gives the same ranks as power iteration, but needs
    no global aggregation between steps, and each step touches only the nodes reachable by walks of
    that length.
    """
    edges = materialize(edges)
    endpoint_weights = edges.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, i, o)"
    )
    nodes = materialize(
        endpoint_weights.groupBy("node").agg(
            F.sum("i").alias("weight_in"), F.sum("o").alias("weight_out")
        )
    )
    out_weights = nodes.selectExpr("node AS source", "weight_out")
    transitions = lookup(edges, out_weights, "source", row_id="target").select(
        *_ENDPOINT_COLUMNS, (damping * col("weight") / col("weight_out")).alias("share")
    )
    walks = _propagate_mass(materialize(transitions), nodes.select("node"), iterations)

    # Each iteration's teleport mass brings the total to 1, given the mass propagated from earlier.
    mass_by_step = dict(walks.groupBy("steps").sum("amount").collect())
    teleport_masses: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            mass * mass_by_step.get(step, 0.0)
            for step, mass in enumerate(teleport_masses, 1)
        )
        teleport_masses.insert(0, (1 - propagated_mass) / mass_by_step.get(0, 1.0))
    rank = F.sum(col("amount") * get(lit(teleport_masses), "steps"))
    return nodes.join(walks.groupBy("node").agg(rank.alias("rank")), "node")


def _propagate_mass(
    transitions: DataFrame, nodes: DataFrame, max_steps: int
) -> DataFrame:
    """Return the mass (``amount``) per ``node`` and number of ``steps``; all nodes start at 1."""
    masses = nodes.withColumn("amount", lit(1.0))
    walks = [masses.withColumn("steps", lit(0))]
    # Steps in one query reuse their shuffles only if the edges are broadcast, not if cached.
    steps_per_write = _BROADCAST_STEPS_PER_WRITE if will_broadcast(transitions) else 1
    with _prepartition_by_source(transitions.filter(isnotnull("target"))) as join_edges:
        for step_batch in itertools.batched(range(1, max_steps + 1), steps_per_write):
            batch_results = []
            for step in step_batch:
                masses = (
                    join_edges(masses.withColumnRenamed("node", "source"))
                    .groupBy(col("target").alias("node"))
                    .agg(expr("sum(amount * share) AS amount"))
                )
                batch_results.append(masses.withColumn("steps", lit(step)))
            walks.append(materialize(union_all(batch_results)))
            masses = walks[-1].filter(col("steps") == step_batch[-1]).drop("steps")
    return union_all(walks)


@contextlib.contextmanager
def _prepartition_by_source(
    edges: DataFrame,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins values to the edges on ``source`` without reshuffling edges."""
    if will_broadcast(edges):
        yield lambda values: values.join(broadcast(edges), "source")
        return
    salting = Salting(edges, ["source"])
    join_keys = ["source", SALT]
    num_partitions = shuffle_partitions(edges.sparkSession)
    cached_edges = (
        salting.deal(edges, "target")
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
    )
    cached_edges.persist()
    try:
        yield lambda values: cached_edges.hint("merge").join(
            salting.copy(values), join_keys
        )
    finally:
        cached_edges.unpersist()
