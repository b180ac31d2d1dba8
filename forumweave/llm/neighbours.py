"""Approximate nearest neighbour search by inner product over sharded robust-pruned graphs.

Vectors are hash-partitioned into shards of bounded size, so clusters and frequent vectors cannot
cause skew. Each shard's graph is built in one task and stored as rows. Queries are sent to every
shard in blocks of bounded size, and only the top-k matches per query and shard are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from forumweave.llm.batches import Columns, to_record_batch, prepare_task_schema
from forumweave.llm.pruned_graph import (
    NO_NODE,
    Graph,
    GraphConfig,
    build_graph,
    to_scaled_float32,
)
from forumweave.llm.texts import lengths_to_bounds
from forumweave.operators.frames import top_per_group
from forumweave.storage.scratch import materialize

type _Proposer = Callable[[pa.Table, np.ndarray], Callable[[np.ndarray], np.ndarray]]

_NODE_SCHEMA = """
    shard bigint, node int, vec_ids array<bigint>, vector array<double>, edges array<int>,
    is_entry boolean
"""
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
# The index is replicated once per query block, and the queries once per shard. Total replication
# is lowest when blocks and shards are about the same size.
_BLOCK_SIZE = 12_000
_QUERY_BATCH_SIZE = 256
_MAX_TASKS = 200_000


def build_index(
    vectors: DataFrame, config: GraphConfig = GraphConfig(), *, shard_size: int = 12_000
) -> DataFrame:
    """Build a sharded graph index from ``vec_id`` and ``embedding``, with one row per node.

    Rows are dropped if the id is null, or if the vector is null, zero or has a null or non-finite
    component. Rows are deduplicated, and identical vectors in a shard share one node. Shorter
    vectors are zero-padded. Empty input produces an empty index. Other columns are ignored.

    Search cost per shard is roughly independent of its size, so increase ``shard_size`` with the
    corpus as far as task memory allows. The index can be written and read like any other table.
    """
    schema = prepare_task_schema(vectors.sparkSession, _NODE_SCHEMA)

    def build_shard(rows: pa.Table) -> pa.Table:
        distinct, nodes = np.unique(
            _to_matrix(rows["vector"]), axis=0, return_inverse=True
        )
        graph = build_graph(distinct, config)
        ids = rows["vec_id"].to_numpy()
        ids_by_node = ids[np.lexsort([ids, nodes])]
        columns = [
            np.full(len(distinct), rows["shard"][0].as_py()),
            np.arange(len(distinct)),
            pa.LargeListArray.from_arrays(
                lengths_to_bounds(np.bincount(nodes)), ids_by_node
            ),
            list(distinct),
            list(graph.edges),
            np.isin(np.arange(len(distinct)), graph.entries),
        ]
        return pa.table(to_record_batch(columns, schema))

    sharded_df, num_shards = _partition_vectors(vectors, "shard", shard_size)
    return materialize(
        sharded_df.repartitionById(num_shards, col("shard"))
        .groupBy("shard")
        .applyInArrow(build_shard, _NODE_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    beam: int = 128,
    block_size: int = _BLOCK_SIZE,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours by inner product, excluding its own id.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact double-precision
    ``score``; ties go to the smaller id. Queries use the same columns and validity rules as
    ``build_index``. If a query or indexed id has several vectors, its highest score is used.
    A wider ``beam`` improves recall, and ``block_size`` is the target number of queries per task.
    """

    def make_graph_search(
        nodes: pa.Table, vectors: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        edges = pc.list_flatten(nodes["edges"]).to_numpy().reshape(len(nodes), -1)
        entries = np.flatnonzero(nodes["is_entry"].to_numpy())
        graph = Graph(to_scaled_float32(vectors), edges, entries)
        return lambda batch: graph.search(
            to_scaled_float32(batch, axis=1), max(beam, k + 1)
        )

    return _search(index, queries, k, block_size, make_graph_search)


def brute_force_search(
    index: DataFrame, queries: DataFrame, k: int, *, block_size: int = _BLOCK_SIZE
) -> DataFrame:
    """Run an exact version of ``search_index`` that compares each query with every vector."""

    def make_exact_search(
        nodes: pa.Table, vectors: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        by_id = np.argsort(pc.list_element(nodes["vec_ids"], 0).to_numpy())
        # Over-fetch: self-matches and ids with several vectors use slots without adding results.
        ids = pc.list_flatten(nodes["vec_ids"])
        limit = k + 1 + len(ids) - len(ids.unique())
        return lambda batch: by_id[
            np.argsort(-batch @ vectors[by_id].T, kind="stable")[:, :limit]
        ]

    return _search(index, queries, k, block_size, make_exact_search)


def recall(retrieved_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    hits_df = exact_df.select(*join_keys).join(
        retrieved_df.select(*join_keys, "rank"), join_keys, "left"
    )
    hit_rate = hits_df.agg(avg(isnotnull("rank").cast("int"))).first()[0]
    return 1.0 if hit_rate is None else hit_rate


def _search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_size: int,
    search_factory: _Proposer,
) -> DataFrame:
    schema = prepare_task_schema(index.sparkSession, _MATCH_SCHEMA)

    def search_shard(nodes: pa.Table, block: pa.Table) -> pa.Table:
        if not len(nodes) or not len(block):
            return schema.empty_table()
        nodes = nodes.sort_by("node")
        vectors = _to_matrix(nodes["vector"])
        find_candidates = search_factory(nodes, vectors)
        # Identical vectors tie on score, so only their smallest ids can reach the top k.
        ids = pc.list_slice(nodes["vec_ids"].combine_chunks(), 0, k + 1)
        matches = []
        for batch in block.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
            query_vectors = _to_matrix(batch["vector"], vectors.shape[1])
            top_k = _rerank_top_k(
                batch["vec_id"].to_numpy(),
                query_vectors,
                find_candidates(query_vectors),
                vectors,
                ids,
                k,
            )
            matches.append(to_record_batch(top_k, schema))
        return pa.Table.from_batches(matches)

    query_blocks_df, num_blocks = _partition_vectors(queries, "block", block_size)
    num_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    num_tasks = min(num_shards * num_blocks, _MAX_TASKS)

    def replicate_and_group(df: DataFrame, replica_col: str, count: int) -> DataFrame:
        replicated_df = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(count - 1)))
        )
        group_key = col("shard").cast("bigint") * num_blocks + col("block")
        return (
            replicated_df.withColumn("visit", group_key)
            .repartition(num_tasks, "visit")
            .groupBy("visit")
        )

    matches_df = (
        replicate_and_group(index, "block", num_blocks)
        .cogroup(replicate_and_group(query_blocks_df, "shard", num_shards))
        .applyInArrow(search_shard, _MATCH_SCHEMA)
        .repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    ranked_df = top_per_group(matches_df, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _rerank_top_k(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    candidates: np.ndarray,
    vectors: np.ndarray,
    ids: pa.ListArray,
    k: int,
) -> Columns:
    """Compute exact scores for the candidate nodes and keep the top ``k`` ids per query."""
    rows, slots = np.nonzero(candidates != NO_NODE)
    nodes = candidates[rows, slots]
    scores = np.zeros(len(nodes))
    for left, right in zip(query_vectors.T, vectors.T, strict=True):
        scores += left[rows] * right[nodes]
    id_lists = ids.take(nodes)
    pairs = pc.list_parent_indices(id_lists).to_numpy()
    matches = (
        pa.table(
            {
                "query": query_ids[rows[pairs]],
                "id": id_lists.flatten(),
                "score": scores[pairs],
            }
        )
        .filter(pc.field("query") != pc.field("id"))
        .group_by(["query", "id"], use_threads=False)
        .aggregate([("score", "max")])
        .sort_by(
            [("query", "ascending"), ("score_max", "descending"), ("id", "ascending")]
        )
    )
    query, vec_id, score = (
        matches[name].to_numpy() for name in ("query", "id", "score_max")
    )
    is_top_k = np.arange(len(query)) - np.searchsorted(query, query) < k
    return [query[is_top_k], vec_id[is_top_k], score[is_top_k]]


def _partition_vectors(
    df: DataFrame, bucket_col: str, bucket_size: int
) -> tuple[DataFrame, int]:
    """Hash distinct valid rows into buckets of about ``bucket_size``; return (rows, bucket count)."""

    def is_finite(component: Column) -> Column:
        return coalesce(F.abs(component) < float("inf"), lit(False))

    valid_df = materialize(
        df.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
        )
        .filter(isnotnull("vec_id") & forall("vector", is_finite))
        .filter(exists("vector", lambda component: component != 0))
        .distinct()
    )
    num_buckets = max(1, -(-valid_df.count() // bucket_size))
    bucket = pmod(xxhash64("vec_id", "vector"), lit(num_buckets)).cast("int")
    return valid_df.withColumn(bucket_col, bucket), num_buckets


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width`` (default: the longest)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]
