"""Link matching members within groups of any size without enumerating all pairs.

Each group is hash-partitioned into blocks of bounded size. A tile holds one or two blocks and is
compared within a single task. It emits only a spanning forest: at most one link per member, giving
the same connected components as all of its matching pairs would.

The first pass compares each block with itself and with a pivot member replicated to all blocks.
Members connected to the pivot need no further comparison with each other. The second pass compares
only the unmatched members with every block, so a group of near-duplicates takes linear time at any
size. This does not hold for groups with many unmatched members, so callers can supply a fallback.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    signum,
    struct,
    when,
    xxhash64,
)

from forumweave.llm.batches import Columns, map_batches
from forumweave.operators.joins import lookup
from forumweave.storage.scratch import materialize
from forumweave.storage.sizes import shuffle_partitions

type Matcher = Callable[[int, np.ndarray], np.ndarray]

_TILES_PER_BATCH = 4096
# Each unmatched block replicates its group once more. Above this limit, use the fallback if given.
_MAX_UNMATCHED_BLOCKS = 8


def link_in_tiles(
    members: DataFrame,
    load_features: Callable[[DataFrame], DataFrame],
    matcher: Callable[[pa.RecordBatch], Matcher],
    fallback: Callable[[DataFrame], DataFrame] | None = None,
    pivot_by: str | None = None,
) -> DataFrame:
    """Return ``source`` to ``target`` links that connect all matching members of each group.

    Each member has a ``node``, a ``group`` and a ``weight`` (the fraction of a block it occupies).
    ``load_features`` adds the columns used for comparison. ``matcher`` takes a tile and returns a
    function that selects the candidate rows matching a given row. Rows that are already connected
    are skipped. If provided, ``fallback`` receives all members of groups with too many unmatched
    blocks and returns their links. The pivot is the member with the highest ``pivot_by`` value, or
    the smallest node by default; the choice only affects performance.
    """
    pivot = F.max(struct(pivot_by, "node"))["node"] if pivot_by else F.min("node")
    enriched = materialize(
        lookup(members, _summarize_groups(members, pivot), "group", row_id="node")
    )
    forests = materialize(
        _compare(_assign_pivot_tiles(load_features(enriched)), matcher)
    )
    links = forests.drop("group")

    multi_block = enriched.filter((col("blocks") > 1) & (col("node") != col("pivot")))
    if multi_block.isEmpty():
        return links
    pending = materialize(_groups_with_unmatched(multi_block, forests))
    exceeds_limit = col("stray_blocks") > _MAX_UNMATCHED_BLOCKS
    if fallback and not pending.filter(exceeds_limit).isEmpty():
        links = links.unionByName(
            fallback(pending.filter(exceeds_limit).select(*members.columns))
        )
        pending = pending.filter(~exceeds_limit)
    if pending.isEmpty():
        return links
    return links.union(
        _compare(_assign_unmatched_tiles(load_features(pending)), matcher).drop("group")
    )


def link_whole_groups(members: DataFrame) -> DataFrame:
    """Return links that connect all members of each group, whether or not they match."""
    min_nodes = members.groupBy("group").agg(F.min("node").alias("target"))
    linked = lookup(members, min_nodes, "group", row_id="node").filter("node != target")
    return linked.select(col("node").alias("source"), "target")


def _summarize_groups(members: DataFrame, pivot: Column) -> DataFrame:
    """Compute ``blocks`` and ``pivot`` per multi-member group, deduplicating identical groups."""
    return (
        members.groupBy("group")
        .agg(
            count("*").alias("size"),
            pivot.alias("pivot"),
            bit_xor(xxhash64("node")).alias("fingerprint"),
            ceil(F.sum("weight")).alias("blocks"),
        )
        .filter(col("size") > 1)
        .groupBy("size", "pivot", "fingerprint")
        .agg(F.min("group").alias("group"), F.max("blocks").alias("blocks"))
        .select("group", "blocks", "pivot")
    )


def _assign_pivot_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to its own block's tile and replicate the pivot to every block."""
    all_blocks = sequence(lit(0), col("blocks") - 1)
    own_block = array(pmod(xxhash64("node"), "blocks"))
    blocks = when(col("node") == col("pivot"), all_blocks).otherwise(own_block)
    return members.withColumn("block", explode(blocks)).withColumn(
        "partner", col("block")
    )


def _groups_with_unmatched(members: DataFrame, links: DataFrame) -> DataFrame:
    """Keep groups with unmatched members, adding ``is_stray`` and block counts by match status."""
    # A forest links each node to the first node of its tree, and the pivot sorts first in a tile.
    flagged = materialize(
        members.join(links.toDF("group", "node", "root"), ["group", "node"], "left")
        .withColumn("is_stray", ~col("root").eqNullSafe(col("pivot")))
        .drop("root", "blocks")
    )
    block_counts = flagged.groupBy("group").agg(
        expr("ceil(sum(weight) FILTER (WHERE is_stray))").alias("stray_blocks"),
        expr("ceil(sum(if(is_stray, 0, weight)))").alias("settled_blocks"),
    )
    return lookup(
        flagged, block_counts.filter(col("stray_blocks") > 0), "group", row_id="node"
    )


def _assign_unmatched_tiles(members: DataFrame) -> DataFrame:
    """Pair each member's block with every unmatched block. Unmatched blocks are numbered first."""
    node_hash = xxhash64("node")
    unmatched_blocks = col("stray_blocks")
    is_unmatched = col("is_stray")
    block = when(is_unmatched, pmod(node_hash, unmatched_blocks)).otherwise(
        unmatched_blocks + pmod(node_hash, "settled_blocks")
    )
    n_partners = unmatched_blocks + when(is_unmatched, col("settled_blocks")).otherwise(
        0
    )
    return members.withColumn("block", block).withColumn(
        "partner", explode(sequence(lit(0), n_partners - 1))
    )


def _compare(
    members: DataFrame, matcher: Callable[[pa.RecordBatch], Matcher]
) -> DataFrame:
    """Compute the spanning forest of each tile (the rows of a ``block`` and its ``partner``)."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        forests = (
            _spanning_forest(tile, matcher(tile)) for tile in _iter_tiles(batches)
        )
        for forest_batch in itertools.batched(forests, _TILES_PER_BATCH):
            yield list(np.concatenate(forest_batch, axis=1))

    low = least("block", "partner")
    high = greatest("block", "partner")
    tiled = (
        members.withColumn("tile", shiftleft(low, 32) + high)
        .withColumn("side", signum(col("block") - col("partner")).cast("tinyint"))
        .drop("block", "partner", "weight")
        .repartition(shuffle_partitions(members.sparkSession), "group", "tile")
        .sortWithinPartitions(
            "group", "tile", "side", col("node") != col("pivot"), "node"
        )
    )
    return map_batches(
        tiled, link_partition, "group bigint, source bigint, target bigint"
    )


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_slices() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in batches:
            groups = batch["group"].to_numpy()
            tiles = batch["tile"].to_numpy()
            bounds = 1 + np.flatnonzero(
                (groups[1:] != groups[:-1]) | (tiles[1:] != tiles[:-1])
            )
            for start, end in itertools.pairwise([0, *bounds.tolist(), len(batch)]):
                yield (groups[start], tiles[start]), batch[start:end]

    for _, tile_slices in itertools.groupby(iter_slices(), lambda item: item[0]):
        parts = [rows for _, rows in tile_slices]
        yield pa.concat_batches(parts) if len(parts) > 1 else parts[0]


def _spanning_forest(tile: pa.RecordBatch, find_matches: Matcher) -> np.ndarray:
    """Build a spanning forest of matches between a tile's two blocks, or within its only block."""
    nodes = tile["node"].to_numpy()
    sides = tile["side"].to_numpy()
    first_block_size = np.count_nonzero(sides < 0)
    roots = np.arange(len(nodes))
    for row in range(first_block_size if sides[0] else len(nodes) - 1):
        start = max(row + 1, first_block_size)
        candidates = start + np.flatnonzero(roots[start:] != roots[row])
        if len(candidates) and len(matches := find_matches(row, candidates)):
            merged_roots = np.append(roots[matches], roots[row])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return np.stack([tile["group"].to_numpy(), nodes, nodes[roots]])[
        :, nodes != nodes[roots]
    ]
