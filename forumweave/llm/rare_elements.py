"""Partition sets into blocks with linear work, keeping every similar pair in the same block.

Uses prefix filtering (Xiao et al., 2008): with elements ordered by ascending frequency, two similar
sets overlap enough to share an element in their prefixes, so only prefix elements need to link
sets. High-frequency elements, such as boilerplate, sort last and only link sets that contain little
else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from forumweave.operators.graph import connected_components
from forumweave.operators.joins import lookup
from forumweave.storage.scratch import materialize


def split_by_rare_elements(elements: DataFrame, threshold_pct: int) -> DataFrame:
    """Assign each ``node`` to a ``component`` that contains all sets similar to it.

    Sets are similar if their Jaccard similarity is at least ``threshold_pct`` percent. ``elements``
    has one row per distinct ``element`` of each ``node``, with the set's ``size``, and is scanned
    several times. Isolated nodes are omitted. ``typicality`` is the mean number of other sets that
    contain each of a node's elements; an original scores higher than its copies.
    """
    shared_df = materialize(
        elements.groupBy("element").count().filter(col("count") > 1)
    )
    node_window = Window.partitionBy("node")
    frequency_window = node_window.orderBy(desc("count"), "element")
    # Positional filter: overlap is at most the number of elements from the rarest shared one onward.
    max_overlap = col("most_shared")
    size = col("size")
    prefix_df = materialize(
        lookup(elements, shared_df, "element", row_id="node")
        .withColumn("most_shared", row_number().over(frequency_window).cast("bigint"))
        .withColumn("typicality", F.sum(col("count") - 1).over(node_window) / size)
        .filter(100 * max_overlap >= threshold_pct * size)
    )

    def can_meet_threshold(other_size: Column) -> Column:
        return 100 * max_overlap >= threshold_pct * (size + other_size - max_overlap)

    # The smaller set of a similar pair can also meet the threshold against a set of its own size.
    # Treat such sets as hubs: a set can only match if it meets the threshold for the smallest hub.
    hubs_df = (
        prefix_df.filter(can_meet_threshold(size))
        .groupBy("element")
        .agg(F.min("node").alias("target"), F.min("size").alias("smallest"))
    )
    edges_df = lookup(prefix_df, hubs_df, "element", row_id="node").filter(
        can_meet_threshold(col("smallest"))
    )
    components_df = connected_components(
        edges_df.filter("node != target").withColumnRenamed("node", "source")
    )
    return components_df.join(prefix_df.select("node", "typicality").distinct(), "node")
