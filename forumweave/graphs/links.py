"""Graph analysis of citations and duplicate links between posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull, zeroifnull

from forumweave import codes
from forumweave.operators.frames import first_per_group
from forumweave.operators.graph import connected_components, resolve_chains, page_rank
from forumweave.operators.joins import lookup
from forumweave.sources.tables import read_tables
from forumweave.storage.scratch import materialize


def get_valid_links(
    links: DataFrame, posts: DataFrame, link_type: int | None = None
) -> DataFrame:
    """Return ``source``/``target`` edges, excluding self-loops and links with a missing post."""
    edges = links.withColumnsRenamed({"post_id": "source", "related_post_id": "target"})
    edges = edges.filter(col("source") != col("target"))
    if link_type is not None:
        edges = edges.filter(col("link_type_id") == link_type)
    valid_edges = edges
    for endpoint in "source", "target":
        post_ids = posts.select(col("id").alias(endpoint))
        valid_edges = lookup(
            valid_edges, post_ids, endpoint, row_id="id", keys_like=edges
        )
    return valid_edges


def cluster_duplicates(links: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each post in a duplicate link with its cluster's minimum id, size and total views."""
    components = connected_components(
        get_valid_links(links, posts, codes.DUPLICATE_LINK)
    )
    members = materialize(
        components.join(posts.selectExpr("id AS node", "view_count"), "node")
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        count("*").alias("cluster_size"),
        F.sum(zeroifnull("view_count")).alias("cluster_views"),
    )
    return lookup(members, clusters, "component", row_id="node").selectExpr(
        "node AS post_id", "cluster_id", "cluster_size", "cluster_views"
    )


def resolve_duplicate_chains(links: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each duplicate's latest link target and the canonical post at the end of its chain."""
    duplicate_links = get_valid_links(links, posts, codes.DUPLICATE_LINK)
    latest = first_per_group(
        duplicate_links, ["source"], desc("creation_date"), desc("id")
    )
    redirects = materialize(latest.select("source", "target"))
    return redirects.join(resolve_chains(redirects), "source").select(
        col("source").alias("post_id"),
        col("target").alias("next_id"),
        col("end").alias("canonical_id"),
        col("hops").cast("int"),
        isnull("end").alias("circular"),
    )


def rank_linked_posts(
    links: DataFrame, posts: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute the PageRank of each linked post after deduplicating edges."""
    edges = (
        get_valid_links(links, posts)
        .selectExpr("source", "target", "1L AS weight")
        .distinct()
    )
    return page_rank(edges, iterations=iterations).toDF(
        "post_id", "in_links", "out_links", "rank"
    )


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster posts into connected components of the duplicate-link graph."""
    return cluster_duplicates(*read_tables(spark, data_dir, "post_links", "posts"))


def canonical_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a redirect table from duplicates to their canonical posts, flagging cycles."""
    return resolve_duplicate_chains(
        *read_tables(spark, data_dir, "post_links", "posts")
    )


def post_link_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Rank posts by PageRank over the post-link graph."""
    return rank_linked_posts(
        *read_tables(spark, data_dir, "post_links", "posts"), iterations
    )
