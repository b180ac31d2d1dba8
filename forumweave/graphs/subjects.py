"""Community detection on the tag co-occurrence graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumweave.operators.communities import find_communities
from forumweave.operators.joins import lookup
from forumweave.sources.tables import read_table
from forumweave.threads import explode_tag_pairs, select_questions


def detect_tag_communities(posts: DataFrame) -> DataFrame:
    """Assign each co-occurring tag to a community, labelled by its lexicographically first tag."""
    pair_counts = (
        explode_tag_pairs(select_questions(posts)).groupBy("tag1", "tag2").count()
    )
    members = find_communities(pair_counts.toDF("source", "target", "weight"))
    labels = members.groupBy("community").agg(F.min("node").alias("first_tag"))
    return lookup(members, labels, "community", row_id="node").selectExpr(
        "node AS tag", "strength", "first_tag AS community"
    )


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tags by co-occurrence, inferring the number of communities from the data."""
    return detect_tag_communities(read_table(spark, data_dir, "posts"))
