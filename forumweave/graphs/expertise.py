"""User expertise ranking based on the accepted-answer graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from forumweave.operators.graph import page_rank
from forumweave.operators.joins import lookup
from forumweave.sources.tables import read_tables
from forumweave.threads import accepted_answers, select_questions


def rank_by_expertise(
    posts: DataFrame, users: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute PageRank over asker-to-responder edges, weighted by accepted answer count."""
    accepted = accepted_answers(posts, users).filter(
        col("asker_id") != col("responder_id")
    )
    askers = users.select(col("id").alias("asker_id"))
    edges = (
        lookup(
            accepted,
            askers,
            "asker_id",
            row_id="question_id",
            keys_like=select_questions(posts),
        )
        .groupBy(col("asker_id").alias("source"), col("responder_id").alias("target"))
        .agg(count("*").alias("weight"))
    )
    return (
        page_rank(edges, iterations=iterations)
        .join(users.selectExpr("id AS node", "reputation"), "node")
        .selectExpr(
            "node AS user_id", "reputation", "weight_in AS solved", "rank AS expertise"
        )
    )


def user_expertise_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Rank users by accepted-answer PageRank, for comparison with their stored reputation."""
    return rank_by_expertise(
        *read_tables(spark, data_dir, "posts", "users"), iterations
    )
