"""Reports on low-scoring and outscored accepted answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from forumweave.functions.text import preview
from forumweave.operators.frames import top_per_group
from forumweave.operators.joins import lookup
from forumweave.reports.tag_pairs import ANCHOR_TAG
from forumweave.sources.tables import read_table, read_tables
from forumweave.threads import (
    accepted_answers,
    select_answers,
    explode_tags,
    solved_questions,
)

_WORST_FIRST = ("score", "answer_id", "question_id")


def worst_accepted_answers(
    posts: DataFrame,
    users: DataFrame,
    tag: str = ANCHOR_TAG,
    *,
    limit: int = 50,
    preview_length: int = 100,
) -> DataFrame:
    """Return the ``limit`` lowest-scored accepted answers for a tag, with author and preview.

    Bodies are truncated to previews at scan time to keep long text out of the joins.
    """
    truncated_posts = posts.withColumn("body", preview("body", preview_length))
    lowest_scored = (
        accepted_answers(truncated_posts, users, tag)
        .orderBy(*_WORST_FIRST)
        .limit(limit)
    )
    return lowest_scored.selectExpr(
        "answer_id",
        "score",
        "display_name AS author_name",
        "reputation AS author_reputation",
        "answered_at AS answer_date",
        "question_id",
        "answer_body AS answer_preview",
    )


def worst_accepted_by_tag(
    posts: DataFrame, users: DataFrame, limit: int = 50
) -> DataFrame:
    """Return the ``limit`` lowest-scored accepted answers for each tag."""
    lowest_scored = top_per_group(
        explode_tags(accepted_answers(posts, users)), ["tag"], _WORST_FIRST, limit
    )
    return lowest_scored.select(
        "tag",
        "rank",
        "question_id",
        "answer_id",
        "score",
        col("display_name").alias("author_name"),
        col("reputation").alias("author_reputation"),
    )


def beaten_accepted_answers(posts: DataFrame) -> DataFrame:
    """Return the questions whose accepted answer scores lower than another of their answers.

    The best answer has the highest score; ties are broken by earliest timestamp, then lowest id.
    """
    answers = select_answers(posts)
    accepted = answers.selectExpr(
        "question_id",
        "answer_id AS accepted_answer_id",
        "score AS accepted_score",
        "answered_at AS accepted_at",
    ).join(solved_questions(posts), ["question_id", "accepted_answer_id"], "left_semi")
    sort_key = struct(-col("score").cast("bigint"), "answered_at", "answer_id")
    best_answer = F.min(sort_key)
    return (
        lookup(answers, accepted, "question_id", row_id="answer_id")
        .filter(col("score") > col("accepted_score"))
        .groupBy(*accepted.columns)
        .agg(
            best_answer["answer_id"].alias("best_answer_id"),
            F.max("score").alias("best_score"),
            count("*").alias("better_answers"),
            (best_answer["answered_at"] > col("accepted_at")).alias("best_came_later"),
        )
        .drop("accepted_at")
    )


def lowest_scored_accepted_answers(
    spark: SparkSession,
    data_dir: str,
    tag: str = ANCHOR_TAG,
    limit: int = 50,
    preview_length: int = 100,
) -> DataFrame:
    """List the lowest-scored accepted answers for one tag. Scores are not necessarily negative."""
    posts, users = read_tables(spark, data_dir, "posts", "users")
    return worst_accepted_answers(
        posts, users, tag, limit=limit, preview_length=preview_length
    )


def lowest_scored_accepted_per_tag(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """List the lowest-scored accepted answers for each tag."""
    return worst_accepted_by_tag(*read_tables(spark, data_dir, "posts", "users"), limit)


def outscored_accepted_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the questions where another answer scores higher than the accepted one."""
    return beaten_accepted_answers(read_table(spark, data_dir, "posts"))
