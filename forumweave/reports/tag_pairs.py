"""Reports comparing response time with responder reputation for tag pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    percentile_approx,
)

from forumweave.functions.tags import enclosed_tags, tag_pieces
from forumweave.functions.values import round_half_up
from forumweave.operators.statistics import (
    correlation,
    covariance,
    population_stddev,
    median,
    summarize,
)
from forumweave.sources.tables import read_tables
from forumweave.storage.scratch import materialize_if_costly
from forumweave.threads import accepted_answers, explode_tag_pairs, solved_questions

ANCHOR_TAG = "postgresql"
MIN_SUPPORT = 5

# Tag list tokens that never count as a co-occurring tag.
_BLANK_TOKENS = ("", " ", "  ")
_PAIR_COLUMNS = ["tag1", "tag2"]
_DECIMAL_PLACES = {
    "avg_hours_to_answer": 2,
    "median_hours_to_answer": 2,
    "avg_responder_reputation": 2,
    "median_responder_reputation": 2,
    "time_reputation_correlation": 4,
}


def cooccurring_tag_stats(
    posts: DataFrame,
    users: DataFrame,
    anchor: str = ANCHOR_TAG,
    *,
    top: int = 50,
    min_support: int = MIN_SUPPORT,
    weigh_by_tags: bool = True,
) -> DataFrame:
    """Aggregate response time and reputation for the ``top`` tags co-occurring with ``anchor``.

    With ``weigh_by_tags``, every metric weights a question by the number of tokens in its tag
    list, so ``question_count`` is a sum of weights. Otherwise each question counts once. Tags are
    ranked by frequency across all solved questions, including those with an unknown responder.
    """
    top_tags = (
        solved_questions(posts, anchor)
        .withColumn("tag2", explode(tag_pieces("tags")))
        .filter(~col("tag2").isin(anchor, *_BLANK_TOKENS))
        .groupBy("tag2")
        .count()
        .orderBy(desc("count"), "tag2")
        .limit(top)
    )
    answers = accepted_answers(posts, users, anchor).selectExpr(
        "tags", "hours", "reputation"
    )
    answers = materialize_if_costly(answers)
    top_tags = materialize_if_costly(top_tags)
    answer_tags = answers.withColumn("tag2", explode(enclosed_tags("tags")))
    # Safe to broadcast: top_tags has at most ``top`` rows.
    answer_tags = answer_tags.join(broadcast(top_tags), "tag2", "left_semi")
    if weigh_by_tags:
        # The exploded rows are aggregated map-side, so they are never shuffled.
        answer_tags = answer_tags.withColumn("piece", explode(tag_pieces("tags")))
    stats = summarize(
        answer_tags,
        ["tag2"],
        question_count=count("*"),
        avg_hours_to_answer=avg("hours"),
        median_hours_to_answer=median("hours"),
        avg_responder_reputation=avg("reputation"),
        median_responder_reputation=median("reputation"),
        time_reputation_correlation=correlation("hours", "reputation"),
    )
    rounded_columns = [
        round_half_up(name, places) for name, places in _DECIMAL_PLACES.items()
    ]
    return (
        stats.filter(f"question_count >= {min_support:d}")
        .orderBy(desc("question_count"), "avg_hours_to_answer", "tag2")
        .limit(top)
        .select(lit(anchor), "tag2", "question_count", *rounded_columns)
        .toDF(*_PAIR_COLUMNS, "question_count", *_DECIMAL_PLACES)
    )


def pair_stats(
    posts: DataFrame, users: DataFrame, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Compute exact, unrounded statistics for every tag pair, counting each question once."""
    answers = accepted_answers(posts, users).select(
        "tags", "hours", "responder_id", "reputation"
    )
    return summarize(
        explode_tag_pairs(materialize_if_costly(answers)),
        _PAIR_COLUMNS,
        question_count=count("*"),
        unique_responders=count_distinct("responder_id"),
        avg_hours=avg("hours"),
        median_hours=median("hours"),
        stddev_hours=population_stddev("hours"),
        avg_reputation=avg("reputation"),
        median_reputation=median("reputation"),
        stddev_reputation=population_stddev("reputation"),
        covariance=covariance("hours", "reputation"),
        correlation=correlation("hours", "reputation"),
    ).filter(col("question_count") >= min_support)


def sketched_pair_percentiles(
    posts: DataFrame,
    users: DataFrame,
    min_support: int = MIN_SUPPORT,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate percentiles per tag pair in one pass, with rank error at most 1 / ``accuracy``."""
    hours_percentiles = percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    return (
        explode_tag_pairs(accepted_answers(posts, users))
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            count("*").alias("question_count"),
            hours_percentiles[0].alias("p50_hours"),
            hours_percentiles[1].alias("p90_hours"),
            hours_percentiles[2].alias("p99_hours"),
            percentile_approx("reputation", 0.5, accuracy)
            .cast("double")
            .alias("p50_reputation"),
        )
        .filter(col("question_count") >= min_support)
    )


def tag_pair_response_stats(
    spark: SparkSession,
    data_dir: str,
    anchor: str = ANCHOR_TAG,
    top: int = 50,
    min_support: int = MIN_SUPPORT,
    weigh_by_tags: bool = True,
) -> DataFrame:
    """Correlate time to accepted answer with reputation for one tag's top co-occurring tags."""
    posts, users = read_tables(spark, data_dir, "posts", "users")
    return cooccurring_tag_stats(
        posts,
        users,
        anchor,
        top=top,
        min_support=min_support,
        weigh_by_tags=weigh_by_tags,
    )


def all_tag_pair_response_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate time to accepted answer with reputation for every tag pair."""
    return pair_stats(*read_tables(spark, data_dir, "posts", "users"))


def approx_tag_pair_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response time percentiles per tag pair when exact ones are too expensive."""
    return sketched_pair_percentiles(*read_tables(spark, data_dir, "posts", "users"))
