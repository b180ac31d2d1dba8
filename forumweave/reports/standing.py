"""Reports on reputation, point-in-time responder statistics and badges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    isnotnull,
    length,
    lit,
    rpad,
    struct,
    when,
    zeroifnull,
)

from forumweave import codes
from forumweave.functions.times import day_of, non_negative_hours_between
from forumweave.operators.frames import union_all
from forumweave.operators.joins import lookup
from forumweave.operators.ordered import RunningSum, scan_groups
from forumweave.operators.statistics import Percentile, median, summarize
from forumweave.schema import TIMESTAMP
from forumweave.sources.tables import read_tables
from forumweave.storage.scratch import materialize_if_costly
from forumweave.threads import select_answers, answers_with_questions, select_responders

_VOTE_COUNTERS = {
    "up_votes": codes.UP_VOTE,
    "down_votes": codes.DOWN_VOTE,
    "accepts": codes.ACCEPT_VOTE,
}


def answers_by_reputation_band(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate response time, acceptance and score by archive and power-of-ten reputation band."""
    reputation = col("reputation")
    power_of_ten = rpad(lit("1"), length(reputation.cast("string")), "0").cast("int")
    answers = lookup(
        answers_with_questions(posts),
        select_responders(users),
        "responder_id",
        row_id="answer_id",
        keys_like=select_answers(posts),
    ).select(
        col("answer_archive").alias("archive_version"),
        when(reputation < 1, 0).otherwise(power_of_ten).alias("band"),
        "responder_id",
        "accepted",
        "score",
        "hours",
    )
    return summarize(
        materialize_if_costly(answers),
        ["archive_version", "band"],
        answers=count("*"),
        responders=count_distinct("responder_id"),
        accepted_share=count_if("accepted") / count("*"),
        avg_score=avg("score"),
        median_hours=median("hours"),
        p90_hours=Percentile("hours", 0.9),
    )


def prior_owner_stats(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """For each answer, count its owner's prior answers and votes received on earlier days."""
    answers = select_answers(posts).filter(isnotnull("responder_id"))
    answers = answers.selectExpr(
        "answer_id", "responder_id AS user_id", "answered_at AS time"
    )
    vote_type = col("vote_type_id")
    # Vote timestamps have day granularity, so votes take effect at the following midnight.
    effective_at = date_add(day_of("creation_date"), 1).cast(TIMESTAMP)
    votes_received = (
        votes.filter(
            vote_type.isin(*_VOTE_COUNTERS.values()) & isnotnull("creation_date")
        )
        .groupBy("post_id", effective_at.alias("time"))
        .agg(
            *(
                count_if(vote_type == code).alias(name)
                for name, code in _VOTE_COUNTERS.items()
            )
        )
        .join(
            posts.selectExpr("id AS post_id", "owner_user_id AS user_id").dropna(),
            "post_id",
        )
    )
    counters = ["answers", *_VOTE_COUNTERS]
    timeline = (
        union_all([answers.withColumn("answers", lit(1)), votes_received])
        .groupBy("user_id", "time")
        .agg(*(F.sum(zeroifnull(name)).alias(name) for name in counters))
    )
    running_sums = {f"prior_{name}": RunningSum(name) for name in counters}
    prior_stats = (
        scan_groups(
            materialize_if_costly(timeline), ["user_id"], ["time"], **running_sums
        )
        .filter(col("answers") > 0)
        .withColumn("prior_answers", col("prior_answers") - col("answers"))
    )
    return lookup(answers, prior_stats, ["user_id", "time"], row_id="answer_id").select(
        "answer_id", "user_id", *running_sums
    )


def summarize_badges(badges: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the holder count, first holder and median days to earn per archive and badge."""
    badge_keys = ["name", "class", "tag_based"]
    user_badges = badges.groupBy("user_id", *badge_keys).agg(
        count_distinct("date").alias("awards"), F.min("date").alias("first_award")
    )
    signups = users.select(
        col("id").alias("user_id"), "archive_version", "creation_date"
    )
    holders = lookup(
        user_badges, signups, "user_id", row_id="name", keys_like=badges
    ).withColumn(
        "days", non_negative_hours_between("creation_date", "first_award") / 24
    )
    summary = summarize(
        materialize_if_costly(holders),
        ["archive_version", *badge_keys],
        awards=F.sum("awards"),
        holders=count("*"),
        first_holder_id=F.min(struct("first_award", "user_id"))["user_id"],
        median_days_to_earn=median("days"),
    )
    # Safe to broadcast: archive_version is a smallint, so there are at most 65,536 rows.
    user_counts = broadcast(
        users.groupBy("archive_version").agg(count("*").alias("members"))
    )
    return summary.join(user_counts, "archive_version").select(
        "archive_version",
        *badge_keys,
        "awards",
        "holders",
        (col("holders") / col("members")).alias("holder_share"),
        "first_holder_id",
        "median_days_to_earn",
    )


def response_by_reputation_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report response time and acceptance rate by responder reputation band."""
    return answers_by_reputation_band(*read_tables(spark, data_dir, "posts", "users"))


def responder_standing_at_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report author statistics as of each answer, since only current reputation is stored."""
    return prior_owner_stats(*read_tables(spark, data_dir, "posts", "votes"))


def badge_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how rare each badge is. Duplicate award records count once."""
    return summarize_badges(*read_tables(spark, data_dir, "badges", "users"))
