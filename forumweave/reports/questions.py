"""Question reports: popularity, unanswered backlog and time to first answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    lit,
    posexplode,
    product,
    when,
)

from forumweave import codes
from forumweave.functions.times import HOUR, day_of, month_of, whole_periods
from forumweave.operators.frames import top_per_group, total
from forumweave.sources.tables import read_table, read_tables
from forumweave.threads import (
    select_questions,
    questions_with_first_answer,
    thread_members,
)


def top_threads_by_month(
    posts: DataFrame, votes: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` threads per archive and month, by up-votes cast in that month."""
    post_votes = (
        votes.filter(
            (col("vote_type_id") == codes.UP_VOTE) & isnotnull("creation_date")
        )
        .groupBy("post_id", month_of("creation_date").alias("month"))
        .count()
    )
    question_votes = when(col("post_id") == col("question_id"), col("count")).otherwise(
        0
    )
    thread_votes = (
        post_votes.join(thread_members(posts), "post_id")
        .groupBy("question_id", "month")
        .agg(
            F.sum("count").alias("up_votes"),
            F.sum(question_votes).alias("question_votes"),
        )
        .join(select_questions(posts), "question_id")
    )
    keys = ["archive_version", "month"]
    return top_per_group(
        thread_votes, keys, [desc("up_votes"), "question_id"], limit
    ).select(
        *keys,
        "rank",
        "question_id",
        "title",
        "view_count",
        "up_votes",
        "question_votes",
    )


def daily_backlog(posts: DataFrame) -> DataFrame:
    """Count new, resolved (answered or closed) and outstanding questions per archive and day."""
    asked_day = day_of("asked_at")
    resolved_day = day_of("least(first_answer_at, closed_date)")
    exit_day = when(resolved_day < asked_day, asked_day).otherwise(resolved_day)
    backlog_events = posexplode(array(asked_day, exit_day)).alias("is_departure", "day")
    # An archive has at most one row per calendar day, so window partitions stay small.
    daily_window = Window.partitionBy("archive_version").orderBy("day")
    return (
        questions_with_first_answer(posts)
        .select("archive_version", backlog_events)
        .filter(isnotnull("day"))
        .groupBy("archive_version", "day")
        .agg(
            F.sum(1 - col("is_departure")).alias("entered"),
            F.sum("is_departure").alias("departed"),
        )
        .withColumn(
            "backlog", F.sum(col("entered") - col("departed")).over(daily_window)
        )
    )


def survival_by_hour(posts: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of hours to first answer for each archive.

    Unanswered questions are right-censored at the latest post's timestamp.
    """
    end_time = coalesce("first_answer_at", total(posts, F.max("creation_date")))
    duration_hours = greatest(whole_periods("asked_at", "until", HOUR), lit(0))
    # An archive has at most one row per hour of its time span, so window partitions stay small.
    survival_window = Window.partitionBy("archive_version").orderBy("hours")
    at_risk_window = Window.partitionBy("archive_version").orderBy(desc("hours"))
    return (
        questions_with_first_answer(posts)
        .withColumn("until", end_time)
        .withColumn("hours", duration_hours)
        .groupBy("archive_version", "hours")
        .agg(count("*").alias("ended"), count("first_answer_at").alias("answered"))
        .withColumn("at_risk", F.sum("ended").over(at_risk_window))
        .select(
            "archive_version",
            "hours",
            "at_risk",
            "answered",
            (col("ended") - col("answered")).alias("censored"),
            product(1 - col("answered") / col("at_risk"))
            .over(survival_window)
            .alias("survival"),
        )
    )


def popular_questions(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Rank questions each month by the up-votes their whole thread received in that month."""
    return top_threads_by_month(*read_tables(spark, data_dir, "posts", "votes"), limit)


def unanswered_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily backlog of questions awaiting a first answer."""
    return daily_backlog(read_table(spark, data_dir, "posts"))


def answer_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to first answer, treating unanswered questions as censored."""
    return survival_by_hour(read_table(spark, data_dir, "posts"))
