"""User activity reports: activity totals, sessionization and cohort retention."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    when,
)

from forumweave import codes
from forumweave.functions.times import day_of, month_number, month_of
from forumweave.operators.frames import union_all
from forumweave.operators.joins import lookup
from forumweave.operators.ordered import running_total
from forumweave.operators.sessions import number_sessions, time_slot
from forumweave.sources.tables import read_tables
from forumweave.storage.scratch import materialize
from forumweave.threads import is_answer, is_question

# Action types, stored in the ``kind`` column.
QUESTION = "question"
ANSWER = "answer"
OTHER_POST = "other_post"
COMMENT = "comment"
EDIT = "edit"
VOTE = "vote"


def build_user_actions(
    posts: DataFrame,
    comments: DataFrame,
    history: DataFrame | None = None,
    votes: DataFrame | None = None,
) -> DataFrame:
    """Union posts, comments, edits and votes as ``user_id``, ``creation_date`` and ``kind``."""
    post_kind = (
        when(is_question(), QUESTION).when(is_answer(), ANSWER).otherwise(OTHER_POST)
    )
    sources = [
        (posts.withColumnRenamed("owner_user_id", "user_id"), post_kind),
        (comments, COMMENT),
    ]
    if history is not None:
        sources.append(
            (history.filter(col("post_history_type_id").isin(*codes.EDITS)), EDIT)
        )
    if votes is not None:
        sources.append((votes, VOTE))
    return union_all(
        df.select("user_id", "creation_date", lit(kind).alias("kind"))
        for df, kind in sources
    )


def rank_by_activity(
    users: DataFrame, actions: DataFrame, badges: DataFrame
) -> DataFrame:
    """Count actions and badges per user and rank users by action count. Ties share a rank."""
    counters = {
        "questions": QUESTION,
        "answers": ANSWER,
        "comments": COMMENT,
        "edits": EDIT,
    }
    action_stats = (
        actions.filter(col("kind").isin(*counters.values()))
        .groupBy("user_id")
        .agg(
            *(_count_actions(kind).alias(name) for name, kind in counters.items()),
            count_distinct(day_of("creation_date")).alias("active_days"),
            F.max("creation_date").alias("last_action"),
            (-count("*")).alias("standing"),
        )
    )
    user_stats = materialize(
        users.select(col("id").alias("user_id"))
        .join(action_stats, "user_id", "left")
        .join(
            badges.groupBy("user_id").agg(count("*").alias("badges")), "user_id", "left"
        )
        .fillna(0)
    )
    tie_counts = user_stats.groupBy("standing").count()
    ranks = running_total(tie_counts, ["standing"], col("count"), "through").select(
        "standing", (col("through") - col("count") + 1).alias("activity_rank")
    )
    return lookup(user_stats, ranks, "standing", row_id="user_id").select(
        "user_id", *counters, "badges", "active_days", "last_action", "activity_rank"
    )


def sessionize(actions: DataFrame, gap: timedelta) -> DataFrame:
    """Return one row per user session. Inactivity longer than ``gap`` starts a new session."""
    counters = {
        "posts": (QUESTION, ANSWER, OTHER_POST),
        "comments": (COMMENT,),
        "edits": (EDIT,),
    }
    time_buckets = (
        actions.filter(isnotnull("user_id"))
        .groupBy("user_id", time_slot("creation_date", gap).alias("slot"))
        .agg(
            F.min("creation_date").alias("started_at"),
            F.max("creation_date").alias("ended_at"),
            *(_count_actions(*kinds).alias(name) for name, kinds in counters.items()),
        )
    )
    return (
        number_sessions(time_buckets, "user_id", gap)
        .groupBy("user_id", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in counters),
        )
    )


def retention_by_cohort(users: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute monthly retention per archive and sign-up cohort, from the sign-up month onward."""
    cohort_keys = ["archive_version", "cohort_month"]
    user_cohorts = users.select(
        col("id").alias("user_id"),
        "archive_version",
        month_of("creation_date").alias("cohort_month"),
    )
    cohort_sizes = user_cohorts.groupBy(*cohort_keys).agg(
        count("*").alias("cohort_size")
    )
    return (
        actions.select("user_id", month_of("creation_date").alias("month"))
        .distinct()
        .join(user_cohorts, "user_id")
        .withColumn(
            "months_since", month_number("month") - month_number("cohort_month")
        )
        .filter(col("months_since") >= 0)
        .groupBy(*cohort_keys, "months_since")
        .agg(count("*").alias("active_users"))
        .join(cohort_sizes, cohort_keys)
        .select(*cohort_keys, "months_since", "cohort_size", "active_users")
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by activity, with their question, answer, comment, edit and badge counts."""
    users, badges, *sources = read_tables(
        spark, data_dir, "users", "badges", "posts", "comments", "post_history"
    )
    return rank_by_activity(users, build_user_actions(*sources), badges)


def user_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Group each user's posts, comments and edits into sessions."""
    actions = build_user_actions(
        *read_tables(spark, data_dir, "posts", "comments", "post_history")
    )
    return sessionize(actions, timedelta(minutes=gap_minutes))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention per sign-up cohort, counting posts and comments as activity."""
    users, posts, comments = read_tables(spark, data_dir, "users", "posts", "comments")
    return retention_by_cohort(users, build_user_actions(posts, comments))


def _count_actions(*kinds: str) -> Column:
    return count_if(col("kind").isin(*kinds))
