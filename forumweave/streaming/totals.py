"""Running totals: votes per post, questions per tag and week, activity per day, edits per burst."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    when,
    window,
    zeroifnull,
)

from forumweave import codes
from forumweave.functions.times import day_of, interval_literal
from forumweave.operators.frames import union_all
from forumweave.operators.joins import lookup
from forumweave.operators.sessions import time_slot
from forumweave.reports.activity import build_user_actions
from forumweave.streaming.batches import Batch, current_rows, lookup_stored_rows
from forumweave.streaming.job import DEFAULT_DELIVERIES, StreamJob, backfill_from
from forumweave.threads import explode_tags, select_questions


class PostScores(StreamJob):
    """Maintains ``post_scores``. Partial aggregation in each task prevents skew from hot posts."""

    inputs = ("votes",)

    def transform(self, votes: DataFrame) -> DataFrame:
        vote_type = col("vote_type_id")
        up_votes = count_if(vote_type == codes.UP_VOTE)
        down_votes = count_if(vote_type == codes.DOWN_VOTE)
        bounty_offered = when(vote_type == codes.BOUNTY_OFFERED, col("bounty_amount"))
        return (
            votes.filter(isnotnull("post_id"))
            .groupBy("post_id")
            .agg(
                count("*").alias("votes"),
                up_votes.alias("up_votes"),
                down_votes.alias("down_votes"),
                count_if(vote_type == codes.FAVOURITE_VOTE).alias("favourites"),
                (up_votes - down_votes).alias("score"),
                F.sum(zeroifnull(bounty_offered)).alias("bounty_offered"),
                F.max("creation_date").alias("last_vote"),
            )
        )

    def apply(self, batch: Batch) -> None:
        batch.upsert("post_scores", batch.rows, ["post_id"])

    def result(self) -> DataFrame:
        return current_rows(self.store, "post_scores")


class TrendingTags(StreamJob):
    """Maintains ``trending_tags``: questions per tag in 7-day windows starting each midnight."""

    inputs = ("posts",)

    def transform(self, posts: DataFrame) -> DataFrame:
        return (
            explode_tags(select_questions(posts))
            .groupBy(window("asked_at", "7 days", "1 day"), "tag")
            .agg(
                count("*").alias("questions"),
                F.sum("question_score").alias("total_score"),
            )
            .select(
                day_of("window.start").alias("period_start"),
                "tag",
                "questions",
                "total_score",
            )
        )

    def apply(self, batch: Batch) -> None:
        batch.upsert("trending_tags", batch.rows, ["period_start", "tag"])

    def result(self) -> DataFrame:
        return current_rows(self.store, "trending_tags")


class DailyActivity(StreamJob):
    """Maintains ``daily_activity``, with exact distinct user counts.

    Each batch appends its counts per day and user, then recomputes the affected days from the
    stored counts. This avoids keeping a day's entire set of users in a single state entry.
    """

    inputs = ("posts", "comments", "votes")

    def transform(
        self, posts: DataFrame, comments: DataFrame, votes: DataFrame
    ) -> DataFrame:
        actions = build_user_actions(posts, comments, votes=votes).filter(
            isnotnull("creation_date")
        )
        return actions.select(day_of("creation_date").alias("day"), "kind", "user_id")

    def apply(self, batch: Batch) -> None:
        key_cols = ["day", "kind"]
        batch.append(
            "activity_by_user", batch.rows.groupBy(*key_cols, "user_id").count()
        )
        affected_rows = lookup_stored_rows(
            self.store.read("activity_by_user"), batch.rows.select(*key_cols), "user_id"
        )
        totals = affected_rows.groupBy(*key_cols).agg(
            F.sum("count").alias("events"), count_distinct("user_id").alias("users")
        )
        batch.upsert("daily_activity", totals, key_cols)

    def result(self) -> DataFrame:
        return current_rows(self.store, "daily_activity")


class EditBursts(StreamJob):
    """Sessionizes each post's edits into bursts, split by inactivity longer than ``gap``.

    Edits in the same time slot of length ``gap`` always belong to one burst. Keyed state aggregates
    each slot and tracks the previous slot's latest edit, which determines whether the slot
    ``opens`` a burst. An edit therefore updates at most two rows of ``edit_slots``, a late edit can
    merge two bursts, and no batch reads a stored table. Editors are appended to ``slot_editors``.
    """

    inputs = ("post_history",)
    gap = timedelta(hours=24)
    _SLOT = ("post_id", "slot")

    def transform(self, history: DataFrame) -> DataFrame:
        history_type = col("post_history_type_id")
        event_time = col("creation_date")
        edits = history.filter(
            history_type.isin(*codes.EDITS) & isnotnull("post_id")
        ).withColumn("slot", time_slot("creation_date", self.gap))
        in_current_slot = col("ahead") == 0
        started_at = F.min(when(in_current_slot, event_time))
        idle_time = started_at - F.max(when(~in_current_slot, event_time))
        slots = (
            edits.withColumn("ahead", explode(lit([0, 1])))
            .groupBy("post_id", (col("slot") + col("ahead")).alias("slot"))
            .agg(
                started_at.alias("started_at"),
                F.max(when(in_current_slot, event_time)).alias("ended_at"),
                count_if(in_current_slot).alias("edits"),
                count_if(in_current_slot & history_type.isin(*codes.ROLLBACKS)).alias(
                    "rollbacks"
                ),
                coalesce(idle_time > interval_literal(self.gap), lit(True)).alias(
                    "opens"
                ),
            )
        )
        editors = edits.filter(isnotnull("user_id")).select(*self._SLOT, "user_id")
        return union_all([slots.filter("edits > 0"), editors])

    def apply(self, batch: Batch) -> None:
        editors = batch.rows.filter(isnotnull("user_id")).select(*self._SLOT, "user_id")
        batch.append("slot_editors", editors.distinct())
        batch.upsert(
            "edit_slots", batch.rows.filter("edits > 0").drop("user_id"), self._SLOT
        )

    def result(self) -> DataFrame:
        # Window partitions stay small: the number of slots per post is bounded by the date range.
        burst_id = count_if("opens").over(Window.partitionBy("post_id").orderBy("slot"))
        slots = current_rows(self.store, "edit_slots").withColumn("burst", burst_id)
        bursts = slots.groupBy("post_id", "burst").agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("edits").alias("edits"),
            F.sum("rollbacks").alias("rollbacks"),
        )
        editors = (
            lookup(self.store.read("slot_editors"), slots, self._SLOT, row_id="user_id")
            .groupBy("post_id", "burst")
            .agg(count_distinct("user_id").alias("editors"))
        )
        return (
            bursts.join(editors, ["post_id", "burst"], "left")
            .fillna(0, "editors")
            .drop("burst")
        )


def stream_post_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Maintain running vote totals for each post."""
    return backfill_from(PostScores, spark, data_dir, output_dir, deliveries)


def stream_trending_tags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Count new questions per tag over a 7-day sliding window as posts arrive."""
    return backfill_from(TrendingTags, spark, data_dir, output_dir, deliveries)


def stream_daily_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Maintain daily post, comment and vote counts for a dashboard, including late data."""
    return backfill_from(DailyActivity, spark, data_dir, output_dir, deliveries)


def stream_edit_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Sessionize each post's edits into bursts as they arrive, to detect edit wars."""
    return backfill_from(EditBursts, spark, data_dir, output_dir, deliveries)
