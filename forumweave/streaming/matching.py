"""Streaming jobs that match rows across batches: comments to posts, and questions to answers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from forumweave.functions.times import non_negative_hours_between, interval_literal
from forumweave.operators.frames import union_all
from forumweave.operators.joins import lookup
from forumweave.operators.sieve import fetch_matching_rows
from forumweave.schema import TIMESTAMP
from forumweave.sources.tables import read_tables
from forumweave.storage.scratch import materialize_if_costly
from forumweave.storage.store import TableStore
from forumweave.streaming.batches import Batch, current_rows
from forumweave.streaming.job import DEFAULT_DELIVERIES, StreamJob, backfill_from
from forumweave.threads import (
    select_answers,
    is_answer,
    is_question,
    select_responders,
    solved_questions,
)

# Above this many time ranges, buffered rows are read with a single range that spans them all.
_MAX_PERIODS = 64


@dataclass(frozen=True)
class StatefulJoin:
    """Many-to-one streaming join of source rows to targets on ``key``, in either arrival order.

    Keyed state stores each target and the timestamps of the first and last batch that referenced
    it. Partial aggregation in each task prevents skew from hot keys, and a batch reads only the
    state of its own keys. Source rows that arrive before their target are buffered in
    ``<name>_held`` with their batch timestamp. When the target arrives, only those batches are
    read, and the key is appended to ``<name>_released``. A stream-stream join would instead keep
    every source row in state indefinitely and send all rows of a hot key to one task.
    """

    name: str
    key: str
    row_id: str

    def track(self, source_rows: DataFrame, targets: DataFrame) -> DataFrame:
        """Build the stream for ``settle``: new source rows plus the state of each updated key."""
        now = unix_micros(current_timestamp())
        target = struct(now.alias("arrived_at"), *targets.drop(self.key).columns)
        arrivals = [
            source_rows.select(self.key, now.alias("at")),
            targets.withColumn("target", target),
        ]
        states = (
            union_all(arrivals)
            .groupBy(self.key)
            .agg(
                F.min("target").alias("target"),
                F.min("at").alias("first_sought"),
                F.max("at").alias("last_sought"),
            )
            .filter(isnotnull("target") & isnotnull("first_sought"))
        )
        referenced_earlier = (col("first_sought") != now) | (col("last_sought") != now)
        should_release = (col("target.arrived_at") == now) & referenced_earlier
        new_rows = source_rows.select(struct("*", now.alias("held_at")).alias("seeker"))
        return union_all([new_rows, states.withColumn("releases", should_release)])

    def settle(
        self,
        batch: Batch,
        postprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append a batch's matched rows after ``postprocess``, and buffer the unmatched rows."""
        states = batch.rows.filter(isnull("seeker"))
        resolved_states = states.filter("releases")
        source_rows = batch.rows.filter(isnotnull("seeker")).select("seeker.*")
        if period_filter := _build_period_filter(resolved_states):
            buffered = batch.store.read(f"{self.name}_held").filter(period_filter)
            released_keys = resolved_states.select(self.key)
            released_rows = lookup(
                buffered, released_keys, self.key, "left_semi", row_id=self.row_id
            )
            source_rows = source_rows.unionByName(released_rows)
        targets = states.select(self.key, "target.*")
        joined = materialize_if_costly(
            lookup(source_rows, targets, self.key, "left", row_id=self.row_id)
        )
        is_matched = isnotnull("arrived_at")
        batch.append(
            self.name,
            postprocess(joined.filter(is_matched).drop("held_at", "arrived_at")),
        )
        batch.append(f"{self.name}_released", resolved_states.select(self.key))
        batch.append(
            f"{self.name}_held", joined.filter(~is_matched).select(*source_rows.columns)
        )

    def pending(self, store: TableStore) -> DataFrame:
        """Return the buffered source rows whose target has not arrived yet."""
        buffered, released_keys = (
            store.read(f"{self.name}_{suffix}") for suffix in ("held", "released")
        )
        return lookup(
            buffered, released_keys, self.key, "left_anti", row_id=self.row_id
        ).drop("held_at")


def _build_period_filter(resolved_states: DataFrame) -> str:
    """Build a ``held_at`` predicate for the batches that referenced these keys; empty if none."""
    periods = resolved_states.select("first_sought", "last_sought").distinct()
    bounds = periods.take(_MAX_PERIODS + 1)
    if len(bounds) > _MAX_PERIODS:
        bounds = periods.agg(F.min("first_sought"), F.max("last_sought")).collect()
    return " OR ".join(f"held_at BETWEEN {start} AND {end}" for start, end in bounds)


class PendingReferences(StreamJob):
    """Buffers comments until their post arrives, then appends them to ``checked_comments``."""

    inputs = ("comments", "posts")
    _MATCH = StatefulJoin("checked_comments", "post_id", "comment_id")

    def transform(self, comments: DataFrame, posts: DataFrame) -> DataFrame:
        targets = posts.selectExpr("id AS post_id", "archive_version", "post_type_id")
        return self._MATCH.track(
            comments.withColumnRenamed("id", "comment_id"), targets
        )

    def apply(self, batch: Batch) -> None:
        self._MATCH.settle(batch)

    def result(self) -> DataFrame:
        released = self.store.read(self._MATCH.name).withColumn(
            "status", lit("released")
        )
        pending = self._MATCH.pending(self.store).withColumn("status", lit("pending"))
        return union_all([released, pending]).select(
            "comment_id", "post_id", "status", "archive_version", "post_type_id"
        )


class AcceptedAnswerTimes(StreamJob):
    """Appends a question and its accepted answer to ``answer_times`` once both have arrived.

    ``users`` is a static table, read from the job's own store by default.
    """

    inputs = ("posts",)
    _MATCH = StatefulJoin("answer_times", "answer_id", "question_id")

    def __init__(self, store: TableStore, users: DataFrame | None = None) -> None:
        super().__init__(store)
        users = store.read("users") if users is None else users
        self.responders = select_responders(users).drop("display_name")

    def transform(self, posts: DataFrame) -> DataFrame:
        questions = solved_questions(posts).selectExpr(
            "question_id", "accepted_answer_id AS answer_id", "asked_at"
        )
        answers = select_answers(posts).select(
            "answer_id", "responder_id", "answered_at"
        )
        return self._MATCH.track(questions, answers)

    def apply(self, batch: Batch) -> None:
        self._MATCH.settle(batch, self._timed)

    def result(self) -> DataFrame:
        return self.store.read(self._MATCH.name)

    def _timed(self, pairs: DataFrame) -> DataFrame:
        hours = non_negative_hours_between("asked_at", "answered_at").alias(
            "hours_to_answer"
        )
        responder_ids = materialize_if_costly(pairs.select("responder_id").distinct())
        responders = fetch_matching_rows(
            self.responders, responder_ids, row_id="responder_id"
        )
        enriched = lookup(pairs, responders, "responder_id", row_id="question_id")
        return enriched.select(
            "question_id", "answer_id", hours, "responder_id", "reputation"
        )


class UnansweredAlerts(StreamJob):
    """Maintains ``alerts`` for questions that were not answered by their deadline.

    Deadlines are compared with the latest event time across all posts. Questions that are not yet
    due are stored in ``watch``. A late-arriving answer that met the deadline retracts the alert.
    """

    inputs = ("posts",)
    allowed = timedelta(hours=24)

    def transform(self, posts: DataFrame) -> DataFrame:
        # Posts outside any thread only advance event time; they are grouped under a null key.
        question_id = when(is_question(), col("id")).when(is_answer(), col("parent_id"))
        created_at = col("creation_date")
        return posts.groupBy(question_id.alias("question_id")).agg(
            F.min(
                when(is_question(), created_at + interval_literal(self.allowed))
            ).alias("deadline"),
            F.min(when(is_answer(), created_at)).alias("first_answer_at"),
            F.max(created_at).alias("last_post_at"),
        )

    def apply(self, batch: Batch) -> None:
        previous_max = lit(self.store.notes("watch").get("clock")).cast(TIMESTAMP)
        max_event_time = batch.rows.agg(
            greatest(F.max("last_post_at"), previous_max).cast("string")
        ).first()[0]
        questions = batch.rows.filter(isnotnull("deadline")).drop("last_post_at")
        if "watch" in self.store:
            unchanged = self.store.read("watch").join(
                questions, "question_id", "left_anti"
            )
            questions = questions.unionByName(unchanged)

        is_due = col("deadline") < lit(max_event_time).cast(TIMESTAMP)
        is_unanswered = coalesce(col("first_answer_at") > col("deadline"), lit(True))
        alert_updates = questions.filter(is_due).withColumn("is_raised", is_unanswered)
        batch.upsert("alerts", alert_updates, ["question_id"])
        batch.replace(
            "watch", questions.filter(~is_due & is_unanswered), clock=max_event_time
        )

    def result(self) -> DataFrame:
        return current_rows(self.store, "alerts").filter("is_raised").drop("is_raised")


def stream_pending_references(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Check referential integrity of streamed comments, marking each as released or pending."""
    return backfill_from(PendingReferences, spark, data_dir, output_dir, deliveries)


def stream_accepted_answer_times(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Emit each accepted answer's response time and responder reputation as posts arrive."""
    posts, users = read_tables(spark, data_dir, "posts", "users")
    return AcceptedAnswerTimes(TableStore(spark, output_dir), users).backfill(
        [posts], deliveries
    )


def stream_unanswered_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Track the questions that received no answer within 24 hours."""
    return backfill_from(UnansweredAlerts, spark, data_dir, output_dir, deliveries)
