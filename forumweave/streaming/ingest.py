"""Streaming ingestion of raw dump lines, votes, post changes and comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    struct,
    when,
)

from forumweave.functions.text import row_digest
from forumweave.functions.times import day_of
from forumweave.functions.values import parse_value
from forumweave.operators.frames import compact_for_write, union_all
from forumweave.operators.keys import remap_foreign_keys
from forumweave.parallel import run_parallel
from forumweave.plans.keying import prune_line_text
from forumweave.plans.load import Loader
from forumweave.plans.records import REJECT_COLUMNS, build_typed_records
from forumweave.schema import LINEAGE_COLUMNS, POSTS, USERS, VOTES
from forumweave.sources.lines import (
    FRAME,
    MALFORMED,
    RECORD,
    LineTable,
    parse_lines,
    xml_lines,
)
from forumweave.storage.scratch import materialize_if_costly
from forumweave.storage.store import TableStore
from forumweave.storage.warehouse import read_key_map
from forumweave.streaming.batches import Batch, current_rows, lookup_stored_rows
from forumweave.streaming.job import DEFAULT_DELIVERIES, StreamJob, backfill_from


class DumpIngest(StreamJob):
    """Appends records to ``staging``, partitioned by table, and quarantines malformed lines."""

    inputs = ("dump_lines",)
    _LINE = ("line_id", "archive_version", "table_name")

    def transform(self, lines: DataFrame) -> DataFrame:
        kind = col("kind")
        malformed_text = when(kind == MALFORMED, col("line_text")).alias("line_text")
        parsed = parse_lines(xml_lines(lines)).filter(kind != FRAME)
        return parsed.select(*self._LINE, "kind", "attributes", malformed_text)

    def apply(self, batch: Batch) -> None:
        records = batch.rows.filter(col("kind") == RECORD)
        malformed = batch.rows.filter(col("kind") == MALFORMED)
        run_parallel(
            self.spark,
            lambda: batch.append(
                "staging", records.drop("kind", "line_text"), ["table_name"]
            ),
            lambda: batch.append(
                "quarantine", compact_for_write(malformed.drop("kind", "attributes"))
            ),
        )

    def result(self) -> DataFrame:
        # Spark reads an empty partition value back as null.
        staged = (
            self.store.read("staging")
            .fillna({"table_name": ""})
            .select(
                *self._LINE,
                lit("staged").alias("status"),
                parse_value("attributes['Id']", "bigint").alias("source_id"),
                size("attributes").alias("attributes"),
            )
        )
        quarantined = self.store.read("quarantine").select(
            *self._LINE, lit("quarantined").alias("status")
        )
        return union_all([staged, quarantined])


class VoteLoad(StreamJob):
    """Appends votes to ``streamed_votes``, remapping foreign keys with the store's key maps.

    Votes are keyed by ``line_id``, since a gapless surrogate key would depend on arrival order.
    """

    inputs = ("dump_lines",)

    def transform(self, lines: DataFrame) -> DataFrame:
        votes = lines.filter(col("file_name") == VOTES.file_name)
        return prune_line_text(build_typed_records(votes, VOTES), VOTES)

    def apply(self, batch: Batch) -> None:
        key_maps = {
            fk.name: read_key_map(self.store, fk.references)
            for fk in VOTES.foreign_keys
        }
        votes = remap_foreign_keys(
            batch.rows.filter(isnull("reason")), key_maps, row_id="line_id"
        )
        rejects = batch.rows.filter(isnotnull("reason")).select(*REJECT_COLUMNS)
        run_parallel(
            self.spark,
            lambda: batch.append(
                "streamed_votes", votes.select("line_id", *VOTES.columns[1:])
            ),
            lambda: batch.append(
                "rejects/streamed_votes", compact_for_write(rejects), ["reason"]
            ),
        )

    def result(self) -> DataFrame:
        return self.store.read("streamed_votes")


class PostUpsert(StreamJob):
    """Upserts each post's latest change, keeping tombstones so older events cannot undo deletes."""

    inputs = ("post_changes",)

    def transform(self, changes: DataFrame) -> DataFrame:
        state = struct(
            *changes.drop(*LINEAGE_COLUMNS, "received_at", "creation_date").columns
        )
        latest = max_by(state, struct("changed_at", "change_id"))
        return (
            changes.groupBy(*LINEAGE_COLUMNS)
            .agg(latest.alias("state"))
            .select(*LINEAGE_COLUMNS, "state.*")
        )

    def apply(self, batch: Batch) -> None:
        batch.upsert("current_posts", batch.rows, LINEAGE_COLUMNS)

    def result(self) -> DataFrame:
        return current_rows(self.store, "current_posts")


class CommentDedup(StreamJob):
    """Deduplicates comments into ``distinct_comments``, however late the duplicates arrive.

    The table itself serves as state: each batch is checked against the digests stored for its days.
    """

    inputs = ("comments",)
    _IDENTITY = ("post_id", "user_id", "creation_date", "text")

    def transform(self, comments: DataFrame) -> DataFrame:
        digest = row_digest(self._IDENTITY).alias("digest")
        return comments.select(
            day_of("creation_date").alias("day"), digest, *self._IDENTITY
        )

    def apply(self, batch: Batch) -> None:
        new_df = materialize_if_costly(batch.rows.distinct())
        if "distinct_comments" in self.store:
            stored_df = self.store.read("distinct_comments")
            duplicates = lookup_stored_rows(
                stored_df, new_df.select("day", "digest"), row_id="digest"
            )
            new_df = new_df.join(
                materialize_if_costly(duplicates.select("digest")),
                "digest",
                "left_anti",
            )
        batch.append("distinct_comments", new_df)

    def result(self) -> DataFrame:
        return self.store.read("distinct_comments").select(*self._IDENTITY)


def stream_dump_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stage dump lines as they arrive and return the status of each record and malformed line."""
    return backfill_from(DumpIngest, spark, data_dir, output_dir, deliveries)


def stream_vote_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Batch load users and posts, then load votes incrementally as they arrive."""
    dump = LineTable(spark, data_dir)
    store = TableStore(spark, output_dir)
    Loader(dump, store).load([USERS, POSTS])
    return VoteLoad(store).backfill([dump.lines(VOTES.file_name)], deliveries)


def stream_post_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Maintain the current state of every changed post, handling late and duplicate events."""
    return backfill_from(PostUpsert, spark, data_dir, output_dir, deliveries)


def stream_comment_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Deduplicate streamed comments, since batches are sometimes loaded twice under new IDs."""
    return backfill_from(CommentDedup, spark, data_dir, output_dir, deliveries)
