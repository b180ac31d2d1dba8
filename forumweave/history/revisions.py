"""Derive versions of each post's title, body and tags from the edit log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from forumweave import codes
from forumweave.functions.tags import tag_list
from forumweave.functions.times import hours_between, timestamp_literal
from forumweave.operators.frames import first_per_group, union_all
from forumweave.operators.ordered import Following, Previous, RunningSum, scan_groups
from forumweave.sources.tables import read_table, read_tables
from forumweave.storage.scratch import materialize_if_costly
from forumweave.storage.store import TableStore

FIELD_TYPES = {
    "title": codes.TITLE_REVISIONS,
    "body": codes.BODY_REVISIONS,
    "tags": codes.TAG_REVISIONS,
    "state": (codes.POST_CLOSED, codes.POST_REOPENED),
}
TEXT_FIELDS = ("title", "body", "tags")

_REVISION_ORDER = ["creation_date", "id"]


def get_field_revisions(history: DataFrame, *fields: str) -> DataFrame:
    """Filter the edit log to rows that set one of the given post fields, and add ``field``."""
    type_id = col("post_history_type_id")
    field_name = coalesce(
        *(when(type_id.isin(*FIELD_TYPES[field]), field) for field in fields)
    )
    type_codes = [code for field in fields for code in FIELD_TYPES[field]]
    return history.filter(type_id.isin(type_codes) & isnotnull("post_id")).withColumn(
        "field", field_name
    )


def deduplicate_revisions(revisions: DataFrame) -> DataFrame:
    """Keep the first loaded row (lowest ``id``) for each revision of a field."""
    return first_per_group(
        revisions, ["post_id", "post_history_type_id", "revision_guid"], "id"
    )


def revision_periods(history: DataFrame) -> DataFrame:
    """Return one row per revision, with its version number and validity interval."""
    revisions = get_field_revisions(history, *TEXT_FIELDS)
    metadata = deduplicate_revisions(revisions).select(
        "post_id", "field", *_REVISION_ORDER, lit(1).alias("one")
    )
    periods = scan_groups(
        materialize_if_costly(metadata),
        ["post_id", "field"],
        _REVISION_ORDER,
        version=RunningSum("one"),
        valid_to=Following("creation_date"),
    )
    return periods.join(revisions.select("id", "user_id", "text"), "id").select(
        col("id").alias("history_id"),
        "post_id",
        "field",
        col("version").cast("int"),
        col("creation_date").alias("valid_from"),
        "valid_to",
        "user_id",
        "text",
    )


def snapshot(history: DataFrame, as_of: str | datetime) -> DataFrame:
    """Return each post's title, body, tags and closed state at ``as_of`` (inclusive)."""

    def get_latest_value(field: str, value_col: str) -> Column:
        return max_by(value_col, when(col("field") == field, struct(*_REVISION_ORDER)))

    revisions = get_field_revisions(history, *FIELD_TYPES).filter(
        col("creation_date") <= timestamp_literal(as_of)
    )
    return revisions.groupBy("post_id").agg(
        *(get_latest_value(field, "text").alias(field) for field in TEXT_FIELDS),
        get_latest_value("state", "post_history_type_id")
        .eqNullSafe(codes.POST_CLOSED)
        .alias("is_closed"),
        F.max("creation_date").alias("last_change"),
    )


def match_comments_to_revisions(comments: DataFrame, history: DataFrame) -> DataFrame:
    """Match each comment to the body revisions immediately before and after it.

    Both tables are unioned into one timeline per post to avoid the fan-out of a range join.
    """
    revision = struct("id", "creation_date").alias("revision")
    timeline = union_all(
        [
            get_field_revisions(history, "body").select(
                "post_id", *_REVISION_ORDER, lit(False).alias("is_comment"), revision
            ),
            comments.select("post_id", *_REVISION_ORDER, lit(True).alias("is_comment")),
        ]
    )
    matched = scan_groups(
        timeline,
        ["post_id"],
        ["creation_date", "is_comment", "id"],
        seen=Previous("revision"),
        next=Following("revision"),
    )
    return matched.filter("is_comment").select(
        col("id").alias("comment_id"),
        "post_id",
        col("seen.id").alias("seen_revision_id"),
        col("next.id").alias("next_revision_id"),
        hours_between("creation_date", "next.creation_date").alias(
            "hours_to_next_revision"
        ),
    )


def tag_replacements(history: DataFrame) -> DataFrame:
    """Count the revisions for each pair of removed and added tags."""
    revisions = deduplicate_revisions(get_field_revisions(history, "tags")).select(
        "post_id", *_REVISION_ORDER, tag_list("text").alias("after")
    )
    return (
        scan_groups(
            materialize_if_costly(revisions),
            ["post_id"],
            _REVISION_ORDER,
            before=Previous("after"),
        )
        .withColumn("removed_tag", explode(array_except("before", "after")))
        .withColumn("added_tag", explode(array_except("after", "before")))
        .groupBy("removed_tag", "added_tag")
        .agg(
            count("*").alias("replacements"),
            count_distinct("post_id").alias("posts"),
            F.max("creation_date").alias("last_seen"),
        )
    )


def post_revision_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the edit log as an SCD Type 2 table with a validity interval for each revision."""
    periods = revision_periods(read_table(spark, data_dir, "post_history"))
    return TableStore(spark, output_dir).write("post_revision_periods", periods)


def posts_as_of(
    spark: SparkSession, data_dir: str, as_of: str = "2024-01-01 00:00:00"
) -> DataFrame:
    """Build a point-in-time snapshot of every post using only the edit log."""
    return snapshot(read_table(spark, data_dir, "post_history"), as_of)


def comments_by_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each comment to the body revision its author saw and to the next revision."""
    return match_comments_to_revisions(
        *read_tables(spark, data_dir, "comments", "post_history")
    )


def retag_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tag replacements to identify synonyms and common tagging mistakes."""
    return tag_replacements(read_table(spark, data_dir, "post_history"))
