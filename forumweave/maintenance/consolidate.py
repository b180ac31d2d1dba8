"""Consolidate tag catalogs and user accounts across archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    posexplode,
    struct,
)

from forumweave.functions.tags import tag_list
from forumweave.operators.frames import first_per_group, union_all
from forumweave.operators.joins import lookup
from forumweave.operators.keys import build_key_map
from forumweave.schema import LINEAGE_COLUMNS, PARENT_TABLES
from forumweave.sources.tables import read_table, read_tables
from forumweave.storage.store import TableStore
from forumweave.storage.warehouse import store_key_map
from forumweave.threads import explode_tags, select_questions

_FLAGS = ("is_required", "is_moderator_only")


def merge_tags_by_name(tags: DataFrame) -> DataFrame:
    """Merge the archives' tag catalogs by exact name, keeping the lowest id for each tag."""
    return (
        tags.filter(isnotnull("tag_name"))
        .groupBy(col("tag_name").alias("tag"))
        .agg(
            F.min("id").alias("tag_id"),
            count("*").alias("catalog_rows"),
            F.sum("count").alias("reported_count"),
            *(bool_or(flag).alias(flag) for flag in _FLAGS),
        )
    )


def link_questions_to_tags(posts: DataFrame, tags: DataFrame) -> DataFrame:
    """Return one row per question and tag, with its position. Uncataloged tags have a null id."""
    question_tags = select_questions(posts).select(
        "question_id", posexplode(tag_list("tags")).alias("place", "tag")
    )
    tag_ids = merge_tags_by_name(tags).select("tag", "tag_id")
    return lookup(question_tags, tag_ids, "tag", "left", row_id="question_id").select(
        "question_id", "tag", (col("place") + 1).alias("position"), "tag_id"
    )


def compare_tag_counts(tags: DataFrame, posts: DataFrame) -> DataFrame:
    """Return reported and actual question counts for every cataloged or used tag."""
    usage = (
        explode_tags(select_questions(posts))
        .groupBy("tag")
        .agg(count("*").alias("questions"))
    )
    defaults = {"catalog_rows": 0, "questions": 0, **dict.fromkeys(_FLAGS, False)}
    return merge_tags_by_name(tags).join(usage, "tag", "full").fillna(defaults)


def combine_profiles(users: DataFrame) -> DataFrame:
    """Aggregate by account, choosing the main profile by highest reputation, then lowest id."""
    main_profile = F.min(
        struct(-col("reputation").cast("bigint"), "id", "display_name")
    )
    return (
        first_per_group(users, LINEAGE_COLUMNS, "id")
        .filter(isnotnull("account_id"))
        .groupBy("account_id")
        .agg(
            count("*").alias("profiles"),
            count_distinct("archive_version").alias("archives"),
            F.sum("reputation").alias("total_reputation"),
            F.min("creation_date").alias("first_seen"),
            F.max("last_access_date").alias("last_seen"),
            main_profile["id"].alias("main_user_id"),
            main_profile["display_name"].alias("display_name"),
        )
    )


def question_tag_bridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a question-to-tag bridge table built from the delimited tag strings."""
    bridge = link_questions_to_tags(*read_tables(spark, data_dir, "posts", "tags"))
    return TableStore(spark, output_dir).write("question_tags", bridge)


def merge_tag_catalogs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a single tag catalog for all archives, with reported and actual usage counts."""
    merged = compare_tag_counts(*read_tables(spark, data_dir, "tags", "posts"))
    return TableStore(spark, output_dir).write("merged_tags", merged)


def cross_archive_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each account's profiles across archives, counting duplicates once."""
    return combine_profiles(read_table(spark, data_dir, "users"))


def key_map_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the key maps from stored users and posts so that later loads can reference them."""
    store = TableStore(spark, output_dir)
    return union_all(
        store_key_map(
            store, name, build_key_map(read_table(spark, data_dir, name))
        ).select(lit(name).alias("table_name"), "*")
        for name in PARENT_TABLES
    )
