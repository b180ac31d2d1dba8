"""Upsert incoming change records into the posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, struct, when

from forumweave.functions.text import row_digest
from forumweave.operators.frames import first_per_group, union_all
from forumweave.operators.joins import lookup
from forumweave.operators.keys import max_or_zero, build_key_map, remap_foreign_keys
from forumweave.operators.ordered import number_rows
from forumweave.operators.sieve import split_by_bloom_filter
from forumweave.schema import LINEAGE_COLUMNS, POSTS
from forumweave.sources.tables import read_tables, working_copy
from forumweave.storage.scratch import materialize, materialize_if_costly
from forumweave.storage.store import TableStore
from forumweave.storage.warehouse import update_key_map, read_key_map

# A change record overwrites all of these columns, even where the new value is null.
CHANGED_COLUMNS = (
    "post_type_id",
    "creation_date",
    "score",
    "view_count",
    "owner_user_id",
    "title",
    "tags",
)


def latest_changes(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Return the latest change for each post, with the owner id mapped to its surrogate key."""
    changes = changes.withColumnRenamed("owner_original_id", "owner_user_id")
    latest = first_per_group(
        changes, LINEAGE_COLUMNS, desc("changed_at"), desc("change_id")
    )
    key_maps = {"owner_user_id": build_key_map(users)}
    return remap_foreign_keys(
        latest, key_maps, row_id="change_id", keys_like=changes
    ).select(*LINEAGE_COLUMNS, "is_deleted", *CHANGED_COLUMNS)


def upsert_rows(
    store: TableStore, name: str, changes: DataFrame, inserts: DataFrame
) -> None:
    """Apply ``changes`` (at most one per key) to stored users or posts and append ``inserts``.

    Changes are matched on archive and source id; those flagged ``is_deleted`` delete their rows.
    Only files containing matched rows are rewritten, and their other rows are not shuffled.
    """
    keys = changes.select(*LINEAGE_COLUMNS)
    update_columns = changes.drop(*LINEAGE_COLUMNS, "is_deleted").columns
    changes_by_key = changes.select(
        *LINEAGE_COLUMNS,
        struct(*changes.drop(*LINEAGE_COLUMNS).columns).alias("_change"),
    )

    def apply_changes(df: DataFrame) -> DataFrame:
        candidates, unmatched = split_by_bloom_filter(df, keys)
        change = col("_change")
        joined = lookup(
            candidates,
            changes_by_key,
            LINEAGE_COLUMNS,
            "left",
            row_id="id",
            keys_like=df,
        )
        if "is_deleted" in changes.columns:
            joined = joined.filter(~change["is_deleted"].eqNullSafe(True))
        update_exprs = {
            c: when(change.isNull(), col(c)).otherwise(change[c])
            for c in update_columns
        }
        return union_all(
            [unmatched, joined.withColumns(update_exprs).drop("_change"), inserts]
        )

    store.patch(
        name,
        lambda df: lookup(df, keys, LINEAGE_COLUMNS, "left_semi", row_id="id"),
        apply_changes,
    )


def merge_changes(store: TableStore, changes: DataFrame, users: DataFrame) -> DataFrame:
    """Apply changes to the stored posts and return the result with each row's ``action``.

    New posts get sequential ids after the current maximum. The write is skipped if nothing changed.
    """
    posts = store.read(POSTS.name)
    key_map = read_key_map(store, POSTS.name)
    max_id = max_or_zero(posts, "id")
    latest = materialize(latest_changes(changes, users))

    row_hash = row_digest(CHANGED_COLUMNS)
    stored_hashes = posts.select(*LINEAGE_COLUMNS, row_hash.alias("stored")).distinct()
    effective_changes = materialize(
        latest.join(stored_hashes, list(LINEAGE_COLUMNS))
        .filter(col("is_deleted") | (col("stored") != row_hash))
        .drop("stored")
        .distinct()
    )
    new_posts = latest.filter(~col("is_deleted")).join(
        key_map, list(LINEAGE_COLUMNS), "left_anti"
    )
    numbered = number_rows(
        materialize_if_costly(new_posts.drop("is_deleted")), LINEAGE_COLUMNS
    )
    inserts = materialize(numbered.withColumn("id", col("id") + max_id))
    if not (effective_changes.isEmpty() and inserts.isEmpty()):
        upsert_rows(store, POSTS.name, effective_changes, inserts)
        update_key_map(
            store, POSTS.name, inserts, effective_changes.filter("is_deleted")
        )

    merged = store.read(POSTS.name)
    action = (
        when(col("id") > max_id, "inserted")
        .when(isnotnull("is_deleted"), "updated")
        .otherwise("kept")
    )
    joined = lookup(
        merged,
        latest.select(*LINEAGE_COLUMNS, "is_deleted"),
        LINEAGE_COLUMNS,
        "left",
        row_id="id",
    )
    return joined.select(*POSTS.columns, action.alias("action"))


def upsert_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update, insert and delete posts by source id. The target starts as a copy of the posts."""
    store = working_copy(spark, data_dir, output_dir, [POSTS.name])
    merged = merge_changes(
        store, *read_tables(spark, data_dir, "post_changes", "users")
    )
    return merged.select("id", *LINEAGE_COLUMNS, *CHANGED_COLUMNS, "action")
