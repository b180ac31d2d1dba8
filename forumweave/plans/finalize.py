"""Finalize a loaded warehouse by resolving post-to-post references to surrogate keys."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, when

from forumweave.operators.frames import compact_for_write, total
from forumweave.operators.keys import remap_foreign_keys
from forumweave.plans.load import PENDING_FINALIZATION, Loader
from forumweave.quality.integrity import check_references
from forumweave.schema import LINEAGE_COLUMNS, POSTS, TABLES, Table
from forumweave.sources.lines import Dump, LineTable
from forumweave.storage.store import TableStore
from forumweave.storage.warehouse import fresh_load_metadata, is_modified_since_load

# Maps each self-referencing foreign key of posts to its resolution status column.
STATUS_COLUMNS = {"parent_id": "parent_status", "accepted_answer_id": "accepted_status"}


def resolve_references(posts: DataFrame, *, keep_unresolved: bool = True) -> DataFrame:
    """Return each newly loaded post's id, its two remapped post references, and their status.

    A reference is ``resolved`` if the post exists in the same archive, and ``none`` if it is null.
    An unresolved reference keeps its source id, or becomes null if ``keep_unresolved`` is false.
    It is ``misdirected`` if that id collides with another post's surrogate key, which integrity
    checks cannot detect, and ``dangling`` otherwise.
    """
    source_columns = [
        col(column).alias(f"source_{column}") for column in STATUS_COLUMNS
    ]
    remapped = remap_foreign_keys(
        posts.select("id", "archive_version", *STATUS_COLUMNS, *source_columns),
        dict.fromkeys(STATUS_COLUMNS, posts.select(*LINEAGE_COLUMNS, "id")),
        row_id="id",
    ).withColumn("last_id", total(posts, F.max("id")))

    output_columns = []
    for column, status_column in STATUS_COLUMNS.items():
        surrogate_key = col(column)
        source_id = col(f"source_{column}")
        status = (
            when(source_id.isNull(), "none")
            .when(surrogate_key.isNotNull(), "resolved")
            .when(source_id.between(1, col("last_id")), "misdirected")
            .otherwise("dangling")
        )
        value = coalesce(surrogate_key, source_id) if keep_unresolved else surrogate_key
        output_columns += [value.alias(column), status.alias(status_column)]
    return remapped.select("id", *output_columns)


def link_posts(
    posts: DataFrame, store: TableStore, *, keep_unresolved: bool = True
) -> DataFrame:
    """Write the ``post_references`` report and return the posts with their references remapped.

    The report is partitioned by whether a post has any unresolved references.
    """
    checks = [
        col(status).isin("none", "resolved") for status in STATUS_COLUMNS.values()
    ]
    references = resolve_references(posts, keep_unresolved=keep_unresolved)
    report = store.write(
        "post_references",
        references.withColumn("untranslated", ~least(*checks)),
        partition_by=["untranslated"],
    )
    return posts.drop(*STATUS_COLUMNS).join(report, "id").select(*posts.columns)


def finalize_posts(store: TableStore, *, keep_unresolved: bool = True) -> DataFrame:
    """Resolve the stored posts' references if finalization is pending, and return the report."""
    if store.notes(POSTS.name).get(PENDING_FINALIZATION):
        linked_posts = link_posts(
            store.read(POSTS.name), store, keep_unresolved=keep_unresolved
        )
        metadata = (
            {}
            if is_modified_since_load(store, POSTS.name)
            else fresh_load_metadata(store, POSTS.name)
        )
        store.write(
            POSTS.name, linked_posts, notes={PENDING_FINALIZATION: False, **metadata}
        )
    return store.read("post_references").drop("untranslated")


def build_linking_loader(
    dump: Dump,
    store: TableStore,
    tables: Mapping[str, Table] = TABLES,
    *,
    keep_unresolved: bool = True,
) -> Loader:
    """Build a loader that links posts during the load, so their text is shuffled and written once."""
    link_fn = functools.partial(
        link_posts, store=store, keep_unresolved=keep_unresolved
    )
    return Loader(dump, store, tables=tables, link_posts=link_fn)


def finalize_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load any missing tables, resolve post-to-post references and check referential integrity."""
    store = TableStore(spark, output_dir)
    build_linking_loader(LineTable(spark, data_dir), store).load(TABLES.values())
    report = finalize_posts(store)
    tables = {name: store.read(name) for name in TABLES}
    store.write(
        "foreign_key_report", compact_for_write(check_references(tables, store))
    )
    return report
