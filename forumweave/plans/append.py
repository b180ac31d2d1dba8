"""Append another forum to a warehouse without modifying existing rows."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from forumweave.operators.frames import union_all
from forumweave.operators.keys import max_or_zero
from forumweave.parallel import map_parallel
from forumweave.plans.finalize import build_linking_loader
from forumweave.quality.integrity import require_unique_ids
from forumweave.schema import PARENT_TABLES, POSTS, TABLES, USERS, Table
from forumweave.sources.lines import (
    Dump,
    LineTable,
    ArchiveSubset,
    content_ids,
    compute_fingerprint,
)
from forumweave.sources.tables import working_copy
from forumweave.storage.store import TableStore
from forumweave.storage.warehouse import (
    LOAD_MANIFEST,
    OWNING_REFERENCE,
    get_load_manifest,
    read_key_map,
)


def append_forum(
    dump: Dump, store: TableStore, tables: Sequence[Table] = tuple(TABLES.values())
) -> dict[str, int]:
    """Append a dump's ``tables``, which must include users and posts, as new archives.

    The dump's ids and archive versions are offset by the warehouse's existing maximums. Returns
    these offsets, keyed by table name and by ``archive_version``.

    Each table's load manifest tracks its archives by dump fingerprint. This makes the append
    idempotent, allows a deleted archive to be reloaded, and lets a run that failed between tables
    resume with the same offsets. Key maps are refreshed; rejects are stored under ``appended/``.
    """
    parent_lines = union_all(
        dump.lines(TABLES[name].file_name) for name in PARENT_TABLES
    )
    dump_id = compute_fingerprint(content_ids(parent_lines).values())[:32]
    # Batch together archives that are already loaded into the same tables with the same offsets.
    batches = defaultdict(list)
    for version in dump.versions():
        entries = [
            get_load_manifest(store, table.name).get(f"{dump_id}/{version}")
            for table in tables
        ]
        batches[json.dumps([entry and entry["offsets"] for entry in entries])].append(
            version
        )
    offsets = [
        _append_archives(
            ArchiveSubset(dump, versions),
            dump_id,
            store,
            tables,
            json.loads(offsets_json),
        )
        for offsets_json, versions in batches.items()
    ]
    map_parallel(store.spark, lambda name: read_key_map(store, name), PARENT_TABLES)
    require_unique_ids({table.name: store.read(table.name) for table in tables})
    return (
        min(offsets, key=itemgetter(POSTS.name))
        if offsets
        else _get_current_offsets(store, tables)
    )


def append_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a dump's users and posts to a warehouse copy and return all posts' foreign keys."""
    store = working_copy(spark, data_dir, output_dir, PARENT_TABLES)
    offsets = append_forum(LineTable(spark, data_dir), store, [USERS, POSTS])
    return store.read(POSTS.name).select(
        "id",
        "archive_version",
        "original_id",
        "owner_user_id",
        "last_editor_user_id",
        "parent_id",
        "accepted_answer_id",
        (col("id") > offsets[POSTS.name]).alias("is_new"),
    )


def _append_archives(
    dump: Dump,
    dump_id: str,
    store: TableStore,
    tables: Sequence[Table],
    saved_offsets: Sequence[dict[str, int] | None],
) -> dict[str, int]:
    """Append archives to the tables that have no ``saved_offsets`` and return the offsets used.

    Empty offsets mark deleted archives, for which only the deleted rows are restored.
    """
    pending = [
        table for table, saved in zip(tables, saved_offsets, strict=True) if not saved
    ]
    to_restore = {
        table.name
        for table, saved in zip(tables, saved_offsets, strict=True)
        if saved == {}
    }
    offsets = _get_current_offsets(store, pending)
    for saved in filter(None, saved_offsets):
        offsets |= saved
    version_offset = offsets["archive_version"]
    new_entries = {
        f"{dump_id}/{version}": {
            "archive": version + version_offset,
            "offsets": offsets,
        }
        for version in dump.versions()
    }
    folder = "-".join(map(str, [dump_id, *dump.versions()]))
    staging_store = TableStore(store.spark, f"{store.root}/appended/{folder}")
    # Null out unresolved references, which would otherwise point to the existing forum's rows.
    build_linking_loader(dump, staging_store, keep_unresolved=False).load(pending)
    for table in pending:
        df = _apply_offsets(staging_store.read(table.name), table, offsets)
        if table.name in to_restore:
            df = _cascade_delete_rows(df, table)
        store.append(
            table.name,
            df,
            notes={LOAD_MANIFEST: get_load_manifest(store, table.name) | new_entries},
        )
    return offsets


def _cascade_delete_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return the rows that deleting their archive removes: users, posts and their child rows."""
    if table.name in OWNING_REFERENCE:
        return df.filter(isnotnull(OWNING_REFERENCE[table.name][0]))
    return df if table.has_lineage else df.limit(0)


def _get_current_offsets(store: TableStore, tables: Sequence[Table]) -> dict[str, int]:
    sources = {table.name: (store.read(table.name), "id") for table in tables}
    versions = union_all(
        store.read(name).select("archive_version") for name in PARENT_TABLES
    )
    sources["archive_version"] = (versions, "archive_version")
    return dict(
        map_parallel(
            store.spark, lambda name: (name, max_or_zero(*sources[name])), sources
        )
    )


def _apply_offsets(
    df: DataFrame, table: Table, offsets: Mapping[str, int]
) -> DataFrame:
    offset_keys = {
        "id": table.name,
        **{field.name: field.references for field in table.foreign_keys},
    }
    if table.has_lineage:
        offset_keys["archive_version"] = "archive_version"
    return df.withColumns(
        {name: col(name) + offsets[key] for name, key in offset_keys.items()}
    )
