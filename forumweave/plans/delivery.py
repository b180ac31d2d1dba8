"""Incremental loads of child tables, such as votes and comments, into an existing warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forumweave.operators.frames import compact_for_write, union_all
from forumweave.operators.keys import max_or_zero
from forumweave.parallel import map_parallel
from forumweave.plans.keying import (
    resolve_parents,
    build_keyed_rows,
    find_rejected_lines,
    stage,
)
from forumweave.plans.records import build_typed_records
from forumweave.schema import PARENT_TABLES, TABLES, Table
from forumweave.sources.lines import Dump, LineTable, content_ids
from forumweave.sources.tables import working_copy
from forumweave.storage.scratch import scratch_scope
from forumweave.storage.store import TableStore
from forumweave.storage.warehouse import LOAD_MANIFEST, get_load_manifest, read_key_map

CHILD_TABLES = [table for table in TABLES.values() if not table.has_lineage]

_REPORT_COLUMNS = ("post_id", "related_post_id", "user_id", "creation_date")
_REPORT_COLUMN_ALIASES = {
    "excerpt_post_id": "post_id",
    "wiki_post_id": "related_post_id",
    "date": "creation_date",
}


def load_delivery(dump: Dump, store: TableStore) -> dict[str, set[tuple[int, int]]]:
    """Append a dump's files, except users and posts, to warehouse archives of the same version.

    Foreign keys are resolved against the warehouse's key maps, and new ids follow each table's
    maximum. The load manifest tracks files by content, so none is loaded twice. Rejected lines
    are written to ``rejects/deliveries/``. Returns the delivery's id ranges by table.
    """
    key_maps = {name: read_key_map(store, name) for name in PARENT_TABLES}

    def load_table(table: Table) -> tuple[str, set[tuple[int, int]]]:
        lines = dump.lines(table.file_name)
        file_ids = content_ids(lines)
        manifest = get_load_manifest(store, table.name)
        if pending := {
            version: file_id
            for version, file_id in file_ids.items()
            if file_id not in manifest
        }:
            _append(
                lines.filter(col("archive_version").isin(*pending)),
                pending,
                table,
                key_maps,
                store,
            )
        manifest = get_load_manifest(store, table.name)
        return table.name, {
            tuple(manifest[file_id]["ids"]) for file_id in file_ids.values()
        }

    with scratch_scope(store.spark):
        return dict(map_parallel(store.spark, load_table, CHILD_TABLES))


def load_later_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a dump's child tables to a warehouse copy and return all child rows' foreign keys."""
    store = working_copy(spark, data_dir, output_dir, TABLES)
    reports = []
    for name, ranges in load_delivery(LineTable(spark, data_dir), store).items():
        is_new = (
            " OR ".join(f"id BETWEEN {first} AND {last}" for first, last in ranges)
            or "false"
        )
        df = store.read(name).withColumnsRenamed(_REPORT_COLUMN_ALIASES)
        available_columns = [
            column for column in _REPORT_COLUMNS if column in df.columns
        ]
        derived_columns = [f"'{name}' AS table_name", f"{is_new} AS is_new"]
        reports.append(df.selectExpr("id", *available_columns, *derived_columns))
    return union_all(reports).select("table_name", "id", *_REPORT_COLUMNS, "is_new")


def _append(
    lines: DataFrame,
    file_ids: dict[int, str],
    table: Table,
    key_maps: dict[str, DataFrame],
    store: TableStore,
) -> None:
    staged, lines_read = stage(build_typed_records(lines, table), table)
    parents = resolve_parents(staged, table, key_maps)
    rejects = store.write(
        f"rejects/deliveries/{min(file_ids.values())}/{table.name}",
        compact_for_write(
            find_rejected_lines(staged, table, key_maps, parents=parents)
        ),
        partition_by=["reason"],
    )
    max_id = max_or_zero(store.read(table.name), "id")
    id_range = [max_id + 1, max_id + lines_read - rejects.count()]
    new_entries = {
        file_id: {"archive": version, "ids": id_range}
        for version, file_id in file_ids.items()
    }
    df = build_keyed_rows(staged, table, key_maps, parents=parents)
    store.append(
        table.name,
        df.withColumn("id", col("id") + max_id),
        notes={LOAD_MANIFEST: get_load_manifest(store, table.name) | new_entries},
    )
