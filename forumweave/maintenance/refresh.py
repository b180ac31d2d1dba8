"""Refresh one archive's users and posts from a newer full dump.

Existing surrogate keys are preserved, so foreign keys remain valid. Long text columns are compared
by digest, and only files containing changed rows are rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, struct

from forumweave.functions.text import digest
from forumweave.maintenance.upsert import upsert_rows
from forumweave.operators.frames import compact_for_write, union_all
from forumweave.operators.joins import lookup
from forumweave.operators.keys import max_or_zero, remap_foreign_keys
from forumweave.operators.ordered import number_rows
from forumweave.operators.sieve import fetch_matching_rows
from forumweave.plans.keying import (
    LOAD_ORDER,
    first_valid_lines,
    build_keyed_rows,
    find_rejected_lines,
    stage,
)
from forumweave.plans.records import build_typed_records, clear_missing_accepted_answers
from forumweave.schema import LINEAGE_COLUMNS, PARENT_TABLES, TABLES, Field, Table
from forumweave.sources.lines import Dump, LineTable, ArchiveSubset
from forumweave.sources.tables import working_copy
from forumweave.storage.scratch import materialize, scratch_scope
from forumweave.storage.store import TableStore
from forumweave.storage.warehouse import update_key_map, read_key_map


def refresh(dump: Dump, store: TableStore, version: int) -> DataFrame:
    """Refresh an archive's stored users and posts, and return a change report for every row.

    Each row's ``action`` is ``inserted``, ``updated`` (with ``changed_columns``), ``unchanged``,
    ``vanished`` (no longer in the dump) or ``kept`` (belongs to another archive). No rows are
    deleted. Reports are written under ``changes/`` and rejected lines under ``rejects/``.
    """
    archive = ArchiveSubset(dump, [version])
    key_maps = {}
    with scratch_scope(store.spark):
        for name in PARENT_TABLES:
            _refresh_table(archive, version, TABLES[name], key_maps, store)
            key_maps[name] = read_key_map(store, name)
    reports = {name: store.read(f"changes/{name}") for name in PARENT_TABLES}
    return union_all(
        df.withColumn("table_name", lit(name)) for name, df in reports.items()
    )


def refresh_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_version: int = 2,
) -> DataFrame:
    """Refresh one archive in a working copy of users and posts, and report each row's action."""
    store = working_copy(spark, data_dir, output_dir, PARENT_TABLES)
    report = refresh(LineTable(spark, data_dir), store, archive_version)
    fk_cols = [
        "owner_user_id",
        "last_editor_user_id",
        "parent_id",
        "accepted_answer_id",
    ]
    return report.select(
        "table_name", "id", *LINEAGE_COLUMNS, *fk_cols, "action", "changed_columns"
    )


def _refresh_table(
    archive: Dump,
    version: int,
    table: Table,
    parent_keys: dict[str, DataFrame],
    store: TableStore,
) -> None:
    records = clear_missing_accepted_answers(
        build_typed_records(archive.lines(table.file_name), table), table
    )
    staged, _ = stage(records, table)
    stored = store.read(table.name)
    existing_keys = read_key_map(store, table.name)
    max_id = max_or_zero(stored, "id")

    joined = materialize(
        first_valid_lines(staged).join(existing_keys, list(LINEAGE_COLUMNS), "left")
    )
    unmatched = number_rows(joined.filter(isnull("id")).drop("id"), LOAD_ORDER)
    new_keys = materialize(unmatched.withColumn("id", col("id") + max_id))
    key_maps = {
        **parent_keys,
        table.name: joined.filter(isnotnull("id")).unionByName(new_keys),
    }
    rejects = compact_for_write(find_rejected_lines(staged, table, key_maps))
    store.write(f"rejects/refreshed/{table.name}", rejects, partition_by=["reason"])

    # A post may reference another post that is still stored but is no longer in the dump.
    all_keys = union_all([existing_keys, new_keys])
    self_ref_maps = {
        f.name: all_keys for f in table.foreign_keys if f.references == table.name
    }
    snapshot = materialize(
        build_keyed_rows(
            staged,
            table,
            key_maps,
            lambda df: remap_foreign_keys(df, self_ref_maps, row_id="id"),
        )
    )
    inserted = snapshot.filter(col("id") > max_id)
    changes = _compare(stored, snapshot, inserted, table, version)
    report = store.write(f"changes/{table.name}", changes)
    if report.filter("action IN ('inserted', 'updated')").isEmpty():
        return
    updated = materialize(
        report.filter("action = 'updated'").select(*LINEAGE_COLUMNS).distinct()
    )
    upsert_rows(
        store,
        table.name,
        fetch_matching_rows(snapshot, updated, row_id="id").drop("id"),
        inserted,
    )
    update_key_map(store, table.name, new_keys)


def _compare(
    stored: DataFrame,
    snapshot: DataFrame,
    inserted: DataFrame,
    table: Table,
    version: int,
) -> DataFrame:
    fields = sorted(
        (f for f in table.dump_fields if f.name != "id"), key=lambda field: field.name
    )
    values = struct(*map(_comparison_column, fields))
    joined = lookup(
        stored.select("id", *LINEAGE_COLUMNS, values.alias("old")),
        snapshot.select(*LINEAGE_COLUMNS, values.alias("new")),
        LINEAGE_COLUMNS,
        "left",
        row_id="id",
    )
    diff_sql = ", ".join(
        f"if(old.{f.name} <=> new.{f.name}, NULL, '{f.name}')" for f in fields
    )
    changed_cols = expr(f"if(new IS NULL, array(), array_compact(array({diff_sql})))")
    fk_cols = [field.name for field in table.foreign_keys]
    existing_rows = joined.withColumn("changed_columns", changed_cols).selectExpr(
        "id",
        *LINEAGE_COLUMNS,
        *(f"coalesce(new, old).{name} AS {name}" for name in fk_cols),
        f"""CASE WHEN size(changed_columns) > 0 THEN 'updated'
                 WHEN new IS NOT NULL THEN 'unchanged'
                 WHEN archive_version = {version:d} THEN 'vanished' ELSE 'kept' END AS action""",
        "changed_columns",
    )
    return existing_rows.union(
        inserted.selectExpr("id", *LINEAGE_COLUMNS, *fk_cols, "'inserted'", "array()")
    )


def _comparison_column(field: Field) -> Column:
    is_long_text = field.data_type == "string" and not field.max_length
    return (digest(col(field.name)) if is_long_text else col(field.name)).alias(
        field.name
    )
