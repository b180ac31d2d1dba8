"""Remove one archive from a merged warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forumweave.maintenance.rewrite import redirected, store_warehouse, to_nowhere
from forumweave.operators.frames import local_table, row_counts
from forumweave.operators.joins import lookup
from forumweave.parallel import run_parallel
from forumweave.quality.integrity import (
    IntegrityError,
    reference_values,
    referenced_ids,
)
from forumweave.schema import PARENT_TABLES, TABLES, Table
from forumweave.sources.tables import read_warehouse
from forumweave.storage.scratch import materialize_if_costly
from forumweave.storage.store import TableStore
from forumweave.storage.warehouse import (
    LOAD_MANIFEST,
    OWNING_REFERENCE,
    load_manifest_without_archive,
)

_SUMMARY_SCHEMA = (
    "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint, "
    "references_nulled bigint"
)


def delete_archive_rows(
    tables: Mapping[str, DataFrame],
    version: int,
    store: TableStore,
    source: TableStore | None = None,
) -> DataFrame:
    """Write the tables without an archive's users, posts and dependent rows; return a summary.

    Other foreign keys to the deleted rows are set to null to avoid new orphans. Table metadata is
    copied from ``source``, with the archive marked as removed so that it can be appended again.
    """
    spark = store.spark
    in_archive = col("archive_version") == version
    deleted_ids = {
        name: materialize_if_costly(tables[name].filter(in_archive).select("id"))
        for name in PARENT_TABLES
    }
    id_mappings = {name: to_nowhere(ids) for name, ids in deleted_ids.items()}

    def drop_archive_rows(table: Table, df: DataFrame) -> DataFrame:
        if table.name in OWNING_REFERENCE:
            column, parent = OWNING_REFERENCE[table.name]
            return lookup(
                df, deleted_ids[parent].toDF(column), column, "left_anti", row_id="id"
            )
        return df.filter(~in_archive) if table.has_lineage else df

    def build_metadata(name: str) -> dict:
        return {
            LOAD_MANIFEST: load_manifest_without_archive(source or store, name, version)
        }

    written = store_warehouse(
        redirected(tables, id_mappings, drop_archive_rows), store, build_metadata
    )
    retained = {
        name: drop_archive_rows(table, tables[name]) for name, table in TABLES.items()
    }
    before, after, nulled, orphaned = run_parallel(
        spark,
        lambda: row_counts(tables),
        lambda: row_counts(written),
        lambda: _count_references(retained, deleted_ids),
        lambda: _count_references(written, deleted_ids),
    )
    if orphaned:
        raise IntegrityError(
            f"references to deleted rows remain in {', '.join(sorted(orphaned))}"
        )
    summary = [
        (n, before[n], before[n] - after[n], after[n], nulled.get(n, 0)) for n in TABLES
    ]
    return local_table(spark, summary, _SUMMARY_SCHEMA)


def remove_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_version: int = 1,
) -> DataFrame:
    """Cascade-delete an archive and return a summary of the changes to each table."""
    source = TableStore(spark, data_dir)
    store = TableStore(spark, output_dir)
    return delete_archive_rows(
        read_warehouse(spark, data_dir), archive_version, store, source
    )


def _count_references(
    tables: Mapping[str, DataFrame], target_ids: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Count each table's references to the given ids, omitting tables that have none."""
    ids = referenced_ids(target_ids)
    counts_by_id = reference_values(tables).groupBy("table_name", *ids.columns).count()
    return dict(
        counts_by_id.join(ids, ids.columns).groupBy("table_name").sum("count").collect()
    )
