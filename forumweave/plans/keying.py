"""Assign surrogate keys to staged records, remap foreign keys, and reject duplicates and orphans.

Each step requires a shuffle, so for a wide table only the key columns are processed. The other
columns stay in the staged table and are joined back once, on the unique ``line_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from forumweave.operators.keys import remap_foreign_keys
from forumweave.operators.ordered import number_rows
from forumweave.operators.sieve import fetch_matching_rows
from forumweave.plans.records import ORPHAN, REJECT_COLUMNS, REPEATED_ID
from forumweave.schema import LINEAGE_COLUMNS, Field, Table, quote_identifiers
from forumweave.storage.scratch import materialize, materialize_if_costly

# Keys are assigned in this order, as if the archives were inserted into a database sequentially.
LOAD_ORDER = ("archive_version", "line_id")


def prune_line_text(records: DataFrame, table: Table) -> DataFrame:
    """Keep ``line_text`` only for records that are rejected, or may be during key assignment."""
    if table.has_lineage or table.required_keys:
        return records
    return records.withColumn("line_text", when(isnotnull("reason"), col("line_text")))


def stage(
    records: DataFrame, table: Table, *, with_values: bool = True
) -> tuple[DataFrame, int]:
    """Materialize typed records so the XML is parsed once, and count them in the same pass.

    If ``with_values`` is false, the result can only be used to assign keys and find rejects.
    """
    records = prune_line_text(records, table)
    if not with_values:
        keys = [field.name for field in table.required_keys]
        records = records.selectExpr(*REJECT_COLUMNS, "original_id", *keys)
    metrics = Observation()
    return (
        materialize(records.observe(metrics, count("*").alias("lines"))),
        metrics.get["lines"],
    )


def reject_orphans(
    staged: DataFrame, table: Table, key_maps: Mapping[str, DataFrame]
) -> DataFrame:
    """Set the rejection reason on records missing a required parent, before keys are assigned."""
    orphans = _find_orphans(staged, table, key_maps).withColumn("_late", lit(ORPHAN))
    flagged = staged.join(orphans, "line_id", "left")
    return materialize(
        flagged.withColumn("reason", coalesce("reason", "_late")).drop("_late")
    )


def first_valid_lines(staged: DataFrame) -> DataFrame:
    """Return the ``line_id`` of the first valid record for each source id."""
    return (
        _valid_records(staged)
        .groupBy(*LINEAGE_COLUMNS)
        .agg(F.min("line_id").alias("line_id"))
    )


def assign_surrogate_keys(staged: DataFrame) -> DataFrame:
    """Build the key map of a table with lineage: ids 1..N for each source id's first valid line."""
    return number_rows(materialize_if_costly(first_valid_lines(staged)), LOAD_ORDER)


def resolve_parents(
    staged: DataFrame, table: Table, key_maps: Mapping[str, DataFrame]
) -> DataFrame | None:
    """Remap the valid records' foreign keys, for child tables with required parents only.

    The result is materialized so ``build_keyed_rows`` and ``find_rejected_lines`` share one lookup.
    """
    if table.has_lineage or not table.required_keys:
        return None
    valid_df = _select_for_keying(staged, table).drop("original_id")
    return materialize(_remap(valid_df, table.foreign_keys, key_maps, valid_df))


def build_keyed_rows(
    staged: DataFrame,
    table: Table,
    key_maps: Mapping[str, DataFrame],
    link_fn: Callable[[DataFrame], DataFrame] | None = None,
    *,
    parents: DataFrame | None = None,
) -> DataFrame:
    """Build the table's rows, with surrogate keys assigned and foreign keys remapped.

    ``link_fn`` resolves self-referencing foreign keys, given only the key columns.
    ``parents`` is an optional precomputed result of ``resolve_parents``.
    """
    to_remap = [field for field in table.foreign_keys if field.references != table.name]
    deferred_columns = _deferred_columns(table)
    valid_df = _select_for_keying(staged, table)
    if table.has_lineage:
        df = valid_df.join(key_maps[table.name].select("line_id", "id"), "line_id")
    elif table.required_keys:
        resolved = (
            resolve_parents(staged, table, key_maps) if parents is None else parents
        )
        matched = resolved.dropna(subset=[field.name for field in table.required_keys])
        df = number_rows(matched, LOAD_ORDER)
        to_remap = []
    else:
        df = number_rows(valid_df, LOAD_ORDER)

    df = _remap(
        link_fn(materialize_if_costly(df)) if link_fn else df,
        to_remap,
        key_maps,
        valid_df,
    )
    if deferred_columns:
        df = df.join(
            staged.selectExpr("line_id", *quote_identifiers(deferred_columns)),
            "line_id",
        )
    return df.selectExpr(*quote_identifiers(table.columns))


def find_rejected_lines(
    staged: DataFrame,
    table: Table,
    key_maps: Mapping[str, DataFrame],
    *,
    parents: DataFrame | None = None,
) -> DataFrame:
    """Return every staged line that ``build_keyed_rows`` excludes, with its rejection reason.

    Rejects are identified by their key columns to avoid shuffling the text of other lines.
    ``parents`` is an optional precomputed result of ``resolve_parents``.
    """
    invalid_df = staged.filter("reason IS NOT NULL").selectExpr(*REJECT_COLUMNS)
    if table.has_lineage:
        valid_ids = _valid_records(staged).select("line_id")
        duplicates = valid_ids.join(key_maps[table.name], "line_id", "left_anti")
        reject_ids = materialize_if_costly(duplicates)
        reason = REPEATED_ID
    elif parents is not None:
        # Materialize the orphans so Spark knows whether they are small enough to broadcast.
        reject_ids = materialize(_lines_missing_parents(parents, table.required_keys))
        reason = ORPHAN
    elif table.required_keys:
        reject_ids = materialize_if_costly(_find_orphans(staged, table, key_maps))
        reason = ORPHAN
    else:
        return invalid_df
    lines = staged.withColumn("reason", lit(reason)).selectExpr(*REJECT_COLUMNS)
    return invalid_df.union(fetch_matching_rows(lines, reject_ids, row_id="line_id"))


def _find_orphans(
    staged: DataFrame, table: Table, key_maps: Mapping[str, DataFrame]
) -> DataFrame:
    fields = [field for field in table.required_keys if field.references != table.name]
    valid_df = _valid_records(staged).selectExpr(
        *LOAD_ORDER, *(field.name for field in fields)
    )
    return _lines_missing_parents(_remap(valid_df, fields, key_maps, valid_df), fields)


def _lines_missing_parents(resolved: DataFrame, fields: Sequence[Field]) -> DataFrame:
    is_orphan = " OR ".join(f"`{field.name}` IS NULL" for field in fields)
    return resolved.filter(is_orphan).select("line_id")


def _deferred_columns(table: Table) -> list[str]:
    """Return the columns that stay in the staged table while foreign keys are remapped."""
    if table.is_wide and table.parents:
        return [
            f.name for f in table.dump_fields if not f.references and f.name != "id"
        ]
    return []


def _select_for_keying(staged: DataFrame, table: Table) -> DataFrame:
    return _valid_records(staged).drop(
        "line_text", "file_name", "reason", *_deferred_columns(table)
    )


def _valid_records(staged: DataFrame) -> DataFrame:
    return staged.filter("reason IS NULL")


def _remap(
    rows: DataFrame,
    fields: Sequence[Field],
    key_maps: Mapping[str, DataFrame],
    scan: DataFrame,
) -> DataFrame:
    key_maps_by_column = {field.name: key_maps[field.references] for field in fields}
    return remap_foreign_keys(
        rows, key_maps_by_column, row_id="line_id", keys_like=scan
    )
