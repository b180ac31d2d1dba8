"""Migration with schemas inferred from the dump's field catalog, so new attributes need no code."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import isnotnull

from forumweave.discovery.reconcile import derive_catalog
from forumweave.operators.frames import local_table, union_all
from forumweave.plans.migrate import Migration
from forumweave.plans.records import RESERVED_NAMES
from forumweave.schema import (
    LINEAGE_COLUMNS,
    PARENT_TABLES,
    TABLES,
    TIMESTAMP,
    Field,
    Table,
    snake_case,
)
from forumweave.sources.lines import XML_SUFFIX, Dump, LineTable
from forumweave.sources.tables import read_tables
from forumweave.storage.store import TableStore
from forumweave.storage.warehouse import has_keys, store_key_map

_VALUES_SCHEMA = "table_name string, id bigint, field_name string, field_value string"
_KEY_MAP_SCHEMA = "archive_version smallint, original_id bigint, id bigint"


def tables_from_catalog(catalog: DataFrame) -> dict[str, Table]:
    """Build table definitions from a field catalog, using its data types and nullability.

    Key, lineage and foreign key columns come from the warehouse schema, even if no record has them.
    """
    entries = defaultdict(list)
    # The catalog has one row per column, so it is small enough to collect.
    for entry in sorted(catalog.collect()):
        entries[entry.table_name].append(entry)
    tables = (table for table in TABLES.values() if _catalog_name(table) in entries)
    return {
        t.name: replace(t, fields=_build_fields(t, entries[_catalog_name(t)]))
        for t in tables
    }


def migrate_with_inferred_schema(
    dump: Dump, field_specs: DataFrame, field_types: DataFrame, store: TableStore
) -> DataFrame:
    """Write the dump's ``field_catalog``, migrate using that schema, and return the report."""
    catalog = store.write(
        "field_catalog", derive_catalog(dump.lines(), field_specs, field_types)
    )
    tables = tables_from_catalog(catalog)
    for name in PARENT_TABLES:
        if name not in tables and not has_keys(store, name):
            store_key_map(store, name, local_table(store.spark, [], _KEY_MAP_SCHEMA))
    return Migration(dump, store, tables=tables).run()


def migrate_by_derived_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate all attributes of a dump and return the stored values as strings in long format."""
    store = TableStore(spark, output_dir)
    catalogs = read_tables(spark, data_dir, "field_specs", "field_types")
    report = migrate_with_inferred_schema(LineTable(spark, data_dir), *catalogs, store)
    if failure := report.filter(isnotnull("error")).first():
        raise RuntimeError(f"{failure.table_name} could not be loaded: {failure.error}")
    tables = tables_from_catalog(store.read("field_catalog")).values()
    unpivoted = (_values(store.read(table.name), table) for table in tables)
    return union_all([local_table(spark, [], _VALUES_SCHEMA), *unpivoted])


def _catalog_name(table: Table) -> str:
    return table.file_name.removesuffix(XML_SUFFIX).lower()


def _build_fields(table: Table, entries: Iterable[Row]) -> tuple[Field, ...]:
    declared = {field.attribute: field for field in table.fields}
    fields = {
        a: f
        for a, f in declared.items()
        if f.references or f.name in ("id", *LINEAGE_COLUMNS)
    }
    used_names = {*RESERVED_NAMES, *table.columns}
    for entry in entries:
        attribute = entry.field_name
        required = not entry.is_nullable
        if attribute in fields:
            fields[attribute] = replace(fields[attribute], required=required)
            continue
        name = (
            declared[attribute].name
            if attribute in declared
            else _unique_column_name(attribute, used_names)
        )
        used_names.add(name)
        match = re.fullmatch(r"varchar\((\d+)\)", entry.data_type)
        data_type, max_length = (
            ("string", int(match[1])) if match else (entry.data_type, None)
        )
        fields[attribute] = Field(
            name, data_type, required, max_length, spelling=attribute
        )
    return tuple(fields.values())


def _unique_column_name(attribute: str, used_names: set[str]) -> str:
    """Return an unused snake_case name. Leading underscores are reserved for helper columns."""
    name = snake_case(attribute).lstrip("_") or "attribute"
    while name in used_names:
        name += "_"
    return name


def _values(df: DataFrame, table: Table) -> DataFrame:
    def to_string_sql(field: Field) -> str:
        text = f"CAST(`{field.name}` AS string)"
        if field.data_type != TIMESTAMP:
            return text
        return f"replace(left({text}, 19), ' ', 'T') || '.' || rpad(substr({text}, 21), 6, '0')"

    # XML names cannot contain quotes or backslashes, so they need no escaping in SQL.
    stack_args = [
        f"'{f.attribute}', {to_string_sql(f)}" for f in table.fields if f.name != "id"
    ]
    return df.selectExpr(
        f"'{_catalog_name(table)}' AS table_name",
        "id",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (field_name, field_value)",
    ).filter(isnotnull("field_value"))
