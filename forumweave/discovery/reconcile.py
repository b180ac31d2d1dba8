"""Infer a schema from observed attributes and reconcile it with two declared catalogs.

``field_specs`` is the source's published specification and ``field_types`` contains the source
database's column types. Neither matches the dumps exactly, so only observed fields are kept.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    lower,
    substring_index,
    trim,
    when,
)

from forumweave.discovery.fields import observed_fields
from forumweave.functions.values import parse_value
from forumweave.operators.frames import first_per_group, local_table
from forumweave.parallel import map_parallel
from forumweave.schema import LINEAGE_COLUMNS, TABLES, snake_case
from forumweave.sources.lines import read_lines, parse_records
from forumweave.sources.tables import read_tables
from forumweave.storage.scratch import materialize, scratch_scope
from forumweave.storage.store import TableStore

# Attributes with fixed types that override both catalogs.
PRIMARY_KEY = "Id"
FLAGS = ("IsRequired", "IsModeratorOnly")

_FIELD_KEY = ["table_name", "field_name"]
_CATALOG_SCHEMA = (
    "table_name string, field_name string, data_type string, is_nullable boolean, "
    "is_indexed boolean, primary_key boolean, foreign_key string"
)
_CAST_STATS_SCHEMA = (
    "table_name string, field_name string, data_type string, "
    "typed_values bigint, failed_values bigint, absent_values bigint"
)


def reconcile(observed: DataFrame, specs: DataFrame, types: DataFrame) -> DataFrame:
    """Resolve types and constraints for the observed fields of tables listed in ``specs``.

    Type precedence is database type, specification type, then inference from the field name.
    Foreign keys are kept only if they reference a table in the dump. Table names in ``observed``
    must be lowercase.
    """
    spec = _deduplicate_catalog(specs).withColumnRenamed("data_type", "described_type")
    field_name = col("field_name")
    is_primary_key = field_name == PRIMARY_KEY
    inferred_type = when(lower(field_name).contains("id"), "bigint").otherwise("string")
    fixed_type = when(is_primary_key, "bigint").when(field_name.isin(*FLAGS), "boolean")
    dump_tables = observed.select(col("table_name").alias("target")).distinct()
    referenced_table = lower(trim(substring_index("foreign_key", "(", 1)))
    return (
        observed.filter(field_name.isNotNull())
        .select(*_FIELD_KEY)
        .join(spec, "table_name", "left_semi")
        .join(spec, _FIELD_KEY, "left")
        .join(_deduplicate_catalog(types), _FIELD_KEY, "left")
        .join(dump_tables, referenced_table == col("target"), "left")
        .select(
            *_FIELD_KEY,
            coalesce(fixed_type, "data_type", "described_type", inferred_type).alias(
                "data_type"
            ),
            (~is_primary_key & coalesce("is_nullable", lit(True))).alias("is_nullable"),
            coalesce("is_indexed", lit(False)).alias("is_indexed"),
            (is_primary_key | coalesce("primary_key", lit(False))).alias("primary_key"),
            when(isnotnull("target"), col("foreign_key")).alias("foreign_key"),
        )
    )


def with_lineage_fields(catalog: DataFrame) -> DataFrame:
    """Add catalog entries for the lineage columns (archive and source id) of users and posts."""
    lineage_rows = [
        (table.name, field.attribute, field.data_type, False, False, False, None)
        for table in TABLES.values()
        for field in table.fields
        if field.name in LINEAGE_COLUMNS
    ]
    lineage = local_table(catalog.sparkSession, lineage_rows, _CATALOG_SCHEMA)
    non_lineage_fields = catalog.join(lineage, _FIELD_KEY, "left_anti")
    return non_lineage_fields.unionByName(
        lineage.join(catalog, "table_name", "left_semi")
    )


def derive_catalog(lines: DataFrame, specs: DataFrame, types: DataFrame) -> DataFrame:
    """Derive the warehouse field catalog from a dump's lines."""
    return with_lineage_fields(
        reconcile(_materialize_observed_fields(_records(lines)), specs, types)
    )


def apply_types(records: DataFrame, data_types: Mapping[str, str]) -> DataFrame:
    """Cast each attribute to a typed column. Invalid values become null; no rows are dropped."""
    # XML names cannot contain quotes or backslashes, so they need no escaping in SQL.
    columns = [
        _convert(f"attributes['{name}']", dtype) for name, dtype in data_types.items()
    ]
    return records.select(*columns).toDF(*_unique_column_names(data_types))


def derive_warehouse_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the warehouse field catalog from the dump and write it to ``field_catalog``."""
    specs, types = read_tables(spark, data_dir, "field_specs", "field_types")
    catalog = derive_catalog(read_lines(spark, data_dir), specs, types)
    return TableStore(spark, output_dir).write("field_catalog", catalog)


def reconciled_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dump to ``typed/`` with the derived schema and return per-field cast statistics."""
    specs, types = read_tables(spark, data_dir, "field_specs", "field_types")
    store = TableStore(spark, output_dir)
    with scratch_scope(spark):
        records = materialize(_records(read_lines(spark, data_dir)), "table_name")
        observed = _materialize_observed_fields(records)
        fields_by_table = defaultdict(list)
        # Safe to collect: there is only one row per column of the typed tables.
        for field in sorted(
            reconcile(observed, specs, types).join(observed, _FIELD_KEY).collect()
        ):
            fields_by_table[field.table_name].append(field)
        cast_stats = map_parallel(
            spark,
            lambda fields: _write_typed_table(records, fields, store),
            fields_by_table.values(),
        )
    return local_table(spark, itertools.chain(*cast_stats), _CAST_STATS_SCHEMA)


def _write_typed_table(
    records: DataFrame, fields: list[Row], store: TableStore
) -> list[tuple]:
    table_name = fields[0].table_name
    table_records = records.filter(col("table_name") == table_name)
    typed_df = apply_types(
        table_records, {field.field_name: field.data_type for field in fields}
    )
    stored_df = store.write(
        f"typed/{quote(table_name, safe='').replace('.', '%2E')}", typed_df
    )
    non_null_counts = stored_df.agg(*map(F.count, stored_df.columns)).first()
    return [
        (
            table_name,
            field.field_name,
            field.data_type,
            count,
            field.records_with_field - count,
            field.table_records - field.records_with_field,
        )
        for field, count in zip(fields, non_null_counts, strict=True)
    ]


def _records(lines: DataFrame) -> DataFrame:
    return (
        parse_records(lines)
        .drop("line_id")
        .withColumn("table_name", lower("table_name"))
    )


def _materialize_observed_fields(records: DataFrame) -> DataFrame:
    return materialize(observed_fields(records, keep_bare_tables=True))


def _deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    normalised = catalog.withColumn("table_name", lower("table_name"))
    return first_per_group(normalised, _FIELD_KEY, "entry_id").drop("entry_id")


def _convert(expr: str, data_type: str) -> Column:
    if varchar_match := re.fullmatch(r"varchar\((\d+)\)", data_type):
        return F.expr(f"if(length({expr}) <= {int(varchar_match[1])}, {expr}, NULL)")
    return parse_value(expr, "string" if data_type == "uuid" else data_type)


def _unique_column_names(attributes: Iterable[str]) -> list[str]:
    """Convert attribute names to snake_case, appending underscores to later duplicates.

    XML names are case-sensitive (``Score`` vs. ``score``), but column names are not.
    """
    names: list[str] = []
    for name in map(snake_case, attributes):
        while name in names:
            name += "_"
        names.append(name)
    return names
