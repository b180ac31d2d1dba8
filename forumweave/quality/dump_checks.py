"""Validate a dump against the declared schema before loading it.

The loader reports one reason per rejected line, whereas these checks count each rule separately.
Each check parses the dump once and writes the violating records under ``violations/``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    struct,
    to_json,
    when,
)

from forumweave.functions.text import digest
from forumweave.functions.values import is_valid, parse_value
from forumweave.operators.frames import local_table, repartition_for_parallelism
from forumweave.operators.joins import lookup
from forumweave.operators.sieve import fetch_matching_rows
from forumweave.schema import INTEGER_TYPES, TABLES, TIMESTAMP, Field
from forumweave.sources.lines import parse_lines, read_lines
from forumweave.sources.tables import read_table
from forumweave.storage.scratch import materialize, materialize_if_costly
from forumweave.storage.store import TableStore

_DOMAIN_RULES = {
    **dict.fromkeys(INTEGER_TYPES, "integer"),
    "boolean": "boolean",
    TIMESTAMP: "timestamp",
    "uuid": "uuid",
}
_COLUMN_KEYS = ["table_name", "column_name"]
_FILE_KEYS = ["table_name", "archive_version"]
_RULES_SCHEMA = (
    "table_name string, column_name string, rule string, "
    "attribute string, data_type string, max_length int"
)


def check_missing_values(lines: DataFrame, store: TableStore) -> DataFrame:
    """Count missing values and unparseable timestamps for each required column."""
    text = col("text")
    is_unparseable = (col("data_type") == TIMESTAMP) & parse_value(
        "text", TIMESTAMP
    ).isNull()
    rules = _build_rules(
        store.spark, lambda field: "not_null" if field.required else None
    )
    counts = _apply_rules(
        lines, rules, lit(True), text.isNull() | is_unparseable, store, "not_null"
    )
    return counts.select(*_COLUMN_KEYS, col("checked").alias("records"), "violations")


def values_out_of_domain(lines: DataFrame, store: TableStore) -> DataFrame:
    """Count format, range and length violations for each typed or length-limited column."""
    text = col("text")
    max_length = col("max_length")
    is_violation = when(max_length.isNull(), ~is_valid("text", "data_type")).otherwise(
        length(text) > max_length
    )
    rules = _build_rules(store.spark, _domain_rule)
    return _apply_rules(
        lines, rules, text.isNotNull(), is_violation, store, "value_domains"
    )


def check_source_ids(lines: DataFrame, store: TableStore) -> DataFrame:
    """Count missing, duplicate and conflicting source ids per table and archive.

    Only ids are shuffled. Full records are fetched and compared only for the violating rows.
    """
    source_id = parse_value("attributes['Id']", "bigint").alias("source_id")
    ids = materialize(
        _table_records(repartition_for_parallelism(lines, "line_id")).select(
            *_FILE_KEYS, source_id, "line_id"
        )
    )
    key_cols = [*_FILE_KEYS, "source_id"]
    non_null_ids = ids.filter(isnotnull("source_id"))
    duplicate_keys = materialize_if_costly(
        non_null_ids.groupBy(*key_cols)
        .count()
        .filter(col("count") > 1)
        .select(*key_cols)
    )
    duplicate_rows = lookup(
        non_null_ids, duplicate_keys, key_cols, "left_semi", row_id="line_id"
    )
    invalid_ids = materialize_if_costly(
        ids.filter(isnull("source_id")).unionByName(duplicate_rows)
    )
    line_texts = lines.select("line_id", "line_text")
    invalid_lines = fetch_matching_rows(
        line_texts, invalid_ids.select("line_id"), row_id="line_id"
    )
    violations = store.write(
        "violations/primary_key", invalid_ids.join(invalid_lines, "line_id")
    )

    non_id_attributes = map_filter("attributes", lambda name, _: name != "Id")
    content_hash = digest(to_json(array_sort(map_entries(non_id_attributes))))
    has_id = isnotnull("source_id")
    copies = col("copies")
    violation_counts = (
        parse_lines(violations)
        .groupBy(*key_cols)
        .agg(count("*").alias("copies"), count_distinct(content_hash).alias("variants"))
        .groupBy(*_FILE_KEYS)
        .agg(
            F.sum(when(~has_id, copies)).alias("missing_ids"),
            count_if(has_id).alias("repeated_ids"),
            F.sum(when(has_id, copies - 1)).alias("surplus_records"),
            count_if(has_id & (col("variants") > 1)).alias("conflicting_ids"),
        )
    )
    record_counts = ids.groupBy(*_FILE_KEYS).agg(count("*").alias("records"))
    return record_counts.join(violation_counts, _FILE_KEYS, "left").fillna(0)


def check_primary_key(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that source ids are non-null and unique, as key remapping requires."""
    lines = read_table(spark, data_dir, "dump_lines")
    return check_source_ids(lines, TableStore(spark, output_dir))


def check_not_null(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the records that would leave a required column null."""
    return check_missing_values(
        read_lines(spark, data_dir), TableStore(spark, output_dir)
    )


def check_value_domains(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the values that violate their column's type or length constraint."""
    return values_out_of_domain(
        read_lines(spark, data_dir), TableStore(spark, output_dir)
    )


def _table_records(lines: DataFrame) -> DataFrame:
    """Parse the records of the eight table files and add their warehouse table name."""
    file_names = [table.file_name for table in TABLES.values()]
    table_name = map_from_arrays(lit(file_names), lit(list(TABLES)))[col("file_name")]
    table_lines = lines.filter(col("file_name").isin(file_names)).withColumn(
        "table_name", table_name
    )
    return parse_lines(table_lines).filter(isnotnull("attributes"))


def _domain_rule(field: Field) -> str | None:
    return "length" if field.max_length else _DOMAIN_RULES.get(field.data_type)


def _build_rules(
    spark: SparkSession, get_rule: Callable[[Field], str | None]
) -> DataFrame:
    """Build a table with one row per declared field for which ``get_rule`` returns a rule."""
    rows = [
        (
            table.name,
            field.name,
            rule,
            field.attribute,
            field.data_type,
            field.max_length,
        )
        for table in TABLES.values()
        for field in table.dump_fields
        if (rule := get_rule(field))
    ]
    return local_table(spark, rows, _RULES_SCHEMA)


def _apply_rules(
    lines: DataFrame,
    rules: DataFrame,
    is_applicable: Column,
    is_violation: Column,
    store: TableStore,
    check_name: str,
) -> DataFrame:
    """Check each record's ``text`` against each rule, write the violations, and count per rule."""
    # Compute both outputs in one pass: valid values are aggregated per column, while each
    # violation forms its own group.
    violation = when(is_violation, struct("line_id", "archive_version", "line_text"))
    aggregated = materialize(
        _table_records(lines)
        .join(broadcast(rules), "table_name")
        .withColumn("text", col("attributes")[col("attribute")])
        .groupBy(*_COLUMN_KEYS, when(is_applicable, violation).alias("offender"))
        .agg(count_if(is_applicable).alias("values"))
    )
    violations = aggregated.filter(isnotnull("offender")).select(
        *_COLUMN_KEYS, "offender.*"
    )
    store.write(f"violations/{check_name}", violations)
    counts = aggregated.groupBy(*_COLUMN_KEYS).agg(
        F.sum("values").alias("checked"), count("offender").alias("violations")
    )
    return (
        rules.select(*_COLUMN_KEYS, "rule").join(counts, _COLUMN_KEYS, "left").fillna(0)
    )
