"""Profile a dump's attributes and their completeness, using a full scan with no sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    length,
    lit,
    map_keys,
    nullif,
    size,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from forumweave.operators.frames import local_table
from forumweave.operators.statistics import distinct_sketch
from forumweave.schema import TABLES, camel_case
from forumweave.sources.lines import explode_attributes, read_lines, parse_records

# Sentinel for counting records alongside attribute names. No real attribute has an empty name.
_WHOLE_RECORD = ""


def observed_fields(records: DataFrame, *, keep_bare_tables: bool = False) -> DataFrame:
    """Return the record count and source archives for each table and attribute.

    ``drifts`` is true if an archive has records for the table but none with that attribute.
    With ``keep_bare_tables``, each table also gets a row with a null ``field_name``.
    """
    field_names = explode(array_append(map_keys("attributes"), _WHOLE_RECORD))
    field_counts = (
        records.select("table_name", "archive_version", field_names.alias("field_name"))
        .groupBy("table_name", "field_name", "archive_version")
        .count()
        .groupBy("table_name", "field_name")
        .agg(
            F.sum("count").alias("records_with_field"),
            sort_array(collect_list("archive_version")).alias("archives"),
        )
    )
    table_window = Window.partitionBy("table_name")
    fields = field_counts.select(
        "table_name",
        nullif("field_name", lit(_WHOLE_RECORD)).alias("field_name"),
        "records_with_field",
        F.max("records_with_field").over(table_window).alias("table_records"),
        "archives",
        (size("archives") < F.max(size("archives")).over(table_window)).alias("drifts"),
    )
    return fields if keep_bare_tables else fields.filter(isnotnull("field_name"))


def field_cardinality(records: DataFrame) -> DataFrame:
    """Return the count, maximum length and approximate distinct count per table and attribute."""
    return (
        explode_attributes(records)
        .groupBy("table_name", "field_name")
        .agg(
            count("*").alias("present"),
            F.max(length("field_value")).alias("max_length"),
            # Hash first, because the HLL sketch would otherwise ignore empty strings.
            hll_sketch_estimate(distinct_sketch(xxhash64("field_value"))).alias(
                "distinct_values"
            ),
        )
    )


def compare_with_declared(observed: DataFrame) -> DataFrame:
    """Return undeclared attributes, which the load ignores, and declared ones never observed."""
    declared_rows = [
        (camel_case(table.name), field.attribute, field.required)
        for table in TABLES.values()
        for field in table.dump_fields
    ]
    declared = local_table(
        observed.sparkSession,
        declared_rows,
        "table_name string, field_name string, required boolean",
    )
    required = col("required")
    finding = when(required.isNull(), "undeclared").when(
        required, "mandatory_but_absent"
    )
    return (
        observed.join(declared, ["table_name", "field_name"], "full")
        .filter(required.isNull() | isnull("records_with_field"))
        .select(
            "table_name",
            "field_name",
            finding.otherwise("absent").alias("finding"),
            zeroifnull("records_with_field").alias("records_with_field"),
        )
    )


def field_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every attribute in the dump with its record count and schema drift across archives."""
    return observed_fields(parse_records(read_lines(spark, data_dir)))


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each attribute's cardinality to distinguish keys, codes and free text."""
    return field_cardinality(parse_records(read_lines(spark, data_dir)))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a new dump with the warehouse schema to detect fields a load would silently drop."""
    return compare_with_declared(field_discovery(spark, data_dir))
