"""Schemaless scans of a dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, struct, when

from forumweave.functions.xml import diagnose_malformed_line
from forumweave.sources.archives import ArchiveFolders, _natural_sort_key
from forumweave.sources.lines import (
    FRAME,
    MALFORMED,
    RECORD,
    explode_attributes,
    parse_lines,
    read_lines,
    parse_records,
    xml_lines,
)
from forumweave.storage.scratch import materialize, scratch_scope
from forumweave.storage.store import TableStore

_FILE_KEY = ("archive_version", "table_name")


def write_file_inventory(lines: DataFrame, store: TableStore) -> DataFrame:
    """Write ``file_inventory`` (line counts by kind for each XML file) and ``malformed_lines``."""
    kind = col("kind")
    # Compute both outputs in one pass: aggregate valid lines and give each malformed line a group.
    malformed_line = when(kind == MALFORMED, struct("line_id", "line_text")).alias(
        "broken"
    )
    line_stats = materialize(
        parse_lines(xml_lines(lines))
        .groupBy(*_FILE_KEY, "kind", malformed_line)
        .agg(count("*").alias("lines"), F.max(length("line_text")).alias("longest"))
    )
    store.write(
        "malformed_lines",
        line_stats.filter(kind == MALFORMED).select(*_FILE_KEY, "broken.*"),
    )
    kind_by_column = {
        "records": RECORD,
        "frame_lines": FRAME,
        "malformed_lines": MALFORMED,
    }
    inventory = line_stats.groupBy(*_FILE_KEY).agg(
        *(
            F.sum(when(kind == target_kind, col("lines")).otherwise(0)).alias(name)
            for name, target_kind in kind_by_column.items()
        ),
        F.max(when(kind == RECORD, col("longest"))).alias("longest_record"),
    )
    return store.write("file_inventory", inventory)


def xml_archive_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an inventory of all XML files in the archives, including unknown tables."""
    with scratch_scope(spark):
        archives = ArchiveFolders(spark, _natural_sort_key(spark, data_dir))
        return write_file_inventory(archives.lines(), TableStore(spark, output_dir))


def xml_row_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record attribute, with values decoded but not trimmed or cast."""
    return explode_attributes(parse_records(read_lines(spark, data_dir)))


def xml_malformed_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the malformed lines in all XML files with the likely cause of each error."""
    parsed = parse_lines(xml_lines(read_lines(spark, data_dir)))
    error_type = diagnose_malformed_line(col("line_text")).alias("fault")
    return parsed.filter(col("kind") == MALFORMED).select(
        "line_id", *_FILE_KEY, error_type, "line_text"
    )
