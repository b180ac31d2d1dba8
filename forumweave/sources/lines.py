"""Read a dump as a table of lines and parse those lines into records.

Lines have the columns ``line_id`` (unique, ascending in file order), ``archive_version``,
``file_name`` and ``line_text``. Each line is parsed independently, so a malformed line never
affects its neighbours. A line is classified as

* *record* if it is exactly one well-formed ``row`` element without content,
* *frame* (XML envelope) if it is blank, an XML declaration, or a bare tag of another element,
* *malformed* otherwise.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    left,
    length,
    when,
    xxhash64,
)

from forumweave.functions.xml import is_envelope_line, parse_record_attributes
from forumweave.operators.frames import compute_once, repartition_for_parallelism
from forumweave.sources.tables import read_table, table_path
from forumweave.storage.files import FileSystem
from forumweave.storage.store import TableStore

RECORD = "record"
FRAME = "frame"
MALFORMED = "malformed"

XML_SUFFIX = ".xml"


class Dump(Protocol):
    """A source of lines from one or more archives."""

    def lines(self, file_name: str | None = None) -> DataFrame:
        """Return the lines of one file across all archives, or of all files by default."""

    def has(self, file_name: str) -> bool:
        """Return whether any archive contains the file."""

    def versions(self) -> list[int]:
        """Return the archive versions in ascending order."""

    def fingerprint(self, file_name: str) -> str:
        """Return a fingerprint that changes whenever the file does, without reading the file."""


class LineTable:
    """A dump backed by the ``dump_lines`` table of a data folder."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._lines = read_table(spark, data_dir, "dump_lines")
        path = table_path(data_dir, "dump_lines")
        data_paths = TableStore(spark, data_dir).folders("dump_lines")
        self._fingerprint = compute_fingerprint(
            data_paths or FileSystem(spark, path).entries(path)
        )

    def lines(self, file_name: str | None = None) -> DataFrame:
        if file_name is None:
            return repartition_for_parallelism(self._lines, "line_id")
        return repartition_for_parallelism(
            self._lines.filter(col("file_name") == file_name), "line_id", share=0.25
        )

    def has(self, file_name: str) -> bool:
        return not self.lines(file_name).isEmpty()

    def fingerprint(self, file_name: str) -> str:
        return self._fingerprint

    def versions(self) -> list[int]:
        return sorted(
            row[0] for row in self._lines.select("archive_version").distinct().collect()
        )


class ArchiveSubset:
    """A dump filtered to the given archive versions."""

    def __init__(self, dump: Dump, versions: Sequence[int]) -> None:
        self._dump = dump
        self._versions = sorted(versions)

    def lines(self, file_name: str | None = None) -> DataFrame:
        return self._dump.lines(file_name).filter(
            col("archive_version").isin(self._versions)
        )

    def has(self, file_name: str) -> bool:
        return not self.lines(file_name).isEmpty()

    def fingerprint(self, file_name: str) -> str:
        return compute_fingerprint([self._dump.fingerprint(file_name), self._versions])

    def versions(self) -> list[int]:
        return self._versions


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all dump lines from a data folder, ready for parsing."""
    return LineTable(spark, data_dir).lines()


def compute_fingerprint(values: Iterable[object]) -> str:
    return hashlib.sha256(repr(list(values)).encode()).hexdigest()


def content_ids(lines: DataFrame) -> dict[int, str]:
    """Return a content hash of each archive's records, independent of the source location."""
    line_hash = xxhash64("archive_version", "file_name", "line_text").cast(
        "decimal(38,0)"
    )
    records = lines.filter(col("line_text").contains("<row"))
    summaries = (
        records.groupBy("archive_version").agg(count("*"), F.sum(line_hash)).collect()
    )
    return {
        summary[0]: compute_fingerprint(summary)[:32] for summary in sorted(summaries)
    }


def xml_lines(lines: DataFrame) -> DataFrame:
    """Filter to lines from XML files and add ``table_name``, the file name without extension."""
    file_name = col("file_name")
    stem = left(file_name, length(file_name) - len(XML_SUFFIX))
    return lines.filter(file_name.endswith(XML_SUFFIX)).withColumn("table_name", stem)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``kind`` and, for a record, its decoded ``attributes`` as a map."""
    attributes, kind = _parsing_columns()
    return lines.withColumn("attributes", attributes).withColumn("kind", kind)


def parse_records(lines: DataFrame) -> DataFrame:
    """Return the parsed records of all XML files, with ``table_name`` and ``attributes``."""
    return (
        parse_lines(xml_lines(lines))
        .filter(isnotnull("attributes"))
        .select("line_id", "archive_version", "table_name", "attributes")
    )


def explode_attributes(records: DataFrame) -> DataFrame:
    """Explode records into one row per attribute, with ``field_name`` and raw ``field_value``."""
    pairs = explode("attributes").alias("field_name", "field_value")
    return records.select("line_id", "archive_version", "table_name", pairs)


@functools.cache
def _parsing_columns() -> tuple[Column, Column]:
    """Build the parsing expressions, cached because they are large and used by every table load."""
    text = col("line_text")
    kind = when(isnotnull("attributes"), RECORD).when(is_envelope_line(text), FRAME)
    return compute_once(parse_record_attributes(text)), kind.otherwise(MALFORMED)
