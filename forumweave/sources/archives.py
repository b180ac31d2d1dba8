"""Read and write archive folders: one folder per archive, with one XML file per table.

A file may be compressed (``Posts.xml.bz2``) or be a folder of part files ordered by name, as
written by Spark. Files are read as text so that Spark can split them across tasks; its XML source
would read each file in a single task and drop the rows after a malformed one.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, left, length, when

from forumweave.operators.frames import local_table, union_all
from forumweave.schema import get_schema_ddl
from forumweave.sources.documents import extract_root_rows
from forumweave.sources.lines import XML_SUFFIX
from forumweave.sources.tables import read_table
from forumweave.storage.files import Entry, FileSystem, escape_glob
from forumweave.storage.scratch import scratch_path
from forumweave.storage.sizes import shuffle_partitions

# Partition columns used when writing archives.
FOLDER_COLUMNS = ("archive_version", "file_name")

_ROWS_PER_TASK = 2**33
_IDS_PER_BYTE = 1024
# Each scan broadcasts its file listing; this limit keeps the broadcast to a few megabytes.
_FILES_PER_SCAN = 20_000


@dataclass(frozen=True)
class _File:
    archive_version: int
    name: str
    parts: list[Entry]


class _Part(NamedTuple):
    entry: Entry
    file: _File
    first_id: int


class ArchiveFolders:
    """A dump read from ``folders``, a mapping of archive version to folder path.

    By default, expects one record per line. With ``multiline``, files may use any formatting but
    must be well-formed XML, and each row under the root element counts as a line.

    Line ids depend on how Spark splits the files. Only their order is stable across reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        folders: Mapping[int, str],
        *,
        multiline: bool = False,
    ) -> None:
        self.spark = spark
        self.multiline = multiline
        self._files = [
            file
            for version, folder in sorted(folders.items())
            for file in _list_xml_files(spark, version, str(folder))
        ]

    def has(self, file_name: str) -> bool:
        return bool(self._named(file_name))

    def fingerprint(self, file_name: str) -> str:
        return repr((self.multiline, self._named(file_name)))

    def versions(self) -> list[int]:
        return sorted({file.archive_version for file in self._files})

    def lines(self, file_name: str | None = None) -> DataFrame:
        files = self._named(file_name) if file_name else self._files
        if not any(file.parts for file in files):
            return local_table(self.spark, [], get_schema_ddl("dump_lines"))
        if self.multiline:
            return extract_root_rows(self._read_pieces(files, "<"))
        text = col("value")
        cr_stripped = when(text.endswith("\r"), left(text, length(text) - 1))
        lines = self._read_pieces(files, "\n").select(
            "line_id", *FOLDER_COLUMNS, cr_stripped.otherwise(text).alias("line_text")
        )
        # Gzip is not splittable, so one task decompresses a file. Repartition to parse in parallel.
        has_gzip = any(
            part.name.endswith(".gz") for file in files for part in file.parts
        )
        return (
            lines.repartition(shuffle_partitions(self.spark), "line_id")
            if has_gzip
            else lines
        )

    def _named(self, file_name: str) -> list[_File]:
        return [file for file in self._files if file.name == file_name]

    def _read_pieces(self, files: list[_File], separator: str) -> DataFrame:
        """Read ``separator``-delimited fragments, with increasing ids within each file.

        An id combines the split's file offset with the fragment's index in its task, so no
        counting pass is needed. Each byte reserves far more ids than a task can use.
        """
        parts, first_id = [], 0
        for file in files:
            for part in file.parts:
                parts.append(_Part(part, file, first_id))
                first_id += part.size * _IDS_PER_BYTE + _ROWS_PER_TASK
        batches = itertools.batched(parts, _FILES_PER_SCAN)
        return union_all(self._scan(batch, separator) for batch in batches)

    def _scan(self, parts: Sequence[_Part], separator: str) -> DataFrame:
        file_listing = local_table(
            self.spark,
            [
                (entry.uri, file.archive_version, file.name, first_id)
                for entry, file, first_id in parts
            ],
            "uri string, archive_version smallint, file_name string, part bigint",
        )
        paths = sorted({escape_glob(part.entry.path) for part in parts})
        fragments = self.spark.read.text(
            paths, lineSep=separator, recursiveFileLookup=True
        ).selectExpr(
            "value",
            "_metadata.file_path AS uri",
            f"_metadata.file_block_start * {_IDS_PER_BYTE} AS offset",
            f"monotonically_increasing_id() % {_ROWS_PER_TASK} AS in_task",
        )
        return fragments.join(broadcast(file_listing), "uri", "left").selectExpr(
            "coalesce(part, raise_error('unlisted file ' || uri)) + offset + in_task AS line_id",
            *FOLDER_COLUMNS,
            "part",
            "part + offset AS split",
            "value",
        )


def write_archives(lines: DataFrame, path: str) -> dict[int, str]:
    """Write lines to a new folder in ``line_id`` order and return the archive paths by version."""
    sort_keys = [*FOLDER_COLUMNS, "line_id"]
    sorted_lines = lines.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_lines.select(*FOLDER_COLUMNS, "line_text").write.partitionBy(
        *FOLDER_COLUMNS
    ).text(path)
    return find_archives(lines.sparkSession, path)


def find_archives(spark: SparkSession, path: str) -> dict[int, str]:
    """Return the archive partition folders under ``path``, keyed by version."""
    entries = FileSystem(spark, path).entries(path)
    return {
        int(entry.name.removeprefix("archive_version=")): entry.path
        for entry in entries
    }


def _natural_sort_key(spark: SparkSession, data_dir: str) -> dict[int, str]:
    """Rebuild archive folders in scratch space from the ``dump_lines`` table in ``data_dir``."""
    return write_archives(
        read_table(spark, data_dir, "dump_lines"), scratch_path(spark, "dump")
    )


def _list_xml_files(spark: SparkSession, version: int, folder: str) -> list[_File]:
    file_system = FileSystem(spark, folder)
    files = []
    for entry in file_system.entries(folder):
        name = (
            unquote(entry.name.removeprefix("file_name="))
            if entry.is_folder
            else entry.name
        )
        name = name if entry.is_folder else re.sub(r"\.(bz2|gz)$", "", name)
        if name.endswith(XML_SUFFIX):
            parts = file_system.entries(entry.path) if entry.is_folder else [entry]
            files.append(_File(version, name, sorted(parts, key=_numeric_order)))
    return files


def _numeric_order(part: Entry) -> str:
    """Return a natural sort key, so that part 100000 sorts after part 99999."""
    return re.sub(r"\d+", lambda match: match[0].zfill(20), part.name)
