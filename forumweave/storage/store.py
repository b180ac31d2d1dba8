"""A store of named, versioned Parquet tables with atomic commits.

Each write goes to a new data folder. Only after it succeeds is a small JSON commit file created
that points the table at that folder::

    <root>/posts/write_id=3f9c.../part-00000.parquet
    <root>/posts/_versions/0000000001.json

As a result, readers never see partial writes, a job can replace the table it is reading, and a
rerun cannot mistake a failed job's output for a result. No files are overwritten or deleted. A
commit can also reference individual files, so small changes avoid a full table rewrite.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from forumweave.storage.files import FileSystem, escape_glob
from forumweave.storage.scratch import scratch_path

_WRITE_ID = "write_id"


@dataclass(frozen=True)
class Version:
    """A snapshot of a table after a write. ``notes`` holds job-defined metadata."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)
    schema: dict[str, Any] | None = None
    notes: dict[str, Any] = field(default_factory=dict)


class TableStore:
    """Tables stored under ``root`` or a new scratch folder. Assumes a single writer per table."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(
            root or scratch_path(spark, "tables", outlive_scope=True)
        ).rstrip("/")
        self.files = FileSystem(spark, self.root)
        self._last_seen: dict[str, Version] = {}

    def __contains__(self, name: str) -> bool:
        return self._current(name).number > 0

    def read(self, name: str) -> DataFrame:
        return self._scan(name, self._existing(name))

    def version(self, name: str) -> int:
        """Return the table's current version number, which is its number of commits."""
        return self._current(name).number

    def notes(self, name: str) -> dict[str, Any]:
        """Return the table's metadata, or an empty dict if the table does not exist."""
        return self._current(name).notes

    def folders(self, name: str) -> list[str]:
        """Return the folder and file paths of the current version, for external readers."""
        return [self._path(name, folder) for folder in self._current(name).folders]

    def unused_folders(self, name: str) -> list[str]:
        """List folders of superseded or failed writes, deletable while no job uses the table."""
        active = {_top_level_folder(path) for path in self._current(name).folders}
        entries = self.files.entries(self._path(name, ""))
        return [
            e.path
            for e in entries
            if e.name.startswith(_WRITE_ID) and e.name not in active
        ]

    def write(
        self,
        name: str,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows``, merge ``notes`` into its metadata, and return it."""
        writer = rows.write.options(**options or {}).partitionBy(*partition_by)
        previous = self._current(name)
        version = Version(
            number=previous.number + 1,
            folders=[self._fill_folder(name, writer.parquet)],
            partition_by=list(partition_by),
            schema=rows.schema.jsonValue(),
            notes={**previous.notes, **(notes or {})},
        )
        self.record(name, version)
        return self._scan(name, version)

    def append(
        self, name: str, rows: DataFrame, *, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Append rows to an existing table and update its metadata, without rewriting any files."""
        previous = self._existing(name)
        self._add_folder(
            name, replace(previous, notes={**previous.notes, **(notes or {})}), rows
        )

    def patch(
        self,
        name: str,
        filter_fn: Callable[[DataFrame], DataFrame],
        rewrite_fn: Callable[[DataFrame], DataFrame],
        *,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Apply a copy-on-write update to the files containing rows selected by ``filter_fn``.

        ``rewrite_fn`` gets all rows of those files. Other files are retained and not read again.
        """
        previous = self._existing(name)
        table_df = self._scan(name, previous)
        matches = filter_fn(table_df.withColumn("_file", col("_metadata.file_path")))
        # Safe to collect: this is a subset of the files Spark just listed for the scan.
        touched_files = {
            _table_relative_path(uri)
            for (uri,) in matches.select("_file").distinct().collect()
        }
        touched_dirs = set(map(_top_level_folder, touched_files))
        untouched_files = sorted(
            set(map(_table_relative_path, table_df.inputFiles())) - touched_files
        )
        retained_paths = [
            path
            for path in previous.folders
            if _top_level_folder(path) not in touched_dirs
        ]
        retained_paths += [
            file for file in untouched_files if _top_level_folder(file) in touched_dirs
        ]

        touched_df = (
            self._scan(name, replace(previous, folders=sorted(touched_files)))
            if touched_files
            else None
        )
        base = replace(
            previous, folders=retained_paths, notes={**previous.notes, **(notes or {})}
        )
        self._add_folder(
            name,
            base,
            rewrite_fn(table_df.limit(0) if touched_df is None else touched_df),
        )

    def merge_last(
        self, name: str, count: int, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the last ``count`` folders into one, applying ``merge_fn`` to their rows."""
        previous = self._existing(name)
        rows = merge_fn(
            self._scan(name, replace(previous, folders=previous.folders[-count:]))
        )
        self._add_folder(
            name, replace(previous, folders=previous.folders[:-count]), rows
        )

    def export(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Commit a new folder written by ``write_fn`` (e.g. XML or a model) and return its path."""
        version = Version(
            self._current(name).number + 1, [self._fill_folder(name, write_fn)]
        )
        self.record(name, version)
        return self._path(name, version.folders[0])

    def record(self, name: str, version: Version) -> None:
        """Commit a version. This is the atomic step that makes a write visible."""
        self.files.create_text(
            self._record_path(name, version.number), json.dumps(asdict(version))
        )
        self._last_seen[name] = version

    def _path(self, name: str, relative_path: str) -> str:
        return f"{self.root}/{name}/{relative_path}"

    def _record_path(self, name: str, version_number: int) -> str:
        return self._path(name, f"_versions/{version_number:010d}.json")

    def _current(self, name: str) -> Version:
        cached = self._last_seen.get(name)
        if cached and not self.files.exists(self._record_path(name, cached.number + 1)):
            return cached
        folder = self._path(name, "_versions")
        latest = self.files.last_name(folder, "*.json")
        if latest is None:
            return Version()
        self._last_seen[name] = Version(
            **json.loads(self.files.read_text(f"{folder}/{latest}"))
        )
        return self._last_seen[name]

    def _existing(self, name: str) -> Version:
        version = self._current(name)
        if version.schema is None:
            raise FileNotFoundError(f"{self.root} holds no table named {name}")
        return version

    def _add_folder(self, name: str, base: Version, rows: DataFrame) -> None:
        conformed = rows.to(StructType.fromJson(base.schema).toNullable())
        folder = self._fill_folder(
            name, conformed.write.partitionBy(*base.partition_by).parquet
        )
        self.record(
            name, replace(base, number=base.number + 1, folders=[*base.folders, folder])
        )

    def _fill_folder(self, name: str, write_fn: Callable[[str], None]) -> str:
        folder = f"{_WRITE_ID}={uuid.uuid4().hex}"
        write_fn(self._path(name, folder))
        return folder

    def _scan(self, name: str, version: Version) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        paths = [escape_glob(self._path(name, folder)) for folder in version.folders]
        if not version.partition_by:
            return self.spark.read.schema(schema).parquet(*paths)
        # Spark can scan several partitioned folders only as partitions of a common base path.
        columns = schema.fieldNames()
        reader = self.spark.read.schema(schema.add(_WRITE_ID, "string"))
        return (
            reader.option("basePath", self._path(name, ""))
            .parquet(*paths)
            .selectExpr(*columns)
        )


def _table_relative_path(uri: str) -> str:
    path = unquote(uri)
    return path[path.rindex(f"/{_WRITE_ID}=") + 1 :]


def _top_level_folder(part: str) -> str:
    return part.partition("/")[0]
