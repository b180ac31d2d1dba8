"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    """A file or folder. ``uri`` is its path as Spark reports it in ``_metadata.file_path``."""

    name: str
    path: str
    uri: str
    is_folder: bool
    size: int
    modified: int


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def entries(self, path: str) -> list[Entry]:
        """List a folder's non-hidden entries sorted by name; for a file, list only that file."""
        if not self.exists(path):
            raise FileNotFoundError(f"{path} does not exist")
        statuses = self._fs.listStatus(self._path(path))
        all_entries = (self._entry(statuses[index]) for index in range(len(statuses)))
        visible = (
            entry for entry in all_entries if not entry.name.startswith(("_", "."))
        )
        return sorted(visible, key=lambda entry: entry.name)

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the lexicographically last name in ``folder`` matching a glob, or ``None``."""
        matches = self._fs.globStatus(self._path(f"{escape_glob(folder)}/{pattern}"))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        with contextlib.closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with contextlib.closing(
            self._fs.create(self._path(temp_path), False)
        ) as stream:
            stream.write(content)
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not rename {source} to {target}")

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def folder_until_exit(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = self._new_folder(parent, prefix)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    @contextlib.contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder that is deleted when the context exits."""
        folder = self._new_folder(parent, prefix)
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)

    def _new_folder(self, parent: str, prefix: str) -> str:
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(folder)
        return folder

    def _entry(self, status) -> Entry:
        path = status.getPath().toString()
        return Entry(
            name=path.rsplit("/", 1)[-1],
            path=path,
            uri=self._path(path).toUri().toString(),
            is_folder=status.isDirectory(),
            size=status.getLen(),
            modified=status.getModificationTime(),
        )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)
