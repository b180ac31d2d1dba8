"""Scratch storage for intermediate results that must survive executor loss.

Results are written to one folder per application under ``spark.checkpoint.dir``, which must be
accessible from every cluster node. The folder is deleted when the application exits.
"""

from __future__ import annotations

import contextlib
import contextvars
import re
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from forumweave.storage.files import FileSystem, escape_glob
from forumweave.storage.sizes import is_small

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "scope", default=None
)


def is_single_machine(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to the temp folder."""
    configured = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured
    if not is_single_machine(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def scratch_path(
    spark: SparkSession, label: str, *, outlive_scope: bool = False
) -> str:
    """Return a unique path in shared scratch space."""
    scope_dir = None if outlive_scope else _scope_folder.get()
    return f"{scope_dir or _application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data written within this context on exit."""
    parent = _application_folder(spark)
    with FileSystem(spark, parent).temporary_folder(parent, "scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(
    rows: DataFrame, *partition_by: str, session: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, using ``session`` if given.

    This truncates the lineage like a checkpoint, but also allows column and partition pruning
    downstream and gives the optimizer accurate size statistics.
    """
    spark = session or rows.sparkSession
    path = scratch_path(spark, "step")
    rows.write.partitionBy(*partition_by).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(escape_glob(path))
    return materialized_df.select(*rows.columns) if partition_by else materialized_df


def materialize_if_costly(rows: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame, unless it is small enough that recomputing is cheaper."""
    return rows if is_small(rows) else materialize(rows)


def _application_folder(spark: SparkSession) -> str:
    root = shared_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        _application_folders[key] = FileSystem(spark, root).folder_until_exit(
            root, "forumweave"
        )
    return _application_folders[key]
