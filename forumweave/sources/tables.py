"""Read tables from a data folder.

A data folder is either the output of one of this library's jobs, or a plain folder of Parquet
tables: ``forum_posts.parquet`` and so on for the warehouse, alongside ``dump_lines.parquet``,
``field_specs.parquet``, ``field_types.parquet`` and ``post_changes.parquet``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from forumweave.parallel import map_parallel
from forumweave.schema import TABLES, get_schema_ddl
from forumweave.storage.files import escape_glob
from forumweave.storage.sizes import shuffle_partitions
from forumweave.storage.store import TableStore
from forumweave.storage.warehouse import LOAD_MANIFEST, get_load_manifest

_MIN_ROWS_PER_FILE = 2_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a plain data folder."""
    return f"{data_dir}/{'forum_' if name in TABLES else ''}{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    store = TableStore(spark, data_dir)
    if name in store:
        return store.read(name)
    path = table_path(data_dir, name)
    if not store.files.exists(path):
        raise FileNotFoundError(f"{data_dir} holds no table named {name}")
    return spark.read.schema(get_schema_ddl(name)).parquet(escape_glob(path))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_warehouse(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all eight warehouse tables, keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in TABLES}


def working_copy(
    spark: SparkSession, data_dir: str, output_dir: str | None, names: Iterable[str]
) -> TableStore:
    """Copy the named tables to the output store, skipping existing ones, and return the store.

    Copies target at least one file per shuffle partition, since later updates rewrite whole files.
    """
    source = TableStore(spark, data_dir)
    target = TableStore(spark, output_dir)

    def copy_table(name: str) -> None:
        df = read_table(spark, data_dir, name)
        rows_per_file = max(
            _MIN_ROWS_PER_FILE, 1 + df.count() // shuffle_partitions(spark)
        )
        metadata = {LOAD_MANIFEST: get_load_manifest(source, name)}
        target.write(
            name, df, notes=metadata, options={"maxRecordsPerFile": str(rows_per_file)}
        )

    map_parallel(spark, copy_table, [name for name in names if name not in target])
    return target
