"""Helpers for reading corpus tables and identifying documents."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct, xxhash64

from forumweave.sources.tables import table_path
from forumweave.storage.files import escape_glob


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus Parquet table: ``documents``, ``labels`` or ``embeddings``."""
    return spark.read.parquet(escape_glob(table_path(data_dir, table_name)))


def read_vocabulary(filename: str, directory: str | None = None) -> str:
    """Read a tokenizer file. Jobs ship its contents to tasks, so executors need no local copy."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )


def document_key() -> Column:
    """Return a sortable key that identifies a document even if ``doc_id`` is null or duplicated."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def assign_fold(num_folds: int) -> Column:
    """Assign a zero-based fold by hashing ``doc_id``. A null id yields a null fold."""
    return crc32(col("doc_id").cast("string")) % num_folds


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
