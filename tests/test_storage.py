"""Tests for the table store and scratch storage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from forumweave.storage import scratch
from forumweave.storage.store import TableStore
from tests.comparing import collect_sorted


def test_table_can_be_overwritten_with_derived_dataframe(spark, store):
    original_df = store.write("numbers", spark.range(3), notes={"step": 1})
    store.write("numbers", original_df.select((col("id") * 2).alias("id")))
    assert collect_sorted(store.read("numbers")) == [(0,), (2,), (4,)]
    assert store.notes("numbers") == {"step": 1}
    (superseded_dir,) = store.unused_folders("numbers")
    assert (
        collect_sorted(original_df)
        == collect_sorted(spark.read.parquet(superseded_dir))
        == [(0,), (1,), (2,)]
    )


def test_read_returns_latest_commit_from_another_writer(spark, store):
    store.write("numbers", spark.range(1))
    for row_count in 2, 3:
        TableStore(spark, store.root).write("numbers", spark.range(row_count))
    assert store.read("numbers").count() == 3


def test_failed_write_leaves_table_unchanged(spark, store):
    store.write("numbers", spark.range(2))
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        store.write("numbers", failing_df)
    assert collect_sorted(store.read("numbers")) == [(0,), (1,)]


def test_appends_to_empty_partitioned_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "odd [name] *"))
    df = spark.range(4).select((col("id") % 2).cast("string").alias("half"), "id")
    store.write("numbers", df.limit(0), partition_by=["half"], notes={"a": 1})
    assert store.read("numbers").count() == 0
    store.append("numbers", df.filter("id < 3"), notes={"b": 2})
    store.append("numbers", df.filter("id = 3").select("id", "half"))
    assert collect_sorted(store.read("numbers")) == collect_sorted(df)
    assert store.notes("numbers") == {"a": 1, "b": 2}


def test_reading_missing_table_raises(store):
    assert "numbers" not in store
    with pytest.raises(FileNotFoundError, match="numbers"):
        store.read("numbers")


def test_scratch_scope_deletes_only_its_own_files(spark):
    def materialize_and_get_path(df):
        return Path(urlparse(scratch.materialize(df).inputFiles()[0]).path)

    outer_file = materialize_and_get_path(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_file = materialize_and_get_path(spark.range(3))
        assert scoped_file.is_relative_to(urlparse(scratch.shared_root(spark)).path)
    assert outer_file.exists()
    assert not scoped_file.exists()


def test_cluster_requires_shared_checkpoint_directory(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors"):
        scratch.shared_root(spark)
