"""Shared pytest fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from forumweave.session import build_session, changed_settings
from forumweave.storage.scratch import CHECKPOINT_SETTING
from forumweave.storage.sizes import BROADCAST_SETTING, PARTITION_SIZE_SETTING
from forumweave.storage.store import TableStore
from tests.building import write_folder
from tests.oddities import write_edge_case_folder

pytest.register_assert_rewrite("tests.comparing")

LARGE_DATA_SETTINGS = {PARTITION_SIZE_SETTING: "1", BROADCAST_SETTING: "-1"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Daylight saving time exposes any arithmetic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Path to a generated forum dataset with a few thousand posts."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Path to a small edge-case dataset: nulls, ties, duplicates, hot keys and malformed lines."""
    return write_edge_case_folder(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "output"))


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Provide a function that returns the query plans of Parquet writes since its last call."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return lambda: capsys.readouterr().out


@pytest.fixture
def as_if_large(spark):
    """Treat every input as large, so that jobs use the same query plans as on a cluster."""
    with changed_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Parametrize a test over the query plans for small and large inputs."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
