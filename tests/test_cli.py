"""Tests for the command-line interface."""

import pytest

from forumweave.cli import main
from forumweave.jobs import JOBS
from tests.building import record, write_dump
from tests.comparing import collect_sorted


@pytest.fixture
def archive(tmp_path):
    # The second line is intentionally truncated.
    votes = [record(Id=1, VoteTypeId=2, Mood="fine"), '<row Id="2']
    return "3=" + write_dump(tmp_path / "dump", {3: {"Votes.xml": votes}})[3]


def test_jobs_command_lists_all_jobs_with_summaries(capsys):
    assert main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(JOBS)


def test_strict_migration_fails_on_rejected_line(archive, store):
    assert main(["migrate", archive, "--output", store.root, "--strict"]) == 1
    assert collect_sorted(store.read("votes").select("id", "vote_type_id")) == [(1, 2)]


def test_schema_drift_runs_on_packed_archives(archive, store, capsys):
    main(["pack", archive, "--output", store.root])
    main(["run", "schema_drift", store.root, "--rows", "100"])
    assert "Mood" in capsys.readouterr().out


def test_run_passes_settings_to_job(spark, odd_data, tmp_path):
    out_dir = str(tmp_path / "worst")
    main(
        [
            "run",
            "lowest_scored_accepted_answers",
            odd_data,
            "tag=index",
            "limit=3",
            "--save",
            out_dir,
        ]
    )
    assert spark.read.parquet(out_dir).count() == 3


@pytest.mark.parametrize(
    ("setting", "message"), [("top=1", "takes limit"), ("limit=x", "must be int")]
)
def test_invalid_setting_exits_with_error_message(setting, message):
    with pytest.raises(SystemExit, match=message):
        main(["run", "tag_experts", "anywhere", setting])
