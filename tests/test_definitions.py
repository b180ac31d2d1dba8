"""Check that every deterministic job matches its reference SQL definition.

Each job runs on the sample dataset, and on the edge-case dataset with the plans for large inputs.
Query planning dominates runtime on data this small, so the selected jobs run concurrently up front.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from forumweave.definitions import definition, has_definition
from forumweave.jobs import JOBS
from forumweave.session import changed_settings
from tests.comparing import assert_frames_equal, run_sql
from tests.conftest import LARGE_DATA_SETTINGS

TOP_N_JOBS = {
    "tag_pair_response_stats",
    "lowest_scored_accepted_answers",
    "dump_to_tag_pair_report",
}
SETTINGS_BY_DATASET = {"sample_data": {}, "odd_data": LARGE_DATA_SETTINGS}


@pytest.fixture(scope="module", params=SETTINGS_BY_DATASET)
def outcomes(spark, request):
    """Map each selected job name to a future of (job result, reference SQL result)."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]

    def run_job_and_reference(name):
        return JOBS[name](spark, data_dir).toArrow(), run_sql(
            data_dir, definition(name)
        )

    with changed_settings(
        spark, SETTINGS_BY_DATASET[request.param]
    ), ThreadPoolExecutor(6) as pool:
        job_names = dict.fromkeys(
            item.callspec.params["name"] for item in selected_tests
        )
        return {name: pool.submit(run_job_and_reference, name) for name in job_names}


@pytest.mark.parametrize("name", [name for name in JOBS if has_definition(name)])
def test_job_matches_reference_sql(outcomes, name):
    actual, expected = outcomes[name].result()
    assert expected.num_rows > 0
    assert_frames_equal(actual, expected, ordered=name in TOP_N_JOBS)
