"""Check that jobs that iterate, fit models or divide by totals handle empty input tables."""

import re

import pytest

from forumweave.jobs import JOBS


@pytest.mark.parametrize(
    "name",
    [
        "migrate_archives",
        "tag_pair_response_stats",
        "active_users",
        "stream_unanswered_alerts",
        *(
            name
            for name, job in JOBS.items()
            if re.search("graphs|models", job.__module__)
        ),
    ],
)
def test_job_handles_empty_tables(spark, empty_data, name):
    fixed_row_counts = {"migrate_archives": 8, "answer_time_regression": 4}
    assert len(JOBS[name](spark, empty_data).collect()) == fixed_row_counts.get(name, 0)
