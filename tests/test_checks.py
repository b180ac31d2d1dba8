"""Tests for the stored outputs and approximation accuracy of discovery and data quality jobs."""

import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, when

from forumweave.definitions import with_dependencies
from forumweave.discovery.fields import approx_field_cardinality
from forumweave.discovery.reconcile import reconciled_read
from forumweave.discovery.scans import xml_malformed_input
from forumweave.quality.dump_checks import (
    check_not_null,
    check_primary_key,
    check_value_domains,
)
from forumweave.quality.profiles import find_heavy_hitters
from forumweave.reports.reach import approx_distinct_responders
from forumweave.reports.tag_pairs import approx_tag_pair_percentiles
from tests.building import to_dump_lines, record, write_folder
from tests.comparing import assert_frames_equal, reference_rows, collect_sorted, run_sql

# Synthetic votes covering a duplicate key, a missing key and a smallint overflow.
SOUND = record(Id=1, VoteTypeId=2)
TWIN = record(Id="01", VoteTypeId=3)
NAMELESS = record(VoteTypeId=2)
OVERFLOWING = record(Id=2, VoteTypeId=40000, voteTypeID=7)


@pytest.fixture(scope="module")
def few_votes(tmp_path_factory):
    spec = {
        "entry_id": 1,
        "table_name": "VOTES",
        "field_name": "VoteTypeId",
        "data_type": "smallint",
    }
    lines = to_dump_lines({1: {"Votes.xml": [SOUND, TWIN, NAMELESS, OVERFLOWING]}})
    return write_folder(
        tmp_path_factory.mktemp("votes"), dump_lines=lines, field_specs=[spec]
    )


@pytest.mark.parametrize(
    ("job", "name", "offenders"),
    [
        (check_primary_key, "primary_key", {SOUND, TWIN, NAMELESS}),
        (check_not_null, "not_null", {NAMELESS}),
        (check_value_domains, "value_domains", {OVERFLOWING}),
    ],
)
def test_checks_write_violating_records(spark, few_votes, store, job, name, offenders):
    job(spark, few_votes, store.root)
    assert {
        row.line_text for row in store.read(f"violations/{name}").collect()
    } == offenders


def test_typed_tables_contain_only_observed_fields(spark, few_votes, store):
    reconciled_read(spark, few_votes, store.root)
    votes_df = store.read("typed/votes")
    assert votes_df.dtypes == [
        ("id", "bigint"),
        ("vote_type_id", "smallint"),
        ("vote_type_id_", "bigint"),
    ]
    assert collect_sorted(votes_df) == [
        (1, 2, None),
        (1, 3, None),
        (2, None, 7),
        (None, 2, None),
    ]


def test_reports_all_malformed_lines(spark, odd_data):
    query = """-- uses: parsed_lines
        SELECT line_id, archive_version, table_name, line_text
        FROM parsed_lines WHERE kind = 'malformed'
    """
    expected = run_sql(odd_data, with_dependencies(query))
    assert_frames_equal(xml_malformed_input(spark, odd_data).drop("fault"), expected)


def test_finds_heavy_hitter_at_exact_threshold(spark):
    value = when(col("id") % 100 == 0, -1).otherwise(col("id"))
    df = spark.range(200_000, numPartitions=7).select(when(col("id") < 100_000, value))
    assert collect_sorted(find_heavy_hitters(df.toDF("key"), "key", 0.01)) == [
        (-1, 100_000, 1000)
    ]


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
@pytest.mark.parametrize(
    ("job", "exact", "estimated"),
    [
        (approx_field_cardinality, "exact_field_cardinality", {"distinct_values"}),
        (
            approx_distinct_responders,
            "exact_distinct_responders",
            {"responders", "responders_to_date"},
        ),
    ],
)
def test_approx_distinct_counts_within_five_percent(
    spark, request, data, job, exact, estimated
):
    data_dir = request.getfixturevalue(data)
    actual = {tuple(row[:2]): row.asDict() for row in job(spark, data_dir).collect()}
    assert actual == {
        tuple(row.values())[:2]: row
        | {column: pytest.approx(row[column], rel=0.05, abs=2) for column in estimated}
        for row in reference_rows(data_dir, exact)
    }


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_approx_percentile_rank_error_within_one_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows_by_pair = defaultdict(list)
    for row in reference_rows(data_dir, "answered_tag_pairs"):
        rows_by_pair[row["tag1"], row["tag2"]].append(row)
    actual = approx_tag_pair_percentiles(spark, data_dir).collect()
    assert {row[:2]: row.question_count for row in actual} == {
        pair: len(rows) for pair, rows in rows_by_pair.items() if len(rows) >= 5
    }
    for row in actual:
        for column in "p50_hours", "p90_hours", "p99_hours", "p50_reputation":
            values = sorted(ref_row[column[4:]] for ref_row in rows_by_pair[row[:2]])
            quantile = int(column[1:3]) / 100
            count = len(values)
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count), count)
            assert values[min_rank - 1] <= row[column] <= values[max_rank - 1]
