"""Edge-case tests for column expressions."""

from datetime import datetime

import pytest

from forumweave.functions.tags import has_tag, tag_list, tag_pieces
from forumweave.functions.times import hours_between, non_negative_hours_between
from forumweave.functions.values import format_value, parse_value, round_half_up
from forumweave.operators.frames import local_table


def assert_maps(spark, column_fn, cases, input_type="string"):
    df = local_table(spark, [(value,) for value in cases], f"value {input_type}")
    assert dict(df.select("value", column_fn("value")).collect()) == cases


@pytest.mark.parametrize(
    ("data_type", "valid", "invalid"),
    [
        (
            "smallint",
            {"-32768": -32768, "007": 7, "-0": 0},
            ["32768", "+1", " 1", "1\n", "1.0", ""],
        ),
        (
            "bigint",
            {str(2**63 - 1): 2**63 - 1},
            [str(2**63), "1e3", "-", "\u0661", None],
        ),
        (
            "boolean",
            {"False": False, "tRUE": True},
            ["1", "yes", "t", " true", "fal\u017fe"],
        ),
        (
            "uuid",
            {
                "ABCDEF01-0000-0000-0000-00000000000A": "abcdef01-0000-0000-0000-00000000000a"
            },
            ["abcdef01" * 4, "{abcdef01-0000-0000-0000-00000000000a}"],
        ),
        (
            "timestamp_ntz",
            {"2020-03-08T02:30:00.5": datetime(2020, 3, 8, 2, 30, 0, 500_000)},
            [
                "2020-01-02T03:04:05",
                "2020-13-02T03:04:05.1",
                "2021-02-29T03:04:05.1",
                "2020-01-02T03:04:60.1",
                "2020-01-02T03:04:05.1234567",
                "2020-01-02T03:04:05.1Z",
            ],
        ),
    ],
)
def test_parse_value(spark, data_type, valid, invalid):
    assert_maps(
        spark, lambda text: parse_value(text, data_type), valid | dict.fromkeys(invalid)
    )


def test_formats_timestamps_with_fractional_seconds(spark):
    cases = {
        datetime(2020, 3, 8, 2, 30): "2020-03-08T02:30:00.000",
        datetime(999, 1, 1, 0, 0, 0, 10): "0999-01-01T00:00:00.00001",
    }
    assert_maps(
        spark, lambda ts: format_value(ts, "timestamp_ntz"), cases, "timestamp_ntz"
    )


def test_hours_between_ignores_dst_and_preserves_fractions(spark):
    start = "TIMESTAMP_NTZ '2020-03-08 01:30:00'"
    later = {
        datetime(2020, 3, 8, 3, 30): 2.0,
        datetime(2020, 3, 8, 1, 30, 0, 360_000): 0.0001,
    }
    earlier = datetime(2020, 3, 8)
    assert_maps(
        spark,
        lambda end: hours_between(start, end),
        later | {earlier: -1.5},
        "timestamp_ntz",
    )
    clamped = later | {earlier: 0.0, None: None}
    assert_maps(
        spark,
        lambda end: non_negative_hours_between(start, end),
        clamped,
        "timestamp_ntz",
    )


def test_rounds_half_away_from_zero(spark):
    cases = {
        1.005: 1.01,
        0.285: 0.29,
        -2.675: -2.68,
        1.0049999999999997: 1.01,
        1.0049: 1.0,
    }
    assert_maps(spark, lambda value: round_half_up(value, 2), cases, "double")


def test_tag_parsing_and_matching(spark):
    assert_maps(
        spark,
        tag_list,
        {None: [], "||": [], "a": ["a"], "|b| |a||b| a|": ["b", "a", " a"]},
    )
    assert_maps(spark, tag_pieces, {None: None, "|||": None, "||b||b|": ["b", "", "b"]})
    has_tag_cases = {
        "|x|a_b|": True,
        "|axb|": False,
        "|a_bc|": False,
        "a_b": False,
        "|A_B|": False,
    }
    assert_maps(spark, lambda tags: has_tag(tags, "a_b"), has_tag_cases)
