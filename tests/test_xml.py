"""Line parsing and classification (record, frame or malformed), with Expat as the reference."""

import itertools
from xml.parsers import expat

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from forumweave.functions.xml import diagnose_malformed_line
from forumweave.sources.lines import parse_lines
from tests.building import make_dataframe, record


def make_lines_df(spark, lines):
    return make_dataframe(
        spark,
        "dump_lines",
        ({"line_id": i, "line_text": line} for i, line in enumerate(lines)),
    )


def parse_and_collect(spark, lines):
    return sorted(
        parse_lines(make_lines_df(spark, lines)).collect(), key=lambda row: row.line_id
    )


def parse_with_expat(line):
    """Return the attributes if the line is exactly one empty row element, otherwise None."""
    events = []
    parser = expat.ParserCreate()
    parser.StartElementHandler = lambda name, attributes: events.append(
        (name, attributes)
    )
    parser.EndElementHandler = lambda name: None
    parser.DefaultHandler = lambda text: events.append((None, text))
    try:
        parser.Parse(line.strip(" \t"), True)
    except expat.ExpatError:
        return None
    return events[0][1] if [name for name, _ in events] == ["row"] else None


def assert_agrees_with_expat(spark, lines):
    for line, row in zip(lines, parse_and_collect(spark, lines), strict=True):
        assert row.attributes == parse_with_expat(line), repr(line)


def test_values_are_decoded_once_and_not_trimmed(spark):
    line = """\t<row A=" pad " B="" C='say "hi"' D="&amp;lt;&#38;#xA;&#xA;&#x1F642;" E='F="1"'/> """
    assert parse_and_collect(spark, [line])[0].attributes == {
        "A": " pad ",
        "B": "",
        "C": 'say "hi"',
        "D": "&lt;&#xA;\n\U0001f642",
        "E": 'F="1"',
    }


def test_classifies_lines_as_frame_record_or_malformed(spark):
    lines_by_kind = {
        "frame": [
            "",
            " \t",
            '\ufeff<?xml version="1.0"?>',
            "<posts>",
            " </posts >",
            "<rows>",
        ],
        "record": [
            "<row/>",
            '<row a="1"></row>',
            '<row a = "1" A="2" x:y="3" é-1="4" />',
        ],
        "malformed": [
            "<row>",
            "</row>",
            "<posts/>",
            '<posts a="1">',
            "<!-- x -->",
            '<ROW a="1"/>',
        ],
    }
    for kind, lines in lines_by_kind.items():
        assert [row.kind for row in parse_and_collect(spark, lines)] == [kind] * len(
            lines
        )


def test_edge_case_fragment_combinations_match_expat(spark):
    fragments = [
        ' a="1"',
        " a='<'",
        " b='\"'",
        ' c=" a="',
        'd=">"',
        ' e="&"',
        ' f="\t"',
        "/",
        ">",
    ]
    fragments += [
        " g",
        ' h="\uffff"',
        ' i="\x0b"',
        ' 1="x"',
        ' j="&LT;"',
        ' k="&#X41;"',
        " ",
        '"',
    ]
    tag_bodies = map("".join, itertools.product(fragments, repeat=3))
    assert_agrees_with_expat(spark, [f"<row{tag_body}/>" for tag_body in tag_bodies])


def test_numeric_character_references_near_boundaries_match_expat(spark):
    boundaries = [
        0,
        100,
        1000,
        4096,
        10_000,
        0xD800,
        57300,
        0xE000,
        0xFFFE,
        10**5,
        10**6,
        0x110000,
    ]
    code_points = {
        code
        for boundary in boundaries
        for code in range(max(boundary - 120, 0), boundary + 120)
    }
    code_points |= set(range(0, 1_200_000, 997))
    templates = ["&#{};", "&#00{};", "&#x{:x};", "&#x0{:X};"]
    lines = [
        f'<row a="{template.format(code)}"/>'
        for code in code_points
        for template in templates
    ]
    assert_agrees_with_expat(spark, lines)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.text() | st.text("<>&\"'= \t\r\n#;xA9amp"), min_size=40, max_size=40)
)
def test_arbitrary_attribute_values_match_expat(spark, texts):
    assert_agrees_with_expat(
        spark, [record(Id=1, Text=text, After="x") for text in texts]
    )


def test_parses_multi_megabyte_line_without_truncation(spark):
    text = "<b>a & b</b>\n" * 100_000
    assert parse_and_collect(spark, [record(Body=text)])[0].attributes == {"Body": text}


def test_diagnoses_malformed_lines(spark):
    # These lines are corrupted on purpose.
    expected_reason_by_line = {
        "junk": "not_a_row",
        '<row Id="1" Te': "cut_off",
        '<row A="\x01" />': "forbidden_character",
        '<row A="&amp;&nbsp;" />': "unknown_entity",
        '<row A="&lt; a & b" />': "bare_ampersand",
        '<row A="1" A="2" />': "repeated_attribute",
        '<row A="a < b" />': "bare_angle_bracket",
        "<row A=1 />": "broken_markup",
    }
    actual_df = make_lines_df(spark, expected_reason_by_line).select(
        "line_text", diagnose_malformed_line(col("line_text"))
    )
    assert dict(actual_df.collect()) == expected_reason_by_line
