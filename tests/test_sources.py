"""Tests for reading archive folders and XML documents."""

import bz2
import gzip
import operator
import random
from xml.etree import ElementTree

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, ltrim, spark_partition_id
from forumweave.schema import BADGES, POST_HISTORY, VOTES
from forumweave.session import changed_settings
from forumweave.sources.archives import ArchiveFolders, write_archives
from forumweave.sources.lines import parse_lines
from tests.building import (
    to_dump_lines,
    make_dataframe,
    wrap_in_xml_root,
    record,
    write_dump,
)


@pytest.fixture
def tiny_splits(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.openCostInBytes": "1",
    }
    with changed_settings(spark, settings):
        yield


def collect_in_line_order(lines_df, *columns):
    return [
        tuple(row) for row in lines_df.orderBy("line_id").select(*columns).collect()
    ]


def test_file_split_across_partitions_preserves_line_order(
    spark, tmp_path, tiny_splits
):
    records = [record(Id=id) for id in range(500, 0, -1)]
    folders = write_dump(
        tmp_path / "a b%20[é]", {4: {"Posts.xml": records, "notes.txt": ["x"]}}
    )
    lines_df = ArchiveFolders(spark, folders).lines()
    assert lines_df.rdd.getNumPartitions() > 10
    expected = [
        (4, "Posts.xml", text.lstrip("\ufeff")) for text in wrap_in_xml_root(records)
    ]
    assert (
        collect_in_line_order(lines_df, "archive_version", "file_name", "line_text")
        == expected
    )


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "Users.xml.gz").write_bytes(gzip.compress(b"a\nb"))
    (tmp_path / "Votes.xml.bz2").write_bytes(bz2.compress(b"c\n"))
    dump = ArchiveFolders(spark, {1: tmp_path})
    assert collect_in_line_order(dump.lines("Users.xml"), "line_text") == [
        ("a",),
        ("b",),
    ]
    assert collect_in_line_order(dump.lines("Votes.xml"), "line_text") == [("c",)]
    assert not dump.has("Tags.xml")
    assert dump.lines("Tags.xml").isEmpty()


def test_archive_round_trip_preserves_lines(spark, tmp_path):
    line_texts = [record(Id=id) for id in range(40)] + ["", "a\rb"]
    file_names = ["Posts.xml", "_hidden.xml", "../up: 100%.xml", ".xml"]
    lines_df = make_dataframe(
        spark,
        "dump_lines",
        to_dump_lines({-1: dict.fromkeys(file_names, line_texts), 2: {"A.xml": []}}),
    )
    reloaded_df = ArchiveFolders(
        spark, write_archives(lines_df, str(tmp_path / "dump"))
    ).lines()
    # A byte-order mark at the start of a file is not part of its text.
    columns = ["archive_version", "file_name", ltrim("line_text", lit("\ufeff"))]
    file_key = operator.itemgetter(0, 1)
    expected, actual = (
        sorted(collect_in_line_order(df, *columns), key=file_key)
        for df in (lines_df, reloaded_df)
    )
    assert actual == expected


def test_multiline_xml_reads_only_rows_directly_under_root(
    spark, tmp_path, tiny_splits
):
    fragments = [
        '<row\n  Id="{0}"\r\n  Text="two\nlines&#xA;--> ]]> ?> />"\n/>',
        "<row Id='{0}'>text<row Id=\"nested\"/></row >",
        '<!-- <row Id="commented"/> <![CDATA[ <? <open> -->',
        "<!--> " + '<row Id="in a long comment"/>' * 60 + " -->",
        '<![CDATA[ <row Id="quoted"/> <!-- </rows> ]]>',
        '<?note <row Id="instruction"/> <!-- ?>',
        "<notes><deeper a='>'>" + '<row Id="nested"/>' * 80 + "</deeper></notes>",
        '<rowing Id="other"/><row Id="{0}"/><row Id="{0}b"/>',
    ]
    rng = random.Random(5)
    body = "\n".join(rng.choice(fragments).format(id) for id in range(60))
    document = (
        f'<?xml version="1.0"?><!DOCTYPE rows>\n<rows>{body}</rows><!-- <row/> -->'
    )
    (tmp_path / "Posts.xml").write_bytes(document.encode())

    lines_df = ArchiveFolders(spark, {1: tmp_path}, multiline=True).lines()
    expected = [
        (row.attrib,) for row in ElementTree.fromstring(document).iterfind("row")
    ]
    assert collect_in_line_order(parse_lines(lines_df), "attributes") == expected


def test_truncated_xml_raises_instead_of_dropping_rows(spark, tmp_path):
    (tmp_path / "Posts.xml").write_text('<rows><row Id="1"/><row Id=')
    with pytest.raises(PySparkException, match="Posts.xml is not a well-formed"):
        ArchiveFolders(spark, {1: tmp_path}, multiline=True).lines()


def test_gzip_lines_are_parsed_in_parallel(spark, tmp_path):
    records = [record(Id=id) for id in range(200)]
    (tmp_path / "Votes.xml.gz").write_bytes(gzip.compress("\n".join(records).encode()))
    parsed_df = parse_lines(ArchiveFolders(spark, {1: tmp_path}).lines())
    rows = sorted(
        parsed_df.select("line_id", "line_text", spark_partition_id()).collect()
    )
    assert [text for _, text, _ in rows] == records and len(
        {partition_id for *_, partition_id in rows}
    ) == 8
