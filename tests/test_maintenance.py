"""Tests for the on-disk output and idempotency of the maintenance jobs."""

import itertools
import json
from pathlib import Path
from xml.etree import ElementTree

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from forumweave.maintenance.exports import export_archive_xml, question_thread_export
from forumweave.maintenance.layout import write_clustered
from forumweave.maintenance.remove import remove_archive
from forumweave.maintenance.sample import sample_threads
from forumweave.maintenance.upsert import upsert_posts
from forumweave.schema import POSTS, TABLES, VOTES
from forumweave.session import changed_settings
from forumweave.sources.tables import read_table
from tests.building import make_answer, make_question, write_folder
from tests.comparing import collect_sorted
from tests.oddities import generate_edge_case_tables


def snapshot_tables(store):
    return {name: collect_sorted(store.read(name)) for name in TABLES}


def test_upsert_posts_is_idempotent(spark, odd_data, store):
    upsert_posts(spark, odd_data, store.root)
    first_run_rows = collect_sorted(store.read("posts"))
    rerun_df = upsert_posts(spark, odd_data, store.root)
    assert collect_sorted(store.read("posts")) == first_run_rows
    assert rerun_df.filter("action = 'inserted'").isEmpty()


def test_write_clustered_range_partitions_files_and_splits_hot_key(
    spark, odd_data, store
):
    votes_df = read_table(spark, odd_data, "votes")
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_sorted(
            write_clustered(store, VOTES, votes_df)
        ) == collect_sorted(votes_df)
    files = Path(store.folders("votes")[0]).glob("*.parquet")
    column_stats = [
        pq.read_metadata(file).row_group(0).column(1).statistics for file in files
    ]
    ranges = sorted(
        (stats.min, stats.max) for stats in column_stats if stats.has_min_max
    )
    assert all(end <= start for (_, end), (start, _) in itertools.pairwise(ranges))
    assert sum(start <= 1 <= end for start, end in ranges) > 1


def test_clustered_posts_are_partitioned_by_post_type(spark, odd_data, store):
    posts_df = read_table(spark, odd_data, "posts")
    stored_df = write_clustered(store, POSTS, posts_df)
    assert (stored_df.dtypes, collect_sorted(stored_df)) == (
        posts_df.dtypes,
        collect_sorted(posts_df),
    )
    assert len(list(Path(store.folders("posts")[0]).glob("post_type_id=*"))) == 3


def test_exported_archives_are_well_formed_xml(spark, odd_data, store):
    export_archive_xml(spark, odd_data, store.root)
    xml_paths = Path(store.folders("archives")[0]).glob(
        "archive_version=2/*Users.xml/*.xml"
    )
    records = [
        row.attrib for path in xml_paths for row in ElementTree.parse(path).getroot()
    ]
    users = read_table(spark, odd_data, "users").filter("archive_version = 2").collect()
    assert sorted(
        (row["Id"], repr(row.get("DisplayName"))) for row in records
    ) == sorted((str(user.original_id), repr(user.display_name)) for user in users)


def test_exports_thread_as_single_json_line(spark, tmp_path, store):
    posts = [
        make_question(1, "|b|a|b|", accepted_answer_id=3, owner_display_name="gone"),
        make_answer(2, 1, score=9),
        make_answer(3, 1, score=-1),
    ]
    data_dir = write_folder(tmp_path / "data", posts=posts, comments=[{"post_id": 2}])
    question_thread_export(spark, data_dir, store.root)
    (line,) = "".join(
        map(Path.read_text, Path(store.folders("threads")[0]).glob("*.json"))
    ).splitlines()
    assert json.loads(line) == {
        "question_id": 1,
        "title": None,
        "asker_name": "gone",
        "tag_list": ["b", "a"],
        "comments": 0,
        "answers": [
            {"answer_id": 3, "score": -1, "accepted": True, "comments": 0},
            {"answer_id": 2, "score": 9, "accepted": False, "comments": 1},
        ],
    }


def test_sample_contains_complete_threads_and_referenced_users(
    spark, odd_data, store, either_size
):
    sampled_threads = sample_threads(
        spark, odd_data, store.root, fraction=0.3
    ).collect()
    tables = generate_edge_case_tables()
    expected = {"posts": [], "comments": [], "votes": []}
    for row in sampled_threads:
        thread = [
            post
            for post in tables["posts"]
            if row.question_id
            == (post["parent_id"] if post["post_type_id"] == 2 else post["id"])
        ]
        ids = {post["id"] for post in thread}
        child_rows = {
            name: [r for r in tables[name] if r["post_id"] in ids]
            for name in ("comments", "votes")
        }
        assert row[2:] == (
            len(thread) - 1,
            len(child_rows["comments"]),
            len(child_rows["votes"]),
        )
        for name, rows in {"posts": thread, **child_rows}.items():
            expected[name] += rows

    all_rows = itertools.chain(*expected.values())
    user_ids = {
        value
        for row in all_rows
        for column, value in row.items()
        if "user_id" in column
    }
    expected["users"] = [user for user in tables["users"] if user["id"] in user_ids]
    for name, rows in expected.items():
        assert (
            collect_sorted(store.read(name).select("id"))
            == sorted((row["id"],) for row in rows)
            != []
        )


def test_samples_ten_percent_per_archive_regardless_of_row_order(spark, tmp_path):
    posts = [
        make_question(post_id, archive_version=post_id % 2) for post_id in range(20_000)
    ]
    sample_df = sample_threads(spark, write_folder(tmp_path / "a", posts=posts))
    reversed_sample_df = sample_threads(
        spark, write_folder(tmp_path / "b", posts=posts[::-1])
    )
    assert collect_sorted(sample_df) == collect_sorted(reversed_sample_df)
    archive_counts_df = sample_df.groupBy("archive_version").count()
    assert archive_counts_df.filter(col("count").between(880, 1120)).count() == 2
