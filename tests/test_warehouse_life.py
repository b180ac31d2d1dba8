"""Warehouse lifecycle after the initial load: appends, deliveries, upserts, refreshes, removals."""

import re
import shutil
from pathlib import Path

import pytest

from forumweave.cli import main
from forumweave.maintenance.consolidate import key_map_scan
from forumweave.maintenance.refresh import refresh
from forumweave.maintenance.remove import remove_archive
from forumweave.maintenance.upsert import merge_changes, upsert_posts
from forumweave.operators.keys import build_key_map
from forumweave.plans.append import append_forum
from forumweave.plans.delivery import load_delivery
from forumweave.plans.derived import migrate_by_derived_schema
from forumweave.plans.load import ReloadRefused, load_rejects, load_votes
from forumweave.plans.migrate import migrate
from forumweave.schema import LINEAGE_COLUMNS, PARENT_TABLES, TABLES
from forumweave.sources.archives import ArchiveFolders
from forumweave.storage.store import TableStore
from tests.building import (
    NOON,
    to_dump_lines,
    make_dataframe,
    make_question,
    record,
    write_dump,
    write_folder,
)
from tests.comparing import collect_sorted
from tests.test_migration import make_answer, asked, make_comment, make_user


def make_vote(post_id, user_id):
    return record(Id=1, PostId=post_id, UserId=user_id, VoteTypeId=5)


def make_change_event(original_id, **overrides):
    metadata = {"change_id": original_id, "changed_at": NOON, "is_deleted": False}
    post = {"post_type_id": 1, "creation_date": NOON, "score": 9}
    return {
        "archive_version": 1,
        "original_id": original_id,
        **metadata,
        **post,
        **overrides,
    }


# A synthetic forum with two archives.
FORUM_ARCHIVES = {
    1: {
        "Users.xml": [make_user(7, 1, "meta")],
        "Posts.xml": [asked(10, 7, None, None)],
    },
    2: {
        "Users.xml": [make_user(7, 1, "main")],
        "Posts.xml": [asked(10, 7, 11, None), make_answer(11, 7, 10, 1, 0)],
        "Votes.xml": [make_vote(11, 7)],
    },
}


def versions(store):
    return {name: store.version(name) for name in TABLES}


def assert_keys_are_current(store):
    for name in PARENT_TABLES:
        key_map_df = store.read(f"keys/{name}").select(*LINEAGE_COLUMNS, "id")
        assert collect_sorted(key_map_df) == collect_sorted(
            build_key_map(store.read(name))
        )


@pytest.fixture(scope="module")
def migrated(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("life")
    archive_dirs = write_dump(root / "dump", FORUM_ARCHIVES)
    migrate(spark, archive_dirs, str(root / "warehouse"))
    return archive_dirs, root / "warehouse"


@pytest.fixture
def warehouse(spark, migrated, tmp_path):
    return TableStore(spark, shutil.copytree(migrated[1], tmp_path / "a warehouse"))


@pytest.fixture
def dump_of(spark, tmp_path_factory):
    return lambda archives: ArchiveFolders(
        spark, write_dump(tmp_path_factory.mktemp("more"), archives)
    )


def test_migrating_changed_dump_does_not_overwrite_appended_rows(
    spark, migrated, warehouse, dump_of, tmp_path
):
    append_forum(dump_of(FORUM_ARCHIVES), warehouse)
    versions_before = versions(warehouse)
    migrate(spark, migrated[0], warehouse.root)
    with pytest.raises(ReloadRefused, match="posts"):
        migrate(spark, write_dump(tmp_path / "touched", FORUM_ARCHIVES), warehouse.root)
    assert (
        versions(warehouse) == versions_before and warehouse.read("posts").count() == 6
    )


def test_removed_archive_can_be_appended_again(spark, warehouse, dump_of):
    append_forum(dump_of(FORUM_ARCHIVES), warehouse)
    assert_keys_are_current(warehouse)
    remove_archive(spark, warehouse.root, warehouse.root, archive_version=4)
    assert_keys_are_current(warehouse)
    append_forum(dump_of(FORUM_ARCHIVES), warehouse)
    posts_df = (
        warehouse.read("posts")
        .filter("id > 3")
        .select("id", *LINEAGE_COLUMNS, "parent_id")
    )
    assert collect_sorted(posts_df) == [
        (4, 3, 10, None),
        (5, 5, 10, None),
        (6, 5, 11, 5),
    ]
    assert collect_sorted(warehouse.read("votes").select("post_id", "user_id")) == [
        (3, 2),
        (6, 4),
    ]


def test_append_after_removal_does_not_duplicate_remaining_rows(
    spark, warehouse, dump_of
):
    tags = [record(Id=1, TagName="tea", Count=1)]
    votes = [make_vote(11, 7), make_vote(99, 7)]
    additional_dump = dump_of(
        {1: {**FORUM_ARCHIVES[2], "Tags.xml": tags, "Votes.xml": votes}}
    )

    def get_row_counts():
        return [warehouse.read(name).count() for name in ("posts", "tags", "votes")]

    append_forum(additional_dump, warehouse)
    assert get_row_counts() == [5, 1, 3]
    remove_archive(spark, warehouse.root, warehouse.root, archive_version=3)
    assert get_row_counts() == [3, 1, 2]
    for _ in range(2):
        append_forum(additional_dump, warehouse)
        assert get_row_counts() == [5, 1, 3]


def test_delivery_resolves_keys_of_appended_upserted_and_refreshed_posts(
    spark, warehouse, dump_of
):
    append_forum(dump_of(FORUM_ARCHIVES), warehouse)
    changes_df = make_dataframe(
        spark,
        "post_changes",
        [make_change_event(20), make_change_event(10, is_deleted=True)],
    )
    merge_changes(warehouse, changes_df, warehouse.read("users"))
    assert_keys_are_current(warehouse)

    files = {
        "Users.xml": [make_user(7, 50, "main")],
        "Posts.xml": [make_answer(12, 7, 10, 2, 0)],
    }
    newer_dump = dump_of({2: files})
    report_df = refresh(newer_dump, warehouse, 2).filter("action != 'kept'")
    assert collect_sorted(
        report_df.select("table_name", "id", "parent_id", "action", "changed_columns")
    ) == [
        ("posts", 2, None, "vanished", []),
        ("posts", 3, 2, "vanished", []),
        ("posts", 8, 2, "inserted", []),
        ("users", 2, None, "updated", ["reputation"]),
    ]
    assert warehouse.read("users").filter("id = 2").first().reputation == 50
    assert_keys_are_current(warehouse)

    delivery = {
        1: {
            "Votes.xml": [make_vote(20, 7), make_vote(10, 8)],
            "Comments.xml": [make_comment(10, "too late")],
        },
        2: {"Votes.xml": [make_vote(12, 7)]},
        4: {"Votes.xml": [make_vote(11, 7)]},
    }
    assert load_delivery(dump_of(delivery), warehouse)["votes"] == {(3, 6)}
    votes_df = (
        warehouse.read("votes").filter("id > 2").select("id", "post_id", "user_id")
    )
    assert collect_sorted(votes_df) == [
        (3, 7, 1),
        (4, None, None),
        (5, 8, 2),
        (6, 6, 4),
    ]
    assert warehouse.read("comments").isEmpty()
    assert list(
        Path(warehouse.root).glob("rejects/deliveries/*/comments/*/reason=orphan")
    )

    versions_before = versions(warehouse)
    load_delivery(dump_of(delivery), warehouse)
    refresh(newer_dump, warehouse, 2)
    assert versions(warehouse) == versions_before


def test_delivery_scans_key_map_once_for_valid_and_orphan_rows(
    warehouse, dump_of, either_size, written_plans
):
    def make_user_comment(post_id, user_id):
        return record(
            Id=1, PostId=post_id, UserId=user_id, Score=0, Text="", CreationDate=NOON
        )

    # Synthetic comments: duplicate, unknown post, missing post ID, missing text, unknown user.
    lines = [
        make_user_comment(11, 7),
        make_user_comment(11, 7),
        make_user_comment(99, 7),
        make_user_comment(None, 7),
        make_comment(10, None),
    ]
    delivery = {
        2: {"Comments.xml": [*lines, make_user_comment(10, 99)]},
        1: {"Comments.xml": lines[:1]},
    }
    assert load_delivery(dump_of(delivery), warehouse)["comments"] == {(1, 3)}
    assert len(re.findall("Location: .*/keys/posts/", written_plans())) == 1
    comments_df = warehouse.read("comments").select("id", "post_id", "user_id")
    assert collect_sorted(comments_df) == [(1, 3, 2), (2, 3, 2), (3, 2, None)]
    (rejects_dir,) = Path(warehouse.root).glob("rejects/deliveries/*")
    rejects_df = warehouse.read(f"rejects/deliveries/{rejects_dir.name}/comments")
    assert collect_sorted(rejects_df.groupBy("reason").count()) == [
        ("missing_value", 2),
        ("orphan", 2),
    ]


def test_cli_refreshes_and_delivers_newer_dump_but_refuses_to_migrate(
    spark, warehouse, tmp_path, capsys
):
    newer_archives = {
        2: {"Posts.xml": [asked(12, 7, None, None)], "Votes.xml": [make_vote(12, 7)]}
    }
    arguments = [
        f"2={write_dump(tmp_path / 'newer', newer_archives)[2]}",
        "--output",
        warehouse.root,
    ]
    assert main(["refresh", *arguments]) == main(["deliver", *arguments]) == 0
    assert "votes holds 1 of the records" in capsys.readouterr().out
    assert collect_sorted(warehouse.read("votes").select("post_id", "user_id")) == [
        (3, 2),
        (4, 2),
    ]
    with pytest.raises(
        SystemExit, match="would undo what other jobs wrote to posts, votes"
    ):
        main(["migrate", *arguments])


def test_later_loads_use_recovered_key_maps(spark, store, tmp_path):
    input_dir = write_folder(
        tmp_path / "data",
        users=[{"id": 70, "original_id": 7}],
        posts=[make_question(100, original_id=10)],
        dump_lines=to_dump_lines({1: {"Votes.xml": [make_vote(10, 7)]}}),
    )
    key_map_scan(spark, input_dir, store.root)
    load_rejects(spark, input_dir, store.root)
    assert collect_sorted(
        load_votes(spark, input_dir, store.root).select("post_id", "user_id")
    ) == [(100, 70)]
    assert collect_sorted(store.read("keys/posts")) == [(1, 10, 100)]


def test_single_row_upsert_rewrites_one_file_and_rerun_is_noop(
    spark, store, tmp_path, either_size
):
    posts = [make_question(post_id, original_id=post_id) for post_id in range(8_000)]
    upsert_posts(spark, write_folder(tmp_path / "before", posts=posts), store.root)
    files_before = set(store.read("posts").inputFiles())

    input_dir = write_folder(tmp_path / "after", post_changes=[make_change_event(5)])
    upsert_posts(spark, input_dir, store.root)
    assert (
        len(files_before),
        len(files_before - set(store.read("posts").inputFiles())),
    ) == (4, 1)
    assert collect_sorted(store.read("posts").groupBy("score").count()) == [
        (1, 7_999),
        (9, 1),
    ]
    assert store.unused_folders("posts") == []
    version = store.version("posts")
    upsert_posts(spark, input_dir, store.root)
    assert store.version("posts") == version


def test_derived_schema_determines_loaded_rows_and_columns(spark, store, tmp_path):
    """Posts require an owner in this schema and have attributes that no table declares."""
    posts = [
        record(Id=1, OwnerUserId=8, Mood="of an unknown user"),
        record(
            Id=1,
            OwnerUserId=7,
            Mood="calm",
            Reason="r",
            Null="n",
            LineId="007",
            mood="m",
        ),
        record(Id=2, OwnerUserId=7, ParentId=1),
    ]
    field_spec = {
        "entry_id": 1,
        "field_name": "OwnerUserId",
        "data_type": "int",
        "is_nullable": False,
    }
    input_dir = write_folder(
        tmp_path / "data",
        dump_lines=to_dump_lines(
            {1: {"Users.xml": [record(Id=7)], "Posts.xml": posts}}
        ),
        field_specs=[{**field_spec, "table_name": name} for name in ("Users", "Posts")],
        field_types=[{**field_spec, "table_name": "Posts"}],
    )
    fields_df = migrate_by_derived_schema(spark, input_dir, store.root).filter(
        "table_name = 'posts'"
    )
    field_values = {
        (row.id, row.field_name): row.field_value for row in fields_df.collect()
    }
    assert [
        field_values[1, name] for name in ("Mood", "mood", "Reason", "Null", "LineId")
    ] == [
        "calm",
        "m",
        "r",
        "n",
        "7",
    ]
    posts_df = store.read("posts").select("id", "owner_user_id", "parent_id", "mood")
    assert collect_sorted(posts_df) == [(1, 1, None, "calm"), (2, 1, 1, None)]
    assert collect_sorted(store.read("rejects/posts").select("reason")) == [("orphan",)]
    assert "votes" not in store
