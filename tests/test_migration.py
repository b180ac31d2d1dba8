"""Migration tests on two small archives with overlapping IDs, using hand-computed expected rows."""

import re
from pathlib import Path

import pytest

from forumweave.plans import keying
from forumweave.plans.append import append_forum
from forumweave.plans.finalize import finalize_posts
from forumweave.plans.load import Loader
from forumweave.plans.migrate import Migration, migrate
from forumweave.reports.accepted import lowest_scored_accepted_answers
from forumweave.reports.tag_pairs import tag_pair_response_stats
from forumweave.schema import POSTS, TABLES, USERS
from forumweave.session import changed_settings
from forumweave.sources.archives import ArchiveFolders
from forumweave.storage.store import TableStore
from tests.building import NOON, at_hour, record, write_dump
from tests.comparing import collect_sorted

GUID = "ABCDEF01-2345-6789-ABCD-EF0123456789"
KEY_COLUMNS = ["id", "owner_user_id", "accepted_answer_id", "parent_id"]


def make_user(user_id, reputation, name):
    counts = {"Views": 0, "UpVotes": 0, "DownVotes": 0}
    dates = {"CreationDate": NOON, "LastAccessDate": NOON}
    return record(
        Id=user_id, Reputation=reputation, DisplayName=name, **counts, **dates
    )


def asked(post_id, owner_id, accepted_answer_id, tags):
    post = {
        "Id": post_id,
        "PostTypeId": 1,
        "CreationDate": NOON,
        "Score": 1,
        "OwnerUserId": owner_id,
    }
    return record(**post, AcceptedAnswerId=accepted_answer_id, Tags=tags)


def make_answer(post_id, owner_id, parent_id, hour, score, body=None):
    post = {
        "Id": post_id,
        "PostTypeId": 2,
        "CreationDate": at_hour(hour),
        "Score": score,
    }
    return record(**post, OwnerUserId=owner_id, ParentId=parent_id, Body=body)


def make_badge(user_id):
    return record(
        Id=1, UserId=user_id, Name="Editor", Date=NOON, Class=3, TagBased="False"
    )


def make_post_link(source_id, target_id):
    return record(
        Id=1, CreationDate=NOON, PostId=source_id, RelatedPostId=target_id, LinkTypeId=1
    )


def make_comment(post_id, text):
    return record(Id=1, PostId=post_id, Score=0, Text=text, CreationDate=NOON)


# Synthetic archives; some lines are intentionally malformed or invalid.
ARCHIVES = {
    1: {
        "Users.xml": [make_user(1, 10, "meta-one")],
        "Posts.xml": [
            asked(10, 1, 11, "|postgresql|index|"),
            make_answer(11, 1, 10, 2, 3, "<p>ok</p>"),
        ],
        "Badges.xml": [make_badge(1)],
        "Votes.xml": [record(Id=1, PostId=10, VoteTypeId=2)],
    },
    2: {
        "Users.xml": [
            make_user(-1, 1, "system"),
            make_user(1, "many", "refused, so that the next line counts"),
            make_user(1, 100, "main-one"),
            make_user(2, 400, "main-two"),
            make_user(2, 5, "repeat"),
        ],
        "Posts.xml": [
            asked(10, 2, 11, "|postgresql|index|json|"),
            make_answer(11, 1, 10, 10, -2, "a" * 101),
            '<row Id="12" Title="a & b" />',
            asked(20, 1, 21, "|postgresql|json|"),
            make_answer(21, 2, 20, -1, 0, "b" * 100),
            asked(30, 1, 31, "|postgresql-9.6|index|"),
            make_answer(31, 2, 30, 1, -9),
            asked(40, -1, 41, "|postgresql|index|"),
            make_answer(41, 99, 40, 1, -5),
            asked(50, None, 999, "|postgresql|index|"),
            make_answer(60, 1, 3, 1, 1),
            asked(5, 1, 338217, None),
        ],
        "Badges.xml": [make_badge(1), make_badge(99)],
        "PostLinks.xml": [
            make_post_link(10, 20),
            make_post_link(10, 999),
            make_post_link(999, 10),
        ],
        "PostHistory.xml": [
            record(
                Id=1,
                PostHistoryTypeId=2,
                PostId=11,
                UserId=2,
                RevisionGUID=GUID,
                CreationDate=NOON,
            ),
            record(
                Id=2,
                PostHistoryTypeId=2,
                RevisionGUID=GUID,
                CreationDate="2020-01-01T12:00:00",
            ),
        ],
        "Comments.xml": [
            make_comment(10, "\U0001f642" * 600),
            make_comment(10, "x" * 601),
            make_comment(999, ""),
        ],
        "Votes.xml": [
            record(Id=1, PostId=999, VoteTypeId=5, UserId=1, CreationDate="never")
        ],
    },
}


def snapshot_tables(store):
    return {name: collect_sorted(store.read(name)) for name in TABLES}


def get_actions_by_table(report_df):
    return {row.table_name: row.action for row in report_df.collect()}


def inject_record_failure(patch, table_name, error):
    original_record = TableStore.record

    def record_or_fail(self, name, version):
        if name == table_name:
            raise error
        original_record(self, name, version)

    patch.setattr(TableStore, "record", record_or_fail)


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    return write_dump(tmp_path_factory.mktemp("dump"), ARCHIVES)


@pytest.fixture(scope="module")
def warehouse(spark, folders, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("warehouse")))
    migrate(spark, folders, store.root)
    return store


def test_report_accounts_for_all_input_lines(warehouse):
    assert collect_sorted(
        warehouse.read("migration_report").drop("action", "error")
    ) == [
        ("badges", "loaded", 3, 2, 1, 0),
        ("comments", "loaded", 3, 1, 2, 0),
        ("post_history", "loaded", 2, 1, 1, 0),
        ("post_links", "loaded", 3, 2, 1, 0),
        ("posts", "loaded", 14, 13, 1, 1),
        ("tags", "missing", 0, 0, 0, 0),
        ("users", "loaded", 6, 4, 2, 0),
        ("votes", "loaded", 2, 2, 0, 0),
    ]


def test_surrogate_keys_follow_archive_and_file_order(warehouse):
    users_df = warehouse.read("users").select(
        "id", "archive_version", "original_id", "display_name"
    )
    assert collect_sorted(users_df) == [
        (1, 1, 1, "meta-one"),
        (2, 2, -1, "system"),
        (3, 2, 1, "main-one"),
        (4, 2, 2, "main-two"),
    ]
    assert collect_sorted(warehouse.read("posts").select(*KEY_COLUMNS)) == [
        (1, 1, 2, None),
        (2, 1, None, 1),
        (3, 4, 4, None),
        (4, 3, None, 3),
        (5, 3, 6, None),
        (6, 4, None, 5),
        (7, 3, 8, None),
        (8, 4, None, 7),
        (9, 2, 10, None),
        (10, None, None, 9),
        (11, None, 999, None),
        (12, 3, None, 3),
        (13, 3, None, None),
    ]


@pytest.mark.parametrize(
    ("table", "columns", "expected"),
    [
        ("badges", "id user_id tag_based", [(1, 1, False), (2, 3, False)]),
        ("post_links", "id post_id related_post_id", [(1, 3, 5), (2, 3, None)]),
        ("post_history", "post_id user_id revision_guid", [(4, 4, GUID.lower())]),
        ("comments", "id post_id user_id", [(1, 3, None)]),
        (
            "votes",
            "id post_id user_id creation_date",
            [(1, 1, None, None), (2, None, 3, None)],
        ),
        ("rejects/users", "reason", [("invalid_value",), ("repeated_id",)]),
        ("rejects/comments", "reason", [("orphan",), ("too_long",)]),
        ("rejects/post_history", "reason", [("missing_value",)]),
        (
            "rejects/posts",
            "reason line_text",
            [("malformed", '<row Id="12" Title="a & b" />')],
        ),
        ("violations/foreign_keys", "column_name row_id", [("accepted_answer_id", 11)]),
    ],
)
def test_dependent_tables_and_quarantine(warehouse, table, columns, expected):
    assert collect_sorted(warehouse.read(table).select(*columns.split())) == expected


def test_unresolved_references_are_reported(warehouse):
    unresolved_df = warehouse.read("post_references").filter("untranslated")
    assert collect_sorted(
        unresolved_df.select("id", "parent_status", "accepted_status")
    ) == [
        (11, "none", "dangling"),
        (12, "misdirected", "none"),
    ]


def test_unresolved_references_can_be_set_to_null(spark, folders, store):
    Loader(ArchiveFolders(spark, folders), store).load([POSTS])
    finalize_posts(store, keep_unresolved=False)
    posts_df = store.read("posts").filter("id IN (11, 12)").select(*KEY_COLUMNS)
    assert collect_sorted(posts_df) == [(11, None, None, None), (12, 3, None, None)]


def test_tag_pair_report(spark, warehouse):
    assert list(
        map(tuple, tag_pair_response_stats(spark, warehouse.root).collect())
    ) == [
        ("postgresql", "json", 5, 6.0, 10.0, 220.0, 100.0, -1.0),
        ("postgresql", "index", 5, 6.8, 10.0, 64.0, 100.0, 1.0),
    ]
    unweighted_df = tag_pair_response_stats(
        spark, warehouse.root, min_support=1, weigh_by_tags=False
    )
    assert list(map(tuple, unweighted_df.collect())) == [
        ("postgresql", "json", 2, 5.0, 5.0, 250.0, 250.0, -1.0),
        ("postgresql", "index", 2, 6.0, 6.0, 55.0, 55.0, 1.0),
    ]


def test_lowest_scored_accepted_answers_report(spark, warehouse):
    assert list(
        map(tuple, lowest_scored_accepted_answers(spark, warehouse.root).collect())
    ) == [
        (4, -2, "main-one", 100, at_hour(10), 3, "a" * 100 + "..."),
        (6, 0, "main-two", 400, at_hour(-1), 5, "b" * 100),
        (2, 3, "meta-one", 10, at_hour(2), 1, "<p>ok</p>"),
    ]


def test_migration_is_idempotent(spark, folders, warehouse):
    paths_before = {name: warehouse.folders(name) for name in TABLES}
    first_report_df = warehouse.read("migration_report")
    report_df = migrate(spark, folders, warehouse.root)
    assert set(get_actions_by_table(report_df).values()) == {"kept"}
    assert collect_sorted(report_df.drop("action")) == collect_sorted(
        first_report_df.drop("action")
    )
    assert {name: warehouse.folders(name) for name in TABLES} == paths_before


def test_foreign_key_check_uses_single_filtered_scan(
    spark, folders, warehouse, written_plans
):
    migrate(spark, folders, warehouse.root)
    plans = written_plans()
    assert len(re.findall("ReadSchema: .*wiki_post_id", plans)) == 1
    assert "GreaterThan(wiki_post_id,13)" in plans


def test_finalize_failure_is_reported_and_recovered_on_rerun(
    spark, folders, warehouse, store, monkeypatch
):
    Loader(ArchiveFolders(spark, folders), store).load(TABLES.values())
    with monkeypatch.context() as patch:
        inject_record_failure(patch, "posts", OSError("the disk is gone"))
        report_df = migrate(spark, folders, store.root)
    assert get_actions_by_table(report_df) == dict.fromkeys(TABLES, "kept") | {
        "posts": "failed"
    }
    assert set(get_actions_by_table(migrate(spark, folders, store.root)).values()) == {
        "kept"
    }
    assert snapshot_tables(store) == snapshot_tables(warehouse)


def test_resumes_after_crash_between_write_and_commit(
    spark, folders, warehouse, store, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_record_failure(patch, "tags", KeyboardInterrupt())
        migrate(spark, folders, store.root)
    assert len(store.unused_folders("tags")) == 1
    actions = get_actions_by_table(migrate(spark, folders, store.root))
    assert actions == dict.fromkeys(TABLES, "kept") | {"tags": "loaded"}
    assert snapshot_tables(store) == snapshot_tables(warehouse)


def test_restart_reparses_only_interrupted_large_table(
    spark, folders, warehouse, store, as_if_large, monkeypatch
):
    parsed_tables, original_stage = [], keying.stage

    def spy_on_stage(records, table, **kwargs):
        parsed_tables.append(table.name)
        return original_stage(records, table, **kwargs)

    monkeypatch.setattr(keying, "stage", spy_on_stage)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_record_failure(patch, "posts", KeyboardInterrupt())
        migrate(spark, folders, store.root)
    migrate(spark, folders, store.root)
    assert sorted(parsed_tables) == sorted([*TABLES, "posts"])
    assert snapshot_tables(store) == snapshot_tables(warehouse)
    for name in TABLES:
        actual_df, expected_df = (
            s.read(f"rejects/{name}").drop("line_id") for s in (store, warehouse)
        )
        assert collect_sorted(actual_df) == collect_sorted(expected_df)


def test_large_tables_require_only_keys_of_failed_parent(
    spark, store, tmp_path, as_if_large
):
    folders = write_dump(tmp_path / "dump", ARCHIVES)
    Path(folders[2], "Users.xml.gz").write_bytes(b"this is not compressed")
    actions = get_actions_by_table(migrate(spark, folders, store.root))
    assert actions == dict.fromkeys(TABLES, "failed") | {
        "tags": "loaded",
        "post_links": "loaded",
    }


def test_file_open_failure_does_not_block_other_tables(spark, store, tmp_path):
    folders = write_dump(tmp_path / "dump", ARCHIVES)
    dump = ArchiveFolders(spark, folders)
    Path(folders[2], "Badges.xml").unlink()
    actions = get_actions_by_table(Migration(dump, store).run())
    assert actions == dict.fromkeys(TABLES, "loaded") | {"badges": "failed"}


def test_load_resumes_with_different_input_split_size(spark, folders, warehouse, store):
    Loader(ArchiveFolders(spark, folders), store).prepare(USERS)
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        Loader(ArchiveFolders(spark, folders), store).load([USERS])
    assert collect_sorted(store.read("users")) == collect_sorted(
        warehouse.read("users")
    )


def test_corrupt_file_fails_only_its_table_and_dependents(
    spark, warehouse, store, tmp_path
):
    folders = write_dump(tmp_path / "dump", ARCHIVES)
    corrupt_file = Path(folders[2], "Posts.xml.gz")
    corrupt_file.write_bytes(b"this is not compressed")
    actions = get_actions_by_table(migrate(spark, folders, store.root))
    assert actions == dict.fromkeys(TABLES, "failed") | {
        "users": "loaded",
        "badges": "loaded",
    }

    corrupt_file.unlink()
    actions = get_actions_by_table(migrate(spark, folders, store.root))
    assert actions == dict.fromkeys(TABLES, "loaded") | {
        "users": "kept",
        "badges": "kept",
    }
    assert snapshot_tables(store) == snapshot_tables(warehouse)


def test_append_recovers_from_crash_and_is_idempotent(
    spark, folders, warehouse, store, monkeypatch
):
    for name in TABLES:
        store.write(name, warehouse.read(name))
    dump = ArchiveFolders(spark, folders)
    original_append = store.append

    def append_or_fail(name, *args, **kwargs):
        if name == "posts":
            raise KeyboardInterrupt
        original_append(name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store, "append", append_or_fail)
        append_forum(dump, store)
    append_forum(dump, store)
    append_forum(dump, store)

    assert (store.read("users").count(), store.read("posts").count()) == (8, 26)
    posts_df = (
        store.read("posts")
        .filter("id IN (12, 14, 17, 24, 25)")
        .select(*KEY_COLUMNS, "archive_version")
    )
    assert collect_sorted(posts_df) == [
        (12, 3, None, 3, 2),
        (14, 5, 15, None, 3),
        (17, 7, None, 16, 4),
        (24, None, None, None, 4),
        (25, 7, None, None, 4),
    ]
    votes_df = store.read("votes").select("id", "post_id", "user_id")
    assert collect_sorted(votes_df) == [
        (1, 1, None),
        (2, None, 3),
        (3, 14, None),
        (4, None, 7),
    ]
