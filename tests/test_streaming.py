"""Tests for streaming jobs across micro-batches: late data, restarts and batch replay."""

import random
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forumweave.definitions import definition
from forumweave.plans.load import Loader
from forumweave.schema import POSTS, USERS
from forumweave.sources.lines import LineTable
from forumweave.sources.tables import read_table
from forumweave.streaming import batches, matching
from forumweave.streaming.batches import Batch, current_rows
from forumweave.streaming.ingest import (
    CommentDedup,
    DumpIngest,
    PostUpsert,
    VoteLoad,
    stream_vote_load,
)
from forumweave.streaming.matching import (
    AcceptedAnswerTimes,
    PendingReferences,
    UnansweredAlerts,
)
from forumweave.streaming.totals import (
    DailyActivity,
    EditBursts,
    PostScores,
    TrendingTags,
    stream_post_scores,
)
from tests.building import (
    make_answer,
    arrow_table,
    at_hour,
    make_dataframe,
    make_question,
)
from tests.comparing import assert_frames_equal, collect_sorted, run_sql
from tests.oddities import generate_edge_case_tables


def write_input_batch(job, **tables):
    """Write one Parquet file per table to the job's input directories."""
    for name, rows in tables.items():
        input_dir = Path(job.inbox(name))
        input_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(name, rows), input_dir / f"{uuid.uuid4().hex}.parquet"
        )


def process_batch(job, **tables):
    write_input_batch(job, **tables)
    job.catch_up()
    return collect_sorted(job.result())


@pytest.mark.parametrize(
    ("job_type", "name", "last_table"),
    [
        (DumpIngest, "stream_dump_ingest", "quarantine"),
        (VoteLoad, "stream_vote_load", "streamed_votes"),
        (TrendingTags, "stream_trending_tags", None),
        (PostUpsert, "stream_post_upsert", None),
        (CommentDedup, "stream_comment_dedup", None),
        (PostScores, "stream_post_scores", None),
        (DailyActivity, "stream_daily_activity", "daily_activity"),
        (EditBursts, "stream_edit_bursts", "edit_slots"),
        (AcceptedAnswerTimes, "stream_accepted_answer_times", "answer_times_held"),
        (PendingReferences, "stream_pending_references", "checked_comments_held"),
        (UnansweredAlerts, "stream_unanswered_alerts", "watch"),
    ],
)
def test_recovers_from_mid_batch_failure_with_out_of_order_rows(
    spark, odd_data, store, monkeypatch, job_type, name, last_table
):
    """Inject a failure before the batch's last table commit, or after it for single-table jobs."""
    if job_type is VoteLoad:
        Loader(LineTable(spark, odd_data), store).load([USERS, POSTS])
    else:
        store.write("users", read_table(spark, odd_data, "users"))
    job = job_type(store)
    tables = generate_edge_case_tables()
    for table in job.inputs:
        random.Random(2).shuffle(tables[table])
    write_input_batch(job, **{table: tables[table][0::2] for table in job.inputs})
    job.catch_up()

    original_record = store.record

    def record_with_failure(table, version):
        if table != last_table:
            original_record(table, version)
        if last_table in (None, table):
            raise OSError("the disk is gone")

    write_input_batch(job, **{table: tables[table][1::2] for table in job.inputs})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk is gone"
    ):
        patch.setattr(store, "record", record_with_failure)
        job.catch_up()
    restarted_job = job_type(store)
    restarted_job.catch_up()
    assert_frames_equal(restarted_job.result(), run_sql(odd_data, definition(name)))


def test_alerts_fire_on_event_time_and_are_retracted_by_late_answer(store):
    job = UnansweredAlerts(store, state_partitions=2)
    assert (
        process_batch(
            job, posts=[make_question(1), make_question(2), make_question(3, hour=24)]
        )
        == []
    )
    other_post = {"id": 4, "post_type_id": 5, "creation_date": at_hour(25)}
    assert process_batch(job, posts=[other_post]) == [
        (1, at_hour(24), None),
        (2, at_hour(24), None),
    ]
    assert process_batch(
        job, posts=[make_answer(5, 1, hour=24), make_answer(6, 2, hour=24.5)]
    ) == [(2, at_hour(24), at_hour(24.5))]


def test_late_edit_merges_two_bursts(store):
    def make_edit(hour, user_id, history_type_id=5):
        return {
            "post_id": 1,
            "post_history_type_id": history_type_id,
            "creation_date": at_hour(hour),
            "user_id": user_id,
        }

    job = EditBursts(store)
    assert process_batch(job, post_history=[make_edit(0, 7), make_edit(48, 7)]) == [
        (1, at_hour(0), at_hour(0), 1, 0, 1),
        (1, at_hour(48), at_hour(48), 1, 0, 1),
    ]
    assert process_batch(
        job, post_history=[make_edit(24, None, history_type_id=8)]
    ) == [(1, at_hour(0), at_hour(48), 3, 1, 1)]


def test_comment_is_pending_until_post_arrives(store):
    job = PendingReferences(store)
    assert process_batch(job, comments=[{"id": 1, "post_id": 9}]) == [
        (1, 9, "pending", None, None)
    ]
    assert process_batch(job, posts=[make_answer(9, None, archive_version=2)]) == [
        (1, 9, "released", 2, 2)
    ]


def make_input_batch(job_type, referenced_ids, post_ids):
    """Build posts with ``post_ids`` and rows that reference the posts in ``referenced_ids``.

    For ``EditBursts``, build one edit per ID in either list instead.
    """
    posts = [make_answer(id, None, owner_user_id=1) for id in post_ids]
    if job_type is AcceptedAnswerTimes:
        return {
            "posts": [
                *posts,
                *(make_question(-id, accepted_answer_id=id) for id in referenced_ids),
            ]
        }
    if job_type is PendingReferences:
        return {
            "posts": posts,
            "comments": [{"id": id, "post_id": id} for id in referenced_ids],
        }
    edits = [
        {"post_id": id, "post_history_type_id": 5} for id in referenced_ids + post_ids
    ]
    return {"post_history": edits}


@pytest.mark.parametrize(
    "job_type", [PendingReferences, AcceptedAnswerTimes, EditBursts]
)
def test_small_batch_does_not_reprocess_history_or_unmatched_rows(
    spark, store, monkeypatch, job_type
):
    def count_stored_rows():
        files = Path(store.root).glob("*/write_id=*/*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    def counting_lookup(df, *args, **kwargs):
        join_row_counts.append(df.count())
        return lookup(df, *args, **kwargs)

    store.write("users", make_dataframe(spark, "users", [{"id": 1}]))
    job = job_type(store)
    process_batch(
        job, **make_input_batch(job_type, [*range(2001, 4000, 2)], [*range(1, 2000)])
    )
    process_batch(job, **make_input_batch(job_type, [3000], []))

    initial_count = count_stored_rows()
    tables_read = []
    join_row_counts = []
    read = store.read
    lookup = matching.lookup
    monkeypatch.setattr(
        store, "read", lambda name: tables_read.append(name) or read(name)
    )
    monkeypatch.setattr(matching, "lookup", counting_lookup)
    write_input_batch(job, **make_input_batch(job_type, [1, 1999], []))
    job.catch_up()
    assert (tables_read, count_stored_rows()) == ([], initial_count + 2)
    write_input_batch(job, **make_input_batch(job_type, [], [3000]))
    job.catch_up()
    assert (
        max(join_row_counts, default=0) <= 2
        and count_stored_rows() <= initial_count + 4
    )


def test_streamed_votes_preserve_referential_integrity(spark, odd_data, store):
    votes_df = stream_vote_load(spark, odd_data, store.root, deliveries=1)
    for name, column in ("users", "user_id"), ("posts", "post_id"):
        foreign_keys_df = votes_df.select(column).dropna()
        assert (
            foreign_keys_df.count()
            > 0
            == foreign_keys_df.subtract(store.read(name).select("id")).count()
        )
        assert store.read(f"rejects/{name}").count() > 0


def test_backfill_is_idempotent_and_can_be_followed_by_live_data(
    spark, odd_data, store
):
    backfill_scores = collect_sorted(
        stream_post_scores(spark, odd_data, store.root, deliveries=1)
    )
    assert (
        collect_sorted(stream_post_scores(spark, odd_data, store.root, deliveries=1))
        == backfill_scores
    )
    live_scores = process_batch(
        PostScores(store), votes=[{"post_id": 10**9, "vote_type_id": 3}]
    )
    assert live_scores == [*backfill_scores, (10**9, 1, 0, 1, 0, -1, 0, None)]


def test_compaction_preserves_current_rows(spark, store, monkeypatch):
    monkeypatch.setattr(batches, "MERGE_EVERY", 2)
    for batch_id in 0, 1, 1, 2, 3, 4:
        batch = Batch(
            spark.range(batch_id, 6).selectExpr("id", f"{batch_id} AS value"),
            batch_id,
            store,
        )
        batch.upsert("latest", batch.rows, ["id"])
        batch.append("all", batch.rows, ["value"])
    assert collect_sorted(current_rows(store, "latest")) == [
        (id, min(id, 4)) for id in range(6)
    ]
    assert (store.read("latest").count(), store.read("all").count()) == (8, 20)
    assert len(store.folders("latest")) == len(store.folders("all")) == 2
