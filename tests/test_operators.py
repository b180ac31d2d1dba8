"""Test that skew-safe operators match their standard equivalents and split hot keys."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, last, lit

from forumweave.operators import joins
from forumweave.operators.frames import local_table
from forumweave.operators.joins import SALT, Salting, lookup
from forumweave.operators.keys import remap_foreign_keys
from forumweave.operators.ordered import (
    Following,
    GroupSum,
    Previous,
    RunningSum,
    number_rows,
    scan_groups,
)
from forumweave.operators.sieve import fetch_matching_rows, split_by_bloom_filter
from forumweave.operators.statistics import (
    Percentile,
    correlation,
    population_stddev,
    median,
    summarize,
)
from tests.building import NOON
from tests.comparing import collect_sorted

ROW_COUNT = 6000


@pytest.fixture(scope="module")
def events(spark):
    """Build skewed events: about 33% have key 0, mostly at one timestamp, and 10% a null key."""
    rng = random.Random(3)
    rows = [
        (
            id,
            rng.choices([0, None, rng.randrange(1, 400)], [33, 10, 57])[0],
            NOON + timedelta(microseconds=rng.choice([1, 1, rng.randrange(50)])),
            rng.randrange(-5, 20),
            f"note {id}" if rng.random() < 0.002 else None,
        )
        for id in rng.sample(range(10**12), ROW_COUNT)
    ]
    ddl = "id bigint, key bigint, time timestamp_ntz, amount int, note string"
    return local_table(spark, rows, ddl).repartition(5).cache()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, as_if_large, events, how):
    lookup_df = spark.range(0, 300, 2).selectExpr(
        "CAST(id AS int) AS key", "id * 10 AS value"
    )
    actual_df = lookup(events, lookup_df, "key", how, row_id="id")
    expected_df = events.join(lookup_df, "key", how)
    assert actual_df.columns == expected_df.columns
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


def test_lookup_rejects_join_types_that_duplicate_replicated_rows(events):
    with pytest.raises(ValueError, match="full"):
        lookup(events, events, "key", "full", row_id="id")


def test_salting_distributes_hot_and_null_keys(as_if_large, events):
    salted_df = Salting(events, ["key"]).deal(events, "id")
    assert (
        salted_df.groupBy("key", SALT).count().agg(F.max("count")).first()[0]
        < ROW_COUNT / 50
    )


def test_scan_groups_matches_window_functions(either_size, events):
    scanned_df = scan_groups(
        events,
        ["key"],
        ["time", "id"],
        so_far=RunningSum("amount"),
        whole=GroupSum("amount"),
        before=Previous("note"),
        after=Following("note"),
    )
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("time", "id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = key_window.orderBy(desc("time"), desc("id")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = events.select(
        "*",
        F.sum("amount").over(key_window.orderBy("time", "id")),
        F.sum("amount").over(key_window),
        last("note", ignorenulls=True).over(preceding_window),
        last("note", ignorenulls=True).over(following_window),
    )
    actual_df = scanned_df.select(*events.columns, "so_far", "whole", "before", "after")
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


def test_scan_groups_splits_hot_key_with_tied_timestamps(as_if_large, events):
    class PartialSum(GroupSum):
        def combine(self, within, carry):
            return within

    ones_df = events.withColumn("one", lit(1))
    bucket_sizes_df = scan_groups(
        ones_df, ["key"], ["time", "id"], size=PartialSum("one")
    )
    assert bucket_sizes_df.agg(F.max("size")).first()[0] < ROW_COUNT / 25


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    either_size, events, partitions
):
    numbered_rows = number_rows(
        events.repartition(partitions), ["time", "id"], "number"
    ).collect()
    sorted_rows = sorted(numbered_rows, key=lambda row: (row.time, row.id))
    assert [row.number for row in sorted_rows] == list(range(1, ROW_COUNT + 1))


@pytest.mark.parametrize("size", [0, 1, 9])
def test_number_rows_handles_empty_and_small_inputs(spark, size):
    numbered_df = number_rows(spark.range(size), ["id"], "number")
    assert collect_sorted(numbered_df) == [(id, id + 1) for id in range(size)]


def test_percentiles_are_exact(either_size, events):
    df = events.where(isnotnull("key")).withColumn("wide", col("id") / 7)
    percentiles = {
        "low": Percentile("amount", 0.0),
        "mid": median("amount"),
        "p": Percentile("wide", 0.9),
    }
    summary_df = summarize(df, ["key"], rows=count("*"), **percentiles)
    groups = df.toPandas().groupby("key")
    assert summary_df.count() == groups.ngroups
    for key, *actual in summary_df.collect():
        group = groups.get_group(key)
        expected = [
            np.quantile(group[p.column], p.fraction) for p in percentiles.values()
        ]
        assert actual == pytest.approx([len(group), *expected], rel=1e-12)


def test_statistics_handle_constant_and_null_columns(spark, either_size):
    df = local_table(
        spark,
        [(1, 0.1, y, None) for y in (1, 2, 3, 10)],
        "key int, x double, y int, z int",
    )
    summary_df = summarize(
        df,
        ["key"],
        a=population_stddev("x"),
        b=correlation("x", "y"),
        c=median("y"),
        d=median("z"),
    )
    assert collect_sorted(summary_df) == [(1, 0.0, None, 2.5, None)]


def test_remap_foreign_keys_preserves_rows_and_matches_within_archive(
    spark, either_size
):
    key_map_df = local_table(
        spark,
        [
            (1, 5, 100),
            (2, 5, 200),
            (2, 6, 300),
        ],
        "archive_version int, original_id int, id int",
    )
    df = local_table(
        spark,
        [(1, 1, 5), (2, 2, 5), (3, 1, 6), (4, 2, None)],
        "line int, archive_version int, user_id int",
    )
    remapped_df = remap_foreign_keys(df, {"user_id": key_map_df}, row_id="line")
    assert collect_sorted(remapped_df) == [
        (1, 1, 100),
        (2, 2, 200),
        (3, 1, None),
        (4, 2, None),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, as_if_large
):
    df = spark.range(50_000).selectExpr("id", "nullif(id % 10000, 1) AS key")
    keys_df = spark.range(0, 10_000, 10).selectExpr("int(id) AS key")
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df)
    assert 5_000 <= candidates_df.count() == 50_000 - unmatched_df.count() < 5_050
    assert collect_sorted(
        fetch_matching_rows(df, keys_df, row_id="id")
    ) == collect_sorted(df.where("key % 10 = 0"))


def test_remap_foreign_keys_probes_once_for_all_columns(
    spark, as_if_large, monkeypatch
):
    probe_calls, original_probe = [], joins.probe
    monkeypatch.setattr(
        joins, "probe", lambda df: probe_calls.append(df) or original_probe(df)
    )
    df = spark.range(99).selectExpr(
        "id", "1 AS archive_version", "id % 2 AS a", "id % 3 AS b"
    )
    key_map_df = spark.range(3).selectExpr(
        "1 AS archive_version", "id AS original_id", "id + 10 AS id"
    )
    remapped_df = remap_foreign_keys(
        df, {"a": key_map_df, "b": key_map_df}, row_id="id"
    )
    assert collect_sorted(remapped_df) == [
        (id, 1, 10 + id % 2, 10 + id % 3) for id in range(99)
    ]
    assert len(probe_calls) == 1
