"""Tests that tiling matches all-pairs components and does linear work on well-connected groups."""

import random

import numpy as np
import pytest

from forumweave.llm.tiles import link_in_tiles
from forumweave.operators.frames import local_table

BLOCK_SIZE = 8


def compute_tiled_components(spark, positions, groups=(0,)):
    """Link nodes at most 1 apart; return the connected components and total rows across tiles."""
    rows_in_tiles = spark.sparkContext.accumulator(0)

    def make_distance_matcher(tile):
        rows_in_tiles.add(len(tile))
        coords = tile["place"].to_numpy()
        return lambda row, candidates: candidates[
            np.abs(coords[candidates] - coords[row]) <= 1
        ]

    rows = [
        (node, group, 1 / BLOCK_SIZE)
        for node in range(len(positions))
        for group in groups
    ]
    members = local_table(spark, rows, "node bigint, group bigint, weight double")
    positions_df = local_table(spark, enumerate(positions), "node bigint, place bigint")
    links = link_in_tiles(
        members, lambda df: df.join(positions_df, "node"), make_distance_matcher
    )

    labels = np.arange(len(positions))
    for link in links.collect():
        labels[labels == labels[link.source]] = labels[link.target]
    return labels_to_components(labels), rows_in_tiles.value


def labels_to_components(labels):
    return {frozenset(np.flatnonzero(labels == label)) for label in labels}


def test_near_duplicate_group_is_read_about_once(spark):
    components, rows_in_tiles = compute_tiled_components(spark, [0, 1] * 400)
    assert len(components) == 1
    assert rows_in_tiles < 800 + 800 / BLOCK_SIZE


def test_few_outliers_require_one_extra_pass(spark):
    components, rows_in_tiles = compute_tiled_components(
        spark, [0] * 796 + [1, 2, 3, 50]
    )
    assert sorted(map(len, components)) == [1, 799]
    assert rows_in_tiles < 3 * 800


def test_groups_with_identical_members_are_compared_once(spark):
    assert compute_tiled_components(spark, [0, 1, 5], groups=range(30)) == (
        labels_to_components(np.array([0, 0, 1])),
        3,
    )


@pytest.mark.parametrize("pivot_place", [0, -9])
def test_finds_chains_across_blocks_regardless_of_pivot_position(
    spark, either_size, pivot_place
):
    positions = [pivot_place, *[0] * 40, *random.Random(1).choices(range(90), k=120)]
    distinct = np.unique(positions)
    component_starts = distinct[np.diff(distinct, prepend=-99) > 1]
    assert compute_tiled_components(spark, positions)[0] == labels_to_components(
        np.searchsorted(component_starts, positions, "right")
    )
