"""Tests that splitting by rare elements groups all similar pairs with few false positives."""

import itertools
import random

import pytest

from forumweave.llm.rare_elements import split_by_rare_elements
from forumweave.operators.frames import local_table


def get_components_by_node(spark, sets, percent):
    rows = [
        (node, len(node_set), element)
        for node, node_set in enumerate(sets)
        for element in node_set
    ]
    elements = local_table(spark, rows, "node bigint, size bigint, element bigint")
    return dict(
        split_by_rare_elements(elements, percent).select("node", "component").collect()
    )


@pytest.mark.parametrize("percent", [50, 80])
def test_similar_pairs_share_a_component(spark, percent):
    rng, sets = random.Random(percent), []
    for start in range(0, 30_000, 100):
        choices = range(start, start + rng.randint(2, 25))
        sets += [
            {start, *(n for n in choices if rng.random() < 0.85)} for _ in range(2)
        ]
    similar_pairs = [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(enumerate(sets), 2)
        if 100 * len(left & right) >= percent * len(left | right)
    ]
    components = get_components_by_node(spark, sets, percent)
    assert len(similar_pairs) > 100 and all(
        components[a] == components[b] for a, b in similar_pairs
    )


def test_common_elements_only_connect_sets_with_few_unique_elements(spark, as_if_large):
    """Two sets with 10 unique elements each are exactly at the threshold; 21 puts a set below it."""
    unique_counts = [10, 10, *[21] * 200]
    sets = [
        {*range(-80, 0), *range(100 * n, 100 * n + count)}
        for n, count in enumerate(unique_counts)
    ]
    assert set(get_components_by_node(spark, sets, 80)) == {0, 1}


def test_empty_input_returns_no_components(spark):
    assert get_components_by_node(spark, [], 80) == {}
