"""Tests for graph algorithms on pathological topologies."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from forumweave.graphs.subjects import detect_tag_communities, tag_communities
from forumweave.operators.frames import local_table
from forumweave.operators.graph import connected_components, resolve_chains, page_rank
from tests.building import make_dataframe, make_question
from tests.comparing import reference_rows, collect_sorted

EDGE_SCHEMA = "source bigint, target bigint"


def to_component_sets(node_labels):
    components = defaultdict(set)
    for node, label in node_labels:
        components[label].add(node)
    return {frozenset(nodes) for nodes in components.values()}


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(1000), 300)
    edges = [*itertools.pairwise(chain), *((leaf, 2000) for leaf in range(2001, 2200))]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-3, -1), (-9, -9)]
    actual = connected_components(local_table(spark, edges, EDGE_SCHEMA)).collect()
    assert to_component_sets(actual) == set(
        map(frozenset, [chain, range(2000, 2200), [-1, -2, -3]])
    )


def test_resolve_chains_returns_terminal_node_or_null_for_cycles(spark):
    chain = [(node, node + 1) for node in range(130)]
    cyclic_chain = [(node, node + 1) for node in range(1000, 1300)] + [(1300, 1297)]
    resolved_df = resolve_chains(local_table(spark, chain + cyclic_chain, EDGE_SCHEMA))
    acyclic_rows = [(node, 130, 130 - node) for node, _ in chain]
    assert collect_sorted(resolved_df) == acyclic_rows + [
        (node, None, None) for node, _ in cyclic_chain
    ]


def test_page_rank_matches_power_iteration(spark):
    rng, num_nodes = np.random.default_rng(2), 30
    weights = rng.integers(1, 9, (num_nodes, num_nodes)) * (
        rng.random((num_nodes, num_nodes)) < 0.1
    )
    weights[0], weights[20:] = 1, 0
    row_sums = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        row_sums > 0, weights / np.maximum(row_sums, 1), 1 / num_nodes
    )
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(7):
        expected = 0.3 / num_nodes + 0.7 * expected @ transition_matrix

    edges = [
        (src, dst, weights[src, dst]) for src, dst in np.argwhere(weights).tolist()
    ]
    ranks_df = page_rank(
        local_table(spark, edges, f"{EDGE_SCHEMA}, weight bigint"),
        iterations=7,
        damping=0.7,
    )
    assert [rank for *_, rank in collect_sorted(ranks_df)] == pytest.approx(
        expected, rel=1e-12
    )


def test_recovers_planted_communities_regardless_of_row_order_and_plan(spark, request):
    tag_strings = ["|a1|a2|a3|a4|", "|b1|b2|b3|b4|", "|c1|c2|c3|"] * 3
    tag_strings += ["|a1|b1|", "|b2|c1|", "|x| |y|x|", "|alone|", None]
    posts = [make_question(post_id, tags) for post_id, tags in enumerate(tag_strings)]
    actual = collect_sorted(
        detect_tag_communities(make_dataframe(spark, "posts", posts))
    )
    assert {tag: community for tag, _, community in actual} == {
        **{
            tag: f"{tag[0]}1"
            for tags in tag_strings[:3]
            for tag in tags.strip("|").split("|")
        },
        "x": "x",
        "y": "x",
    }
    request.getfixturevalue("as_if_large")
    assert (
        collect_sorted(
            detect_tag_communities(
                make_dataframe(spark, "posts", posts[::-1]).repartition(3)
            )
        )
        == actual
    )


def test_sample_data_communities_meet_modularity_threshold(spark, sample_data):
    actual = tag_communities(spark, sample_data).collect()
    labels = {row.tag: row.community for row in actual}
    strength = Counter()
    internal_weight = 0
    volumes = Counter()
    for edge in reference_rows(sample_data, "tag_cooccurrence"):
        for tag in edge["tag1"], edge["tag2"]:
            strength[tag] += edge["questions"]
            volumes[labels[tag]] += edge["questions"]
        internal_weight += (
            2 * edge["questions"] * (labels[edge["tag1"]] == labels[edge["tag2"]])
        )
    assert {row.tag: row.strength for row in actual} == strength
    total = strength.total()
    assert (
        internal_weight / total
        - sum((volume / total) ** 2 for volume in volumes.values())
        >= 0.3
    )
