"""Tests for nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest

from forumweave.llm.corpus import read_corpus_table
from forumweave.llm.neighbours import (
    build_index,
    recall,
    brute_force_search,
    search_index,
)
from forumweave.llm.pruned_graph import NO_NODE, GraphConfig, robust_prune
from forumweave.llm.queries import nearest_neighbours
from forumweave.operators.frames import local_table
from tests.llm.corpora import with_clashing_columns


def make_embeddings_df(spark, rows):
    return local_table(spark, rows, "vec_id bigint, embedding array<float>")


def top_k_by_brute_force(vectors, k):
    matrix = np.asarray(vectors, float)
    for query_id in range(0, len(matrix), 20):
        scores = (matrix * matrix[query_id]).sum(1)
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        yield from ((query_id, rank, vec_id) for rank, vec_id in enumerate(top_ids, 1))


def test_pruning_prefers_diverse_directions_over_nearer_points():
    angles = np.radians([0, 10, 11, 12, -40, 90])
    points = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    node = np.array([0])
    candidates = np.array([[3, 1, 0, 2, NO_NODE, 4, 1, 5]])

    def prune_edges(relaxation):
        return robust_prune(points, node, candidates, GraphConfig(3, 8, relaxation))[
            0
        ].tolist()

    assert (prune_edges(1.0), prune_edges(1.2)) == ([1, 4, NO_NODE], [1, 4, 5])


@pytest.mark.parametrize("kind", ["uniform", "clustered", "uneven_lengths"])
def test_recall_across_multiple_shards(spark, kind):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 48))
    if kind == "clustered":
        vectors = vectors[rng.integers(0, 12, 3000)] + 0.05 * vectors
        vectors[::3] = vectors[0]
    if kind == "uneven_lengths":
        vectors *= rng.lognormal(0, 0.5, (3000, 1))
    vectors = vectors.astype(np.float32)
    embeddings = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings, shard_size=1000)
    queries = embeddings.filter("vec_id % 20 = 0")

    exact_df = brute_force_search(index, queries, 10)
    assert sorted(row[:3] for row in exact_df.collect()) == list(
        top_k_by_brute_force(vectors, 10)
    )
    assert recall(search_index(index, queries, 10, block_size=100), exact_df) >= 0.95


def test_handles_edge_case_rows_and_clashing_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (3, [2.0]),
        (2, [0.0, 2.0]),
        (2, [-1.0, 0.0]),
    ]
    rows += [(1, [-3.0, 0.0, 9.0]), (None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)]
    embeddings = with_clashing_columns(make_embeddings_df(spark, rows))
    result_df = search_index(
        build_index(embeddings), embeddings.filter("vec_id NOT IN (1, 2, 3)"), 20
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -3.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert (
        search_index(
            build_index(make_embeddings_df(spark, rows)),
            make_embeddings_df(spark, rows),
            5,
        ).collect()
        == []
    )


def test_query_has_high_recall_and_exact_scores(spark, sample_data):
    embedding_rows = (
        read_corpus_table(spark, sample_data, "embeddings").orderBy("vec_id").collect()
    )
    vectors = np.array([row.embedding for row in embedding_rows])
    actual = nearest_neighbours(spark, sample_data).collect()
    expected = {
        (query_id, vec_id) for query_id, _, vec_id in top_k_by_brute_force(vectors, 20)
    }
    assert len(actual) == len(expected)
    assert sum((row.query_id, row.vec_id) in expected for row in actual) >= 0.98 * len(
        expected
    )
    exact_scores = [vectors[row.query_id] @ vectors[row.vec_id] for row in actual]
    assert [row.score for row in actual] == pytest.approx(exact_scores, abs=1e-14)
