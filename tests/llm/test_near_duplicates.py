"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import random
import re

import numpy as np
import pytest

from forumweave.definitions import definition
from forumweave.llm import hyperminhash, tiles
from forumweave.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from forumweave.llm.queries import near_duplicate_components
from tests.comparing import assert_frames_equal, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    sorted_rows,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def cluster_by_brute_force(texts, threshold_percent):
    shingle_sets = list(map(shingles, texts))
    labels = list(range(len(texts)))
    for a, left in enumerate(shingle_sets):
        for b, right in enumerate(shingle_sets[:a]):
            if left and 100 * len(left & right) >= threshold_percent * len(
                left | right
            ):
                low, high = sorted([labels[a], labels[b]])
                labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def test_components_match_brute_force_for_multi_block_groups(spark, as_if_large):
    rng = random.Random(1)
    original = random_text(rng, 150)
    chain = [random_text(rng, 100)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    threshold_words = random_text(rng, 24).split()
    texts = [
        *(apply_random_edits(rng, original, rng.randrange(6)) for _ in range(120)),
        *chain,
        *(random_text(rng, rng.randrange(12)) for _ in range(30)),
        *(" ".join(threshold_words[:length]) for length in (24, 21, 18)),
        *[
            "Two Words",
            "two\twords ",
            "É b",
            "é b",
            "a a a a a a",
            "a a a a a",
            "a a a a",
        ],
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    config = SimilarityConfig(percent=85, block_sets=16)
    result_df = find_near_duplicates(make_corpus(spark, enumerate(texts)), config)
    assert sorted(map(tuple, result_df.collect())) == cluster_by_brute_force(texts, 85)


@pytest.fixture
def rows_in_tiles(monkeypatch):
    """Record the input row count of each tile comparison pass."""
    counts, original_compare = [], tiles._compare

    def compare_spy(members, matcher):
        counts.append(members.count())
        return original_compare(members, matcher)

    monkeypatch.setattr(tiles, "_compare", compare_spy)
    return counts


def test_large_group_sharing_a_passage_is_split_without_losing_matches(
    spark, rows_in_tiles
):
    rng = random.Random(3)
    passage = random_text(rng, 160)
    texts = [f"{passage} {random_text(rng, rng.randint(20, 40))}" for _ in range(400)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:15]]
    texts += [f"{passage} {random_text(rng, length)}" for length in (9, 10, 12)]
    rng.shuffle(texts)
    config = SimilarityConfig(percent=85, block_sets=8)
    result_df = find_near_duplicates(make_corpus(spark, enumerate(texts)), config)
    assert sorted(map(tuple, result_df.collect())) == cluster_by_brute_force(texts, 85)
    assert rows_in_tiles[-1] < 2 * len(texts)


def test_variants_similar_only_to_original_are_read_about_once(spark, rows_in_tiles):
    rng = random.Random(4)
    original = random_text(rng, 150)
    texts = [*(apply_random_edits(rng, original, 2) for _ in range(200)), original]
    config = SimilarityConfig(percent=85, block_sets=8)
    result_df = find_near_duplicates(make_corpus(spark, enumerate(texts)), config)
    assert sorted(map(tuple, result_df.collect())) == cluster_by_brute_force(texts, 85)
    assert rows_in_tiles[-1] < 2 * len(texts)


def test_sets_too_small_to_match_are_excluded_from_buckets(spark, rows_in_tiles):
    texts = [
        *(f"reply number {i}" for i in range(2000)),
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    result_df = find_near_duplicates(make_corpus(spark, enumerate(texts)))
    assert [tuple(row) for row in result_df.filter("NOT kept").collect()] == [
        (2001, 5, 2000, False)
    ]
    assert rows_in_tiles == [2, 2]


@pytest.mark.parametrize("shared", [0, 10_000])
def test_similarity_estimates_are_corrected_for_hash_collisions(shared):
    rng, estimates = np.random.default_rng(0), []
    for _ in range(200):
        hashes = rng.integers(0, 2**64, 40_000 - shared, np.uint64)
        left, right = hyperminhash.compute_sketches([hashes[:20_000], hashes[-20_000:]])
        estimates += [
            *hyperminhash.estimate_similarity(
                left, 20_000, right[None], np.array([20_000])
            )[0]
        ]
    assert np.mean(estimates) == pytest.approx(
        shared / (40_000 - shared), rel=0.02, abs=2e-4
    )
    assert (min(estimates) < 0) == (shared == 0)


def test_keeps_one_row_per_component_with_edge_case_rows(spark):
    text = random_text(random.Random(2), 100)
    rows = [(None, text), (4, text + " more"), (4, text + " other"), (9, text.upper())]
    documents = with_clashing_columns(make_corpus(spark, edge_case_rows() + rows))
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    actual = [row[:2] for row in deduped_df.collect()]
    assert len(actual) == len(set(edge_case_rows())) + 1
    assert [doc_id for doc_id, _ in set(actual) - set(edge_case_rows())] == [4]


def test_duplicate_rows_and_null_ids_each_produce_one_row(spark):
    result_df = find_near_duplicates(
        make_corpus(spark, [(2, "a"), (2, "a"), (None, "a"), (None, None)])
    )
    expected = [
        (2, 1, 2, True),
        (2, 1, 2, True),
        (None, 1, 2, False),
        (None, 0, None, True),
    ]
    assert sorted_rows(result_df.collect()) == sorted_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_corpus(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_data):
    expected = run_sql(sample_data, definition("near_duplicate_components"))
    assert_frames_equal(near_duplicate_components(spark, sample_data), expected)
