"""Tests for the quality rules against brute-force repetition detection."""

import random
import re

import pytest

from forumweave.definitions import definition
from forumweave.llm.__main__ import main
from forumweave.llm.repetition import evaluate_repetition
from tests.comparing import assert_frames_equal, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def repeat_lengths(words):
    def common_prefix_length(left, right):
        pairs = list(zip(words[left:], words[right:]))
        return next((n for n, (a, b) in enumerate(pairs) if a != b), len(pairs))

    positions = range(len(words))
    return [
        max((common_prefix_length(i, j) for j in positions if j != i), default=0)
        for i in positions
    ]


def covered_positions(lengths, min_length):
    return {
        i + offset
        for i, n in enumerate(lengths)
        if n >= min_length
        for offset in range(n)
    }


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "bé ", "c\n", "\n", "# "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, "a " * 67, "a b c " * 20]
    result_df = evaluate_repetition(
        make_corpus(spark, enumerate(texts)), min_repeat_words=4
    )
    for row in result_df.collect():
        text = row.text or ""
        words = re.findall(WORD_PATTERN, text)
        lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
        lengths = repeat_lengths(words)
        positions = sorted(covered_positions(lengths, 4))
        assert (row.n_words, row.word_chars) == (len(words), len("".join(words)))
        assert row.n_symbols == len(re.findall("[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(covered_positions(lengths, 3))
        assert row.longest_repeat == max(lengths, default=0)
        assert [
            start + i for start, n in row.repeated_spans for i in range(n)
        ] == positions
        expected_fraction = sum(len(words[pos]) for pos in positions) / max(
            row.word_chars, 1
        )
        assert row.covered_fraction == pytest.approx(expected_fraction)


def test_each_threshold_rejects_independently(spark):
    rng = random.Random(2)
    texts = [
        random_text(rng, 50),
        random_text(rng, 49),
        f"{random_text(rng, 30)} " * 2,
        f"{random_text(rng, 22)} " * 2 + random_text(rng, 52),
        f"{random_text(rng, 501)} " * 2 + random_text(rng, 4000),
        "again " * 200_000,
    ]
    results = (
        evaluate_repetition(make_corpus(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.base_failed for row in results] == [
        False,
        True,
        True,
        False,
        False,
        True,
    ]
    assert [row.kept for row in results] == [True, False, False, False, False, False]
    assert results[-1].longest_repeat == 199_999


def test_handles_edge_case_rows_and_clashing_columns(spark):
    documents = with_clashing_columns(make_corpus(spark, edge_case_rows()))
    results = evaluate_repetition(documents).collect()
    assert [row[:2] for row in results] == edge_case_rows()
    assert all(
        row.kept == (row.n_words >= 50) and row.score == "theirs" for row in results
    )
    assert evaluate_repetition(documents.limit(0)).collect() == []


def test_cli_output_matches_reference_sql(spark, sample_data, tmp_path):
    output_path = str(tmp_path / "verdicts")
    main(["repetition_verdicts", sample_data, output_path])
    expected = run_sql(sample_data, definition("base_quality_measures"))
    assert_frames_equal(
        spark.read.parquet(output_path).select(*expected.schema.names), expected
    )
