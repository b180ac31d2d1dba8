"""Tests for the suffix array and line deduplication against brute-force references."""

import itertools
import os
import random

import pytest
from pyspark.sql.functions import collect_list, struct

from forumweave.llm.line_dedup import remove_repeated_lines
from forumweave.llm.suffix_array import build_suffix_array
from forumweave.operators.frames import local_table
from tests.llm.corpora import (
    make_corpus,
    sorted_rows,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


def dedup_by_brute_force(texts, min_chars):
    """Yield (text, removed indices) after dropping repeated line runs of at least `min_chars`."""
    seen = set()
    for text in texts:
        lines, removed = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = "\n".join(lines[start:end]) + "\n"
                if len(run) >= min_chars and run in seen:
                    removed.update(range(start, end))
                seen.add(run)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        yield deduped_text, sorted(removed)


def test_suffix_ranks_and_lcp_match_naive_sort(spark):
    rng = random.Random(1)
    sequences = [
        [7] * 13,
        *(rng.choices([-1, 7], k=rng.randint(1, 13)) for _ in range(30)),
    ]
    rows = [
        (n, *indexed_symbol)
        for n, seq in enumerate(sequences)
        for indexed_symbol in enumerate(seq)
    ]
    symbols = local_table(spark, rows, "sequence int, index int, symbol bigint")
    start_positions = collect_list(struct("sequence", "index"))
    entries = sorted(
        build_suffix_array(symbols, ["sequence"], start_positions, 1).collect()
    )

    suffixes = sorted(seq[index:] for seq in sequences for index in range(len(seq)))
    distinct = [suffix for suffix, _ in itertools.groupby(suffixes)]
    assert [
        sequences[n][index:] for entry in entries for n, index in entry.summary
    ] == suffixes
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([[], *distinct], distinct)
    ]
    assert [entry.lcp for entry in entries] == expected_lcp


@pytest.mark.parametrize(
    ("min_chars", "doublings", "size"),
    [(14, 2, "as_if_large"), (40, 4, "spark"), (1, 6, "spark")],
)
def test_removed_lines_match_brute_force(spark, request, min_chars, doublings, size):
    request.getfixturevalue(size)
    rng = random.Random(min_chars)

    def random_line():
        return rng.choice(
            ["", "}", "}", "end", "a longer line", f"rare {rng.randrange(200)}"]
        )

    texts = [
        "\n".join(random_line() for _ in range(rng.randint(1, 25))) for _ in range(60)
    ]
    texts += [*texts[:5], texts[7] + "\n" + texts[8], "}\n" * 50]
    documents = make_corpus(spark, reversed(list(enumerate(texts))))
    deduped_df = remove_repeated_lines(
        documents, min_chars=min_chars, doublings_per_sort=doublings
    )
    actual = [
        (
            row.text,
            [start + offset for start, n in row.removed_runs for offset in range(n)],
        )
        for row in sorted(deduped_df.collect())
    ]
    assert actual == list(dedup_by_brute_force(texts, min_chars))


def test_handles_edge_case_rows_and_clashing_columns(spark):
    passage = random_text(random.Random(2), 60)
    duplicate = (7, f"top\n{passage}\nOK")
    rows = [
        *edge_case_rows(),
        (None, f"{passage}\nfirst\nOK"),
        duplicate,
        duplicate,
        (8, passage),
    ]
    deduped_df = remove_repeated_lines(with_clashing_columns(make_corpus(spark, rows)))
    expected = [
        *((*row, 0) for row in rows[:-3]),
        (7, "top\nOK", 1),
        (7, "top\nOK", 1),
        (8, "", 1),
    ]
    actual = deduped_df.select(
        "doc_id", "text", "n_lines_removed", "runs", "document"
    ).collect()
    assert sorted_rows(actual) == sorted_rows(
        (*row, "theirs", "theirs") for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_corpus(spark, [])).collect() == []
