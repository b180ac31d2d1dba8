"""Quality filters that reject repetitive texts.

A suffix array over each text's words and its longest-common-prefix (LCP) array give, for every
word, the longest run that starts there and occurs again in the same text. The union of those runs
covers all repeated content, regardless of the period or length of the repetition.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forumweave.llm.batches import Columns, with_computed_columns
from forumweave.llm.texts import (
    Texts,
    Words,
    to_struct_lists,
    segment_ids,
    segment_sums,
)

_IS_SYMBOL_BYTE = np.isin(np.arange(256), list(b"#*$%&|<>"))
_IS_LINE_BYTE = np.arange(256) != ord("\n")
_BASE_WINDOW = 3
_CHUNK_BYTES = 2**19
_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    covered_fraction double, longest_repeat bigint,
    repeated_spans array<struct<first_word: bigint, n_words: bigint>>
"""


def evaluate_repetition(
    documents: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_repeat_words: int = 8,
    max_covered_fraction: float = 0.4,
    max_repeat_words: int = 500,
) -> DataFrame:
    """Add repetition metrics for each full ``text``, plus ``base_failed`` and ``kept`` flags.

    Words are split on ASCII whitespace. The base metrics are ``n_words``, ``word_chars``,
    ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (non-blank duplicates of an earlier line) and
    ``n_repeat_words`` (words in repeated trigrams). A text fails the base rules if it has fewer
    than ``min_words`` words, or more than ``max_repeat_percent`` of them are in repeated trigrams.

    ``repeated_spans`` is the union of all repeats of at least ``min_repeat_words`` words, including
    first occurrences, and ``covered_fraction`` is the fraction of word characters in those spans.
    ``longest_repeat`` is measured in words; occurrences may overlap. A text that passes the base
    rules is kept unless ``covered_fraction`` or ``longest_repeat`` exceeds its threshold.

    Null text is treated as empty: its metrics are 0 and it is not kept. Rows are evaluated
    independently, so ids may be null or duplicated, and empty input produces empty output. Other
    columns are preserved unless an output column overwrites them. No shuffle is required.
    """
    metrics_fn = functools.partial(_compute_metrics, min_repeat_words=min_repeat_words)
    too_short = col("n_words") < min_words
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    coverage_ok = col("covered_fraction") <= max_covered_fraction
    repeat_length_ok = col("longest_repeat") <= max_repeat_words
    return (
        with_computed_columns(
            documents, "text", metrics_fn, _METRICS_SCHEMA, _CHUNK_BYTES
        )
        .withColumn("base_failed", too_short | too_repetitive)
        .withColumn("kept", ~col("base_failed") & coverage_ok & repeat_length_ok)
    )


def _compute_metrics(column: pa.Array, min_repeat_words: int) -> Columns:
    texts = Texts.of(column)
    words = texts.words()
    word_lengths = pc.utf8_length(words.strings).to_numpy()[words.ids]
    word_chars = segment_sums(word_lengths, words.bounds)
    repeat_lengths = _repeat_lengths(words)
    is_repeated = _repeat_mask(repeat_lengths, min_repeat_words)
    longest_repeat = np.zeros(len(column), np.int64)
    np.maximum.at(longest_repeat, segment_ids(words.bounds), repeat_lengths)
    return [
        np.diff(words.bounds),
        word_chars,
        np.diff(
            np.searchsorted(
                np.flatnonzero(_IS_SYMBOL_BYTE.take(texts.data)), texts.bounds
            )
        ),
        _count_duplicate_lines(texts),
        segment_sums(_repeat_mask(repeat_lengths, _BASE_WINDOW), words.bounds),
        segment_sums(word_lengths * is_repeated, words.bounds)
        / np.maximum(word_chars, 1),
        longest_repeat,
        _repeat_spans(is_repeated, words.bounds),
    ]


def _repeat_lengths(words: Words) -> np.ndarray:
    """Return the length of the longest repeat starting at each word (its suffix's maximum LCP).

    Each text gets a disjoint alphabet and a unique sentinel, so all can share one suffix array.
    """
    text_ids = np.arange(len(words.bounds) - 1)
    ends = words.bounds[1:]
    symbols = np.insert(
        (segment_ids(words.bounds) << 32) + words.ids + 1, ends, text_ids << 32
    )
    rank, lcp = _sort_suffixes(symbols)
    return np.delete(np.maximum(lcp[rank], lcp[rank + 1]), ends + text_ids)


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's rank in the suffix array, and each rank's LCP with its predecessor.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied. When a tie
    breaks, the LCP is computed by binary lifting over the ranks from earlier passes.
    """
    size = len(symbols)
    rank = np.empty(size, np.int32)
    lcp = np.zeros(size + 1, np.int64)
    positions = np.arange(size)
    suffixes = np.arange(size)
    keys = symbols
    rank_history: list[np.ndarray] = []
    while len(positions):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_group_start = np.diff(keys[order], prepend=-1) != 0
        if rank_history:
            splits = 1 + np.flatnonzero(
                is_group_start[1:] & (np.diff(rank[suffixes]) == 0)
            )
            left = suffixes[splits - 1]
            right = suffixes[splits]
            prefix_len = np.zeros(len(splits), np.int64)
            for bit, ranks in reversed(list(enumerate(rank_history))):
                prefix_len += (
                    ranks[left + prefix_len] == ranks[right + prefix_len]
                ) * 2**bit
            lcp[positions[splits]] = prefix_len
        rank[suffixes] = np.maximum.accumulate(positions * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = (
            rank[suffixes].astype(np.int64) << 32
            | rank[suffixes + 2 ** len(rank_history)]
        )
        rank_history.append(rank.copy())
    return rank, lcp


def _repeat_mask(lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the words inside a repeat of at least ``min_length`` words."""
    positions = np.arange(len(lengths))
    return (
        np.maximum.accumulate((positions + lengths) * (lengths >= min_length))
        > positions
    )


def _repeat_spans(is_repeated: np.ndarray, bounds: np.ndarray) -> pa.Array:
    positions = np.flatnonzero(is_repeated)
    text_ids = np.searchsorted(bounds, positions, "right") - 1
    span_starts = np.flatnonzero(np.diff(positions + text_ids, prepend=-2) != 1)
    return to_struct_lists(
        np.searchsorted(positions[span_starts], bounds),
        first_word=positions[span_starts] - bounds[text_ids[span_starts]],
        n_words=np.diff(span_starts, append=len(positions)),
    )


def _count_duplicate_lines(texts: Texts) -> np.ndarray:
    lines = texts.words(_IS_LINE_BYTE)
    has_word = ~pc.ascii_is_space(lines.strings).to_numpy(zero_copy_only=False)
    text_ids, line_ids, counts = lines.frequencies()
    return segment_sums(
        (counts - 1) * has_word[line_ids],
        np.searchsorted(text_ids, np.arange(len(texts.bounds))),
    )
