"""Count tokens per document without materializing token ids.

A tokenizer splits text into pre-tokens and encodes each independently. The subword pieces of each
distinct pre-token are therefore counted once, joined to per-document pre-token frequencies and
summed. Frequent pre-tokens use a broadcast join and are aggregated before any shuffle, so the
shuffle join handles only rare pre-tokens and has no hot keys.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from forumweave.llm.batches import Columns, with_computed_columns
from forumweave.llm.memo import SegmentCache
from forumweave.llm.texts import Texts, Words, to_struct_lists
from forumweave.operators.frames import top_per_group
from forumweave.operators.joins import lookup
from forumweave.storage.scratch import materialize

# This byte never occurs in UTF-8, so it is a safe delimiter between pre-tokens.
_SEPARATOR = b"\xff"
_IS_PRE_TOKEN_BYTE = np.arange(256) != _SEPARATOR[0]
_MAX_BROADCAST_TOKEN_LENGTH = 32
_SAMPLE_FRACTION = 0.05
_BUCKET_SIZE = 500
# The hash distinguishes texts with the same id and length; a null id may have many such texts.
_DOCUMENT_KEY = ("doc_id", "text_hash", "n_bytes")


def count_tokens(
    documents: DataFrame, definition: str, *, max_broadcast: int = 300_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row's full ``text``.

    ``definition`` is the JSON of a ``tokenizers`` tokenizer that splits on whitespace. BOS and EOS
    tokens are not added, and a special token appearing in the text counts as one token. At most
    ``max_broadcast`` short pre-tokens are broadcast, chosen by sampling; counts are unaffected.

    Null text is treated as empty. Each input row produces one output row, including duplicates and
    rows with null ids, so empty input produces no rows. Other columns are ignored.
    """
    _load(definition).check_splits_at_spaces()
    texts = documents.select("doc_id", "text")
    frequent = materialize(_frequent_pre_tokens(texts, definition, max_broadcast))

    # Per document: one row with the total for frequent pre-tokens, plus one per rare pre-token.
    partial_counts = materialize(
        pre_token_frequencies(texts, definition)
        .join(broadcast(_with_piece_counts(frequent, definition)), "pre_token", "left")
        .groupBy(
            *_DOCUMENT_KEY, when(isnull("pieces"), col("pre_token")).alias("pre_token")
        )
        .agg(
            F.sum(col("frequency") * coalesce("pieces", lit(1))).alias("amount"),
            count_if("is_first").alias("copies"),
        )
    )
    rare = partial_counts.filter(isnotnull("pre_token"))
    piece_counts = _with_piece_counts(rare.select("pre_token").distinct(), definition)
    all_counts = lookup(rare, piece_counts, "pre_token", row_id="doc_id").unionByName(
        partial_counts.filter(isnull("pre_token")).withColumn("pieces", lit(1))
    )
    totals = all_counts.groupBy(*_DOCUMENT_KEY).agg(
        expr("coalesce(sum(amount * pieces), 0) div sum(copies)").alias("n_tokens"),
        F.sum("copies").cast("int").alias("copies"),
    )
    count_per_row = explode(array_repeat("n_tokens", col("copies")))
    return totals.select("doc_id", "n_bytes", count_per_row.alias("n_tokens"))


def pre_token_frequencies(texts: DataFrame, definition: str) -> DataFrame:
    """Return the ``frequency`` of each ``pre_token`` per text, or one null entry if it has none."""
    with_frequencies = with_computed_columns(
        texts,
        "text",
        lambda column: _load(definition).frequencies(column),
        "listed array<struct<pre_token: string, frequency: bigint>>",
    )
    return (
        with_frequencies.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
            "listed",
        )
        .select(*_DOCUMENT_KEY, posexplode_outer("listed"))
        .select(
            *_DOCUMENT_KEY, "col.*", (coalesce("pos", lit(0)) == 0).alias("is_first")
        )
    )


def _frequent_pre_tokens(texts: DataFrame, definition: str, limit: int) -> DataFrame:
    """Pick up to ``limit`` short, frequent pre-tokens, ranked per hash bucket for parallelism."""
    counts = (
        pre_token_frequencies(texts.sample(_SAMPLE_FRACTION, 0), definition)
        .filter(octet_length("pre_token") <= _MAX_BROADCAST_TOKEN_LENGTH)
        .groupBy("pre_token")
        .count()
        .withColumn(
            "lot", pmod(xxhash64("pre_token"), lit(max(1, limit // _BUCKET_SIZE)))
        )
    )
    top = top_per_group(
        counts, ["lot"], [desc("count"), "pre_token"], min(limit, _BUCKET_SIZE)
    )
    return top.select("pre_token")


def _with_piece_counts(pre_tokens: DataFrame, definition: str) -> DataFrame:
    return with_computed_columns(
        pre_tokens,
        "pre_token",
        lambda column: _load(definition).pieces(column),
        "pieces int",
    )


class _TokenizerStages:
    """Run a tokenizer's two stages separately: pre-tokenization and subword encoding."""

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if any(
            t.normalized or t.single_word or t.lstrip or t.rstrip for t in added_tokens
        ):
            raise ValueError("added tokens must be matched as they are written")
        if tokenizer.pre_tokenizer is None:
            raise ValueError("the tokenizer makes no pre-tokens")
        self._special = {token.content for token in added_tokens}
        longest_first = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._model = tokenizer.model
        self._segment_pre_tokens = SegmentCache(self._split_segments)

    def check_splits_at_spaces(self) -> None:
        segments = ["One.", "\n\ntwo", " three,", "  4", "\tfive", " "]
        per_segment = [
            pre_token for segment in segments for pre_token in self._pre_tokens(segment)
        ]
        if per_segment != self._pre_tokens("".join(segments)):
            raise ValueError("the tokenizer's pre-tokens reach across white space")

    def frequencies(self, column: pa.Array) -> Columns:
        segments = Texts.of(column).segments()
        parts = Texts.of(self._segment_pre_tokens(segments.vocabulary)).words(
            _IS_PRE_TOKEN_BYTE
        )
        ordered_ids = pa.LargeListArray.from_arrays(parts.bounds, parts.ids).take(
            segments.ids
        )
        bounds = ordered_ids.offsets.to_numpy()[segments.bounds]
        pre_tokens = Words(ordered_ids.values.to_numpy(), bounds, parts.vocabulary)
        text_indices, ids, counts = pre_tokens.frequencies()
        offsets = np.searchsorted(text_indices, np.arange(len(bounds)))
        return [
            to_struct_lists(
                offsets, pre_token=parts.strings.take(ids), frequency=counts
            )
        ]

    def pieces(self, column: pa.Array) -> Columns:
        encode = self._model.tokenize
        return [
            [
                1 if word in self._special else len(encode(word))
                for word in column.to_pylist()
            ]
        ]

    def _split_segments(self, segments: pa.LargeStringArray) -> pa.LargeBinaryArray:
        pre_tokenized = map(self._pre_tokens, segments.to_numpy(zero_copy_only=False))
        return pa.array(list(map(_SEPARATOR.join, pre_tokenized)), pa.large_binary())

    def _pre_tokens(self, segment: str) -> list[bytes]:
        tokens = []
        for part in self._special_pattern.split(segment):
            if part in self._special:
                tokens.append(part.encode())
            else:
                tokens += [
                    pre_token.encode()
                    for pre_token, _ in self._split(self._normalize(part))
                ]
        return tokens


@functools.lru_cache(maxsize=1)
def _load(definition: str) -> _TokenizerStages:
    return _TokenizerStages(definition)
