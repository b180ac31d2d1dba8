"""Byte-level BPE encoding and decoding with the ``tokenizers`` library, over Arrow batches.

A byte-level vocabulary maps each byte to a printable character. Texts are split into segments at
boundaries no token can cross, the library encodes each distinct segment once, and Arrow reassembles
the ids in order. Decoding inverts the byte mapping and concatenates the token bytes before reading
them as UTF-8, since a character may span several tokens.
"""

from __future__ import annotations

import base64
import functools
import itertools
import json
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from forumweave.llm.batches import Columns, with_computed_columns
from forumweave.llm.memo import SegmentCache
from forumweave.llm.texts import Texts, lengths_to_bounds, to_struct_lists, segment_ids

# Encoding needs about 20 bytes of working memory per byte of text.
ENCODE_BATCH_SIZE = 2**20

# Batch segments because the tokenizer's per-input overhead is about the cost of encoding a word.
_SEGMENTS_PER_INPUT = 256
_CACHE_BYTES = 2**24
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


def byte_characters() -> list[str]:
    """Map each byte to its Latin-1 character if visible, else the next code point from U+0100."""
    fallbacks = map(chr, itertools.count(256))
    latin1 = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(fallbacks)
        for char in latin1
    ]


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level BPE tokenizer, stored as a JSON ``definition`` in the ``tokenizers`` format.

    It must pre-tokenize with the standard pattern (contractions, letters, digits, other characters
    and whitespace, each with one leading space) and must not otherwise modify the text. Every byte
    must have a token.
    """

    definition: str

    def __post_init__(self) -> None:
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        consumes_whitespace = any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
        if (
            not is_standard
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or consumes_whitespace
        ):
            raise ValueError(
                "not a plain byte-level tokenizer with the usual split pattern"
            )
        if not config["model"]["vocab"].keys() >= set(byte_characters()):
            raise ValueError("the vocabulary lacks some bytes")

    @classmethod
    def from_ranks(cls, ranks_text: str) -> ByteVocabulary:
        """Parse one Base64 token and rank per line, ordering merges by the merged token's rank."""
        byte_to_char = dict(enumerate(byte_characters()))
        ranks = {
            base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
            for token, rank in map(str.split, ranks_text.splitlines())
        }
        merges = [
            (token[:split_at], token[split_at:])
            for token in sorted(ranks, key=ranks.get)
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer.to_str())

    def codec(self) -> Codec:
        """Return the loaded tokenizer, cached per worker across tasks."""
        return _load(self.definition)


class Codec:
    """Encodes and decodes chunks. The ids of text ``i`` are ``ids[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, definition: str) -> None:
        # A task has one core, and each additional thread would keep its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._segment_ids = SegmentCache(self._encode_segments, _CACHE_BYTES)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's bounds within them."""
        segments = texts.segments()
        packed = Texts.of(self._segment_ids(segments.vocabulary).take(segments.ids))
        return packed.data.view(np.int32), packed.bounds[segments.bounds] // 4

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> Texts:
        tokens = self._tokens(ids)
        return Texts(tokens.data, tokens.bounds[bounds])

    def offsets(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Return each token's character span, including characters it only partially covers."""
        tokens = self._tokens(ids)
        char_offsets = lengths_to_bounds(tokens.data & 0xC0 != 0x80)
        text_start = char_offsets[tokens.bounds[bounds]][segment_ids(bounds)]
        start = char_offsets[tokens.bounds[:-1] + 1] - 1 - text_start
        return to_struct_lists(
            bounds, start=start, end=char_offsets[tokens.bounds[1:]] - text_start
        )

    def _encode_segments(self, strings: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Return each segment's ids as bytes, using token byte lengths to recover boundaries."""
        segments, id_chunks = Texts.of(strings), []
        for text in segments.joined(_SEGMENTS_PER_INPUT).to_arrow().to_pylist():
            encoded = self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )
            id_chunks.append(np.array(encoded[0].ids, np.int32))
        ids = np.concatenate(id_chunks)
        bounds = np.searchsorted(self._tokens(ids).bounds, segments.bounds)
        return Texts(ids.view(np.uint8), ids.itemsize * bounds).to_arrow()

    def _tokens(self, ids: np.ndarray) -> Texts:
        unk_id = len(self._token_bytes) - 1
        return Texts.of(
            self._token_bytes.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )

    @functools.cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup table from token id to bytes, with a final entry for unknown ids."""
        char_to_byte = {char: byte for byte, char in enumerate(byte_characters())}
        vocab = self._tokenizer.get_vocab(with_added_tokens=False)
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            id_to_bytes[token_id] = token.content.encode()
        table = [
            id_to_bytes.get(token_id, _REPLACEMENT)
            for token_id in range(max(id_to_bytes) + 2)
        ]
        return pa.array(table, pa.large_binary())


@functools.lru_cache(maxsize=1)
def _load(definition: str) -> Codec:
    return Codec(definition)


def encode_texts(
    documents: DataFrame,
    vocabulary: ByteVocabulary,
    *,
    offsets: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, without truncation or BOS/EOS tokens.

    With ``offsets``, also add each token's character span ``[start, end)``. With ``round_trip``,
    decode the ids in the same task and add ``decoded_bytes``.

    Null text is treated as empty and yields no tokens. Rows are encoded independently, so document
    ids may be null or duplicated, and an empty input yields no rows. Existing columns are preserved
    unless an output column has the same name. No shuffle is required.
    """

    def encode(column: pa.Array) -> Columns:
        codec = vocabulary.codec()
        ids, bounds = codec.encode(Texts.of(column))
        results = [pa.LargeListArray.from_arrays(bounds, ids)]
        if offsets:
            results.append(codec.offsets(ids, bounds))
        if round_trip:
            results.append(codec.decode(ids, bounds).to_arrow())
        return results

    fields = ["ids array<int>"]
    if offsets:
        fields.append("offsets array<struct<start: int, end: int>>")
    if round_trip:
        fields.append("decoded_bytes binary")
    return with_computed_columns(
        documents, "text", encode, ", ".join(fields), ENCODE_BATCH_SIZE
    )


def decode_ids(df: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Decode the ``ids`` column, adding the exact ``decoded_bytes`` and their ``decoded_text``.

    A null list is treated as empty. Null or unknown ids become U+FFFD, as do incomplete UTF-8
    sequences (in ``decoded_text`` only). Other columns are handled as in ``encode_texts``.
    """

    def decode(column: pa.Array) -> Columns:
        bounds = lengths_to_bounds(pc.list_value_length(column).fill_null(0).to_numpy())
        ids = column.flatten().fill_null(-1).to_numpy()
        return [vocabulary.codec().decode(ids, bounds).to_arrow()]

    decoded = with_computed_columns(df, "ids", decode, "decoded_bytes binary")
    text = make_valid_utf8(col("decoded_bytes").cast("string"))
    return decoded.withColumn("decoded_text", text)
