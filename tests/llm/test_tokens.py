"""Tests for encoding, decoding, counting and packing against reference tokenizers on full texts."""

import base64
import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import array
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list
from tokenizers import Tokenizer

from forumweave.llm.byte_bpe import ByteVocabulary, decode_ids, encode_texts
from forumweave.llm.corpus import read_corpus_table, read_vocabulary
from forumweave.llm.packing import (
    SequenceConfig,
    assemble_sequences,
    assign_pieces,
    pack_documents,
)
from forumweave.llm.queries import (
    document_token_counts,
    packed_pieces,
    token_round_trip,
)
from forumweave.llm.texts import Texts
from forumweave.llm.token_counts import count_tokens
from tests.llm.corpora import (
    make_corpus,
    sorted_rows,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

# Standard pre-tokenization regex that byte-level tokenizers apply before BPE merges.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranked():
    return ByteVocabulary.from_ranks(read_vocabulary("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def by_ranks():
    lines = map(str.split, read_vocabulary("byte_bpe_50k.tiktoken").splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def load_reference_encoder(name):
    tokenizer = Tokenizer.from_str(read_vocabulary(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def collect_documents(spark, data_dir):
    return (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("  \n\t\x1f\x85\xa0   　'sta1.éàß日🙂"), min_size=1))
def test_segmentation_preserves_token_ids(ranked, by_ranks, texts):
    ids, bounds = ranked.codec().encode(Texts.of(array(texts)))
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == list(
        map(by_ranks, texts)
    )


def test_edge_case_rows_round_trip_with_reference_offsets(spark, ranked, by_ranks):
    documents = with_clashing_columns(make_corpus(spark, edge_case_rows()))
    rows = decode_ids(encode_texts(documents, ranked, offsets=True), ranked).collect()
    reference_tokenizer = Tokenizer.from_str(ranked.definition)
    assert [row[:2] for row in rows] == edge_case_rows()
    for row in rows:
        text = row.text or ""
        assert row.ids == by_ranks(text)
        assert list(map(tuple, row.offsets)) == reference_tokenizer.encode(text).offsets
        assert (row.decoded_text, row.decoded_bytes) == (text, text.encode())
    assert decode_ids(encode_texts(documents.limit(0), ranked), ranked).collect() == []


def test_truncated_characters_and_unknown_ids_are_replaced(spark, ranked, by_ranks):
    truncated_ids = by_ranks("a🙂")[:-1]
    ids_df = spark.createDataFrame(
        [(truncated_ids,), ([64, None, -1, 10**6],), (None,)], "ids array<int>"
    )
    decoded = decode_ids(ids_df, ranked).collect()
    assert [row.decoded_text for row in decoded] == ["a�", "a���", ""]
    assert "a🙂".encode().startswith(decoded[0].decoded_bytes)


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteVocabulary(read_vocabulary("word_bpe_49k.json"))


def test_round_trip_query_matches_reference(spark, sample_data, by_ranks):
    def make_expected_row(doc_id, text):
        ids = by_ranks(text)
        hash_inputs = (" ".join(map(str, ids)), text or "")
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    expected = [
        make_expected_row(*row) for row in collect_documents(spark, sample_data)
    ]
    assert sorted_rows(token_round_trip(spark, sample_data).collect()) == sorted_rows(
        expected
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_for_edge_case_rows_with_low_broadcast_limit(
    spark, as_if_large, name
):
    rng = random.Random(3)
    encode = load_reference_encoder(name)
    rows = [
        *edge_case_rows(),
        *((doc_id, "the " * 9 + random_text(rng, 20)) for doc_id in range(200)),
    ]
    documents = with_clashing_columns(make_corpus(spark, rows))
    counts = count_tokens(documents, read_vocabulary(name), max_broadcast=5)
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in rows
    ]
    assert sorted_rows(counts.collect()) == sorted_rows(expected)


def test_null_id_texts_with_colliding_hashes_are_counted_separately(spark):
    encode = load_reference_encoder("word_bpe_49k.json")
    synthetic_df = spark.range(400_000).selectExpr("md5(string(id)) AS text")
    texts_by_hash = synthetic_df.groupBy(F.hash("text")).agg(
        collect_list("text").alias("texts")
    )
    texts = [
        text
        for row in texts_by_hash.filter("size(texts) > 1").collect()
        for text in row.texts
    ]
    documents = make_corpus(spark, [(None, text) for text in texts])
    counts = count_tokens(documents, read_vocabulary("word_bpe_49k.json")).collect()
    assert texts and sorted(row.n_tokens for row in counts) == sorted(
        map(len, map(encode, texts))
    )


def test_empty_input_returns_no_counts(spark):
    assert (
        count_tokens(
            make_corpus(spark, []), read_vocabulary("word_bpe_49k.json")
        ).collect()
        == []
    )


def test_token_count_query_matches_reference(spark, sample_data):
    encode = load_reference_encoder("word_bpe_49k.json")
    documents = collect_documents(spark, sample_data)
    sizes = [
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in documents
    ]
    actual = document_token_counts(spark, sample_data).collect()
    assert sorted_rows(actual) == sorted_rows((*row, row[2] > 2048) for row in sizes)


@given(st.lists(st.integers(1, 70), min_size=1))
def test_packing_uses_minimum_sequences_without_gaps(sizes):
    sequence_lengths = defaultdict(int)
    packed_positions = []
    pieces = assign_pieces(sizes, SequenceConfig(16))
    for sequence, offset, document, start, length in sorted(pieces):
        assert offset == sequence_lengths[sequence] and 0 < length <= 16 - offset
        sequence_lengths[sequence] += length
        packed_positions += [(document, start + i) for i in range(length)]
    assert sorted(packed_positions) == [
        (n, pos) for n, size in enumerate(sizes) for pos in range(size)
    ]
    assert list(sequence_lengths) == list(range(-(-sum(sizes) // 16)))


def test_packing_prefers_lowest_cost_sequence_over_emptiest():
    pieces = assign_pieces([10, 6, 5, 4], SequenceConfig(16, break_even=1))
    assert [sequence for sequence, *_ in pieces] == [0, 1, 1, 1]


def test_edge_case_rows_are_fully_packed_across_batches(spark):
    vocabulary = ByteVocabulary(read_vocabulary("byte_bpe_50k.json"))
    encode = load_reference_encoder("byte_bpe_50k.json")
    rows = [*edge_case_rows(), *((doc_id, "long " * 500_000) for doc_id in range(3))]
    documents = with_clashing_columns(make_corpus(spark, rows)).coalesce(1)
    pieces = pack_documents(
        documents, vocabulary, 1, SequenceConfig(512), lot_tokens=1000
    )
    sequences = assemble_sequences(pieces).collect()
    assert all(len(row.tokens) == 4 * sum(row.lengths) <= 4 * 512 for row in sequences)
    packed_ids = np.frombuffer(b"".join(row.tokens for row in sequences), "<u4")
    ids_by_text = {text: [*encode(text), 1] for text in {text for _, text in rows}}
    assert np.array_equal(
        np.sort(packed_ids), np.sort(np.concatenate([ids_by_text[t] for _, t in rows]))
    )
    assert pack_documents(documents.limit(0), vocabulary, 1).collect() == []


def test_packing_query_preserves_tokens_and_fills_sequences(spark, sample_data):
    encode = load_reference_encoder("byte_bpe_50k.json")
    ids_by_doc = {
        doc_id: np.array([*encode(text), 1], "<u4")
        for doc_id, text in collect_documents(spark, sample_data)
    }
    pieces = packed_pieces(spark, sample_data).collect()
    packed_counts = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start :][: piece.length].tobytes()
        )
        packed_counts[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.99 * 2048 * len(sequence_lengths)
