"""Queries that run each operator on a corpus directory with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from forumweave.llm.byte_bpe import ByteVocabulary, encode_texts
from forumweave.llm.corpus import assign_fold, read_corpus_table, read_vocabulary
from forumweave.llm.language import identify_languages, train_language_model
from forumweave.llm.licenses import scan_licenses
from forumweave.llm.line_dedup import remove_repeated_lines
from forumweave.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from forumweave.llm.neighbours import build_index, search_index
from forumweave.llm.packing import SequenceConfig, pack_documents
from forumweave.llm.repetition import evaluate_repetition
from forumweave.llm.token_counts import count_tokens
from forumweave.llm.toxicity import score_toxicity, toxic_fraction, train_toxicity_model

CONTEXT_LENGTH = 2048
END_OF_DOCUMENT = 1


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and report the removed runs."""
    deduplicated_df = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select("doc_id", "text", "n_lines_removed", "removed_runs")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the matching paragraphs."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with one of five folds ``held_out`` from training.

    The class prior is the toxic fraction of the labelled training documents, deduplicated by text.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold(5).eqNullSafe(0)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    prior = toxic_fraction(documents, labels)
    model = train_toxicity_model(
        documents.filter(~held_out), labels.filter("toxic = 1"), prior
    )
    predicted = (col("score") >= 0.5).cast("int")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with one of three folds ``held_out`` from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold(3).eqNullSafe(1)
    predictions_df = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded bytes."""
    vocabulary = ByteVocabulary.from_ranks(
        read_vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    documents = read_corpus_table(spark, data_dir, "documents")
    return encode_texts(documents, vocabulary, round_trip=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    tokenizer_json = read_vocabulary("word_bpe_49k.json", tokenizer_dir)
    counts_df = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_json
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_LENGTH)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over five-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(documents, SimilarityConfig(percent=85))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum."""
    pieces = pack_for_training(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pieces.drop("tokens")


def pack_for_training(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``documents`` into context-length sequences and add ``ids_crc32`` to each piece."""
    vocabulary = ByteVocabulary(read_vocabulary("byte_bpe_50k.json", tokenizer_dir))
    pieces = pack_documents(
        documents, vocabulary, END_OF_DOCUMENT, SequenceConfig(CONTEXT_LENGTH)
    )
    piece_cols = ["doc_id", "start", "length", crc32("tokens").alias("ids_crc32")]
    return pieces.select(
        *piece_cols, "doc_tokens", "sequence_id", "offset", "cost", "tokens"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each ``vec_id`` divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), 20
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    metrics_df = evaluate_repetition(read_corpus_table(spark, data_dir, "documents"))
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    repeat_cols = ["covered_fraction", "longest_repeat", "repeated_spans"]
    return metrics_df.select("doc_id", *base_cols, "kept", *repeat_cols)
