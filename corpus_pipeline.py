"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns. ``run`` checkpoints each stage's output to
Parquet, so losing an executor never triggers recomputation of an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from forumweave.llm.corpus import read_corpus_table
from forumweave.llm.language import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from forumweave.llm.line_dedup import remove_repeated_lines
from forumweave.llm.near_duplicates import drop_near_duplicates
from forumweave.llm.queries import pack_for_training
from forumweave.llm.repetition import evaluate_repetition
from forumweave.storage.scratch import scratch_scope
from forumweave.storage.store import TableStore

MIN_LANGUAGE_SCORE = 0.5


def keep_varied_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are repetitive or too short, including null and empty texts."""
    return evaluate_repetition(_to_operator_input(docs)).filter("kept").select("row.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the languages found in the ``lang`` column.

    Texts that are null or contain no letters are dropped. Documents with a null ``lang`` are still
    classified. If every ``lang`` is null, there are no training labels and all documents are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return (
        identify_languages(_to_operator_input(docs), model)
        .filter(is_known)
        .select("row.*")
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left blank.

    ``n_chars`` is recomputed for modified texts. Documents with no lines removed are unchanged.
    """
    is_unchanged = col("n_lines_removed") == 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        remove_repeated_lines(_to_operator_input(docs))
        .filter(is_unchanged | col("text").rlike(r"\S"))
        .select(when(is_unchanged, col("row")).otherwise(row).alias("row"))
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its tokens and position in a training sequence."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", keep_varied_texts),
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on a corpus directory's ``documents`` table and return the packed chunks.

    Each stage writes a table of the same name to ``output_dir``, which defaults to scratch space.
    """
    store = TableStore(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = store.write(name, stage(spark, docs, sf_dir))
    return docs


def _to_operator_input(docs: DataFrame) -> DataFrame:
    """Select operator inputs, nesting the original ``row`` so outputs cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
