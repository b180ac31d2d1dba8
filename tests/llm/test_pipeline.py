"""Tests for each corpus pipeline stage and for propagation of its output downstream."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from forumweave.storage.scratch import materialize
from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


def make_synthetic_corpus(spark):
    rng = random.Random(1)
    clean_texts = [random_text(rng, 200) for _ in range(4)]
    passage = random_text(rng, 60)
    texts = [
        f"{clean_texts[0]}\n{passage}",
        f"{passage}\n{clean_texts[1]}",
        clean_texts[2],
        clean_texts[3],
        "buy now " * 100,
        " ".join(map(str, range(100))),
        clean_texts[2],
        f"{clean_texts[3]} again",
    ]
    rows = [
        (doc_id, text, "xx" if doc_id else None, None, len(text))
        for doc_id, text in enumerate(texts)
    ]
    return (
        make_corpus(spark, rows, "lang string, source string, n_chars bigint"),
        clean_texts,
    )


def test_each_stage_drops_expected_documents(spark):
    docs, clean_texts = make_synthetic_corpus(spark)
    schema, dropped_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, ""))
        assert docs.dtypes == schema
        dropped_ids.append(
            [row.doc_id for row in input_df.join(docs, "doc_id", "left_anti").collect()]
        )
    assert dropped_ids == [[4], [5], [6], [7]]
    assert docs.filter("doc_id = 1").first() == (
        1,
        clean_texts[1],
        "xx",
        None,
        len(clean_texts[1]),
    )


def test_run_packs_documents_that_pass_all_stages(spark, tmp_path):
    make_synthetic_corpus(spark)[0].write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in pieces} == {0, 1, 2, 3}


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [("quality_rules", 5), ("language_id", 10), ("line_dedup", 16), ("near_dedup", 15)],
)
def test_stages_handle_edge_case_rows_and_preserve_clashing_columns(
    spark, name, rows_left
):
    docs = with_clashing_columns(make_corpus(spark, edge_case_rows())).withColumn(
        "lang", lit("xx")
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    output_rows = stage(spark, docs, "").collect()
    assert len(output_rows) == rows_left and set(output_rows) <= set(docs.collect())


def test_packing_stage_preserves_all_tokens_of_edge_case_rows(spark):
    docs = with_clashing_columns(make_corpus(spark, edge_case_rows()))
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        doc_id for doc_id, _ in edge_case_rows()
    )
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in first_pieces
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    make_synthetic_corpus(spark)[0].limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_language_filter_keeps_all_documents_when_none_are_labelled(spark):
    docs = make_corpus(spark, [(1, "some words", None)], "lang string")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 1
