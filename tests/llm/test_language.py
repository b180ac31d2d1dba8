"""Tests for language identification: gradient checks and accuracy on held-out documents."""

import random

import numpy as np
import pytest
import regex
from pyspark.sql.functions import expr

from forumweave.llm.corpus import read_corpus_table
from forumweave.llm.gru import PADDING, ByteGru
from forumweave.llm.language import identify_languages, train_language_model
from forumweave.llm.queries import document_languages
from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

# Synthetic languages: the first two differ only in letter order; the third uses another script.
SYLLABLES = {"ab": "abc def gh", "ba": "cba fed hg", "zz": "жи ши ко"}


def make_labelled_documents(seed, docs_per_language):
    rng = random.Random(seed)
    labels = list(SYLLABLES) * docs_per_language
    return [
        (doc_id, random_text(rng, 30, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "xx"), (1, "123", "xx"), (2, "words", None)]
    return train_language_model(
        make_corpus(spark, make_labelled_documents(1, 20) + invalid_rows, "lang string")
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(*(array.astype(float) for array in ByteGru.initial(3, 2, rng)))
    windows = rng.integers(0, 3, (6, 4))
    labels = np.array([0, 1, 1, 0])
    windows[4:, 1] = PADDING

    def compute_loss(weights):
        true_class_probs = ByteGru(*weights).label(windows)[:, labels, np.arange(4)]
        return -np.log(true_class_probs[windows != PADDING]).mean()

    for index, gradient in enumerate(network.gradients(windows, labels)):
        step = 1e-6 * rng.normal(size=gradient.shape)
        w_plus, w_minus = list(network), list(network)
        w_plus[index], w_minus[index] = network[index] + step, network[index] - step
        assert (compute_loss(w_plus) - compute_loss(w_minus)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_classifies_unseen_texts_by_letter_order(spark, model):
    rows = identify_languages(
        make_corpus(spark, make_labelled_documents(2, 20), "lang string"), model
    ).collect()
    assert model.languages == tuple(SYLLABLES)
    assert all(row.lang_pred == row.lang and row.score > 0.8 for row in rows)


def test_mixed_language_score_and_spans_cover_full_text(spark, model):
    rng = random.Random(3)
    ab_text = random_text(rng, 1000, SYLLABLES["ab"])
    ba_text = random_text(rng, 3000, SYLLABLES["ba"])
    row = identify_languages(
        make_corpus(spark, [(1, ab_text + ba_text)]), model, spans=True
    ).first()
    assert (row.lang_pred, row.score) == ("ba", pytest.approx(0.75, abs=0.05))
    assert sum(span.n_bytes for span in row.lang_spans) == len(ab_text + ba_text)
    ab_bytes = sum(span.n_bytes for span in row.lang_spans if span.lang == "ab")
    assert ab_bytes == pytest.approx(len(ab_text), rel=0.05)


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    documents = with_clashing_columns(make_corpus(spark, edge_case_rows()))
    rows = identify_languages(documents, model, spans=True).collect()
    assert [row[:2] for row in rows] == edge_case_rows()
    for row in rows:
        if regex.search(r"\p{L}", row.text or ""):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.lang_spans) == ("und", 0, [])
    assert identify_languages(documents.limit(0), model).collect() == []


def test_predicts_undetermined_without_training_data(spark):
    untrained_model = train_language_model(make_corpus(spark, [], "lang string"))
    assert identify_languages(
        make_corpus(spark, [(1, "abc")]), untrained_model
    ).first()[2:] == ("und", 0)


def test_held_out_accuracy(spark, sample_data):
    documents = read_corpus_table(spark, sample_data, "documents")
    held_out = (
        document_languages(spark, sample_data)
        .filter("held_out")
        .join(documents, "doc_id")
    )
    assert held_out.agg(expr("avg(int(lang = lang_pred))")).first()[0] > 0.98
