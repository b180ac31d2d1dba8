"""Tests for toxicity scoring with positive-unlabelled (PU) learning. The insults are synthetic."""

import random

import pytest
from pyspark.sql.functions import expr

from forumweave.llm.corpus import read_corpus_table
from forumweave.llm.queries import toxicity_scores
from forumweave.llm.toxicity import score_toxicity, train_toxicity_model
from forumweave.operators.frames import local_table
from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

INSULTS = ["zorgle", "Flurb!", "«grax»", "wuzzock", "SNÖRK"]


def make_toxicity_corpus(seed):
    """Generate (doc_id, text) rows in which every fifth document is toxic."""
    rng = random.Random(seed)
    insults_per_doc = (
        rng.choices(INSULTS, k=3 * (doc_id % 5 == 0)) for doc_id in range(1000)
    )
    return [
        (doc_id, " ".join([random_text(rng, 80), *insults]))
        for doc_id, insults in enumerate(insults_per_doc)
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with only 30% of the toxic documents labelled positive."""
    positives = [(doc_id, None) for doc_id in [*range(0, 300, 5), 0, None, 10**9]]
    documents = with_clashing_columns(
        make_corpus(spark, make_toxicity_corpus(1) + edge_case_rows())
    )
    return train_toxicity_model(documents, make_corpus(spark, positives), prior=0.2)


@pytest.mark.parametrize("seed", [1, 2])
def test_detects_unlabelled_and_unseen_toxic_documents(spark, model, seed):
    rows = score_toxicity(
        make_corpus(spark, make_toxicity_corpus(seed)), model
    ).collect()
    assert sum((row.score >= 0.5) != (row.doc_id % 5 == 0) for row in rows) <= 2


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_text = random_text(random.Random(3), 20_000)
    rows = score_toxicity(
        make_corpus(spark, [(1, clean_text), (2, clean_text + " zorgle" * 60)]), model
    ).collect()
    assert rows[0].score < 0.5 < rows[1].score


def test_handles_edge_case_rows_and_clashing_columns(spark, model):
    documents = with_clashing_columns(make_corpus(spark, edge_case_rows()))
    rows = score_toxicity(documents, model).collect()
    assert [row[:2] for row in rows] == edge_case_rows()
    assert all(0 <= row.score < 0.5 for row in rows)
    assert score_toxicity(documents.limit(0), model).collect() == []


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_score_equals_prior_without_positive_labels(spark, rows):
    prior_only_model = train_toxicity_model(
        make_corpus(spark, rows), make_corpus(spark, []), prior=0.2
    )
    scored_df = score_toxicity(make_corpus(spark, [(1, "any")]), prior_only_model)
    assert scored_df.first().score == pytest.approx(0.2)


def make_long_toxic_text():
    """Generate a long toxic text consisting mostly of benign words."""
    return (
        random_text(random.Random(5), 1500, "fa ge hi jo vu wa xe yo ca")
        + " zorgle" * 20
    )


def count_misclassifications(spark, model):
    rows = score_toxicity(make_corpus(spark, make_toxicity_corpus(2)), model).collect()
    return sum((row.score >= 0.5) != (row.doc_id % 5 == 0) for row in rows)


def test_duplicates_of_long_toxic_text_do_not_affect_scores(
    spark, tmp_path, either_size
):
    def compute_scores(n_copies):
        data_dir = tmp_path / str(n_copies)
        duplicate_ids = range(2000, 2000 + n_copies)
        documents = make_corpus(
            spark,
            make_toxicity_corpus(1)
            + list(zip(duplicate_ids, [make_long_toxic_text()] * n_copies)),
        )
        labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
            (doc_id, 1) for doc_id in duplicate_ids[:200]
        ]
        documents.write.parquet(str(data_dir / "documents.parquet"))
        labels_df = local_table(spark, labels, "doc_id bigint, toxic int")
        labels_df.write.parquet(str(data_dir / "labels.parquet"))
        rows = toxicity_scores(spark, str(data_dir)).filter("doc_id < 2000").collect()
        return {row.doc_id: row.score for row in rows}

    scores = compute_scores(500)
    assert (
        sum((score >= 0.5) != (doc_id % 5 == 0) for doc_id, score in scores.items())
        <= 2
    )
    assert scores == pytest.approx(compute_scores(5))


def test_stronger_terms_do_not_evict_insults_from_vocabulary(spark):
    toxic_text = make_long_toxic_text()
    documents = make_corpus(
        spark,
        make_toxicity_corpus(1)
        + [(doc_id, f"{toxic_text} {doc_id}") for doc_id in range(2000, 2200)],
    )
    positives = [(doc_id, None) for doc_id in [*range(0, 1000, 5), *range(2000, 2200)]]
    model = train_toxicity_model(documents, make_corpus(spark, positives), prior=1 / 3)
    assert {*toxic_text.split(), "flurb", "grax", "wuzzock", "snörk"} <= set(
        model.terms.to_pylist()
    )
    assert count_misclassifications(spark, model) <= 2


def test_duplicates_and_unknown_ids_do_not_count_toward_sample_limits(spark):
    documents = make_corpus(
        spark,
        make_toxicity_corpus(1)
        + [(doc_id, "zorgle " * 3) for doc_id in range(2000, 22_000)],
    )
    positives = make_corpus(
        spark, [(doc_id, None) for doc_id in [*range(0, 300, 5), *range(2000, 30_000)]]
    )
    model = train_toxicity_model(
        documents, positives, 0.2, max_confirmed=100, max_unlabelled=1100
    )
    assert count_misclassifications(spark, model) <= 2


def test_held_out_accuracy_and_recall(spark, sample_data):
    labels = read_corpus_table(spark, sample_data, "labels")
    held_out = (
        toxicity_scores(spark, sample_data).filter("held_out").join(labels, "doc_id")
    )
    accuracy, recall = held_out.agg(
        expr("avg(int(toxic = predicted))"), expr("sum(toxic * predicted) / sum(toxic)")
    ).first()
    assert accuracy > 0.95 and recall > 0.6
