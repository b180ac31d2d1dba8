"""Train a toxicity classifier using only confirmed toxic documents and unlabelled text.

Moderation confirms some toxic documents but provides no reliable labels for the rest. Non-negative
positive-unlabelled (nnPU) learning (Kiryo et al., 2017) treats the rest as negative, subtracts the
expected loss from their toxic fraction, and keeps the difference non-negative to avoid overfitting
the few positive examples.

Features are words and word stems. Spark counts them across the corpus to select those that are
overrepresented in confirmed documents, and a linear model is then fitted on them in NumPy.
Texts are deduplicated throughout, since duplicates add no information about their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, log, pmod, when, xxhash64

from forumweave.llm.adam import Adam
from forumweave.llm.batches import (
    Columns,
    split_into_chunks,
    map_batches,
    with_computed_columns,
)
from forumweave.llm.texts import Texts, Words, to_struct_lists
from forumweave.operators.sieve import fetch_matching_rows, split_by_bloom_filter
from forumweave.storage.scratch import materialize

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_UNICODE_PUNCTUATION = "¡¿«»‘’“”„–—…"
_STEM_LENGTHS = (4, 6)
# Added to each text's word count so that a single word cannot dominate a very short text's score.
_SMOOTHING = 100
# Minimum G statistic for a term's overrepresentation in confirmed documents to be significant.
_MIN_EVIDENCE = 15.0
_STEPS, _RATE, _DECAY = 400, 0.1, 2e-5


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model with one weight per term: a lowercase word, or a stem ending in ``*``."""

    terms: pa.Array
    weights: np.ndarray
    bias: float


class _Features(NamedTuple):
    """A sparse matrix of ``size`` rows, sorted by row."""

    size: int
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray, bias: float | np.ndarray) -> np.ndarray:
        margins = (
            np.bincount(self.rows, self.values * weights[self.terms], self.size) + bias
        )
        return 0.5 + 0.5 * np.tanh(margins / 2)

    def mean_score(
        self, weights: np.ndarray, bias: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the mean score and its gradient with respect to the weights, then the bias."""
        scores = self.scores(weights, bias)
        margin_grad = scores * (1 - scores) / self.size
        weight_grad = np.bincount(
            self.terms, self.values * margin_grad[self.rows], len(weights)
        )
        return scores.mean(), np.append(weight_grad, margin_grad.sum())


def toxic_fraction(documents: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of distinct labelled texts marked ``toxic``, or 0 if there are none."""
    hashes = documents.select("doc_id", xxhash64("text").alias("hash"))
    labelled = hashes.join(labels.select("doc_id", "toxic"), "doc_id")
    by_text = labelled.groupBy("hash").agg(F.max("toxic").alias("toxic"))
    return by_text.agg(avg("toxic")).first()[0] or 0.0


def train_toxicity_model(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    *,
    max_confirmed: int = 10_000,
    max_unlabelled: int = 40_000,
) -> ToxicityModel:
    """Train on ``documents``, using those with a ``doc_id`` in ``confirmed`` as positive examples.

    ``prior`` is the toxic fraction of distinct texts. Feature selection scans all of them and keeps
    every discriminative term. Weights are fitted on a hash-based sample of at most
    ``max_confirmed`` confirmed texts and ``max_unlabelled`` distinct texts from the whole corpus.

    A text is confirmed if any of its duplicates is. Null and unknown ids are ignored, and duplicate
    ids count once. If there are no confirmed documents or no discriminative terms, the model
    predicts the prior for every text.
    """
    ids = materialize(confirmed.select("doc_id").distinct())
    confirmed_docs = fetch_matching_rows(
        documents.select("doc_id", "text"), ids, row_id="text"
    )
    positives = materialize(confirmed_docs.select("text").distinct())
    texts = _deduplicate_texts(documents)
    n_positives = positives.count()
    n_texts = texts.count()
    terms = _select_discriminative_terms(
        positives, texts, n_positives / max(n_texts, 1)
    )

    prior = min(max(prior, 1e-6), 1 - 1e-6)
    if not len(terms):
        return ToxicityModel(terms, np.zeros(0), np.log(prior / (1 - prior)))
    toxic = _sample_features(positives, n_positives, max_confirmed, terms)
    unlabelled = _sample_features(texts, n_texts, max_unlabelled, terms)
    return ToxicityModel(terms, *_minimise_risk(toxic, unlabelled, prior, len(terms)))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full ``text``; 0.5 or above is considered toxic.

    Null or empty text scores the same as text with none of the model's terms. Rows are scored
    independently, so ids may be null or duplicated, and empty input produces no rows. Other columns
    are preserved, but an existing ``score`` column is replaced. No shuffle is required.
    """

    def score_batch(column: pa.Array) -> Columns:
        return [
            _extract_features(_tokenize(column), model.terms).scores(
                model.weights, model.bias
            )
        ]

    return with_computed_columns(documents, "text", score_batch, "score double")


def _minimise_risk(
    toxic: _Features, unlabelled: _Features, prior: float, n_features: int
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by minimising the non-negative PU risk with sigmoid loss.

    The loss is ``score`` for a negative example and ``1 - score`` for a positive one. Weights are
    clipped at zero because no word should make a text less toxic.
    """
    parameters = np.append(np.ones(n_features), -2.0)
    weights, bias = parameters[:-1], parameters[-1:]
    optimiser = Adam([parameters])
    for step in range(_STEPS):
        toxic_score, toxic_gradient = toxic.mean_score(weights, bias)
        unlabelled_score, unlabelled_gradient = unlabelled.mean_score(weights, bias)
        gradient = -prior * toxic_gradient + _DECAY * np.append(weights, 0)
        if unlabelled_score - prior * toxic_score > 0:
            gradient += unlabelled_gradient - prior * toxic_gradient
        else:
            gradient = prior * toxic_gradient - unlabelled_gradient
        optimiser.step([gradient], _RATE * (1 - step / _STEPS))
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])


def _deduplicate_texts(documents: DataFrame) -> DataFrame:
    """Return distinct ``text`` values, shuffling only the potential duplicates."""
    hashed = documents.select("text", xxhash64("text").alias("hash"))
    duplicate_hashes = hashed.groupBy("hash").count().filter("count > 1").select("hash")
    candidates, unique = split_by_bloom_filter(hashed, materialize(duplicate_hashes))
    return unique.select("text").union(
        materialize(candidates.select("text").distinct())
    )


def _select_discriminative_terms(
    positives: DataFrame, texts: DataFrame, base_rate: float
) -> pa.Array:
    """Select terms overrepresented in ``positives``, a ``base_rate`` fraction of ``texts``."""
    hits = _document_frequencies(positives, "hits")
    trials = _document_frequencies(texts, "trials")
    g_stat = _one_sided_g_statistic(col("hits"), col("trials"), base_rate)
    selected = (
        hits.join(trials, "term")
        .filter(g_stat >= _MIN_EVIDENCE)
        .select("term")
        .toArrow()
    )
    return selected["term"].cast(pa.large_string()).combine_chunks().sort()


def _document_frequencies(texts: DataFrame, output_col: str) -> DataFrame:
    """Return each ``term`` with its document frequency in ``output_col``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for words in map(_tokenize, _text_chunks(batches)):
            terms = _extract_terms(words).drop_null().unique()
            yield [
                terms,
                np.bincount(
                    _extract_features(words, terms).terms, minlength=len(terms)
                ),
            ]

    partial_counts = map_batches(texts, count_terms, "term string, texts bigint")
    return partial_counts.groupBy("term").agg(F.sum("texts").alias(output_col))


def _one_sided_g_statistic(hits: Column, trials: Column, base_rate: float) -> Column:
    """Return the G statistic if ``hits`` out of ``trials`` exceeds ``base_rate``, otherwise 0."""

    def g_term(observed: Column, expected: Column) -> Column:
        return observed * log(
            greatest(observed, lit(1e-9)) / greatest(expected, lit(1e-9))
        )

    expected = trials * base_rate
    statistic = 2 * (g_term(hits, expected) + g_term(trials - hits, trials - expected))
    return when(hits > expected, statistic).otherwise(0.0)


def _sample_features(
    texts: DataFrame, n_texts: int, limit: int, terms: pa.Array
) -> _Features:
    """Sample at most ``limit`` of the ``n_texts`` distinct texts and collect their features."""

    def featurize(column: pa.Array) -> Columns:
        features = _extract_features(_tokenize(column), terms)
        bounds = np.searchsorted(features.rows, np.arange(features.size + 1))
        return [to_struct_lists(bounds, term=features.terms, value=features.values)]

    sample_key = pmod(xxhash64("text"), lit(2**52)) / 2**52
    sampled = texts.withColumn("draw", sample_key).filter(col("draw") < limit / n_texts)
    ddl = "features array<struct<term: int, value: double>>"
    featurized = with_computed_columns(sampled, "text", featurize, ddl).select(
        "draw", "features"
    )
    sample = materialize(featurized).orderBy("draw").limit(limit).toArrow()
    rows = sample["features"].combine_chunks()
    entries = (field.to_numpy() for field in rows.flatten().flatten())
    return _Features(len(rows), pc.list_parent_indices(rows).to_numpy(), *entries)


def _tokenize(column: pa.Array) -> Words:
    return Texts.of(column).words(_IS_WORD_BYTE)


def _extract_features(words: Words, terms: pa.Array) -> _Features:
    """Compute term frequencies per text, normalized by the square root of its smoothed length."""
    vocab_map = pc.index_in(_extract_terms(words), terms).fill_null(-1).to_numpy()
    term_ids = vocab_map.reshape(1 + len(_STEM_LENGTHS), len(words.vocabulary)).take(
        words.ids, axis=1
    )
    variants, positions = np.nonzero(term_ids >= 0)
    rows = np.searchsorted(words.bounds, positions, "right") - 1
    pairs, counts = np.unique(
        rows << 32 | term_ids[variants, positions], return_counts=True
    )
    scale = np.sqrt(_SMOOTHING / (_SMOOTHING + np.diff(words.bounds)))
    return _Features(
        len(scale), pairs >> 32, pairs & 0xFFFFFFFF, counts * scale[pairs >> 32]
    )


def _extract_terms(words: Words) -> pa.Array:
    """Return the lowercased vocabulary, then its stems of each length (null if too short)."""
    normalized = pc.utf8_trim(pc.utf8_lower(words.strings), _UNICODE_PUNCTUATION)
    lengths = pc.utf8_length(normalized)
    stems = (
        pc.if_else(
            pc.less(lengths, length),
            None,
            pc.utf8_replace_slice(normalized, length, 2**31, "*"),
        )
        for length in _STEM_LENGTHS
    )
    return pa.concat_arrays([normalized, *stems])


def _text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        batch["text"][chunk]
        for batch in batches
        for chunk in split_into_chunks(batch["text"])
    )
