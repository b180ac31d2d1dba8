"""Latent Dirichlet allocation using online variational Bayes, vectorized over document batches.

Results match Spark ML's ``LDA`` with the same settings and a subsampling rate of 1, but Spark ML
infers one document at a time and is several times slower. Tasks infer their documents' topic
distributions, and Spark aggregates the sufficient statistics. Only the fixed-size model is
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, spark_partition_id, struct, unwrap_udt

from forumweave.workers import ship_package

# Discard the random initialization immediately and give unused features little prior weight.
# Otherwise a topic could absorb a second theme without penalizing its first.
_LEARNING_OFFSET = 1e-6
_LEARNING_DECAY = 0.2
_DOC_CONCENTRATION = 1.0
_TOPIC_CONCENTRATION = 0.02
# Convergence threshold for the mean absolute change in a document's topic weights.
_TOLERANCE = 1e-3
# The seed that Spark ML's fitted models use to initialize topic inference.
_INFERENCE_SEED = 1421925485
_TERMS_PER_BATCH = 2**15
# The asymptotic series of the digamma function in 1 / x^2, highest power first.
_DIGAMMA_COEFFICIENTS = (
    -1 / 12,
    691 / 32760,
    -1 / 132,
    1 / 240,
    -1 / 252,
    1 / 120,
    -1 / 12,
)


def unpack_sparse_vector(vector_col: str) -> Column:
    """Convert a sparse vector column to a struct of ``indices`` and ``values``."""
    fields = unwrap_udt(vector_col)
    return struct(fields["indices"].alias("indices"), fields["values"].alias("values"))


def fit_topics(
    docs: DataFrame, num_topics: int, num_features: int, num_iterations: int, seed: int
) -> np.ndarray:
    """Fit the feature-by-topic weight matrix to the ``terms`` of deterministically ordered docs.

    Each iteration samples the documents with replacement, at a fraction of 1.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rng = spark._jvm.java.util.Random(seed)
    init_weights = _make_weight_initializer(spark)
    model = (
        init_weights(rng.nextLong(), num_topics * num_features)
        .reshape(num_topics, num_features)
        .T
    )
    cached_docs = docs.select("terms", spark_partition_id().alias("part")).persist()
    try:
        num_partitions = 1 + cached_docs.agg(F.max("part")).first()[0]
        for iteration in range(1, num_iterations + 1):
            sampled_docs, base_seed = (
                cached_docs.sample(True, 1.0, rng.nextLong()),
                rng.nextLong(),
            )
            initial_weights = [
                init_weights(base_seed + partition_id, num_topics)
                for partition_id in range(num_partitions)
            ]
            counts = _expected_counts(sampled_docs, model, np.array(initial_weights))
            learning_rate = (_LEARNING_OFFSET + iteration) ** -_LEARNING_DECAY
            model = (1 - learning_rate) * model + learning_rate * (
                counts + _TOPIC_CONCENTRATION
            )
    finally:
        cached_docs.unpersist()
    return model


def topic_mix(spark: SparkSession, model: np.ndarray, terms_col: str) -> Column:
    """Return each document's topic distribution, or all zeros if it has no terms."""
    ship_package(spark)
    likelihoods_bc = spark.sparkContext.broadcast(_term_likelihoods(model))
    num_topics = model.shape[1]
    initial_weights = _make_weight_initializer(spark)(_INFERENCE_SEED, num_topics)

    @arrow_udf("array<double>")
    def infer_distributions(docs: pa.Array) -> pa.Array:
        distributions = np.zeros((len(docs), num_topics))
        for rows, indices, values in _group_by_length(docs):
            weights = _infer_topic_weights(
                likelihoods_bc.value[indices],
                values,
                np.tile(initial_weights, (len(rows), 1)),
            )
            distributions[rows] = weights / weights.sum(axis=1, keepdims=True)
        return pa.ListArray.from_arrays(
            num_topics * np.arange(len(docs) + 1), distributions.ravel()
        )

    return infer_distributions(terms_col)


def _expected_counts(
    docs: DataFrame, model: np.ndarray, initial_weights: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each feature in each topic (the E-step)."""
    sc, (num_features, num_topics) = docs.sparkSession.sparkContext, model.shape
    likelihoods_bc = sc.broadcast(_term_likelihoods(model))
    topic_columns = [f"topic_{topic}" for topic in range(num_topics)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((num_topics, num_features))
        for batch in batches:
            partition_ids = batch["part"].to_numpy()
            for rows, indices, values in _group_by_length(batch["terms"]):
                run_starts, run_lengths = _find_equal_row_runs(
                    partition_ids[rows, None], indices, values
                )
                indices = indices[run_starts]
                values = values[run_starts]
                likelihoods = likelihoods_bc.value[indices]
                topic_factors = _exp_digamma(
                    _infer_topic_weights(
                        likelihoods,
                        values,
                        initial_weights[partition_ids[rows[run_starts]]],
                    )
                )
                ratios = (
                    _likelihood_ratios(likelihoods, values, topic_factors)
                    * run_lengths[:, None]
                )
                for topic in range(num_topics):
                    contributions = ratios * topic_factors[:, topic, None]
                    np.add.at(counts[topic], indices.ravel(), contributions.ravel())
        feature_ids = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [
                feature_ids,
                *counts[:, feature_ids] * likelihoods_bc.value[feature_ids].T,
            ],
            ["feature", *topic_columns],
        )

    schema = ", ".join(
        ["feature bigint", *(f"{name} double" for name in topic_columns)]
    )
    partial_counts = docs.coalesce(2 * sc.defaultParallelism).mapInArrow(
        count_partition, schema
    )
    feature_ids, *sums = (
        partial_counts.groupBy("feature").sum(*topic_columns).toArrow().columns
    )
    likelihoods_bc.destroy()
    totals = np.zeros(model.shape)
    totals[feature_ids.to_numpy()] = np.column_stack(sums)
    return totals


def _group_by_length(
    docs: pa.StructArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batch non-empty docs by length, yielding row numbers and zero-padded indices and values."""
    indices = docs.field("indices")
    values = docs.field("values")
    lengths = pc.list_value_length(indices).to_numpy()
    order = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(order):
        max_length = lengths[order[0]]
        rows = order[: 1 + _TERMS_PER_BATCH // max_length]
        rows = rows[2 * lengths[rows] > max_length]
        order = order[len(rows) :]
        mask = np.arange(max_length) < lengths[rows, None]
        padded = np.zeros(mask.shape, np.intp), np.zeros(mask.shape)
        for matrix, list_array in zip(padded, (indices, values), strict=True):
            matrix[mask] = list_array.take(rows).flatten().to_numpy()
        yield rows, *padded


def _find_equal_row_runs(*matrices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal rows, such as a repeatedly sampled doc."""
    is_boundary = np.any(
        [(matrix[1:] != matrix[:-1]).any(axis=1) for matrix in matrices], axis=0
    )
    boundaries = np.flatnonzero(np.r_[True, is_boundary, True])
    return boundaries[:-1], np.diff(boundaries)


def _infer_topic_weights(
    likelihoods: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Update each document's topic ``weights`` until they converge."""
    final_weights, rows = np.empty_like(weights), np.arange(len(weights))
    is_active, averaging_vector = np.ones(len(rows), bool), np.full(
        weights.shape[1], 1 / weights.shape[1]
    )
    while len(rows):
        topic_factors = _exp_digamma(weights)
        prev_weights = weights
        ratios = _likelihood_ratios(likelihoods, values, topic_factors)
        weights = (
            topic_factors * (ratios[:, None] @ likelihoods)[:, 0] + _DOC_CONCENTRATION
        )
        converged = is_active & ~(
            np.abs(weights - prev_weights) @ averaging_vector > _TOLERANCE
        )
        final_weights[rows[converged]] = weights[converged]
        is_active ^= converged
        # Compacting the arrays is only worth the copy once enough documents have converged.
        if np.count_nonzero(is_active) < 0.75 * len(rows):
            likelihoods, values, weights, rows, is_active = (
                array[is_active]
                for array in (likelihoods, values, weights, rows, is_active)
            )
    return final_weights


def _likelihood_ratios(
    likelihoods: np.ndarray, values: np.ndarray, topic_factors: np.ndarray
) -> np.ndarray:
    """Divide each term's value by its likelihood under its document's ``topic_factors``."""
    return values / (likelihoods @ topic_factors[:, :, None])[:, :, 0]


def _term_likelihoods(model: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(_exp_digamma(model) / _exp_digamma(model.sum(axis=0)))


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute exp(digamma(x)) from the series at x + 6 and six recurrence steps, taken in pairs."""
    shifted, product = x + 6, x * (x + 5)
    inverse = 1 / shifted
    inverse_sq = inverse * inverse
    series = _DIGAMMA_COEFFICIENTS[0] * inverse_sq
    for coefficient in _DIGAMMA_COEFFICIENTS[1:]:
        series += coefficient
        series *= inverse_sq
    series -= 0.5 * inverse + (2 * x + 5) * (
        1 / product + 1 / (product + 4) + 1 / (product + 6)
    )
    # Match the error of Spark ML's series (used for x >= 49); it can change a rounded proportion.
    spark_inverse_sq = 1 / np.square(np.maximum(x, x + np.ceil(49 - x)))
    series -= spark_inverse_sq * spark_inverse_sq * (1 / 60 - spark_inverse_sq / 126)
    return shifted * np.exp(series)


def _make_weight_initializer(spark: SparkSession) -> Callable[[int, int], np.ndarray]:
    """Return a function that samples gamma weights near 1 from a seed, using Spark ML's RNG."""
    random = spark._jvm.org.apache.commons.math3.random
    distributions = spark._jvm.breeze.stats.distributions
    generator = random.MersenneTwister()
    # Seeding the generator directly would treat a small seed as an int and give another sequence.
    seeder = random.RandomDataGenerator(generator)
    gamma = distributions.Gamma(100.0, 0.01, distributions.RandBasis(generator))

    def init_weights(seed: int, size: int) -> np.ndarray:
        seeder.reSeed(seed)
        return np.array(gamma.sample(size).mkString(" ").split(), float)

    return init_weights
