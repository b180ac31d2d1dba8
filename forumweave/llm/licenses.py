"""Licence notice detection with a trained paragraph classifier.

A multinomial logistic regression on binary word unigram and bigram features assigns each paragraph
a licence family or ``unknown``. Probabilities are calibrated on held-out examples, and a prediction
is confirmed only if the paragraph also contains most of one of that family's templates.

Uses only DataFrame expressions and Spark ML. The corpus is tokenized once, and only the feature
ids of each paragraph's in-vocabulary n-grams are shuffled.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_max,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    exp,
    explode,
    expr,
    flatten,
    from_json,
    inline,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from forumweave.llm.corpus import document_key
from forumweave.llm.license_texts import (
    FAMILIES,
    UNKNOWN,
    LicenseFamily,
    training_paragraphs,
)
from forumweave.operators.frames import compute_once
from forumweave.storage.scratch import materialize

# A paragraph ends at a blank line, or at a line break after sentence-ending punctuation.
_PARAGRAPH_END = r"\n(?:[ \t\r]*+\n\s*+|(?<=[.!?]\r?\n))"
_WORD = r"[\p{L}\p{N}]+"
# N-grams made up entirely of these words carry no licence signal.
_STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with"
)
_HOLDOUT_INTERVAL = 5
_TEMPERATURES = [0.5, 0.6, 0.7, 0.85, 1.0, 1.2, 1.5, 2.0]
_UNKNOWN_SHIFTS = [step / 4 for step in range(-12, 13)]


@dataclass(frozen=True)
class _Classifier:
    """A linear classifier. ``weights`` has shape (features, labels); label 0 is ``unknown``."""

    weights: list[list[float]]
    intercepts: list[float]
    temperature: float = 1.0
    unknown_shift: float = 0.0

    def margins(self, features: str) -> Column:
        weights = _nested_literal(self.weights, "array<array<double>>")
        return aggregate(
            features,
            _nested_literal(self.intercepts, "array<double>"),
            lambda acc, feature: zip_with(acc, weights[feature], lambda a, b: a + b),
        )


def scan_licenses(
    documents: DataFrame,
    families: dict[str, LicenseFamily] = FAMILIES,
    *,
    min_probability: float = 0.5,
    min_template_share: float = 0.8,
    max_background: int = 1_000,
) -> DataFrame:
    """Return each row's ``doc_id``, sorted ``licenses``, most likely ``license`` and ``notices``.

    ``notices`` lists every paragraph of the full ``text`` assigned to a family with at least
    ``min_probability``. Each entry has the zero-based ``paragraph`` index, the predicted ``family``
    and ``probability``, the ``template_share`` (the largest fraction of n-grams matched in any of
    the family's names or passages), and ``confirmed`` (whether that reaches
    ``min_template_share``). Only confirmed notices determine a document's licence, with ties going
    to the earlier paragraph. Documents with no confirmed notice are ``unknown``.

    The classifier is trained on notices generated from ``families``, plus a hash-based sample of at
    most ``max_background`` corpus paragraphs that resemble no template, as negative examples.

    Null or empty texts have no notices. Returns one row per input row, including duplicates and
    rows with a null id; empty input yields empty output. Other columns are ignored.
    """
    spark = documents.sparkSession
    labels = [UNKNOWN, *families]
    template_texts = [
        (name, text) for name, family in families.items() for text in sum(family, ())
    ]
    templates = _labelled_n_grams(spark, template_texts, labels)
    notices = _labelled_n_grams(spark, training_paragraphs(families), labels)
    vocabulary = sorted(
        {n_gram for _, n_grams in notices + templates for n_gram in n_grams}
    )
    feature_ids = {n_gram: index for index, n_gram in enumerate(vocabulary)}
    templates_by_label = [
        [
            [feature_ids[n_gram] for n_gram in n_grams]
            for family_id, n_grams in templates
            if family_id == label
        ]
        for label in range(len(labels))
    ]
    templates_col = _nested_literal(templates_by_label, "array<array<array<int>>>")

    keyed = documents.select(document_key().alias("document"), "text")
    paragraphs = materialize(_paragraph_features(keyed, vocabulary))
    examples = [
        (label, [feature_ids[n_gram] for n_gram in n_grams])
        for label, n_grams in notices
    ]
    background = _sample_background_features(
        paragraphs, flatten(templates_col), max_background
    )
    classifier = _train(
        spark, examples + [(0, features) for features in background], len(vocabulary)
    )

    scored = paragraphs.withColumn("margins", classifier.margins("features"))
    predictions = (
        _with_probabilities(
            scored, lit(classifier.temperature), lit(classifier.unknown_shift)
        )
        .withColumn("probability", array_max("probabilities"))
        .withColumn(
            "label", expr("int(array_position(probabilities, probability)) - 1")
        )
        .filter((col("label") > 0) & (col("probability") >= min_probability))
        .withColumn("family", lit(labels)[col("label")])
        .withColumn(
            "template_share", _max_template_overlap(templates_col[col("label")])
        )
        .withColumn("confirmed", col("template_share") >= min_template_share)
    )
    return _aggregate_by_document(keyed.select("document"), predictions)


def _paragraph_features(documents: DataFrame, vocabulary: list[int]) -> DataFrame:
    """Return each paragraph's known n-gram ids as ``features``, omitting paragraphs with none."""
    vocabulary_df = documents.sparkSession.range(1).select(
        posexplode(_nested_literal(vocabulary, "array<bigint>")).alias(
            "feature", "n_gram"
        )
    )
    paragraphs = documents.select(
        "document",
        posexplode(F.split("text", _PARAGRAPH_END)).alias("paragraph", "text"),
    )
    # The vocabulary comes only from the training notices, so it is small enough to broadcast.
    return (
        _n_grams(paragraphs, "document", "paragraph")
        .join(broadcast(vocabulary_df), "n_gram")
        .groupBy("document", "paragraph")
        .agg(sort_array(collect_set("feature")).alias("features"))
    )


def _n_grams(paragraphs: DataFrame, *keys: str) -> DataFrame:
    """Explode ``text`` into one row per hashed word unigram or bigram."""
    words = regexp_extract_all(lower("text"), lit(_WORD), 0)
    pairs = arrays_zip("words", F.slice("words", 2, size("words")))
    is_content, next_is_content = (
        ~col(name).isin(_STOP_WORDS.split()) for name in ("word", "next")
    )
    unigram = when(is_content, xxhash64("word"))
    bigram = when(
        isnotnull("next") & (is_content | next_is_content), xxhash64("word", "next")
    )
    return (
        paragraphs.select(*keys, words.alias("words"))
        .select(*keys, inline(pairs).alias("word", "next"))
        .select(*keys, explode(array(unigram, bigram)).alias("n_gram"))
        .filter(isnotnull("n_gram"))
    )


def _labelled_n_grams(
    spark: SparkSession, texts: Sequence[tuple[str, str]], labels: list[str]
) -> list[tuple[int, list[int]]]:
    rows = [{"label": labels.index(label), "text": text} for label, text in texts]
    df = _literal_dataframe(spark, rows, "label: int, text: string").withColumn(
        "whole", col("text")
    )
    grouped = _n_grams(df, "label", "whole").groupBy("label", "whole")
    collected = grouped.agg(collect_set("n_gram")).collect()
    return sorted((label, sorted(n_grams)) for label, _, n_grams in collected)


def _sample_background_features(
    paragraphs: DataFrame, templates: Column, limit: int
) -> list[list[int]]:
    """Sample the features of paragraphs whose overlap with every template is below 50%."""
    sample = (
        paragraphs.select("features")
        .distinct()
        .orderBy(xxhash64("features"))
        .limit(limit)
    )
    return sorted(
        row.features
        for row in sample.filter(_max_template_overlap(templates) < 0.5).collect()
    )


def _train(
    spark: SparkSession, examples: list[tuple[int, list[int]]], n_features: int
) -> _Classifier:
    """Fit the weights on a training split and calibrate on the held-out examples."""
    splits: tuple[list[dict], list[dict]] = ([], [])
    for label, features in examples:
        is_held_out = zlib.crc32(json.dumps(features).encode()) % _HOLDOUT_INTERVAL == 0
        splits[is_held_out].append({"label": label, "features": features})
    training, held_out = (
        _literal_dataframe(spark, split, "label: int, features: array<int>")
        for split in splits
    )

    feature_names = list(map(str, range(n_features)))
    vectorizer = CountVectorizerModel.from_vocabulary(feature_names, "names", "vector")
    vectorizer_input = training.withColumn(
        "names", col("features").cast("array<string>")
    )
    model = LogisticRegression(
        featuresCol="vector",
        family="multinomial",
        regParam=2e-4,
        standardization=False,
        maxIter=40,
    ).fit(vectorizer.transform(vectorizer_input))
    weights = model.coefficientMatrix.toArray().T.tolist()
    intercepts = model.interceptVector.toArray().tolist()

    margins = _Classifier(weights, intercepts).margins("features")
    best = (
        held_out.withColumn("margins", margins)
        .withColumn("temperature", explode(lit(_TEMPERATURES)))
        .withColumn("shift", explode(lit(_UNKNOWN_SHIFTS)))
        .transform(_with_probabilities, col("temperature"), col("shift"))
        .groupBy("temperature", "shift")
        .agg(expr("avg(-ln(probabilities[label])) AS loss"))
        .orderBy("loss", "temperature", "shift")
        .first()
    )
    return _Classifier(weights, intercepts, best.temperature, best.shift)


def _with_probabilities(
    rows: DataFrame, temperature: Column, unknown_shift: Column
) -> DataFrame:
    """Add the calibrated softmax of ``margins``, evaluating each step only once per row."""

    def scale(margin: Column, label: Column) -> Column:
        return margin / temperature + when(label == 0, unknown_shift).otherwise(0)

    steps = {
        "scaled": transform("margins", scale),
        "top": array_max("scaled"),
        "odds": transform("scaled", lambda margin: exp(margin - col("top"))),
        "total": aggregate("odds", lit(0.0), lambda acc, odds: acc + odds),
        "probabilities": transform("odds", lambda odds: odds / col("total")),
    }
    for name, value in steps.items():
        rows = rows.withColumn(name, compute_once(value))
    return rows


def _max_template_overlap(templates: Column) -> Column:
    """Return the largest fraction of any template's features present in the paragraph."""

    def compute_overlap(template: Column) -> Column:
        return try_divide(size(array_intersect(template, "features")), size(template))

    return array_max(transform(templates, compute_overlap))


def _aggregate_by_document(documents: DataFrame, predictions: DataFrame) -> DataFrame:
    notice = struct("paragraph", "family", "probability", "template_share", "confirmed")
    sort_key = struct((-col("probability")).alias("doubt"), "paragraph", "family")
    summaries = predictions.groupBy("document").agg(
        F.min(when(col("confirmed"), sort_key))["family"].alias("license"),
        sort_array(collect_set(when(col("confirmed"), col("family")))).alias(
            "licenses"
        ),
        sort_array(collect_list(notice)).alias("notices"),
    )
    return documents.join(summaries, "document", "left").select(
        "document.doc_id",
        coalesce("license", lit(UNKNOWN)).alias("license"),
        coalesce("licenses", array()).alias("licenses"),
        coalesce("notices", array()).alias("notices"),
    )


def _nested_literal(value: list, data_type: str) -> Column:
    """Build a nested literal that is sent to the JVM in one call and then constant-folded."""
    return from_json(lit(json.dumps(value)), data_type)


def _literal_dataframe(spark: SparkSession, rows: list[dict], fields: str) -> DataFrame:
    rows_array = _nested_literal(rows, f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(inline(rows_array))
