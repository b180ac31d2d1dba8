"""Predict which answer an asker will accept."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    length,
    lit,
    log,
    log1p,
    zeroifnull,
)

from forumweave.functions.times import non_negative_hours_between, timestamp_literal
from forumweave.models.fitting import CUTOFF, round_fitted_value
from forumweave.operators.frames import compact_for_write, local_table
from forumweave.operators.joins import lookup
from forumweave.sources.tables import read_tables
from forumweave.storage.scratch import materialize
from forumweave.storage.store import TableStore
from forumweave.threads import select_answers, select_responders, solved_questions

# Exclude scores to avoid target leakage: most votes come after acceptance, partly because of it.
_BASE_FEATURES = ("log_hours", "log_length", "log_reputation")
FEATURES = (
    *_BASE_FEATURES,
    *(f"{feature}_lead" for feature in _BASE_FEATURES),
    "is_first",
    "is_alone",
    "log_rivals",
    "has_owner",
)

_MODEL_SCHEMA = "term string, coefficient double"


def build_answer_features(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Build the features and ``accepted`` label for each answer to a solved question.

    Each ``*_lead`` feature is the base feature minus its mean over the same question's answers.
    """
    answers = select_answers(posts).withColumn(
        "log_length", log1p(zeroifnull(length("answer_body")))
    )
    questions = solved_questions(posts).select(
        "question_id", "asked_at", "accepted_answer_id"
    )
    examples = materialize(
        lookup(
            lookup(answers, questions, "question_id", row_id="answer_id"),
            select_responders(users).drop("display_name"),
            "responder_id",
            "left",
            row_id="answer_id",
            keys_like=answers,
        ).select(
            "answer_id",
            "question_id",
            "asked_at",
            "answered_at",
            (col("answer_id") == col("accepted_answer_id")).alias("accepted"),
            log1p(non_negative_hours_between("asked_at", "answered_at")).alias(
                "log_hours"
            ),
            "log_length",
            log1p(greatest("reputation", lit(0))).alias("log_reputation"),
            isnotnull("reputation").alias("has_owner"),
        )
    )
    thread_stats = examples.groupBy("question_id").agg(
        count("*").alias("answers"),
        F.min("answered_at").alias("first_at"),
        *(
            avg(col(feature).cast("decimal(12,9)")).alias(f"mean_{feature}")
            for feature in _BASE_FEATURES
        ),
    )
    return lookup(
        examples, thread_stats, "question_id", row_id="answer_id"
    ).withColumns(
        {
            **{
                f"{feature}_lead": col(feature) - col(f"mean_{feature}")
                for feature in _BASE_FEATURES
            },
            "is_first": col("answered_at") == col("first_at"),
            "is_alone": col("answers") == 1,
            "log_rivals": log("answers"),
        }
    )


def fit_acceptance(train_df: DataFrame) -> DataFrame:
    """Fit a logistic regression and return its coefficient table, empty if a class is missing."""
    spark = train_df.sparkSession
    if train_df.select("accepted").distinct().count() < 2:
        return local_table(spark, [], _MODEL_SCHEMA)
    labelled = train_df.withColumn("label", col("accepted").cast("double"))
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(labelled)
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(assembled)
    terms = zip(
        ["intercept", *FEATURES], [model.intercept, *model.coefficients], strict=True
    )
    return local_table(
        spark,
        [(term, round_fitted_value(value)) for term, value in terms],
        _MODEL_SCHEMA,
    )


def acceptance_probability(model: DataFrame) -> Column:
    """Return the predicted probability as an expression over the feature columns."""
    coefficients = dict(model.collect())
    log_odds = lit(coefficients.pop("intercept", 0.0))
    for feature, coefficient in sorted(coefficients.items()):
        log_odds += col(feature).cast("double") * coefficient
    return 1 / (1 + exp(-log_odds))


def accepted_answer_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Train on questions asked before ``cutoff`` and score the answers to newer questions."""
    answers = build_answer_features(*read_tables(spark, data_dir, "posts", "users"))
    is_train = col("asked_at") < timestamp_literal(cutoff)
    coefficients = fit_acceptance(
        materialize(answers.filter(is_train).select("accepted", *FEATURES))
    )
    model = TableStore(spark, output_dir).write(
        "acceptance_model", compact_for_write(coefficients)
    )
    return answers.filter(~is_train).select(
        "answer_id",
        "question_id",
        "accepted",
        acceptance_probability(model).alias("probability"),
    )
