"""Linear regression of the time from a question to its accepted answer."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    count,
    greatest,
    length,
    lit,
    log1p,
    size,
    zeroifnull,
)

from forumweave.functions.tags import tag_list
from forumweave.operators.frames import local_table
from forumweave.operators.statistics import covariance
from forumweave.sources.tables import read_tables
from forumweave.threads import accepted_answers

# A correlation matrix eigenvalue below this means collinear features and no unique solution.
_COLLINEARITY_TOLERANCE = 1e-10


def fit_least_squares(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Regress ``target`` on ``features`` with an intercept, using one-pass means and covariances.

    Coefficients and ``r_squared`` are null if the target is constant or the fit is not unique.
    """
    columns = [*features, target]
    num_examples, means, covariances = df.agg(
        count("*"),
        array(*map(avg, columns)),
        array(
            *(array(*(covariance(*sorted((x, y))) for y in columns)) for x in columns)
        ),
    ).first()
    coefficients, r_squared = _solve(means, np.array(covariances))
    terms = zip(["intercept", *features], coefficients, strict=True)
    return local_table(
        df.sparkSession,
        [(term, coefficient, num_examples, r_squared) for term, coefficient in terms],
        "term string, coefficient double, examples bigint, r_squared double",
    )


def fit_answer_time(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Regress ln(1 + hours) on responder reputation and the question's tag count and length."""
    question_features = {
        "tag_count": size(tag_list("tags")),
        "log_body_length": log1p(zeroifnull(length("body"))),
    }
    examples = accepted_answers(
        posts, users, per_question=question_features
    ).withColumns(
        {
            "log_reputation": log1p(greatest("reputation", lit(0))),
            "log_hours": log1p("hours"),
        }
    )
    return fit_least_squares(
        examples, "log_hours", ["log_reputation", *question_features]
    )


def answer_time_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reputation's effect on answer time, controlling for question length and tag count."""
    return fit_answer_time(*read_tables(spark, data_dir, "posts", "users"))


def _solve(
    means: list[float], covariances: np.ndarray
) -> tuple[list[float | None], float | None]:
    """Return the coefficients (intercept first) and R-squared. The target is the last variable."""
    null_result = [None] * len(means), None
    stddevs = np.sqrt(np.diag(covariances))
    if not stddevs.all():
        return null_result
    correlations = covariances / np.outer(stddevs, stddevs)
    feature_corr = correlations[:-1, :-1]
    target_corr = correlations[:-1, -1]
    if np.linalg.eigvalsh(feature_corr)[0] < _COLLINEARITY_TOLERANCE:
        return null_result
    standardized_slopes = np.linalg.solve(feature_corr, target_corr)
    slopes = standardized_slopes * stddevs[-1] / stddevs[:-1]
    intercept = float(means[-1] - slopes @ means[:-1])
    return [intercept, *slopes.tolist()], float(standardized_slopes @ target_corr)
