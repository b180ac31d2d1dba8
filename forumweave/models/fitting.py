"""Shared model utilities: the training cutoff, reproducible parameters and holdout evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

# By default, models are trained on data created before this timestamp.
CUTOFF = "2024-01-01 00:00:00"


def round_fitted_value(value: float) -> float:
    """Round to six significant digits, since distributed sums vary slightly between runs."""
    return float(f"{value:.6g}")


def mark_hits(suggestions: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Add a ``hit`` flag for suggestions found in ``ground_truth``, whose rows must be distinct."""
    joined = suggestions.join(
        ground_truth.withColumn("hit", lit(True)), ground_truth.columns, "left"
    )
    return joined.select(*suggestions.columns, isnotnull("hit").alias("hit"))
