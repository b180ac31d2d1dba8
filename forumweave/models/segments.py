"""Cluster users into behavioural segments with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count_if,
    greatest,
    lit,
    log1p,
)

from forumweave.models.fitting import round_fitted_value
from forumweave.operators.frames import repartition_deterministically
from forumweave.operators.statistics import population_stddev
from forumweave.parallel import map_parallel
from forumweave.reports.activity import ANSWER, COMMENT, QUESTION, build_user_actions
from forumweave.sources.tables import read_tables
from forumweave.storage.scratch import materialize

_COUNTERS = {"questions": QUESTION, "answers": ANSWER, "comments": COMMENT}
FEATURE_COLUMNS = ("reputation", *_COUNTERS)


def build_user_features(
    users: DataFrame, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Return each user's reputation and question, answer and comment counts."""
    count_exprs = (
        count_if(col("kind") == kind).alias(name) for name, kind in _COUNTERS.items()
    )
    action_counts = (
        build_user_actions(posts, comments).groupBy("user_id").agg(*count_exprs)
    )
    return (
        users.selectExpr("id AS user_id", "reputation")
        .join(action_counts, "user_id", "left")
        .fillna(0)
    )


def segment_users(
    user_features: DataFrame, segments: int = 5, num_runs: int = 4
) -> DataFrame:
    """Add ``segment``, numbered from least to most active, using the lowest-cost k-means run.

    Users with identical features become one weighted point, so inactive users add almost no cost.
    """
    log_features = {
        f"log_{name}": log1p(greatest(name, lit(0))) for name in FEATURE_COLUMNS
    }
    users = user_features.withColumns(log_features)
    distinct_points = materialize(users.groupBy(*log_features).count())
    num_clusters = min(segments, distinct_points.count())
    if num_clusters < 2:
        return user_features.withColumn("segment", lit(0))
    features = _standardize(users, list(log_features))
    points = repartition_deterministically(
        distinct_points, list(log_features)
    ).withColumn("features", features)

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, weightCol="count", seed=seed, tol=1e-2).fit(
            points
        )

    models = map_parallel(user_features.sparkSession, fit, range(num_runs))
    best_model = min(
        models, key=lambda model: round_fitted_value(model.summary.trainingCost)
    )
    activity_levels = [center.sum() for center in best_model.clusterCenters()]
    cluster_order = sorted(range(len(activity_levels)), key=activity_levels.__getitem__)
    segment_id = array_position(lit(cluster_order), col("prediction")).cast("int") - 1
    predictions = best_model.transform(users.withColumn("features", features))
    return predictions.select(*user_features.columns, segment_id.alias("segment"))


def user_segments(spark: SparkSession, data_dir: str, segments: int = 5) -> DataFrame:
    """Segment users by reputation and by question, answer and comment counts."""
    tables = read_tables(spark, data_dir, "users", "posts", "comments")
    return segment_users(materialize(build_user_features(*tables)), segments)


def _standardize(df: DataFrame, columns: list[str]) -> Column:
    """Return a vector of the columns scaled to mean 0 and variance 1; constant columns become 0."""
    moments = df.agg(
        *(array(avg(name), population_stddev(name)) for name in columns)
    ).first()
    scaled = [
        (
            (col(name) - round_fitted_value(mean)) / round_fitted_value(stddev)
            if stddev
            else lit(0.0)
        )
        for name, (mean, stddev) in zip(columns, moments, strict=True)
    ]
    return array_to_vector(array(*scaled))
