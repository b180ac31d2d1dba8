"""Approximate distinct responders per tag, using HLL sketches that can be stored and merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    year,
)

from forumweave.operators.statistics import distinct_sketch
from forumweave.sources.tables import read_table
from forumweave.storage.store import TableStore
from forumweave.threads import answers_with_questions, explode_tags


def sketch_responders(posts: DataFrame) -> DataFrame:
    """Count answers and sketch their owners per tag and year, excluding answers with no owner."""
    return (
        explode_tags(answers_with_questions(posts).filter(isnotnull("responder_id")))
        .groupBy("tag", year("answered_at").alias("year"))
        .agg(
            count("*").alias("answers"), distinct_sketch("responder_id").alias("sketch")
        )
    )


def responders_over_time(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct responders without rescanning the posts."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("tag").orderBy("year")
    )
    return sketches.select(
        "tag",
        "year",
        "answers",
        hll_sketch_estimate("sketch").alias("responders"),
        hll_sketch_estimate(cumulative_sketch).alias("responders_to_date"),
    )


def approx_distinct_responders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate yearly and cumulative distinct responders per tag, and store the yearly sketches."""
    sketches = sketch_responders(read_table(spark, data_dir, "posts"))
    return responders_over_time(
        TableStore(spark, output_dir).write("responder_sketches", sketches)
    )
