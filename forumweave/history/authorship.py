"""Attribute the current text of each post to its authors.

Each word is attributed to the earliest revision containing it in the same context, i.e. in one of
the trigrams covering it in the current text (based on de Alfaro and Shavlovsky, "Attributing
Authorship of Revisioned Content", 2013). Moved or restored passages therefore keep their original
author. Aggregating by post and n-gram instead of diffing revisions pairwise avoids skew: posts
with very many revisions are distributed across the cluster like any other data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    isnotnull,
    length,
    min_by,
    posexplode,
    size,
    when,
    xxhash64,
)

from forumweave.functions.text import written_words
from forumweave.history.revisions import get_field_revisions
from forumweave.operators.frames import compute_once, repartition_for_parallelism
from forumweave.operators.ordered import GroupSum, RunningSum, scan_groups
from forumweave.sources.tables import read_table
from forumweave.storage.scratch import materialize

CONTEXT_WORDS = 3


def attribute_text_to_authors(
    history: DataFrame, ngram_size: int = CONTEXT_WORDS
) -> DataFrame:
    """Count the words and characters each user contributed to each post's current body.

    ``share`` is the user's fraction of the body's characters, and ``first_revision_id`` is their
    earliest revision with surviving text. Markup is excluded, revisions with null text are
    skipped, and deleted accounts are grouped under a single null user.
    """
    revisions = get_field_revisions(history, "body").filter(isnotnull("text"))
    metadata = revisions.selectExpr(
        "post_id", "creation_date", "id", "user_id", "1 AS one"
    )
    version_aggs = {"version": RunningSum("one"), "versions": GroupSum("one")}
    versions = scan_groups(
        metadata, ["post_id"], ["creation_date", "id"], **version_aggs
    )
    versions = materialize(versions.join(revisions.select("id", "text"), "id"))

    unedited = versions.filter("versions = 1").withColumn(
        "words", written_words("text")
    )
    attributed = unedited.selectExpr(
        "post_id",
        "version",
        "size(words) AS words",
        "length(array_join(words, '')) AS characters",
    ).union(
        _attribute_words_to_versions(
            repartition_for_parallelism(versions.filter("versions > 1"), "id"),
            ngram_size,
        )
    )
    # Window partitions are bounded: a post has at most one surviving author per current word.
    total_characters = F.sum("characters").over(Window.partitionBy("post_id"))
    return (
        attributed.join(versions, ["post_id", "version"])
        .groupBy("post_id", "user_id")
        .agg(
            F.sum("words").alias("words"),
            F.sum("characters").alias("characters"),
            min_by("id", "version").alias("first_revision_id"),
        )
        .filter(col("words") > 0)
        .withColumn("share", col("characters") / total_characters)
    )


def surviving_text_authorship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each post's current body to its authors, for credit and licence notices."""
    return attribute_text_to_authors(read_table(spark, data_dir, "post_history"))


def _attribute_words_to_versions(versions: DataFrame, ngram_size: int) -> DataFrame:
    """Count the words and characters each version contributed to its post's current body."""
    position = col("place")
    # Use complete n-grams only, except that a text shorter than ngram_size forms a single n-gram.
    is_ngram_start = (position + ngram_size <= size("words")) | (position == 0)
    ngram_hash = xxhash64(
        *(get("words", position + offset) for offset in range(ngram_size))
    )
    words = (
        versions.withColumn("words", compute_once(written_words("text")))
        .select("*", posexplode("words").alias("place", "word"))
        .withColumns(
            {"phrase": when(is_ngram_start, ngram_hash), "characters": length("word")}
        )
    )
    first_occurrences = (
        words.filter("version < versions")
        .groupBy("post_id", "phrase")
        .agg(F.min("version").alias("first_use"))
    )
    ngram_window = (
        Window.partitionBy("post_id").orderBy("place").rowsBetween(1 - ngram_size, 0)
    )
    return (
        words.filter("version = versions")
        .join(first_occurrences, ["post_id", "phrase"], "left")
        .withColumn(
            "version", coalesce(F.min("first_use").over(ngram_window), "version")
        )
        .groupBy("post_id", "version")
        .agg(count("*").alias("words"), F.sum("characters").alias("characters"))
    )
