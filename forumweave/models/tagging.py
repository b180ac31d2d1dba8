"""Tag recommendation: for questions based on their text, and for responders based on past answers.

Both models are stored as tables, so neither the vocabulary nor the tags have to fit on one machine.
A tag's score is its association evidence plus a popularity prior. Tags without evidence therefore
rank by popularity alone, and adding enough of the most popular tags to the candidate set gives the
exact top-k without a cross join against all tags. Scores are scaled to integers so that their sums
do not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
)

from forumweave.functions.text import words
from forumweave.functions.times import timestamp_literal
from forumweave.models.fitting import CUTOFF, mark_hits
from forumweave.operators.frames import (
    compute_once,
    repartition_for_parallelism,
    top_per_group,
    total,
)
from forumweave.operators.joins import lookup
from forumweave.operators.ordered import number_rows
from forumweave.sources.tables import read_table
from forumweave.storage.scratch import materialize
from forumweave.storage.store import TableStore
from forumweave.threads import (
    answers_with_questions,
    explode_tags,
    select_questions,
    with_tag_list,
)

_SCORE_SCALE = 1_000_000_000
# Added to every cue's count, so that a cue seen only once or twice does not get full confidence.
_SMOOTHING = 2
# Small enough that popularity affects the ranking only when the evidence is weak or tied.
_POPULARITY_WEIGHT = 0.1


def rank_tags(tag_occurrences: DataFrame, total_count: Column) -> DataFrame:
    """Return each ``tag`` with its relative frequency (``popularity``) and 1-based ``place``."""
    frequencies = (
        tag_occurrences.groupBy("tag")
        .count()
        .select("tag", (col("count") / total_count).alias("popularity"))
    )
    with_sort_key = materialize(frequencies.withColumn("order", -col("popularity")))
    return number_rows(with_sort_key, ["order", "tag"], "place").drop("order")


def learn_tag_associations(
    examples: DataFrame,
    tag_popularity: DataFrame,
    min_confidence: float,
    min_lift: float,
) -> DataFrame:
    """Mine association rules from ``cue`` (the antecedent) to ``tag``, with their ``confidence``.

    ``examples`` has the array columns ``cues`` and ``tag_list``. A cue's confidences sum to at most
    the number of tags per example, so ``min_confidence`` limits every cue to a few tags.
    """
    # Append a null tag to every list, so that the same pass also counts each cue's occurrences.
    counts = materialize(
        examples.withColumn("cue", explode("cues"))
        .withColumn("tag", explode(array_append("tag_list", None)))
        .groupBy("cue", "tag")
        .count()
    )
    cue_counts = counts.filter(isnull("tag")).selectExpr("cue", "count AS seen")
    candidate_rules = (
        counts.filter(isnotnull("tag"))
        .join(cue_counts, "cue")
        .withColumn("confidence", col("count") / (col("seen") + _SMOOTHING))
        .filter(col("confidence") >= min_confidence)
    )
    return (
        lookup(candidate_rules, tag_popularity, "tag", row_id="cue", keys_like=counts)
        .filter(col("count") / col("seen") >= min_lift * col("popularity"))
        .select("cue", "tag", "confidence", "popularity")
    )


def suggest_tags(
    questions: DataFrame, rules: DataFrame, tag_popularity: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` tags for each question, using only its title and full body."""
    question_words = questions.select(
        "question_id", explode(_distinct_words()).alias("cue")
    )
    evidence = lookup(question_words, rules, "cue", row_id="question_id").withColumn(
        "evidence", F.pow("confidence", 2)
    )
    fallback_limits = questions.select("question_id", lit(limit).alias("places"))
    scores = _score_tags(evidence, fallback_limits, "question_id", tag_popularity)
    return _top_tags(scores, "question_id", limit)


def recommend_tags(
    user_tags: DataFrame, rules: DataFrame, tag_popularity: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` new tags for each user, given their ``answers`` per ``tag``."""
    users = user_tags.groupBy("user_id").agg(
        F.sum("answers").alias("all_answers"), (count("*") + limit).alias("places")
    )
    interests = user_tags.withColumnRenamed("tag", "cue")
    evidence = lookup(
        interests.join(users, "user_id"),
        rules,
        "cue",
        row_id="user_id",
        keys_like=interests,
    ).withColumn("evidence", col("confidence") * col("answers") / col("all_answers"))
    scores = _score_tags(evidence, users, "user_id", tag_popularity)
    return _top_tags(
        scores.join(user_tags, ["user_id", "tag"], "left_anti"), "user_id", limit
    )


def tag_suggestions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = CUTOFF,
    limit: int = 3,
) -> DataFrame:
    """Learn word-to-tag rules from questions before ``cutoff`` and suggest tags for newer ones."""
    store = TableStore(spark, output_dir)
    questions = repartition_for_parallelism(
        select_questions(read_table(spark, data_dir, "posts")), "question_id"
    )
    is_train = col("asked_at") < timestamp_literal(cutoff)
    train = questions.filter(is_train)
    test = questions.filter(~is_train)

    tag_popularity = store.write(
        "tagging/tags", rank_tags(explode_tags(train), total(train, count("*")))
    )
    examples = with_tag_list(train).withColumn("cues", compute_once(_distinct_words()))
    rules = store.write(
        "tagging/cues",
        learn_tag_associations(
            examples, tag_popularity, min_confidence=0.1, min_lift=1.5
        ),
    )
    suggestions = suggest_tags(test, rules, tag_popularity, limit)
    return mark_hits(suggestions, explode_tags(test).select("question_id", "tag"))


def responder_tag_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = CUTOFF,
    limit: int = 5,
) -> DataFrame:
    """Recommend new tags to each responder that co-occur with tags they have answered in."""
    store = TableStore(spark, output_dir)
    answers = materialize(
        answers_with_questions(read_table(spark, data_dir, "posts"))
        .filter(isnotnull("responder_id"))
        .selectExpr("responder_id AS user_id", "answered_at", "tags")
    )
    is_train = col("answered_at") < timestamp_literal(cutoff)
    train = answers.filter(is_train)
    test = answers.filter(~is_train)

    user_tags = (
        explode_tags(train).groupBy("user_id", "tag").agg(count("*").alias("answers"))
    )
    user_tags = store.write("routing/known", user_tags)
    tag_popularity = store.write(
        "routing/tags", rank_tags(explode_tags(train), total(train, count("*")))
    )
    examples = with_tag_list(train).withColumn("cues", col("tag_list"))
    rules = store.write(
        "routing/cues",
        learn_tag_associations(
            examples, tag_popularity, min_confidence=0.02, min_lift=1.0
        ),
    )
    recommendations = recommend_tags(user_tags, rules, tag_popularity, limit)
    return mark_hits(
        recommendations, explode_tags(test).select("user_id", "tag").distinct()
    )


def _distinct_words() -> Column:
    return array_distinct(words("title", "body"))


def _score_tags(
    evidence: DataFrame, fallback_limits: DataFrame, key: str, tag_popularity: DataFrame
) -> DataFrame:
    """For each ``key``, score the tags with evidence and the ``places`` most popular tags."""

    def to_fixed_point(value: Column) -> Column:
        return (value * _SCORE_SCALE).cast("bigint")

    ranks = fallback_limits.select(
        key, explode(sequence(lit(1), "places")).alias("place")
    )
    fallback = lookup(ranks, tag_popularity, "place", row_id=key).withColumn(
        "evidence", lit(0.0)
    )
    columns = [key, "tag", "evidence", "popularity"]
    score = F.sum(to_fixed_point(col("evidence"))) + to_fixed_point(
        _POPULARITY_WEIGHT * F.max("popularity")
    )
    candidates = evidence.select(*columns).union(fallback.select(*columns))
    return candidates.groupBy(key, "tag").agg(score.alias("score"))


def _top_tags(scores: DataFrame, key: str, limit: int) -> DataFrame:
    return top_per_group(scores, [key], [desc("score"), "tag"], limit).select(
        key, "rank", "tag"
    )
