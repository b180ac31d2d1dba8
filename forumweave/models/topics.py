"""Topic modelling of question text with latent Dirichlet allocation (LDA). Tags are not used.

Every word of every question is included. Feature hashing keeps the model size independent of the
vocabulary, and common words are down-weighted by IDF rather than removed as stop words. Every
training iteration runs over the full corpus.
"""

from __future__ import annotations

from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_position,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from forumweave.functions.text import words
from forumweave.models.lda import fit_topics, unpack_sparse_vector, topic_mix
from forumweave.operators.frames import (
    compute_once,
    compact_for_write,
    repartition_deterministically,
    repartition_for_parallelism,
    top_per_group,
)
from forumweave.sources.tables import read_table
from forumweave.storage.scratch import materialize
from forumweave.storage.store import TableStore
from forumweave.threads import select_questions

KEYWORDS_PER_TOPIC = 8

_ITERATIONS = 20
# Added to each IDF value, so that a word appearing in every question keeps a non-zero weight.
_MIN_WEIGHT = 0.01


def discover_topics(
    posts: DataFrame, topics: int, features: int = 2**15
) -> tuple[DataFrame, DataFrame]:
    """Return the keywords per topic, and each question's ``topic_mix``, which sums to 1.

    A question with no words gets a uniform distribution and a null ``topic``.
    """
    questions = repartition_for_parallelism(select_questions(posts), "question_id")
    documents = materialize(
        questions.select("question_id", words("title", "body").alias("words"))
    )
    mix, max_weight = col("mix"), array_max("mix")
    topic_mixes = materialize(
        _with_topic_mix(documents, topics, features).select(
            "question_id",
            when(max_weight > 0, array_position(mix, max_weight) - 1)
            .cast("int")
            .alias("topic"),
            when(max_weight > 0, mix)
            .otherwise(lit([1 / topics] * topics))
            .alias("topic_mix"),
            "words",
        )
    )
    return _extract_topic_keywords(topic_mixes), topic_mixes.drop("words")


def question_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topics: int = 12,
    features: int = 2**15,
) -> DataFrame:
    """Write the topics table and return each question's topic mix and dominant topic's keywords."""
    topic_keywords, topic_mixes = discover_topics(
        read_table(spark, data_dir, "posts"), topics, features
    )
    stored_topics = TableStore(spark, output_dir).write(
        "topics", compact_for_write(topic_keywords)
    )
    # Safe to broadcast: the table has one row per topic.
    return topic_mixes.join(broadcast(stored_topics), "topic", "left").select(
        "question_id",
        "topic",
        array_join("keywords", " ").alias("keywords"),
        transform("topic_mix", lambda weight: F.round(weight, 4)).alias("topic_mix"),
    )


def _with_topic_mix(documents: DataFrame, topics: int, features: int) -> DataFrame:
    """Fit LDA and add each document's topic distribution as ``mix``, all zeros if it is empty."""
    if documents.filter(size("words") > 0).isEmpty():
        return documents.withColumn("mix", lit([0.0] * topics))
    term_counts = HashingTF(
        numFeatures=features, inputCol="words", outputCol="counts"
    ).transform(documents)
    idf_weights = IDF(inputCol="counts").fit(term_counts).idf + _MIN_WEIGHT
    idf_scaler = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="counts", outputCol="features"
    )
    vectors = idf_scaler.transform(term_counts).withColumn(
        "terms", unpack_sparse_vector("features")
    )
    corpus = repartition_deterministically(
        vectors.select("question_id", "terms"), ["question_id"]
    )
    model = fit_topics(corpus, topics, features, _ITERATIONS, seed=1)
    return vectors.withColumn(
        "mix", compute_once(topic_mix(documents.sparkSession, model, "terms"))
    )


def _extract_topic_keywords(topic_mixes: DataFrame) -> DataFrame:
    """Return each topic's keywords: words that are frequent in its questions and rare elsewhere."""
    word_counts = (
        topic_mixes.select("topic", explode(array_distinct("words")).alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    # Window partitions stay small: a word has at most one row per topic.
    weighted_words = word_counts.selectExpr(
        "*", "count / sum(count) OVER (PARTITION BY word) * count AS weight"
    )
    top_words = top_per_group(
        weighted_words, ["topic"], [desc("weight"), "word"], KEYWORDS_PER_TOPIC
    )
    ranked = sort_array(collect_list(struct("rank", "word", "weight")))
    return top_words.groupBy("topic").agg(
        ranked["word"].alias("keywords"), ranked["weight"].alias("weights")
    )
