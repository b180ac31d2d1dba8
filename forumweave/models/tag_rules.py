"""Association rule mining on question tags."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    explode,
    size,
    sort_array,
)

from forumweave.functions.tags import SEPARATOR
from forumweave.operators.joins import KeyProbe, lookup
from forumweave.sources.tables import read_table
from forumweave.storage.scratch import materialize
from forumweave.storage.sizes import shuffle_partitions
from forumweave.threads import select_questions, with_tag_list


def mine_tag_rules(posts: DataFrame, min_support: int = 5) -> DataFrame:
    """Return all single-consequent tag rules supported by at least ``min_support`` questions.

    FP-growth aggregates identical tag lists before the shuffle and extends only frequent itemsets,
    so neither a common tag nor a long list multiplies the work.
    """
    transactions = (
        with_tag_list(select_questions(posts))
        .select("tag_list")
        .filter(size("tag_list") > 0)
    )
    num_transactions = transactions.count()
    # Spark expects a fraction and converts it back to a count by rounding up.
    support_fraction = min(1.0, (min_support - 0.5) / max(num_transactions, 1))
    fp_growth = FPGrowth(
        itemsCol="tag_list",
        minSupport=support_fraction,
        numPartitions=shuffle_partitions(posts.sparkSession),
    )
    model = fp_growth.fit(
        transactions if num_transactions >= min_support else transactions.limit(0)
    )
    itemsets = materialize(model.freqItemsets)
    itemset_counts = itemsets.select(_format_tags(col("items")), "freq")
    tag_counts = itemsets.filter(size("items") == 1).select(col("items")[0], "freq")
    confidence = col("freq") / col("antecedent_support")
    rules = (
        itemsets.filter(size("items") > 1)
        .withColumn("consequent", explode("items"))
        .withColumn(
            "antecedent", _format_tags(array_remove("items", col("consequent")))
        )
    )
    key_probe = KeyProbe(rules, [["antecedent"], ["consequent"]])
    for join_key, counts in ("antecedent", itemset_counts), ("consequent", tag_counts):
        counts = counts.toDF(join_key, f"{join_key}_support")
        rules = lookup(rules, counts, join_key, row_id="items", keys_like=key_probe)
    return rules.select(
        "antecedent",
        "consequent",
        col("freq").alias("support"),
        confidence.alias("confidence"),
        (confidence * num_transactions / col("consequent_support")).alias("lift"),
    )


def tag_association_rules(
    spark: SparkSession, data_dir: str, min_support: int = 5
) -> DataFrame:
    """Return tag association rules with confidence and lift, for antecedents of any size."""
    return mine_tag_rules(read_table(spark, data_dir, "posts"), min_support)


def _format_tags(tags: Column) -> Column:
    return array_join(sort_array(tags), SEPARATOR)
