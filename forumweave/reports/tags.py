"""Tag reports: co-occurrence, summary statistics, top responders and monthly trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    size,
    zeroifnull,
)

from forumweave.functions.tags import tag_list
from forumweave.functions.times import (
    non_negative_hours_between,
    month_number,
    month_of,
)
from forumweave.operators.frames import top_per_group, total
from forumweave.operators.joins import KeyProbe, lookup
from forumweave.operators.statistics import median, summarize
from forumweave.sources.tables import read_table, read_tables
from forumweave.storage.scratch import materialize_if_costly
from forumweave.threads import (
    select_answers,
    answers_with_questions,
    explode_tags,
    explode_tag_pairs,
    select_questions,
    questions_with_first_answer,
    select_responders,
)


def tag_affinities(posts: DataFrame) -> DataFrame:
    """Compute question counts, Jaccard index and lift for each pair of co-occurring tags."""
    questions = select_questions(posts)
    tag_counts = explode_tags(questions).groupBy("tag").count()
    tagged_count = total(questions, count_if(size(tag_list("tags")) > 0))
    pair_count, count1, count2 = map(
        col, ("questions", "tag1_questions", "tag2_questions")
    )
    grouped_pairs = explode_tag_pairs(questions).groupBy("tag1", "tag2")
    pairs = materialize_if_costly(grouped_pairs.agg(count("*").alias("questions")))
    key_probe = KeyProbe(pairs, [["tag1"], ["tag2"]])
    for tag, other_tag in ("tag1", "tag2"), ("tag2", "tag1"):
        counts = tag_counts.toDF(tag, f"{tag}_questions")
        pairs = lookup(pairs, counts, tag, row_id=other_tag, keys_like=key_probe)
    return pairs.select(
        "tag1",
        "tag2",
        pair_count,
        count1,
        count2,
        (pair_count / (count1 + count2 - pair_count)).alias("jaccard"),
        (
            pair_count.cast("double") * tagged_count / (count1.cast("double") * count2)
        ).alias("lift"),
    )


def summarize_tags(posts: DataFrame) -> DataFrame:
    """Aggregate question counts, askers, views, score and time to first answer per tag."""
    answers = select_answers(posts).selectExpr(
        "answer_id AS accepted_answer_id", "true AS is_solved"
    )
    questions = lookup(
        questions_with_first_answer(posts),
        answers,
        "accepted_answer_id",
        "left",
        row_id="question_id",
        keys_like=select_questions(posts),
    ).select(
        "tags",
        "is_solved",
        "closed_date",
        "asker_id",
        "view_count",
        "question_score",
        non_negative_hours_between("asked_at", "first_answer_at").alias("hours"),
    )
    return summarize(
        explode_tags(materialize_if_costly(questions)),
        ["tag"],
        questions=count("*"),
        answered=count("hours"),
        accepted=count("is_solved"),
        closed=count("closed_date"),
        askers=count_distinct("asker_id"),
        total_views=F.sum(zeroifnull("view_count")),
        avg_score=avg("question_score"),
        median_first_answer_hours=median("hours"),
    )


def top_responders(posts: DataFrame, users: DataFrame, limit: int = 5) -> DataFrame:
    """Return each tag's top ``limit`` responders by total score, with their share of answers."""
    responder_stats = materialize_if_costly(
        explode_tags(answers_with_questions(posts))
        .groupBy("tag", "responder_id")
        .agg(
            count("*").alias("answers"),
            count_if("accepted").alias("accepted"),
            F.sum("score").alias("total_score"),
        )
        .join(select_responders(users).drop("reputation"), "responder_id")
    )
    rank_order = [desc("total_score"), desc("answers"), "responder_id"]
    return (
        top_per_group(responder_stats, ["tag"], rank_order, limit)
        .join(
            responder_stats.groupBy("tag").agg(F.sum("answers").alias("tag_answers")),
            "tag",
        )
        .select(
            "tag",
            "rank",
            col("responder_id").alias("user_id"),
            "display_name",
            "answers",
            "accepted",
            "total_score",
            (col("answers") / col("tag_answers")).alias("answer_share"),
        )
    )


def tags_by_month(posts: DataFrame) -> DataFrame:
    """Count questions per tag and month, with share, moving average and running total."""
    questions = select_questions(posts).withColumn("month", month_of("asked_at"))
    monthly_totals = questions.groupBy("month").agg(count("*").alias("all_questions"))
    # A tag has at most one row per calendar month, so window partitions stay small.
    monthly_window = Window.partitionBy("tag").orderBy("month_no")
    volume = F.sum("questions")
    return (
        explode_tags(questions)
        .groupBy("tag", "month")
        .agg(count("*").alias("questions"))
        .join(monthly_totals, "month")
        .withColumn("month_no", month_number("month"))
        .select(
            "tag",
            "month",
            "questions",
            (col("questions") / col("all_questions")).alias("share"),
            zeroifnull(volume.over(monthly_window.rangeBetween(-1, -1))).alias(
                "previous_month"
            ),
            (volume.over(monthly_window.rangeBetween(-2, 0)) / 3).alias("avg_3_months"),
            volume.over(monthly_window).alias("to_date"),
        )
    )


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report co-occurrence metrics for each tag pair."""
    return tag_affinities(read_table(spark, data_dir, "posts"))


def tag_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report question volume and response statistics for each tag."""
    return summarize_tags(read_table(spark, data_dir, "posts"))


def tag_experts(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Report each tag's top responders and their share of its answers."""
    return top_responders(*read_tables(spark, data_dir, "posts", "users"), limit)


def monthly_tag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly question volume, share and growth for each tag."""
    return tags_by_month(read_table(spark, data_dir, "posts"))
