"""Cross-table consistency audits for the warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from forumweave import codes
from forumweave.functions.times import hours_between
from forumweave.operators.frames import union_all
from forumweave.operators.joins import lookup
from forumweave.schema import TIMESTAMP
from forumweave.sources.tables import read_table, read_tables
from forumweave.threads import is_answer, is_question

# Vote timestamps have only day precision, so this rule compares dates.
_DAY_RULE = "vote_before_post"


def find_stale_counters(
    posts: DataFrame, comments: DataFrame, votes: DataFrame
) -> DataFrame:
    """Return one row per post and stored counter that is null or differs from the detail tables."""
    vote_type = col("vote_type_id")
    increments = union_all(
        [
            votes.filter(vote_type.isin(codes.UP_VOTE, codes.DOWN_VOTE)).select(
                "post_id",
                when(vote_type == codes.UP_VOTE, 1).otherwise(-1).alias("score"),
            ),
            comments.select("post_id", lit(1).alias("comment_count")),
            posts.filter(is_answer()).select(
                col("parent_id").alias("post_id"), lit(1).alias("answer_count")
            ),
        ]
    )
    counter_names = ["score", "comment_count", "answer_count"]
    actual_totals = increments.groupBy("post_id").agg(
        *(F.sum(n).alias(f"actual_{n}") for n in counter_names)
    )
    counters = [
        struct(
            lit(name).alias("counter"),
            col(name).cast("bigint").alias("stored"),
            coalesce(f"actual_{name}", lit(0)).alias("actual"),
        )
        for name in counter_names
    ]
    return (
        posts.withColumnRenamed("id", "post_id")
        .join(actual_totals, "post_id", "left")
        .select("post_id", "post_type_id", inline(array(*counters)))
        .filter(is_question() | (col("counter") != "answer_count"))
        .filter(~col("stored").eqNullSafe(col("actual")))
        .withColumn("difference", col("stored") - col("actual"))
        .drop("post_type_id")
    )


def find_chronology_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one violation per rule and row that predates the post or user it references."""
    posts, users = tables["posts"], tables["users"]
    post_children = [
        _select_child_rows(
            "answer_before_parent", posts.filter(is_answer()), "parent_id"
        ),
        _select_child_rows("comment_before_post", tables["comments"], "post_id"),
        _select_child_rows(_DAY_RULE, tables["votes"], "post_id"),
    ]
    user_children = [
        _select_child_rows("post_before_owner", posts, "owner_user_id"),
        _select_child_rows(
            "badge_before_user", tables["badges"], "user_id", time="date"
        ),
    ]
    return _rows_predating_parent(union_all(post_children), posts).union(
        _rows_predating_parent(union_all(user_children), users)
    )


def find_invalid_post_references(posts: DataFrame) -> DataFrame:
    """Return one row per parent or accepted-answer reference to an existing but incorrect post."""
    references = posts.selectExpr(
        "id AS post_id",
        "archive_version",
        "stack(2, 'parent_id', parent_id, 'accepted_answer_id', accepted_answer_id)"
        " AS (column_name, referenced_id)",
    ).filter(isnotnull("referenced_id"))
    targets = posts.selectExpr(
        "id AS referenced_id",
        "archive_version AS their_archive",
        "post_type_id",
        "parent_id",
    )
    is_parent = col("column_name") == "parent_id"
    problem = (
        when(col("their_archive") != col("archive_version"), "other_archive")
        .when(is_parent, when(~is_question(), "not_a_question"))
        .when(~is_answer(), "not_an_answer")
        .when(~col("parent_id").eqNullSafe(col("post_id")), "other_question")
    )
    return (
        lookup(references, targets, "referenced_id", row_id="post_id")
        .select("post_id", "column_name", "referenced_id", problem.alias("problem"))
        .filter(isnotnull("problem"))
    )


def post_counter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts whose stored score, answer count or comment count is stale."""
    return find_stale_counters(
        *read_tables(spark, data_dir, "posts", "comments", "votes")
    )


def time_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that predate their parent. They distort response times or indicate a bad remap."""
    names = ("posts", "users", "comments", "votes", "badges")
    return find_chronology_violations(
        {name: read_table(spark, data_dir, name) for name in names}
    )


def misdirected_links_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references between posts that pass the foreign key check but point to the wrong post.

    A source id that was never remapped often collides with the surrogate key of an unrelated post.
    """
    return find_invalid_post_references(read_table(spark, data_dir, "posts"))


def _select_child_rows(
    rule: str, df: DataFrame, foreign_key: str, time: str = "creation_date"
) -> DataFrame:
    return df.filter(isnotnull(foreign_key)).select(
        lit(rule).alias("rule"),
        col("id").alias("row_id"),
        col(foreign_key).alias("referenced_id"),
        col(time).alias("dated"),
    )


def _rows_predating_parent(children: DataFrame, parents: DataFrame) -> DataFrame:
    child_ts, parent_ts = (
        f"if(rule = '{_DAY_RULE}', CAST(date({time_col}) AS {TIMESTAMP}), {time_col})"
        for time_col in ("dated", "creation_date")
    )
    parent_dates = parents.selectExpr("id AS referenced_id", "creation_date")
    return (
        lookup(children, parent_dates, "referenced_id", row_id="row_id")
        .filter(f"{child_ts} < {parent_ts}")
        .select(
            "rule",
            "row_id",
            "referenced_id",
            hours_between(child_ts, parent_ts).alias("hours_early"),
        )
    )
