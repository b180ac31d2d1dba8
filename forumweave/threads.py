"""Shared views of the posts table: questions, answers and the joins between them.

Columns are aliased so that the views can be joined without name collisions. The views expose more
columns than any one job needs; Spark prunes the unused ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, when

from forumweave import codes
from forumweave.functions.tags import has_tag, tag_list
from forumweave.functions.times import non_negative_hours_between
from forumweave.operators.frames import compute_once
from forumweave.operators.joins import lookup


def is_question() -> Column:
    return expr(f"post_type_id = {codes.QUESTION}")


def is_answer() -> Column:
    return expr(f"post_type_id = {codes.ANSWER}")


def select_questions(posts: DataFrame) -> DataFrame:
    return posts.filter(is_question()).selectExpr(
        "id AS question_id",
        "archive_version",
        "creation_date AS asked_at",
        "owner_user_id AS asker_id",
        "score AS question_score",
        "accepted_answer_id",
        "view_count",
        "closed_date",
        "title",
        "body",
        "tags",
        "owner_display_name",
    )


def select_answers(posts: DataFrame) -> DataFrame:
    return posts.filter(is_answer()).selectExpr(
        "id AS answer_id",
        "parent_id AS question_id",
        "archive_version AS answer_archive",
        "creation_date AS answered_at",
        "owner_user_id AS responder_id",
        "score",
        "body AS answer_body",
    )


def select_responders(users: DataFrame) -> DataFrame:
    return users.selectExpr("id AS responder_id", "display_name", "reputation")


def thread_members(posts: DataFrame) -> DataFrame:
    """Return each question and answer as ``post_id``, with the ``question_id`` of its thread."""
    question_id = when(is_question(), col("id")).otherwise(col("parent_id"))
    thread_posts = posts.filter(is_question() | is_answer())
    return (
        thread_posts.withColumn("question_id", question_id)
        .withColumnRenamed("id", "post_id")
        .select("post_id", "question_id", "post_type_id", "creation_date")
    )


def solved_questions(posts: DataFrame, tag: str | None = None) -> DataFrame:
    """Return questions with a non-null ``accepted_answer_id``, optionally filtered by ``tag``."""
    solved = select_questions(posts).filter("accepted_answer_id IS NOT NULL")
    return solved if tag is None else solved.filter(has_tag("tags", tag))


def accepted_answers(
    posts: DataFrame,
    users: DataFrame,
    tag: str | None = None,
    *,
    per_question: dict[str, Column] | None = None,
) -> DataFrame:
    """Join solved questions to their accepted answer and its owner, adding the elapsed ``hours``.

    A question is dropped if the accepted post is not an answer or that post's owner is unknown. If
    an answer predates its question, for example after a merge, ``hours`` is clamped to zero. The
    ``per_question`` columns are computed before the joins to avoid shuffling the text they read.
    """
    questions = solved_questions(posts, tag).withColumnRenamed(
        "accepted_answer_id", "answer_id"
    )
    if per_question:
        questions = questions.withColumns(per_question)
    answers = select_answers(posts).drop("question_id")
    pairs = lookup(questions, answers, "answer_id", row_id="question_id")
    return lookup(
        pairs,
        select_responders(users),
        "responder_id",
        row_id="question_id",
        keys_like=answers,
    ).withColumn("hours", non_negative_hours_between("asked_at", "answered_at"))


def answers_with_questions(posts: DataFrame) -> DataFrame:
    """Inner join answers to their parent questions, adding ``hours`` and ``accepted``."""
    pairs = lookup(
        select_answers(posts),
        select_questions(posts),
        "question_id",
        row_id="answer_id",
    )
    return pairs.withColumns(
        {
            "hours": non_negative_hours_between("asked_at", "answered_at"),
            "accepted": col("answer_id").eqNullSafe(col("accepted_answer_id")),
        }
    )


def questions_with_first_answer(posts: DataFrame) -> DataFrame:
    """Return each question with ``first_answer_at``, which is null if it has no answer."""
    first_answers = (
        select_answers(posts)
        .groupBy("question_id")
        .agg(F.min("answered_at").alias("first_answer_at"))
    )
    return select_questions(posts).join(first_answers, "question_id", "left")


def explode_tags(df: DataFrame) -> DataFrame:
    """Explode ``tags`` into one row per ``tag``."""
    return df.withColumn("tag", explode(tag_list("tags")))


def with_tag_list(df: DataFrame) -> DataFrame:
    """Parse ``tags`` into the array column ``tag_list``."""
    return df.withColumn("tag_list", compute_once(tag_list("tags")))


def explode_tag_pairs(df: DataFrame) -> DataFrame:
    """Explode each row into tag pairs with ``tag1 < tag2``. Few tags per row keep fan-out low."""
    return (
        with_tag_list(df)
        .withColumn("tag1", explode("tag_list"))
        .withColumn("tag2", explode("tag_list"))
        .filter(col("tag1") < col("tag2"))
    )
