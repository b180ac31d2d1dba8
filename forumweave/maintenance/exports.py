"""Export the warehouse as XML archives or JSON thread documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from forumweave.functions.tags import tag_list
from forumweave.functions.values import format_value
from forumweave.functions.xml import strip_invalid_xml_chars
from forumweave.maintenance.rewrite import rewrite_references
from forumweave.operators.joins import lookup
from forumweave.operators.keys import remap_foreign_keys
from forumweave.operators.ordered import GroupSum, RunningSum, scan_groups
from forumweave.plans.records import build_typed_records
from forumweave.schema import PARENT_TABLES, POSTS, TABLES, Table
from forumweave.sources.archives import FOLDER_COLUMNS, ArchiveFolders, find_archives
from forumweave.sources.tables import read_table, read_tables
from forumweave.storage.files import escape_glob
from forumweave.storage.scratch import materialize_if_costly
from forumweave.storage.store import TableStore
from forumweave.threads import select_answers, answers_with_questions, select_questions


def restore_source_ids(table: Table, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Map user or post keys back to source ids. References outside the archive become null."""
    inverse_maps = {
        field.name: parents[field.references].selectExpr(
            "archive_version", "id AS original_id", "original_id AS id"
        )
        for field in table.foreign_keys
    }
    remapped = rewrite_references(
        parents[table.name],
        table,
        lambda df: remap_foreign_keys(df, inverse_maps, row_id="id"),
        inverse_maps.values(),
    )
    return remapped.withColumn("id", col("original_id"))


def write_xml(df: DataFrame, table: Table, path: str) -> None:
    """Append a table to each archive folder under ``path``, writing one XML document per task."""
    attributes = []
    for field in table.dump_fields:
        text = format_value(field.name, field.data_type)
        text = strip_invalid_xml_chars(text) if field.data_type == "string" else text
        attributes.append(text.alias(f"_{field.attribute}"))
    records = df.select(
        "archive_version", lit(table.file_name).alias("file_name"), *attributes
    )
    writer = records.write.mode("append").partitionBy(*FOLDER_COLUMNS)
    writer.xml(path, rootTag=table.name, rowTag="row")


def nest_threads(posts: DataFrame, users: DataFrame, comments: DataFrame) -> DataFrame:
    """Return one row per question with nested answers: accepted first, then by descending score."""
    comment_counts = comments.groupBy("post_id").agg(count("*").alias("comments"))
    sortable_answer = struct(
        (-col("score").cast("bigint")).alias("order"),
        "answer_id",
        "score",
        zeroifnull("comments").alias("comments"),
    )
    answers = (
        select_answers(posts)
        .join(
            comment_counts.withColumnRenamed("post_id", "answer_id"),
            "answer_id",
            "left",
        )
        .groupBy("question_id")
        .agg(sort_array(collect_list(sortable_answer)).alias("best_first"))
    )
    answer_structs = transform(
        coalesce("best_first", array()),
        lambda answer: struct(
            answer["answer_id"].alias("answer_id"),
            answer["score"].alias("score"),
            answer["answer_id"].eqNullSafe(col("accepted_answer_id")).alias("accepted"),
            answer["comments"].alias("comments"),
        ),
    )
    accepted_first = concat(
        F.filter("answers", lambda answer: answer["accepted"]),
        F.filter("answers", lambda answer: ~answer["accepted"]),
    )
    askers = users.select(col("id").alias("asker_id"), "display_name")
    return (
        lookup(
            select_questions(posts), askers, "asker_id", "left", row_id="question_id"
        )
        .join(
            comment_counts.withColumnRenamed("post_id", "question_id"),
            "question_id",
            "left",
        )
        .join(answers, "question_id", "left")
        .withColumn("answers", answer_structs)
        .select(
            "question_id",
            "title",
            coalesce("display_name", "owner_display_name").alias("asker_name"),
            tag_list("tags").alias("tag_list"),
            zeroifnull("comments").alias("comments"),
            accepted_first.alias("answers"),
        )
    )


def page_threads(posts: DataFrame, page_size: int) -> DataFrame:
    """Split each thread's answer ids into fixed-size pages, ordered as in ``nest_threads``."""
    sort_keys = answers_with_questions(posts).select(
        "question_id",
        (~col("accepted")).alias("not_accepted"),
        (-col("score").cast("bigint")).alias("demerit"),
        "answer_id",
        lit(1).alias("one"),
    )
    ranked = scan_groups(
        materialize_if_costly(sort_keys),
        ["question_id"],
        ["not_accepted", "demerit", "answer_id"],
        place=RunningSum("one"),
        answers=GroupSum("one"),
    )
    page = ceil(col("place") / page_size).alias("page")
    sorted_answers = sort_array(collect_list(struct("place", "answer_id")))
    return ranked.groupBy("question_id", page, "answers").agg(
        sorted_answers["answer_id"].alias("answer_ids")
    )


def export_archive_xml(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export users and posts as XML per source archive, and return the posts read back from it."""
    parents = {name: read_table(spark, data_dir, name) for name in PARENT_TABLES}

    def write_archives(path: str) -> None:
        for name in PARENT_TABLES:
            write_xml(restore_source_ids(TABLES[name], parents), TABLES[name], path)

    archives = find_archives(
        spark, TableStore(spark, output_dir).export("archives", write_archives)
    )
    return build_typed_records(
        ArchiveFolders(spark, archives).lines(POSTS.file_name), POSTS
    ).selectExpr(
        "archive_version",
        "original_id AS source_id",
        "post_type_id",
        "creation_date",
        "owner_user_id AS owner_source_id",
        "last_editor_user_id AS editor_source_id",
        "parent_id AS parent_source_id",
        "accepted_answer_id AS accepted_source_id",
        "title",
        "body",
    )


def question_thread_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export threads as JSON Lines for search or serving, and return the documents."""
    threads = nest_threads(*read_tables(spark, data_dir, "posts", "users", "comments"))
    writer = threads.write.option("ignoreNullFields", False)
    path = TableStore(spark, output_dir).export("threads", writer.json)
    return spark.read.schema(threads.schema).json(escape_glob(path))


def question_thread_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_size: int = 30,
) -> DataFrame:
    """Write every thread's ranked answers in pages, to support threads too long for a document."""
    pages = page_threads(read_table(spark, data_dir, "posts"), page_size)
    return TableStore(spark, output_dir).write("thread_pages", pages)
