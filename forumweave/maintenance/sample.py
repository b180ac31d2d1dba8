"""Build a small development warehouse by sampling complete threads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, xxhash64, zeroifnull

from forumweave.operators.frames import union_all
from forumweave.operators.joins import lookup
from forumweave.parallel import map_parallel
from forumweave.quality.integrity import reference_values
from forumweave.sources.tables import read_table
from forumweave.storage.scratch import materialize_if_costly
from forumweave.storage.store import TableStore
from forumweave.threads import is_answer, is_question, select_questions, thread_members

_CHILD_TABLES = ("comments", "votes")
_HASH_BUCKETS = 2**32


def store_sample(
    tables: Mapping[str, DataFrame], store: TableStore, fraction: float, seed: int
) -> dict[str, DataFrame]:
    """Write a fraction of the threads with all their comments, votes and referenced users.

    Sampling is deterministic: it depends only on the question id and the seed.
    """

    def is_sampled(question_id_col: str) -> Column:
        return (
            pmod(xxhash64(question_id_col, lit(seed)), _HASH_BUCKETS)
            < fraction * _HASH_BUCKETS
        )

    posts = tables["posts"]
    questions = posts.filter(is_question() & is_sampled("id"))
    answers = lookup(
        posts.filter(is_answer() & is_sampled("parent_id")),
        questions.select(col("id").alias("parent_id")),
        "parent_id",
        "left_semi",
        row_id="id",
    )
    sample = {"posts": store.write("posts", questions.unionByName(answers))}
    post_ids = sample["posts"].select(col("id").alias("post_id"))

    def write_child_table(name: str) -> tuple[str, DataFrame]:
        child_df = lookup(tables[name], post_ids, "post_id", "left_semi", row_id="id")
        return name, store.write(name, child_df.select(*tables[name].columns))

    sample.update(map_parallel(store.spark, write_child_table, _CHILD_TABLES))
    user_ids = (
        reference_values({**sample, "users": tables["users"]})
        .filter(col("parent_table") == "users")
        .select(col("referenced_id").alias("id"))
        .distinct()
    )
    sample["users"] = store.write(
        "users",
        tables["users"].join(materialize_if_costly(user_ids), "id", "left_semi"),
    )
    return sample


def thread_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the answers, comments and votes in each question's thread."""
    posts = tables["posts"]
    child_rows = union_all(
        tables[name].select("post_id", lit(1).alias(name)) for name in _CHILD_TABLES
    )
    counts_by_post = child_rows.groupBy("post_id").agg(
        *(count(name).alias(name) for name in _CHILD_TABLES)
    )
    sizes = (
        thread_members(posts)
        .join(counts_by_post, "post_id", "left")
        .groupBy("question_id")
        .agg(
            count_if(is_answer()).alias("answers"),
            *(F.sum(zeroifnull(name)).alias(name) for name in _CHILD_TABLES),
        )
    )
    return (
        select_questions(posts)
        .select("question_id", "archive_version")
        .join(sizes, "question_id")
    )


def sample_threads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Write a deterministic sample of threads to a small warehouse and return their sizes."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("posts", "users", *_CHILD_TABLES)
    }
    return thread_sizes(
        store_sample(tables, TableStore(spark, output_dir), fraction, seed)
    )
