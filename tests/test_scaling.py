"""Query plan tests for scalability problems that results on small datasets cannot reveal."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from forumweave.jobs import JOBS
from forumweave.models.duplicates import find_similar_older_questions
from forumweave.operators.ordered import number_rows
from forumweave.session import changed_settings
from forumweave.sources.tables import read_table
from tests.building import at_hour, make_dataframe, make_question, write_folder

READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if re.search(r"reports|history|audits", job.__module__)
]


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_jobs_use_equi_joins_and_no_python_udfs(
    spark, odd_data, either_size, capsys, name
):
    plan = get_query_plan(JOBS[name](spark, odd_data), capsys)
    assert not re.search("NestedLoopJoin|CartesianProduct|EvalPython|InPandas", plan)


def test_tag_pair_report_pushes_down_filter_and_prunes_text_columns(
    spark, sample_data, capsys
):
    plan = get_query_plan(JOBS["tag_pair_response_stats"](spark, sample_data), capsys)
    assert "StringContains(tags,|postgresql|)" in plan
    assert not re.search("ReadSchema.*(body|title|about_me)", plan)


def test_lowest_scored_answers_use_single_plan_without_shuffling_full_body(
    spark, sample_data, as_if_large, capsys
):
    plan = get_query_plan(
        JOBS["lowest_scored_accepted_answers"](spark, sample_data), capsys
    )
    (body_attribute,) = set(re.findall(r"Scan parquet ?\nOutput .*\b(body#\d+)", plan))
    assert not re.search(rf"Exchange\nInput .*{body_attribute}\b", plan)


@pytest.mark.parametrize(
    ("name", "body_shuffles"),
    [("load_posts", 1), ("migrate_archives", 1), ("check_primary_key", 0)],
)
def test_shuffles_body_at_most_once_and_raw_lines_only_when_rejected(
    spark, sample_data, as_if_large, monkeypatch, name, body_shuffles
):
    shuffle_row_counts = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def record_shuffles(writer, path):
        """Record the row count of each shuffle containing body or line_text, then write."""
        execution = writer._df.select("*")._jdf.queryExecution()
        stack = [execution.executedPlan()]
        while stack:
            node = stack.pop()
            stack += [node.children().apply(n) for n in range(node.children().size())]
            columns = (
                node.schema().fieldNames() if node.nodeName() == "Exchange" else []
            )
            for column in {"body", "line_text"}.intersection(columns):
                shuffle_row_counts[column].append(node.child().execute().count())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles)
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        JOBS[name](spark, sample_data)
    assert len(shuffle_row_counts["body"]) == body_shuffles
    line_count = read_table(spark, sample_data, "dump_lines").count()
    assert 0 < max(shuffle_row_counts["line_text"]) < line_count / 20


def test_duplicate_search_shuffles_few_rows_per_question(spark, tmp_path, monkeypatch):
    shuffle_row_counts = []
    original_write = DataFrameWriter.parquet
    rng = random.Random(2)

    def record_shuffles(writer, path):
        stack = [writer._df.select("*")._jdf.queryExecution().executedPlan()]
        while stack:
            node = stack.pop()
            stack += [node.children().apply(n) for n in range(node.children().size())]
            if node.nodeName() == "Exchange":
                shuffle_row_counts.append(node.child().execute().count())
        original_write(writer, path)

    def make_random_text(word_count):
        return " ".join(f"w{rng.randrange(200)}" for _ in range(word_count))

    posts = [
        make_question(
            id, "|a|b|", hour=id, title=make_random_text(8), body=make_random_text(30)
        )
        for id in range(600)
    ]
    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles)
    monkeypatch.setattr("forumweave.models.duplicates._BLOCK_SIZE", 30)
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matches_df = find_similar_older_questions(
            make_dataframe(spark, "posts", posts), str(at_hour(0)), 5
        )
        matches_df.write.parquet(str(tmp_path / "found"))
    assert 0 < sum(shuffle_row_counts) < 12 * len(posts)


def test_top_n_per_group_applies_limit_before_shuffle(spark, sample_data, capsys):
    plan = get_query_plan(
        JOBS["lowest_scored_accepted_per_tag"](spark, sample_data), capsys
    )
    assert "row_number(), 50, Partial" in plan


@pytest.mark.parametrize(
    ("name", "rows"), [("tag_cooccurrence", 60), ("tag_association_rules", 120)]
)
def test_hot_tag_is_salted_across_partitions(
    spark, tmp_path, as_if_large, capsys, name, rows
):
    posts = [make_question(id, tags=f"|common|rare-{id % 60}|") for id in range(300)]
    result_df = JOBS[name](spark, write_folder(tmp_path / "data", posts=posts))
    assert re.search(
        r"hashpartitioning\((tag1|antecedent)#\d+, _salt#",
        get_query_plan(result_df, capsys),
    )
    assert result_df.count() == rows


def test_surrogate_key_generation_is_distributed_across_tasks(spark, sample_data):
    votes_df = read_table(spark, sample_data, "votes")
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_rows(votes_df, ["id"], "number").withColumn(
            "task", spark_partition_id()
        )
        rows_per_task = Counter(row.task for row in numbered_df.collect())
    assert max(rows_per_task.values()) < votes_df.count() / 4


def test_xml_is_parsed_once(spark, sample_data, capsys):
    assert (
        get_query_plan(JOBS["field_discovery"](spark, sample_data), capsys).count(
            "array_distinct"
        )
        == 1
    )
