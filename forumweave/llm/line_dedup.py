"""Deduplication of repeated runs of lines, across and within documents.

Documents are encoded as sequences of line ids. In the suffix array, all occurrences of a run are
adjacent and form an interval in which the longest common prefix (LCP) of neighbours is at least
the run's length. The first occurrence in each interval is kept. Uses only DataFrame functions, and
the texts are shuffled once, for the join with the runs to remove.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from forumweave.llm.corpus import document_key, unique_column_name
from forumweave.llm.suffix_array import build_suffix_array
from forumweave.operators.joins import lookup
from forumweave.operators.ordered import RunningSum, scan_groups
from forumweave.storage.scratch import materialize


def remove_repeated_lines(
    documents: DataFrame, *, min_chars: int = 50, doublings_per_sort: int = 4
) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, keeping the first occurrence of each.

    Lines are split on ``\\n`` and compared exactly. A run of one or more lines qualifies if it has
    at least ``min_chars`` characters, counting one per line ending, so a short line such as a
    closing brace is only removed as part of a longer passage. A run is a duplicate if it also
    starts in a document with a smaller ``doc_id``, or earlier in the same document.
    ``removed_runs`` lists the removed runs by ``first_line`` (zero-based) and ``n_lines``, and
    ``n_lines_removed`` is their total line count.

    Returns one row per input row; empty input yields empty output. Null texts stay null, and a text
    with all lines removed becomes empty. Null ids sort first, and different texts with the same id
    are ordered by hash. Rows with the same id and text count as one document and get the same
    result. Other columns are preserved unless an output column overwrites them.
    ``doublings_per_sort`` only affects speed.
    """
    lines = materialize(_with_depths(_repeated_lines(documents), min_chars))
    earliest = F.min(struct("document", "position", "depths"))
    suffix_array = build_suffix_array(
        lines, ["document", "stretch"], earliest, doublings_per_sort
    )
    runs = _merge_runs(
        _find_duplicate_runs(lines, _find_first_occurrences(suffix_array))
    )

    key_col = unique_column_name(documents, "document")
    runs_col = unique_column_name(documents, "runs")
    joined = documents.join(
        runs.toDF(key_col, runs_col), document_key() == col(key_col), "left"
    )
    removed = coalesce(runs_col, array())
    results = {
        "text": when(isnull(runs_col), col("text")).otherwise(
            _remove_runs(col(runs_col))
        ),
        "removed_runs": removed,
        "n_lines_removed": aggregate(
            removed, lit(0), lambda acc, run: acc + run.n_lines
        ),
    }
    return joined.withColumns(results).drop(key_col, runs_col)


def _repeated_lines(documents: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, each with a ``symbol`` identifying its content.

    A repeated run cannot contain a unique line, so those can be excluded from the suffix array.
    """
    hashes = [xxhash64(lit(seed), "line").alias(f"hash_{seed}") for seed in (0, 1)]
    hash_cols = ["hash_0", "hash_1"]
    lines = materialize(
        documents.select(document_key().alias("document"), "text")
        .select("document", posexplode(split("text", "\n")).alias("position", "line"))
        .select("document", "position", (length("line") + 1).alias("chars"), *hashes)
    )
    symbols = materialize(
        lines.groupBy(*hash_cols)
        .count()
        .filter(col("count") > 1)
        .select(*hash_cols, monotonically_increasing_id().alias("symbol"))
    )
    # Deduplicate repeated rows here, reusing the shuffle that the per-document windows need anyway.
    return (
        lookup(lines, symbols, hash_cols, row_id="document")
        .groupBy("document")
        .agg(collect_set(struct("position", "chars", "symbol")).alias("lines"))
        .select("document", inline("lines"))
    )


def _with_depths(lines: DataFrame, min_chars: int) -> DataFrame:
    """Group consecutive lines by ``stretch`` and list the candidate run lengths at each line.

    Every qualifying run is covered by its sub-runs that would fall below ``min_chars`` without
    their last line, or without their first. If the run is a duplicate, so are these sub-runs, so
    only they need to be checked. There are at most two of them per line.
    """
    document_window = Window.partitionBy("document").orderBy("position")
    stretch_window = Window.partitionBy("document", "stretch")
    with_offsets = (
        lines.withColumn(
            "stretch", col("position") - row_number().over(document_window)
        )
        .withColumn("index", row_number().over(stretch_window.orderBy("position")) - 1)
        .withColumn("end", F.sum("chars").over(stretch_window.orderBy("position")))
        .withColumn("start", col("end") - col("chars"))
        .withColumn("total", F.sum("chars").over(stretch_window))
        .filter(col("total") >= min_chars)
    )

    def count_lines_in_range(offset_col: str) -> Column:
        return count("*").over(
            stretch_window.orderBy(offset_col).rangeBetween(0, min_chars - 1)
        )

    depth_bounds = {
        "shortest": count_lines_in_range("start"),
        "longest": count_lines_in_range("end"),
    }
    depths = sequence("shortest", greatest("shortest", "longest")).cast("array<int>")
    return with_offsets.withColumns(depth_bounds).select(
        "document",
        "stretch",
        "index",
        "position",
        "symbol",
        when(col("total") - col("start") >= min_chars, depths).alias("depths"),
    )


def _find_first_occurrences(suffix_array: DataFrame) -> DataFrame:
    """Return the ``document``, ``position`` and ``depth`` of the first run in each LCP interval."""
    # Candidate runs are selected by content alone, so each interval is either complete or absent.
    entries = materialize(
        suffix_array.withColumn("depth", explode("summary.depths")).select(
            "rank",
            "depth",
            struct("summary.document", "summary.position").alias("earliest"),
            expr("int(lcp < depth)").alias("opens"),
        )
    )
    return (
        scan_groups(entries, ["depth"], ["rank"], interval=RunningSum("opens"))
        .groupBy("depth", "interval")
        .agg(F.min("earliest").alias("earliest"))
        .select("earliest.*", "depth")
    )


def _find_duplicate_runs(lines: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Return candidate runs except first occurrences, partitioned by document for later steps."""
    runs = lines.select("document", "position", explode("depths").alias("depth"))
    combined = runs.unionByName(first_occurrences).repartition("document")
    return combined.groupBy(*runs.columns).count().filter(col("count") == 1)


def _merge_runs(duplicates: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent duplicates into a sorted ``runs`` array per ``document``."""
    document_window = Window.partitionBy("document").orderBy("position", "depth")
    end = col("position") + col("depth")
    prev_max_end = F.max(end).over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run = struct(
        F.min("position").alias("first_line"),
        (F.max(end) - F.min("position")).alias("n_lines"),
    )
    return (
        duplicates.withColumn("after_gap", col("position") > prev_max_end)
        .withColumn("gaps", count_if("after_gap").over(document_window))
        .groupBy("document", "gaps")
        .agg(run.alias("run"))
        .groupBy("document")
        .agg(sort_array(collect_list("run")).alias("runs"))
    )


def _remove_runs(runs: Column) -> Column:
    """Return ``text`` without the lines covered by ``runs``."""

    def join_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(
            transform(runs, lambda run: run.first_line + run.n_lines), 0
        )
        ends = array_append(runs.first_line, size(lines))
        slices = zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return array_join(flatten(slices), "\n")

    # Bind the lines to a lambda argument so the text is split once rather than once per run.
    return transform(array(split("text", "\n")), join_remaining_lines)[0]
