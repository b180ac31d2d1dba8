"""Build a distributed suffix array and its longest-common-prefix (LCP) array by prefix doubling.

Each suffix has a key representing its first ``span`` symbols. Appending the key of the suffix
``span`` positions ahead doubles the span, and a global sort reduces each key to a single rank.
Doubling is local to a sequence while sorting needs a shuffle, so several doublings can share a sort.

Only distinct keys are sorted, and their ranks are attached with a salted join to avoid skew. A
passage shared by a third of all sequences is a single array entry, and its occurrences are never
collected in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    get,
    isnotnull,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
)

from forumweave.operators.frames import union_all
from forumweave.operators.joins import KeyProbe, lookup
from forumweave.operators.keys import max_or_zero
from forumweave.operators.ordered import Previous, scan_groups
from forumweave.storage.scratch import materialize
from forumweave.storage.sizes import shuffle_partitions


class _Level(NamedTuple):
    """The ``key`` to ``rank`` mapping for one sort; each key element covers ``span`` symbols."""

    span: int
    ranks: DataFrame


def build_suffix_array(
    symbols: DataFrame,
    sequence_cols: Sequence[str],
    summary: Column,
    doublings_per_sort: int = 4,
) -> DataFrame:
    """Return each distinct suffix's ``rank``, ``lcp`` with its predecessor, and ``summary``.

    ``symbols`` has one row per ``symbol``, which must not be null, with its 0-based ``index`` in
    the sequence identified by ``sequence_cols``. ``summary`` is an aggregate over the rows where a
    suffix starts. Ranks increase in suffix order but are not consecutive.
    """
    if doublings_per_sort < 1:
        raise ValueError("a sort needs at least one doubling")
    sequence_window = Window.partitionBy(*sequence_cols).orderBy("index")
    salt = pmod(F.hash(*sequence_cols), lit(shuffle_partitions(symbols.sparkSession)))
    suffixes_df = symbols.withColumnRenamed("symbol", "rank")
    levels = []
    while True:
        span = 2 ** (len(levels) * doublings_per_sort)
        keyed_df = suffixes_df.withColumns({"key": array("rank"), "salt": salt}).drop(
            "rank"
        )
        for doubling in range(doublings_per_sort):
            next_key = lead("key", span << doubling).over(sequence_window)
            keyed_df = keyed_df.withColumn(
                "key", coalesce(concat("key", next_key), "key")
            )
        keyed_df = materialize(keyed_df)

        is_last = max_or_zero(keyed_df, "index") < span << doublings_per_sort
        ranks_df = materialize(
            keyed_df.groupBy("key")
            .agg(
                summary.alias("summary")
                if is_last
                else collect_set("salt").alias("salts")
            )
            .orderBy("key")
            .withColumn("rank", monotonically_increasing_id())
        )
        levels.append(_Level(span, ranks_df))
        if is_last:
            return _with_lcp(levels)
        salted_df = ranks_df.select("key", explode("salts").alias("salt"), "rank")
        suffixes_df = keyed_df.join(salted_df, ["key", "salt"]).drop("key", "salt")


def _with_lcp(levels: list[_Level]) -> DataFrame:
    """Compute LCPs by comparing adjacent keys and expanding the first mismatch level by level."""
    entries_df = levels[-1].ranks.withColumn("whole", lit(0))
    pairs_df = scan_groups(entries_df, ["whole"], ["rank"], other=Previous("key"))
    pairs_df = pairs_df.withColumn("lcp", lit(0))
    first_mismatch = "array_position(zip_with(key, other, (a, b) -> a <=> b), false)"

    resolved_dfs = []
    for depth in reversed(range(len(levels))):
        prefix_df = pairs_df.withColumn(
            "equal", expr(f"int(coalesce({first_mismatch} - 1, 0))")
        )
        compared_df = prefix_df.select(
            "rank",
            (col("lcp") + col("equal") * levels[depth].span).alias("lcp"),
            "summary",
            get("key", "equal").alias("ours"),
            get("other", "equal").alias("theirs"),
        )
        if depth:
            compared_df = materialize(compared_df)
            is_unresolved = isnotnull("ours") & isnotnull("theirs")
            pairs_df = compared_df.filter(is_unresolved)
            key_probe = KeyProbe(pairs_df, [["ours"], ["theirs"]])
            for rank_col, key_col in ("ours", "key"), ("theirs", "other"):
                keys_df = (
                    levels[depth - 1]
                    .ranks.select("rank", "key")
                    .toDF(rank_col, key_col)
                )
                pairs_df = lookup(
                    pairs_df, keys_df, rank_col, row_id="rank", keys_like=key_probe
                )
            compared_df = compared_df.filter(~is_unresolved)
        resolved_dfs.append(compared_df.drop("ours", "theirs"))
    return union_all(resolved_dfs)
