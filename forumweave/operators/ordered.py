"""Skew-resistant window functions: running sums and lag/lead over groups of any size.

A standard window function sorts each group in a single task. Here, a skewed group is first
range-partitioned into splits, using split points from a sample of the data. Each split is its own
window partition, and one summary row per split carries results across split boundaries. Other
groups are not split, so all rows are shuffled once, as with a standard window.

Ordering is always ascending, with nulls first.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from forumweave.operators.joins import PROBE_ROWS_PER_SPLIT, probe
from forumweave.storage.sizes import is_small

# Below this fraction of a task's input, finding split points is slower than a single sort.
_MIN_SPLIT_FRACTION = 0.1
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum of a non-null column, up to and including the current row."""

    column: str

    def within(self, window: WindowSpec) -> Column:
        """Compute the partial result within one split."""
        return F.sum(self.column).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def summary(self, position: Column) -> Column:
        """Aggregate a split into the summary value needed by the other splits."""
        return F.sum(self.column)

    def carry(self, summary_column: str, summary_window: WindowSpec) -> Column:
        """Compute the value carried into a split from the other splits' summaries."""
        return type(self)(summary_column).within(summary_window) - col(summary_column)

    def combine(self, partial: Column, carry: Column) -> Column:
        return partial + coalesce(carry, lit(0))


class GroupSum(RunningSum):
    """The sum of a non-null column over the whole group."""

    def within(self, window: WindowSpec) -> Column:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(self.column).over(unbounded_window)


@dataclass(frozen=True)
class Previous:
    """The last non-null value of a column before the current row (``lag`` ignoring nulls)."""

    column: str

    def within(self, window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return last(self.column, ignorenulls=True).over(preceding_window)

    def summary(self, position: Column) -> Column:
        return max_by(self.column, when(isnotnull(self.column), position))

    def carry(self, summary_column: str, summary_window: WindowSpec) -> Column:
        return type(self)(summary_column).within(summary_window)

    def combine(self, partial: Column, carry: Column) -> Column:
        return coalesce(partial, carry)


class Following(Previous):
    """The first non-null value of a column after the current row (``lead`` ignoring nulls)."""

    def within(self, window: WindowSpec) -> Column:
        # Unlike ``first`` over an unbounded following frame, this runs in linear time.
        return expr(f"lead(`{self.column}`) IGNORE NULLS").over(window)

    def summary(self, position: Column) -> Column:
        return min_by(self.column, when(isnotnull(self.column), position))


def scan_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    /,
    **window_fns: RunningSum | Previous,
) -> DataFrame:
    """Add a column for each named window function. ``order`` must be unique within each group.

    Large inputs are read several times, so pass a table scan or a materialized DataFrame.
    """
    positioned_df = _with_position(rows, f"xxhash64({_sql_column_list(keys)})", order)
    split_points = _find_split_points(positioned_df)
    if not split_points:
        window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {name: fn.within(window) for name, fn in window_fns.items()}
        )

    skewed_groups = ", ".join(
        sorted({f"{position['_group']}L" for position in split_points})
    )
    is_skewed = f"_position._group IN ({skewed_groups})"
    split_df = _with_split_index(positioned_df, split_points).selectExpr(
        "*", f"if({is_skewed}, struct({_sql_column_list(keys)}), NULL) AS _keys"
    )
    summaries = (
        split_df.filter(is_skewed)
        .groupBy("_keys", "_piece")
        .agg(
            *(
                fn.summary(col("_position")).alias(name)
                for name, fn in window_fns.items()
            )
        )
    )
    summary_window = Window.partitionBy("_keys").orderBy("_piece")
    carry_values = struct(
        *(fn.carry(name, summary_window).alias(name) for name, fn in window_fns.items())
    )
    # Safe to broadcast: there is one row per split, and the sample size bounds the split count.
    carry_df = summaries.repartition(1).select(
        "_keys", "_piece", carry_values.alias("_carry")
    )

    window = Window.partitionBy(*keys, "_piece").orderBy(*order)
    partials = struct(
        *(fn.within(window).alias(name) for name, fn in window_fns.items())
    )
    output_columns = {
        name: fn.combine(col("_within")[name], col("_carry")[name])
        for name, fn in window_fns.items()
    }
    return (
        split_df.withColumn("_within", partials)
        .join(broadcast(carry_df), ["_keys", "_piece"], "left")
        .withColumns(output_columns)
        .drop("_keys", "_position", "_piece", "_within", "_carry")
    )


def running_total(
    rows: DataFrame, order: Sequence[str], amount: Column, output_column: str
) -> DataFrame:
    """Add a global running sum of an integer expression. Only tiny tables use a single split."""
    positioned_df = _with_position(rows, "0", order)
    # The first split point has null ordering values, so it sorts before all rows.
    split_points = [{"_group": 0}, *_find_split_points(positioned_df)]
    split_df = _with_split_index(positioned_df, split_points).drop("_position")

    # Safe to collect: the sample size bounds the number of splits.
    split_totals = (
        dict(split_df.groupBy("_piece").agg(F.sum(amount)).collect())
        if len(split_points) > 1
        else {}
    )
    offsets = itertools.accumulate(
        (split_totals.get(i, 0) for i in range(len(split_points))), initial=0
    )
    offset = get(from_json(lit(json.dumps(list(offsets))), "array<bigint>"), "_piece")

    window = Window.partitionBy("_piece").orderBy(*order)
    partial_sum = F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0))
    return split_df.withColumn(output_column, offset + partial_sum).drop("_piece")


def number_rows(
    rows: DataFrame, order: Sequence[str], output_column: str = "id"
) -> DataFrame:
    """Assign consecutive row numbers 1..N. The numbering is deterministic if ``order`` is unique."""
    return running_total(rows, order, lit(1), output_column)


def _find_split_points(positioned_df: DataFrame) -> list[dict]:
    """Return sorted, evenly spaced split points, as JSON objects, for groups exceeding one split."""
    if is_small(positioned_df, _MIN_SPLIT_FRACTION):
        return []
    step = PROBE_ROWS_PER_SPLIT
    is_split_point = (
        f"i % {step} = 0 AND get(drawn, i - {step})._group = candidate._group"
    )
    split_points_df = (
        probe(positioned_df.selectExpr("_position"))
        .selectExpr("sort_array(collect_list(_position)) AS drawn")
        .selectExpr(f"filter(drawn, (candidate, i) -> {is_split_point}) AS cuts")
    )
    return json.loads(
        split_points_df.select(to_json("cuts", _LOSSLESS_JSON_OPTIONS)).first()[0]
    )


def _with_split_index(positioned_df: DataFrame, split_points: list[dict]) -> DataFrame:
    """Add ``_piece``, the number of split points at or before each row's ``_position``.

    This is an unrolled binary search. Each level is a projection that determines one more bit of
    the index, because Spark generates code for projections but would only interpret a loop.
    """
    array_type = ArrayType(positioned_df.schema["_position"].dataType)
    indexed_df = positioned_df.withColumn("_piece", lit(0))
    for bit in reversed(range(len(split_points).bit_length())):
        pivots_json = lit(json.dumps(split_points[2**bit - 1 :: 2 ** (bit + 1)]))
        is_at_or_after_pivot = get(
            from_json(pivots_json, array_type, _LOSSLESS_JSON_OPTIONS), "_piece"
        ) <= col("_position")
        indexed_df = indexed_df.withColumn(
            "_piece", 2 * col("_piece") + when(is_at_or_after_pivot, 1).otherwise(0)
        )
    return indexed_df


def _with_position(rows: DataFrame, group_expr: str, order: Sequence[str]) -> DataFrame:
    return rows.selectExpr(
        "*", f"struct({group_expr} AS _group, {_sql_column_list(order)}) AS _position"
    )


def _sql_column_list(columns: Sequence[str]) -> str:
    return ", ".join(f"`{column}`" for column in columns)
