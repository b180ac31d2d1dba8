"""Grouped statistics, with exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    isnotnull,
    posexplode,
    when,
)

from forumweave.operators.ordered import GroupSum, RunningSum, scan_groups
from forumweave.storage.scratch import materialize
from forumweave.storage.sizes import is_small

# 2^14 buckets: at most 8 KB per sketch, and a standard error of 0.8%.
_SKETCH_BUCKET_BITS = 14


@dataclass(frozen=True)
class Percentile:
    """The exact, linearly interpolated percentile of a column's non-null values."""

    column: str
    fraction: float


def median(column: str) -> Percentile:
    return Percentile(column, 0.5)


def population_stddev(column: str) -> Column:
    """Return the population standard deviation, which is exactly 0 for a constant column."""
    return expr(f"if({_non_constant_sql(column)}, stddev_pop({column}), 0)")


def covariance(x: str, y: str) -> Column:
    """Return the population covariance, which is exactly 0 if either column is constant."""
    return expr(f"if({_non_constant_sql(x, y)}, covar_pop({x}, {y}), 0)")


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null for a constant column, where ``corr`` would fail."""
    quotient = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return expr(f"if({_non_constant_sql(x, y)}, {quotient}, NULL)")


def distinct_sketch(column: Column | str) -> Column:
    """Build a HyperLogLog sketch of a group's distinct values, which can be stored and merged."""
    return hll_sketch_agg(column, _SKETCH_BUCKET_BITS)


def summarize(
    rows: DataFrame, keys: Sequence[str], /, **measures: Column | Percentile
) -> DataFrame:
    """Group by non-null ``keys`` and compute named aggregates and percentiles.

    Spark's ``percentile`` keeps all of a group's values in one task's memory, so it is only used
    for small inputs. Large inputs are read twice; pass a table scan or a materialized DataFrame.
    """
    percentiles = {name: m for name, m in measures.items() if isinstance(m, Percentile)}
    aggregates = [
        m.alias(name) for name, m in measures.items() if name not in percentiles
    ]
    grouped = rows.groupBy(*keys)
    if is_small(rows):
        percentile_exprs = [
            expr(f"percentile(double({spec.column}), {spec.fraction}D) AS {name}")
            for name, spec in percentiles.items()
        ]
        summary = grouped.agg(*aggregates, *percentile_exprs)
    else:
        percentiles_df = _percentiles_by_rank(rows, keys, percentiles)
        summary = grouped.agg(count("*"), *aggregates).join(
            percentiles_df, list(keys), "left"
        )
    return summary.selectExpr(*keys, *measures)


def _non_constant_sql(*columns: str) -> str:
    """Build a SQL check that no column is constant. Unlike variance, it has no rounding error."""
    return " AND ".join(f"min({column}) < max({column})" for column in columns)


def _percentiles_by_rank(
    rows: DataFrame, keys: Sequence[str], percentiles: Mapping[str, Percentile]
) -> DataFrame:
    """Compute exact percentiles by looking up their ranks in a cumulative histogram."""
    columns = sorted({spec.column for spec in percentiles.values()})
    values = array(*(col(column).cast("double") for column in columns))
    histogram = materialize(
        rows.select(*keys, posexplode(values).alias("_column", "_value"))
        .filter(isnotnull("_value"))
        .groupBy(*keys, "_column", "_value")
        .agg(count("*").alias("_rows"))
    )
    ranked = scan_groups(
        histogram,
        [*keys, "_column"],
        ["_value"],
        _through=RunningSum("_rows"),
        _total=GroupSum("_rows"),
    )

    def interpolate(spec: Percentile) -> Column:
        is_target_column = col("_column") == columns.index(spec.column)
        rank = when(is_target_column, (col("_total") - 1) * spec.fraction)
        lower = F.min(when(col("_through") > floor(rank), col("_value")))
        upper = F.min(when(col("_through") > ceil(rank), col("_value")))
        return lower + (upper - lower) * F.max(rank - floor(rank))

    return ranked.groupBy(*keys).agg(
        *(interpolate(spec).alias(name) for name, spec in percentiles.items())
    )
