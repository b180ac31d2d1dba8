"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, col, explode, lit, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forumweave.storage.sizes import input_bytes

# Size bounds, in compressed bytes, within which extra parallelism is worth the cost of a shuffle.
_MIN_BYTES_PER_TASK = 2**19
_BYTES_PER_CORE = 2**26


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def local_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame of known size that can be read without Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of several tables in one job."""
    labelled_rows = union_all(
        df.select(lit(name).alias("name")) for name, df in tables.items()
    )
    return {
        **dict.fromkeys(tables, 0),
        **dict(labelled_rows.groupBy("name").count().collect()),
    }


def compute_once(column: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into downstream filters.

    Predicates are pushed down through a projection, but never through a generator of the value.
    """
    return explode(array(column))


def total(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery, usable in expressions on any other table."""
    return df.agg(aggregate).scalar()


def repartition_for_parallelism(
    df: DataFrame, key: str, share: float = 1.0
) -> DataFrame:
    """Repartition before expensive per-row work if the input is too small to use all cores.

    Spark sizes scan partitions by compressed bytes, so a modest table can end up in a few
    long-running tasks. A table that already gives every core a full partition is not shuffled.
    ``share`` is the fraction of the input files that ``df`` is expected to make up.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size_bytes = int(input_bytes(df) * share)
    num_partitions = min(2 * cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions, key)
        if num_partitions > 1 and size_bytes < cores * _BYTES_PER_CORE
        else df
    )


def compact_for_write(df: DataFrame) -> DataFrame:
    """Rebalance small partitions, such as those left by a filter, to avoid writing small files."""
    return df.hint("rebalance")


def repartition_deterministically(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort by the unique ``keys``, so that seeded sampling is reproducible.

    The partition count must also be independent of the cluster. It grows with the square root of
    the row count, from a handful for ten thousand rows to two thousand for a billion.
    """
    num_partitions = 1 + math.isqrt(df.count()) // 16
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank`` column.

    Spark applies the limit to each partition before the shuffle, which mitigates skewed groups.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).where(col("rank") <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order, 1).drop("rank")
