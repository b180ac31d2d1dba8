"""Column profiling and hot key detection for the warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, TimestampNTZType

from forumweave.operators.frames import local_table, union_all
from forumweave.schema import TIMESTAMP
from forumweave.sources.tables import read_table, read_warehouse

# Foreign keys that loads and reports use to join large tables.
MONITORED_FOREIGN_KEYS = {
    "votes": ("post_id", "user_id"),
    "comments": ("post_id", "user_id"),
    "post_history": ("post_id", "user_id"),
    "posts": ("owner_user_id",),
}

_DIGEST_BYTES = 32


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null counts, exact distinct counts and min/max (length, for strings) per column.

    All columns share one aggregation, grouped by column and value. Long strings are hashed first.
    """
    spark = next(iter(tables.values())).sparkSession
    catalog, unpivoted_dfs = [], []
    for name, table in tables.items():
        unpivot_expr = f"posexplode(array({', '.join(map(_canonical_value_sql, table.schema))})) AS (place, cell)"
        unpivoted_dfs.append(
            table.selectExpr(unpivot_expr).selectExpr(
                f"place + {len(catalog)}", "cell.*"
            )
        )
        catalog += [
            (len(catalog) + i, name, column) for i, column in enumerate(table.columns)
        ]

    value_cols = ["number", "time", "bytes"]
    is_null = isnull("number") & isnull("time") & isnull("bytes")
    column_stats = (
        union_all(df.toDF("column_no", *value_cols) for df in unpivoted_dfs)
        .groupBy("column_no", *value_cols)
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("nulls"),
            count_if(~is_null).alias("distinct_values"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )
    return (
        local_table(
            spark, catalog, "column_no int, table_name string, column_name string"
        )
        .join(column_stats, "column_no", "left")
        .fillna(0, ["row_count", "nulls", "distinct_values"])
        .drop("column_no")
    )


def find_heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return the values that make up at least ``share`` of a column's non-null rows, with counts.

    A fixed-size frequent-items sketch finds candidates with no false negatives. A second scan
    counts only those candidates, so the input rows are never shuffled.
    """
    values = df.select(col(column).alias("referenced_id")).dropna()
    frequent_items = values.stat.freqItems(["referenced_id"], share / 2)
    # The sketch holds at most 2 / share values, which bounds the broadcast size.
    candidates = broadcast(
        frequent_items.select(explode(frequent_items.columns[0]).alias("referenced_id"))
    )
    candidate_counts = (
        values.join(candidates, "referenced_id").groupBy("referenced_id").count()
    )
    return candidate_counts.select(
        "referenced_id",
        values.agg(count("*")).scalar().alias("total"),
        col("count").alias("estimated_rows"),
    ).filter(col("estimated_rows") / col("total") >= share)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every warehouse column as a post-load sanity check."""
    return profile_columns(read_warehouse(spark, data_dir))


def approx_hot_references(
    spark: SparkSession,
    data_dir: str,
    share: float = 0.01,
    references: Mapping[str, Sequence[str]] = MONITORED_FOREIGN_KEYS,
) -> DataFrame:
    """Find hot keys: posts and users that account for a large share of a foreign key column."""
    tables = {name: read_table(spark, data_dir, name) for name in references}
    return union_all(
        find_heavy_hitters(tables[name], column, share).select(
            lit(name).alias("table_name"), lit(column).alias("column_name"), "*"
        )
        for name, columns in references.items()
        for column in columns
    )


def _canonical_value_sql(field: StructField) -> str:
    """Return SQL that converts a column's values to a common struct type, preserving equality."""
    column = f"`{field.name}`"
    number_expr = time_expr = bytes_expr = "NULL"
    if isinstance(field.dataType, IntegralType):
        number_expr = column
    elif isinstance(field.dataType, TimestampNTZType):
        time_expr = column
    elif isinstance(field.dataType, StringType):
        number_expr = f"length({column})"
        is_short = f"octet_length({column}) < {_DIGEST_BYTES}"
        bytes_expr = f"if({is_short}, binary({column}), unhex(sha2({column}, 256)))"
    else:
        bytes_expr = f"string({column})"
    return (
        f"struct(bigint({number_expr}) AS number, CAST({time_expr} AS {TIMESTAMP}) AS time, "
        f"binary({bytes_expr}) AS bytes)"
    )
