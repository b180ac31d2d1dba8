"""Cluster warehouse tables so that common lookups can use data skipping in place of indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from forumweave.operators.frames import union_all
from forumweave.parallel import map_parallel
from forumweave.schema import TABLES, Table
from forumweave.sources.tables import read_table
from forumweave.storage.store import TableStore


def write_clustered(store: TableStore, table: Table, df: DataFrame) -> DataFrame:
    """Write a table sorted by its lookup columns so that each file covers a narrow key range.

    All but the last lookup column become partition columns. The sort key includes the id so that
    rows with a hot key can span multiple files. Other indexed keys get Bloom filters.
    """
    sort_cols = [*table.lookup, "id"]
    key_fields = [
        field for field in table.fields if field.references or field.data_type == "uuid"
    ]
    bloom_filters = {
        f"parquet.bloom.filter.enabled#{field.name}": "true"
        for field in key_fields
        if field.indexed and field.name not in sort_cols
    }
    return store.write(
        table.name,
        df.select(*table.columns)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols),
        partition_by=table.lookup[:-1],
        options={**bloom_filters, "parquet.bloom.filter.adaptive.enabled": "true"},
    )


def clustered_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster and write all tables, and return lookup column statistics for the written data."""
    store = TableStore(spark, output_dir)

    def write_and_profile(table: Table) -> DataFrame:
        key = col(table.lookup[0]).cast("bigint")
        return write_clustered(
            store, table, read_table(spark, data_dir, table.name)
        ).agg(
            lit(table.name).alias("table_name"),
            lit(table.lookup[0]).alias("lookup_column"),
            count("*").alias("row_count"),
            count_if(key.isNull()).alias("null_keys"),
            count_distinct(key).alias("distinct_keys"),
            F.min(key).alias("min_key"),
            F.max(key).alias("max_key"),
        )

    return union_all(map_parallel(spark, write_and_profile, TABLES.values()))
