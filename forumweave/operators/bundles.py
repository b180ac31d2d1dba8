"""Blockwise all-pairs comparison of two tables, without materializing the row pairs.

Both tables are hashed into bundles of bounded size, and each bundle is shuffled once, as a single
serialized row. All tasks that need it read the same copy, so disk usage grows with the number of
rows rather than the number of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, pmod

from forumweave.operators.frames import local_table
from forumweave.workers import ship_package


def bundle_rows(
    df: DataFrame, key: str, row_id: str, bundle_size: int, max_partitions: int
) -> DataFrame:
    """Serialize the rows of each ``key`` into Arrow bundles of about ``bundle_size`` rows.

    The result has at most ``max_partitions`` partitions. The key must be a low-cardinality integer,
    such as an archive version. Rows with a null key are dropped.
    """

    def serialize_bundle(table: pa.Table) -> pa.Table:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
            stream.write_table(table.combine_chunks())
        payload = pa.array([sink.getvalue().to_pybytes()])
        return table.select(["key", "bundle"])[:1].append_column("packed", payload)

    ranges, total_bundles = [], 0
    for key_value, row_count in sorted(
        df.filter(isnotnull(key)).groupBy(key).count().collect()
    ):
        num_bundles = -(-row_count // bundle_size)
        ranges.append((key_value, total_bundles, num_bundles))
        total_bundles += num_bundles
    ranges_df = local_table(
        df.sparkSession, ranges, "key bigint, first int, bundles int"
    )
    bundle_id = col("first") + pmod(F.hash(row_id), "bundles")
    return (
        df.join(broadcast(ranges_df), col(key) == col("key"))
        .select("key", bundle_id.alias("bundle"), *df.drop(key).columns)
        .repartitionById(max(total_bundles, 1), "bundle")
        .groupBy("bundle")
        .applyInArrow(serialize_bundle, "key bigint, bundle int, packed binary")
        .repartitionById(max(min(total_bundles, max_partitions), 1), "bundle")
    )


def compare_bundles(
    streamed: DataFrame,
    buffered: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Apply ``compare`` to every pair of bundles with the same key.

    ``output_schema`` is the DDL schema of the rows it returns. Each pair of partitions runs as one
    task, which keeps only its ``buffered`` bundles in memory.
    """

    def deserialize_bundle(payload: pa.BinaryScalar) -> pa.Table:
        return pa.ipc.open_stream(payload.as_buffer()).read_all()

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns, strict=True):
                yield from compare(*map(deserialize_bundle, pair)).to_batches()
                pa.default_memory_pool().release_unused()

    ship_package(streamed.sparkSession)
    # A hash-partitioned join would send all bundles of a key to a single task.
    pairs = streamed.selectExpr("key", "packed AS streamed").join(
        buffered.selectExpr("key", "packed AS held").hint("shuffle_replicate_nl"), "key"
    )
    return pairs.drop("key").mapInArrow(compare_batches, output_schema)
