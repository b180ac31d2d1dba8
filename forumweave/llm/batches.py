"""Run NumPy and Arrow code inside Spark tasks in batches of bounded size.

Python workers are reused across tasks, so each task releases unused Arrow pool memory at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forumweave.workers import ship_package

type Columns = Sequence[pa.Array | np.ndarray | list]

CHUNK_BYTES = 2**22

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_computed_columns(
    df: DataFrame,
    input_col: str | Column,
    func: Callable[[pa.Array], Columns],
    ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``input_col`` and add the output columns defined by ``ddl``.

    Only ``input_col`` is serialized to Python. Existing columns are preserved unless an output
    column has the same name.
    """
    schema = prepare_task_schema(df.sparkSession, ddl)

    @arrow_udf(StructType.fromDDL(ddl))
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in split_into_chunks(batch, chunk_bytes):
                yield to_record_batch(
                    func(batch[chunk_slice]), schema
                ).to_struct_array()
        pa.default_memory_pool().release_unused()

    output_struct = compute_columns(input_col)
    return df.withColumns({name: output_struct[name] for name in schema.names})


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, returning rows with the schema ``ddl``."""
    schema = prepare_task_schema(df.sparkSession, ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield to_record_batch(columns, schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, ddl)


def split_into_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split a string or list column into slices that exceed ``chunk_bytes`` by at most one row."""
    is_list = pa.types.is_nested(column.type)
    lengths = (pc.list_value_length if is_list else pc.binary_length)(column).fill_null(
        0
    )
    sizes = lengths.to_numpy().astype(np.int64) * (4 if is_list else 1)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
    )
    return list(map(slice, starts.tolist(), [*starts[1:].tolist(), len(column)]))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = (
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    )
    return pa.RecordBatch.from_arrays(list(arrays), schema=schema)


def prepare_task_schema(spark: SparkSession, ddl: str) -> pa.Schema:
    """Configure the session for this library's tasks and return their Arrow output schema.

    The Arrow batch size is capped at one chunk unless the session already sets a limit. Larger
    batches would only waste off-heap memory in both the JVM and the Python worker.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)
    ship_package(spark)
    return to_arrow_schema(StructType.fromDDL(ddl))
