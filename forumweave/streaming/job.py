"""Base class for streaming jobs: file source, checkpointing and backfill from stored tables.

Each job has its own root directory. Producers move completed Parquet files into ``inbox/<table>/``;
the job writes its checkpoints to ``checkpoints/`` and its output tables under the same root.
"""

from __future__ import annotations

import abc
import threading
from collections.abc import Sequence
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from forumweave.parallel import map_parallel
from forumweave.schema import get_schema_ddl
from forumweave.session import changed_settings
from forumweave.sources.tables import read_tables
from forumweave.storage.scratch import scratch_scope
from forumweave.storage.sizes import input_bytes, partition_bytes
from forumweave.storage.store import TableStore
from forumweave.streaming.batches import Batch

DEFAULT_DELIVERIES = 3

# State that never expires outgrows the heap, so use RocksDB unless the session overrides it.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# By default Spark ignores a file that is a week older than the newest one.
_UNLIMITED_FILE_AGE = "36500d"
# Small row groups let a batch be split across many tasks, even if it has few files.
_SPLITTABLE_PARQUET_OPTIONS = {"parquet.block.size": str(4 * 2**20)}
_START_LOCK = threading.Lock()


class StreamJob(abc.ABC):
    """A streaming query over the tables named in ``inputs`` that maintains tables in ``store``.

    ``state_partitions`` only takes effect the first time the query starts, and defaults to the
    session's number of shuffle partitions.
    """

    inputs: ClassVar[tuple[str, ...]]

    def __init__(self, store: TableStore, state_partitions: int | None = None) -> None:
        self.spark = store.spark
        self.store = store
        self.state_partitions = state_partitions

    @abc.abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams. Aggregations emit only the groups updated by each batch."""

    @abc.abstractmethod
    def apply(self, batch: Batch) -> None:
        """Write one micro-batch of the transformed stream."""

    @abc.abstractmethod
    def result(self) -> DataFrame:
        """Read the job's output from the stored tables, as of the latest batch."""

    def inbox(self, name: str) -> str:
        return f"{self.store.root}/inbox/{name}"

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the job, reading from its inbox unless ``streams`` are given."""
        changes = self.transform(*streams or map(self._watch, self.inputs))
        writer = changes.writeStream.outputMode("update").foreachBatch(self._run_batch)
        if trigger:
            writer = writer.trigger(**trigger)
        settings = {
            k: v for k, v in _STATE_DEFAULTS.items() if not self.spark.conf.get(k, None)
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        checkpoint_dir = f"{self.store.root}/checkpoints/{type(self).__name__}"
        # A query captures the session config at start, so it can be restored afterwards.
        with _START_LOCK, changed_settings(self.spark, settings):
            return writer.start(checkpointLocation=checkpoint_dir)

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def backfill(self, tables: Sequence[DataFrame], deliveries: int) -> DataFrame:
        """Replay stored tables in ``deliveries`` chunks, oldest rows first, and return the result.

        The job stops after each delivery and resumes from its checkpoint, like a scheduled job.
        An interrupted backfill can be rerun, and a live run can continue from it.
        """
        if not self.state_partitions:
            num_partitions = sum(map(input_bytes, tables)) // max(
                partition_bytes(self.spark), 2**20
            )
            self.state_partitions = max(
                num_partitions, self.spark.sparkContext.defaultParallelism
            )
        tables_by_name = dict(zip(self.inputs, tables, strict=True))
        staging_dirs = map_parallel(
            self.spark,
            lambda name: self._divide(name, tables_by_name[name], deliveries),
            tables_by_name,
        )
        for delivery_id in range(deliveries):
            for name, staging_dir in zip(tables_by_name, staging_dirs, strict=True):
                delivery_dir = f"{staging_dir}/delivery={delivery_id}"
                if self.store.files.exists(delivery_dir):
                    self.store.files.rename(
                        delivery_dir, f"{self.inbox(name)}/backfill-{delivery_id}"
                    )
            self.catch_up()
        return self.result()

    def _divide(self, name: str, df: DataFrame, deliveries: int) -> str:
        """Stage a table once, range-partitioned on its first column, and return the directory."""
        if existing_dirs := self.store.folders(f"backfill/{name}"):
            return existing_dirs[0]
        order_col = col(df.columns[0])
        quantiles = [(i + 1) / deliveries for i in range(deliveries)]
        upper_bounds = df.agg(percentile_approx(order_col, quantiles, 100)).first()[0]
        if upper_bounds is None:
            # An empty file still triggers a batch, which gives the output tables their schemas.
            return self.store.export(
                f"backfill/{name}", lambda path: df.write.parquet(f"{path}/delivery=0")
            )
        delivery_id = sum(
            ((order_col > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
        )
        writer = df.withColumn("delivery", delivery_id).write.partitionBy("delivery")
        return self.store.export(
            f"backfill/{name}", writer.options(**_SPLITTABLE_PARQUET_OPTIONS).parquet
        )

    def _watch(self, name: str) -> DataFrame:
        self.store.files.make_folder(self.inbox(name))
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
        )
        return reader.schema(get_schema_ddl(name)).parquet(self.inbox(name))

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(Batch(batch_df, batch_id, self.store))


def backfill_from(
    job_type: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    deliveries: int,
) -> DataFrame:
    """Create a job in ``output_dir`` and backfill it from the tables in ``data_dir``."""
    job = job_type(TableStore(spark, output_dir))
    return job.backfill(read_tables(spark, data_dir, *job.inputs), deliveries)
