"""Exactly-once writes of micro-batches to stored tables.

Spark replays interrupted batches. To keep writes idempotent, each table records its last committed
batch ID and skips that batch on replay.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank

from forumweave.operators.joins import lookup
from forumweave.storage.scratch import materialize, materialize_if_costly
from forumweave.storage.sizes import is_small
from forumweave.storage.store import TableStore

# Fan-in for tiered compaction: this many folders of one tier are merged into one of the next. This
# keeps the folder count and write amplification low, however long the job runs.
MERGE_EVERY = 32

_BATCH = "_batch"


class Batch:
    """A micro-batch of ``rows`` with idempotent writes to the tables in ``store``."""

    def __init__(self, rows: DataFrame, number: int, store: TableStore) -> None:
        # Materialize so the rows can be reused and joins get accurate size statistics.
        self.rows = materialize(rows, session=store.spark)
        self.number = number
        self.store = store

    def is_in(self, name: str) -> bool:
        """Return whether this batch has already been committed to the table."""
        return self.store.notes(name).get("batch", -1) >= self.number

    def replace(self, name: str, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the table with ``rows``. Suitable for small tables only."""
        if not self.is_in(name):
            self.store.write(name, rows, notes={"batch": self.number, **notes})

    def append(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        self._add(name, rows, partition_by, lambda df: df)

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``rows`` by ``key`` using merge-on-read; see ``current_rows``.

        Only new rows are written, so the cost scales with batch size rather than table size.
        Superseded rows are dropped during compaction.
        """
        versioned_df = rows.withColumn(_BATCH, lit(self.number).cast("bigint"))
        self._add(
            name,
            versioned_df,
            (),
            lambda df: _get_latest_records(df, key),
            key=list(key),
        )

    def _add(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        **notes: Any,
    ) -> None:
        notes["batch"] = self.number
        if name not in self.store:
            self.store.write(name, rows, partition_by=partition_by, notes=notes)
        elif not self.is_in(name):
            self.store.append(name, rows, notes=notes)
            writes_in_tier = self.number + 1
            while writes_in_tier % MERGE_EVERY == 0:
                self.store.merge_last(name, MERGE_EVERY, merge_fn)
                writes_in_tier //= MERGE_EVERY


def current_rows(store: TableStore, name: str) -> DataFrame:
    """Read an upserted table, keeping only the latest rows for each key."""
    return _get_latest_records(store.read(name), store.notes(name)["key"]).drop(_BATCH)


def lookup_stored_rows(
    stored_df: DataFrame, keys_df: DataFrame, row_id: str
) -> DataFrame:
    """Semi-join ``stored_df`` to ``keys_df`` on all columns of ``keys_df``.

    The first key column must be numeric or a date. Filtering on its min/max range lets the scan
    skip files from earlier batches that cannot contain a match.
    """
    distinct_keys = materialize_if_costly(keys_df.distinct())
    if not is_small(stored_df):
        range_column = keys_df.columns[0]
        low, high = distinct_keys.agg(F.min(range_column), F.max(range_column)).first()
        stored_df = stored_df.filter(col(range_column).between(low, high))
    return lookup(stored_df, distinct_keys, keys_df.columns, "left_semi", row_id=row_id)


def _get_latest_records(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    recency_rank = rank().over(Window.partitionBy(*key).orderBy(desc(_BATCH)))
    return rows.withColumn("_age", recency_rank).filter(col("_age") == 1).drop("_age")
