"""Many-to-one joins that handle skewed join keys.

Adaptive query execution splits a skewed partition only in some plans, and only once it reaches
hundreds of megabytes. ``lookup`` does not rely on it: it detects hot keys up front and salts them.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    rand,
    sequence,
    xxhash64,
)

from forumweave.operators.frames import local_table
from forumweave.storage.sizes import (
    input_bytes,
    is_small,
    shuffle_partitions,
    will_broadcast,
)

SALT = "_salt"

# A group gets one split per this many sampled rows. With the sample size below, a split is about a
# quarter of an average shuffle partition.
PROBE_ROWS_PER_SPLIT = 8
_PROBE_ROWS_PER_PARTITION = 32
_MIN_PROBE_ROWS = 1_024
_MAX_PROBE_ROWS = 262_144
# Assumed maximum size of a stored row, used to derive a minimum row count from file sizes.
_MAX_ROW_BYTES = 1_024
_UNKNOWN_SIZE = 2**62
_SAMPLING_TASKS = 8
_SEED = 17


def probe(rows: DataFrame) -> DataFrame:
    """Return a uniform sample of bounded size. It guides partitioning and never affects results.

    File-backed input is scanned only once.
    """
    target_size = _PROBE_ROWS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    sample_size = min(max(target_size, _MIN_PROBE_ROWS), _MAX_PROBE_ROWS)
    size_bytes = input_bytes(rows)
    min_row_count = (
        size_bytes // _MAX_ROW_BYTES if size_bytes < _UNKNOWN_SIZE else rows.count()
    )
    if min_row_count > sample_size and not is_small(rows):
        rows = rows.sample(sample_size / min_row_count, _SEED).repartition(
            _SAMPLING_TASKS
        )
    return (
        rows.withColumn("_draw", rand(-_SEED))
        .orderBy("_draw")
        .limit(sample_size)
        .drop("_draw")
    )


class KeyProbe:
    """A lazily collected sample of ``rows``, shared by joins on any of the ``key_sets``."""

    def __init__(self, rows: DataFrame, key_sets: Iterable[Sequence[str]]) -> None:
        self._rows = rows
        self._key_sets = [list(keys) for keys in key_sets]

    def group(self, keys: Sequence[str]) -> Column:
        """Hash the join keys, casting them so that the hash matches on both sides of a join."""
        return xxhash64(
            *(col(key).try_cast(self._rows.schema[key].dataType) for key in keys)
        )

    def counts(self, keys: Sequence[str]) -> Counter[int]:
        """Count the sampled rows per key hash."""
        index = self._key_sets.index(list(keys))
        return Counter(row[index] for row in self._drawn)

    @functools.cached_property
    def _drawn(self) -> list[Row]:
        key_hashes = (
            self.group(keys).alias(f"group_{i}")
            for i, keys in enumerate(self._key_sets)
        )
        return probe(self._rows.select(*key_hashes)).collect()


class Salting:
    """Key salting that spreads each hot key of ``rows``, including null, over several partitions.

    Salt the large side with ``deal``, replicate the other side with ``copy``, then join them on
    ``keys`` and ``SALT``.
    """

    def __init__(self, rows: DataFrame | KeyProbe, keys: Sequence[str]) -> None:
        key_probe = rows if isinstance(rows, KeyProbe) else KeyProbe(rows, [keys])
        salt_counts = (
            (key_hash, n // PROBE_ROWS_PER_SPLIT)
            for key_hash, n in key_probe.counts(keys).items()
        )
        self._group = key_probe.group(keys)
        self._hot = [
            (key_hash, num_salts)
            for key_hash, num_salts in salt_counts
            if num_salts > 1
        ]
        self.is_needed = bool(self._hot)

    def deal(self, rows: DataFrame, row_id: str) -> DataFrame:
        """Assign each row a salt by hashing ``row_id``, a column that varies within a key."""
        return self._salt(rows, lambda num_salts: pmod(xxhash64(row_id), num_salts))

    def copy(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return self._salt(
            table, lambda num_salts: explode(sequence(lit(0), num_salts - 1))
        )

    def _salt(self, df: DataFrame, salt: Callable[[Column], Column]) -> DataFrame:
        # The sample size bounds both the number of hot keys and their replication factor.
        hot_keys = broadcast(
            local_table(df.sparkSession, self._hot, "_group bigint, _ways bigint")
        )
        with_salt_counts = df.withColumn("_group", self._group).join(
            hot_keys, "_group", "left"
        )
        return with_salt_counts.withColumn(SALT, salt(coalesce("_ways", lit(1)))).drop(
            "_group", "_ways"
        )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    row_id: str,
    keys_like: DataFrame | KeyProbe | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one or a few rows per key.

    Hot keys are salted by ``row_id``, with the number of salts proportional to the key's frequency.
    If ``rows`` is expensive to compute, set ``keys_like`` to a cheaper DataFrame with the same hot
    keys, or to a ``KeyProbe`` shared by several lookups.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if is_small(rows) or will_broadcast(table):
        return rows.join(table, keys, how)
    salting = Salting(rows if keys_like is None else keys_like, keys)
    if not salting.is_needed:
        return rows.join(table, keys, how)
    return (
        salting.deal(rows, row_id)
        .join(salting.copy(table), [*keys, SALT], how)
        .drop(SALT)
    )
