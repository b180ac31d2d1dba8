"""Size estimates for choosing between a simple plan and a skew-resistant one.

Sizes come from query plan statistics, so no Spark job is triggered. Both plans give the same rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
_COALESCING_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the source files and local tables of ``rows``."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        {
            leaf.semanticHash(): int(leaf.stats().sizeInBytes()) for leaf in sources
        }.values()
    )


def partition_bytes(spark: SparkSession) -> int:
    """Return the session's advisory partition size in bytes."""
    return _size_setting(spark, PARTITION_SIZE_SETTING)


def is_small(rows: DataFrame, fraction: float = 0.5) -> bool:
    """Return whether the inputs total less than ``fraction`` of a partition, so skew is harmless.

    Always false if the session disables automatic broadcast joins or AQE partition coalescing.
    """
    spark = rows.sparkSession
    if _size_setting(spark, BROADCAST_SETTING) < 0:
        return False
    if any(
        spark.conf.get(setting).lower() != "true" for setting in _COALESCING_SETTINGS
    ):
        return False
    return input_bytes(rows) < fraction * partition_bytes(spark)


def will_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the auto-broadcast threshold."""
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= _size_setting(rows.sparkSession, BROADCAST_SETTING)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def _size_setting(spark: SparkSession, setting: str) -> int:
    """Parse a size setting such as ``64MB`` into bytes."""
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(setting).lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)
