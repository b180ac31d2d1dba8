"""Sessionization: a new session starts when the time between events exceeds an inactivity gap.

Events in the same gap-sized time bucket always belong to the same session. Pre-aggregating by
bucket leaves each key with at most one row per bucket, regardless of its event count, so a hot key
cannot overload the window that merges buckets into sessions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from forumweave.functions.times import interval_literal, whole_periods


def time_slot(timestamp_col: str, gap: timedelta) -> Column:
    """Return the index of the ``gap``-sized time bucket that contains the timestamp."""
    return whole_periods("TIMESTAMP_NTZ '0001-01-01'", timestamp_col, gap)


def number_sessions(buckets: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Add a 1-based ``session_no`` per key to buckets with ``started_at`` and ``ended_at``."""
    window = Window.partitionBy(key).orderBy("started_at")
    idle_time = col("started_at") - lag("ended_at").over(window)
    is_session_start = when(idle_time <= interval_literal(gap), 0).otherwise(1)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        buckets.withColumn("_opens", is_session_start)
        .withColumn("session_no", F.sum("_opens").over(cumulative_window).cast("int"))
        .drop("_opens")
    )
