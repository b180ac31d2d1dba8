"""Convert the row-level change feed into a field-level audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, isnotnull, lit, posexplode, when

from forumweave.operators.frames import first_per_group, union_all
from forumweave.operators.joins import lookup
from forumweave.operators.ordered import Previous, scan_groups
from forumweave.schema import LINEAGE_COLUMNS
from forumweave.sources.tables import read_tables
from forumweave.storage.scratch import materialize_if_costly

AUDITED_FIELDS = ("score", "view_count", "title", "tags")

_CHANGE_ORDER = ["changed_at", "change_id"]


def field_changes(changes: DataFrame, posts: DataFrame) -> DataFrame:
    """Return one row per change and modified field, with the old and new values as strings.

    A post's first change is compared with the stored post. A delete sets every field to null.
    """
    values = [col(name).cast("string") for name in AUDITED_FIELDS]
    new_values = [when(~col("is_deleted"), value) for value in values]
    change_states = changes.select(
        *LINEAGE_COLUMNS, *_CHANGE_ORDER, array(*new_values).alias("state")
    ).distinct()

    changed_posts = lookup(
        posts,
        changes.select(*LINEAGE_COLUMNS).distinct(),
        LINEAGE_COLUMNS,
        "left_semi",
        row_id="id",
    )
    baseline_states = first_per_group(changed_posts, LINEAGE_COLUMNS, "id").select(
        *LINEAGE_COLUMNS, array(*values).alias("state")
    )
    # Baseline rows have a null timestamp, so they sort before all changes.
    timeline = materialize_if_costly(union_all([change_states, baseline_states]))
    return (
        scan_groups(timeline, LINEAGE_COLUMNS, _CHANGE_ORDER, before=Previous("state"))
        .filter(isnotnull("change_id"))
        .select("*", posexplode("state").alias("place", "new_value"))
        .select(
            "change_id",
            *LINEAGE_COLUMNS,
            get(lit(list(AUDITED_FIELDS)), "place").alias("field"),
            get("before", "place").alias("old_value"),
            "new_value",
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def post_change_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the post change feed into an audit log of old and new values."""
    return field_changes(*read_tables(spark, data_dir, "post_changes", "posts"))
