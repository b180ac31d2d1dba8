"""Key maps, which translate an archive's source ids into the warehouse's surrogate keys.

A key map has the columns ``archive_version``, ``original_id`` and ``id``, and is unique on the
first two.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from forumweave.operators.joins import KeyProbe, lookup
from forumweave.schema import LINEAGE_COLUMNS, quote_identifiers


def build_key_map(table: DataFrame) -> DataFrame:
    """Build the key map of a stored table, keeping the lowest id for duplicate rows."""
    return table.groupBy(*LINEAGE_COLUMNS).agg(F.min("id").alias("id"))


def remap_foreign_keys(
    df: DataFrame,
    key_maps: Mapping[str, DataFrame],
    *,
    row_id: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Replace source ids in the given columns with surrogate keys from the row's own archive.

    Ids missing from the key map become null. No rows are added or dropped.
    """
    columns = df.columns
    key_sets = (["archive_version", column] for column in key_maps)
    key_probe = KeyProbe(df if keys_like is None else keys_like, key_sets)
    for column, key_map in key_maps.items():
        key_lookup = key_map.selectExpr(
            "archive_version", f"original_id AS {column}", "id AS _key"
        )
        join_keys = ["archive_version", column]
        joined = lookup(
            df, key_lookup, join_keys, "left", row_id=row_id, keys_like=key_probe
        )
        df = joined.drop(column).withColumnRenamed("_key", column)
    return df.selectExpr(*quote_identifiers(columns))


def max_or_zero(df: DataFrame, column: str) -> int:
    """Return the maximum of an integer column, or 0 for an empty table."""
    return df.agg(coalesce(F.max(column), lit(0))).first()[0]
