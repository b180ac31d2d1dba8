"""Selective lookups in a large, wide table, prefiltered to avoid shuffling non-matching rows.

The lookup keys are hashed into a fixed-size Bloom filter, which is broadcast. It has no false
negatives and few false positives, so the exact join shuffles only the candidate rows. Exceeding
the filter's capacity raises the false positive rate but does not affect the join result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, shiftright, xxhash64

from forumweave.operators.joins import lookup
from forumweave.storage.scratch import materialize
from forumweave.storage.sizes import is_small, will_broadcast

# At most 2**22 64-bit words, giving a false positive rate of about 1% at 20 million keys.
_WORD_BITS = 22
_KEY_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))" for n in range(3)
)


def split_by_bloom_filter(
    df: DataFrame, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and non-matches on all columns of ``lookup_keys``."""
    key_columns = (
        col(key).try_cast(df.schema[key].dataType) for key in lookup_keys.columns
    )
    key_hash = xxhash64(*key_columns)

    def add_bit_positions(side: DataFrame) -> DataFrame:
        positions = {
            "_word": shiftright("_hash", 64 - _WORD_BITS),
            "_bits": expr(_KEY_BITS),
        }
        return side.withColumn("_hash", key_hash).withColumns(positions)

    bitset = (
        add_bit_positions(lookup_keys)
        .groupBy("_word")
        .agg(bit_or("_bits").alias("_set"))
    )
    joined = add_bit_positions(df).join(broadcast(bitset), "_word", "left")
    may_match = expr("(_set & _bits) <=> _bits")
    temp_cols = ("_hash", "_word", "_bits", "_set")
    return joined.filter(may_match).drop(*temp_cols), joined.filter(~may_match).drop(
        *temp_cols
    )


def fetch_matching_rows(
    df: DataFrame, lookup_keys: DataFrame, *, row_id: str
) -> DataFrame:
    """Semi-join ``df`` with ``lookup_keys``, which must be distinct. ``df`` is scanned once."""
    if is_small(df) or will_broadcast(lookup_keys):
        matched = df.join(lookup_keys, lookup_keys.columns, "left_semi")
    else:
        candidates = materialize(split_by_bloom_filter(df, lookup_keys)[0])
        matched = lookup(
            candidates, lookup_keys, lookup_keys.columns, "left_semi", row_id=row_id
        )
    return matched.select(*df.columns)
