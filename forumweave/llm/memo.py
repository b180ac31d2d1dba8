"""Memoization of tokenizer output per segment, without allocating per-segment Python objects."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forumweave.llm.texts import Texts, segment_ids

_SLOT_BITS = 21
_HASH_WEIGHTS = np.random.default_rng(0).integers(0, 2**64, 64, np.uint64)


class SegmentCache:
    """A cache for an expensive function from non-empty segments to bytes.

    Stores at most ``capacity`` bytes of segments and results. Frequent segments tend to appear
    first, so entries are never evicted, either when the cache is full or on a hash collision.
    Cache misses are passed to ``compute`` as strings, with invalid UTF-8 replaced by U+FFFD.
    """

    def __init__(
        self,
        compute: Callable[[pa.LargeStringArray], pa.LargeBinaryArray],
        capacity: int = 2**25,
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        # Empty slots point to entry 0, a sentinel that never matches a segment.
        self._entries = np.zeros(2**_SLOT_BITS, np.int32)
        self._keys = self._values = pa.array([b""], pa.large_binary())

    def __call__(self, segments: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        slots = _hash_to_slots(Texts.of(segments))
        entries = self._entries[slots]
        values = self._values.take(entries)
        is_miss = pc.not_equal(self._keys.take(entries), segments).to_numpy(
            zero_copy_only=False
        )
        if not is_miss.any():
            return values
        misses = segments.filter(is_miss)
        computed = self._compute(_as_strings(misses))
        self._remember(slots[is_miss], misses, computed)
        return pc.replace_with_mask(values, is_miss, computed)

    def _remember(self, slots: np.ndarray, keys: pa.Array, values: pa.Array) -> None:
        if (
            sum(array.nbytes for array in (self._keys, self._values, keys, values))
            > self._capacity
        ):
            return
        insertable = np.flatnonzero(self._entries[slots] == 0)
        self._entries[slots[insertable]] = len(self._keys) + np.arange(len(insertable))
        self._keys = pa.concat_arrays([self._keys, keys.take(insertable)])
        self._values = pa.concat_arrays([self._values, values.take(insertable)])


def _hash_to_slots(segments: Texts) -> np.ndarray:
    positions = (
        np.arange(len(segments.data)) - segments.bounds[segment_ids(segments.bounds)]
    )
    terms = _HASH_WEIGHTS.take(positions % len(_HASH_WEIGHTS)) * segments.data
    return np.add.reduceat(terms, segments.bounds[:-1]) >> (64 - _SLOT_BITS)


def _as_strings(segments: pa.LargeBinaryArray) -> pa.LargeStringArray:
    try:
        return segments.cast(pa.large_string())
    except pa.ArrowInvalid:
        decoded = [segment.decode(errors="replace") for segment in segments.to_pylist()]
        return pa.array(decoded, pa.large_string())
