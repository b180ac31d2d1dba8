"""In-memory computation of intersection sizes between one set and many others, within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# For elements in at least this fraction of the sets, a dense vector is faster than a posting list.
_FREQUENT_ELEMENT_FRACTION = 1 / 64
_MAX_FLAG_ROWS = 512


class OverlapIndex:
    """An inverted index over ``indexed_sets``, restricted to the elements of ``query_sets``."""

    def __init__(self, indexed_sets: pa.ListArray, query_sets: pa.ListArray) -> None:
        self.held_sizes = pc.list_value_length(indexed_sets).to_numpy()
        self.asked_sizes = pc.list_value_length(query_sets).to_pylist()
        encoded = query_sets.flatten().dictionary_encode()
        self._asked = np.split(encoded.indices.to_numpy(), np.cumsum(self.asked_sizes))

        codes = pc.index_in(indexed_sets.flatten(), encoded.dictionary)
        set_ids = (
            pc.list_parent_indices(indexed_sets).filter(codes.is_valid()).to_numpy()
        )
        codes = codes.drop_null().to_numpy().astype(np.int64)
        counts = np.bincount(codes, minlength=len(encoded.dictionary))
        self._holders = np.split(
            np.sort(codes << 32 | set_ids) & 0xFFFFFFFF, np.cumsum(counts)
        )
        self._flags = {}
        for code in np.argsort(-counts)[:_MAX_FLAG_ROWS].tolist():
            if counts[code] >= _FREQUENT_ELEMENT_FRACTION * len(indexed_sets):
                self._flags[code] = np.zeros(len(indexed_sets), np.uint8)
                self._flags[code][self._holders[code]] = 1

    def shared(self, query_index: int, limit: int) -> np.ndarray:
        """Return a query set's intersection size with each of the first ``limit`` indexed sets."""
        counts = np.zeros(
            len(self.held_sizes), np.min_scalar_type(self.asked_sizes[query_index])
        )
        counts_view, posting_lists = counts[:limit], []
        for code in self._asked[query_index].tolist():
            if code in self._flags:
                counts_view += self._flags[code][:limit]
            else:
                posting_lists.append(self._holders[code])
        if posting_lists:
            np.add.at(counts, np.concatenate(posting_lists), counts.dtype.type(1))
        return counts_view


def sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Like ``np.flatnonzero``, but faster on sparse masks, as it skips eight zeros at a time."""
    packed = np.packbits(mask)
    (byte_indices,) = (packed != 0).nonzero()
    (bit_indices,) = np.unpackbits(packed[byte_indices]).view(bool).nonzero()
    return byte_indices[bit_indices >> 3] << 3 | bit_indices & 7
