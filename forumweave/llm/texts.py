"""Text batches stored as one contiguous byte array, with vectorized word splitting."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAYBE_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts, stored as ``ids`` into ``vocabulary``.

    The words of text ``i`` are ``ids[bounds[i] : bounds[i + 1]]``.
    """

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.LargeBinaryArray

    @property
    def strings(self) -> pa.LargeStringArray:
        return self.vocabulary.view(pa.large_string())

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as (text index, word id, count), sorted by text and word id."""
        pairs, counts = np.unique(
            segment_ids(self.bounds) << 32 | self.ids, return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one byte buffer; text ``i`` is ``data[bounds[i] : bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a batch from a string or binary column, treating nulls as empty."""
        filled = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def words(self, is_word_byte: np.ndarray = _IS_WORD_BYTE) -> Words:
        """Split into maximal runs of word bytes; by default, all bytes except ASCII whitespace."""
        word_mask = is_word_byte.take(self.data)
        is_start = word_mask.copy()
        is_start[1:] &= ~word_mask[:-1]
        is_start[self._heads] = word_mask[self._heads]
        bounds = np.searchsorted(np.flatnonzero(is_start), self.bounds)
        return _dictionary_encode(
            self.data[word_mask], np.flatnonzero(is_start[word_mask]), bounds
        )

    def segments(self) -> Words:
        """Split where whitespace follows a non-whitespace character, preserving all bytes.

        A tokenizer that splits on spaces never produces a token that crosses these boundaries.
        """
        candidates = np.flatnonzero(self.data <= ord(" "))
        is_start = np.zeros(len(self.data), bool)
        is_start[candidates[self._is_cut(candidates)]] = is_start[self._heads] = True
        starts = np.flatnonzero(is_start)
        return _dictionary_encode(
            self.data, starts, np.searchsorted(starts, self.bounds)
        )

    def joined(self, max_texts: int) -> Texts:
        """Merge up to ``max_texts`` adjacent texts at boundaries where ``segments`` would split."""
        starts = self._heads
        keep_boundary = ~self._is_cut(starts)
        keep_boundary[::max_texts] = True
        return Texts(self.data, np.append(starts[keep_boundary], len(self.data)))

    def _is_cut(self, positions: np.ndarray) -> np.ndarray:
        current, prev, prev2 = (
            self.data.take(positions - lag, mode="clip") for lag in range(3)
        )
        ends_word = np.where(
            prev < 0x80, prev > ord(" "), ~_MAYBE_UNICODE_SPACE_BYTE.take(prev2)
        )
        return ends_word & ~_IS_WORD_BYTE.take(current)

    @property
    def _heads(self) -> np.ndarray:
        return self.bounds[self.bounds < len(self.data)]


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    return np.diff(lengths_to_bounds(values)[bounds])


def to_struct_lists(
    bounds: np.ndarray, **fields: pa.Array | np.ndarray
) -> pa.LargeListArray:
    """Build an Arrow array with one list of structs per segment."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.LargeListArray.from_arrays(bounds, structs)


def _dictionary_encode(
    data: np.ndarray, starts: np.ndarray, bounds: np.ndarray
) -> Words:
    encoded = Texts(data, np.append(starts, len(data))).to_arrow().dictionary_encode()
    return Words(encoded.indices.to_numpy(), bounds, encoded.dictionary)
