"""HyperMinHash sketches of word shingles (Yu and Weber, 2017).

A set's hashes are partitioned into buckets. Each bucket stores its minimum in a 16-bit register,
encoded like a float: the number of leading zeros and the bits after the first set bit. Jaccard
similarity is estimated from matching registers, less the expected collisions due to this rounding.
"""

from __future__ import annotations

import functools

import numpy as np
import xxhash

from forumweave.llm.texts import Words, lengths_to_bounds, segment_ids

BUCKETS = 256

_HASH_BITS = 52
_MANTISSA_BITS = 10
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SIZE_STEPS_PER_DOUBLING = 2


def shingle_words(words: Words, width: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one array of word ids per shingle position, and each text's bounds in those arrays.

    A text with fewer than ``width`` words forms a single shingle, padded with -1.
    """
    lengths = np.diff(words.bounds)
    bounds = lengths_to_bounds(np.maximum(lengths - width + 1, lengths > 0))
    pad_offsets = np.arange(len(lengths)) * (width - 1)
    padded_ids = np.full(len(words.ids) + len(lengths) * (width - 1), -1, np.int32)
    padded_ids[np.arange(len(words.ids)) + pad_offsets.repeat(lengths)] = words.ids
    starts = (
        np.arange(bounds[-1])
        + (words.bounds[:-1] + pad_offsets - bounds[:-1])[segment_ids(bounds)]
    )
    return [padded_ids[position:].take(starts) for position in range(width)], bounds


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles."""
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.array([*map(xxhash.xxh3_64_intdigest, vocabulary), 0], np.uint64)
    ids_by_position, bounds = shingle_words(words, width)
    hashes = np.zeros(bounds[-1], np.uint64)
    for ids in ids_by_position:
        _mix_hashes(hashes, word_hashes.take(ids))
    sorted_hashes = (
        np.sort(hashes[start:end]) for start, end in zip(bounds, bounds[1:])
    )
    return [np.append(row[:1], row[1:][row[1:] != row[:-1]]) for row in sorted_hashes]


def compute_sketches(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Return one row of registers per set, with 0 for empty buckets."""
    hashes = np.concatenate(hash_sets)
    rows = np.repeat(np.arange(len(hash_sets)), list(map(len, hash_sets)))
    buckets = rows * BUCKETS + (hashes % BUCKETS).astype(np.int64)
    minima = np.ones(len(hash_sets) * BUCKETS)
    np.minimum.at(
        minima, buckets, ((hashes >> (64 - _HASH_BITS)) + 0.5) / 2**_HASH_BITS
    )
    fraction, exponent = np.frexp(minima)
    mantissa = ((2 * fraction - 1) * 2**_MANTISSA_BITS).astype(np.int32)
    return (
        ((1 - exponent) << _MANTISSA_BITS | mantissa).astype("<u2").reshape(-1, BUCKETS)
    )


def band_width(similarity: float, max_fnr: float) -> int:
    """Return the largest LSH band width with false negative rate <= ``max_fnr`` at ``similarity``."""
    widths = range(1, BUCKETS + 1)
    valid_widths = (
        width
        for width in widths
        if (1 - similarity**width) ** (BUCKETS // width) <= max_fnr
    )
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each LSH band of ``width`` registers. The sketched sets must be non-empty.

    Small sets would all collide on their empty bands, so sketches are densified first: each empty
    bucket copies a non-empty one, found by its own fixed random probe order (Shrivastava, 2017).
    """
    densified = registers.copy()
    rows, buckets = np.nonzero(registers == 0)
    for probe_buckets in _densification_order():
        densified[rows, buckets] = probed_values = registers[
            rows, probe_buckets[buckets]
        ]
        rows = rows[probed_values == 0]
        buckets = buckets[probed_values == 0]
    num_bands = BUCKETS // width
    keys = np.tile(np.arange(num_bands, dtype=np.uint64) << 32, (len(registers), 1))
    for position in range(width):
        _mix_hashes(
            keys, densified[:, position * num_bands : (position + 1) * num_bands]
        )
    return keys.view(np.int64)


def estimate_similarity(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return Jaccard estimates for one set against others, and the bucket count used for each."""
    num_occupied = np.count_nonzero(other_registers | registers, axis=1)
    matches = np.count_nonzero(other_registers == registers, axis=1) - (
        BUCKETS - num_occupied
    )
    collisions = _expected_collisions()[_size_step(size), _size_step(other_sizes)]
    return (matches - collisions) / num_occupied, num_occupied


def _mix_hashes(hashes: np.ndarray, values: np.ndarray) -> None:
    hashes += values
    hashes *= _MULTIPLIER
    hashes ^= hashes >> 29


def _size_step(size: int | np.ndarray) -> np.ndarray:
    return np.rint(_SIZE_STEPS_PER_DOUBLING * np.log2(size)).astype(np.int64)


@functools.cache
def _densification_order() -> np.ndarray:
    bucket_indices = np.tile(np.arange(BUCKETS)[:, None], BUCKETS)
    return np.random.default_rng(0).permuted(bucket_indices, axis=0)


@functools.cache
def _expected_collisions() -> np.ndarray:
    """Return the expected register collisions of two disjoint sets, indexed by ``_size_step``."""
    sizes = 2 ** (
        np.arange(32 * _SIZE_STEPS_PER_DOUBLING)[:, None] / _SIZE_STEPS_PER_DOUBLING
    )
    collisions = np.zeros((len(sizes), len(sizes)))
    for leading_zeros in range(_HASH_BITS):
        bin_edges = np.linspace(0.5, 1, 2**_MANTISSA_BITS + 1) / 2**leading_zeros
        bin_probabilities = -np.diff(np.exp(sizes * np.log1p(-bin_edges / BUCKETS)))
        collisions += BUCKETS * bin_probabilities @ bin_probabilities.T
    return collisions
