"""Tests that SegmentCache matches the wrapped function on both cache hits and misses."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from forumweave.llm import memo


def make_uppercase_memo(capacity):
    """Return a memoized uppercase function and a list that records its cache misses."""
    cache_misses = []

    def compute(segments):
        cache_misses.extend(segments.to_pylist())
        return pc.ascii_upper(segments).cast(pa.large_binary())

    cache = memo.SegmentCache(compute, capacity)
    return (
        lambda *segments: cache(pa.array(segments, pa.large_binary())).to_pylist(),
        cache_misses,
    )


@pytest.mark.parametrize(("capacity", "computed"), [(1000, "abc"), (0, "abcab")])
def test_segment_is_computed_once_when_cache_has_capacity(capacity, computed):
    upper, cache_misses = make_uppercase_memo(capacity)
    assert (upper(), upper(b"a", b"b")) == ([], [b"A", b"B"])
    assert upper(b"c", b"a", b"b") == [b"C", b"A", b"B"]
    assert cache_misses == list(computed)


def test_slot_collisions_return_correct_results(monkeypatch):
    monkeypatch.setattr(memo, "_SLOT_BITS", 1)
    upper = make_uppercase_memo(10_000)[0]
    segments = [b"word %d" % i for i in range(30)]
    for batch in segments[:20], segments[::-1], segments:
        assert upper(*batch) == [segment.upper() for segment in batch]


def test_invalid_utf8_bytes_are_replaced():
    """The invalid byte sequence is synthetic."""
    assert make_uppercase_memo(1000)[0](b"a\xffb", b"c") == [
        "A\N{REPLACEMENT CHARACTER}B".encode(),
        b"C",
    ]
