"""Pack documents into full training sequences with balanced compute cost.

With attention masked at document boundaries, a piece of ``n`` tokens costs ``n`` for the dense
layers plus a multiple of ``n * n`` for attention. Documents are processed longest first, and each
is greedily assigned to the lowest-cost sequence with enough remaining capacity.

Each task packs its own partition in batches with a bounded token count, so there is no shuffle and
no skew from large sources or duplicate groups. Total padding per batch is less than one sequence
length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from forumweave.llm.batches import Columns, split_into_chunks, map_batches
from forumweave.llm.byte_bpe import ENCODE_BATCH_SIZE, ByteVocabulary
from forumweave.llm.texts import Texts, lengths_to_bounds

_SEQUENCES_PER_TASK = 2**32
_PIECE_SCHEMA = """
    doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,
    offset bigint, cost double, tokens binary
"""


@dataclass(frozen=True)
class SequenceConfig:
    """Token capacity and compute cost model for a training sequence.

    ``break_even`` is the length at which attention costs as much as the dense layers: about six
    times the model's hidden size.
    """

    capacity: int = 2048
    break_even: float = 6144

    def cost(self, num_tokens: int | np.ndarray) -> float | np.ndarray:
        return num_tokens + num_tokens * num_tokens / self.break_even


def pack_documents(
    documents: DataFrame,
    vocabulary: ByteVocabulary,
    eos_id: int,
    config: SequenceConfig = SequenceConfig(),
    *,
    lot_tokens: int = 2**20,
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per document piece.

    Every token of ``text``, plus a trailing ``eos_id``, belongs to exactly one piece. A piece has
    its ``doc_id``, ``start`` and ``length`` in the document, ``doc_tokens``, its ``sequence_id``
    and contiguous ``offset`` in that sequence, its ``cost``, and its ``tokens`` as little-endian
    32-bit integers. Sequence ids are unique but not consecutive. Cost is balanced within batches of
    about ``lot_tokens`` tokens. Partitions are sorted first so that task retries are deterministic.

    Null text is treated as empty and yields only the EOS token. All rows are packed, including
    duplicates and null ids, and empty input produces no pieces. Ties in length go to the smaller
    document id, and ties in cost to the earlier sequence. Other columns are ignored.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        base_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for doc_ids, sizes, ids in _iter_token_batches(
            batches, vocabulary, eos_id, lot_tokens
        ):
            pieces = np.array(sorted(assign_pieces(sizes.tolist(), config)))
            sequence, offset, document, start, length = pieces.T
            token_starts = lengths_to_bounds(sizes)[document] + start
            tokens = [
                ids[first:end].tobytes()
                for first, end in zip(token_starts, token_starts + length)
            ]
            metadata = [sizes[document], base_id + sequence, offset]
            yield [
                doc_ids.take(document),
                start,
                length,
                *metadata,
                config.cost(length),
                tokens,
            ]
            base_id += sequence[-1] + 1

    sorted_df = documents.select("doc_id", "text").sortWithinPartitions(
        "doc_id", "text"
    )
    return map_batches(sorted_df, pack_partition, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``tokens``, piece ``lengths`` and ``cost``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "tokens")))
    sequences_df = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("cost").alias("cost")
    )
    tokens = aggregate("pieces.tokens", lit(b""), lambda acc, x: concat(acc, x))
    return sequences_df.select(
        "sequence_id",
        tokens.alias("tokens"),
        col("pieces.length").alias("lengths"),
        "cost",
    )


def assign_pieces(
    sizes: list[int], config: SequenceConfig
) -> list[tuple[int, int, int, int, int]]:
    """Return (sequence, offset, document, start, length) per piece, using the fewest sequences.

    Documents are first split into chunks no longer than the capacity. Chunks that fit in no
    sequence are deferred until all others are assigned, then split again to fill the largest gaps.
    """
    capacity = config.capacity
    num_sequences = -(-sum(sizes) // capacity)
    remaining = [capacity] * num_sequences
    cost = [0.0] * num_sequences
    pieces = []

    def add_piece(sequence: int, document: int, start: int, length: int) -> None:
        pieces.append(
            (sequence, capacity - remaining[sequence], document, start, length)
        )
        remaining[sequence] -= length
        cost[sequence] += config.cost(length)

    chunks = [
        (document, start, min(capacity, size - start))
        for document, size in enumerate(sizes)
        for start in range(0, size, capacity)
    ]
    # Sequences stay in the space heap (most free space first) until chunks are short enough to fit.
    space_heap = [(-capacity, sequence) for sequence in range(num_sequences)]
    cost_heap = []
    deferred = []
    for document, start, length in sorted(chunks, key=lambda chunk: -chunk[2]):
        while space_heap and -space_heap[0][0] >= length:
            _, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost[sequence], sequence))
        if cost_heap:
            _, sequence = heapq.heappop(cost_heap)
            add_piece(sequence, document, start, length)
            heapq.heappush(space_heap, (-remaining[sequence], sequence))
        else:
            deferred.append((document, start, length))

    by_free_space = sorted(range(num_sequences), key=remaining.__getitem__)
    for document, start, length in deferred:
        end = start + length
        while start < end:
            piece_length = min(end - start, remaining[by_free_space[-1]])
            add_piece(by_free_space[-1], document, start, piece_length)
            start += piece_length
            if not remaining[by_free_space[-1]]:
                by_free_space.pop()
    return pieces


def _iter_token_batches(
    batches: Iterator[pa.RecordBatch],
    vocabulary: ByteVocabulary,
    eos_id: int,
    lot_tokens: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield document ids, token counts and token ids in batches of about ``lot_tokens`` tokens."""

    def encode(rows: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        ids, bounds = vocabulary.codec().encode(Texts.of(rows["text"]))
        return (
            rows["doc_id"],
            np.diff(bounds) + 1,
            np.insert(ids, bounds[1:], eos_id).astype("<u4"),
        )

    encoded = (
        encode(batch[part])
        for batch in batches
        for part in split_into_chunks(batch["text"], ENCODE_BATCH_SIZE)
    )
    for first_chunk in encoded:
        buffer = [first_chunk]
        while sum(len(ids) for _, _, ids in buffer) < lot_tokens and (
            chunk := next(encoded, None)
        ):
            buffer.append(chunk)
        doc_ids, sizes, ids = zip(*buffer)
        yield pa.concat_arrays(doc_ids), np.concatenate(sizes), np.concatenate(ids)
