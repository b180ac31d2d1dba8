"""Suggest older questions that a new question may duplicate.

All older questions are ranked by a weighted sum of title, body and tag similarity. Ties go to the
oldest question, because moderators close duplicates against the original.

The ranking is exact. Each block of new questions is compared with every shard of its archive's
questions. Tasks count shared features (title words, MinHash values and tags) and return only the
top k matches per question, so runtime scales with the number of pairs, but disk usage only with
the number of questions.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_min,
    col,
    dense_rank,
    desc,
    lit,
    sequence,
    sort_array,
    transform,
    xxhash64,
)

from forumweave import codes
from forumweave.functions.tags import tag_list
from forumweave.functions.text import words
from forumweave.functions.times import timestamp_literal
from forumweave.models.fitting import CUTOFF, mark_hits
from forumweave.operators.bundles import bundle_rows, compare_bundles
from forumweave.operators.frames import (
    compute_once,
    repartition_for_parallelism,
    top_per_group,
)
from forumweave.operators.overlaps import OverlapIndex, sparse_flatnonzero
from forumweave.sources.tables import read_tables
from forumweave.storage.scratch import materialize
from forumweave.storage.sizes import shuffle_partitions
from forumweave.threads import select_questions

# Weight of each field in the similarity score.
WEIGHTS = {"title": 2, "body": 2, "tags": 1}

_MINHASHES = 32
_BLOCK_SIZE = 2**13
_SHARD_SIZE = 2**17
# Number of tasks that split the shards for a block. Each shuffles one match list per question.
_TASKS_PER_BLOCK = 4
# Score bounds are quantized to this many integer steps per unit, so they nearly always fit a byte.
_QUANTIZATION_STEPS = 40
# Number of chunks per shard. The pruning threshold is derived from each chunk's top candidate.
_STRETCHES = 64
# Prevents rounding error from pruning a candidate that scores exactly at the threshold.
_EPSILON = 1e-9
_MATCH_SCHEMA = (
    "question_id bigint, differs boolean, evidence double, asked_at timestamp_ntz, "
    "suggested_id bigint"
)


def build_question_profiles(questions: DataFrame) -> DataFrame:
    """Return each question's ``title`` words, sorted ``tags``, ``body`` MinHash and ``text_id``."""
    body = col("body_words")
    minhashes = transform(
        sequence(lit(1), lit(_MINHASHES)),
        lambda seed: array_min(transform(body, lambda word: F.hash(word, seed))),
    )
    title = words("title")
    tags = sort_array(tag_list("tags"))
    word_hashes = transform(words("body"), lambda word: xxhash64(word))
    return questions.withColumn("body_words", compute_once(word_hashes)).select(
        "archive_version",
        "question_id",
        "asked_at",
        title.alias("title"),
        tags.alias("tags"),
        array_compact(minhashes).alias("body"),
        xxhash64(*map(xxhash64, (title, body, tags))).alias("text_id"),
    )


def find_similar_older_questions(
    posts: DataFrame, cutoff: str, limit: int
) -> DataFrame:
    """Return the top strictly older, same-archive matches for each question since ``cutoff``.

    Exact matches on words and tags rank first; ties are broken by oldest question, then lowest id.
    Questions with no shared features are never suggested.
    """
    profiles = materialize(
        _with_hashed_features(
            build_question_profiles(
                repartition_for_parallelism(select_questions(posts), "question_id")
            )
        )
    )
    text_key = ["archive_version", "text_id"]
    order_by = ["asked_at", "question_id"]
    # Identical texts always tie, so only the earliest ``limit`` copies can reach the top k.
    earliest_copies = top_per_group(profiles, text_key, order_by, limit).drop("rank")
    candidates = earliest_copies.dropna(subset="asked_at").dropDuplicates(
        [*text_key, *order_by]
    )
    queries = profiles.filter(col("asked_at") >= timestamp_literal(cutoff)).dropna(
        subset="question_id"
    )

    num_tasks = shuffle_partitions(posts.sparkSession)
    shards = bundle_rows(
        candidates, "archive_version", "question_id", _SHARD_SIZE, _TASKS_PER_BLOCK
    )
    blocks = bundle_rows(
        queries, "archive_version", "question_id", _BLOCK_SIZE, num_tasks
    )
    matches = compare_bundles(
        shards, blocks, functools.partial(_match_block, limit=limit), _MATCH_SCHEMA
    )
    return _top_k_matches(matches, limit).select("question_id", "rank", "suggested_id")


def duplicate_target_suggestions(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, limit: int = 5
) -> DataFrame:
    """Suggest duplicate targets for newer questions; ``hit`` flags those that moderators chose."""
    posts, links = read_tables(spark, data_dir, "posts", "post_links")
    suggestions = find_similar_older_questions(posts, cutoff, limit)
    duplicate_links = (
        links.filter(col("link_type_id") == codes.DUPLICATE_LINK)
        .selectExpr("post_id AS question_id", "related_post_id AS suggested_id")
        .distinct()
    )
    return mark_hits(suggestions, duplicate_links)


def _with_hashed_features(profiles: DataFrame) -> DataFrame:
    """Convert each field to an array of distinct feature hashes."""

    def hash_features(field: str) -> Column:
        hashes = (
            field
            if field == "body"
            else transform(field, lambda value: xxhash64(value))
        )
        return array_distinct(hashes)

    return profiles.withColumns({field: hash_features(field) for field in WEIGHTS})


def _top_k_matches(matches: DataFrame, limit: int) -> DataFrame:
    """Return each question's top distinct matches by ``rank``. Tasks prune before the shuffle."""
    order_by = ["differs", desc("evidence"), "asked_at", "suggested_id"]
    rank = dense_rank().over(Window.partitionBy("question_id").orderBy(*order_by))
    return matches.withColumn("rank", rank).filter(col("rank") <= limit).distinct()


def _match_block(old: pa.Table, new: pa.Table, limit: int) -> pa.Table:
    """Return the top strictly older matches in shard ``old`` for each question in block ``new``."""
    old = old.sort_by([("asked_at", "ascending"), ("question_id", "ascending")])
    overlap_indexes = {
        field: OverlapIndex(old[field].combine_chunks(), new[field].combine_chunks())
        for field in WEIGHTS
    }
    old_text_ids = old["text_id"].to_numpy()
    new_text_ids = new["text_id"].to_numpy()
    older_counts = np.searchsorted(
        old["asked_at"].to_numpy(), new["asked_at"].to_numpy()
    )
    matches = []
    for row, num_older in enumerate(older_counts.tolist()):
        positions, scores = _find_candidates(overlap_indexes, row, num_older, limit)
        differs = old_text_ids[positions] != new_text_ids[row]
        top_k = np.lexsort((positions, -scores, differs))[:limit]
        matches.append(
            (np.full(len(top_k), row), differs[top_k], scores[top_k], positions[top_k])
        )
    rows, differs, scores, positions = map(np.concatenate, zip(*matches, strict=True))
    return pa.table(
        {
            "question_id": new["question_id"].take(rows),
            "differs": differs,
            "evidence": scores,
            "asked_at": old["asked_at"].take(positions),
            "suggested_id": old["question_id"].take(positions),
        }
    )


def _find_candidates(
    overlap_indexes: Mapping[str, OverlapIndex], row: int, num_older: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and scores of top-k candidates in a shard's first ``num_older`` questions.

    A cheap upper bound prunes questions below a threshold that ``limit`` others already meet.
    """
    overlap_counts = {
        field: index.shared(row, num_older) for field, index in overlap_indexes.items()
    }
    query_sizes = {
        field: index.asked_sizes[row] for field, index in overlap_indexes.items()
    }

    def compute_jaccard(field: str, positions: np.ndarray) -> np.ndarray:
        """Compute a field's Jaccard similarity, using the MinHash estimate for bodies."""
        overlap = overlap_counts[field][positions]
        if field == "body":
            return overlap / _MINHASHES
        return overlap / np.maximum(
            query_sizes[field] + overlap_indexes[field].held_sizes[positions] - overlap,
            1,
        )

    def compute_scores(positions: np.ndarray) -> np.ndarray:
        return sum(
            weight * compute_jaccard(field, positions)
            for field, weight in WEIGHTS.items()
        )

    upper_bounds = _evidence_upper_bound(overlap_counts, query_sizes)
    threshold = 0.0
    chunk_size = num_older // _STRETCHES
    if chunk_size and 0 < limit <= _STRETCHES:
        chunks = upper_bounds[: _STRETCHES * chunk_size].reshape(_STRETCHES, chunk_size)
        top_per_chunk = chunks.argmax(axis=1) + chunk_size * np.arange(_STRETCHES)
        threshold = np.sort(compute_scores(top_per_chunk))[-limit]
    positions = sparse_flatnonzero(
        upper_bounds >= max(math.ceil(threshold * _QUANTIZATION_STEPS - _EPSILON), 1)
    )
    scores = compute_scores(positions)
    meets_threshold = scores >= threshold
    return positions[meets_threshold], scores[meets_threshold]


def _evidence_upper_bound(
    overlap_counts: Mapping[str, np.ndarray], query_sizes: Mapping[str, int]
) -> np.ndarray:
    """Return quantized score upper bounds, assuming older questions have only shared features."""
    quantized_weights = {
        field: math.ceil(
            _QUANTIZATION_STEPS
            * weight
            / (_MINHASHES if field == "body" else max(query_sizes[field], 1))
        )
        for field, weight in WEIGHTS.items()
    }
    dtype = np.min_scalar_type(
        sum(quantized_weights[field] * query_sizes[field] for field in WEIGHTS)
    ).type
    upper_bounds, *other_bounds = (
        overlap_counts[field] * dtype(quantized_weights[field]) for field in WEIGHTS
    )
    for field_bounds in other_bounds:
        upper_bounds += field_bounds
    return upper_bounds
