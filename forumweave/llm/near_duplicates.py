"""Near-duplicate detection using HyperMinHash sketches and exact verification of shingle sets.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. Nodes that share an LSH band are compared by estimated similarity. Pairs that might reach the
   threshold are connected into candidate clusters.
3. Within each cluster, the same estimate selects the pairs to verify against their full sets.

Steps 2 and 3 run in tiles of bounded size and return spanning forests, so buckets and clusters of
any size are handled without truncation and without materializing all pairs in a group. A Bloom
filter drops most unneeded sketches and texts before the shuffles.

Boilerplate shared by many texts can create an oversized bucket of documents that are not near
duplicates. Such a bucket becomes a candidate cluster without any comparisons. Oversized clusters
are first split by their rare shingles, which preserves all links. Each subgroup is then compared
against its most typical text first, as a pivot.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from forumweave.llm import hyperminhash
from forumweave.llm.batches import Columns, with_computed_columns
from forumweave.llm.corpus import document_key
from forumweave.llm.rare_elements import split_by_rare_elements
from forumweave.llm.texts import Texts, Words, lengths_to_bounds, segment_ids
from forumweave.llm.tiles import Matcher, link_in_tiles, link_whole_groups
from forumweave.operators.frames import first_per_group
from forumweave.operators.graph import connected_components
from forumweave.operators.joins import lookup
from forumweave.operators.sieve import split_by_bloom_filter
from forumweave.storage.scratch import materialize

# Pairs whose estimate is at most this many standard errors below the threshold are still verified.
_TOLERANCE = 5.0
_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts are linked if their sets of ``shingle_words``-grams have a Jaccard similarity of at
    least ``percent``. Words are split on ASCII whitespace, and only A to Z are lowercased. A text
    with fewer words forms a single shingle. LSH banding misses a pair exactly at the threshold with
    a probability of at most about ``max_miss``, and more similar pairs far less often.

    Each task compares two blocks at a time, each limited to about ``block_sets`` sets or
    ``block_shingles`` shingles. These two settings only affect speed and memory use.
    """

    percent: int = 80
    shingle_words: int = 5
    max_miss: float = 1e-5
    block_sets: int = 512
    block_shingles: int = 500_000


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    kept. Texts that are null or contain no words are never linked. Returns one row per input row;
    duplicate rows get the same result, and different texts with the same id are separate documents.
    Null ids sort last. Empty input yields empty output. Other columns are ignored.
    """
    return _with_representatives(documents, similarity).select(
        "document.doc_id",
        "n_shingles",
        col("leader.doc_id").alias("component_id"),
        col("document.doc_id").eqNullSafe(col("leader.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per component found by ``find_near_duplicates``.

    Rows with the same id and text are also deduplicated.
    """
    representatives = (
        _with_representatives(documents, similarity)
        .filter("document = leader")
        .select("document")
    )
    keyed = documents.select(document_key().alias("document"), struct("*").alias("row"))
    deduplicated = first_per_group(keyed, ["document"], col("document"))
    return deduplicated.join(representatives, "document", "left_semi").select("row.*")


def _with_representatives(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles`` and representative's key (``leader``)."""
    texts = documents.select(document_key().alias("document"), "text")
    sketch_fn = functools.partial(_sketch_texts, similarity=similarity)
    ddl = "n_shingles bigint, digest binary, registers binary"
    sketches = materialize(
        with_computed_columns(texts, "text", sketch_fn, ddl, _CHUNK_BYTES).drop("text")
    )

    sort_key = struct(isnull("document.doc_id").alias("lacks_id"), "document")
    first_document = F.min(sort_key)["document"]
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(first_document.alias("document"), first("registers").alias("registers"))
        .withColumn("node", monotonically_increasing_id())
    )
    candidate_clusters = connected_components(_find_candidate_links(nodes, similarity))
    components = connected_components(
        _verify_links(candidate_clusters, nodes, texts, similarity)
    )

    assignments = materialize(
        nodes.join(components, "node", "left").select(
            "digest", "document", coalesce("component", "node").alias("component")
        )
    )
    representatives = assignments.groupBy("component").agg(
        first_document.alias("leader")
    )
    digest_mapping = lookup(
        assignments.drop("document"), representatives, "component", row_id="digest"
    )
    return lookup(
        sketches.drop("registers"), digest_mapping, "digest", "left", row_id="document"
    ).select("document", "n_shingles", coalesce("leader", "document").alias("leader"))


def _find_candidate_links(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    band_width = hyperminhash.band_width(similarity.percent / 100, similarity.max_miss)

    def compute_band_keys(column: pa.Array) -> Columns:
        keys = hyperminhash.band_keys(_decode_registers(column), band_width)
        return [pa.FixedSizeListArray.from_arrays(keys.ravel(), keys.shape[1])]

    # Skip sets so small that one extra shingle takes the similarity below the threshold. They can't
    # match any other set, and have so few possible sketches that they would collide by chance.
    can_link = 100 * col("n_shingles") >= similarity.percent * (col("n_shingles") + 1)
    banded = with_computed_columns(
        nodes.filter(can_link), "registers", compute_band_keys, "bands array<bigint>"
    )
    entries = materialize(banded.select("node", explode_outer("bands").alias("group")))
    return link_in_tiles(
        entries.withColumn("weight", lit(1 / similarity.block_sets)),
        functools.partial(_with_sketches, nodes=nodes),
        functools.partial(_make_sketch_matcher, similarity=similarity),
        link_whole_groups,
    )


def _verify_links(
    candidate_clusters: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    def with_texts(members: DataFrame) -> DataFrame:
        key = xxhash64("document").alias("key")
        filtered, _ = split_by_bloom_filter(texts.select("*", key), members.select(key))
        deduplicated = first_per_group(
            filtered.drop("key"), ["document"], col("document")
        )
        return _with_sketches(members, nodes).join(deduplicated, "document")

    def link_oversized_groups(oversized: DataFrame) -> DataFrame:
        shingles = materialize(
            _shingles(with_texts(oversized), similarity.shingle_words)
        )
        subgroups = split_by_rare_elements(shingles, similarity.percent)
        regrouped = oversized.drop("group").join(
            subgroups.withColumnRenamed("component", "group"), "node"
        )
        return link_in_tiles(
            materialize(regrouped), with_texts, make_matcher, pivot_by="typicality"
        )

    make_matcher = functools.partial(_make_exact_matcher, similarity=similarity)
    shingle_weight = least(col("n_shingles") / similarity.block_shingles, lit(1.0))
    weight = greatest(shingle_weight, lit(1 / similarity.block_sets))
    members = candidate_clusters.toDF("node", "group").join(nodes, "node")
    weighted = materialize(
        members.select("node", "group", "document", weight.alias("weight"))
    )
    return link_in_tiles(weighted, with_texts, make_matcher, link_oversized_groups)


def _shingles(members: DataFrame, shingle_size: int) -> DataFrame:
    """Explode each member's text into one ``element`` per shingle, salted by group."""

    def hash_shingles(column: pa.Array) -> Columns:
        sets = hyperminhash.shingle_sets(_tokenize(column), shingle_size)
        bounds = lengths_to_bounds(np.array(list(map(len, sets))))
        return [
            pa.LargeListArray.from_arrays(bounds, np.concatenate(sets).view(np.int64))
        ]

    hashed = with_computed_columns(
        members, "text", hash_shingles, "hashes array<bigint>", _CHUNK_BYTES
    )
    exploded = hashed.select(
        "node", "group", "n_shingles", explode_outer("hashes").alias("hash")
    )
    return exploded.selectExpr(
        "node", "n_shingles AS size", "xxhash64(group, hash) AS element"
    )


def _with_sketches(members: DataFrame, nodes: DataFrame) -> DataFrame:
    filtered, _ = split_by_bloom_filter(
        nodes.select("node", "n_shingles", "registers"), members.select("node")
    )
    return members.join(filtered, "node")


def _sketch_texts(column: pa.Array, similarity: SimilarityConfig) -> Columns:
    sets = hyperminhash.shingle_sets(_tokenize(column), similarity.shingle_words)
    registers = [row.tobytes() for row in hyperminhash.compute_sketches(sets)]
    return [list(map(len, sets)), list(map(xxhash.xxh3_128_digest, sets)), registers]


def _make_sketch_matcher(tile: pa.RecordBatch, similarity: SimilarityConfig) -> Matcher:
    registers = _decode_registers(tile["registers"])
    sizes = tile["n_shingles"].to_numpy()
    threshold = similarity.percent / 100

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        estimates, n_buckets = hyperminhash.estimate_similarity(
            registers[row], sizes[row], registers[candidates], sizes[candidates]
        )
        std_error = np.sqrt(threshold * (1 - threshold) / n_buckets)
        return candidates[estimates >= threshold - _TOLERANCE * std_error]

    return find_matches


def _make_exact_matcher(tile: pa.RecordBatch, similarity: SimilarityConfig) -> Matcher:
    sketch_matcher = _make_sketch_matcher(tile, similarity)
    sets, n_distinct = _exact_shingle_sets(
        _tokenize(tile["text"]), similarity.shingle_words
    )
    sizes = np.array(list(map(len, sets)))
    row_mask = np.zeros(n_distinct, bool)

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = sketch_matcher(row, candidates)
        row_mask[sets[row]] = True
        overlap = np.array(
            [np.count_nonzero(row_mask[sets[i]]) for i in candidates], np.int64
        )
        row_mask[sets[row]] = False
        return candidates[
            100 * overlap
            >= similarity.percent * (sizes[row] + sizes[candidates] - overlap)
        ]

    return find_matches


def _exact_shingle_sets(
    words: Words, shingle_size: int
) -> tuple[list[np.ndarray], int]:
    """Return each text's shingle ids (dictionary-encoded, not hashed) and the distinct id count."""
    word_ids_by_position, bounds = hyperminhash.shingle_words(words, shingle_size)
    shingle_ids = np.zeros(bounds[-1], np.int64)
    for word_ids in word_ids_by_position:
        encoded = pa.array((shingle_ids << 32) + word_ids).dictionary_encode()
        shingle_ids = encoded.indices.to_numpy().astype(np.int64)
    pairs = pa.array(segment_ids(bounds) << 32 | shingle_ids).unique().to_numpy()
    split_indices = 1 + np.flatnonzero(np.diff(pairs >> 32))
    return np.split(pairs & 0xFFFFFFFF, split_indices), len(encoded.dictionary)


def _tokenize(column: pa.Array) -> Words:
    return Texts.of(pc.ascii_lower(column)).words()


def _decode_registers(column: pa.Array) -> np.ndarray:
    buffer = b"".join(column.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, "<u2").reshape(-1, hyperminhash.BUCKETS)
