"""Language identification with a byte-level bidirectional GRU.

Each text is split into consecutive fixed-size windows, so that inference can be batched regardless
of text length. The network predicts language probabilities for every byte from its left and right
context within the window. Document-level probabilities are the mean over all bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    pmod,
    substring,
    xxhash64,
)

from forumweave.llm import gru
from forumweave.llm.batches import Columns, with_computed_columns
from forumweave.llm.texts import Texts, lengths_to_bounds, to_struct_lists, segment_ids

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_WINDOW_BYTES = 64
_WINDOWS_PER_BATCH = 512
_WINDOWS_PER_DOCUMENT = 8
_OVERSAMPLE_MARGIN = 100


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class labels. ``network`` is None if ``languages`` is empty."""

    languages: tuple[str, ...] = ()
    network: gru.ByteGru | None = None


def train_language_model(
    documents: DataFrame,
    *,
    max_documents: int = 4_000,
    max_languages: int = 500,
    units: int = 8,
    steps: int = 250,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, skipping rows with no label or no letters.

    Training uses a few windows at pseudo-random offsets from each of at most ``max_documents``
    documents. The sample is balanced across languages and hash-based, so the model doesn't depend
    on partitioning. Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    labelled = documents.filter(isnotnull("lang") & col("text").rlike(_LETTER))
    counts = dict(labelled.groupBy("lang").count().take(max_languages + 1))
    if len(counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    if not counts:
        return LanguageModel()

    lang_count = map_from_arrays(lit(list(counts)), lit(list(counts.values())))[
        col("lang")
    ]
    hashed = labelled.select(
        "lang",
        col("text").cast("binary").alias("bytes"),
        pmod(xxhash64("doc_id", "text"), lit(2**52)).alias("draw"),
    )
    n_offsets = greatest(length("bytes") - _WINDOW_BYTES + 1, lit(1))
    windows = (
        substring(
            "bytes", 1 + pmod(F.hash("draw", lit(seed)), n_offsets), _WINDOW_BYTES
        )
        for seed in range(_WINDOWS_PER_DOCUMENT)
    )
    # Approximate each document's rank within its language to filter out most rows before the sort.
    approx_rank = col("draw") / 2**52 * lang_count
    sample = (
        hashed.filter(approx_rank < max_documents + _OVERSAMPLE_MARGIN)
        .select(approx_rank.alias("turn"), "lang", array(*windows).alias("windows"))
        .orderBy("turn", "lang")
        .take(max_documents)
    )
    languages, classes = np.unique([row.lang for row in sample], return_inverse=True)
    inputs, _ = _split_into_windows(
        Texts.of(pa.array([window for row in sample for window in row.windows]))
    )
    network = gru.train(inputs.T, classes.repeat(_WINDOWS_PER_DOCUMENT), units, steps)
    return LanguageModel(tuple(languages.tolist()), network)


def identify_languages(
    documents: DataFrame, model: LanguageModel, *, spans: bool = False
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its ``score``.

    If ``spans`` is set, also add ``lang_spans``: runs of bytes with the same predicted language.

    Texts that are null or contain no letters get ``und``, a score of 0 and no spans, as do all
    texts if the model has no languages. Ties are broken by language name. Rows are scored
    independently, so ids may be null or duplicated, and empty input yields empty output. Other
    columns are preserved unless an output column overwrites them. No shuffle is required.
    """
    ddl = "lang_pred string, score double"
    if spans:
        ddl += ", lang_spans array<struct<first_byte: bigint, n_bytes: bigint, lang: string>>"
    return with_computed_columns(
        documents, "text", lambda column: _predict_languages(column, model, spans), ddl
    )


def _predict_languages(column: pa.Array, model: LanguageModel, spans: bool) -> Columns:
    can_predict = pc.and_(
        pc.match_substring_regex(column, _LETTER), bool(model.languages)
    )
    texts = Texts.of(pc.if_else(can_predict, column, ""))
    windows, text_ids = _split_into_windows(texts)
    # Class 0 is undetermined. Its total stays 0, so it is only predicted for empty texts.
    names = pa.array([UNDETERMINED, *model.languages])
    totals = np.zeros((len(column), len(names)))
    labels = np.zeros_like(windows)
    for start in range(0, len(windows), _WINDOWS_PER_BATCH):
        batch = slice(start, start + _WINDOWS_PER_BATCH)
        probabilities = model.network.label(windows[batch].T)
        np.add.at(totals[:, 1:], text_ids[batch], probabilities.sum(0).T)
        if spans:
            labels[batch] = 1 + probabilities.argmax(1).T

    results = [
        names.take(totals.argmax(1)),
        totals.max(1) / np.maximum(totals.sum(1), 1),
    ]
    if spans:
        results.append(
            _language_spans(labels[windows != gru.PADDING], texts.bounds, names)
        )
    return results


def _split_into_windows(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return padded fixed-size byte windows and the index of each window's source text."""
    lengths = np.diff(texts.bounds)
    offsets = lengths_to_bounds(-(-lengths // _WINDOW_BYTES))
    text_ids = segment_ids(offsets)
    remaining = (
        lengths[text_ids]
        - (np.arange(len(text_ids)) - offsets[text_ids]) * _WINDOW_BYTES
    )
    windows = np.full((len(text_ids), _WINDOW_BYTES), gru.PADDING, np.int16)
    windows[np.arange(_WINDOW_BYTES) < remaining[:, None]] = texts.data
    return windows, text_ids


def _language_spans(
    labels: np.ndarray, bounds: np.ndarray, names: pa.Array
) -> pa.Array:
    starts = np.union1d(
        1 + np.flatnonzero(np.diff(labels)), bounds[bounds < len(labels)]
    )
    offsets = np.searchsorted(starts, bounds)
    return to_struct_lists(
        offsets,
        first_byte=starts - bounds[segment_ids(offsets)],
        n_bytes=np.diff(starts, append=len(labels)),
        lang=names.take(labels[starts]),
    )
