"""Extract top-level ``row`` elements from XML documents of any layout and size.

Documents are split on ``<``, so each fragment starts with one tag. Whether a fragment is a
top-level row depends on the preceding text: its nesting depth, and whether it is inside a comment,
CDATA section or processing instruction. A task that starts mid-file knows neither, so it traces
its chunk once for every possible entry state. One summary row per chunk is then used to resolve
the actual entry state. No task needs to read a whole document.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    left,
    length,
    lit,
    regexp_extract,
    substr,
    when,
)

from forumweave.functions.xml import flatten_tag
from forumweave.storage.scratch import materialize

# Sections in which tags are ignored: state -> (opening delimiter after "<", closing delimiter).
_SECTIONS = {1: ("!--", "-->"), 2: ("![CDATA[", "]]>"), 3: ("?", "?>")}
_OUTSIDE = 0
_STATES = (_OUTSIDE, *_SECTIONS)

_TAG_PATTERN = r"""\A(?:[^"'>]++|"[^"]*+"|'[^']*+')*+>"""
_TRACE_SCHEMA = "before array<bigint>, after array<bigint>, depth array<bigint>"


def extract_root_rows(fragments: DataFrame) -> DataFrame:
    """Return the ``row`` elements directly under each document's root as single-line records.

    ``fragments`` is a text scan in file order, with ``value``, ``line_id``, ``part`` (the document)
    and ``split``. The job fails if a document has unclosed elements or sections.
    """
    traced = materialize(_trace_parser_states(_classify(fragments)))
    entry_states = _resolve_entry_states(traced.filter("ends_stretch"))
    entry_state = col("entry_state")
    depth_before = col("entry_depth") + col("depth")[entry_state] - col("step")
    return (
        traced.filter(isnotnull("line_text"))
        .join(materialize(entry_states), "stretch")
        .filter((col("before")[entry_state] == _OUTSIDE) & (depth_before == 1))
        .select("line_id", "archive_version", "file_name", "line_text")
    )


def _classify(fragments: DataFrame) -> DataFrame:
    """Annotate each fragment with the section it opens, those it closes, and its depth change."""
    text, tag = col("value"), col("tag")
    opened_state = lit(_OUTSIDE)
    close_mask = lit(0)
    for state, (opener, closer) in _SECTIONS.items():
        is_unclosed = ~substr(text, lit(len(opener) + 1)).contains(closer)
        opened_state = when(text.startswith(opener) & is_unclosed, state).otherwise(
            opened_state
        )
        close_mask += when(text.contains(closer), 1 << state).otherwise(0)
    keeps_depth = (
        text.startswith("!") | text.startswith("?") | tag.endswith("/>") | (tag == "")
    )
    self_closing_tag = (
        when(tag.endswith("/>"), tag)
        .when(tag == "", text)
        .otherwise(concat(left(tag, length(tag) - 1), lit("/>")))
    )
    record = concat(lit("<"), flatten_tag(self_closing_tag))
    return (
        fragments.withColumn("tag", regexp_extract(text, _TAG_PATTERN, 0))
        .withColumns(
            {
                "opens": opened_state,
                "ends": close_mask,
                "step": when(keeps_depth, 0)
                .when(text.startswith("/"), -1)
                .otherwise(1),
                "line_text": when(text.rlike(r"\Arow[\s/>]"), record),
            }
        )
        .drop("value", "tag")
    )


def _trace_parser_states(fragments: DataFrame) -> DataFrame:
    """Add each fragment's before/after states and resulting depth for every possible entry state.

    A chunk is a run of fragments from one split within an Arrow batch, identified by ``stretch``.
    """

    def trace_chunk(chunk: pa.RecordBatch, entry_state: int) -> tuple[np.ndarray, ...]:
        opens, ends, step = (
            chunk[name].to_numpy() for name in ("opens", "ends", "step")
        )
        markers = np.flatnonzero(opens | ends)
        states = [entry_state]
        for index in markers:
            if states[-1] == _OUTSIDE:
                states.append(opens[index])
            else:
                states.append(_OUTSIDE if ends[index] >> states[-1] & 1 else states[-1])
        trace = np.array(states, np.int64)[
            np.searchsorted(markers, np.arange(len(step) + 1))
        ]
        return (
            trace[:-1],
            trace[1:],
            np.cumsum(step * (trace[:-1] == _OUTSIDE), dtype=np.int64),
        )

    def trace_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split_boundaries = np.flatnonzero(np.diff(batch["split"].to_numpy())) + 1
            for start, end in itertools.pairwise([0, *split_boundaries, len(batch)]):
                chunk, size = batch[start:end], end - start
                new_cols = {
                    "stretch": pa.repeat(chunk["line_id"][0], size),
                    "ends_stretch": pa.array(np.arange(size) == size - 1),
                }
                offsets = np.arange(size + 1, dtype=np.int32) * len(_STATES)
                traces = zip(
                    *(trace_chunk(chunk, state) for state in _STATES), strict=True
                )
                for name, by_state in zip(
                    ("before", "after", "depth"), traces, strict=True
                ):
                    new_cols[name] = pa.ListArray.from_arrays(
                        offsets, np.ravel(by_state, "F")
                    )
                yield pa.record_batch(
                    [*chunk.columns, *new_cols.values()],
                    [*chunk.column_names, *new_cols],
                )

    schema = f"{fragments.schema.toDDL()}, stretch bigint, ends_stretch boolean, {_TRACE_SCHEMA}"
    return fragments.mapInArrow(trace_batches, schema)


def _resolve_entry_states(chunk_ends: DataFrame) -> DataFrame:
    """Scan each document's chunks in order to resolve their actual entry state and depth."""

    def resolve_document(document: pa.Table) -> pa.Table:
        entries, state, depth = [], _OUTSIDE, 0
        for row in document.sort_by("stretch").to_pylist():
            entries.append(
                {"stretch": row["stretch"], "entry_state": state, "entry_depth": depth}
            )
            state, depth = row["after"][state], depth + row["depth"][state]
        if (state, depth) != (_OUTSIDE, 0):
            raise ValueError(
                f"{document['file_name'][0]} is not a well-formed document"
            )
        return pa.Table.from_pylist(entries)

    return (
        chunk_ends.select("part", "file_name", "stretch", "after", "depth")
        .groupBy("part")
        .applyInArrow(
            resolve_document, "stretch bigint, entry_state bigint, entry_depth bigint"
        )
    )
