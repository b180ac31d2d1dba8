"""Test data builders. All names, texts and malformed lines here and in the tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from forumweave.schema import INPUT_SCHEMAS, TABLES, get_schema_ddl
from forumweave.sources.tables import table_path

NOON = datetime(2020, 1, 1, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULT_VALUES = {"boolean": False, "string": "", "timestamp_ntz": NOON}


def at_hour(hours: float) -> datetime:
    return NOON + timedelta(hours=hours)


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with its declared schema, defaulting any missing required columns."""
    columns = [
        entry.replace("`", "").split() for entry in get_schema_ddl(name).split(", ")
    ]
    required = (
        [field for field in TABLES[name].fields if field.required]
        if name in TABLES
        else []
    )
    defaults = {
        field.name: _DEFAULT_VALUES.get(field.spark_type, 1) for field in required
    }
    schema = pa.schema(
        [(column, _ARROW_TYPES[spark_type]) for column, spark_type in columns]
    )
    return pa.Table.from_pylist([{**defaults, **row} for row in rows], schema)


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), get_schema_ddl(name))


def write_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write a data directory with one Parquet file per table. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in *TABLES, *INPUT_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def make_question(id: int, tags: str | None = None, hour: float = 0, **columns) -> dict:
    return {
        "id": id,
        "post_type_id": 1,
        "tags": tags,
        "creation_date": at_hour(hour),
        **columns,
    }


def make_answer(id: int, parent_id: int | None, hour: float = 1, **columns) -> dict:
    return {
        "id": id,
        "post_type_id": 2,
        "parent_id": parent_id,
        "creation_date": at_hour(hour),
        **columns,
    }


def record(**attributes) -> str:
    """Build one XML ``<row>`` line of a dump, omitting attributes that are None."""

    def format_value(value: object) -> str:
        text = (
            value.isoformat(timespec="microseconds")
            if isinstance(value, datetime)
            else str(value)
        )
        return quoteattr(text)

    pairs = (
        f"{name}={format_value(value)}"
        for name, value in attributes.items()
        if value is not None
    )
    return f"  <row {' '.join(pairs)} />"


def wrap_in_xml_root(records: Iterable[str]) -> list[str]:
    return [
        '\ufeff<?xml version="1.0" encoding="utf-8"?>',
        "<rows>",
        *records,
        "</rows>",
    ]


def write_dump(
    folder: Path, archives: Mapping[int, Mapping[str, list[str]]]
) -> dict[int, str]:
    """Write archives to disk with CRLF line endings, matching the published dumps."""
    for version, files in archives.items():
        (folder / str(version)).mkdir(parents=True, exist_ok=True)
        for name, records in files.items():
            (folder / str(version) / name).write_bytes(
                "\r\n".join(wrap_in_xml_root(records)).encode()
            )
    return {version: str(folder / str(version)) for version in archives}


def to_dump_lines(archives: Mapping[int, Mapping[str, list[str]]]) -> list[dict]:
    """Convert archives to ``dump_lines`` rows, newest archive first, with non-contiguous ids."""
    lines = [
        {"archive_version": version, "file_name": name, "line_text": text}
        for version in sorted(archives, reverse=True)
        for name, records in archives[version].items()
        for text in wrap_in_xml_root(records)
    ]
    return [{"line_id": index**3, **line} for index, line in enumerate(lines)]
