"""Generate a synthetic forum dataset in which nearly every row is an edge case.

Values are sampled from small pools, so nulls, ties, duplicates, cycles and dangling references are
common. Foreign keys are skewed: about a third point to a single post or user. Timestamps fall on
day, session and daylight saving time boundaries, and the dump is deliberately corrupted.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

from forumweave.schema import POSTS, TABLES, TIMESTAMP, Field, camel_case
from tests.building import to_dump_lines, record, write_folder

_TABLE_SIZES = {"users": 30, "badges": 60, "posts": 500, "tags": 20, "post_links": 250}
_DEFAULT_TABLE_SIZE = 400

_BASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23),
    datetime(2023, 3, 12, 2),
    datetime(2023, 11, 5, 1),
]
_BASE_TIMESTAMPS += [
    datetime(2023, 12, 31),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29),
]
_TIME_OFFSETS = [
    timedelta(minutes=m, microseconds=u) for m in (0, 30, 60, 1440) for u in (0, 0, 1)
]
_TAGS = (
    ["postgresql"] * 5
    + ["index"] * 3
    + ["a_b", "axb", "a%", "PostgreSQL", "postgresql-9.6"]
)
_TAGS += ["c++", "", " ", "   ", " pad ", "é", "\uff21", "\U0001f642", "\t"]
_TEXTS = [
    "",
    " ",
    "ok",
    "OK",
    " ok ",
    "null",
    "a\tb\r\nc",
    '<p>&amp; "x" \'y\' Id="9" /></p>',
]
_TEXTS += ["\U0001f642" * 30, "\\", "a=", "\x85\u2028"]
_NUMBERS = [-(2**31), -1, 0, 0, 1, 1, 2, 9, 10, 999, 1000, 2**31 - 1]
_CODES = {
    "archive_version": [1, 2, 2, 2, 7],
    "post_type_id": [1, 1, 1, 2, 2, 2, 2, 5],
    "vote_type_id": [1, 2, 2, 2, 3, 5, 8, 9],
    "link_type_id": [1, 3, 3],
    "post_history_type_id": [*range(1, 12), 50],
    "class": [1, 2],
    "account_id": [-1, 1, 2, 3],
    "name": ["a", "A", "a "],
}
_BAD_VALUES = [
    "",
    " 1",
    "+1",
    "1.0",
    "007",
    "-0",
    "40000",
    "2147483648",
    "9" * 20,
    "\u0661",
    "1\n",
]
_BAD_VALUES += [
    "yes",
    "TRUE",
    "2023-02-30T00:00:00.0",
    "2023-01-01T00:00:00",
    "x" * 41,
    "x" * 601,
]
_BAD_VALUES += [
    "2023-01-01T24:00:00.0",
    "2023-01-01T00:00:00.1234567",
    "2023-01-01 00:00:00.0",
]
_LINE_CORRUPTIONS = [
    lambda line: line[: len(line) // 2],
    lambda line: line.replace(" />", ' Id="3" />'),
    lambda line: line.replace(" />", ' A="x & y" />'),
    lambda line: line.replace(" />", ' A="&#0;" />'),
    lambda line: line + " trailing",
    lambda line: line.replace(
        " />", "\tid = 'lower case' ForeignId='&#49;&#x32;'></row>\t"
    ),
    lambda line: "<row/>",
    lambda line: "<row>",
    lambda line: " \t",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every table in a data folder, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        name: [
            _generate_row(rng, name, row_id)
            for row_id in range(1, _TABLE_SIZES.get(name, _DEFAULT_TABLE_SIZE) + 1)
        ]
        for name in TABLES
    }
    for name, rows in tables.items():
        rows += [{**rng.choice(rows), "id": 1000 + i} for i in range(len(rows) // 10)]
        if name == "posts":
            for answer in rng.sample(rows, 250):
                question = rng.choice(rows)
                question["accepted_answer_id"], answer["parent_id"] = (
                    answer["id"],
                    question["id"],
                )
        rng.shuffle(rows)
    changes = [_change(rng, change_id) for change_id in range(200)]
    return {
        **tables,
        **_generate_catalogs(rng),
        "post_changes": changes + rng.sample(changes, 20),
        "dump_lines": to_dump_lines(
            {version: _generate_archive(rng) for version in (1, 2, 5)}
        ),
    }


def write_edge_case_folder(folder: Path, seed: int = 1) -> str:
    return write_folder(folder, **generate_edge_case_tables(seed))


def _generate_row(
    rng: random.Random,
    table_name: str,
    row_id: int,
    table_sizes: dict[str, int] = _TABLE_SIZES,
) -> dict:
    row = {
        field.name: _generate_value(rng, field, table_sizes)
        for field in TABLES[table_name].fields
    } | {"id": row_id}
    if row.get("post_history_type_id") in (3, 6, 9):
        row["text"] = rng.choice(
            [
                None,
                _generate_tag_list(rng),
                _generate_tag_list(rng),
                _generate_tag_list(rng),
            ]
        )
    return row


def _generate_value(
    rng: random.Random, field: Field, table_sizes: dict[str, int]
) -> object:
    if not field.required and rng.random() < 0.15:
        return None
    if field.references:
        return (
            1
            if rng.random() < 0.33
            else rng.randint(-1, table_sizes[field.references] + 2)
        )
    if field.name in _CODES:
        return rng.choice(_CODES[field.name])
    if field.name in ("tags", "tag_name"):
        return _generate_tag_list(rng) if field.name == "tags" else rng.choice(_TAGS)
    values_by_type = {
        TIMESTAMP: [rng.choice(_BASE_TIMESTAMPS) + rng.choice(_TIME_OFFSETS)],
        "boolean": [True, False],
        "uuid": [f"{rng.randrange(12):08X}-ABCD-0000-0000-000000000000"],
        "bigint": range(-1, 150),
        "string": (
            _TEXTS
            if field.max_length
            else [
                *_TEXTS,
                "é" * 100,
                "\U0001f642" * 101,
                "a\x01b",
            ]
        ),
    }
    return rng.choice(values_by_type.get(field.data_type, _NUMBERS))


def _generate_tag_list(rng: random.Random) -> str:
    tags = "|".join(rng.choices(_TAGS, k=rng.randint(0, 5)))
    return rng.choice([f"|{tags}|"] * 5 + [tags, f"||{tags}", f"<{tags}>"])


def _change(rng: random.Random, change_id: int) -> dict:
    post = _generate_row(rng, POSTS.name, change_id)
    hot_key = {"archive_version": 2, "original_id": 7} if change_id % 3 == 0 else {}
    return {
        **post,
        **hot_key,
        "change_id": change_id,
        "changed_at": post["creation_date"],
        "received_at": post["creation_date"],
        "is_deleted": rng.random() < 0.2,
        "owner_original_id": rng.randint(-1, 150),
    }


def _generate_archive(rng: random.Random) -> dict[str, list[str]]:
    table_sizes = {"users": 12, "posts": 70}
    files = {
        "Extra.xml": ["<row/>"],
        "users.xml": [record(Id=1, Other="")],
        "Votes.XML": ["x"],
    }
    for name, table in TABLES.items():
        lines = files[table.file_name] = []
        for _ in range(table_sizes.get(name, 20) * 2):
            row = _generate_row(
                rng, name, rng.randint(-1, table_sizes.get(name, 20)), table_sizes
            )
            attributes = {
                field.attribute: row[field.name] for field in table.dump_fields
            }
            if rng.random() < 0.25:
                attributes[rng.choice(list(attributes))] = rng.choice(
                    [None] * 4 + _BAD_VALUES
                )
            line = record(**attributes)
            lines.append(
                rng.choice(_LINE_CORRUPTIONS)(line) if rng.random() < 0.15 else line
            )
            if rng.random() < 0.1:
                lines.append(record(**dict(reversed(attributes.items()))))
    return files


def _generate_catalogs(rng: random.Random) -> dict[str, list[dict]]:
    fields = [
        (camel_case(t.name), f.attribute)
        for t in TABLES.values()
        for f in t.dump_fields
    ]
    types = ["bigint", "int", "smallint", "boolean", TIMESTAMP, "string", "varchar(2)"]

    def generate_entry(entry_id: int, table: str, field: str) -> dict:
        return {
            "entry_id": entry_id,
            "table_name": rng.choice([table, table.upper()]),
            "field_name": rng.choice([field] * 5 + [field.lower()]),
            "data_type": rng.choice(types),
            "foreign_key": rng.choice(
                [None, "USERS(Id)", "Extra(Id)", "PostTypes(Id)"]
            ),
            **{
                flag: rng.random() < 0.5
                for flag in ("is_indexed", "primary_key", "is_nullable")
            },
        }

    spec_fields = [pair for pair in fields if pair[0] != "Tags"]
    return {
        name: [generate_entry(-i, *rng.choice(pool)) for i in range(70)]
        for name, pool in (("field_specs", spec_fields), ("field_types", fields))
    }
