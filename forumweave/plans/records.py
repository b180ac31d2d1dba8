"""Parse a table file's lines into typed records, tagging invalid ones with a rejection reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull, when

from forumweave.functions.values import nullify, parsing_sql
from forumweave.schema import POSTS, TIMESTAMP, Table
from forumweave.sources.lines import FRAME, MALFORMED, parse_lines

# Rejection reasons in addition to MALFORMED. Only the first matching reason is reported.
INVALID_VALUE = "invalid_value"
TOO_LONG = "too_long"
MISSING_VALUE = "missing_value"
ORPHAN = "orphan"
REPEATED_ID = "repeated_id"

LINE_COLUMNS = ("line_id", "archive_version", "file_name", "line_text")
REJECT_COLUMNS = ("line_id", "archive_version", "file_name", "reason", "line_text")
# Internal columns carried alongside a record's fields during a load.
RESERVED_NAMES = (*REJECT_COLUMNS, "kind", "attributes", "original_id")

# Accepted answers that the published dumps reference but do not contain.
KNOWN_MISSING_ANSWERS = (338217,)


def build_typed_records(lines: DataFrame, table: Table) -> DataFrame:
    """Return the line columns, the typed fields (source id as ``original_id``) and ``reason``.

    ``reason`` is null for records that pass row-level validation. XML framing lines and undeclared
    attributes are ignored, unparseable timestamps become null, and references remain source ids.
    """
    fields = table.dump_fields
    raw_cols = {field: f"_text_{index}" for index, field in enumerate(fields)}
    length_limited_fields = [field for field in fields if field.max_length is not None]
    strict_fields = [
        field for field in fields if field.data_type not in ("string", TIMESTAMP)
    ]
    reject_rules = {
        MALFORMED: ["attributes IS NULL"],
        INVALID_VALUE: [
            f"{raw_cols[field]} IS NOT NULL AND `{field.name}` IS NULL"
            for field in strict_fields
        ],
        TOO_LONG: [
            f"length({raw_cols[f]}) > {f.max_length}" for f in length_limited_fields
        ],
        MISSING_VALUE: [
            f"`{field.name}` IS NULL" for field in fields if field.required
        ],
    }
    cases = (
        f"WHEN {' OR '.join(conditions)} THEN '{reason}'"
        for reason, conditions in reject_rules.items()
        if conditions
    )
    return (
        parse_lines(lines)
        .filter(f"kind != '{FRAME}'")
        .selectExpr(
            "*", *(f"attributes['{f.attribute}'] AS {raw_cols[f]}" for f in fields)
        )
        .selectExpr(
            "*",
            *(f"{parsing_sql(raw_cols[f], f.data_type)} AS `{f.name}`" for f in fields),
        )
        .selectExpr(
            *LINE_COLUMNS,
            *(f"`{field.name}`" for field in fields),
            f"CASE {' '.join(cases)} END AS reason",
        )
        .withColumnRenamed("id", "original_id")
    )


def clear_missing_accepted_answers(
    records: DataFrame,
    table: Table,
    missing_answers: Sequence[int] = KNOWN_MISSING_ANSWERS,
) -> DataFrame:
    """Set ``accepted_answer_id`` to null on posts where it is one of ``missing_answers``."""
    if table.name != POSTS.name:
        return records
    column = "accepted_answer_id"
    records = records.withColumn(column, nullify(column, list(missing_answers)))
    if any(field.name == column for field in table.required_keys):
        reason = coalesce("reason", when(isnull(column), MISSING_VALUE))
        return records.withColumn("reason", reason)
    return records
