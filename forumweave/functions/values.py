"""Strict type conversion for dump attribute values. Invalid values become null.

Spark's built-in casts are too permissive for ingestion: they trim spaces and accept ``yes`` as a
boolean or a bare year as a timestamp. Values are validated against the dump format before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from forumweave.schema import INTEGER_TYPES, TIMESTAMP

_TYPE_PATTERNS = {
    **dict.fromkeys(INTEGER_TYPES, r"-?\d++"),
    TIMESTAMP: r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,6}",
    "boolean": r"(?i:true|false)",
    "uuid": r"\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}",
}


def parse_value(expr: str, data_type: str) -> Column:
    """Parse a string expression as an integer type, boolean, timestamp or lowercase UUID.

    Any other ``data_type`` is treated as a string type, and the value is returned unchanged.
    """
    return F.expr(parsing_sql(expr, data_type))


def parsing_sql(expr: str, data_type: str) -> str:
    """Return the SQL expression for ``parse_value``, for use in wide projections."""
    if data_type not in _TYPE_PATTERNS:
        return expr
    converted = (
        f"lower({expr})" if data_type == "uuid" else f"try_cast({expr} AS {data_type})"
    )
    return rf"if({expr} RLIKE r'\A{_TYPE_PATTERNS[data_type]}\z', {converted}, NULL)"


def is_valid(expr: str, type_column: str) -> Column:
    """Check whether ``parse_value`` accepts the value, using the row's type in ``type_column``."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN isnotnull({parsing_sql(expr, name)})"
        for name in _TYPE_PATTERNS
    )
    return F.expr(f"CASE {type_column} {when_clauses} ELSE isnotnull({expr}) END")


def format_value(value: str, data_type: str) -> Column:
    """Serialise a value in the dump format so that it round-trips through ``parse_value``."""
    text = f"CAST({value} AS string)"
    if data_type != TIMESTAMP:
        return F.expr(text)
    return F.expr(f"replace({text}, ' ', 'T') || if(contains({text}, '.'), '', '.000')")


def nullify(column: str, sentinel_values: list[int]) -> Column:
    """Replace the given sentinel values with null."""
    return when(~col(column).isin(sentinel_values), col(column))


def round_half_up(value: str, scale: int) -> Column:
    """Round ties away from zero, casting to decimal first to remove floating-point noise."""
    return F.expr(f"CAST(round(CAST({value} AS decimal(38, 10)), {scale}) AS double)")
