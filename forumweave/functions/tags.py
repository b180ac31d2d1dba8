"""Column expressions for post tags, stored as delimited strings like ``|postgresql|index|``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

SEPARATOR = "|"


def has_tag(tags: str, tag: str) -> Column:
    """Check for an exact tag between two separators. Matching is literal, with no wildcards."""
    return col(tags).contains(f"{SEPARATOR}{tag}{SEPARATOR}")


def enclosed_tags(tags: str) -> Column:
    """Return the distinct tokens enclosed by separators, as matched by ``has_tag``."""
    tokens = f"split({tags}, r'\\|')"
    return expr(f"array_distinct(slice({tokens}, 2, greatest(size({tokens}) - 2, 0)))")


def tag_pieces(tags: str) -> Column:
    """Trim outer separators and split, keeping blanks and duplicates. Return null if empty."""
    return expr(f"split(nullif(btrim({tags}, '|'), ''), r'\\|')")


def tag_list(tags: str) -> Column:
    """Return the distinct non-blank tags in order of first occurrence. The result is never null."""
    tokens = f"split(coalesce({tags}, ''), r'\\|')"
    return expr(f"array_distinct(filter({tokens}, piece -> trim(piece) != ''))")
