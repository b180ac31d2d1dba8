"""Column expressions for validating and parsing individual XML tags.

``from_xml`` requires attribute names in advance and tolerates trailing text. These expressions
return all attributes present in a record and accept exactly what XML 1.0 defines as well-formed.

The patterns use possessive quantifiers, so matching takes linear time and constant stack space for
any line length. Character classes that scan whole lines list ASCII characters individually because
Java compiles those to a lookup table, which is many times faster than a chain of range checks.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    instr,
    lit,
    lower,
    lpad,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    size,
    split,
    substr,
    substring_index,
    transform,
    unhex,
    when,
)

# Character classes and grammar productions from the XML 1.0 specification.
_CONTROLS = "".join(
    rf"\x{code:02X}" for code in range(0x20) if chr(code) not in "\t\n\r"
)
_FORBIDDEN = _CONTROLS + r"\x{FFFE}-\x{FFFF}"
_NAME_START = (
    r"A-Za-z:_\xC0-\xD6\xD8-\xF6\xF8-\x{2FF}\x{370}-\x{37D}\x{37F}-\x{1FFF}\x{200C}\x{200D}"
    r"\x{2070}-\x{218F}\x{2C00}-\x{2FEF}\x{3001}-\x{D7FF}\x{F900}-\x{FDCF}\x{FDF0}-\x{FFFD}"
    r"\x{10000}-\x{EFFFF}"
)
_NAME_REST = _NAME_START + r"0-9.\-\xB7\x{300}-\x{36F}\x{203F}\x{2040}"
_NAME = rf"(?:[{string.ascii_letters}]++(?==)|(?![/>])[{_NAME_START}][{_NAME_REST}]*+)"
_SPACE = r"[ \t\r\n]"
# Valid XML code points: 9, 10, 13, 32 to 55295, 57344 to 65533, 65536 to 1114111.
_HEXADECIMAL = (
    r"(?i:[9AD]|[2-9A-F]\p{XDigit}|\p{XDigit}{3}|(?!D[89A-F]|FFF[EF])\p{XDigit}{4}"
    r"|\p{XDigit}{5}|10\p{XDigit}{4})"
)
_DECIMAL = (
    r"(?:9|10|13|3[2-9]|[4-9]\d|\d{3,4}"
    r"|(?!5529[6-9]|55[3-9]|56|57[0-2]|573[0-3]|5734[0-3]|6553[45])\d{5}"
    r"|\d{6}|10\d{5}|110\d{4}|111[0-3]\d{3}|11140\d\d|111410\d|111411[01])"
)
_ENTITY = rf"&(?:lt|gt|amp|quot|apos|#x0*+{_HEXADECIMAL}|#0*+{_DECIMAL});"
_VALUE = "|".join(
    rf"{quote}(?:[^{quote}<&{_FORBIDDEN}]++|{_ENTITY})*+{quote}" for quote in "\"'"
)
_ATTRIBUTES = rf"(?:{_SPACE}++{_NAME}{_SPACE}*+={_SPACE}*+(?:{_VALUE}))*+{_SPACE}*+"

_RECORD = rf"\A[ \t]*+<row{_ATTRIBUTES}(?:/>|></row{_SPACE}*+>)[ \t]*+\z"
# Fast path: nearly all records use this simpler format, which can be split on double quotes.
_CANONICAL_RECORD = (
    rf'\A *+<row(?: {_NAME}="(?:[^"<&\t\r\n{_FORBIDDEN}]++|{_ENTITY})*+")*+ ?/>\z'
)
_DECLARATION = rf"\x{{FEFF}}?[ \t]*+<\?xml{_SPACE}[^<>?]*+\?>"
_BARE_TAG = rf"</?(?!row(?:{_SPACE}|>)){_NAME}{_SPACE}*+>"
_ENVELOPE_LINE = rf"\A[ \t]*+(?:{_DECLARATION}|{_BARE_TAG})?[ \t]*+\z"

# This character never occurs in a well-formed record, so it can replace the quotes around values.
_QUOTE_SENTINEL = "\x01"

# Predefined XML entities and the numeric character references most common in dumps.
_ENTITIES = {
    "#xa": "\n",
    "amp": "&",
    "#x9": "\t",
    "#xd": "\r",
    "apos": "'",
    "quot": '"',
    "lt": "<",
    "gt": ">",
}


def is_envelope_line(line: Column) -> Column:
    """Check whether a line is blank, an XML declaration, or a bare non-``row`` start or end tag."""
    return line.rlike(_ENVELOPE_LINE)


def parse_record_attributes(line: Column) -> Column:
    """Return a map of decoded attributes, or null unless the line is one empty ``row`` element."""
    tokens = when(line.rlike(_CANONICAL_RECORD), split(line, '"')).when(
        line.rlike(_RECORD), _split_at_quotes(flatten_tag(line))
    )
    return _let(tokens, lambda parts: when(parts.isNotNull(), _attribute_map(parts)))


def diagnose_malformed_line(line: Column) -> Column:
    """Return the first matching error type for a malformed line, as a hint for repairing it."""
    return (
        when(~line.rlike(r"\A[ \t]*+<row(?![^\s/>])"), "not_a_row")
        .when(~line.rlike(r">[ \t]*+\z"), "cut_off")
        .when(line.rlike(f"[{_FORBIDDEN}]"), "forbidden_character")
        .when(line.rlike(rf"(?!{_ENTITY})&#?\w++;"), "unknown_entity")
        .when(line.rlike(rf"(?!{_ENTITY})&"), "bare_ampersand")
        .when(line.rlike(_RECORD), "repeated_attribute")
        .when(line.rlike(r"\A[^<]*+<[^<]*+<(?!/row)"), "bare_angle_bracket")
        .otherwise("broken_markup")
    )


def flatten_tag(tag: Column) -> Column:
    """Replace literal tabs and line breaks with spaces, following XML whitespace normalisation."""
    for whitespace in "\r\n", "\r", "\n", "\t":
        tag = replace(tag, lit(whitespace), lit(" "))
    return tag


def strip_invalid_xml_chars(text: Column) -> Column:
    """Remove characters that are invalid in XML 1.0 even when escaped."""
    return regexp_replace(text, f"[{_FORBIDDEN}]", "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return transform(array(value), body)[0]


def _split_at_quotes(tag: Column) -> Column:
    """Split ``<row a="1" b='2' />`` into ``<row a=``, ``1``, ``b=``, ``2`` and ``/>``."""
    delimited = regexp_replace(
        tag, "\"([^\"]*+)\"|'([^']*+)'", f"{_QUOTE_SENTINEL}$1$2{_QUOTE_SENTINEL}"
    )
    return split(delimited, _QUOTE_SENTINEL)


def _attribute_map(tokens: Column) -> Column:
    """Build a map from alternating name and value tokens. Return null on duplicate names."""
    value_indices = when(size(tokens) > 1, sequence(lit(1), size(tokens) - 1, lit(2)))
    value_indices = value_indices.otherwise(array())
    names = transform(
        value_indices,
        lambda i: substring_index(
            rtrim(_substring_before("=", tokens[i - 1])), " ", -1
        ),
    )
    values = transform(value_indices, lambda i: _decode_entities(tokens[i]))

    def to_map(keys: Column) -> Column:
        has_unique_keys = size(array_distinct(keys)) == size(keys)
        return when(has_unique_keys, map_from_arrays(keys, values))

    return _let(names, to_map)


def _substring_before(delimiter: str, text: Column) -> Column:
    return substring_index(text, delimiter, 1)


def _decode_entities(value: Column) -> Column:
    # Most entities are angle brackets or line breaks. None of these decodes to an ampersand, so
    # replacing them first cannot cause double decoding.
    partially_decoded = value
    for entity in "lt", "gt", "#xA":
        character = _ENTITIES[entity.lower()]
        partially_decoded = replace(
            partially_decoded, lit(f"&{entity};"), lit(character)
        )
    return when(
        value.contains("&"), _let(partially_decoded, _decode_remaining_entities)
    ).otherwise(value)


def _decode_remaining_entities(text: Column) -> Column:
    segments = transform(
        split(text, "&"),
        lambda segment, i: when(i == 0, segment).otherwise(
            _decode_leading_entity(segment)
        ),
    )
    return when(text.contains("&"), array_join(segments, "")).otherwise(text)


def _decode_leading_entity(segment: Column) -> Column:
    """Decode the leading entity in a segment that follows an ampersand, such as ``#xE9;lan``."""
    entity = _substring_before(";", segment)
    entity_map = map_from_arrays(lit(list(_ENTITIES)), lit(list(_ENTITIES.values())))
    digits = regexp_extract(entity, r"\A#x?0*(.+)", 1)
    code_point_hex = when(entity.startswith("#x"), digits).otherwise(
        conv(digits, 10, 16)
    )
    utf32_bytes = unhex(concat(lit("0000FEFF"), lpad(code_point_hex, 8, "0")))
    character = coalesce(entity_map[lower(entity)], decode(utf32_bytes, "UTF-32"))
    return concat(character, substr(segment, instr(segment, ";") + 1))
