"""Strict JSON parsing on top of Spark's permissive ``from_json``.

Objects are parsed as ``map<string, string>``, which accepts any value, so one bad field cannot corrupt the others. This
loses the distinction between ``"1"`` and ``1``, so every JSON string, including keys, is prefixed with a space before
parsing. No other value's string representation starts with a space.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "fault",
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
}
_END_SENTINEL = uuid.uuid4().hex
# Matches a string after its opening quote in linear time: it never backtracks and also accepts unterminated strings.
_STRING_TAIL_PATTERN = r'([^"\\]*+(?:\\.[^"\\]*+)*+"?)'


def parse_array(text: Column, element_type: str) -> Column:
    """Parse ``text`` as exactly one JSON array, returning null for any other input or if an element is null.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an envelope
    ending in a random sentinel, which the parser only reaches if the text was exactly one value.
    """
    wrapped = F.concat(F.lit('{"body":['), text, F.lit(f'],"mark":"{_END_SENTINEL}"}}'))
    parsed = F.from_json(
        wrapped,
        f"body array<array<{element_type}>>, mark string, fault string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(envelope: Column) -> Column:
        elements = F.get(envelope["body"], 0)
        is_valid = (
            envelope["fault"].isNull()
            & (envelope["mark"] == _END_SENTINEL)
            & (F.size(envelope["body"]) == 1)
        )
        return F.when(is_valid & F.forall(elements, F.isnotnull), elements)

    # Bind the result to a lambda argument so the text is parsed once, however often the checks reference it.
    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def parse_objects(text: Column) -> Column:
    """Parse an array of JSON objects with :func:`parse_array`. Use :func:`get_field` to read their fields."""
    return parse_array(
        F.regexp_replace(text, f'"{_STRING_TAIL_PATTERN}', '" $1'),
        "map<string, string>",
    )


def has_field(parsed: Column, name: str) -> Column:
    """Check whether a parsed object contains the key, even if its value is null."""
    return F.map_contains_key(parsed, f" {name}")


def get_field(parsed: Column, name: str) -> Column:
    """Return the key's first value for use with :func:`as_string` or :func:`as_integer`; null if missing or null."""
    return parsed[f" {name}"]


def as_string(value: Column) -> Column:
    """Return the contents of a JSON string, or null for any other type."""
    return F.when(value.startswith(" "), F.substr(value, F.lit(2)))


def as_integer(value: Column) -> Column:
    """Cast a JSON integer to ``bigint``, returning null on overflow or for any other value, including ``2.0``."""
    return F.when(~value.startswith(" "), value.try_cast("bigint"))


def as_text(value: Column) -> Column:
    """Return the contents of a JSON string, or any other value serialized as JSON."""
    return F.coalesce(
        as_string(value), F.regexp_replace(value, f'" {_STRING_TAIL_PATTERN}', '"$1')
    )


def object_to_json(parsed: Column) -> Column:
    """Serialize a parsed object back to JSON, preserving all fields."""

    def quote_string(value: Column) -> Column:
        return F.btrim(F.to_json(F.array(as_string(value))), F.lit("[]"))

    def serialize_field(entry: Column) -> Column:
        non_string_json = F.coalesce(as_text(entry["value"]), F.lit("null"))
        value = F.when(
            entry["value"].startswith(" "), quote_string(entry["value"])
        ).otherwise(non_string_json)
        return F.concat(quote_string(entry["key"]), F.lit(":"), value)

    return F.concat(
        F.lit("{"),
        F.concat_ws(",", F.transform(F.map_entries(parsed), serialize_field)),
        F.lit("}"),
    )
