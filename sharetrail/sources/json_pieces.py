"""Split a JSON array of records into smaller arrays that Spark can parse independently.

This addresses two problems. A very large document would create a straggler task. Spark's parser also has fixed limits
on nesting depth and key length, and one record exceeding them would fail the entire array. Finding record boundaries
is much cheaper than parsing typed values and also validates the syntax, so a document is known to be well formed
before its chunks are distributed across tasks.
"""

import json
import re
import zlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame

from sharetrail.operators.batches import Batches, Columns, map_batches
from sharetrail.runtime import get_shuffle_partitions

# The maximum depth and key length are both well below the parser's limits.
_MAX_DEPTH = 500
_MAX_KEY_LENGTH = 10_000
_PIECE_CHARS = 2**18

_WHITESPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR = rf"(?:{_STRING}|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|true|false|null)"
_MEMBER = rf"{_WHITESPACE}{_STRING}{_WHITESPACE}:{_WHITESPACE}{_SCALAR}{_WHITESPACE}"
_FLAT_RECORD = re.compile(rf"\{{{_MEMBER}(?:,{_MEMBER})*+\}}")
_KEY = re.compile(rf"{_WHITESPACE}({_STRING}){_WHITESPACE}:")
_VALUE_START = re.compile(
    rf"{_WHITESPACE}({_SCALAR}|\[{_WHITESPACE}\]|\{{{_WHITESPACE}\}}|[\[{{])"
)
_VALUE_END = re.compile(rf"{_WHITESPACE}([,\]}}])")
_ARRAY_START = re.compile(rf"{_WHITESPACE}\[{_WHITESPACE}(?:(?=\{{)|\]{_WHITESPACE}\Z)")
_RECORD_END = re.compile(rf"{_WHITESPACE}(?:,{_WHITESPACE}(?=\{{)|\]{_WHITESPACE}\Z)")
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


def may_exceed_parser_limits(text: Column) -> Column:
    """Flag documents that may exceed Spark's parser limits: long nested ones, or those with a very long string."""
    has_nesting = text.rlike(rf"(?s)\A(?=.{{{2 * _MAX_DEPTH}}}).*?:\s*+[\[{{]")
    return has_nesting | text.rlike(rf'(?<!\\)"(?:[^"\\]|\\.){{{_MAX_KEY_LENGTH}}}+')


def split_into_chunks(rows: DataFrame, column: str) -> DataFrame:
    """Explode each JSON array in ``column`` into chunks and repartition them across tasks.

    A document that is not an array of objects produces one null chunk. ``first_position`` is the index of a chunk's
    first record. To stay within the parser's limits, values nested too deeply are encoded as JSON strings, and
    oversized keys are truncated and suffixed with a checksum.
    """
    metadata = rows.drop(column)
    schema = (
        f"{metadata.schema.toNullable().toDDL()}, first_position int, {column} string"
    )
    chunks = map_batches(rows.select(*metadata.columns, column), schema, _cut)
    return chunks.repartition(
        get_shuffle_partitions(rows.sparkSession), *metadata.columns, "first_position"
    )


def iter_chunks(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(first record index, chunk)`` pairs for a JSON array. Raise ``ValueError`` on malformed input."""
    offset = _expect(_ARRAY_START, text, 0).end()
    buffer = []
    size = 0
    position = 0
    while offset < len(text):
        if size >= _PIECE_CHARS:
            yield position, f"[{','.join(buffer)}]"
            buffer, size, position = [], 0, position + len(buffer)
        flat_match = _FLAT_RECORD.match(text, offset, offset + _MAX_KEY_LENGTH)
        record, offset = (
            (flat_match[0], flat_match.end())
            if flat_match
            else _truncate_record(text, offset)
        )
        buffer.append(record)
        offset = _expect(_RECORD_END, text, offset).end()
        size = size + len(record)
    yield position, f"[{','.join(buffer)}]"


def _truncate_record(text: str, offset: int) -> tuple[str, int]:
    """Return the record at ``offset``, rewritten to fit the parser's limits, and its end offset. Handles any depth."""
    stack, tokens = [], []
    while True:
        if stack and stack[-1][0] == "}":
            key = _expect(_KEY, text, offset)
            tokens.append(
                key[0]
                if len(key[1]) <= _MAX_KEY_LENGTH
                else f"{_truncate_key(key[1])}:"
            )
            offset = key.end()
        value = _expect(_VALUE_START, text, offset)
        tokens.append(value[0])
        offset = value.end()
        if value[1] in _CLOSING_BRACKETS:
            stack.append((_CLOSING_BRACKETS[value[1]], value.start(1), len(tokens) - 1))
            continue
        while stack:
            delimiter = _expect(_VALUE_END, text, offset)
            tokens.append(delimiter[0])
            offset = delimiter.end()
            if delimiter[1] == ",":
                break
            closing_bracket, start, first_token = stack.pop()
            if delimiter[1] != closing_bracket:
                raise ValueError(
                    f"expected {closing_bracket} before character {offset}"
                )
            if len(stack) == _MAX_DEPTH:
                tokens[first_token:] = [json.dumps(text[start:offset])]
        else:
            return "".join(tokens), offset


def _truncate_key(key: str) -> str:
    return json.dumps(f"{json.loads(key)[:100]}...{zlib.crc32(key.encode()):08x}")


def _expect(pattern: re.Pattern, text: str, offset: int) -> re.Match:
    if match := pattern.match(text, offset):
        return match
    raise ValueError(f"malformed JSON at character {offset}")


def _cut(batches: Batches) -> Columns:
    for batch in batches:
        for row_index in range(len(batch)):
            *metadata, text = batch.slice(row_index, 1).columns
            try:
                chunks = list(iter_chunks(text[0].as_py()))
            except ValueError:
                chunks = [(0, None)]
            yield from ((*metadata, [position], [chunk]) for position, chunk in chunks)
