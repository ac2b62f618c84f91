"""Read CSV files of any size in byte ranges, including files with line breaks in quoted fields.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot know whether it is inside
quotes. This module parallelizes the read using two passes, neither of which shuffles any text:

1. Scan each range under both initial quote states (unquoted and quoted) to get its final state and record count.
2. Run a prefix scan over each file's ranges to resolve their actual initial states and first record and line numbers.
3. Read each range again to extract the records that start in it. The last record may extend into later ranges.

Parsing follows :mod:`sharetrail.functions.csv_text`. A quote opens a quoted field only at the start of a field, and an
unclosed quote is treated as a literal character, so a stray quote does not consume the rest of the file.
"""

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharetrail.functions.numbers import zero_if_null
from sharetrail.operators.batches import Batches, Columns, map_batches
from sharetrail.runtime import staged
from sharetrail.settings import require_positive
from sharetrail.sources.files import (
    NON_RETRYABLE_ERRORS,
    repartition_by_size,
    locate,
    with_retries,
)
from sharetrail.sources.filesystem import Folder

RANGE_BYTES = 2**21

_RANGE_SCHEMA = "file_path string, file_bytes bigint, start bigint, size_bytes bigint, quotes_end bigint"
_RANGE_STATS_SCHEMA = "header binary, unreadable boolean, lines bigint, last_quote bigint, ends_quoted array<int>, records array<bigint>"
_RANGE_COLUMNS = [column.split()[0] for column in _RANGE_SCHEMA.split(",")]
_LOOK_AHEAD_BYTES = 2**12
_LF, _CR, _QUOTE, _COMMA = b'\n\r",'


def plan_ranges(
    listing: DataFrame, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Plan byte ranges for the files that :func:`~sharetrail.sources.files.list_files` found at ``path``.

    Returns:
        At least one row per file, as input to :func:`read_ranges`. Each row includes ``file_path``, the ``start``
        offset, the file's ``unreadable`` flag, and the file's first record, if any, as ``header``.
    """
    require_positive("range_bytes", range_bytes)
    size = F.col("file_bytes")
    address = Folder(listing.sparkSession, path).path
    files = listing.select("file_path", zero_if_null("size_bytes").alias("file_bytes"))
    starts = F.sequence(
        F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(range_bytes).cast("bigint")
    )
    ranges = files.withColumn("start", F.explode(starts))
    ranges = ranges.withColumns(
        {
            "size_bytes": F.least(size - F.col("start"), F.lit(range_bytes)),
            "quotes_end": size,
        }
    )
    plan = _build_range_plan(ranges, address)
    unclosed = plan.filter("unclosed_quote IS NOT NULL")
    if not unclosed.isEmpty():
        rescan_ranges = unclosed.withColumn(
            "quotes_end", F.col("unclosed_quote")
        ).select(_RANGE_COLUMNS)
        plan = plan.filter("unclosed_quote IS NULL").union(
            _build_range_plan(rescan_ranges, address)
        )
    return plan.drop("unclosed_quote")


def read_ranges(ranges: DataFrame, path: str, *carried: str) -> DataFrame:
    """Read the records that start in the planned ranges, skipping headers and blank lines.

    Returns:
        The ``record`` text, its ``record_number`` (1-based, excluding the header), its starting ``line_number``
        (1-based, where every LF ends a line), and the ``carried`` columns passed through from its range.
    """
    partitioned = repartition_by_size(ranges.drop("header"), "file_path", "start")
    schema = f"{ranges.select('file_path', *carried).schema.toDDL()}, record_number bigint, line_number bigint"
    address = Folder(ranges.sparkSession, path).path
    records = map_batches(
        partitioned, f"{schema}, record binary", _read, address, ["file_path", *carried]
    )
    return records.withColumn(
        "record", F.make_valid_utf8(F.col("record").cast("string"))
    )


def _build_range_plan(ranges: DataFrame, address: str) -> DataFrame:
    stats = map_batches(
        repartition_by_size(ranges, "file_path", "start"),
        f"{_RANGE_SCHEMA}, {_RANGE_STATS_SCHEMA}",
        _survey,
        address,
    )
    file_window = Window.partitionBy("file_path")
    preceding_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # A range preserves or flips its initial quote state, or resets it if both initial states give the same final state.
    flip = F.col("ends_quoted")[0]
    resets_state = F.expr("ends_quoted[0] = ends_quoted[1]")
    with_flips = stats.withColumn(
        "flips", zero_if_null(F.sum(flip).over(preceding_window))
    )
    flips_before_reset = zero_if_null(
        F.max(F.when(resets_state, F.col("flips"))).over(preceding_window)
    )
    with_quote_state = with_flips.withColumn(
        "quoted", ((F.col("flips") - flips_before_reset) % 2).cast("int")
    )
    record_count = F.get("records", "quoted")
    ends_quoted = F.max_by(F.get("ends_quoted", "quoted"), "start")
    plan = with_quote_state.select(
        *_RANGE_COLUMNS,
        "quoted",
        record_count.alias("records"),
        zero_if_null(F.sum(record_count).over(preceding_window)).alias("first_record"),
        (zero_if_null(F.sum("lines").over(preceding_window)) + 1).alias("first_line"),
        F.make_valid_utf8(F.max("header").over(file_window).cast("string")).alias(
            "header"
        ),
        F.bool_or("unreadable").over(file_window).alias("unreadable"),
        F.when(
            ends_quoted.over(file_window) == 1, F.max("last_quote").over(file_window)
        ).alias("unclosed_quote"),
    )
    return staged(plan)


class _LineBlock(NamedTuple):
    """Complete lines: raw bytes, start and stop offsets (excluding line endings), and odd-length quote run offsets."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    quotes: np.ndarray

    def quoted(self, initial_state: int) -> np.ndarray:
        """Return whether each line starts inside quotes, followed by whether the last line ends inside quotes.

        An even-length run of quotes preserves the state. An odd-length run closes an open quoted field, or opens one
        if it is at the start of a field.
        """
        can_open = (self.quotes == 0) | np.isin(
            self.data[self.quotes - 1], (_COMMA, _LF)
        )
        flips = initial_state + np.cumsum(can_open)
        states = np.append(
            initial_state, (flips - np.maximum.accumulate(flips * ~can_open)) % 2
        )
        return (
            states[np.searchsorted(self.quotes, np.append(self.starts, len(self.data)))]
            == 1
        )

    def first_lines(self, quoted: np.ndarray) -> np.ndarray:
        """Return the indices of the lines that start a record."""
        return np.flatnonzero(~quoted[:-1] & (self.starts < self.stops))


@dataclass(frozen=True)
class _BoundedFile:
    """A file read only up to its listed size, so appends are safe. Quotes at or after ``quotes_end`` are literal."""

    system: fs.FileSystem
    path: str
    size: int
    quotes_end: int

    def lines(self, start: int, stop: int) -> tuple[int, _LineBlock]:
        """Read the lines that start in ``[start, stop)`` and return the first line's file offset and the block."""
        offset = self._next_line(start, stop)
        data = np.frombuffer(
            self._read(
                offset, self._next_line(stop, self.size) if offset < stop else offset
            ),
            np.uint8,
        )
        newlines = np.flatnonzero(data == _LF)
        starts = np.append(0, newlines + 1)
        stops = np.append(
            newlines - ((newlines > 0) & (data[newlines - 1] == _CR)), len(data)
        )
        quotes = np.flatnonzero(data[: max(self.quotes_end - offset, 0)] == _QUOTE)
        runs = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
        odd_runs = quotes[runs[np.diff(runs, append=len(quotes)) % 2 == 1]]
        return offset, _LineBlock(
            data, starts[starts < len(data)], stops[starts < len(data)], odd_runs
        )

    def records(
        self, start: int, stop: int, initial_state: int
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the range-relative line indices and the text of the records that start in ``[start, stop)``."""
        lookahead = _LOOK_AHEAD_BYTES
        while True:
            offset, lines = self.lines(start, stop + lookahead)
            quoted = lines.quoted(initial_state)
            indices = lines.first_lines(quoted)
            indices = indices[lines.starts[indices] < stop - offset]
            last_lines = np.flatnonzero(~quoted[1:])
            if not len(indices) or indices[-1] <= last_lines.max(initial=-1):
                break
            if stop + lookahead >= self.size:
                raise OSError(f"{self.path} has changed while it was read")
            lookahead *= 8
        bounds = np.stack(
            [
                lines.starts[indices],
                lines.stops[last_lines[np.searchsorted(last_lines, indices)]],
            ],
            axis=1,
        )
        buffers = [
            None,
            pa.py_buffer(np.append(bounds, len(lines.data))),
            pa.py_buffer(lines.data),
        ]
        return indices, pa.Array.from_buffers(
            pa.large_binary(), bounds.size, buffers
        ).take(np.arange(0, bounds.size, 2))

    def header(self) -> bytes | None:
        """Return the first record, if any. If it has an unclosed quote, return ``None`` until the file is rescanned."""
        lookahead = _LOOK_AHEAD_BYTES
        while True:
            _, lines = self.lines(0, lookahead)
            quoted = lines.quoted(0)
            for first_line in lines.first_lines(quoted)[:1]:
                for extra_lines in np.flatnonzero(~quoted[first_line + 1 :])[:1]:
                    return lines.data[
                        lines.starts[first_line] : lines.stops[first_line + extra_lines]
                    ].tobytes()
            if lookahead >= self.size:
                return None
            lookahead *= 8

    def _next_line(self, offset: int, limit: int) -> int:
        """Return the first line start at or after ``offset``, or ``limit`` if none is found."""
        step = _LOOK_AHEAD_BYTES
        while 0 < offset < min(limit, self.size):
            if (
                newline_index := self._read(offset - 1, offset - 1 + step).find(_LF)
            ) >= 0:
                return offset + newline_index
            offset = offset + step
            step = min(8 * step, RANGE_BYTES)
        return min(offset, limit, self.size)

    def _read(self, start: int, stop: int) -> bytes:
        def read() -> bytes:
            with self.system.open_input_file(self.path) as file:
                return file.read_at(min(stop, self.size) - start, start)

        if len(data := with_retries(read)) != min(stop, self.size) - start:
            raise OSError(f"{self.path} has shrunk while it was read")
        return data


def _opened(batch: pa.RecordBatch, address: str) -> Iterator[tuple[dict, _BoundedFile]]:
    filesystem, root, _ = locate(address)
    for row in batch.to_pylist():
        yield row, _BoundedFile(
            filesystem,
            posixpath.join(root, row["file_path"]),
            row["file_bytes"],
            row["quotes_end"],
        )


def _survey(batches: Batches, address: str) -> Columns:
    def scan_range(row: dict, file: _BoundedFile) -> tuple:
        try:
            offset, lines = file.lines(row["start"], row["start"] + row["size_bytes"])
        except NON_RETRYABLE_ERRORS:
            return None, True, 0, None, [0, 0], [0, 0]
        states = lines.quoted(0), lines.quoted(1)
        outcomes = [int(quoted[-1]) for quoted in states], [
            len(lines.first_lines(quoted)) for quoted in states
        ]
        last_quote = offset + int(lines.quotes[-1]) if len(lines.quotes) else None
        return (
            None if row["start"] else file.header(),
            False,
            len(lines.starts),
            last_quote,
            *outcomes,
        )

    for batch in batches:
        yield *batch.columns, *zip(
            *(scan_range(*row_and_file) for row_and_file in _opened(batch, address)),
            strict=True,
        )


def _read(batches: Batches, address: str, carried: list[str]) -> Columns:
    for batch in batches:
        for row_index, (row, file) in enumerate(_opened(batch, address)):
            lines, records = file.records(
                row["start"], row["start"] + row["size_bytes"], row["quoted"]
            )
            if len(records) != row["records"]:
                raise OSError(f"{file.path} has changed while it was read")
            indices = np.arange(row["first_record"] == 0, len(records))
            passthrough = (
                batch.select(carried).take(np.full(len(indices), row_index)).columns
            )
            yield *passthrough, row["first_record"] + indices, row[
                "first_line"
            ] + lines[indices], records.take(indices)
