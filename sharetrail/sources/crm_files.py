"""Readers for CRM exports: CSV files whose column order differs from team to team.

Columns are mapped by each file's own header, and no text is shuffled. Loose files can be any size, since they are read
in byte ranges; see :mod:`sharetrail.sources.csv_ranges`. A file packed into a table is a single column value, and is
parsed within its partition unless it is oversized.

Both readers return *parsed rows*: one per record with its fields as strings, and one with ``is_record`` set to false
for each file that is ``unreadable`` or has ``missing_columns``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrail.functions.csv_text import split_fields, split_records
from sharetrail.functions.dates import parse_lenient_date
from sharetrail.operators.arranging import stack, with_column_once
from sharetrail.operators.cleaning import EVENT_COLUMNS, validate_events
from sharetrail.operators.field_counts import FieldCounter
from sharetrail.operators.validation import (
    LoadResult,
    to_quarantine_records,
    require_columns,
)
from sharetrail.runtime import create_scratch_dir, staged
from sharetrail.sources.csv_ranges import RANGE_BYTES, plan_ranges, read_ranges
from sharetrail.sources.files import FILE_COLUMNS, list_files, unpack_files

POSITION_COLUMNS = ("record_number", "line_number")
# Up to this size, parsing a packed file in one task is faster than starting the multi-pass range reader.
LARGEST_WHOLE_BYTES = 16 * 2**20

Stage = Callable[[DataFrame], DataFrame]

_FILE_STATUS_COLUMNS = ("unreadable", "missing_columns", "is_record")


def parse_packed_files(
    files: DataFrame, optional: Sequence[str] = (), carried: Sequence[str] = ()
) -> DataFrame:
    """Parse a table of files into rows with a ``record_number``. A file may omit the ``optional`` columns."""
    require_columns(files, FILE_COLUMNS, "CRM files")
    flagged = files.withColumn("unreadable", F.isnull("content"))
    with_lines = with_column_once(flagged, "lines", split_records(F.col("content")))
    with_positions = _with_column_positions(with_lines, F.get("lines", 0), optional)
    body = F.when(F.col("missing_columns") == "", F.slice("lines", 2, F.size("lines")))
    records = with_positions.select(
        "*", F.posexplode_outer(body).alias("before", "record")
    )
    records = records.withColumns(
        {"is_record": F.isnotnull("record"), "record_number": F.expr("before + 1L")}
    )
    return _with_parsed_fields(
        records,
        ["file_path", *_FILE_STATUS_COLUMNS, "record_number", *carried],
        optional,
    )


def parse_loose_files(
    spark: SparkSession,
    path: str,
    optional: Sequence[str] = (),
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Parse one file, or all files under a folder, into rows with a ``record_number`` and ``line_number``."""
    return _parse_ranges(
        plan_ranges(list_files(spark, path), path, range_bytes), path, optional
    )


def stage_packed_files(files: DataFrame, stage: Stage = staged) -> DataFrame:
    """Parse a table of files of any size and materialize the rows with ``stage``, without the position columns.

    The first pass flags oversized files without parsing them. If there are any, a second pass unpacks them into shared
    scratch space and reads them in parallel by byte range.
    """
    spark = files.sparkSession
    is_oversized = (F.octet_length("content") > LARGEST_WHOLE_BYTES).eqNullSafe(True)
    deferral_columns = {
        "put_off": is_oversized,
        "content": F.when(~is_oversized, F.col("content")),
    }
    flagged = require_columns(files, FILE_COLUMNS, "CRM files").withColumns(
        deferral_columns
    )
    first_pass = stage(
        parse_packed_files(flagged, carried=["put_off"]).drop(*POSITION_COLUMNS)
    )
    if not first_pass.filter("put_off").count():
        return first_pass.drop("put_off")
    folder = create_scratch_dir(spark, "unpacked")
    listing = unpack_files(files.filter(is_oversized), folder)
    ranges = plan_ranges(listing, folder).join(
        listing.select("file_path", "packed_path"), "file_path"
    )
    second_pass = _parse_ranges(ranges, folder, carried=["packed_path"]).withColumn(
        "file_path", F.col("packed_path")
    )
    return stack(
        [
            first_pass.filter("NOT put_off").drop("put_off"),
            stage(second_pass.drop("packed_path", *POSITION_COLUMNS)),
        ]
    )


def filter_records(parsed: DataFrame) -> DataFrame:
    """Filter parsed rows to data records. Empty and missing fields are null."""
    return parsed.filter("is_record").drop(*_FILE_STATUS_COLUMNS, "absent")


def read_records(files: DataFrame) -> DataFrame:
    """Return one row of string fields per record in the packed files that have all event columns."""
    return filter_records(stage_packed_files(files))


def load_crm_files(files: DataFrame) -> LoadResult:
    """Load a table of files into typed events, each with its ``file_path``, and quarantined records."""
    return _load_and_validate(lambda stage: stage_packed_files(files, stage))


def load_parsed_rows(parsed: DataFrame) -> LoadResult:
    """Split parsed rows into typed events and quarantined records, and count the errors in each field.

    The files are parsed once, and all results reuse the staged output.
    """
    return _load_and_validate(lambda stage: stage(parsed))


def _load_and_validate(parse_and_stage: Callable[[Stage], DataFrame]) -> LoadResult:
    counter = FieldCounter(EVENT_COLUMNS)
    event_date = parse_lenient_date(F.col("date"))
    field_states = {
        name: (F.col("absent")[name], F.col(name), F.col(name))
        for name in EVENT_COLUMNS
    }
    field_states["date"] = *field_states["date"][:2], event_date
    parsed = parse_and_stage(
        lambda frame: staged(counter.watch(frame, F.col("is_record"), field_states))
    )
    events = validate_events(filter_records(parsed))
    invalid_files = parsed.filter("unreadable OR missing_columns != ''")
    reason = F.when(F.col("unreadable"), "unreadable").otherwise("missing_columns")
    value = F.when(F.col("unreadable"), F.col("file_path")).otherwise(
        F.col("missing_columns")
    )
    rejected = to_quarantine_records(
        invalid_files, "events", reason, value, ["file_path"]
    ).unionByName(events.rejected)
    return LoadResult(
        events.accepted,
        rejected,
        filter_records(parsed).withColumn("date", event_date),
        counter.counts(),
    )


def _parse_ranges(
    planned: DataFrame,
    path: str,
    optional: Sequence[str] = (),
    carried: Sequence[str] = (),
) -> DataFrame:
    ranges = _with_column_positions(planned, F.col("header"), optional)
    is_valid = F.expr("missing_columns = '' AND NOT unreadable")
    records = read_ranges(ranges.filter(is_valid), path, "places", *carried)
    ok_status = {
        "unreadable": F.lit(False),
        "missing_columns": F.lit(""),
        "is_record": F.lit(True),
    }
    invalid_files = ranges.filter(~is_valid & (F.col("start") == 0)).withColumn(
        "is_record", F.lit(False)
    )
    parsed = _with_parsed_fields(
        records.withColumns(ok_status),
        ["file_path", *_FILE_STATUS_COLUMNS, *POSITION_COLUMNS, *carried],
        optional,
    )
    return stack(
        [parsed, invalid_files.select("file_path", *_FILE_STATUS_COLUMNS, *carried)]
    )


def _with_column_positions(
    rows: DataFrame, header: Column, optional: Sequence[str]
) -> DataFrame:
    """Add the columns' 1-based header positions as ``places``, and any absent required ones as ``missing_columns``."""
    with_names = with_column_once(
        rows, "names", split_fields(F.coalesce(header, F.lit("")))
    )
    missing = (F.when(~F.array_contains("names", name), name) for name in EVENT_COLUMNS)
    positions = (
        F.array_position("names", name).cast("int").alias(name)
        for name in (*EVENT_COLUMNS, *optional)
    )
    return with_names.withColumns(
        {"missing_columns": F.concat_ws(", ", *missing), "places": F.struct(*positions)}
    ).drop("names")


def _with_parsed_fields(
    records: DataFrame, passthrough: Sequence[str], optional: Sequence[str]
) -> DataFrame:
    """Split each ``record`` into fields. ``absent`` distinguishes those missing from a short record from empty ones."""
    pos = F.col("places").getField
    fields = (
        F.nullif(F.get("fields", pos(name) - 1), F.lit("")).alias(name)
        for name in (*EVENT_COLUMNS, *optional)
    )
    absent = F.struct(
        *((pos(name) > F.size("fields")).alias(name) for name in EVENT_COLUMNS)
    ).alias("absent")
    return with_column_once(records, "fields", split_fields(F.col("record"))).select(
        *passthrough, *fields, absent
    )
