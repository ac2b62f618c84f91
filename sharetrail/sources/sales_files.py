"""Read depot sales files, which are double-encoded JSON: a single-element array whose string holds the record array.

Files are independent, so decoding needs no shuffle and scales with the file count. The few that are oversized or exceed
Spark's parser limits are first split at record boundaries; see :mod:`sharetrail.sources.json_pieces`.
The functions take a DataFrame of ``file_path`` and ``content``, and pass through extra columns such as ``delivery_id``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrail.errors import MissingColumnError
from sharetrail.functions import json_text
from sharetrail.functions.dates import parse_strict_date, parse_timestamp
from sharetrail.functions.json_text import as_integer, as_string, get_field
from sharetrail.operators.arranging import with_column_once
from sharetrail.operators.cleaning import SALE_COLUMNS, split_sales
from sharetrail.operators.field_counts import FieldCounter
from sharetrail.operators.products import ProductDictionary
from sharetrail.operators.validation import (
    LoadResult,
    ValidationResult,
    to_quarantine_records,
    require_columns,
)
from sharetrail.runtime import staged
from sharetrail.sources.files import FILE_COLUMNS, read_files
from sharetrail.sources.json_pieces import split_into_chunks, may_exceed_parser_limits

MALFORMED_STATUSES = ["unreadable", "bad_wrapper", "bad_payload"]
# Parsing a payload of this size into typed records takes a task about a second. Larger ones are split across tasks.
LARGEST_WHOLE_BYTES = 4 * 2**20

Transform = Callable[[DataFrame], DataFrame]

# Parser for each known field. Returns null if the value has the wrong type or format.
_FIELD_PARSERS = {
    "acct_id": as_string,
    "product_name": as_string,
    "date": lambda value: parse_strict_date(as_string(value)),
    "unit_sales": as_integer,
    "created_at": lambda value: parse_timestamp(as_string(value)),
    "channel": as_string,
}


def is_sales_path() -> Column:
    """Check whether ``file_path`` is a sales file: a top-level file with a lowercase ``.json`` extension."""
    return F.col("file_path").endswith(".json") & ~F.col("file_path").contains("/")


def read_sales_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the sales files in a directory, stored either individually or packed into Parquet."""
    return read_files(spark, path, is_sales_path())


def extract_payload(files: DataFrame) -> DataFrame:
    """Add ``payload``, the file's inner JSON string; null if the path is skipped or the wrapper is invalid."""
    require_columns(files, FILE_COLUMNS, "sales files")
    content = F.col("content")
    outer_array = F.when(
        is_sales_path() & content.startswith('["'),
        json_text.parse_array(content, "string"),
    )
    single_element = F.when(F.size("payload") == 1, F.get("payload", 0))
    return with_column_once(files, "payload", outer_array).withColumn(
        "payload", single_element
    )


def decode(
    files: DataFrame, transform: Transform, stage: Transform = staged
) -> DataFrame:
    """Parse each file once, apply ``transform`` to the records, and materialize the result with ``stage``.

    ``transform`` receives rows with the content replaced by a ``status`` and, if that is ``ok``, by ``records``. A
    chunked file has several rows, and ``first_position`` is each chunk's record offset. ``transform`` may add
    columns and explode rows, but must not drop any. The result excludes ``records`` and ``first_position``.

    The other statuses are ``skipped``, ``unreadable``, ``bad_wrapper`` and ``bad_payload``. Record fields accept any
    JSON value, so an invalid field cannot fail the whole file, and audits and loads assign each file the same status.
    """

    def parse_and_stage(
        payloads: DataFrame, text: Column, can_defer: Column
    ) -> DataFrame:
        parsed = with_column_once(payloads, "records", json_text.parse_objects(text))
        status = F.coalesce(
            "status", F.when(F.isnull("records"), "bad_payload").otherwise("ok")
        )
        tagged = parsed.withColumns(
            {
                "status": status,
                "payload": F.when(F.isnull("records") & can_defer, payload),
            }
        )
        return stage(transform(tagged).drop("records", "first_position"))

    payload = F.col("payload")
    is_oversized = F.octet_length(payload) > LARGEST_WHOLE_BYTES
    read_status = F.when(~is_sales_path(), "skipped").when(
        F.isnull("content"), "unreadable"
    )
    initial_columns = {
        "status": read_status.when(payload.isNull(), "bad_wrapper"),
        "first_position": F.lit(0),
    }
    payloads = extract_payload(files).withColumns(initial_columns).drop("content")
    result = parse_and_stage(
        payloads,
        F.when(~is_oversized, payload),
        is_oversized | may_exceed_parser_limits(payload),
    )
    deferred = result.filter(payload.isNotNull()).select(
        *files.drop("content").columns, payload
    )
    if deferred.count():
        chunks = split_into_chunks(deferred, "payload").withColumn(
            "status", F.lit(None).cast("string")
        )
        result = result.filter(payload.isNull()).unionByName(
            parse_and_stage(chunks, payload, F.lit(False))
        )
    return result.drop("payload")


def each_record(decoded: DataFrame) -> DataFrame:
    """Explode ``records`` into one row per ``record`` with its zero-based ``position``, or a null row if none exist.

    Intended as a transform for :func:`decode`.
    """
    rows = decoded.select(
        "*", F.posexplode_outer("records").alias("position", "record")
    ).drop("records")
    return rows.withColumn("position", F.col("first_position") + F.col("position"))


def get_file_statuses(files: DataFrame) -> DataFrame:
    """Return each file's status, size and, if it is well formed, record count."""
    with_size = files.withColumn("size_bytes", F.octet_length("content").cast("bigint"))
    with_counts = decode(
        with_size, lambda df: df.withColumn("record_count", F.array_size("records"))
    )
    return with_counts.groupBy("file_path", "status", "size_bytes").agg(
        F.sum("record_count").alias("record_count")
    )


def count_missing_fields(
    files: DataFrame, fields: Sequence[str] = SALE_COLUMNS
) -> DataFrame:
    """Count the records with an absent key and those with an explicit null, per well-formed file and field."""

    def build_field_counts(name: str) -> Column:
        absent = F.size(
            F.filter("records", lambda record: ~json_text.has_field(record, name))
        )
        absent_or_null = F.size(
            F.filter("records", lambda record: get_field(record, name).isNull())
        )
        return F.struct(
            F.lit(name).alias("field_name"),
            F.size("records").alias("record_count"),
            absent.alias("absent_count"),
            (absent_or_null - absent).alias("null_count"),
        )

    with_counts = decode(
        files,
        lambda df: df.withColumn("counts", F.array(*map(build_field_counts, fields))),
    )
    per_field = with_counts.filter("status = 'ok'").select(
        "file_path", F.inline("counts")
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("record_count", "absent_count", "null_count")
    )
    totals = per_field.groupBy("file_path", "field_name").agg(*sums)
    return totals.withColumn(
        "column_missing", F.expr("record_count > 0 AND absent_count = record_count")
    )


def read_records(files: DataFrame, fields: Sequence[str] = SALE_COLUMNS) -> DataFrame:
    """Return one typed row per record in the well-formed files. Absent or invalid fields are null."""
    rows = decode(
        files, lambda decoded: _parse_typed_records(decoded, fields).drop("record")
    )
    return rows.filter("position IS NOT NULL").drop("status", "position")


def find_invalid_values(files: DataFrame, dictionary: ProductDictionary) -> DataFrame:
    """Return each field that a load nulls out or rejects a record for, with its location, text and full record.

    The ``reason`` is ``missing`` for an absent or null date or product name, ``bad_form`` for a value of the wrong
    type or format, and ``unknown_name`` for a product name that is not in the dictionary.
    """

    def validate_field(name: str) -> Column:
        value = get_field(F.col("record"), name)
        is_product_name = name == "product_name"
        reason = (
            F.when(
                value.isNull(), "missing" if is_product_name or name == "date" else None
            )
            .when(F.isnull("raw_name" if is_product_name else name), "bad_form")
            .when(F.isnull(name), "unknown_name")
        )
        return F.struct(
            F.lit(name).alias("field_name"),
            reason.alias("reason"),
            as_string(value).alias("value_text"),
        )

    def add_validation_errors(decoded: DataFrame) -> DataFrame:
        errors = F.filter(
            F.array(*map(validate_field, SALE_COLUMNS)),
            lambda check: check["reason"].isNotNull(),
        )
        records = with_column_once(
            dictionary.resolve(_parse_typed_records(decoded, SALE_COLUMNS)),
            "faults",
            errors,
        )
        as_json = F.when(
            F.size("faults") > 0, json_text.object_to_json(F.col("record"))
        )
        flagged = records.withColumns(
            {
                "dropped": F.isnull("date") | F.isnull("product_name"),
                "record_json": as_json,
            }
        )
        return flagged.drop("record", "raw_name", *SALE_COLUMNS)

    record_number = (F.col("position") + 1).cast("bigint").alias("record_number")
    rows = decode(files, add_validation_errors).filter("position IS NOT NULL")
    return rows.select(
        "file_path", record_number, F.inline("faults"), "dropped", "record_json"
    )


def parse(
    files: DataFrame,
    dictionary: ProductDictionary,
    stage: Transform = staged,
    counter: FieldCounter | None = None,
) -> DataFrame:
    """Parse the files in one pass and stage the result: one row per record, plus one per file with no records.

    Records are typed and their product names resolved. Every row has its file's ``status``. ``position`` is the
    zero-based record index within the file, or null for a file with no records. ``date_text`` holds a rejected date.
    """

    def parse_records(decoded: DataFrame) -> DataFrame:
        record = F.col("record")
        date_text = F.when(
            F.isnull("date"),
            F.coalesce(as_string(get_field(record, "date")), get_field(record, "date")),
        )
        rows = dictionary.resolve(
            _parse_typed_records(decoded, SALE_COLUMNS).withColumn(
                "date_text", date_text
            )
        )
        if counter:
            typed = {name: F.col(name) for name in SALE_COLUMNS} | {
                "product_name": F.col("raw_name")
            }
            states = {
                name: (
                    ~json_text.has_field(record, name),
                    get_field(record, name),
                    typed[name],
                )
                for name in typed
            }
            rows = counter.watch(rows, F.isnotnull("position"), states)
        return rows.drop("record")

    return decode(files, parse_records, stage)


def get_first_row_per_file(parsed: DataFrame) -> DataFrame:
    """Return the first row for each file in the output of :func:`parse`."""
    return parsed.filter("position IS NULL OR position = 0")


def validate_parsed(
    parsed: DataFrame, lineage: Sequence[str] = ("file_path",)
) -> ValidationResult:
    """Split the output of :func:`parse` into valid sales and quarantined files and records."""
    records = split_sales(
        parsed.filter("position IS NOT NULL").select(
            *lineage, *SALE_COLUMNS, "raw_name", "date_text"
        )
    )
    malformed = parsed.filter(F.col("status").isin(MALFORMED_STATUSES))
    rejected_files = to_quarantine_records(
        malformed, "sales", F.col("status"), F.col("file_path"), lineage
    )
    return ValidationResult(
        records.accepted, rejected_files.unionByName(records.rejected)
    )


def load_sales_files(
    files: DataFrame, dictionary: ProductDictionary, *, require_fields: bool = True
) -> LoadResult:
    """Load sales files, returning valid sales with their ``file_path``, quarantined rows and per-field error counts.

    The files are parsed once, and all results share the staged output.

    Raises:
        MissingColumnError: If ``require_fields`` is set, there are records, and a field is absent from all of them.
    """
    counter = FieldCounter(SALE_COLUMNS)
    parsed = parse(files, dictionary, counter=counter)
    counts = counter.counts()
    if require_fields and (
        missing := sorted(count.field_name for count in counts if count.is_missing)
    ):
        raise MissingColumnError(
            f"no record of the sales files carries the field(s) {', '.join(missing)}"
        )
    validated = validate_parsed(parsed)
    records = parsed.filter("position IS NOT NULL").select("file_path", *SALE_COLUMNS)
    return LoadResult(validated.accepted, validated.rejected, records, counts)


def _parse_typed_records(decoded: DataFrame, fields: Sequence[str]) -> DataFrame:
    return each_record(decoded).withColumns(
        {
            name: _FIELD_PARSERS[name](get_field(F.col("record"), name))
            for name in fields
        }
    )
