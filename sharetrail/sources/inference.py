"""Infer the fields and types in sales files and combine their records under a merged schema.

Files are parsed once. Only counts by file, field and value type are shuffled. Only the field list, which is needed to
build the schema anyway, is collected to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrail.errors import DataQualityError
from sharetrail.functions.dates import parse_strict_date, parse_timestamp
from sharetrail.functions.json_text import as_integer, as_string, as_text, get_field
from sharetrail.operators.schemas import deduplicate_column_names
from sharetrail.runtime import create_small_dataframe, staged
from sharetrail.sources.sales_files import decode, each_record

# Cap the column count, since files that use data values as keys can have an unbounded number of fields.
MAX_FIELDS = 10_000

_FIELD_SCHEMA = (
    "field_name string, merged_type string, usual_kind string, column_name string"
)
_RECORD_KEY = ("file_path", "record_number")
_TYPE_PARSERS = {
    "integer": as_integer,
    # Spark returns numbers that overflow a double as a quoted infinity literal.
    "number": lambda value: F.btrim(value, F.lit('"')).cast("double"),
    "boolean": lambda value: value == "true",
    "date": lambda value: as_string(value).cast("date"),
    "timestamp": lambda value: as_string(value).cast("timestamp_ntz"),
    "text": as_text,
    "null": as_text,
}


@dataclass(frozen=True)
class InferredSales:
    """The result of :func:`infer_sales`.

    Attributes:
        fields: Each ``field_name`` with its ``merged_type``, most frequent type (``usual_kind``) and ``column_name``
            in ``records``.
        files: For each file and field, the ``value_count``, the ``file_type``, and the ``conflict_count`` of values
            whose type differs from ``usual_kind``.
        records: Every record with its ``file_path``, ``record_number`` and one column per field.
    """

    fields: DataFrame
    files: DataFrame
    records: DataFrame


def infer_sales(files: DataFrame, max_fields: int = MAX_FIELDS) -> InferredSales:
    """Infer each top-level field's type from all its values in well-formed files, and cast the records accordingly.

    Values are classified as ``integer`` (64-bit), ``number``, ``boolean``, ``date``, ``timestamp`` or otherwise
    ``text``, which includes arrays and objects. Integers widen to numbers (doubles), dates to timestamps, and all other
    mixed types to text, so no value is cast to null. For duplicate keys, the first value is used. Fields that differ
    only in case get separate columns, and the one with the most values keeps its name.

    Raises:
        DataQualityError: If there are more than ``max_fields`` fields.
    """
    records = decode(files, each_record).filter("position IS NOT NULL")
    record = F.col("record")
    exploded = records.select(
        "file_path",
        record,
        F.explode(F.array_distinct(F.map_keys(record))).alias("key"),
    )
    keys = as_string(F.col("key")).alias("field_name"), _infer_value_type(
        record[F.col("key")]
    ).alias("kind")
    counts = staged(
        exploded.groupBy("file_path", *keys)
        .count()
        .withColumn("count", F.expr("nvl2(kind, count, 0)"))
    )

    totals = counts.groupBy("field_name", "kind").agg(F.sum("count").alias("count"))
    dominant_type = F.coalesce(
        F.min_by("kind", F.struct(-F.col("count"), "kind")), F.lit("null")
    )
    field_stats = (
        totals.groupBy("field_name")
        .agg(_merged_type(), dominant_type, F.sum("count"))
        .take(max_fields + 1)
    )
    if len(field_stats) > max_fields:
        raise DataQualityError(
            f"the sales files carry more than {max_fields} different fields"
        )
    field_stats.sort(key=lambda field: (-field[3], field[0]))
    column_names = deduplicate_column_names(
        [*_RECORD_KEY, *(field[0] for field in field_stats)]
    )[len(_RECORD_KEY) :]
    field_rows = [
        (*field[:3], name)
        for field, name in zip(field_stats, column_names, strict=True)
    ]
    fields = create_small_dataframe(files.sparkSession, field_rows, _FIELD_SCHEMA)

    file_stats = (
        counts.join(fields, "field_name")
        .groupBy("file_path", "field_name")
        .agg(
            F.sum("count").alias("value_count"),
            _merged_type().alias("file_type"),
            F.first("merged_type").alias("merged_type"),
            F.first("usual_kind").alias("usual_kind"),
            F.expr("sum(IF(kind = usual_kind, 0, count)) AS conflict_count"),
        )
    )
    casts = (
        _TYPE_PARSERS[dtype](get_field(record, field)).alias(name)
        for field, dtype, _, name in field_rows
    )
    return InferredSales(
        fields,
        file_stats,
        records.select("file_path", F.expr("position + 1L AS record_number"), *casts),
    )


def _infer_value_type(value: Column) -> Column:
    text = as_string(value)
    date_type = F.when(parse_strict_date(text).isNotNull(), "date").when(
        parse_timestamp(text).isNotNull(), "timestamp"
    )
    return (
        F.when(value.startswith(" "), date_type.otherwise("text"))
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("[") | value.startswith("{"), "text")
        .when(as_integer(value).isNotNull(), "integer")
        .when(value.isNotNull(), "number")
    )


def _merged_type() -> Column:
    """Return an aggregate that widens the types in ``kind`` to a common type. ``kind`` is null for null values."""
    value_type = F.col("kind")
    return (
        F.when(F.count(value_type) == 0, "null")
        .when(F.min(value_type) == F.max(value_type), F.min(value_type))
        .when(F.bool_and(value_type.isin("integer", "number")), "number")
        .when(F.bool_and(value_type.isin("date", "timestamp")), "timestamp")
        .otherwise("text")
    )
