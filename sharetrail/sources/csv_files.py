"""CSV writer and reader that round-trip values exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable across tasks, so cap the size of each file.
MAX_RECORDS_PER_FILE = 1_000_000

_DIALECT = {
    "header": True,
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Without a distinct nullValue, the reader also parses quoted empty strings as null. This sentinel is never written.
_NULL_SENTINEL = "\x1f<null>\x1f"


def write_csv(
    frame: DataFrame, path: str, max_records: int | None = MAX_RECORDS_PER_FILE
) -> None:
    """Write CSV files with headers into a new folder. Nulls become empty fields, and empty strings become ``""``.

    If ``max_records`` is ``None``, each partition becomes exactly one file.
    """
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    frame.write.options(
        **_DIALECT, **whitespace_options, maxRecordsPerFile=max_records or 0
    ).csv(path)


def read_csv(
    spark: SparkSession, paths: list[str], schema: StructType | str
) -> DataFrame:
    """Read folders written by :func:`write_csv`. Each file is read sequentially by a single task."""
    options = {
        **_DIALECT,
        "multiLine": True,
        "nullValue": _NULL_SENTINEL,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(paths)
