"""Helpers for writing small test datasets and comparing results."""

import json
import math
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from sharetrail.plans.definitions import load_sql_definition
from sharetrail.sources.filesystem import Folder
from sharetrail.sources.tables import SCHEMAS

ALIASES = [
    (1, "q", "Quandrivex"),
    (2, "q (old)", "Quandrivex"),
    (3, "p", "Plimsorin"),
    (4, "p.", "Plimsorin"),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def month(number: int, day: int = 1) -> date:
    """Return a date in month ``number``, where 1 is January 2021."""
    return date(2021 + (number - 1) // 12, (number - 1) % 12 + 1, day)


def make_sale(
    account: str | None,
    name: str | None,
    number: int,
    units: int | None,
    recorded: int | None = None,
) -> tuple:
    """Build a sale row for month ``number``, recorded on the 15th of month ``recorded`` (default: the sale month)."""
    return (
        account,
        name,
        month(number),
        units,
        datetime.combine(month(recorded or number, 15), datetime.min.time()),
    )


def make_event(
    account: str | None, number: int, day: int = 10, kind: str | None = "call"
) -> tuple:
    return account, kind, month(number, day).isoformat()


def record(
    account: str | None = "A", name: str = "q", number: int = 1, units: int | None = 1
) -> dict:
    """Build a raw sale record in the depot file format."""
    values = (
        account,
        name,
        month(number).isoformat(),
        units,
        f"{month(number, 15)} 00:00:00",
    )
    return dict(zip(SCHEMAS["sale_records"], values, strict=True))


def make_sales_file(*records: object) -> str:
    """Serialize records as the content of a well-formed depot file."""
    return json.dumps([json.dumps(records)])


def make_delivery(delivery_id: int, path: str, content: str, arrived: int = 1) -> tuple:
    """Build a file delivery row timestamped at midnight on the first day of month ``arrived``."""
    return (
        delivery_id,
        path,
        content,
        datetime.combine(month(arrived), datetime.min.time()),
    )


def write_files(base_dir: Path, contents: dict[str, str]) -> Path:
    """Write text files under ``base_dir`` from a mapping of relative path to content."""
    for relative_path, content in contents.items():
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_text(content, encoding="utf-8", newline="")
    return base_dir


def append_rows(data_dir: Path | str, name: str, rows: Iterable[Sequence]) -> None:
    """Append a Parquet file to a table. The write is atomic because a stream may be reading the directory."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[name].items()]
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    table_path = Path(data_dir, f"{name}.parquet")
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_path / ".incoming")
    (table_path / ".incoming").rename(table_path / f"part-{uuid.uuid4().hex}.parquet")


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all source tables. Omitted tables are empty, except ``product_aliases``, which defaults to ``ALIASES``."""
    tables = {"product_aliases": ALIASES} | tables
    for name in SCHEMAS:
        append_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        table_path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(table_path / "*.parquet" if table_path.is_dir() else table_path)
        ).create_view(name)
    return connection.sql(statement)


def run_reference_sql(data_dir: str, name: str) -> duckdb.DuckDBPyRelation:
    """Run one of the library's SQL definitions in DuckDB."""
    return run_sql(data_dir, load_sql_definition(name))


def assert_matches_relation(
    actual: DataFrame, expected: duckdb.DuckDBPyRelation
) -> None:
    """Assert that a DataFrame and a DuckDB relation have the same column names, types and rows."""
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, types, strict=True))
    assert_rows_equal(actual, expected.fetchall())


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert equal rows in any order, with a tolerance for floating-point numbers."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"got {got}, wanted {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_equal(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, int | float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-11)
    return got == want


def get_final_plan(df: DataFrame) -> str:
    """Return the executed physical plan, including subqueries and omitting AQE initial plans."""
    lines, skip_indent = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().split("\n"):
        branch = re.match(r"[ :]*[+:]- ", line)
        if branch and skip_indent is not None and branch.end() <= skip_indent:
            skip_indent = None
        if skip_indent is None and "== Initial Plan ==" in line:
            skip_indent = branch.end()
        if skip_indent is None:
            lines.append(line)
    return "\n".join(lines)


@contextmanager
def written_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the block."""
    df_class, plans = type(spark.range(0)), []
    get_writer = df_class.write.fget

    def capture_plan(df: DataFrame):
        plans.append(get_final_plan(df))
        return get_writer(df)

    with patch.object(df_class, "write", property(capture_plan)):
        yield plans


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def stopping_at_version(version: int, *, published: bool) -> Iterator[None]:
    """Inject a failure just before a store publishes ``version`` (after, if ``published``) and expect the block to raise."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder: Folder, name: str, text: str) -> bool:
        if name != f"{version:08d}.json":
            return original_publish(folder, name, text)
        if published:
            original_publish(folder, name, text)
        raise RuntimeError("stopped by the test")

    with patch.object(Folder, "publish_text", publish_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
