"""Export tables to fixed paths for consumers that do not use this library::

    <folder>/<table>/part-*.csv         the current version only
    <folder>/_incoming/<run>/<table>/   the staged version being written
    <folder>/_earlier/<run>/<table>/    the version that this run replaced

All tables are fully written before the first is renamed into place, so a path never contains partial or mixed
versions. Replaced versions are archived, and retention is managed externally. A failure between renames leaves some
tables on the previous version, or one table missing, until the job is rerun.
"""

import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sharetrail.runtime import run_concurrently, create_scratch_dir
from sharetrail.sources.csv_files import read_csv, write_csv
from sharetrail.sources.filesystem import Folder, escape_pattern

_MARKER_FILE = "_EXPORT"


class Export:
    """A single-writer directory of current tables. Defaults to a scratch directory deleted on application exit."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self._spark = spark
        self._folder = Folder(spark, path or create_scratch_dir(spark, "export"))

    def path_of(self, name: str) -> str:
        """Return a table's output path, which is stable across runs."""
        return f"{self._folder.path}/{name}"

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Write the tables as CSV with headers, replacing their previous versions.

        Raises:
            FileExistsError: If a table's path exists but was not written by an export. No changes are made.
        """
        for name in tables:
            if self._folder.holds(name) and not self._folder.holds(
                f"{name}/{_MARKER_FILE}"
            ):
                raise FileExistsError(
                    f"{self.path_of(name)} was not written by an export"
                )
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        writes = (
            partial(write_csv, df, self.path_of(f"_incoming/{run_id}/{name}"))
            for name, df in tables.items()
        )
        run_concurrently(self._spark, *writes)
        for name in tables:
            self._folder.publish_text(f"_incoming/{run_id}/{name}/{_MARKER_FILE}", "")
            if self._folder.holds(name):
                self._folder.move(name, f"_earlier/{run_id}/{name}")
            self._folder.move(f"_incoming/{run_id}/{name}", name)

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read an exported table as a downstream consumer would, using only its path and schema."""
        return read_csv(self._spark, [escape_pattern(self.path_of(name))], schema)
