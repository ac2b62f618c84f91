"""Sets of binary files written directly by tasks, on any filesystem that both Spark and Arrow can access.

A task writes to a hidden temporary file and renames it on completion. Its rows arrive in a deterministic order, so
retries are idempotent: they write the same bytes to the same filename. A file set is complete once Spark has committed
its manifest, a Parquet table with one row per file.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sharetrail.sources.filesystem import Folder, resolve_arrow_path, escape_pattern

_MANIFEST_FILE = "manifest.parquet"
_BUFFER_BYTES = 2**20


def resolve_output_folder(spark: SparkSession, path: str) -> str:
    """Return the fully qualified output path. Raise ``FileExistsError`` if it already holds a committed file set."""
    folder = Folder(spark, path)
    if any(
        name.startswith("part-")
        for name in Folder(spark, f"{folder.path}/{_MANIFEST_FILE}").names()
    ):
        raise FileExistsError(f"{folder.path} already holds a set of files")
    return folder.path


def commit(manifest_df: DataFrame, folder: str) -> None:
    """Run the tasks that write the files, and save the rows they return as the manifest."""
    manifest_df.repartition(1).write.mode("append").parquet(
        f"{folder}/{_MANIFEST_FILE}"
    )


def manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest of a committed file set."""
    return spark.read.parquet(f"{escape_pattern(path)}/{_MANIFEST_FILE}")


def repartition_by_file(manifest_df: DataFrame) -> DataFrame:
    """Repartition a manifest into one partition per file."""
    return manifest_df.repartition(max(manifest_df.count(), 1))


@contextmanager
def create(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``name`` on success."""
    fs, base_path = resolve_arrow_path(folder)
    fs.create_dir(base_path)
    temp_path = f"{base_path}/.pending-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, f"{base_path}/{name}")


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, base_path = resolve_arrow_path(folder)
    return fs.open_input_file(f"{base_path}/{name}")


def open_stream(folder: str, name: str) -> pa.NativeFile:
    """Open a file for sequential reads, without decompression."""
    fs, base_path = resolve_arrow_path(folder)
    return fs.open_input_stream(
        f"{base_path}/{name}", compression=None, buffer_size=_BUFFER_BYTES
    )
