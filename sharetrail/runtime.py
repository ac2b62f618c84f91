"""Spark sessions, shared scratch space and other utilities for running jobs.

Intermediate results are only written to the ``spark.checkpoint.dir`` directory, so that they survive the loss of the
executor that produced them.
"""

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sharetrail.sources.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Write options for tables that consist largely of ids, which Spark's default codec compresses poorly.
ZSTD_PARQUET_OPTIONS = {"compression": "zstd"}

_SESSION_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Time series expand severalfold after their last shuffle, so even a small partition is worth a separate task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_CONTEXTS_WITH_PACKAGE: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_SHIP_PACKAGE_LOCK = threading.Lock()


def get_spark_session() -> SparkSession:
    """Return the active session, or create one on the master passed to ``spark-submit``."""
    return (
        SparkSession.getActiveSession()
        or _session_builder(_SESSION_DEFAULTS).getOrCreate()
    )


def get_local_session(
    cores: int | str = "*", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session. The jobs work with any session and require none of these settings."""
    local_conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": "8",
    }
    return (
        _session_builder(_SESSION_DEFAULTS | local_conf | (settings or {}))
        .master(f"local[{cores}]")
        .getOrCreate()
    )


def _session_builder(settings: dict[str, str]) -> SparkSession.Builder:
    return SparkSession.builder.appName("sharetrail").config(map=settings)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared directory for intermediate results. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _get_local_scratch_dir().name)
    return configured_dir or sc.getCheckpointDir()


@cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Return the process-wide temporary directory, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="sharetrail-", ignore_cleanup_errors=True)


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a shared scratch directory that lasts until the application ends."""
    return (
        Folder(spark, get_checkpoint_root(spark))
        .make_temporary(f"sharetrail-{purpose}-{uuid.uuid4().hex}")
        .path
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which is assumed to be tuned for the data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on Python workers, whether or not it is installed on their nodes."""
    package_dir = Path(__file__).parent
    with _SHIP_PACKAGE_LOCK:
        # If the package is not a directory, it was loaded from an archive that Spark already distributes.
        if spark.sparkContext in _CONTEXTS_WITH_PACKAGE or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = Folder(spark, create_scratch_dir(spark, "code"))
        zip_name = f"sharetrail-{uuid.uuid4().hex}.zip"
        folder.publish_bytes(zip_name, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{zip_name}")
        _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)


def checkpoint_dataframe(frame: DataFrame, *, free_shuffles: bool = False) -> DataFrame:
    """Eagerly compute ``frame`` and truncate its lineage with a reliable checkpoint.

    With ``free_shuffles``, Spark deletes this computation's shuffle files immediately instead of at a later garbage
    collection. Use it after a shuffle about as large as the input.
    """
    get_checkpoint_root(frame.sparkSession)
    checkpointed = frame.checkpoint()
    if free_shuffles:
        frame.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def staged(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet in shared storage, for wide results whose readers each need only a subset."""
    return _materialize_to_parquet(
        frame, f"{create_scratch_dir(frame.sparkSession, 'stage')}/rows"
    )


@contextmanager
def staging_area(
    spark: SparkSession, options: Mapping | None = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of :func:`staged` whose files are deleted after the block, so streams do not accumulate them."""
    with Folder(spark, get_checkpoint_root(spark)).temporary(
        f"sharetrail-stage-{uuid.uuid4().hex}"
    ) as folder:
        yield lambda frame: _materialize_to_parquet(
            frame, f"{folder.path}/{uuid.uuid4().hex}", options
        )


def _materialize_to_parquet(
    frame: DataFrame, path: str, options: Mapping | None = None
) -> DataFrame:
    frame.write.options(**options or {}).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Submit independent Spark actions concurrently, wait for all of them and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as coefficients, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
