"""Read input files into a DataFrame of ``file_path`` and ``content``, one row per file.

Spark's built-in readers skip empty files and names starting with ``_`` or ``.``, and fail on names containing a colon.
Inputs can include any of these, so tasks list and read individual files through Arrow file systems instead.

Files are partitioned across tasks by size. Only missing or inaccessible files count as unreadable. Other errors may be
transient, so the read is retried and, if it keeps failing, fails the task for Spark to retry. This prevents silently
incomplete totals.
"""

import math
import posixpath
import time
import uuid
from collections.abc import Callable
from functools import partial
from itertools import batched, chain

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrail.operators.arranging import stack
from sharetrail.operators.batches import Batches, Columns, map_batches
from sharetrail.operators.ranking import with_running_totals
from sharetrail.operators.validation import require_columns
from sharetrail.runtime import get_shuffle_partitions, create_small_dataframe, staged
from sharetrail.sources.filesystem import Folder, resolve_arrow_path

FILE_COLUMNS = ("file_path", "content")
LISTING_SCHEMA = "file_path string, size_bytes bigint, modified_ns bigint"
# Typical size of a Parquet row group, the smallest unit a task can read.
ROW_GROUP_BYTES = 128 * 2**20
NON_RETRYABLE_ERRORS = (
    FileNotFoundError,
    IsADirectoryError,
    NotADirectoryError,
    PermissionError,
)

_RETRY_BACKOFF_SECONDS = (0.1, 0.5, 2.5)
# Opening a file on an object store takes about as long as parsing this much text.
_OPEN_COST_BYTES = 2**16
_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 2**23


def is_packed(path: str) -> bool:
    """Return whether a path refers to a Parquet table of packed files rather than individual files."""
    return str(path).rstrip("/").endswith(".parquet")


def read_files(
    spark: SparkSession, path: str, wanted: Column | None = None
) -> DataFrame:
    """Read individual files, or a table of packed files if the path ends in ``.parquet``.

    ``wanted`` is a filter predicate on ``file_path``. Individual files that do not match are never opened.
    """
    wanted = F.lit(True) if wanted is None else wanted
    if is_packed(path):
        packed = require_columns(spark.read.parquet(str(path)), FILE_COLUMNS, str(path))
        return ensure_parallelism(packed.select(*FILE_COLUMNS).filter(wanted))
    return read_listed(list_files(spark, path).filter(wanted), path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List a single file, or all files under a directory regardless of name, using :data:`LISTING_SCHEMA`.

    Paths are relative to the directory. Traversal is breadth-first, and each level is distributed across tasks to avoid
    skew when one subtree contains most of the files. A subdirectory deleted during listing is treated as empty.
    """
    schema = f"{LISTING_SCHEMA}, is_folder boolean"
    address = Folder(spark, path).path
    levels = [
        staged(
            map_batches(
                create_small_dataframe(spark, [("",)], "file_path string"),
                schema,
                _list,
                address,
            )
        )
    ]
    while not (subfolders := levels[-1].filter("is_folder")).isEmpty():
        partitioned = subfolders.select("file_path").repartition(
            get_shuffle_partitions(spark), "file_path"
        )
        levels.append(staged(map_batches(partitioned, schema, _list, address)))
    return stack(levels).filter("NOT is_folder").drop("is_folder")


def read_listed(listing: DataFrame, path: str) -> DataFrame:
    """Read the files that :func:`list_files` found at ``path`` as UTF-8. Unreadable files have null ``content``."""
    address = Folder(listing.sparkSession, path).path
    files = map_batches(
        repartition_by_size(listing, "file_path"),
        "file_path string, content binary",
        _read,
        address,
    )
    return files.withColumn(
        "content", F.make_valid_utf8(F.col("content").cast("string"))
    )


def unpack_files(files: DataFrame, path: str) -> DataFrame:
    """Extract packed files to a directory and return their new ``file_path``, ``size_bytes`` and ``packed_path``.

    Each task attempt generates unique file names, so orphaned files from failed attempts are never listed.
    """
    schema = "file_path string, size_bytes bigint, packed_path string"
    address = Folder(files.sparkSession, path).path
    return staged(map_batches(files.select(*FILE_COLUMNS), schema, _unpack, address))


def ensure_parallelism(files: DataFrame) -> DataFrame:
    """Repartition files across all cores if the scan would leave most cores idle. Otherwise return them unchanged."""
    cores = files.sparkSession.sparkContext.defaultParallelism
    size = files._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        files
        if size >= cores * ROW_GROUP_BYTES or _is_scan_balanced(files, cores / 2)
        else files.repartition(cores)
    )


def repartition_by_size(parts: DataFrame, *keys: str) -> DataFrame:
    """Repartition files or file splits so that each partition has about the same total ``size_bytes``.

    Targets one partition per core, or more if ``spark.sql.files.maxPartitionBytes`` requires it. Splits are sorted by
    descending size and bucketed evenly by cumulative size, so a partition deviates from the target by at most the size
    of one of its splits.
    """
    spark = parts.sparkSession
    weight = F.coalesce("size_bytes", F.lit(0)) + _OPEN_COST_BYTES
    order_by = [F.desc("size_bytes"), *map(F.col, keys)]
    with_totals = with_running_totals(
        parts.withColumn("_line", F.lit(0)), ["_line"], order_by, {"weight": weight}
    )
    (total,) = with_totals.select("total_weight").first() or (1,)
    max_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    num_tasks = max(
        math.ceil(total / max_bytes),
        min(spark.sparkContext.defaultParallelism, total // _OPEN_COST_BYTES),
    )
    partition_id = F.floor(
        (F.col("running_weight") - weight / 2) / total * num_tasks
    ).cast("int")
    return with_totals.repartitionById(num_tasks, partition_id).select(parts.columns)


def with_retries[Result](read: Callable[[], Result]) -> Result:
    """Call ``read``, retrying with exponential backoff on potentially transient errors."""
    for delay in _RETRY_BACKOFF_SECONDS:
        try:
            return read()
        except NON_RETRYABLE_ERRORS:
            raise
        except OSError:
            time.sleep(delay)
    return read()


def locate(address: str) -> tuple[fs.FileSystem, str, fs.FileInfo]:
    """Resolve a URI within a task to its file system, the base directory for listed paths, and its file info."""
    filesystem, path = resolve_arrow_path(address)
    file_info = with_retries(partial(filesystem.get_file_info, path))
    return filesystem, posixpath.dirname(path) if file_info.is_file else path, file_info


def _is_scan_balanced(files: DataFrame, cores: float) -> bool:
    """Return whether each scan partition has at most ``1 / cores`` of the files, without reading their content."""
    partition_ids = files.select(F.spark_partition_id().alias("task"))
    if partition_ids.rdd.getNumPartitions() < cores:
        return False
    total, max_count = (
        partition_ids.groupBy("task")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    return not total or total >= max_count * cores


def _list(batches: Batches, address: str) -> Columns:
    filesystem, root, file_info = locate(address)
    for folder in chain.from_iterable(
        batch["file_path"].to_pylist() for batch in batches
    ):
        selector = fs.FileSelector(
            posixpath.join(root, folder), allow_not_found=bool(folder)
        )
        listing = (
            [file_info]
            if file_info.is_file
            else with_retries(partial(filesystem.get_file_info, selector))
        )
        for entries in batched(listing, _NAMES_PER_BATCH):
            yield (
                [entry.path.removeprefix(root).lstrip("/") for entry in entries],
                [entry.size for entry in entries],
                [entry.mtime_ns for entry in entries],
                [entry.type == fs.FileType.Directory for entry in entries],
            )


def _read(batches: Batches, address: str) -> Columns:
    filesystem, root, _ = locate(address)
    contents, buffered_bytes = {}, 0
    for name in chain.from_iterable(
        batch["file_path"].to_pylist() for batch in batches
    ):
        try:
            contents[name] = with_retries(
                partial(_read_bytes, filesystem, posixpath.join(root, name))
            )
        except NON_RETRYABLE_ERRORS:
            contents[name] = None
        if (
            buffered_bytes := buffered_bytes + len(contents[name] or b"")
        ) >= _BYTES_PER_BATCH:
            yield list(contents), list(contents.values())
            contents, buffered_bytes = {}, 0
    yield list(contents), list(contents.values())


def _unpack(batches: Batches, address: str) -> Columns:
    filesystem, root = resolve_arrow_path(address)
    for batch in batches:
        for packed_path, content in zip(
            batch["file_path"].to_pylist(), batch["content"], strict=True
        ):
            name = uuid.uuid4().hex
            with filesystem.open_output_stream(
                posixpath.join(root, name), compression=None
            ) as stream:
                size = stream.write(content.as_buffer())
            yield [name], [size], [packed_path]


def _read_bytes(system: fs.FileSystem, path: str) -> bytes:
    with system.open_input_stream(path, compression=None) as stream:
        return stream.read()
