"""Tests for partitioning raw files by size and retrying transient read errors without data loss. Errors are simulated."""

import errno
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sharetrail.sources import files
from sharetrail.sources.files import repartition_by_size, list_files, read_files
from tests.helpers import assert_rows_equal, configured, write_files


def get_bytes_per_partition(df, size_col) -> list[int]:
    return [
        total
        for _, total in df.groupBy(F.spark_partition_id())
        .agg(F.sum(size_col))
        .collect()
    ]


def test_skewed_file_sizes_produce_balanced_partitions(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    contents = {
        f"{i}.json": "x" * (3_000_000 if i % 8 == 0 else 500_000)
        for i in range(8 * cores)
    }
    partition_sizes = get_bytes_per_partition(
        read_files(spark, str(write_files(tmp_path, contents))), F.length("content")
    )
    assert len(partition_sizes) == cores and sum(partition_sizes) == sum(
        map(len, contents.values())
    )
    assert max(partition_sizes) <= sum(partition_sizes) / cores + 3_000_000


def test_partition_count_scales_with_bytes_and_oversized_file_is_isolated(spark):
    size_expr = "IF(id = 0, 900000000, 20000000 DIV (id % 200 + 1)) AS size_bytes"
    listing_df = spark.range(20_000).selectExpr(
        "CAST(id AS STRING) AS file_path", size_expr
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "256m"}):
        *other_sizes, max_size = sorted(
            get_bytes_per_partition(
                repartition_by_size(listing_df, "file_path"), "size_bytes"
            )
        )
    assert (
        max_size == 900_000_000
        and len(other_sizes) > 40
        and max(other_sizes) < 1.1 * 2**28
    )


def test_skewed_directory_tree_is_listed_in_parallel(spark, tmp_path):
    contents = {f"exports/2021/day-{i % 40}/{i}.csv": "x" for i in range(200)} | {
        "top.csv": "x"
    }
    listing_df = list_files(spark, str(write_files(tmp_path, contents)))
    assert_rows_equal(
        listing_df.select("file_path", "size_bytes"), [(name, 1) for name in contents]
    )
    counts_by_task = (
        listing_df.select(F.input_file_name().alias("part"))
        .groupBy("part")
        .count()
        .collect()
    )
    assert max(count for _, count in counts_by_task) < len(contents) / 3


def make_flaky_reader(marker_dir: Path, num_failures: int):
    """Return a reader that times out `num_failures` times per file. Marker files count attempts across processes."""
    original_read = files._read_bytes

    def read_or_fail(filesystem, path: str) -> bytes:
        with open(marker_dir / Path(path).name, "ab") as marker_file:
            if marker_file.write(b".") and marker_file.tell() <= num_failures:
                raise OSError(errno.ETIMEDOUT, "timed out for the test")
        return original_read(filesystem, path)

    def read_batches(batches, address):
        files._read_bytes = read_or_fail
        try:
            yield from files._read(batches, address)
        finally:
            files._read_bytes = original_read

    return read_batches


@pytest.mark.parametrize("times", [2, 1000], ids=["passing", "lasting"])
def test_timeout_is_retried_and_never_treated_as_unreadable_file(
    spark, tmp_path, monkeypatch, times
):
    contents = {"a.json": "first", "b.json": "second"}
    monkeypatch.setattr(files, "_read", make_flaky_reader(tmp_path, times))
    files_df = read_files(spark, str(write_files(tmp_path / "inbox", contents)))
    if times == 2:
        assert_rows_equal(files_df, contents.items())
    else:
        with pytest.raises(Exception, match="timed out for the test"):
            files_df.collect()
