"""Tests for publishing, replacing and upserting stored tables."""

from datetime import date, datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from sharetrail.errors import ConcurrentWriteError
from sharetrail.runtime import create_small_dataframe
from sharetrail.sources import store as store_module
from sharetrail.sources.exports import Export
from sharetrail.sources.store import Store
from tests.helpers import assert_rows_equal


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


def test_csv_round_trip_is_lossless(spark, store):
    texts = [None, "", " ", " padded ", "null", "#note", "Яр", "a,b", "x" * 3_000_000]
    texts += ["\0", "\0a\0b", "\t", chr(0xFEFF)]
    texts += ['"', '""', "\\", 'a\\"b', "\n", "a\r\nb", "a\rb", "\r"]
    rows = [
        (
            text,
            -(2**63),
            1 / 3e7,
            date(1, 1, 1),
            datetime(1582, 10, 10, 1, 2, 3, 456789),
            text,
        )
        for text in texts
    ]
    rows.append((None,) * 6)
    df = create_small_dataframe(
        spark, rows, "a string, b bigint, c double, d date, e timestamp_ntz, f string"
    )
    assert sorted(
        map(tuple, store.publish({"t": df}).read("t").collect()), key=repr
    ) == sorted(rows, key=repr)


def test_failed_publish_leaves_existing_tables_unchanged(spark, store):
    store.publish({"a": spark.range(1), "b": spark.range(2)})
    failing_df = spark.range(5).selectExpr(
        "IF(id < 4, id, raise_error('stopped')) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        store.publish({"a": spark.range(7), "b": failing_df})
    assert [store.latest().read(name).count() for name in "ab"] == [1, 2]
    store.publish({"a": spark.range(7), "b": spark.range(8)})
    assert [store.latest().read(name).count() for name in "ab"] == [7, 8]


def test_replace_retains_files_and_lists_superseded_locations(spark, store):
    old_snapshot = store.publish({"t": spark.range(1)})
    unrelated_file = Path(store.path, "t", "notes.txt")
    unrelated_file.write_text("kept")
    store.publish({"t": spark.range(2)})
    assert old_snapshot.read("t").count() == 1 and unrelated_file.exists()
    assert store.superseded() == old_snapshot.locations()["t"]


def test_stale_commit_raises_concurrent_write_error(spark, store):
    with pytest.raises(ConcurrentWriteError), store.commit() as transaction:
        transaction.replace("t", spark.range(1))
        store.publish({"t": spark.range(2)})
    assert store.latest().read("t").count() == 2


def test_finds_latest_version_after_old_manifests_expire(store):
    for version in range(1, 20):
        with store.commit() as transaction:
            transaction.notes["seen"] = version
        assert (store.latest().version, store.latest().notes) == (
            version,
            {"seen": version},
        )
    Path(store.path, "_manifests", "00000001.json").unlink()
    assert store.latest().version == 19


def test_upserts_and_deletes_match_reference_dict_across_compactions(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    rng, expected = Random(0), {}
    for _ in range(8):
        changes = {rng.randrange(8): rng.choice([None, 1, 2, 3]) for _ in range(4)}
        with store.commit() as transaction:
            changes_df = create_small_dataframe(
                spark, changes.items(), "key int, value int"
            )
            transaction.upsert(
                "t", changes_df, ["key"], deleted=F.col("value").isNull()
            )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert_rows_equal(store.latest().read("t"), expected.items())
        assert len(store.latest().locations()["t"]) <= 3


def test_upsert_rejects_unkeyed_table(spark, store):
    store.publish({"t": spark.range(1)})
    with pytest.raises(
        ValueError, match="not kept by the keys id"
    ), store.commit() as transaction:
        transaction.upsert("t", spark.range(1), ["id"])


def test_store_defaults_to_shared_checkpoint_dir(spark):
    assert (
        Store(spark)
        .path.removeprefix("file:")
        .startswith(spark.conf.get("spark.checkpoint.dir"))
    )


def test_export_keeps_only_current_files_at_fixed_path(spark, tmp_path):
    export = Export(spark, tmp_path / "out")

    def read_data_lines(subdir: str) -> list[str]:
        files = (tmp_path / "out" / subdir).rglob("*.csv")
        return sorted(
            line for path in files for line in path.read_text().splitlines()[1:]
        )

    export.publish({"a": spark.range(2), "b": spark.range(1)})
    failing_df = spark.range(5).selectExpr(
        "IF(id < 4, id, raise_error('stopped')) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        export.publish({"a": spark.range(7), "b": failing_df})
    assert (read_data_lines("a"), read_data_lines("b")) == (["0", "1"], ["0"])
    export.publish({"a": spark.range(5, 6), "b": spark.range(0)})
    assert (
        read_data_lines("a"),
        read_data_lines("b"),
        read_data_lines("_earlier"),
    ) == (["5"], [], ["0", "0", "1"])


def test_export_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "a").mkdir()
    with pytest.raises(FileExistsError, match="not written by an export"):
        Export(spark, tmp_path).publish({"a": spark.range(1)})
