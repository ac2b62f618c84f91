"""Tests for the digest index: deduplication, persistence and joins that never shuffle the index."""

import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sharetrail.llm.digest_index import DigestIndex, text_digest
from tests.helpers import assert_rows_equal, configured, get_final_plan
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    MULTI_PARTITION_CONF,
    make_documents_df,
    id_order,
)

DECISION_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "it's an index")


def test_edge_case_rows(spark, odd_docs, folder):
    digests = [
        (doc_id, hashlib.sha256((text or "").encode().lower()).digest())
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    groups = {
        digest: [doc_id for doc_id, other_digest in digests if other_digest == digest]
        for _, digest in digests
    }
    keep_ids = {digest: max(ids, key=id_order) for digest, ids in groups.items()}
    expected = [
        (
            doc_id,
            keep_ids[digest],
            len(groups[digest]),
            doc_id == keep_ids[digest],
            digest,
        )
        for doc_id, digest in digests
    ]
    assert_rows_equal(
        DigestIndex(spark, folder).add(odd_docs).select(*DECISION_COLUMNS, "digest"),
        expected,
    )


def test_empty_input(spark, no_docs, folder):
    index = DigestIndex(spark, folder)
    assert index.add(no_docs).isEmpty() and index.entries().isEmpty()


def test_case_folds_ascii_only_and_keeps_one_row_on_ties(spark, folder):
    rows = [
        (1, "É"),
        (2, "é"),
        (3, "a b"),
        (4, "a  b"),
        (5, "same", "y"),
        (5, "same", "x"),
    ]
    rows += [(None, "A B"), (1, "other")]
    deduplicated_df = (
        DigestIndex(spark, folder).admit(make_documents_df(spark, rows)).drop("source")
    )
    assert_rows_equal(
        deduplicated_df,
        [(*row, None) for row in rows[:4]] + [(5, "same", "x"), (1, "other", None)],
    )


def test_deduplicates_across_batches_and_sessions_idempotently(spark, folder):
    DigestIndex(spark, folder, buckets=3).add(
        make_documents_df(spark, [(1, "old"), (2, "OLD"), (3, "alone")])
    )
    session = spark.newSession()
    index = DigestIndex(session, folder)
    for _ in range(2):
        decisions_df = index.add(
            make_documents_df(session, [(7, "Old"), (8, "new"), (9, "new")])
        )
        assert_rows_equal(
            decisions_df.select(*DECISION_COLUMNS),
            [(7, 2, 1, False), (8, 9, 2, False), (9, 9, 2, True)],
        )
        assert_rows_equal(index.entries().select("keep_id"), [(2,), (3,), (9,)])
    assert_rows_equal(
        index.copy_to(f"{folder} copy", buckets=1).entries(), index.entries()
    )
    assert len(list(Path(f"{folder} copy").rglob("part-*.parquet"))) == 1
    with pytest.raises(ValueError, match="3 buckets"):
        DigestIndex(spark, folder, buckets=4)


def test_index_is_bucketed_sorted_and_joined_without_shuffle(spark, folder):
    docs_df = make_documents_df(spark, [(doc_id, str(doc_id)) for doc_id in range(300)])
    index = DigestIndex(spark, folder, buckets=4)
    index.add(docs_df.filter("doc_id < 200"))
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in Path(folder).rglob("part-*.parquet")
    ]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    unmatched_df = index.unknown(
        docs_df.select(text_digest(F.col("text")).alias("digest"))
    )
    assert len(unmatched_df.collect()) == 100
    plan = get_final_plan(unmatched_df)
    assert (
        "SortMergeJoin" in plan
        and "LeftAnti" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_overlapping_batches_produce_no_duplicates(spark, folder):
    index = DigestIndex(spark, folder)
    first_batch_df = make_documents_df(spark, [(1, "a"), (2, "b")])
    assert_rows_equal(index.admit(first_batch_df).select("doc_id"), [(1,), (2,)])
    assert_rows_equal(
        index.admit(make_documents_df(spark, [(2, "b"), (3, "c")])).select("doc_id"),
        [(3,)],
    )
    assert index.admit(first_batch_df, batch="crawled again").isEmpty()


def test_anti_join_drops_texts_seen_in_earlier_sub_batches(spark, folder, monkeypatch):
    index, row_counts = DigestIndex(spark, folder), []

    def anti_join_spy(df, anti_join=index.unknown):
        row_counts.append((df.count(), anti_join(df).count()))
        return anti_join(df)

    monkeypatch.setattr(index, "unknown", anti_join_spy)
    decisions_df = index.add(
        make_documents_df(spark, [(doc_id, str(doc_id % 40)) for doc_id in range(90)]),
        instalments=3,
    )
    assert row_counts == [(30, 30), (30, 10), (30, 0)]
    assert_rows_equal(decisions_df.filter("kept").select("doc_id"), zip(range(50, 90)))


@pytest.mark.parametrize(
    ("settings", "shuffles"),
    [({}, 0), (MULTI_PARTITION_CONF, 2)],
    ids=["few verdicts", "many verdicts"],
)
def test_admit_shuffles_texts_at_most_once(spark, folder, settings, shuffles):
    docs_df = make_documents_df(
        spark, [(doc_id, str(doc_id % 40)) for doc_id in range(90)]
    )
    with configured(spark, settings):
        deduplicated_df = DigestIndex(spark, folder).admit(docs_df)
        assert len(deduplicated_df.collect()) == 40
    assert (
        get_final_plan(deduplicated_df).count("Exchange hashpartitioning") == shuffles
    ), "one for texts and one for verdicts"
