"""Tests for the prefix trie against a dictionary of all prefixes, using synthetic chat turns."""

import hashlib
from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sharetrail.llm import prefix_trie, queries
from sharetrail.llm.perfect_hash import PerfectHash
from sharetrail.llm.prefix_trie import PrefixTrie, build_prefix_trie
from sharetrail.operators.batches import map_batches
from sharetrail.runtime import create_small_dataframe
from tests.helpers import assert_rows_equal, configured
from tests.llm.samples import MULTI_PARTITION_CONF

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_bytes",
    "ends_sha256",
)


def build_reference_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    rows = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        saved_bytes = sum(
            (len(ids_by_prefix[other]) - 1) * len(other[-1][1].encode())
            for other in subtree
            if other
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        counts = (
            len(ids),
            parents.count(prefix),
            len(set(subtree) - set(parents)),
            saved_bytes,
        )
        digest = (
            hashlib.sha256(terminal_ids.encode()).hexdigest() if terminal_ids else None
        )
        rows.append(
            (
                ids[0],
                len(prefix),
                ids_by_prefix[prefix[:-1]][0] if prefix else None,
                *counts,
                digest,
            )
        )
    return rows


def assert_trie(trie: PrefixTrie, conversations: dict[int, list[tuple]]) -> None:
    assert_rows_equal(
        trie.nodes.join(trie.ending_hashes(), "node", "left").select(*NODE_COLUMNS),
        build_reference_trie(conversations),
    )


@settings(deadline=None, derandomize=True, database=None)
@given(st.integers(0, 3000), st.sampled_from([1, 2**32, 2**64, 3**70]))
def test_perfect_hash_is_minimal_and_unknown_keys_have_no_slot(count, step):
    digests = pa.array(
        [(i * step).to_bytes(16) for i in range(count + 200)], pa.binary()
    )
    table = PerfectHash(digests[:count])
    slots = table.slots(digests)
    assert slots[table.order].tolist() == list(range(count)) and set(slots[count:]) == {
        -1
    }


def test_perfect_hash_rejects_duplicate_digests():
    with pytest.raises(ValueError, match="two different"):
        PerfectHash(pa.array([bytes(16)] * 2))


def test_edge_case_rows(spark):
    long_text = "é" * 2_000_000
    conflicting_columns = ("node", "depth", "row", "content", "shard", "ends", "a.b c")
    rows = [
        (1, 5, "bot", long_text),
        (1, None, None, "hi"),
        (2, 0, "", "hi"),
        (2, 1, "bot", long_text),
        (None, 0, "me", "lost"),
    ]
    rows += [
        (3, 1, "me", None),
        (3, 1, "me", None),
        (-4, 9, "me", ""),
        (5, 0, "a", "b:c"),
        (2**63 - 1, 0, "a:b", "c"),
    ]
    turns = create_small_dataframe(spark, rows, SCHEMA).withColumns(
        {name: F.lit(name) for name in conflicting_columns}
    )
    conv_ids_df = create_small_dataframe(
        spark, [(1,), (7,), (7,), (None,)], "conv_id bigint"
    )
    expected = {
        3: [("me", "")] * 2,
        -4: [("me", "")],
        5: [("a", "b:c")],
        2**63 - 1: [("a:b", "c")],
        7: [],
    }
    assert_trie(
        build_prefix_trie(turns, conv_ids_df),
        expected | dict.fromkeys([1, 2], [("", "hi"), ("bot", long_text)]),
    )


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [(1, 0, "me", text) for text in "abcd"] + [
        (2, 0, "me", text) for text in "dbca"
    ]
    nodes = build_prefix_trie(create_small_dataframe(spark, rows, SCHEMA)).nodes
    assert_rows_equal(
        nodes.select("depth", "n_convs"), [(depth, 2) for depth in range(5)]
    )


def test_job_lists_conversation_prefixes_from_data_directory(spark, tmp_path):
    rows = [(1, 0, "me", "hello"), (1, 1, "bot", "hi"), (2, 0, "me", "hello")]
    create_small_dataframe(spark, rows, SCHEMA).write.parquet(
        f"{tmp_path}/conversations.parquet"
    )
    prefixes_df = queries.conversation_openings(spark, str(tmp_path))
    assert_rows_equal(
        prefixes_df.select("depth", "n_convs", "saved_bytes"),
        [(0, 2, 5), (1, 2, 5), (2, 1, 0)],
    )


def test_empty_input(spark):
    assert_trie(build_prefix_trie(create_small_dataframe(spark, [], SCHEMA)), {})


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_turns": 40, "stretch_turns": 3}],
    ids=["whole", "in stretches"],
)
def test_trie_is_independent_of_shard_and_chunk_sizes(spark, sizes):
    rng = Random(0)
    turns = [("me", "hello"), ("bot", "hello"), ("me", "ok")]
    expected = {
        i * 37: rng.choices(turns, [12, 1, 1], k=rng.randint(1, 14)) for i in range(250)
    }
    rows = [
        (conv_id, pos, *turn)
        for conv_id, conv_turns in expected.items()
        for pos, turn in enumerate(conv_turns)
    ]
    with configured(spark, MULTI_PARTITION_CONF):
        assert_trie(
            build_prefix_trie(
                create_small_dataframe(spark, rng.sample(rows, len(rows)), SCHEMA),
                **sizes,
            ),
            expected,
        )


def test_common_prefix_and_long_conversation_do_not_cause_partition_skew(
    spark, monkeypatch
):
    max_partition_fractions = []

    def map_batches_spy(df, *args):
        sizes = [
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        max_partition_fractions.append(max(sizes) / sum(sizes))
        return map_batches(df, *args)

    monkeypatch.setattr(prefix_trie, "map_batches", map_batches_spy)
    turns = spark.range(9000).selectExpr(
        "id * (id % 2) AS conv_id", "id AS turn", "'me' AS role", "'hi' AS text"
    )
    with configured(
        spark, MULTI_PARTITION_CONF | {"spark.sql.shuffle.partitions": "10"}
    ):
        top_nodes_df = (
            build_prefix_trie(turns, stretch_turns=64)
            .nodes.filter("depth <= 1")
            .select(*NODE_COLUMNS[1:-1])
        )
        assert_rows_equal(
            top_nodes_df, [(0, None, 4501, 1, 1, 9000), (1, 0, 4501, 1, 1, 9000)]
        )
    assert max(max_partition_fractions) < 0.2
