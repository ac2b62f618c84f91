"""Test distributed union-find against a brute-force connected components search."""

from itertools import pairwise
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sharetrail.llm import union_find
from sharetrail.llm.tasks import iter_groups
from sharetrail.llm.union_find import find_component_roots
from sharetrail.operators.batches import map_batches
from sharetrail.runtime import create_small_dataframe
from tests.helpers import assert_rows_equal, configured
from tests.llm.brute_force import find_connected_components
from tests.llm.samples import MULTI_PARTITION_CONF


def test_resolves_long_chains_hubs_and_self_loops_across_partitions(spark):
    rng = Random(0)
    edges = [*pairwise(range(-300, 0)), *pairwise(rng.sample(range(500), 500))]
    edges += [(5000, neighbor) for neighbor in range(4000, 6000)]
    edges += [
        (rng.randrange(7000, 7400), rng.randrange(7000, 7400)) for _ in range(250)
    ] * 2
    with configured(spark, MULTI_PARTITION_CONF):
        roots_df = find_component_roots(
            create_small_dataframe(
                spark, [*edges, (9999, 9999)], "node bigint, other bigint"
            )
        )
        assert_rows_equal(
            roots_df,
            find_connected_components((a, b) for a, b in edges if a != b).items(),
        )


def test_hub_node_and_duplicate_edges_do_not_skew_partitions(spark, monkeypatch):
    max_partition_sizes = []

    def map_batches_spy(df, *args):
        max_partition_sizes.append(
            df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
        return map_batches(df, *args)

    monkeypatch.setattr(union_find, "map_batches", map_batches_spy)
    edges_df = spark.range(200_000).selectExpr(
        "500000L AS node", "least(id, 100000) AS other"
    )
    with configured(spark, MULTI_PARTITION_CONF):
        assert_rows_equal(
            find_component_roots(edges_df).groupBy("root").count(), [(0, 100_002)]
        )
    assert max(max_partition_sizes) < 22_000


@settings(derandomize=True, database=None)
@given(st.lists(st.integers(-2, 3)).map(sorted), st.integers(1, 5))
def test_iter_groups_preserves_groups_across_batch_boundaries(keys, batch_size):
    batches = (
        pa.record_batch({"key": keys[start : start + batch_size]})
        for start in range(0, len(keys), batch_size)
    )
    groups = [group["key"].to_pylist() for group in iter_groups(batches, "key")]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]
