"""Test that small incremental updates avoid rewriting old parts and re-aggregating stored sums."""

import math
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sharetrail.incremental.history import SalesHistory
from sharetrail.incremental.market import MarketTotals
from sharetrail.incremental.tables import MaintainedAccountTable
from sharetrail.operators.features import MARKET_SHARE, build_histories
from sharetrail.operators.monthly import combine_sums
from sharetrail.plans.inputs import Inputs
from sharetrail.runtime import create_small_dataframe
from sharetrail.settings import DEFAULT_SETTINGS
from sharetrail.sources import store as store_module
from sharetrail.sources.compaction import count_retained_parts
from sharetrail.sources.store import Store
from tests.helpers import (
    assert_rows_equal,
    record,
    make_sales_file,
    stopping_at_version,
    written_plans,
)

SUMS_SCHEMA = "acct_id string, month int, unit_sales bigint"
INITIAL_SUMS = [
    (account, month, month % 7)
    for account in ("A", "B", None)
    for month in range(600, 612)
]


@given(st.lists(st.integers(0, 2**40), min_size=2, max_size=20), st.booleans())
def test_compacts_at_least_two_parts_and_retains_only_parts_larger_than_all_newer_combined(
    sizes, upserted
):
    num_retained = count_retained_parts(sizes, upserted=upserted)
    assert 0 <= num_retained <= len(sizes) - 2
    assert all(sizes[i] > sum(sizes[i + 1 :]) for i in range(num_retained))


def test_upserts_are_compacted_into_base_sooner_than_appends():
    assert [
        count_retained_parts([100, 10, 10, 10], upserted=upserted)
        for upserted in (False, True)
    ] == [1, 0]


@pytest.mark.parametrize("first_load", [1, 1_000, 10**9])
def test_write_amplification_is_logarithmic_in_batch_count_for_any_initial_load(
    first_load,
):
    sizes = [first_load]
    rewritten_size = 0
    num_batches = 10_000
    for _ in range(num_batches):
        sizes.append(1)
        if len(sizes) > store_module.MAX_PARTS:
            num_retained = count_retained_parts(sizes)
            sizes[num_retained:] = [sum(sizes[num_retained:])]
            rewritten_size += sizes[-1]
    assert rewritten_size < num_batches * math.log2(num_batches)


def test_minor_compaction_preserves_deletes(spark, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    store, expected = Store(spark), {key: key for key in range(4)}
    with store.commit() as txn:
        txn.upsert(
            "t", spark.range(100_000).selectExpr("id AS key", "id AS value"), ["key"]
        )
    (base_part,) = store.latest().locations()["t"]
    for changes in ({0: None, 1: None, 2: 20}, {1: 10, -1: 5}, {-1: None, 2: 21}):
        with store.commit() as txn:
            changes_df = create_small_dataframe(
                spark, changes.items(), "key bigint, value bigint"
            )
            txn.upsert("t", changes_df, ["key"], deleted=F.isnull("value"))
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert_rows_equal(store.latest().read("t").filter("key < 4"), expected.items())
        assert store.latest().locations()["t"][:-1] == [base_part]


def test_redeliveries_are_compacted_without_rewriting_initial_load(
    spark, data_folder, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    history = SalesHistory(Store(spark), Inputs(spark, data_folder()).dictionary)
    full_year_json = make_sales_file(
        *(record(number=month_num, units=100) for month_num in range(1, 13))
    )
    base_parts = set()
    for delivery_id in range(3):
        files = [
            (delivery_id, "open.json", make_sales_file(record(units=delivery_id))),
            (0, "year.json", full_year_json),
        ]
        history.ingest(
            create_small_dataframe(
                spark, files, "delivery_id bigint, file_path string, content string"
            )
        )
        base_parts.add(history.store.latest().locations()["records"][0])
    assert len(base_parts) == 1
    assert_rows_equal(
        history.sales().groupBy("unit_sales").count(), [(100, 12), (2, 1)]
    )
    assert_rows_equal(
        history.store.latest().read("records").select("unit_sales").distinct(),
        [(100,), (0,), (2,)],
    )


@pytest.fixture
def shares(spark):
    table = MaintainedAccountTable(Store(spark), MARKET_SHARE)
    table.merge(create_small_dataframe(spark, INITIAL_SUMS, SUMS_SCHEMA), "feed")
    return table


def assert_matches_full_rebuild(
    table: MaintainedAccountTable, sums: list[tuple]
) -> None:
    combined_df = combine_sums(
        create_small_dataframe(table.store.spark, sums, SUMS_SCHEMA)
    )
    assert_rows_equal(
        table.rows(), MARKET_SHARE.build(build_histories(combined_df), DEFAULT_SETTINGS)
    )


def test_merge_aggregates_only_new_sums_exactly_once(spark, shares):
    new_sums = [(None, month, 1) for month in range(598, 614)]
    with stopping_at_version(2, published=False):
        shares.merge(create_small_dataframe(spark, new_sums, SUMS_SCHEMA), "feed", 1)
    with patch.object(
        MarketTotals, "of", wraps=MarketTotals.of
    ) as totals_spy, written_plans(spark) as plans:
        for _ in range(2):
            shares.merge(
                create_small_dataframe(spark, new_sums, SUMS_SCHEMA), "feed", 1
            )
    assert [call.args[0].count() for call in totals_spy.call_args_list] == [
        len(new_sums)
    ]
    assert plans[-1].count("FileScan") == 2, "one of the stored sums and one of the new"
    assert_matches_full_rebuild(shares, INITIAL_SUMS + new_sums)


def test_totals_are_rebuilt_when_missing_and_reflect_removed_months(spark, shares):
    with shares.store.commit() as txn:
        del txn.notes[shares.name]["market"]
    new_sums = [("C", 605, -3)]
    remaining_sums = [row for row in INITIAL_SUMS if row[1] < 609]
    shares.merge(create_small_dataframe(spark, new_sums, SUMS_SCHEMA), "feed", 1)
    assert_matches_full_rebuild(shares, INITIAL_SUMS + new_sums)
    shares.reconcile(create_small_dataframe(spark, remaining_sums, SUMS_SCHEMA))
    shares.merge(create_small_dataframe(spark, new_sums, SUMS_SCHEMA), "feed", 2)
    assert_matches_full_rebuild(shares, remaining_sums + new_sums)
