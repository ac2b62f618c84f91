"""Test data skipping for lookups on the clustered sales table."""

import duckdb
import pytest
from pyspark.sql import DataFrame

from sharetrail.operators.features import market_share
from sharetrail.sources.clustered import ClusteredSales
from sharetrail.sources.store import Store
from tests.helpers import assert_rows_equal

ROW_COUNT = 300_000


@pytest.fixture(scope="module")
def sales(spark):
    return spark.range(ROW_COUNT).selectExpr(
        "IF(id % 3 = 0, 'chain', CAST(id % 9001 AS STRING)) AS acct_id",
        "IF(id % 2 = 0 OR id % 3 = 0, 'Quandrivex', 'Plimsorin') AS product_name",
        "add_months(DATE '2021-01-01', CAST(id % 3 AS INT)) AS date",
        "id AS unit_sales",
        "CAST(NULL AS TIMESTAMP_NTZ) AS created_at",
    )


@pytest.fixture(scope="module")
def stored(spark, sales, tmp_path_factory):
    clustered = ClusteredSales(Store(spark, tmp_path_factory.mktemp("clustered")))
    clustered.write(sales, row_group_bytes=2**15)
    return clustered


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows read by the file scan before filtering. ``df`` must already have been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.mark.parametrize(
    ("product", "account", "share"),
    [(None, "4711", 0.03), ("Plimsorin", "4711", 0.01), ("Plimsorin", None, 0.35)],
)
def test_lookup_skips_most_row_groups(stored, sales, product, account, share):
    result_df = stored.lookup(product, account)
    assert_rows_equal(
        result_df,
        sales.filter(
            f"product_name LIKE '{product or '%'}' AND acct_id LIKE '{account or '%'}'"
        ),
    )
    assert 0 < count_scanned_rows(result_df) < share * ROW_COUNT


def test_bloom_filters_skip_row_groups_for_missing_account_within_min_max_range(stored):
    result_df = stored.lookup(account="4711 and a half")
    assert not result_df.collect() and count_scanned_rows(result_df) == 0


def test_all_row_groups_have_bloom_filters_and_hot_account_does_not_skew_files(stored):
    (table_dir,) = stored.store.latest().locations()["sales"]
    row_groups = duckdb.sql(
        f"FROM parquet_metadata('{table_dir}/*.parquet') WHERE path_in_schema = 'acct_id'"
    ).df()
    assert len(row_groups) > 100 and row_groups.bloom_filter_offset.notna().all()
    assert row_groups.groupby("file_name").num_values.sum().max() < 0.2 * ROW_COUNT


def test_single_account_market_share_matches_full_table_result(stored, sales):
    assert_rows_equal(
        stored.market_share("4711"), market_share(sales).filter("acct_id = '4711'")
    )
    assert stored.market_share("nobody").isEmpty()
