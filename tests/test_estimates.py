"""Tests that sketch and sample estimates stay within their stated error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sharetrail.analytics import panels, sketches
from sharetrail.plans import market, outreach, studies
from tests.helpers import assert_rows_equal, make_event, run_reference_sql, month


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def generate_skewed_sales(spark, num_rows: int):
    """Generate sales split evenly between one hot account, accounts of varying size, and single-row accounts."""
    row_id = F.col("id")
    skewed_key = F.concat(F.lit("sized-"), F.floor(F.pow(3000, row_id / num_rows)))
    account = (
        F.when(row_id % 3 == 0, "chain")
        .when(row_id % 3 == 1, skewed_key)
        .otherwise(row_id.cast("string"))
    )
    product = F.lit("P").alias("product_name")
    sale_date = F.lit(month(1)).alias("date")
    return spark.range(num_rows).select(account.alias("acct_id"), product, sale_date)


def test_approx_buyer_counts_are_within_tolerance(spark, data):
    sales = run_reference_sql(data, "clean_sales").df().dropna(subset="acct_id")
    sales_by_period = pd.concat(
        sales.assign(period=sales.date.dt.strftime(fmt))
        for fmt in ("%Y-%m", "%Y", "all")
    )
    exact = sales_by_period.groupby(["product_name", "period"]).acct_id.agg(
        ["size", "nunique"]
    )
    rows = market.approx_buyer_counts(spark, data).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*key, count) for key, count in exact["size"].items()],
    )
    assert all(
        is_close_count(row.buyer_estimate, exact["nunique"][row[:2]]) for row in rows
    )


def test_high_cardinality_buyer_counts_are_accurate_regardless_of_order_and_duplicates(
    spark,
):
    sales_df = generate_skewed_sales(spark, 300_000)
    variants = [
        sales_df,
        sales_df.coalesce(1),
        sales_df.union(sales_df).orderBy(F.xxhash64("acct_id")).coalesce(1),
    ]
    estimates = {
        row.buyer_estimate
        for df in variants
        for row in sketches.estimate_distinct_buyers(df).collect()
    }
    assert len(estimates) == 1 and is_close_count(
        estimates.pop(), sales_df.distinct().count()
    )


def test_approx_contact_reach_is_within_tolerance(spark, data):
    contacts = run_reference_sql(data, "contacts").df()
    rows = outreach.approx_contact_reach(spark, data).orderBy("date").collect()
    calendar = (
        pd.date_range(contacts.month.min(), contacts.month.max(), freq="MS")
        if len(contacts)
        else []
    )
    assert [row[:2] for row in rows] == [
        (start.date(), (contacts.month == start).sum()) for start in calendar
    ]
    for i, row in enumerate(rows):
        for window in (1, 3, 12):
            window_contacts = contacts[
                contacts.month.isin(calendar[i + 1 - window : i + 1])
            ]
            reach = row[f"reach_{window}"]
            assert (
                reach is None
                if i + 1 < window
                else is_close_count(reach, window_contacts.acct_id.nunique())
            )


def test_reach_is_zero_in_a_window_without_events(spark, data_folder):
    reach_df = outreach.approx_contact_reach(
        spark,
        data_folder(
            crm_events=[make_event("", 1), make_event("", 1), make_event("A", 15)]
        ),
    )
    reach_by_month = {row.date: row[1:] for row in reach_df.collect()}
    expected = {
        1: (2, 1, None, None),
        3: (0, 0, 1, None),
        12: (0, 0, 0, 1),
        13: (0, 0, 0, 0),
    }
    assert {
        month_num: reach_by_month[month(month_num)] for month_num in expected
    } == expected


def test_approx_share_quantiles_are_within_rank_error(spark, data):
    monthly_sales = (
        run_reference_sql(data, "account_product_months")
        .df()
        .merge(run_reference_sql(data, "month_totals").df())
    )
    monthly_sales = monthly_sales.query("unit_sales > 0 and all_product_unit_sales > 0")
    shares = {
        (product, start.date()): np.sort(
            group.unit_sales / group.all_product_unit_sales
        )
        for (product, start), group in monthly_sales.groupby(["product_name", "date"])
    }
    rows = market.approx_share_quantiles(spark, data).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*key, len(values)) for key, values in shares.items()],
    )
    for row in rows:
        assert row.p50 <= row.p90 <= row.p99
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = math.floor((quantile - 0.005) * row.buyer_count)
            max_rank = math.ceil((quantile + 0.005) * row.buyer_count)
            assert value in shares[row[:2]][max(min_rank, 1) - 1 : max_rank]


def assert_heavy_hitters(estimates: pd.DataFrame, sales: pd.DataFrame) -> None:
    exact = sales.groupby(["product_name", "acct_id"], as_index=False).size()
    exact["total"] = exact.groupby("product_name")["size"].transform("sum")
    joined = exact.merge(estimates, how="left", validate="one_to_one")
    matched = joined.dropna()
    unmatched = joined[joined.sale_estimate.isna()]
    assert (
        len(matched) == len(estimates)
        and (matched.product_sale_count == matched.total).all()
    )
    assert (matched["size"] >= 0.0005 * matched.total).all() and (
        unmatched["size"] < 0.001 * unmatched.total
    ).all()
    assert (
        (matched.sale_estimate - matched["size"]).abs() <= 0.0005 * matched.total
    ).all()


def test_heavy_hitters_are_within_error_bounds(spark, data):
    assert_heavy_hitters(
        market.approx_heavy_accounts(spark, data).toPandas(),
        run_reference_sql(data, "clean_sales").df(),
    )


@pytest.mark.parametrize("partitions", [1, 7, 100])
def test_heavy_hitters_are_found_when_accounts_exceed_sketch_capacity(
    spark, partitions
):
    sales_df = (
        generate_skewed_sales(spark, 600_000).drop("date").repartition(partitions)
    )
    assert_heavy_hitters(
        sketches.find_heavy_hitter_accounts(sales_df).toPandas(),
        sales_df.toArrow().to_pandas(),
    )


def test_panel_sample_keeps_all_rows_of_sampled_accounts(spark, data):
    all_rows = run_reference_sql(data, "account_features").fetchall()
    sample = studies.account_panel_sample(spark, data).collect()
    sampled_ids = {row.acct_id for row in sample}
    num_accounts = len({row[0] for row in all_rows})
    assert abs(len(sampled_ids) - 0.1 * num_accounts) <= 1 + 1.5 * math.sqrt(
        num_accounts
    )
    assert_rows_equal(sample, [row for row in all_rows if row[0] in sampled_ids])


def test_sample_membership_is_independent_of_other_accounts(spark):
    accounts_df = spark.range(2000).select(
        "id", F.col("id").cast("string").alias("acct_id")
    )
    subset_sample_df = panels.sample_accounts(
        accounts_df.where("id >= 1000").repartition(3)
    )
    assert_rows_equal(
        subset_sample_df,
        [
            row
            for row in panels.sample_accounts(accounts_df).collect()
            if row.id >= 1000
        ],
    )


def test_rate_gap_and_std_error_match_account_level_bootstrap(spark, data):
    features = run_reference_sql(data, "account_features").df()
    contacted = features.sum_events > 0
    purchased = features.unit_sales > 0
    flags = pd.concat(
        [contacted, contacted & purchased, ~contacted, ~contacted & purchased], axis=1
    )
    rows = studies.contact_gap_bootstrap(spark, data).collect()
    counts_by_year = {}
    for year, group in flags.groupby(features.date.dt.year):
        counts = group.groupby(features.acct_id).sum().to_numpy()
        if counts[:, 0].any() and counts[:, 2].any():
            counts_by_year[year] = counts
    assert sorted(row.sales_year for row in rows) == sorted(counts_by_year)
    for row in rows:
        counts = counts_by_year[row.sales_year]
        replicates = counts[
            np.random.default_rng(5).integers(len(counts), size=(2000, len(counts)))
        ].sum(axis=1)
        totals = np.vstack(
            [
                counts.sum(axis=0),
                replicates[(replicates[:, 0] > 0) & (replicates[:, 2] > 0)],
            ]
        )
        gaps = totals[:, 1] / totals[:, 0] - totals[:, 3] / totals[:, 2]
        assert (row.account_count, row.rate_gap) == (
            len(counts),
            pytest.approx(gaps[0]),
        )
        assert row.std_error == pytest.approx(gaps[1:].std(), rel=0.12)
    assert sorted(studies.contact_gap_bootstrap(spark, data).collect()) == sorted(rows)
