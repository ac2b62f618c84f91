"""Tests for the feature table and its intermediate stages, using a dataset small enough to verify by hand."""

import csv
from datetime import date
from itertools import groupby

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sharetrail.errors import DataQualityError, MissingColumnError
from sharetrail.operators import features as operators
from sharetrail.plans import features, market
from sharetrail.plans.inputs import Inputs
from sharetrail.settings import FeatureSettings
from sharetrail.sources.store import Store
from tests.helpers import (
    assert_matches_relation,
    assert_rows_equal,
    configured,
    make_event,
    run_reference_sql,
    month,
    record,
    make_sale,
    make_sales_file,
)

# March has no sales, B never buys the focus product, C buys 0 units of it, and the other product is missing in May.
SALES = [
    make_sale("A", "q", 1, 2),
    make_sale("B", " p", 1, 8),
    make_sale("A", "q", 2, 1),
    make_sale("A", "q (old)", 2, 3),
    make_sale("B", "p.", 2, 16),
    make_sale("A", "q", 4, 5),
    make_sale("C", "q", 4, 0),
    make_sale("B", "p", 4, 20),
    make_sale("A", "q", 5, 4),
]
EVENTS = [
    ("A", "call", "2021-02-03"),
    ("A", None, "2021-2-20"),
    ("A", "visit", "2021-04-30"),
    ("A", "call", "2021-05-01"),
    ("A", "call", "2021-05-01"),
    ("A", "visit", "2021-05-31"),
    ("B", "call", "2021-01-15"),
    (None, "call", "2021-01-15"),
]
FEATURES = [
    ("A", month(2), 4, 20, 0.2, None, None, 2, None, None),
    ("A", month(3), 0, 0, None, 2.0, None, 0, None, None),
    ("A", month(4), 5, 25, 0.2, 3.0, 0.12, 1, 1.0, 1.0),
    ("A", month(5), 4, 4, 1.0, 3.0, 0.75, 3, 4 / 3, 2.0),
]


@pytest.fixture
def data(data_folder):
    return data_folder(sale_records=SALES, crm_events=EVENTS)


def test_market_share_covers_full_market_calendar(spark, data):
    assert_rows_equal(
        features.market_share(spark, data),
        [
            ("A", month(1), 2, 10, 0.2, None, None),
            *(row[:7] for row in FEATURES),
            ("C", month(1), 0, 10, 0.0, None, None),
            ("C", month(2), 0, 20, 0.0, None, None),
            ("C", month(3), 0, 0, None, 0.0, None),
            ("C", month(4), 0, 25, 0.0, 0.0, 0.0),
            ("C", month(5), 0, 4, 0.0, 0.0, 0.0),
        ],
    )


def test_legacy_denominator_is_inflated_by_duplicates_and_zeroed_by_missing_product(
    spark, data
):
    shares_df = market.market_share_compat(spark, data).where("acct_id = 'A'")
    assert_rows_equal(
        shares_df.select("date", "all_product_unit_sales", "market_share"),
        [
            (month(1), 10, 0.2),
            (month(2), 40, 0.1),
            (month(3), 0, None),
            (month(4), 25, 0.2),
            (month(5), 0, None),
        ],
    )


@pytest.mark.parametrize(
    ("compat", "totals"), [(False, [20, 0, 25, 4]), (True, [40, 0, 25, 0])]
)
def test_file_pipeline_supports_default_and_legacy_denominators(
    spark, data_folder, compat, totals
):
    files = [
        (f"{i}.json", make_sales_file(record(account, product, sale_date.month, units)))
        for i, (account, product, sale_date, units, _) in enumerate(SALES)
    ]
    crm_csv = "\n".join(
        ",".join(field or "" for field in row)
        for row in [("acct_id", "event_type", "date"), *EVENTS]
    )
    data = data_folder(sales_files=files, crm_files=[("team.csv", crm_csv)])
    features_df = features.account_features_from_files(spark, data, compat=compat)
    expected = [
        (*row[:3], total, row[5], *row[7:])
        for row, total in zip(FEATURES, totals, strict=True)
    ]
    assert_rows_equal(features_df.drop("market_share", "lagged_market_share"), expected)


def test_crm_activity_covers_date_range_of_each_account(spark, data):
    activity_df = operators.crm_activity(Inputs(spark, data).events)
    assert_rows_equal(
        activity_df,
        [*(row[:2] + row[7:] for row in FEATURES), ("B", month(1), 1, None, None)],
    )


def test_windows_are_applied_before_the_join(spark, data):
    assert_rows_equal(features.account_features(spark, data), FEATURES)


@pytest.mark.parametrize(
    "settings",
    [
        FeatureSettings("Plimsorin", 1, 2, [1.5]),
        FeatureSettings("Quandrivex", 4, 1, [0.5, -1, 2, 0, 3]),
        FeatureSettings("Drozzafen", 13, 20, range(15)),
    ],
)
def test_features_with_custom_settings_match_pandas_rolling_windows(
    spark, awkward_data, settings
):
    shares = (
        run_reference_sql(awkward_data, "market_share_all_products")
        .df()
        .sort_values("date")
    )
    shares = shares[shares.product_name == settings.focus_product]
    units_by_account = shares.groupby("acct_id").unit_sales
    shares["mean_units"] = units_by_account.transform(
        lambda s: s.rolling(settings.sales_window).mean()
    )
    counts = (
        run_reference_sql(awkward_data, "gapless_event_counts").df().sort_values("date")
    )
    events_by_account = counts.groupby("acct_id").sum_events
    weights = settings.event_weights
    counts["mean_events"] = events_by_account.transform(
        lambda s: s.rolling(settings.events_window).mean()
    )
    counts["weighted"] = sum(
        events_by_account.shift(lag) * weight
        for lag, weight in enumerate(reversed(weights))
    )
    joined = shares.merge(counts, on=["acct_id", "date"])[
        ["acct_id", "date", "mean_units", "mean_events", "weighted"]
    ]
    expected = [
        (
            account,
            start.date(),
            *(None if pd.isna(value) else value for value in values),
        )
        for account, start, *values in joined.itertuples(index=False)
    ]
    actual_df = Inputs(spark, awkward_data).features(settings)
    assert expected
    assert_rows_equal(
        actual_df.select(
            "acct_id",
            "date",
            "lagged_unit_sales",
            "lagged_sum_events",
            actual_df.columns[-1],
        ),
        expected,
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"sales_window": 0},
        {"sales_window": 1.5},
        {"events_window": -1},
        {"event_weights": []},
        {"event_weights": [float("nan")]},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        FeatureSettings(**wrong)


def test_results_do_not_depend_on_session_settings(spark, awkward_data):
    conf_overrides = {
        "spark.sql.session.timeZone": "Pacific/Apia",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.caseSensitive": "true",
        "spark.sql.shuffle.partitions": "3",
    }
    with configured(spark, conf_overrides):
        assert_matches_relation(
            features.account_features(spark, awkward_data),
            run_reference_sql(awkward_data, "account_features"),
        )
        assert_matches_relation(
            features.load_sales(spark, awkward_data),
            run_reference_sql(awkward_data, "load_sales"),
        )
        assert_matches_relation(
            features.crm_activity(spark, awkward_data),
            run_reference_sql(awkward_data, "crm_activity"),
        )


def test_outlier_dates_extend_calendar_across_centuries(spark, data_folder):
    records = [
        make_sale("A", "q", 1, 2),
        ("A", "q", date(1, 1, 1), 5, None),
        (None, "p", date(9999, 12, 31), 1, None),
    ]
    data = data_folder(
        sale_records=records, crm_events=[("A", "call", "0001-1-1"), make_event("A", 1)]
    )
    summary_df = features.account_features(spark, data).agg(
        F.count("*"), F.sum("unit_sales"), F.min("date")
    )
    assert_rows_equal(summary_df, [(2020 * 12 + 1, 7, date(1, 1, 1))])


def test_invalid_rows_are_quarantined_with_reason(spark, data_folder, tmp_path):
    data = data_folder(
        sale_records=[
            *SALES,
            make_sale("A", "Q", 1, 9),
            make_sale("A", None, 1, 9),
            ("A", "q", None, 9, None),
        ],
        crm_events=[
            *EVENTS,
            ("A", "call", "2021-02-30"),
            ("A", "call", "2021-01-05 10:00"),
            ("A", "call", None),
        ],
    )
    assert_rows_equal(
        features.account_features(spark, data, output_dir=tmp_path / "out"), FEATURES
    )
    assert_rows_equal(
        Store(spark, tmp_path / "out")
        .latest()
        .read("quarantine")
        .select("source", "reason", "value"),
        [
            ("sales", "unknown_name", "Q"),
            ("sales", "unknown_name", None),
            ("sales", "undated", None),
            ("events", "no_account", None),
            ("events", "date_no_such_day", "2021-02-30"),
            ("events", "date_bad_format", "2021-01-05 10:00"),
            ("events", "date_missing", None),
        ],
    )


@pytest.mark.parametrize(
    ("bad_sales", "bad_events", "named"),
    [
        ([make_sale("A", "zzz", 1, 1)], [], "zzz"),
        ([make_sale("A", "Quandrivex", 1, 1)], [], "Quandrivex"),
        ([], [("A", "call", "2021-02-30")], "2021-02-30"),
    ],
)
def test_strict_mode_reports_invalid_value_and_publishes_nothing(
    spark, data_folder, tmp_path, bad_sales, bad_events, named
):
    data = data_folder(sale_records=SALES + bad_sales, crm_events=EVENTS + bad_events)
    with pytest.raises(DataQualityError, match=named):
        features.account_features(spark, data, output_dir=tmp_path / "out", strict=True)
    assert Store(spark, tmp_path / "out").latest().version == 0


def test_strict_mode_tolerates_events_without_an_account(spark, data):
    assert_rows_equal(features.account_features(spark, data, strict=True), FEATURES)


def test_rerun_replaces_output(spark, data, data_folder, tmp_path):
    features.month_totals(spark, data, output_dir=tmp_path / "out")
    features.month_totals(
        spark,
        data_folder(sale_records=[make_sale(None, "p", 9, -2)]),
        output_dir=tmp_path / "out",
    )
    assert_rows_equal(
        Store(spark, tmp_path / "out").latest().read("month_totals"), [(month(9), -2)]
    )


def test_export_keeps_account_rows_contiguous_and_sorted_by_date(
    spark, awkward_data, tmp_path
):
    small_files_conf = {
        "spark.sql.files.maxRecordsPerFile": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, small_files_conf):
        features.export_sorted_features(
            spark, awkward_data, output_dir=tmp_path / "out"
        )
    expected = run_reference_sql(awkward_data, "account_features")
    account_dates = []
    for path in (tmp_path / "out").rglob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == expected.columns
        account_dates += [
            (account, [row[1] for row in group])
            for account, group in groupby(rows, key=lambda row: row[0])
        ]
    assert sorted(account_dates) == sorted(
        expected.aggregate("acct_id, list(date::VARCHAR ORDER BY date)").fetchall()
    )


def test_missing_column_check_reports_name_and_is_case_sensitive(spark, data, tmp_path):
    inputs = Inputs(spark, data)
    with pytest.raises(MissingColumnError, match="created_at"):
        operators.market_share(inputs.sales.drop("created_at"))
    inputs.table("crm_events").withColumnRenamed("date", "Date").write.parquet(
        f"{tmp_path}/crm_events.parquet"
    )
    with pytest.raises(MissingColumnError, match="crm_events lacks .* date"):
        Inputs(spark, str(tmp_path)).table("crm_events")
