"""Test the daily run's fixed paths, reconciliation ledger and invalid field counts. All files are synthetic."""

import csv
from pathlib import Path

import pytest

from sharetrail.cli import main
from sharetrail.errors import DataQualityError, ReconciliationError
from sharetrail.plans import audits, features
from sharetrail.plans.inputs import Inputs
from sharetrail.settings import FeatureSettings
from sharetrail.sources import exports
from sharetrail.sources.csv_files import write_csv
from sharetrail.sources.sales_files import load_sales_files
from tests.helpers import (
    assert_rows_equal,
    make_event,
    month,
    record,
    make_sale,
    make_sales_file,
    write_files,
    written_plans,
)

SALES_JSON = make_sales_file(
    record("A", "q", 1, 2),
    record("A", "q", 1, None),
    record("A", "q", 3, 4),
    record("B", "q", 1, 8),
    record(None, "q", 1, 16),
    record(None, "p", 1, 32),
    record(None, "what", 1, 64),
    record("A", "what", 1, 128) | {"date": "2021-1-1"},
)
CRM_CSV = "acct_id,event_type,date\nA,call,2021-1-5\nA,,2021-1-5\nC,call,2021-1-5\n,call,2021-2-1\n,call,soon\nA\n"


def read_csv_rows(directory: Path) -> list[dict]:
    return [
        row
        for part in directory.rglob("*.csv")
        for row in csv.DictReader(part.read_text().splitlines())
    ]


@pytest.fixture
def data(data_folder):
    return data_folder(
        sales_files=[("a.json", SALES_JSON), ("cut.json", SALES_JSON[:-9])],
        crm_files=[("a.csv", CRM_CSV)],
    )


def test_ledger_assigns_first_matching_outcome_to_each_raw_file_record(
    spark, data_folder, tmp_path
):
    input_dir = write_files(
        tmp_path / "inbox", {"a.json": SALES_JSON, "log.csv": CRM_CSV}
    )
    paths = {
        "sales_path": input_dir,
        "crm_path": input_dir / "log.csv",
        "export_dir": tmp_path / "out",
    }
    sales = [
        ("2021-01", "in_features", 2, 2),
        ("2021-03", "not_joined", 1, 4),
        ("2021-01", "not_joined", 1, 8),
    ]
    sales += [("2021-01", "no_account", 1, 16), ("2021-01", "other_product", 1, 32)]
    sales += [("2021-01", "unknown_name", 1, 64), ("none", "no_date", 1, 128)]
    crm = [
        ("2021-01", "in_features", 2),
        ("2021-01", "not_joined", 1),
        ("2021-02", "no_account", 1),
    ]
    expected = [("sales", *row) for row in sales] + [
        ("crm", *row, None) for row in [*crm, ("none", "no_date", 2)]
    ]
    assert_rows_equal(
        features.published_run_ledger(spark, data_folder(), **paths), expected
    )
    row_counts = {
        table_dir.name: len(read_csv_rows(table_dir))
        for table_dir in (tmp_path / "out").glob("[a-z]*")
    }
    expected_counts = dict(
        sales=6, month_totals=2, market_share=6, crm_activity=2, account_features=1
    )
    assert row_counts == expected_counts | dict(quarantine=5, ledger=11, field_counts=8)


def test_run_overwrites_previous_export_unless_validation_fails(spark, data, tmp_path):
    export_dir = tmp_path / "out"
    assert (
        main(
            [
                "run",
                "account_features_from_files",
                data,
                "--export-dir",
                str(export_dir),
            ]
        )
        == 0
    )
    assert [
        row["unit_sales"] for row in read_csv_rows(export_dir / "account_features")
    ] == ["2"]
    paths_before = sorted(export_dir.rglob("*"))
    with pytest.raises(DataQualityError, match="cut.json"):
        features.published_run_ledger(spark, data, export_dir=export_dir, strict=True)
    assert sorted(export_dir.rglob("*")) == paths_before
    ledger_df = features.published_run_ledger(
        spark, data, export_dir=export_dir, settings=FeatureSettings("Plimsorin")
    )
    assert (
        not read_csv_rows(export_dir / "account_features")
        and ledger_df.filter("fate = 'in_features'").isEmpty()
    )


def test_reconciliation_fails_when_published_features_are_missing_rows(
    spark, data, monkeypatch
):
    def write_csv_dropping_features(df, path):
        write_csv(df.limit(0) if path.endswith("account_features") else df, path)

    monkeypatch.setattr(exports, "write_csv", write_csv_dropping_features)
    with pytest.raises(
        ReconciliationError,
        match="2021-01 hold 0 units and 0 events, but the ledger has 2 and 2",
    ):
        features.published_run_ledger(spark, data)


def test_load_counts_invalid_fields_in_single_scan(spark, data_folder):
    content = make_sales_file(
        record(), {"date": None, "unit_sales": "3"}, record(None) | {"date": 5}
    )
    inputs = Inputs(
        spark,
        data_folder(
            sales_files=[
                ("a.json", content),
                ("b.json", make_sales_file()),
                ("c.json", ""),
            ]
        ),
    )
    with written_plans(spark) as plans:
        result = load_sales_files(inputs.files("sales_files"), inputs.dictionary)
    assert len(plans) == 1 and "CollectMetrics" in plans[0]
    assert result.field_counts == [
        ("acct_id", 3, 1, 1, 0),
        ("product_name", 3, 1, 0, 0),
        ("date", 3, 0, 1, 1),
        ("unit_sales", 3, 0, 0, 1),
        ("created_at", 3, 1, 0, 0),
    ]


def test_audit_reports_outlier_month_with_row_cost_too_large_to_materialize(
    spark, data_folder
):
    outlier_month = 7000 * 12
    records = [make_sale(str(account), "q", 20, 1) for account in range(30_000)]
    records += [
        make_sale(None, "p", month_num, 1) for month_num in (7, 8, outlier_month)
    ]
    data_dir = data_folder(
        sale_records=records,
        crm_events=[
            make_event("A", 1),
            make_event("B", 14),
            make_event("A", 16),
            make_event("B", 14),
        ],
    )
    expected = [("sales", 7, 1, 11, False, 30_000), ("sales", 8, 1, 11, False, 360_000)]
    expected += [
        ("sales", 20, 30_000, 0, False, 30_000),
        (
            "sales",
            outlier_month,
            1,
            outlier_month - 21,
            True,
            (outlier_month - 20) * 30_000,
        ),
    ]
    expected += [
        ("crm", 1, 1, 12, True, 13),
        ("crm", 14, 2, 0, False, 2),
        ("crm", 16, 1, 1, False, 2),
    ]
    assert_rows_equal(
        audits.stray_month_audit(spark, data_dir),
        [(source, month(month_num), *rest) for source, month_num, *rest in expected],
    )
    assert (
        audits.stray_month_audit(spark, data_dir, gap_limit=11)
        .filter("outlying")
        .count()
        == 4
    )
