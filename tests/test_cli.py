"""Test the command-line interface."""

import pytest

from sharetrail.cli import main
from sharetrail.plans.catalog import JOBS
from sharetrail.sources.store import Store
from tests.helpers import (
    assert_rows_equal,
    make_event,
    month,
    record,
    make_sale,
    make_sales_file,
    write_files,
)


@pytest.fixture
def data(spark, data_folder):
    records = [
        make_sale("A", "p", 1, 3),
        make_sale("B", "q", 1, 1),
        make_sale("B", "what", 1, 1),
    ]
    return data_folder(sale_records=records, crm_events=[make_event("A", 1)])


def test_list_shows_every_job(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_options_are_passed_to_job(spark, data, tmp_path, capsys):
    options = "--focus-product Plimsorin --sales-window 1 --events-window 1 --event-weights 2".split()
    assert (
        main(["run", "account_features", data, "--output", f"{tmp_path}/out", *options])
        == 0
    )
    snapshot = Store(spark, f"{tmp_path}/out").latest()
    assert_rows_equal(
        snapshot.read("account_features"),
        [("A", month(1), 3, 4, 0.75, 3.0, 0.75, 1, 1.0, 2.0)],
    )
    assert snapshot.locations()["account_features"][0] in capsys.readouterr().out


def test_loads_raw_files_with_dictionary_file_and_no_input_tables(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "inbox", {"jan.json": make_sales_file(record(name="z"))}
    )
    write_files(tmp_path, {"spellings.json": '{"Zed": ["z"]}'})
    options = [
        "--sales-path",
        str(input_dir),
        "--dictionary",
        f"{tmp_path}/spellings.json",
        "--output",
        f"{tmp_path}/out",
    ]
    assert main(["run", "load_sales", str(tmp_path), *options]) == 0
    assert_rows_equal(
        Store(spark, f"{tmp_path}/out").latest().read("sales").select("product_name"),
        [("Zed",)],
    )


def test_report_is_published_under_job_name(spark, data, tmp_path):
    assert main(["run", "focus_accounts", data, "--output", f"{tmp_path}/out"]) == 0
    assert_rows_equal(
        Store(spark, f"{tmp_path}/out").latest().read("focus_accounts"), [("B",)]
    )


def test_strict_mode_exits_with_error_message_on_invalid_data(data, capsys):
    assert main(["run", "market_share", data, "--strict"]) == 1
    assert "unknown_name 'what'" in capsys.readouterr().err


@pytest.mark.parametrize(
    "wrong",
    [
        "market_share --sales-window 0",
        "sales_spikes --strict",
        "sales_spikes --sales-window 2",
    ],
)
def test_invalid_options_are_rejected_before_job_runs(wrong):
    job, *options = wrong.split()
    with pytest.raises(SystemExit, match="2"):
        main(["run", job, "nowhere", *options])
