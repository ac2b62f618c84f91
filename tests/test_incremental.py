"""Test that stored tables match a full rebuild however their updates are batched, repeated or interrupted."""

from pathlib import Path
from unittest.mock import patch

import pytest

from sharetrail.functions.dates import month_index
from sharetrail.incremental import history as history_module
from sharetrail.incremental.closing import FileStateHistory
from sharetrail.incremental.corrections import MonthlyUnits
from sharetrail.incremental.history import SalesHistory, as_initial_load
from sharetrail.incremental.tables import MaintainedAccountTable
from sharetrail.operators.features import (
    ACCOUNT_FEATURES,
    MARKET_SHARE,
    build_histories,
)
from sharetrail.operators.monthly import combine_sums
from sharetrail.plans import refreshes
from sharetrail.plans.inputs import Inputs
from sharetrail.runtime import create_small_dataframe
from sharetrail.settings import FeatureSettings
from sharetrail.sources import store as store_module
from sharetrail.sources.store import Store
from tests.helpers import (
    append_rows,
    assert_matches_relation,
    assert_rows_equal,
    make_delivery,
    make_event,
    run_reference_sql,
    get_final_plan,
    month,
    record,
    make_sale,
    make_sales_file,
    stopping_at_version,
    write_files,
    written_plans,
)
from tests.samples import generate_edge_case_tables

JANUARY, FEBRUARY, MARCH = (f"sales-{month(month_num)}.json" for month_num in (1, 2, 3))
# The truncated content is synthetic test data.
TRUNCATED_SALES_JSON = make_sales_file(record())[:-5]
INITIAL_LOAD = [
    (JANUARY, make_sales_file(record("A", "q", 1, 1), record("B", "q", 1, 0))),
    (FEBRUARY, make_sales_file(record("A", "q", 2, 2))),
    (MARCH, TRUNCATED_SALES_JSON),
]
DELIVERIES = [
    make_delivery(1, JANUARY, make_sales_file(record("A", "q", 1, 10))),
    make_delivery(3, FEBRUARY, make_sales_file()),
    make_delivery(2, FEBRUARY, make_sales_file(record("A", "q", 2, 20))),
    make_delivery(
        4, MARCH, make_sales_file(record("A", "q", 3, 3), record("A", "q", 3, 3))
    ),
    make_delivery(5, MARCH, TRUNCATED_SALES_JSON),
    make_delivery(6, "notes.txt", "to follow"),
]


@pytest.fixture
def data(data_folder):
    return data_folder(sales_files=INITIAL_LOAD, sales_refreshes=DELIVERIES)


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")


def test_reload_preserves_closed_files_and_overwrites_open_files(
    spark, data, store_dir
):
    history_df = refreshes.sales_history_reload(spark, data, store_dir=store_dir)
    assert_rows_equal(
        history_df.select("file_path", "unit_sales", "delivery_id"),
        [(JANUARY, 1, None), (JANUARY, 0, None), (MARCH, 3, 4), (MARCH, 3, 4)],
    )
    assert_rows_equal(
        refreshes.delivery_outcomes(spark, data, store_dir=store_dir)
        .dropna()
        .drop("file_path"),
        [
            (1, "closed"),
            (2, "superseded"),
            (3, "current"),
            (4, "current"),
            (5, "bad_wrapper"),
            (6, "skipped"),
        ],
    )


def test_reload_folder_skips_closed_and_unchanged_files(
    spark, data, store_dir, tmp_path
):
    inbox = write_files(tmp_path / "inbox [1]", dict(INITIAL_LOAD))
    history = SalesHistory(Store(spark, store_dir), Inputs(spark, data).dictionary)
    history.reload_folder(str(inbox))
    write_files(
        inbox,
        {
            JANUARY: TRUNCATED_SALES_JSON,
            FEBRUARY: make_sales_file(record(number=2, units=7)),
            "50% new.json": "",
        },
    )
    history.reload_folder(str(inbox))
    expected_deliveries = [(FEBRUARY, 1, "current"), ("50% new.json", 1, "bad_wrapper")]
    assert_rows_equal(history.deliveries().dropna(), expected_deliveries)
    assert_rows_equal(history.sales().select("unit_sales"), [(1,), (0,), (7,)])
    part_paths = history.store.latest().locations()["records"]
    history.reload_folder(str(inbox))
    assert history.store.latest().locations()["records"] == part_paths


def test_monthly_reloads_store_each_file_once(spark, data, store_dir, tmp_path):
    history = SalesHistory(Store(spark, store_dir), Inputs(spark, data).dictionary)
    for month_num, file_name in enumerate([JANUARY, FEBRUARY, MARCH], start=1):
        history.reload_folder(
            str(
                write_files(
                    tmp_path / "inbox",
                    {file_name: make_sales_file(record(number=month_num))},
                )
            )
        )
        assert history.store.latest().read("records").count() == month_num


def test_reload_folder_retries_unreadable_file(spark, data, store_dir, tmp_path):
    inbox = str(write_files(tmp_path / "inbox", {JANUARY: make_sales_file(record())}))
    history = SalesHistory(Store(spark, store_dir), Inputs(spark, data).dictionary)
    unreadable_df = create_small_dataframe(
        spark, [(JANUARY, None)], "file_path string, content string"
    )
    with patch.object(history_module, "read_listed", return_value=unreadable_df):
        history.reload_folder(inbox)
    history.reload_folder(inbox)
    assert_rows_equal(
        history.deliveries(), [(JANUARY, None, "unreadable"), (JANUARY, 1, "current")]
    )


def test_compaction_limits_part_count_and_superseded_records(
    spark, data, store_dir, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    history = SalesHistory(Store(spark, store_dir), Inputs(spark, data).dictionary)
    for delivery_id in range(8):
        rows = [(delivery_id, JANUARY, make_sales_file(record(units=delivery_id)))]
        history.ingest(
            create_small_dataframe(
                spark, rows, "delivery_id bigint, file_path string, content string"
            )
        )
        assert max(map(len, history.store.latest().locations().values())) <= 3
    assert history.store.latest().read("records").count() <= 3
    assert_rows_equal(history.sales().select("unit_sales"), [(7,)])


def test_ingest_joins_file_contents_once(spark, data, store_dir):
    inputs = Inputs(spark, data)
    history = SalesHistory(Store(spark, store_dir), inputs.dictionary)
    history.ingest(as_initial_load(inputs.table("sales_files")))
    with patch.object(history_module, "parse", wraps=history_module.parse) as parse_spy:
        history.ingest(inputs.table("sales_refreshes"), close_past_months=True)
    assert get_final_plan(parse_spy.call_args.args[0]).count("Join") == 1


def test_files_close_on_first_delivery_after_month_end_regardless_of_batching(
    spark, data_folder, store_dir
):
    original_content = INITIAL_LOAD[1][1]
    extended_content = make_sales_file(
        record("A", "q", 2, 2), record(None, "p", 2, None)
    )
    deliveries = [
        make_delivery(1, FEBRUARY, original_content, arrived=2),
        make_delivery(2, FEBRUARY, extended_content, arrived=2),
        make_delivery(3, FEBRUARY, TRUNCATED_SALES_JSON, arrived=3),
        make_delivery(4, "extra.json", original_content, arrived=9),
        make_delivery(2**20, "extra.json", original_content, arrived=9),
        make_delivery(2**20 + 1, FEBRUARY, extended_content, arrived=3),
        make_delivery(2**20 + 2, FEBRUARY, original_content, arrived=2),
        make_delivery(2**30, "extra.json", make_sales_file(), arrived=9),
        make_delivery(2**30 + 1, JANUARY, make_sales_file()),
    ]
    expected = [
        (JANUARY, None, 1, True, None, 2, 1),
        (FEBRUARY, 2, 2, True, 2**20 + 1, 2, 2),
        ("extra.json", 2**30, 2, False, None, 0, 0),
    ]
    single_batch_dir = data_folder(sales_files=INITIAL_LOAD, sales_refreshes=deliveries)
    assert_rows_equal(refreshes.rolling_month_close(spark, single_batch_dir), expected)

    data_dir = data_folder(sales_files=INITIAL_LOAD, sales_refreshes=deliveries[:4])
    refreshes.rolling_month_close(spark, data_dir, store_dir=store_dir)
    append_rows(data_dir, "sales_refreshes", deliveries[4:])
    assert_rows_equal(
        refreshes.rolling_month_close(spark, data_dir, store_dir=store_dir), expected
    )
    part_paths = Store(spark, store_dir).latest().locations()
    assert_rows_equal(
        refreshes.rolling_month_close(spark, data_dir, store_dir=store_dir), expected
    )
    assert Store(spark, store_dir).latest().locations() == part_paths


def test_month_close_parses_files_once_and_skips_reads_when_nothing_is_pending(
    spark, awkward_data, store_dir
):
    with written_plans(spark) as plans:
        states = refreshes.rolling_month_close(
            spark, awkward_data, store_dir=store_dir
        ).collect()
    scans = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line and "content#" in line
    ]
    assert len(scans) == 2, "one of the first load and one of the deliveries"
    inputs = Inputs(spark, awkward_data)
    history = FileStateHistory(Store(spark, store_dir), inputs.dictionary)
    history.take(inputs.table("sales_refreshes").drop("content"))
    assert_rows_equal(history.states(), states)


def test_stored_history_and_units_reflect_added_and_remapped_aliases(
    spark, data_folder, tmp_path
):
    content = make_sales_file(
        record("A", "q", 1, 1), record("A", "new", 1, 2), record("A", "p.", 1, 4)
    )
    data_dir = data_folder(sales_files=[(JANUARY, content)])
    for new_aliases in ([], [(9, "new", "Quandrivex"), (0, "p.", "Quandrivex")]):
        append_rows(data_dir, "product_aliases", new_aliases)
        history_df = refreshes.sales_history_reload(
            spark, data_dir, store_dir=tmp_path / "history"
        )
        assert_matches_relation(
            history_df.drop("delivery_id"), run_reference_sql(data_dir, "load_sales")
        )
        refreshes.sales_corrections_merge(spark, data_dir, store_dir=tmp_path / "units")
    units = MonthlyUnits(
        Store(spark, tmp_path / "units"), Inputs(spark, data_dir).dictionary
    )
    assert_rows_equal(units.rows(), [("A", "Quandrivex", month(1), 3, 7)])
    assert units.history.quarantine().isEmpty()


def test_alias_backfill_recovers_and_remaps_sales_without_source_files(
    spark, data_folder, store_dir
):
    aliases = [
        (1, "Quandri", "Quandrivex"),
        (2, "Plimsor", "Plimsorin"),
        (3, "both", "Quandrivex"),
    ]
    aliases.append((4, "both", "Plimsorin"))
    units_by_name = {
        "Quandri": 1,
        " quandry": 2,
        "both": 4,
        "Both": 8,
        "unheard of": 16,
        "": 32,
        "plimso": None,
    }
    records = [
        record(None, name, 1, units) for name, units in units_by_name.items()
    ] + [record(name="Quandry") | {"date": 5}]
    data_dir = data_folder(
        product_aliases=aliases, sales_files=[(JANUARY, make_sales_file(*records))]
    )
    with stopping_at_version(2, published=False):
        refreshes.alias_backfill(spark, data_dir, store_dir=store_dir)
    aliases_only_dir = data_folder(product_aliases=aliases)
    for _ in range(2):
        report_df = refreshes.alias_backfill(
            spark, aliases_only_dir, store_dir=store_dir
        )
        assert_rows_equal(
            report_df,
            [
                ("Quandrivex", month(1), 5, 11, 2, 10, 0, 1),
                ("Plimsorin", month(1), 0, 4, 1, 0, 1, 0),
            ],
        )
    expected_quarantine = [
        ("unknown_name", "unheard of"),
        ("unknown_name", ""),
        ("undated", "5"),
    ]
    assert_rows_equal(
        Store(spark, store_dir).latest().read("quarantine").select("reason", "value"),
        expected_quarantine,
    )


@pytest.mark.parametrize(
    ("added", "evaluated"),
    [
        ([("A", 3, None, 1)], {"A": range(1, 13)}),
        ([("A", 3, 5, None)], {"A": range(1, 13), "B": [3], "C": [3]}),
        ([(None, 3, 0, None)], {}),
        ([(None, 14, 0, None)], dict.fromkeys("ABC", [13, 14])),
        ([(None, -1, 7, None)], dict.fromkeys("ABC", [0, 1, 2])),
    ],
)
def test_incremental_update_recomputes_only_affected_rows(spark, added, evaluated):
    stored = [
        (account, month_num, month_num, month_num % 2 or None)
        for account in "ABC"
        for month_num in range(1, 13)
    ]
    stored += [
        (account, month_num, None, 1) for account in "ABC" for month_num in (0, 20)
    ]
    schema = "acct_id string, month int, unit_sales bigint, sum_events bigint"
    stored = create_small_dataframe(spark, stored, schema)
    added = create_small_dataframe(spark, added, schema)
    table = MaintainedAccountTable(Store(spark), ACCOUNT_FEATURES)
    rebuilt_df = ACCOUNT_FEATURES.build(
        build_histories(combine_sums(stored.union(added))), FeatureSettings()
    )
    indexed_rows = rebuilt_df.withColumn("number", month_index("date")).collect()
    expected = [
        row[:-1] for row in indexed_rows if row.number in evaluated.get(row.acct_id, [])
    ]
    assert len(expected) == sum(map(len, evaluated.values()))
    assert_rows_equal(
        table.rows_in_reach(stored, added).select(rebuilt_df.columns), expected
    )


def test_history_is_partitioned_by_month_and_preserved_by_compaction(
    spark, data, store_dir
):
    rows_before = refreshes.sales_history_reload(
        spark, data, store_dir=store_dir
    ).collect()
    history = SalesHistory(Store(spark, store_dir), Inputs(spark, data).dictionary)
    history.compact()
    assert_rows_equal(history.sales(), rows_before)
    (part_path,) = history.store.latest().locations()["records"]
    assert {path.name for path in Path(part_path).iterdir()} >= {
        "sales_month=2021-01-01",
        "sales_month=2021-03-01",
    }


def test_corrections_are_reported_and_applied_once(spark, data, store_dir):
    assert_rows_equal(
        refreshes.sales_corrections_merge(spark, data, store_dir=store_dir).drop(
            "product_name"
        ),
        [
            ("A", month(1), 1, 10, "update"),
            ("B", month(1), 0, None, "delete"),
            ("A", month(2), 2, None, "delete"),
            ("A", month(3), None, 6, "insert"),
        ],
    )
    assert refreshes.sales_corrections_merge(spark, data, store_dir=store_dir).isEmpty()
    corrected_content = make_sales_file(record("A", "q", 2, 5))
    append_rows(
        data,
        "sales_refreshes",
        [
            make_delivery(0, JANUARY, make_sales_file()),
            make_delivery(7, FEBRUARY, corrected_content),
        ],
    )
    changes_df = refreshes.sales_corrections_merge(spark, data, store_dir=store_dir)
    assert_rows_equal(
        changes_df.drop("product_name"), [("A", month(2), None, 5, "insert")]
    )
    units = MonthlyUnits(Store(spark, store_dir), Inputs(spark, data).dictionary)
    stored_df = units.rows().drop("product_name")
    assert_rows_equal(
        stored_df,
        [("A", month(1), 1, 10), ("A", month(2), 1, 5), ("A", month(3), 2, 6)],
    )
    assert_rows_equal(
        units.history.quarantine().select("file_path", "reason"),
        [(MARCH, "bad_wrapper")] * 2,
    )


@pytest.mark.parametrize(
    "job",
    [
        "sales_history_reload",
        "sales_corrections_merge",
        "account_features_upsert",
        "rolling_month_close",
    ],
)
def test_interrupted_refresh_can_be_rerun(spark, awkward_data, store_dir, job):
    refresh = getattr(refreshes, job)
    with stopping_at_version(2, published=False):
        refresh(spark, awkward_data, store_dir=store_dir)
    assert_matches_relation(
        refresh(spark, awkward_data, store_dir=store_dir),
        run_reference_sql(awkward_data, job),
    )


def test_monthly_refreshes_write_only_changed_rows(spark, data_folder, store_dir):
    on_time_sales = [
        make_sale("A", "q", 1, 1),
        make_sale("B", "p", 1, 1),
        make_sale("A", "q", 2, 1),
    ]
    late_sales = [make_sale("B", "p", 2, 2, recorded=3), make_sale("B", "q", 3, 0)]
    contacts = [
        make_event("A", 1),
        make_event("A", 2),
        make_event("B", 1),
        make_event("B", 3),
    ]
    data_dir = data_folder(sale_records=on_time_sales + late_sales, crm_events=contacts)

    def refresh_and_get_changes():
        features_df = refreshes.account_features_upsert(
            spark, data_dir, store_dir=store_dir
        )
        assert_matches_relation(
            features_df.drop("change_type"),
            run_reference_sql(data_dir, "account_features"),
        )
        changed_rows = features_df.filter("change_type != 'none'").collect()
        return {(row.acct_id, row.date.month): row.change_type for row in changed_rows}

    initial_changes = {
        ("A", 2): "update",
        ("B", 1): "insert",
        ("B", 2): "insert",
        ("B", 3): "insert",
    }
    assert refresh_and_get_changes() == initial_changes
    assert refresh_and_get_changes() == initial_changes
    assert Store(spark, store_dir).latest().version == 2

    append_rows(data_dir, "sale_records", [make_sale(None, "p", 1, 5, recorded=4)])
    append_rows(data_dir, "crm_events", [make_event("A", 9)])
    assert refresh_and_get_changes() == {
        ("A", 1): "update",
        ("B", 1): "update",
        ("A", 3): "insert",
    }
    assert (
        spark.read.parquet(
            Store(spark, store_dir).latest().locations()["account_features"][-1]
        ).count()
        == 3
    )


def test_refresh_propagates_source_deletes(spark, awkward_data, data_folder, store_dir):
    refreshes.account_features_upsert(spark, awkward_data, store_dir=store_dir)
    smaller_data_dir = data_folder(**generate_edge_case_tables(seed=4, size=150))
    features_df = refreshes.account_features_upsert(
        spark, smaller_data_dir, store_dir=store_dir
    )
    assert_matches_relation(
        features_df.drop("change_type"),
        run_reference_sql(smaller_data_dir, "account_features"),
    )


def test_store_rejects_mismatched_settings(spark, data_folder, store_dir):
    data_dir = data_folder(
        sale_records=[make_sale("A", "q", 1, 1)], crm_events=[make_event("A", 1)]
    )
    refreshes.account_features_upsert(spark, data_dir, store_dir=store_dir)
    with pytest.raises(ValueError, match="was built with"):
        refreshes.account_features_upsert(
            spark,
            data_dir,
            store_dir=store_dir,
            settings=FeatureSettings(sales_window=2),
        )


@pytest.mark.parametrize(
    "table", [MARKET_SHARE, ACCOUNT_FEATURES], ids=lambda table: table.name
)
def test_incremental_updates_to_any_month_match_full_rebuild(
    spark, awkward_data, table
):
    settings = FeatureSettings(sales_window=4, events_window=2)
    inputs = Inputs(spark, awkward_data)
    maintained_table = MaintainedAccountTable(Store(spark), table, settings)
    all_sums_df = inputs.sums()
    maintained_table.merge(all_sums_df, "feed")
    start_month = (2021 - 1970) * 12
    in_range_rows = [("A", start_month + 9, 5, None), ("C", start_month, None, 1)]
    out_of_range_rows = [
        (None, start_month - 2, 1, None),
        ("new", start_month + 27, 2, 1),
    ]
    for batch_id, rows in enumerate([in_range_rows, out_of_range_rows], start=1):
        batch_df = create_small_dataframe(
            spark,
            rows,
            "acct_id string, month int, unit_sales bigint, sum_events bigint",
        )
        maintained_table.merge(batch_df, "feed", batch_id)
        all_sums_df = all_sums_df.unionByName(batch_df)
    assert_rows_equal(
        maintained_table.rows(),
        table.build(build_histories(combine_sums(all_sums_df)), settings),
    )
