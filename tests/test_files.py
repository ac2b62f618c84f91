"""Tests for reading delivered files. The malformed contents are synthetic."""

import csv
import io
import json
from datetime import date, datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sharetrail.errors import DataQualityError, MissingColumnError
from sharetrail.operators.products import ProductDictionary
from sharetrail.plans import audits, features
from sharetrail.runtime import create_small_dataframe
from sharetrail.sources import crm_files, sales_files
from sharetrail.sources.files import list_files, read_files, read_listed
from sharetrail.sources.store import Store
from tests.helpers import assert_rows_equal, month, record, make_sales_file, write_files

VALID_SALES_JSON = make_sales_file(record())
CRM_CSV = "date,acct_id,event_type\n2021-1-5,A,call\n"


def make_files_df(spark, contents):
    rows = [(f"{i}.json", content) for i, content in enumerate(contents)]
    return create_small_dataframe(spark, rows, "file_path string, content string")


def test_sales_file_must_wrap_one_object_array_in_one_json_string(spark):
    bad_wrappers = [
        "",
        "[]",
        '["[]"',
        '["[]",]',
        '["[]", "[]"]',
        '["[]", null]',
        ' ["[]"]',
        '[ "[]"]',
        "['[]']",
    ]
    bad_wrappers += [
        f"{VALID_SALES_JSON}{suffix}"
        for suffix in (
            "x",
            "]",
            ",",
            VALID_SALES_JSON,
            f",{VALID_SALES_JSON}",
            '],"mark":"1"}',
        )
    ]
    bad_payloads = [
        "",
        "null",
        "{}",
        "[1]",
        "[null]",
        '[""]',
        "[[]]",
        "[{}",
        "[{},]",
        "[{}] x",
        "[{}][{}]",
        "[],[]",
    ]
    bad_payloads += [
        '[{"a":NaN}]',
        "[{'a':1}]",
        '[{"date":01}]',
        '[{"date":tru}]',
        "[{a:1}]",
    ]
    valid_cases = {
        '["[]"]': 0,
        '[" [ {} ,{}] " ] \r\n': 2,
        VALID_SALES_JSON: 1,
        make_sales_file({"channel": 'web ["shop"]'}): 1,
    }
    contents = [
        *bad_wrappers,
        *(json.dumps([payload]) for payload in bad_payloads),
        *valid_cases,
    ]
    outcomes = [("bad_wrapper", None)] * len(bad_wrappers) + [
        ("bad_payload", None)
    ] * len(bad_payloads)
    outcomes += [("ok", count) for count in valid_cases.values()]
    assert_rows_equal(
        sales_files.get_file_statuses(make_files_df(spark, contents)).drop(
            "size_bytes"
        ),
        [(f"{i}.json", *outcome) for i, outcome in enumerate(outcomes)],
    )


def test_malformed_field_becomes_null_without_affecting_other_fields(spark):
    invalid_values = {
        "acct_id": [1, True, ["A"], {"id": "A"}],
        "date": [
            "2021-1-1",
            "2021-02-29",
            "0000-01-01",
            "2021-01-01\n",
            "2021-01-01 00:00:00",
            20210101,
        ],
        "unit_sales": ["1", 1.0, 1e20, True, 2**63, [1]],
        "created_at": [
            "2021-01-15",
            "2021-01-15T00:00:00",
            "2021-01-15 24:00:00",
            "2021-01-15 23:59:60",
        ],
    }
    parsed_record = record() | {"date": month(1), "created_at": datetime(2021, 1, 15)}
    content = make_sales_file(
        *(
            record() | {name: value}
            for name, values in invalid_values.items()
            for value in values
        )
    )
    assert_rows_equal(
        sales_files.read_records(make_files_df(spark, [content])).drop("file_path"),
        [
            (parsed_record | {name: None}).values()
            for name, values in invalid_values.items()
            for _ in values
        ],
    )


def test_boundary_values_are_preserved(spark):
    boundary_values = {
        "acct_id": "",
        "product_name": 'é"\\',
        "date": "1582-10-10",
        "unit_sales": -(2**63),
    }
    content = make_sales_file(boundary_values | {"created_at": "9999-12-31 23:59:59"})
    expected = (
        "0.json",
        "",
        'é"\\',
        date(1582, 10, 10),
        -(2**63),
        datetime(9999, 12, 31, 23, 59, 59),
    )
    assert_rows_equal(
        sales_files.read_records(make_files_df(spark, [content])), [expected]
    )


def test_missing_and_null_fields_are_counted_separately(spark):
    content = make_sales_file(
        {"date": None, "Unit_Sales": 1}, {"date": 5}, {"nested": {"date": None}}
    )
    assert_rows_equal(
        sales_files.count_missing_fields(
            make_files_df(spark, [content]), ("date", "unit_sales")
        ).drop("file_path"),
        [("date", 3, 1, 1, False), ("unit_sales", 3, 3, 0, True)],
    )


def test_large_files_are_read_without_truncation(spark):
    records = [record(units=i) for i in range(200_000)]
    assert sales_files.read_records(
        make_files_df(spark, [make_sales_file(*records)])
    ).filter("unit_sales >= 0").count() == len(records)
    long_field = 'long, "quoted"\n' * 100_000
    content = (
        'acct_id,event_type,date\nA,"'
        + long_field.replace('"', '""')
        + '",x\n'
        + "B,call,y\n" * 100_000
    )
    counts_df = (
        crm_files.read_records(make_files_df(spark, [content]))
        .groupBy("event_type")
        .count()
    )
    assert_rows_equal(counts_df, [(long_field, 1), ("call", 100_000)])


csv_fields = st.text(alphabet='ab ,"\r\n\\é', max_size=5)
csv_files = st.tuples(
    st.permutations(["acct_id", "event_type", "date", "note"]),
    st.lists(st.lists(csv_fields, max_size=6), max_size=8),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    st.sampled_from(["\n", "\r\n"]),
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(csv_files, min_size=5, max_size=12))
def test_crm_records_match_stdlib_csv_reader(spark, files):
    contents, expected = [], []
    for i, (header, rows, quoting, line_end) in enumerate(files):
        buffer = io.StringIO(newline="")
        csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerows(
            [header, *rows]
        )
        contents.append(buffer.getvalue())
        for row in csv.DictReader(io.StringIO(contents[-1], newline="")):
            expected.append(
                (
                    f"{i}.json",
                    row["acct_id"] or None,
                    row["event_type"] or None,
                    row["date"] or None,
                )
            )
    assert_rows_equal(crm_files.read_records(make_files_df(spark, contents)), expected)


def test_crm_files_with_missing_columns_are_rejected(spark):
    contents = [CRM_CSV, CRM_CSV.replace("date", "Date"), "", "acct_id,event_type,date"]
    result = crm_files.load_crm_files(make_files_df(spark, contents))
    assert_rows_equal(result.accepted, [("0.json", "A", "call", month(1, 5))])
    missing_columns = [("1.json", "date"), ("2.json", "acct_id, event_type, date")]
    assert_rows_equal(result.rejected.select("file_path", "value"), missing_columns)


def test_read_files_preserves_names_and_contents(spark, tmp_path):
    contents = {
        "a.json": "één\r\n",
        "empty.json": "",
        "sub/b.json": "b",
        "50% + more.json": "c",
        "a%20b #1.json": "",
    }
    contents |= {
        "_late.json": "d",
        ".b.json": "e",
        "sales 08:15.json": "f",
        "_sub/.deep/x.gz.json": "g",
    }
    input_dir = write_files(tmp_path / "in box", contents | {"notes.gz": "n"})
    assert_rows_equal(
        read_files(spark, str(input_dir), F.col("file_path").endswith(".json")),
        contents.items(),
    )
    assert_rows_equal(
        read_files(spark, str(input_dir / "notes.gz")), [("notes.gz", "n")]
    )


def test_directory_and_table_sources_match_regardless_of_file_names(
    spark, data_folder, tmp_path
):
    sales = {
        name: VALID_SALES_JSON
        for name in ("a.json", "_late.json", ".b.json", "sales 08:15.json")
    }
    crm_exports = {name: CRM_CSV for name in ("a.csv", "B.CSV", "_c.txt")}
    data = data_folder(sales_files=sales.items(), crm_files=crm_exports.items())
    input_paths = {
        "sales_path": write_files(tmp_path / "sales", sales),
        "crm_path": write_files(tmp_path / "crm", crm_exports),
    }
    expected = [("A", month(1), 4, 4, 1.0, None, None, 3, None, None)]
    assert_rows_equal(
        features.account_features_from_files(spark, data, strict=True), expected
    )
    assert_rows_equal(
        features.account_features_from_files(spark, data, strict=True, **input_paths),
        expected,
    )


def test_unreadable_file_is_quarantined_by_name(spark, tmp_path):
    input_dir = str(write_files(tmp_path / "inbox", {"a.json": VALID_SALES_JSON}))
    listing_df = list_files(spark, input_dir)
    files_df = read_listed(
        listing_df.union(listing_df.withColumn("file_path", F.lit("gone.json"))),
        input_dir,
    )
    sales_result = sales_files.load_sales_files(
        files_df, ProductDictionary.from_mapping(spark, {"Quandrivex": ["q"]})
    )
    assert sales_result.accepted.count() == 1
    for result in (
        sales_result,
        crm_files.load_crm_files(files_df.filter("content IS NULL")),
    ):
        with pytest.raises(DataQualityError, match="unreadable 'gone.json'"):
            result.enforce()


@pytest.mark.parametrize(
    "value",
    [
        '{"n":1,"n":2}',
        "9" * 1200,
        "1e999",
        '["\\"", {"a b": [null]}]',
        f'"{"x" * 99_000}"',
    ],
    ids=["repeated key", "long number", "huge number", "nested", "long text"],
)
def test_edge_case_json_values_do_not_drop_records(spark, data_folder, value):
    edge_case_json = json.dumps(record(units="?")).replace('"?"', value)
    data = data_folder(
        sales_files=[
            ("a.json", json.dumps([f"[{json.dumps(record())},{edge_case_json}]"]))
        ]
    )
    assert_rows_equal(
        features.load_sales(spark, data).select("unit_sales"), [(1,), (None,)]
    )
    assert_rows_equal(
        audits.sales_file_audit(spark, data).select("status", "record_count"),
        [("ok", 2)],
    )


def test_file_exceeding_parser_limits_is_well_formed(spark):
    payloads = [
        '[{"a":' + "[" * 1200 + "]" * 1200 + "}]",
        json.dumps([{"k" * 99_000: 1}]),
    ]
    statuses_df = sales_files.get_file_statuses(
        make_files_df(spark, [json.dumps([payload]) for payload in payloads])
    )
    assert_rows_equal(statuses_df.select("status", "record_count"), [("ok", 1)] * 2)


def test_repair_list_includes_full_raw_record(spark, data_folder):
    invalid_record = {
        "acct_id": ' "é\\',
        "product_name": " what",
        "date": "2023-02-30",
        "unit_sales": 2.5,
    }
    invalid_record['["x'] = {"a": [' "', None]}
    rows = audits.sales_repair_list(
        spark,
        data_folder(
            sales_files=[("a.json", make_sales_file(record(), invalid_record))]
        ),
    ).collect()
    expected_errors = [
        ("product_name", "unknown_name", " what"),
        ("date", "bad_form", "2023-02-30"),
    ]
    expected_errors.append(("unit_sales", "bad_form", None))
    assert_rows_equal(
        [row[:-1] for row in rows],
        [("a.json", 2, *error, True) for error in expected_errors],
    )
    assert all(json.loads(row.record_json) == invalid_record for row in rows)


def test_invalid_date_is_reported_in_quarantine_and_strict_mode_error(
    spark, data_folder, tmp_path
):
    data = data_folder(
        sales_files=[
            ("a.json", make_sales_file(record(), record() | {"date": "2023-02-30"}))
        ]
    )
    features.load_sales(spark, data, output_dir=tmp_path / "out")
    (rejected_row,) = (
        Store(spark, tmp_path / "out").latest().read("quarantine").collect()
    )
    assert rejected_row.value == json.loads(rejected_row.record)["date"] == "2023-02-30"
    with pytest.raises(DataQualityError, match="undated '2023-02-30'"):
        features.load_sales(spark, data, strict=True)


def test_pipeline_publishes_every_stage_without_modifying_input(spark, tmp_path):
    contents = {
        "jan.json": make_sales_file(
            record("A", "q", 1, 2), record("B", "p", 1, 6), record("A", "what", 1, 9)
        ),
        "cut.json": VALID_SALES_JSON[:-4],
        "old/jan.json": VALID_SALES_JSON,
        "notes.txt": "not a sales file",
        "contacts.csv": CRM_CSV,
    }
    input_dir = write_files(tmp_path / "inbox", contents)
    features_df = features.account_features_from_files(
        spark,
        str(input_dir),
        sales_path=str(input_dir),
        crm_path=str(input_dir / "contacts.csv"),
        dictionary=ProductDictionary.from_mapping(
            spark, {"Quandrivex": ["q"], "Plimsorin": ["p"]}
        ),
        output_dir=tmp_path / "out",
    )
    assert_rows_equal(
        features_df, [("A", month(1), 2, 8, 0.25, None, None, 1, None, None)]
    )
    snapshot = Store(spark, tmp_path / "out").latest()
    row_counts = {name: snapshot.read(name).count() for name in snapshot.locations()}
    assert row_counts == dict(
        sales=2,
        month_totals=1,
        market_share=1,
        crm_activity=1,
        account_features=1,
        quarantine=2,
    )
    totals_csv = "".join(
        part.read_text()
        for part in Path(snapshot.locations()["month_totals"][0]).glob("*.csv")
    )
    assert totals_csv == "date,all_product_unit_sales\n2021-01-01,8\n"
    assert {
        str(path.relative_to(input_dir)): path.read_text()
        for path in input_dir.rglob("*.*")
    } == contents


@pytest.mark.parametrize(
    ("job", "table", "good", "bad"),
    [
        (features.load_sales, "sales_files", VALID_SALES_JSON, json.dumps([record()])),
        (
            features.load_sales,
            "sales_files",
            VALID_SALES_JSON,
            make_sales_file(record(name="what")),
        ),
        (features.crm_activity, "crm_files", CRM_CSV, "acct_id,date\n"),
        (
            features.account_features_from_files,
            "crm_files",
            CRM_CSV,
            CRM_CSV.replace("2021-1-5", "5/1/2021"),
        ),
        (
            features.account_features_from_files,
            "crm_files",
            CRM_CSV,
            CRM_CSV.replace(",A,", ",,"),
        ),
    ],
)
def test_strict_mode_reports_invalid_file_name(
    spark, data_folder, job, table, good, bad
):
    with pytest.raises(DataQualityError, match="second.json"):
        job(
            spark,
            data_folder(**{table: [("first.json", good), ("second.json", bad)]}),
            strict=True,
        )


def test_load_fails_when_field_is_missing_from_all_records(spark, data_folder):
    incomplete_record = {
        name: value for name, value in record().items() if name != "created_at"
    }
    with pytest.raises(MissingColumnError, match="created_at"):
        features.load_sales(
            spark,
            data_folder(sales_files=[("a.json", make_sales_file(incomplete_record))]),
        )
    mixed_schema_files = [
        ("a.json", make_sales_file(incomplete_record)),
        ("b.json", make_sales_file(incomplete_record | {"created_at": None})),
    ]
    assert (
        features.load_sales(spark, data_folder(sales_files=mixed_schema_files)).count()
        == 2
    )
    assert (
        features.load_sales(
            spark, data_folder(sales_files=[("a.json", make_sales_file())])
        ).count()
        == 0
    )
