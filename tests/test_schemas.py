"""Tests that batches and files with schema drift are unioned without data loss. All records are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import DataType

from sharetrail.errors import DataQualityError
from sharetrail.operators.schemas import deduplicate_column_names, reconcile, widen
from sharetrail.plans import audits
from sharetrail.plans.inputs import Inputs
from sharetrail.sources.inference import infer_sales
from sharetrail.sources.store import Store
from tests.helpers import (
    assert_rows_equal,
    make_delivery,
    record,
    make_sale,
    make_sales_file,
)


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "types",
    [
        ("void", "date", "date"),
        ("smallint", "bigint", "bigint"),
        ("int", "float", "double"),
        ("bigint", "double", "string"),
        ("bigint", "decimal(5,2)", "decimal(21,2)"),
        ("decimal(38,0)", "decimal(2,1)", "string"),
        ("date", "timestamp_ntz", "timestamp_ntz"),
        ("timestamp", "timestamp_ntz", "string"),
        ("boolean", "int", "string"),
        (
            "map<int,array<int>>",
            "map<bigint,array<float>>",
            "map<bigint,array<double>>",
        ),
    ],
)
def test_widen_returns_narrowest_lossless_type(types):
    left, right, expected = map(DataType.fromDDL, types)
    assert widen(left, right) == widen(right, left) == expected


def test_reconcile_preserves_values_and_reports_schema_drift(spark):
    old_df = spark.sql(
        f"SELECT {2**53 + 1} AS n, 1 AS price, named_struct('a', 1) AS `x.y`, array(1) AS tags, 7 AS batch"
    )
    new_df = spark.sql(
        "SELECT 'z' AS N, 0.5D AS n, 2.25 AS price, struct('é' AS b, 2L AS a) AS `x.y`, X'FF' AS tags"
    )
    reconciled = reconcile({"old": old_df, "new": new_df})
    assert reconciled.rows.columns == [
        "batch",
        "n",
        "price",
        "x.y",
        "tags",
        "batch_2",
        "N_2",
    ]
    assert reconciled.rows.collect() == [
        ("old", str(2**53 + 1), Decimal(1), (1, None), "[1]", 7, None),
        ("new", "0.5", Decimal("2.25"), (2, "é"), "FF", None, "z"),
    ]
    outcomes = {
        drift.column_name: drift.outcome
        for drift in reconciled.drifts
        if drift.batch == "old"
    }
    assert outcomes == {
        "n": "conflict",
        "price": "widened",
        "x.y": "widened",
        "tags": "conflict",
        "N_2": "absent",
    }


def test_deduplicate_column_names_avoids_collisions():
    assert deduplicate_column_names(["a", "A", "a_2", "", "A"]) == [
        "a",
        "A_3",
        "a_2",
        "_2",
        "A_4",
    ]


def test_schema_inference_merges_field_types_without_introducing_nulls(
    spark, data_folder, tmp_path
):
    first_record = {
        "n": 1,
        "day": "2021-01-05",
        "mixed": {"k": [' "', 1]},
        "ok": True,
        "N": -(2**63),
        "a.b`": None,
    }
    second_record = '{"n":1e999,"day":"2021-01-05 08:00:00","mixed":" 7","ok":false,"ok":null,"file_path":"2021-02-28","":""}'
    contents = {
        "a.json": make_sales_file(first_record, {"n": 2**63}),
        "b.json": json.dumps([f"[{second_record}]"]),
        "c.json": "[{",
    }
    data_dir = data_folder(sales_files=contents.items())
    report_df = audits.sales_schema_inference(
        spark, data_dir, output_dir=tmp_path / "out"
    )
    assert_rows_equal(
        report_df.where("field_name IN ('n', 'day', 'a.b`')"),
        [
            ("a.json", "n", 2, "number", "number", "number", 1),
            ("b.json", "n", 1, "number", "number", "number", 0),
            ("a.json", "day", 1, "date", "timestamp", "date", 0),
            ("b.json", "day", 1, "timestamp", "timestamp", "date", 1),
            ("a.json", "a.b`", 0, "null", "null", "null", 0),
        ],
    )
    stored_df = (
        Store(spark, tmp_path / "out")
        .latest()
        .read("records")
        .orderBy("file_path", "record_number")
    )
    rows = [
        row.asDict() for row in stored_df.drop("file_path", "record_number").collect()
    ]
    assert [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ] == [
        {
            "n": 1.0,
            "day": datetime(2021, 1, 5),
            "mixed": '{"k":[" \\"",1]}',
            "ok": True,
            "N_2": -(2**63),
        },
        {"n": 2.0**63},
        {"n": float("inf"), "day": datetime(2021, 1, 5, 8), "mixed": " 7", "ok": False}
        | {"file_path_2": date(2021, 2, 28), "_2": ""},
    ]


def test_schema_inference_matches_value_counts_and_enforces_max_fields(
    spark, awkward_data
):
    files = Inputs(spark, awkward_data).files("sales_files")
    inferred = infer_sales(files)
    value_counts_df = (
        inferred.files.join(inferred.fields, "field_name")
        .groupBy("column_name")
        .sum("value_count")
    )
    assert_rows_equal(
        value_counts_df,
        inferred.records.drop("file_path", "record_number").toPandas().count().items(),
    )
    with pytest.raises(DataQualityError, match="more than 3 different fields"):
        infer_sales(files, max_fields=3)


def test_reports_schema_drift_between_deliveries_and_direct_sales(
    spark, data_folder, tmp_path
):
    data_dir = data_folder(
        sale_records=[make_sale("A", "q", 1, 5)],
        sales_files=[("a.json", make_sales_file(record()))],
        sales_refreshes=[
            make_delivery(1, "a.json", make_sales_file(record(units="many")))
        ],
    )
    drift_df = audits.sales_batch_drift(
        spark, data_dir, output_dir=tmp_path / "out"
    ).where("outcome != 'absent'")
    conflict = "unit_sales", "bigint", "string", "conflict"
    assert_rows_equal(
        drift_df, [("sale_records", *conflict), ("sales_files", *conflict)]
    )
    assert_rows_equal(
        Store(spark, tmp_path / "out").latest().read("records").select("unit_sales"),
        zip(["5", "1", "many"]),
    )
