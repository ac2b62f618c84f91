"""Test chunking of sales files at record boundaries. The malformed and extreme inputs are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sharetrail.plans import audits, features, refreshes
from sharetrail.plans.inputs import Inputs
from sharetrail.sources import json_pieces, sales_files
from sharetrail.sources.json_pieces import iter_chunks
from sharetrail.sources.sales_files import decode, each_record
from tests.helpers import (
    assert_matches_relation,
    assert_rows_equal,
    run_reference_sql,
    record,
)

words = st.text('a"\\{}[],: é\n', max_size=4)
values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | words,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(words, children, max_size=3),
    max_leaves=6,
)
arrays = st.lists(st.dictionaries(words, values, max_size=3), max_size=5)


def parse_reference_records(text: str) -> list[dict] | None:
    try:
        parsed = json.loads(text)
    except ValueError:
        return None
    return (
        parsed
        if isinstance(parsed, list) and all(isinstance(item, dict) for item in parsed)
        else None
    )


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    arrays,
    st.sampled_from([None, 1]),
    st.integers(0),
    st.integers(0, 1),
    st.sampled_from(["", *'"\\{}[],:0 x']),
)
def test_iter_chunks_matches_stdlib_parser_on_valid_and_malformed_json(
    records, indent, offset, delete_count, inserted_text
):
    text = json.dumps(records, indent=indent)
    text = (
        text[: offset % (len(text) + 1)]
        + inserted_text
        + text[offset % (len(text) + 1) + delete_count :]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(json_pieces, "_PIECE_CHARS", 20)
        if (expected := parse_reference_records(text)) is None:
            with pytest.raises(ValueError):
                list(iter_chunks(text))
        else:
            actual = [
                entry
                for start_index, chunk in iter_chunks(text)
                for entry in enumerate(json.loads(chunk), start_index)
            ]
            assert actual == list(enumerate(expected))


@pytest.mark.parametrize(
    ("member", "status"),
    [
        ('"a":' + "[" * 997 + "]" * 997, "ok"),
        ('"a":' + '[{"b":' * 30_000 + "1" + "}]" * 30_000, "ok"),
        (f'"{"k" * 99_000}":1', "ok"),
        (json.dumps('"é' * 40_000) + ":1", "ok"),
        ('"a":' + "[" * 1200 + "1 2" + "]" * 1200, "bad_payload"),
    ],
    ids=[
        "just too deep",
        "very deep",
        "long key",
        "long escaped key",
        "broken deep inside",
    ],
)
def test_record_exceeding_parser_limits_loads_unless_malformed(
    spark, data_folder, member, status
):
    extreme_record = f"{{{member},{json.dumps(record(units=2))[1:]}"
    data_dir = data_folder(
        sales_files=[
            ("a.json", json.dumps([f"[{json.dumps(record())},{extreme_record}]"]))
        ]
    )
    assert_rows_equal(
        audits.sales_file_audit(spark, data_dir).select("status"), [(status,)]
    )
    assert_rows_equal(
        features.load_sales(spark, data_dir).select("unit_sales"),
        [(1,), (2,)] * (status == "ok"),
    )


def test_large_file_is_parsed_across_tasks_or_rejected_entirely(spark, data_folder):
    payload = json.dumps([record(units=i) for i in range(40_000)])
    contents = {
        "good.json": json.dumps([payload]),
        "broken.json": json.dumps([f"{payload[:-1]},]"]),
    }
    files_df = Inputs(spark, data_folder(sales_files=contents.items())).files(
        "sales_files"
    )
    records_df = decode(
        files_df,
        lambda decoded_df: each_record(decoded_df).withColumn(
            "task", F.spark_partition_id()
        ),
    )
    has_correct_position = F.expr("position = record[' unit_sales']")
    expected = [
        ("good.json", "ok", True, 40_000),
        ("broken.json", "bad_payload", None, 1),
    ]
    assert_rows_equal(
        records_df.groupBy("file_path", "status", has_correct_position).count(),
        expected,
    )
    assert records_df.groupBy("task").count().agg(F.max("count")).first()[0] < 15_000


@pytest.mark.parametrize(
    "job",
    [
        audits.required_fields_audit,
        audits.sales_file_audit,
        audits.sales_repair_list,
        features.load_field_counts,
        refreshes.rolling_month_close,
    ],
)
def test_chunked_files_match_unchunked_results(spark, awkward_data, monkeypatch, job):
    monkeypatch.setattr(sales_files, "LARGEST_WHOLE_BYTES", 100)
    assert_matches_relation(
        job(spark, awkward_data).drop("record_json"),
        run_reference_sql(awkward_data, job.__name__),
    )
