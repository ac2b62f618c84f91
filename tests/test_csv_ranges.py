"""Test that byte-range CSV reads return the same records regardless of split boundaries. All data is synthetic."""

import csv
import io
from random import Random

import pytest
from pyspark.sql import functions as F

from sharetrail.errors import DataQualityError
from sharetrail.plans import features
from sharetrail.runtime import create_small_dataframe
from sharetrail.sources import crm_files
from sharetrail.sources.crm_files import (
    parse_loose_files,
    parse_packed_files,
    load_parsed_rows,
    filter_records,
)
from sharetrail.sources.crm_log import load_crm_log
from sharetrail.sources.csv_ranges import plan_ranges, read_ranges
from sharetrail.sources.files import list_files
from sharetrail.sources.store import Store
from tests.helpers import (
    assert_rows_equal,
    get_final_plan,
    month,
    write_files,
    written_plans,
)

HEADER = "acct_id,event_type,date\n"
CRM_CSV = (
    "note,date,acct_id,event_type\n"
    '"looks like\n,2021-1-9,B,call\n""a record""",2021-1-5,A,call\n'
    "\n"
    ",2021-1-6,,visit\r\n"
    'late,2021-02-30,"C\n",\n'
    ",soon"
)


def to_csv_text(rows: list[list[str]], **dialect) -> str:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def read_reference_records(content: str) -> list[tuple]:
    """Return each record's number, starting line and first three fields, as parsed by ``csv.reader``."""
    reader = csv.reader(io.StringIO(content, newline="\n"))
    records = []
    start_line = 1
    for fields in reader:
        records += [
            (
                len(records),
                start_line,
                *(field or None for field in [*fields, "", ""][:3]),
            )
        ] * bool(fields)
        start_line = reader.line_num + 1
    return records[1:]


@pytest.mark.parametrize("range_bytes", [1, 7, 64])
def test_records_and_line_numbers_match_stdlib_csv_reader(spark, tmp_path, range_bytes):
    rng, contents = Random(range_bytes), {}
    for i in range(40):
        fields = [
            "".join(rng.choices('ab ,""\r\n\né', k=rng.randrange(6))) for _ in range(20)
        ]
        rows = [rng.sample(fields, length % 5) for length in range(9)]
        dialect = {"quoting": i % 2, "lineterminator": rng.choice(["\n", "\r\n"])}
        contents[f"{i}.csv"] = "\n" * (i % 3) + HEADER + to_csv_text(rows, **dialect)
    actual_df = filter_records(
        parse_loose_files(
            spark, str(write_files(tmp_path, contents)), range_bytes=range_bytes
        )
    )
    assert_rows_equal(
        actual_df,
        [
            (name, *record)
            for name, content in contents.items()
            for record in read_reference_records(content)
        ],
    )


def test_range_read_matches_whole_file_read_for_stray_and_unclosed_quotes(
    spark, tmp_path
):
    rng = Random(0)
    contents = {
        f"{i}.csv": HEADER + "".join(rng.choices('aa,,""\n\r', k=i % 50))
        for i in range(400)
    }
    contents |= {
        "inch.csv": f'{HEADER}A,5" disk,x\nB,call,y\n',
        "open.csv": f'{HEADER[:-1]},"note\nA,call,x\nB,call,y',
    }
    unsplit_df = filter_records(
        parse_packed_files(
            create_small_dataframe(
                spark, contents.items(), "file_path string, content string"
            )
        )
    )
    split_df = filter_records(
        parse_loose_files(spark, str(write_files(tmp_path, contents)), range_bytes=5)
    ).drop("line_number")
    assert_rows_equal(split_df, unsplit_df)
    assert split_df.filter("acct_id = 'B'").count() == 2


def test_large_file_is_split_evenly_across_cores_without_shuffling_text(
    spark, tmp_path
):
    note = 'long, "quoted"\nB,call,2021-1-1\n' * 20_000
    rows = [
        [str(i), note if i == 70_000 else "two\nlines", "x"] for i in range(200_000)
    ]
    path = write_files(tmp_path, {"log.csv": HEADER + to_csv_text(rows)}) / "log.csv"
    records_df = filter_records(parse_loose_files(spark, str(path), range_bytes=2**15))
    has_expected_position = F.expr(
        "record_number = acct_id + 1 AND line_number = 2 + 2 * acct_id + IF(acct_id > 70000, 39999, 0)"
    )
    assert_rows_equal(
        records_df.groupBy("event_type", has_expected_position).count(),
        [(note, True, 1), ("two\nlines", True, 199_999)],
    )
    partition_sizes = [
        size for _, size in records_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        max(partition_sizes) < 1.3 * len(rows) / spark.sparkContext.defaultParallelism
    )
    assert "Exchange" not in get_final_plan(records_df).partition("MapInArrow")[0]


def test_large_packed_files_are_split_across_tasks_and_match_unsplit_load(
    spark, monkeypatch
):
    rows = [[str(i), "two\nlines " * 50, f"2021-1-{i % 33}"] for i in range(14_000)]
    contents = {
        "../huge.csv": HEADER + to_csv_text(rows),
        "log.csv": CRM_CSV,
        "other.csv": "a,b\n" * 50,
        "lost.csv": None,
    }
    files_df = create_small_dataframe(
        spark,
        (contents | {"small.csv": f"{HEADER}A"}).items(),
        "file_path string, content string",
    )
    with written_plans(spark) as plans:
        unsplit_result = crm_files.load_crm_files(files_df)
    assert len(plans) == 1 and "MapInArrow" not in plans[0]
    monkeypatch.setattr(crm_files, "LARGEST_WHOLE_BYTES", 100)
    split_result = crm_files.load_crm_files(files_df)
    assert_rows_equal(split_result.accepted, unsplit_result.accepted)
    assert_rows_equal(split_result.rejected, unsplit_result.rejected)
    assert split_result.field_counts == unsplit_result.field_counts
    counts_by_task = (
        split_result.records.select(F.input_file_name().alias("part"))
        .groupBy("part")
        .count()
        .collect()
    )
    assert max(size for _, size in counts_by_task) < len(rows) / 2


def test_files_without_valid_header_are_rejected_once(spark, tmp_path):
    contents = {
        "empty": "",
        "blank": "\r\n" * 9,
        "other": "acct_id,event_type,Date\nA,call,2021-1-1\n",
        "bare": HEADER,
    }
    result = load_parsed_rows(
        parse_loose_files(spark, str(write_files(tmp_path, contents)), range_bytes=4)
    )
    missing_columns = [
        ("empty", "acct_id, event_type, date"),
        ("blank", "acct_id, event_type, date"),
        ("other", "date"),
    ]
    assert result.accepted.isEmpty()
    assert_rows_equal(result.rejected.select("file_path", "value"), missing_columns)


def test_empty_directory_has_no_records_and_missing_file_is_marked_unreadable(
    spark, tmp_path
):
    assert parse_loose_files(spark, str(tmp_path)).isEmpty()
    listing_df = create_small_dataframe(
        spark, [("gone.csv", 10)], "file_path string, size_bytes bigint"
    )
    assert_rows_equal(
        plan_ranges(listing_df, str(tmp_path), 5).select("unreadable"), [(True,)] * 2
    )


def test_read_ranges_ignores_appends_but_fails_on_rewrites_after_planning(
    spark, tmp_path
):
    input_dir = str(write_files(tmp_path, {"log.csv": f"{HEADER}A,call,x\n"}))
    records_df = read_ranges(
        plan_ranges(list_files(spark, input_dir), input_dir), input_dir
    )
    write_files(tmp_path, {"log.csv": f"{HEADER}A,call,x\nB,call,y\n"})
    assert_rows_equal(records_df, [("log.csv", 1, 2, "A,call,x")])
    write_files(tmp_path, {"log.csv": f"{HEADER}A\nB\nC\nD\nE\n"})
    with pytest.raises(Exception, match="has changed while it was read"):
        records_df.count()


def test_load_crm_log_keeps_all_records_and_reports_error_line_numbers(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"crm_log.csv": CRM_CSV})
    expected = [
        (
            1,
            2,
            "A",
            "call",
            month(1, 5),
            'looks like\n,2021-1-9,B,call\n"a record"',
            "ok",
        ),
        (2, 6, None, "visit", month(1, 6), None, "no_account"),
        (3, 7, "C\n", None, None, "late", "no_date"),
        (4, 9, None, None, None, None, "no_date"),
    ]
    assert_rows_equal(
        features.load_crm_log(spark, str(input_dir), output_dir=tmp_path / "out"),
        expected,
    )
    snapshot = Store(spark, tmp_path / "out").latest()
    assert_rows_equal(
        snapshot.read("events").select("acct_id", "date"), [("A", month(1, 5))]
    )
    expected_rejected = [
        (6, "no_account", None),
        (7, "date_no_such_day", "2021-02-30"),
        (9, "date_bad_format", "soon"),
    ]
    assert_rows_equal(
        snapshot.read("quarantine").select("line_number", "reason", "value"),
        expected_rejected,
    )
    assert (input_dir / "crm_log.csv").read_bytes() == CRM_CSV.encode()


@pytest.mark.parametrize(
    ("content", "strict", "message"),
    [
        (CRM_CSV, True, "'2021-02-30' in line 7 of log.csv"),
        ("acct_id,date\n", False, "missing_columns 'event_type'"),
    ],
    ids=["bad date", "missing column"],
)
def test_rejected_log_reports_first_error_and_publishes_nothing(
    spark, tmp_path, content, strict, message
):
    store = Store(spark)
    with pytest.raises(DataQualityError, match=message):
        load_crm_log(
            str(write_files(tmp_path, {"log.csv": content}) / "log.csv"),
            store,
            strict=strict,
            range_bytes=9,
        )
    assert not store.latest().version
