"""Test WARC round trips and capture index ordering. All URLs are synthetic."""

import base64
import gzip
import hashlib
import re
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from sharetrail.llm.capture_index import (
    read_capture_history,
    merge_runs,
    read_capture_index,
    url_key,
    write_capture_index,
)
from sharetrail.llm.warc import fetch_records, read_archives, write_archives
from sharetrail.runtime import create_small_dataframe
from tests.helpers import assert_rows_equal, configured
from tests.llm.samples import MULTI_PARTITION_CONF, generate_text

WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
PAGES = [
    (1, "http://example.com/a", "<p>same</p>"),
    (5, "http://example.com/b", "<p>same</p>"),
    (5, "http://example.com/b", "<p>same</p>"),
    (None, "http://example.com/c", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    (-4, "http://example.com/é x\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
    (6, "not an address", generate_text(1, 300_000)),
]


def make_pages_df(spark, rows):
    df = create_small_dataframe(spark, rows, "page_id bigint, url string, html string")
    return df.withColumns(
        {name: F.lit(name) for name in ("key", "payload", "original", "part", "digest")}
    )


def test_edge_case_pages_round_trip_as_responses_and_revisits(spark, tmp_path):
    write_archives(make_pages_df(spark, PAGES), str(tmp_path))
    payloads = [(html or "").encode() for _, _, html in PAGES]
    expected = [
        (
            page[0],
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            refers_to,
            None if refers_to else payload,
        )
        for page, payload, refers_to in zip(
            PAGES, payloads, [5, None, 5, 5, 3, None, None, None], strict=True
        )
    ]
    records_df = read_archives(spark, str(tmp_path))
    assert_rows_equal(
        records_df.select(
            "page_id", "payload_bytes", "payload_digest", "refers_to", "payload"
        ),
        expected,
    )
    assert records_df.filter(
        "(record_type = 'revisit') != (refers_to IS NOT NULL)"
    ).isEmpty()
    write_capture_index(records_df, f"{tmp_path}/index")
    index_df = read_capture_index(spark, f"{tmp_path}/index").orderBy("position")
    assert [row.page_id for row in index_df.collect()] == [2, 3, -4, 1, 5, 5, None, 6]
    assert_rows_equal(
        fetch_records(index_df.filter("page_id < 6"), str(tmp_path)),
        records_df.filter("page_id < 6"),
    )


def test_each_record_is_a_standalone_gzip_member_at_its_offset(spark, tmp_path):
    write_archives(make_pages_df(spark, PAGES), str(tmp_path), min_revisit_bytes=1)
    headers = []
    for record in read_archives(spark, str(tmp_path)).collect():
        compressed = Path(tmp_path, record.file).read_bytes()[record.offset :][
            : record.length
        ]
        header, _, body = gzip.decompress(compressed).partition(b"\r\n\r\n")
        headers.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and body[int(headers[-1]["Content-Length"]) :] == b"\r\n\r\n"
        )
    headers_by_id = {header["WARC-Record-ID"]: header for header in headers}
    originals = [
        headers_by_id[header["WARC-Refers-To"]]
        for header in headers
        if header["WARC-Type"] == "revisit"
    ]
    assert len(headers_by_id) == len(PAGES)
    assert [(header["WARC-Type"], header["Page-ID"]) for header in originals] == [
        ("response", "5")
    ] * 3


def test_reading_truncated_archive_raises(spark, tmp_path):
    archive_path = Path(
        tmp_path,
        write_archives(make_pages_df(spark, PAGES[:1]), str(tmp_path)).first().file,
    )
    archive_path.write_bytes(archive_path.read_bytes()[:-9])
    with pytest.raises(PythonException, match="cut off"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_archives_and_empty_index(spark, tmp_path):
    assert write_archives(make_pages_df(spark, []), str(tmp_path)).isEmpty()
    write_capture_index(read_archives(spark, str(tmp_path)), f"{tmp_path}/index")
    assert read_capture_index(spark, f"{tmp_path}/index").isEmpty()


@settings(derandomize=True, database=None)
@given(st.lists(st.lists(st.text("abc", max_size=3)).map(sorted), max_size=13))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(list(map(iter, runs)))) == sorted(
        line for run in runs for line in run
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTP://WWW.Example.com:80": "com,example)/",
        "https://user@blog.example.com:443/A/?b=2&a=1#top": "com,example,blog)/A?a=1&b=2",
        "http://example.com:8080/x?": "com,example:8080)/x",
        "about:blank": "about:blank",
    }
    urls_df = create_small_dataframe(spark, zip(expected_keys), "url string")
    assert_rows_equal(
        urls_df.select("url", url_key(F.col("url"))), expected_keys.items()
    )


def test_index_is_globally_sorted_and_splits_hot_url_across_ranges(spark, tmp_path):
    rng, index_path = Random(0), f"{tmp_path}/index"
    hosts = [f"site{rng.randrange(99)}" if i % 3 else "hot" for i in range(1500)]
    rows = [
        (i - 20, f"https://{host}.example.com/", str(i)) for i, host in enumerate(hosts)
    ]
    with configured(spark, MULTI_PARTITION_CONF):
        write_archives(
            make_pages_df(spark, rows),
            str(tmp_path),
            fetched_at=F.timestamp_seconds(F.pmod("page_id", F.lit(7))),
        )
        write_capture_index(
            read_archives(spark, str(tmp_path)), index_path, ranges=8, page_lines=3
        )
    index_rows = read_capture_index(spark, index_path).orderBy("position").collect()
    expected = sorted(
        (f"com,example,{host})/", (i - 20) % 7, i - 20) for i, host in enumerate(hosts)
    )
    assert [(row.position, row.page_id) for row in index_rows] == list(
        enumerate(page_id for *_, page_id in expected)
    )
    assert (
        spark.read.parquet(index_path)
        .groupBy("range")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 350
    )
    history = read_capture_history(
        spark, index_path, "http://HOT.example.com"
    ).collect()
    assert [row.page_id for row in history] == [
        page_id for *_, page_id in expected[:500]
    ]
