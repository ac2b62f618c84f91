"""Read and write web pages as WARC 1.1 archives (ISO 28500) with deduplicated payloads.

Each record is a separate gzip member, so it can be fetched by offset. The ``Page-ID`` and ``Refers-To-Page-ID`` headers
hold ids from the page table. Deduplication uses only payload digests, and pages are partitioned into files by id, so
even a payload shared by a third of all pages causes no skew.
"""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharetrail.llm import file_sets
from sharetrail.llm.tasks import rebatch_by_bytes
from sharetrail.operators.batches import Batches, Columns, map_batches
from sharetrail.operators.skew import with_group_aggregates
from sharetrail.operators.validation import require_columns
from sharetrail.runtime import staged
from sharetrail.sources.filesystem import Folder

RECORD_SCHEMA = (
    "page_id bigint, url string, date string, record_type string, payload_bytes bigint, payload_digest string, "
    "refers_to bigint, file string, offset bigint, length bigint"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = zlib.MAX_WBITS + 16
_BLANK_LINE = b"\r\n\r\n"
_BATCH_BYTES = 2**22
_READ_BYTES = 2**14


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = 0,
    level: int = 4,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, with the full UTF-8 HTML as its payload.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest id is written as the
    response record and the rest as revisit records. Duplicates of its id and payload are also revisits. Null HTML is
    treated as empty, null ids sort first, a null or empty URL becomes ``about:blank``, and invalid URL characters are
    percent-encoded. If ``fetched_at`` is omitted or null, the date defaults to the Unix epoch. Empty input produces an
    empty file set. Other columns are ignored.

    Returns:
        The manifest: each ``file`` with its ``n_records`` and ``n_bytes``.
    """
    folder = file_sets.resolve_output_folder(pages.sparkSession, path)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    timestamp = (F.lit(None) if fetched_at is None else fetched_at).cast("timestamp")
    key = F.struct(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    captures = require_columns(pages, ["page_id", "url", "html"], "pages").select(
        key.alias("key"),
        F.coalesce(
            F.nullif(F.col("url").cast("string"), F.lit("")), F.lit("about:blank")
        ).alias("url"),
        F.coalesce(F.unix_seconds(timestamp), F.lit(0)).alias("seconds"),
        payload.alias("payload"),
    )
    earliest = staged(
        captures.groupBy("key").agg(
            F.min(F.struct("key.page_id", "seconds", "url")).alias("capture")
        )
    )
    by_digest = earliest.withColumn("digest", F.col("key.digest"))
    originals = with_group_aggregates(
        by_digest, "digest", "key", F.max("capture").alias("original")
    )
    joined = captures.join(originals.select("key", "original"), "key")
    ranked = joined.withColumn(
        "repeat",
        F.row_number().over(Window.partitionBy("key").orderBy("seconds", "url")) - 1,
    )
    is_original = F.col("key.page_id").eqNullSafe(F.col("original.page_id")) & (
        F.col("repeat") == 0
    )
    refers_to = F.when(
        ~is_original & (F.length("payload") >= min_revisit_bytes), F.col("original")
    ).alias("original")
    records = ranked.select("key.*", "repeat", "url", "seconds", "payload", refers_to)
    records = records.sortWithinPartitions("page_id", "digest", "repeat").withColumn(
        "part", F.spark_partition_id()
    )
    files = map_batches(
        records,
        "file string, n_records bigint, n_bytes bigint",
        _write_archive,
        folder,
        level,
    )
    file_sets.commit(files, folder)
    return file_sets.manifest(pages.sparkSession, folder)


def read_archives(
    spark: SparkSession, path: str, *, payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records of an archive set, with the :data:`RECORD_SCHEMA` columns and ``payload``.

    Size and digest describe the full payload, even for revisit records, whose ``payload`` is null. If ``payloads`` is
    false, every ``payload`` is null. ``offset`` and ``length`` locate the record in its ``file``. The read fails on a
    truncated file or a payload digest mismatch.
    """
    files = file_sets.repartition_by_file(file_sets.manifest(spark, path))
    folder = Folder(spark, path).path
    return map_batches(
        files, f"{RECORD_SCHEMA}, payload binary", _read_archives, folder, payloads
    )


def fetch_records(captures: DataFrame, path: str) -> DataFrame:
    """Like :func:`read_archives`, but read only the record at each capture's ``file``, ``offset`` and ``length``."""
    locations = captures.select("file", "offset", "length").sortWithinPartitions(
        "file", "offset"
    )
    return map_batches(
        locations,
        f"{RECORD_SCHEMA}, payload binary",
        _fetch,
        Folder(captures.sparkSession, path).path,
    )


def _write_archive(batches: Batches, folder: str, level: int) -> Columns:
    if (first_batch := next(batches, None)) is None:
        return
    file_name = f"pages-{first_batch['part'][0].as_py():08d}.warc.gz"
    n_records = 0
    with file_sets.create(folder, file_name) as stream:
        for batch in rebatch_by_bytes(
            chain([first_batch], batches), "payload", _BATCH_BYTES
        ):
            rows = batch.drop_columns("part").to_pylist()
            stream.write(
                b"".join(
                    zlib.compress(_build_record(**row), level, _GZIP_WBITS)
                    for row in rows
                )
            )
            n_records += len(rows)
        size = stream.tell()
    yield [file_name], [n_records], [size]


def _build_record(
    page_id: int | None,
    digest: bytes,
    repeat: int,
    url: str,
    seconds: int,
    payload: bytes,
    original: dict | None,
) -> bytes:
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers if original else http_headers + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest, repeat),
        "WARC-Date": _format_warc_date(seconds),
        "WARC-Target-URI": _encode_url(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Page-ID": page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original["page_id"], digest, 0),
            "WARC-Refers-To-Target-URI": _encode_url(original["url"]),
            "WARC-Refers-To-Date": _format_warc_date(original["seconds"]),
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _format_headers(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _make_record_id(page_id: int | None, digest: bytes, repeat: int) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest.hex()}/{repeat}').urn}>"
    )


def _format_warc_date(seconds: int) -> str:
    return datetime.fromtimestamp(seconds, UTC).isoformat().replace("+00:00", "Z")


def _encode_url(url: str) -> str:
    return quote(url, safe=string.punctuation)


def _read_archives(batches: Batches, folder: str, payloads: bool) -> Columns:
    for file_name in chain.from_iterable(
        batch["file"].to_pylist() for batch in batches
    ):
        with file_sets.open_stream(folder, file_name) as stream:
            yield from _parse_record_batches(
                file_name, _iter_gzip_members(stream), payloads
            )


def _fetch(batches: Batches, folder: str) -> Columns:
    for file_name, locations in groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches), itemgetter("file")
    ):
        with file_sets.open_file(folder, file_name) as source:
            spans = map(itemgetter("offset", "length"), locations)
            members = (
                (
                    offset,
                    length,
                    zlib.decompress(source.read_at(length, offset), _GZIP_WBITS),
                )
                for offset, length in spans
            )
            yield from _parse_record_batches(file_name, members, payloads=True)


def _parse_record_batches(
    file_name: str, members: Iterator[tuple[int, int, bytes]], payloads: bool
) -> Columns:
    rows, buffered_bytes = [], 0
    for offset, length, record in members:
        *values, payload = _parse(record)
        rows.append((*values, file_name, offset, length, payload if payloads else None))
        if (buffered_bytes := buffered_bytes + len(record)) >= _BATCH_BYTES:
            yield list(zip(*rows, strict=True))
            rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows, strict=True))


def _iter_gzip_members(stream: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise ValueError(f"the archive is cut off in the record at {offset}")
            parts.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(parts)
        offset += length


def _parse(record: bytes) -> tuple:
    fields, body = _parse_message(record)
    http_headers, payload = _parse_message(body[: int(fields["Content-Length"])])
    record_type = fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if record_type == "revisit":
        size = int(http_headers["Content-Length"])
        payload = None
    elif base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest:
        size = len(payload)
    else:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not have its stated digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return (
        page_id,
        fields["WARC-Target-URI"],
        fields["WARC-Date"],
        record_type,
        size,
        digest,
        refers_to,
        payload,
    )


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
