"""Tests for the jobs on the sample corpus against SQL or plain Python reference implementations."""

import base64
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sharetrail.llm import definitions, queries
from sharetrail.llm.__main__ import main
from tests.helpers import assert_matches_relation, assert_rows_equal
from tests.llm import brute_force


@pytest.fixture(scope="module")
def corpus(medium_data):
    table = pq.read_table(
        f"{medium_data}/documents.parquet", columns=["doc_id", "text", "lang", "source"]
    )
    return sorted(
        tuple((row | {"text": row["text"] or ""}).values()) for row in table.to_pylist()
    )


@pytest.fixture
def sql(medium_data):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.read_parquet(f"{medium_data}/{name}.parquet").create_view(name)
    return connection.sql


def test_token_files(spark, medium_data, corpus, vocabularies):
    tokenizer = Tokenizer.from_file(str(vocabularies / "byte_bpe_50k.json"))
    expected = []
    start = 0
    for doc_id, text, *_ in corpus:
        ids = brute_force.token_ids(tokenizer, text)
        expected.append((doc_id, start, len(ids), brute_force.checksum(ids)))
        start += len(ids)
    assert_rows_equal(queries.grammar_token_files(spark, medium_data), expected)


def test_line_dedup_removes_duplicates_and_links_them_to_retained_lines(
    spark, medium_data, corpus
):
    result = queries.fuzzy_line_dedup(spark, medium_data).collect()
    retained_counts = Counter(
        line for row in result for line in row.text.split("\n") if line.strip()
    )
    lines = {doc_id: text.split("\n") for doc_id, text, *_ in corpus}
    assert len(result) == len(corpus) and set(retained_counts.values()) == {1}
    assert all(
        lines[removed.keep_id][removed.keep_line_no] in retained_counts
        for row in result
        for removed in row.removed
    )


def test_token_counts(spark, medium_data, corpus, vocabularies):
    processor = SentencePieceProcessor(
        model_file=str(vocabularies / "piece_bpe_32k.model")
    )
    counts = [
        (doc_id, len(text.encode()), len(processor.encode(text)))
        for doc_id, text, *_ in corpus
    ]
    result = queries.spliced_token_counts(spark, medium_data).drop(
        "n_chunks", "overlap_chars"
    )
    assert_rows_equal(result, [(*row, row[2] > 4096) for row in counts])


def test_packing(spark, medium_data, corpus, vocabularies):
    pieces = queries.balanced_packing(spark, medium_data).collect()
    tokenizer = Tokenizer.from_file(str(vocabularies / "word_bpe_49k.json"))
    assert brute_force.assert_packed(pieces, corpus, tokenizer) < 0.035


def test_simhash_components(spark, medium_data, corpus):
    components = brute_force.simhash_components(corpus)
    expected = [
        (doc_id, f"{fingerprint:016x}", component, doc_id == component)
        for doc_id, fingerprint, component in components
    ]
    assert_rows_equal(queries.simhash_components(spark, medium_data), expected)


def test_exact_dedup(spark, medium_data, sql):
    assert_matches_relation(
        queries.exact_dedup(spark, medium_data), sql(definitions.EXACT_DUPLICATES_SQL)
    )


def test_base_quality(spark, medium_data, sql):
    expected = sql(definitions.BASE_QUALITY_SQL)
    assert_matches_relation(
        queries.compression_quality(spark, medium_data).select(expected.columns),
        expected,
    )


def test_source_mix(spark, medium_data):
    rows = queries.pareto_source_mix(spark, medium_data).toPandas()
    sources = rows.groupby("source")
    targets = brute_force.compute_source_targets(
        {source: int(size) for source, size in sources["size"].sum().items()}
    )
    assert sources.target.max().to_dict() == pytest.approx(
        {source: float(value) for source, value in targets.items()}
    )
    assert (
        (sources.taken.sum() - sources.target.max()).abs() <= sources["size"].max() / 2
    ).all()


def test_archive_records(spark, medium_data, sql):
    expected = [
        (page_id, size, base64.b32encode(bytes.fromhex(sha1)).decode(), *other_fields)
        for page_id, size, sha1, *other_fields in sql(
            definitions.ARCHIVE_RECORDS_SQL
        ).fetchall()
    ]
    assert_rows_equal(
        queries.web_archive_index(spark, medium_data).drop(
            "url_key", "date", "position"
        ),
        expected,
    )


def test_language_accuracy_on_held_out_split(spark, medium_data, corpus):
    labels = {doc_id: lang for doc_id, _, lang, _ in corpus}
    held_out = queries.language_mixtures(spark, medium_data).where("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        key for key in labels if zlib.crc32(str(key).encode()) % 3 == 1
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )


def test_cli_writes_job_result_and_output_files(spark, small_data, tmp_path):
    main(["web_archive_index", small_data, str(tmp_path)])
    assert len(pq.read_table(tmp_path / "result")) == len(
        pq.read_table(f"{small_data}/pages.parquet")
    )
    assert list(tmp_path.glob("files/archives/*.warc.gz"))
    with pytest.raises(SystemExit, match="2"):
        main(["web_archive_index", small_data, str(tmp_path), "--index-dir", "nowhere"])
