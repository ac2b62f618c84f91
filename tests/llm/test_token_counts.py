"""Tests that chunked token counts match the counts from encoding each text in a single pass."""

from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from sharetrail.llm.token_counts import count_tokens
from tests.helpers import assert_rows_equal
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, generate_text


@pytest.fixture
def model(vocabularies):
    return str(vocabularies / "piece_bpe_32k.model")


def assert_matches_unchunked(docs, rows, model_path, **chunk_options):
    result = count_tokens(docs, model_path, **chunk_options).collect()
    processor = SentencePieceProcessor(model_file=model_path)
    expected = [
        (doc_id, len((text or "").encode()), len(processor.encode(text or "")))
        for doc_id, text, *_ in rows
    ]
    assert_rows_equal([row[:3] for row in result], expected)
    return {row.doc_id: row for row in result}


@pytest.mark.parametrize("sizes", [{}, {"chunk_chars": 16, "overlap_chars": 12}])
def test_edge_case_rows(odd_docs, model, sizes):
    assert (
        assert_matches_unchunked(odd_docs, EDGE_CASE_ROWS, model, **sizes)[6].n_chunks
        > 5
    )


def test_empty_input(no_docs, model):
    assert count_tokens(no_docs, model).isEmpty()


def test_overlap_increases_only_when_chunks_do_not_align(spark, model):
    rows = [
        (1, generate_text(1, 300)),
        (2, f"{generate_text(2, 50)} {'=' * 90} {generate_text(3, 300)}"),
        (3, "a" * 5000),
        (4, " " * 777),
    ]
    counts = assert_matches_unchunked(
        make_documents_df(spark, rows), rows, model, chunk_chars=64, overlap_chars=16
    )
    assert [counts[doc_id].overlap_chars for doc_id in (1, 2)] == [16, 128]
    assert counts[2].n_chunks > 1 and counts[3].n_chunks == 1


def test_counts_are_exact_for_arbitrary_chunk_boundaries(spark, model):
    rng = Random(0)
    fragments = [*"ab .\n▁中🌼é́", "  ", "the", "tion", "<s>", "0x", "...."]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 90)))
        for doc_id in range(900)
    ]
    assert_matches_unchunked(
        make_documents_df(spark, rows), rows, model, chunk_chars=7, overlap_chars=5
    )
