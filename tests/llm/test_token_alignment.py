"""Tests for cross-tokenizer alignment against a sequential scan of both token lists."""

import hashlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sharetrail.llm import queries
from sharetrail.llm.encoding import TEXT_BATCH_BYTES
from sharetrail.llm.token_alignment import align_tokens, find_group_ends
from tests.helpers import assert_rows_equal
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, generate_text


@pytest.fixture(scope="module")
def paths(vocabularies):
    return str(vocabularies / "byte_bpe_50k.json"), str(
        vocabularies / "piece_bpe_32k.model"
    )


def reference_groups(rows: list[tuple], paths: tuple[str, str]) -> list[list[tuple]]:
    """Return each row's alignment groups as (start offset, bytes, A token IDs, B token IDs) tuples."""
    tokenizer = Tokenizer.from_file(paths[0])
    processor = SentencePieceProcessor(model_file=paths[1])
    groups_per_row = []
    tokenizer.encode_special_tokens = True
    for _, text, *_ in rows:
        prefixed_text = f" {text or ''}"
        a, b = tokenizer.encode(
            prefixed_text, add_special_tokens=False
        ), processor.encode(text or "")
        pieces = [
            (
                bytes([int(piece[1:-1], 16)])
                if processor.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in zip(b, map(processor.id_to_piece, b), strict=True)
        ]
        a_ends, b_ends = (
            {
                end: count
                for count, end in enumerate(accumulate(map(len, tokens), initial=0))
            }
            for tokens in (a.tokens, pieces)
        )
        a_ids, data = a.ids, prefixed_text.encode()
        spans = pairwise(
            sorted(a_ends.keys() & b_ends.keys()) if b"".join(pieces) == data else []
        )
        groups_per_row.append(
            [
                (
                    start,
                    data[start:end],
                    a_ids[a_ends[start] : a_ends[end]],
                    b[b_ends[start] : b_ends[end]],
                )
                for start, end in spans
            ]
        )
    return groups_per_row


def reference_summaries(rows: list[tuple], paths: tuple[str, str]) -> list[tuple]:
    groups_per_row = reference_groups(rows, paths)
    max_counts = defaultdict(int)
    summaries = []
    counts = Counter((a[-1], b[-1]) for groups in groups_per_row for *_, a, b in groups)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for row, groups in zip(rows, groups_per_row, strict=True):
        links = [(a[-1], b[-1]) for *_, a, b in groups]
        token_counts = (sum(len(group[side]) for group in groups) for side in (2, 3))
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group[2:]) for group in groups
        )
        link_stats = sum(counts[link] == max_counts[link[1]] for link in links), sum(
            map(counts.get, links)
        )
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        summaries.append(
            (row[0], *token_counts, len(groups), len(links), *link_stats, digest)
        )
    return summaries


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("aab=", max_size=70), max_size=6))
def test_finds_all_shared_token_boundaries(texts):
    # Each character marks a byte where a token ends in tokenizer A ("a"), tokenizer B ("b") or both ("=").
    markers = np.array(list("".join(f"{text}=" for text in texts if text)), "U1")
    a_ends = np.flatnonzero(markers != "b")
    b_ends = np.flatnonzero(markers != "a")
    bounds = np.cumsum(
        [0, *(len(text.replace("b", "")) + bool(text) for text in texts)]
    )
    assert (
        find_group_ends(a_ends, b_ends, bounds).tolist()
        == np.isin(a_ends, b_ends).tolist()
    )


def test_long_span_without_shared_boundary_is_one_group():
    a_ends = np.arange(2, 1_000_001, 2)
    is_group_end = find_group_ends(
        a_ends, np.append(a_ends - 1, a_ends[-1]), np.array([0, len(a_ends)])
    )
    assert np.flatnonzero(is_group_end).tolist() == [len(a_ends) - 1]


def test_edge_case_rows(odd_docs, paths):
    summaries = align_tokens(odd_docs, *paths).summaries()
    assert_rows_equal(summaries, reference_summaries(EDGE_CASE_ROWS, paths))
    assert_rows_equal(
        summaries.filter("groups_sha256 = ''"),
        [(doc_id, *[0] * 6, "") for doc_id in (3, 4, 8)],
    )


def test_empty_input_and_null_text(spark, no_docs, paths):
    assert align_tokens(no_docs, *paths).summaries().isEmpty()
    alignment = align_tokens(make_documents_df(spark, [(1, None)]), *paths)
    assert alignment.groups().isEmpty()
    assert_rows_equal(alignment.summaries(), [(1, *[0] * 6, "")])


def test_groups_reconstruct_text_when_tokens_split_multibyte_characters(spark, paths):
    rows = list(
        enumerate(
            [
                "🌼 中文 naïve",
                "  two  spaces \n\n",
                "a<|endoftext|></s><s><unk><0x41>",
                "\x00 \x01\xad",
            ]
        )
    )
    expected = [
        (row[0], *group)
        for row, groups in zip(rows, reference_groups(rows, paths))
        for group in groups
    ]
    assert b"".join(group[2] for group in expected).decode() == "".join(
        f" {text}" for _, text in rows
    )
    assert_rows_equal(
        align_tokens(make_documents_df(spark, rows), *paths).groups(), expected
    )


def test_text_larger_than_batch_with_duplicate_id(spark, paths):
    rows = [
        (1, f"{generate_text(1, 20)} {'=' * 4000}\n" * 520),
        (1, generate_text(2, 9)),
    ]
    assert len(rows[0][1]) > TEXT_BATCH_BYTES
    assert_rows_equal(
        align_tokens(make_documents_df(spark, rows), *paths).summaries(),
        reference_summaries(rows, paths),
    )


def test_sample_corpus_matches_reference(spark, small_data, paths):
    rows = list(
        zip(
            *pq.read_table(
                f"{small_data}/documents.parquet", columns=["doc_id", "text"]
            )
            .to_pydict()
            .values()
        )
    )
    assert_rows_equal(
        queries.tokenizer_alignment(spark, small_data), reference_summaries(rows, paths)
    )
