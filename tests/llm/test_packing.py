"""Tests that sequence packing includes every token exactly once with little padding."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sharetrail.llm.encoding import TEXT_BATCH_BYTES
from sharetrail.llm.packing import (
    PackingConfig,
    balance_windows,
    fit_windows,
    pack_documents,
)
from sharetrail.llm.queries import build_packed_pieces
from tests.helpers import assert_rows_equal, configured, get_final_plan
from tests.llm.brute_force import assert_packed, token_ids
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    MULTI_PARTITION_CONF,
    make_documents_df,
    generate_text,
)


def reference_karmarkar_karp(lengths: list[int], num_windows: int) -> list[int]:
    """Return nonzero window loads using textbook Karmarkar-Karp, storing all windows of each partial partition."""
    partitions = [[0] * (num_windows - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        partitions.append(
            sorted(
                map(sum, zip(partitions.pop(), reversed(partitions.pop()), strict=True))
            )
        )
    return [load for load in partitions[0] if load]


def lengths_to_ranges(lengths: list[int]) -> list[range]:
    return [range(*bounds) for bounds in pairwise(np.cumsum([0, *lengths]))]


@pytest.mark.parametrize("windows", [1, 2, 3, 7, 40, 90])
def test_balancing_matches_karmarkar_karp(windows):
    lengths = Random(windows).sample(range(1, 10**12), 80)
    balanced = balance_windows(lengths, windows)
    assert [
        sum(lengths[item] for item in items) for _, items in balanced
    ] == reference_karmarkar_karp(lengths, windows)


def test_adds_windows_until_none_exceeds_capacity():
    windows = fit_windows(
        lengths_to_ranges([6] * 100), PackingConfig(capacity=10, unevenness=1)
    )
    assert [list(map(len, window)) for window in windows] == [[6]] * 100


def test_well_balanced_pieces_are_not_split():
    pieces = lengths_to_ranges(Random(0).choices(range(1, 400), k=3000))
    assert {
        piece for window in fit_windows(pieces, PackingConfig()) for piece in window
    } == set(pieces)


@pytest.mark.parametrize(
    ("length", "pieces"),
    [(1366, 1000), (1500, 1000), (2049, 1000), (3000, 1000), (2100, 3)],
)
def test_poorly_fitting_pieces_are_split_and_rebalanced(length, pieces):
    windows = fit_windows(lengths_to_ranges([length] * pieces), PackingConfig())
    loads = [sum(map(len, window)) for window in windows]
    assert len(windows) <= 1.031 * length * pieces / 4096 + 1
    assert max(loads) <= 4096 and loads == pytest.approx(
        [sum(loads) / len(loads)] * len(loads), rel=0.06
    )


@settings(derandomize=True, database=None)
@given(st.lists(st.integers(1, 16), min_size=1, max_size=80))
def test_windows_cover_every_position_once_within_capacity(lengths):
    windows = fit_windows(lengths_to_ranges(lengths), PackingConfig(capacity=16))
    assert sorted(
        pos for window in windows for piece in window for pos in piece
    ) == list(range(sum(lengths)))
    assert all(0 < sum(map(len, window)) <= 16 and all(window) for window in windows)


def test_edge_case_rows(odd_docs, vocabularies):
    tokenizer = Tokenizer.from_file(str(vocabularies / "word_bpe_49k.json"))
    assert_packed(build_packed_pieces(odd_docs).collect(), EDGE_CASE_ROWS, tokenizer)


def test_pieces_of_a_row_share_copy_number_despite_duplicate_ids(spark, vocabularies):
    texts = [
        generate_text(1, 5),
        generate_text(2, 6000),
        generate_text(2, 6000),
        generate_text(3, 3000),
        generate_text(4, 1000) * 400,
    ]
    pieces = build_packed_pieces(
        make_documents_df(
            spark, [(doc_id, text) for doc_id in (7, None) for text in texts]
        )
    ).collect()
    tokenizer = Tokenizer.from_file(str(vocabularies / "word_bpe_49k.json"))
    text_by_token_count = {len(token_ids(tokenizer, text)): text for text in texts}
    first_pieces = sorted(
        (piece for piece in pieces if not piece.start), key=lambda piece: piece.copy
    )
    assert len(first_pieces) == 2 * len(texts) and len(texts[-1]) > TEXT_BATCH_BYTES
    assert_packed(
        pieces,
        [
            (piece.doc_id, text_by_token_count[piece.doc_tokens])
            for piece in first_pieces
        ],
        tokenizer,
    )


def test_duplicate_ids_do_not_cause_partition_skew(spark, vocabularies):
    docs = make_documents_df(
        spark, [(None, generate_text(seed, 20)) for seed in range(1000)]
    )
    sequences = pack_documents(
        docs, str(vocabularies / "word_bpe_49k.json"), PackingConfig(pool_pieces=125)
    )
    tokens_per_partition = [
        row[1]
        for row in sequences.groupBy(F.spark_partition_id()).sum("n_tokens").collect()
    ]
    assert max(tokens_per_partition) < 0.2 * sum(tokens_per_partition)


def test_empty_input(no_docs, vocabularies):
    assert build_packed_pieces(no_docs, str(vocabularies)).isEmpty()


def test_multi_pool_sequences_match_their_pieces_and_are_deterministic(
    spark, vocabularies
):
    rows = [(i, generate_text(i, i % 40)) for i in range(300)] + [
        (7, generate_text(7, 7))
    ] * 200
    path = str(vocabularies / "word_bpe_49k.json")
    config = PackingConfig(capacity=100, pad_id=1, pool_pieces=30)
    sequences = pack_documents(make_documents_df(spark, rows), path, config).collect()
    tokenizer = Tokenizer.from_file(path)
    ids = {doc_id: token_ids(tokenizer, text) for doc_id, text in rows}
    for sequence in sequences:
        expected_ids = [
            token_id
            for piece in sequence.pieces
            for token_id in ids[piece.doc_id][piece.start :][: piece.length]
        ]
        padding = (
            []
            if len(expected_ids).bit_count() == 1
            else [1] * (100 - len(expected_ids))
        )
        assert np.frombuffer(
            sequence.ids, "<u4"
        ).tolist() == expected_ids + padding and sequence.n_tokens == len(expected_ids)
    assert sum(sequence.n_tokens for sequence in sequences) == sum(
        len(ids[doc_id]) for doc_id, _ in rows
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    with configured(spark, MULTI_PARTITION_CONF):
        rerun_df = pack_documents(make_documents_df(spark, rows[::-1]), path, config)
        assert_rows_equal(rerun_df, sequences)
    assert get_final_plan(rerun_df).count("Exchange") == 1
