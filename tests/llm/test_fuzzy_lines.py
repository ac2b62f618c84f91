"""Test fuzzy line deduplication against a brute-force all-pairs comparison."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from sharetrail.llm import minhash
from sharetrail.llm.fuzzy_lines import LineMatchConfig, deduplicate_fuzzy_lines
from tests.helpers import configured
from tests.llm.brute_force import remove_fuzzy_duplicate_lines
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    MULTI_PARTITION_CONF,
    make_documents_df,
    generate_text,
)


def assert_matches_brute_force(docs_df, rows, config=LineMatchConfig()):
    result = deduplicate_fuzzy_lines(docs_df, config).collect()
    actual = [(row.doc_id, row.text, list(map(tuple, row.removed))) for row in result]
    assert sorted(actual, key=repr) == sorted(
        remove_fuzzy_duplicate_lines(rows), key=repr
    )
    return result


def random_text(seed: int, length: int) -> str:
    return "".join(Random(seed).choices("abcdefghijklmnopqrstuvwxyzéя中🌼", k=length))


def test_edge_case_rows(odd_docs):
    assert_matches_brute_force(odd_docs, EDGE_CASE_ROWS)


def test_empty_input(no_docs):
    assert deduplicate_fuzzy_lines(no_docs).isEmpty()


def test_different_texts_with_same_id_are_separate_documents(spark):
    shared_line = generate_text(1, 30)
    unique_lines = [generate_text(seed, 30) for seed in (2, 3, 4)]
    result = deduplicate_fuzzy_lines(
        make_documents_df(
            spark, [(7, f"{line}\n{shared_line}") for line in unique_lines]
        )
    ).collect()
    assert sorted(line for row in result for line in row.text.split("\n")) == sorted(
        [shared_line, *unique_lines]
    )
    assert sorted(list(map(tuple, row.removed)) for row in result) == [
        [],
        [(1, 7, 1)],
        [(1, 7, 1)],
    ]


def test_threshold_is_exact_and_matches_are_transitive(spark):
    text = random_text(1, 200)
    other_text = random_text(2, 200)
    long_text = generate_text(3, 30_000)
    # Each 97-character slice has 90 shingles. Shifting by 10 gives a Jaccard similarity of exactly 0.8; by 11, just below.
    rows = [
        (3, f"{text[20:117]}\n\nshort\n{long_text}"),
        (2, f"{other_text[:97]}\n\n{other_text[11:108]}\nshort\nshorT\nshort"),
        (1, f"{text[:97]}\n{long_text[9:]}!"),
        (4, text[10:107]),
    ]
    result = assert_matches_brute_force(make_documents_df(spark, rows), rows)
    assert {row.doc_id: (row.n_lines, row.n_removed) for row in result} == {
        1: (2, 0),
        2: (6, 1),
        3: (4, 3),
        4: (1, 1),
    }


@pytest.mark.parametrize(
    "matching",
    [
        LineMatchConfig(bands=32),
        LineMatchConfig(bands=32, block_bytes=600, tile_bytes=9000),
        LineMatchConfig(bands=32, block_bytes=600, tile_bytes=9000, narrow_above=10**6),
        LineMatchConfig(bands=32, block_bytes=600, tile_bytes=9000, sharpen_above=0),
    ],
    ids=["blocks", "narrowed", "tiles", "sharpened"],
)
def test_splitting_skewed_buckets_preserves_all_matches(spark, matching):
    rng = Random(0)
    template = generate_text(1, 40).split()

    def make_variant() -> str:
        changed_indices = rng.sample(range(len(template)), rng.randint(1, 4))
        return " ".join(
            rng.choice("xy") if i in changed_indices else word
            for i, word in enumerate(template)
        )

    rows = [
        (
            doc_id,
            f"all rights reserved\n{make_variant()}\n{generate_text(doc_id + 9, 8)}",
        )
        for doc_id in range(250)
    ]
    with configured(spark, MULTI_PARTITION_CONF):
        result = assert_matches_brute_force(
            make_documents_df(spark, rows), rows, matching
        )
    assert 20 < sum(row.n_removed == 2 for row in result) < 230


@pytest.mark.parametrize("shingles", [18, 90, 900])
def test_lsh_bands_reach_expected_recall_at_threshold(shingles):
    config = LineMatchConfig()
    texts = [random_text(seed, shingles * 10 // 9 + 7) for seed in range(2000)]
    left_keys, right_keys = (
        minhash.compute_band_keys(
            pa.array(lines), config.shingle_chars, config.bands, config.band_rows
        )
        for lines in (
            [text[: shingles + 7] for text in texts],
            [text[shingles // 9 :] for text in texts],
        )
    )
    assert (
        (left_keys == right_keys).any(axis=1).mean()
        >= config.recall(0.8) - 0.004
        > 0.99
    )
    assert not (left_keys == np.roll(right_keys, 1, axis=0)).any()


def test_band_keys_are_independent_of_batching(monkeypatch):
    lines = pa.array([random_text(length, length) for length in (8, 300, 9, 8, 77)])
    unbatched_keys = [
        minhash.compute_band_keys(lines[i : i + 1], 8, 16, 5)[0].tolist()
        for i in range(len(lines))
    ]
    monkeypatch.setattr(minhash, "_SHINGLES_PER_STEP", 13)
    assert minhash.compute_band_keys(lines, 8, 16, 5).tolist() == unbatched_keys
