"""Tests for SimHash connected components against a brute-force all-pairs fingerprint comparison."""

from itertools import combinations
from random import Random

import pytest

from sharetrail.llm import documents as documents_module
from sharetrail.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicates,
)
from tests.helpers import assert_rows_equal, configured
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    MULTI_PARTITION_CONF,
    make_documents_df,
    generate_text,
)


def assert_matches_brute_force(docs, rows, config=SimHashConfig()):
    result = find_near_duplicates(docs, config).collect()
    expected = brute_force.simhash_components(rows, config.max_distance)
    assert_rows_equal(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result],
        expected,
    )
    assert_rows_equal(
        [(row.doc_id,) for row in result if row.kept],
        {(component,) for _, _, component in expected},
    )
    return result


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_are_independent_of_text_chunking(monkeypatch, size):
    monkeypatch.setattr(documents_module, "_WORD_LIST_BYTES", 3)
    texts = [(text or "")[:2000] for _, text, *_ in EDGE_CASE_ROWS]
    assert [fingerprint(text.encode(), size) for text in texts] == [
        brute_force.simhash(text, size) for text in texts
    ]


@pytest.mark.parametrize(
    "ring",
    [SimHashConfig(), SimHashConfig(2, 3), SimHashConfig(2, 7), SimHashConfig(1, 4)],
)
def test_chain_filter_has_no_false_negatives_within_max_hamming_distance(ring):
    lengths = range(1, ring.segments + 1)
    chains_by_start = [
        [(ring.chain(start, length), ring.budget(length)) for length in lengths]
        for start in range(ring.segments)
    ]
    for bits in combinations(range(64), ring.max_distance):
        difference = sum(1 << bit for bit in bits)
        assert any(
            all((difference & mask).bit_count() <= budget for mask, budget in chains)
            for chains in chains_by_start
        )


def test_edge_case_rows(odd_docs):
    assert_matches_brute_force(odd_docs, EDGE_CASE_ROWS)


def test_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()


@pytest.mark.parametrize(
    "ring",
    [
        SimHashConfig(),
        SimHashConfig(bucket_limit=8),
        SimHashConfig(max_distance=4, segments=9),
        SimHashConfig(max_distance=0),
    ],
)
def test_large_near_duplicate_cluster_matches_brute_force(spark, ring):
    rng = Random(0)
    template = generate_text(1, 500).split()

    def make_variant() -> str:
        changed_positions = rng.sample(range(len(template)), rng.randint(0, 6))
        return " ".join(
            "x" if pos in changed_positions else word
            for pos, word in enumerate(template)
        )

    rows = [
        (doc_id, make_variant() if doc_id % 5 else generate_text(doc_id, 30))
        for doc_id in rng.sample(range(999), 400)
    ]
    with configured(spark, MULTI_PARTITION_CONF):
        result = assert_matches_brute_force(make_documents_df(spark, rows), rows, ring)
    assert 60 < sum(row.kept for row in result) < 380
