"""Tests that source mixing meets its targets and samples documents with the reported probabilities."""

from collections import Counter, defaultdict
from statistics import fmean

import pytest
from xxhash import xxh64_intdigest

from sharetrail.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.helpers import assert_rows_equal, configured
from tests.llm.brute_force import compute_source_targets, split_words
from tests.llm.samples import EDGE_CASE_ROWS, MULTI_PARTITION_CONF, make_documents_df

SOURCES = ["hot"] * 21 + ["mid", None] * 7 + [f"rare{i}" for i in range(7)]
SKEWED_ROWS = [
    (i, "w " * (1 + i * i % 211), None, SOURCES[i % len(SOURCES)]) for i in range(6000)
]


def assert_on_target(plan: list, rows: list[tuple]) -> None:
    sizes = Counter()
    sampled_words = Counter()
    max_doc_size = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_source_targets(sizes)
    expected = [
        (doc_id, name, len(split_words(text)), sizes[name], float(targets[name]))
        for doc_id, text, _, name in rows
    ]
    assert_rows_equal([row[:5] for row in plan], expected)
    for row in plan:
        assert 0 <= row.copies <= 2 and (
            not row.size or abs(row.copies - row.expected_copies) < 1
        )
        sampled_words[row.source] += row.copies * row.size
        max_doc_size[row.source] = max(max_doc_size[row.source], row.size)
    for source, target in targets.items():
        assert abs(sampled_words[source] - target) <= max_doc_size[source] / 2


@pytest.fixture(scope="module")
def uneven_plan(spark):
    return plan_mix(make_documents_df(spark, SKEWED_ROWS)).collect()


def test_edge_case_rows(odd_docs):
    plan = plan_mix(odd_docs).collect()
    assert_on_target(plan, EDGE_CASE_ROWS)
    docs_by_id = {row.doc_id: row for row in odd_docs.collect()}
    assert_rows_equal(
        mix_documents(odd_docs),
        [docs_by_id[row.doc_id] for row in plan for _ in range(row.copies)],
    )


def test_empty_input_and_blank_text(spark, no_docs):
    assert mix_documents(no_docs).isEmpty()
    assert_rows_equal(
        plan_mix(make_documents_df(spark, [(1, " ")])).select("target", "copies"),
        [(0.0, 0)],
    )


def test_redistributes_excess_budget_of_small_sources_and_meets_targets(uneven_plan):
    assert_on_target(uneven_plan, SKEWED_ROWS)


def test_meets_targets_for_thousands_of_sources_across_partitions(spark):
    rows = [
        (doc_id, text, None, f"site{doc_id % 2500}") for doc_id, text, *_ in SKEWED_ROWS
    ]
    with configured(spark, MULTI_PARTITION_CONF):
        assert_on_target(plan_mix(make_documents_df(spark, rows)).collect(), rows)


def test_sampling_rates_match_unequal_probabilities_within_source(uneven_plan):
    size_buckets = defaultdict(list)
    for row in uneven_plan:
        size_buckets[row.size.bit_length()] += [row] * (row.source == "hot")
    rows_by_rate = {
        fmean(row.expected_copies for row in rows): rows
        for rows in size_buckets.values()
        if len(rows) > 300
    }
    assert len(rows_by_rate) >= 3 and max(rows_by_rate) - min(rows_by_rate) > 0.2
    for expected_rate, rows in rows_by_rate.items():
        assert fmean(row.copies for row in rows) == pytest.approx(
            expected_rate, abs=0.05
        )


def test_samples_documents_with_lowest_odds_ratios(uneven_plan):
    strata = defaultdict(list)
    for row in uneven_plan:
        doc_hash = xxh64_intdigest(
            row.doc_id.to_bytes(8, "little"), xxh64_intdigest(bytes(4), 42)
        )
        uniform = ((doc_hash >> 12) + 0.5) / 2**52
        bin_width = 2 ** max(row.size.bit_length() - 3, 0)
        if prob := row.expected_copies % 1:
            odds_ratio = uniform / (1 - uniform) / (prob / (1 - prob))
            strata[row.source, row.size // bin_width * bin_width].append(
                (odds_ratio, prob, row.size, row.doc_id)
            )
    residuals, sampled_ids = Counter(), set()
    for (source, _), members in sorted(
        strata.items(), key=lambda stratum: -stratum[0][1]
    ):
        expected_words = sum(prob * size for _, prob, size, _ in members)
        mean_size = expected_words / sum(prob for _, prob, _, _ in members)
        sample = sorted(members)[
            : max(round((residuals[source] + expected_words) / mean_size), 0)
        ]
        residuals[source] += expected_words - len(sample) * mean_size
        sampled_ids |= {doc_id for *_, doc_id in sample}
    assert len(sampled_ids) > 1000
    assert all(
        row.copies == int(row.expected_copies) + (row.doc_id in sampled_ids)
        for row in uneven_plan
    )


def test_sample_size_is_independent_of_seed(spark, uneven_plan):
    expected = Counter(row.source for row in uneven_plan for _ in range(row.copies))
    assert_rows_equal(
        plan_mix(make_documents_df(spark, SKEWED_ROWS), MixConfig(seed=2))
        .groupBy("source")
        .sum("copies"),
        expected.items(),
    )


def test_fixed_word_count_sample_is_within_half_a_document_of_target(spark):
    assert_on_target(
        plan_mix(
            make_documents_df(spark, SKEWED_ROWS), MixConfig(fix_words=True)
        ).collect(),
        SKEWED_ROWS,
    )


def test_sample_depends_on_seed_but_not_partitioning(spark, uneven_plan):
    with configured(spark, MULTI_PARTITION_CONF):
        assert_rows_equal(
            plan_mix(make_documents_df(spark, SKEWED_ROWS[::-1])), uneven_plan
        )
    assert set(
        plan_mix(make_documents_df(spark, SKEWED_ROWS), MixConfig(seed=1)).collect()
    ) != set(uneven_plan)


def test_explicit_weights_exclude_unlisted_sources_despite_unused_budget(spark):
    rows = [(1, "a b", None, "x"), (2, "a b c", None, "y"), (3, "a", None, None)]
    plan = plan_mix(
        make_documents_df(spark, rows),
        MixConfig({"x": 1, None: 5}, budget=9, max_copies=3),
    )
    assert_rows_equal(
        plan.select("doc_id", "target", "copies"),
        [(1, 6.0, 3), (2, 0.0, 0), (3, 3.0, 3)],
    )
