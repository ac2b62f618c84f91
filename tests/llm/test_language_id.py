"""Test language identification on held-out text in synthetic languages."""

import string
from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pytest

from sharetrail.llm.language_id import (
    identify_languages,
    infer_mixtures,
    filter_by_language_score,
    train_language_model,
)
from tests.helpers import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    generate_text,
)

TRAINING_ROWS = [
    (seed, generate_text(seed, 200, language), language)
    for seed in range(1000, 1030)
    for language in SYLLABLES
]
UNKNOWN_SCRIPT = "καλημέρα κόσμε και φίλοι " * 20


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_documents_df(
            spark, [*TRAINING_ROWS, (1, UNKNOWN_SCRIPT, None), (2, None, "aa")]
        )
    )


def predict_languages(spark, model, *texts):
    return (
        identify_languages(make_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


def test_held_out_texts_are_recognised_even_when_short(spark, model):
    cases = [
        (generate_text(seed, 3 + seed, language), language)
        for seed in range(60)
        for language in SYLLABLES
    ]
    predictions = predict_languages(spark, model, *(text for text, _ in cases))
    assert [row.languages for row in predictions] == [
        {language: 1.0} for _, language in cases
    ]
    assert [row.lang_pred for row in predictions] == [language for _, language in cases]
    assert min(row.score for row in predictions) > 0.9


def test_recovers_language_proportions_in_mixed_text(spark, model):
    parts = {
        "aa": generate_text(1, 600, "aa"),
        "bb": generate_text(2, 200, "bb"),
        "cc": generate_text(3, 60, "cc"),
    }
    (row,) = predict_languages(spark, model, " ".join(parts.values()))
    sizes = {language: len(text.encode()) for language, text in parts.items()}
    assert row.languages == pytest.approx(
        {language: size / sum(sizes.values()) for language, size in sizes.items()},
        abs=0.02,
    )
    assert (row.lang_pred, row.score) == ("aa", row.languages["aa"])


def test_language_is_selected_only_if_likelihood_gain_exceeds_penalty(model):
    log_likelihoods = np.array([[0.0, -30, -60]] * 20 + [[-12.0, 0, -60]]).T
    offsets = np.array([0, 21])
    assert infer_mixtures(log_likelihoods, offsets, model).ravel().tolist() == [1, 0, 0]
    low_penalty_mixture = infer_mixtures(
        log_likelihoods, offsets, replace(model, penalty=2)
    ).ravel()
    assert low_penalty_mixture.tolist() == pytest.approx([20 / 21, 1 / 21, 0], abs=1e-4)


def test_predictions_are_independent_of_partitioning(spark, model):
    texts = [
        (text or "")[:length]
        for _, text, *_ in EDGE_CASE_ROWS
        for length in (2, 29, 30, 500)
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    assert_rows_equal(
        identify_languages(docs_df.coalesce(1), model),
        identify_languages(docs_df.repartition(7), model),
    )


def test_edge_case_rows(odd_docs, model):
    predictions = identify_languages(odd_docs, model).collect()
    assert_rows_equal(
        [(row.doc_id,) for row in predictions], [row[:1] for row in EDGE_CASE_ROWS]
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {3, 4, 5, 9}
    assert all(0 <= row.score <= (row.lang_pred in SYLLABLES) for row in predictions)
    accepted_ids = {row.doc_id for row in predictions if row.score >= 0.5}
    assert_rows_equal(
        filter_by_language_score(odd_docs, model),
        [row for row in odd_docs.collect() if row.doc_id in accepted_ids],
    )


def test_unknown_language_gets_label_with_near_zero_score(spark, model):
    (row,) = predict_languages(spark, model, UNKNOWN_SCRIPT)
    assert row.lang_pred in SYLLABLES and row.score < 0.01 and not row.languages


def test_ties_are_broken_by_label_code_point(spark):
    tied_model = train_language_model(
        make_documents_df(spark, [(1, "kalo mina", "b"), (2, "kalo mina", "B")])
    )
    (row,) = predict_languages(spark, tied_model, "kalo mina")
    assert (row.lang_pred, row.score) == ("B", pytest.approx(0.5))


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark, no_docs):
    empty_model = train_language_model(no_docs)
    assert identify_languages(no_docs, empty_model).isEmpty()
    assert_rows_equal(
        predict_languages(spark, empty_model, "word"), [(0, "und", 0.0, {})]
    )
    assert_rows_equal(
        filter_by_language_score(
            make_documents_df(spark, [(1, "word"), (2, "42")]), empty_model
        ).select("doc_id"),
        [(1,)],
    )


def generate_language_text(language_id: int, seed: int, num_words: int) -> str:
    """Generate text in a synthetic language whose eight syllables are seeded by ``language_id``."""
    syllable_rng = Random(language_id)
    word_rng = Random(seed)
    syllables = [
        "".join(syllable_rng.choices(string.ascii_lowercase, k=3)) for _ in range(8)
    ]
    return " ".join("".join(word_rng.choices(syllables, k=2)) for _ in range(num_words))


def test_recovers_six_language_mixture_from_300_candidates(spark):
    large_model = train_language_model(
        make_documents_df(
            spark, [(0, generate_language_text(i, 0, 300), str(i)) for i in range(300)]
        )
    )
    word_counts = {"7": 720, "299": 600, "150": 540, "31": 480, "32": 360, "200": 300}
    (row,) = predict_languages(
        spark,
        large_model,
        " ".join(
            generate_language_text(int(language), 1, count)
            for language, count in word_counts.items()
        ),
    )
    assert len(large_model.languages) == 300 and (row.lang_pred, row.score) == (
        "7",
        pytest.approx(0.24, abs=0.01),
    )
    assert row.languages == pytest.approx(
        {language: count / 3000 for language, count in word_counts.items()}, abs=0.01
    )


def brute_force_best_subset(log_likelihoods: np.ndarray, penalty: float) -> np.ndarray:
    num_components, num_spans = log_likelihoods.shape
    candidates = []
    for subset_mask in filter(any, product([0, 1], repeat=num_components)):
        proportions = np.array(subset_mask) / sum(subset_mask)
        for _ in range(300):
            joint = np.exp(log_likelihoods) * proportions[:, None]
            proportions = (joint / joint.sum(axis=0)).mean(axis=1)
        total_log_likelihood = np.log(proportions @ np.exp(log_likelihoods)).sum()
        candidates.append(
            (
                total_log_likelihood
                - (sum(subset_mask) - 1) * (penalty + np.log(num_spans) / 2),
                proportions,
            )
        )
    return max(candidates, key=lambda candidate: candidate[0])[1]


def test_inferred_mixtures_match_exhaustive_subset_search(model):
    rng = np.random.default_rng(0)
    log_likelihoods = []
    for _ in range(40):
        span_labels = rng.choice(
            6, rng.integers(1, 150), p=rng.dirichlet(np.full(6, 0.7))
        )
        log_likelihoods.append(
            rng.normal(0, 2, (6, len(span_labels)))
            + 8 * (np.arange(6)[:, None] == span_labels)
        )
    actual = infer_mixtures(
        np.hstack(log_likelihoods),
        np.cumsum([0, *(matrix.shape[1] for matrix in log_likelihoods)]),
        model,
    )
    expected = np.stack(
        [brute_force_best_subset(matrix, model.penalty) for matrix in log_likelihoods],
        axis=1,
    )
    assert (
        actual == pytest.approx(expected, abs=1e-3)
        and len(set(np.count_nonzero(expected, axis=0))) >= 5
    )


def test_text_longer_than_batch_is_scored_in_full(spark, model):
    parts = generate_text(1, 2000, "aa") * 60, generate_text(2, 2000, "bb") * 200
    (row,) = predict_languages(spark, model, " ".join(parts))
    sizes = [len(part.encode()) for part in parts]
    assert (row.lang_pred, row.score) == (
        "bb",
        pytest.approx(sizes[1] / sum(sizes), abs=0.001),
    )
