"""Tests for the maxent language model: normalisation, gradient updates and learning patterns in synthetic text."""

import math
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sharetrail.llm import definitions, maxent, queries
from sharetrail.llm.maxent import (
    MaxentModel,
    MiniBatch,
    TrainingConfig,
    Weights,
    WordClasses,
    score_documents,
    train_maxent,
)
from sharetrail.llm.word_counts import count_words, tokenize_texts
from sharetrail.runtime import create_small_dataframe
from tests.helpers import assert_matches_relation, assert_rows_equal
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, generate_text

TRAINING_ROWS = [
    (seed, generate_text(seed, 150, language))
    for seed in range(40)
    for language in ("aa", "bb")
]


def plain_tokens(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().lower().split()] + [""]


def reference_base_scores(rows: list[tuple], training_rows: list[tuple]) -> list[tuple]:
    counts = Counter(
        token for _, text, *_ in training_rows for token in plain_tokens(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    counts_per_doc = [
        (doc_id, [counts[token] for token in plain_tokens(text)])
        for doc_id, text, *_ in rows
    ]
    return [
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            math.fsum(
                math.log10((count + 0.1) / smoothed_total) for count in token_counts
            ),
        )
        for doc_id, token_counts in counts_per_doc
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_maxent(
        make_documents_df(spark, TRAINING_ROWS), TrainingConfig(rounds=2)
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("aZÉ \t\n\v\f\r\x00\x1c\x85\xa0", max_size=8), min_size=1, max_size=5
    )
)
def test_tokenizer_lowercases_words_and_appends_end_token(texts):
    tokens, offsets = tokenize_texts(pa.array(["ignored", *texts])[1:])
    assert [
        tokens[start:stop].to_pylist() for start, stop in pairwise(offsets)
    ] == list(map(plain_tokens, texts))


def test_edge_case_rows(odd_docs):
    scored_rows = score_documents(
        odd_docs, train_maxent(odd_docs, TrainingConfig(rounds=2))
    ).collect()
    assert_rows_equal(
        [row[:4] for row in scored_rows],
        reference_base_scores(EDGE_CASE_ROWS, EDGE_CASE_ROWS),
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_empty_model_treats_all_words_as_out_of_vocabulary(spark, no_docs):
    empty_model = train_maxent(no_docs, TrainingConfig(rounds=1))
    assert score_documents(no_docs, empty_model).isEmpty()
    assert_rows_equal(
        score_documents(make_documents_df(spark, [(1, "two words")]), empty_model),
        [(1, 3, 0, 0.0, 0.0)],
    )


@pytest.mark.parametrize("frequent_words", [0, 100])
def test_scores_are_independent_of_broadcast_vocabulary_and_batching(
    spark, model, frequent_words
):
    rows = [*EDGE_CASE_ROWS, (1, f"{generate_text(7, 300)} " * 1300)]
    counts = count_words(
        make_documents_df(spark, TRAINING_ROWS), frequent_words=frequent_words
    )
    scored_rows = score_documents(
        make_documents_df(spark, rows).coalesce(1), MaxentModel(counts, model.weights)
    ).collect()
    assert (
        len(counts.frequent.value)
        <= frequent_words
        < counts.words
        == counts.table.count()
    )
    assert_rows_equal(
        [row[:4] for row in scored_rows], reference_base_scores(rows, TRAINING_ROWS)
    )
    assert_rows_equal(
        scored_rows, score_documents(make_documents_df(spark, rows), model)
    )


def test_next_word_probabilities_sum_to_one_and_match_score(spark, model):
    counts, classes = dict(model.counts.table.collect()), model.weights.classes
    smoothed_total = model.counts.smoothed_tokens(len(classes.anchors) + 1)
    words = ["ka", "ein", "zu", "?", ""]
    expected_score = 0.0
    subclass_totals = np.bincount(
        classes.of(pa.array(list(counts))), np.array(list(counts.values())) + 0.1, 4096
    )
    subclass_totals[: 2 * len(classes.anchors) + 1 : 2] += 0.1
    (batch,) = model.weights.steps(*tokenize_texts(pa.array([" ".join(words)])))
    target_probs = compute_target_probabilities(model.weights, batch).reshape(3, -1)
    for word, subclass, factors in zip(
        words, classes.of(pa.array(words)), target_probs.T, strict=True
    ):
        expected_score += math.log10(
            factors.prod() * (counts.get(word, 0) + 0.1) / subclass_totals[subclass]
        )
    assert subclass_totals.sum() == pytest.approx(smoothed_total)
    assert score_documents(
        make_documents_df(spark, [(1, " ".join(words))]), model
    ).first().score == pytest.approx(expected_score)

    class WithUnseenWords(WordClasses):
        def of(self, words: pa.Array) -> np.ndarray:
            unseen_subclasses = np.array(
                [int(word) if word.isdigit() else -1 for word in words.to_pylist()]
            )
            return np.where(unseen_subclasses < 0, super().of(words), unseen_subclasses)

    weights = replace(model.weights, classes=WithUnseenWords(classes.anchors))
    counts |= {str(2 * i): 0 for i in range(len(classes.anchors) + 1)}
    for context in ("", "ka lo", "ein zu ach"):
        tokens, offsets = tokenize_texts(
            pa.array([f"{context} {word}" for word in counts])
        )
        gains = weights.context_gains(tokens, offsets)[
            offsets[:-1] + len(context.split())
        ]
        assert gains.std() > 0.01 and 10**gains @ (
            np.array(list(counts.values())) + 0.1
        ) == pytest.approx(smoothed_total)


def compute_target_probabilities(weights: Weights, batch: MiniBatch) -> np.ndarray:
    """Return the probability of each target class using a reference softmax."""
    unnormalised = weights.priors[batch.softmaxes] * np.exp(
        weights.table[batch.rows].sum(axis=0) / maxent._FIXED_POINT_SCALE
    )
    return unnormalised[np.arange(len(unnormalised)), batch.choices] / unnormalised.sum(
        axis=1
    )


def test_mean_update_matches_log_likelihood_gradient(model):
    table = np.random.default_rng(0).integers(-300, 300, (2048, 16), np.int16)
    config = TrainingConfig(table_bits=11, learning_rate=1e4, inertia=1e8)
    weights = replace(model.weights, training=config, table=table.astype(float))
    (batch,), mean_update = weights.steps(
        *tokenize_texts(pa.array([generate_text(99, 30) + " ka ka ka ka"]))
    ), np.zeros(table.shape)
    for draw in np.arange(0.0005, 1, 0.001):
        updated_weights = replace(weights, table=table.copy(), uses=np.zeros(2048))
        updated_weights.learn(batch, np.full(len(batch.choices), draw))
        mean_update += (
            (updated_weights.table - table) / maxent._FIXED_POINT_SCALE / 1000
        )
    for row, column in product(batch.rows[:, ::9].ravel(), range(16)):
        baseline = np.log(compute_target_probabilities(weights, batch)).sum()
        weights.table[row, column] += 1e-6 * maxent._FIXED_POINT_SCALE
        assert mean_update[row, column] == pytest.approx(
            (np.log(compute_target_probabilities(weights, batch)).sum() - baseline)
            / 1e-6,
            abs=0.005,
        )


@pytest.mark.parametrize(
    ("third", "needed"),
    [
        (lambda first, second: first, (2,)),
        (lambda first, second: (first + second) % 5, (1, 2)),
    ],
    ids=["skip", "trigram"],
)
def test_synthetic_pattern_is_learned_only_with_required_feature(spark, third, needed):
    def generate_triples(seed: int) -> str:
        pairs = (divmod(number, 5) for number in Random(seed).choices(range(25), k=100))
        return " ".join(
            f"a{first} b{second} c{third(first, second)}" for first, second in pairs
        )

    docs_df = make_documents_df(
        spark, [(seed, generate_triples(seed)) for seed in range(220)]
    )
    scores_per_triple = []
    for features in (((1,),), ((1,), needed)):
        trained_model = train_maxent(
            docs_df.filter("doc_id < 200"), TrainingConfig(features, (), rounds=2)
        )
        scores_per_triple.append(
            score_documents(docs_df.filter("doc_id >= 200"), trained_model)
            .groupBy()
            .avg("score")
            .first()[0]
            / 100
        )
    assert scores_per_triple == pytest.approx(
        [math.log10(1 / 125), math.log10(1 / 25)], abs=0.1
    )


def test_weight_table_grows_with_corpus_up_to_max_size(model):
    tables = (
        maxent._init_weights(
            replace(model.counts, tokens=10**power), TrainingConfig()
        ).table
        for power in (3, 9, 13)
    )
    assert [len(table) for table in tables] == [2**18, 2**21, 2**21]


def test_each_round_resumes_from_averaged_weights(spark, monkeypatch):
    docs_df = make_documents_df(spark, TRAINING_ROWS)
    scores = []
    monkeypatch.setattr(maxent, "_TRAINER_TOKENS_PER_ROW", (1e-4, 1e-3))
    for rounds in (1, 3):
        trained_model = train_maxent(docs_df.coalesce(1), TrainingConfig(rounds=rounds))
        scores.append(
            score_documents(docs_df, trained_model)
            .selectExpr("sum(score - base_score)")
            .first()[0]
        )
    assert scores[0] > 1000 and scores[1] == pytest.approx(scores[0], rel=0.1)


def test_tree_aggregation_averages_updates_weighted_by_usage(spark, monkeypatch):
    rng = np.random.default_rng(0)
    updates = np.zeros((9, 2, 4), maxent._UPDATE_DTYPE)
    updates["uses"], updates["weights"] = rng.integers(0, 3, (9, 2, 4)), rng.normal(
        0, 1024, (9, 2, 4, 16)
    )
    rows = [
        (trainer, shard, updates[trainer, shard].tobytes())
        for trainer in range(9)
        for shard in range(2)
    ]
    monkeypatch.setattr(maxent, "_CHANGES_PER_MERGE", 4)
    merged = maxent._average_updates(
        create_small_dataframe(spark, rows, maxent._UPDATE_SCHEMA), 9, 2
    )
    expected = (updates["weights"] * updates["uses"][..., None]).sum(axis=0) / updates[
        "uses"
    ].sum(axis=0)[..., None]
    assert merged["weights"] == pytest.approx(expected.reshape(8, 16), abs=1)


def test_unigram_scores_match_sql_and_maxent_lowers_perplexity(spark, medium_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_data}/documents.parquet").create_view("documents")
    scored_df = queries.maxent_scores(spark, medium_data)
    assert_matches_relation(
        scored_df.drop("score"), connection.sql(definitions.UNIGRAM_SCORES_SQL)
    )
    num_tokens, base_score, score = (
        scored_df.filter("held_out")
        .groupBy()
        .sum("n_tokens", "base_score", "score")
        .first()
    )
    assert 10 ** (-score / num_tokens) < 0.8 * 10 ** (-base_score / num_tokens)
