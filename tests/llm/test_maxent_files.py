"""Tests that a saved MaxEnt language model produces the same scores as the trained model."""

from dataclasses import replace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from sharetrail.llm import file_sets
from sharetrail.llm.__main__ import main
from sharetrail.llm.maxent import TrainingConfig, score_documents, train_maxent
from sharetrail.llm.maxent_files import read_maxent, write_maxent
from sharetrail.llm.word_counts import count_words
from tests.helpers import assert_rows_equal
from tests.llm.samples import make_documents_df, generate_text

TRUSTED_ROWS = [(seed, generate_text(seed, 150)) for seed in range(30)]


def test_model_round_trips_after_failed_commit_and_rejects_overwrite(
    spark, odd_docs, tmp_path
):
    docs = make_documents_df(spark, TRUSTED_ROWS)
    path = str(tmp_path / "model [1]")
    model = train_maxent(
        docs, TrainingConfig(((1,), (1, 3)), (), table_bits=12, rounds=1)
    )
    model = replace(model, counts=count_words(docs, frequent_words=20))
    with patch.object(
        file_sets, "commit", side_effect=OSError("stopped")
    ), pytest.raises(OSError, match="stopped"):
        write_maxent(model, path)
    write_maxent(model, path)
    loaded = read_maxent(spark, path)
    assert (
        loaded.weights.training == model.weights.training and loaded.weights.table.any()
    )
    assert_rows_equal(
        score_documents(odd_docs, loaded), score_documents(odd_docs, model)
    )
    with pytest.raises(FileExistsError):
        write_maxent(model, path)


def test_model_trained_on_empty_input_round_trips(spark, no_docs, tmp_path):
    write_maxent(
        train_maxent(no_docs, TrainingConfig(table_bits=11, rounds=1)), str(tmp_path)
    )
    scored = score_documents(
        make_documents_df(spark, [(1, "two words")]), read_maxent(spark, str(tmp_path))
    )
    assert_rows_equal(scored, [(1, 3, 0, 0.0, 0.0)])


def test_cli_trains_on_one_corpus_and_scores_another(spark, tmp_path):
    for name, rows in {
        "trusted": TRUSTED_ROWS,
        "crawl": [(1, generate_text(99, 300)), (2, generate_text(99, 30, "bb"))],
    }.items():
        make_documents_df(spark, rows).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
    main(["maxent_model", f"{tmp_path}/trusted", f"{tmp_path}/model"])
    scoring_args = ["stored_model_scores", f"{tmp_path}/crawl", f"{tmp_path}/scores"]
    main([*scoring_args, "--model-dir", f"{tmp_path}/model/files"])
    in_domain, out_of_domain = (
        pq.read_table(tmp_path / "scores/result")
        .sort_by("doc_id")["perplexity"]
        .to_pylist()
    )
    assert 1 < in_domain < out_of_domain / 5
    with pytest.raises(SystemExit, match="2"):
        main(scoring_args)
