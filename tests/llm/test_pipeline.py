"""Tests that each corpus pipeline stage processes the full output of the previous stage."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sharetrail.llm.encoding import TEXT_BATCH_BYTES
from sharetrail.llm.queries import read_corpus
from sharetrail.runtime import staged
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import make_documents_df, generate_text


def test_stage_outputs_are_correct_and_match_end_to_end_run(
    spark, small_data, vocabularies
):
    tables = [read_corpus(spark, small_data)]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(staged(stage(spark, tables[-1], small_data)))
    raw, lang_filtered, exact_deduped, near_deduped, mixed, pieces = (
        table.collect() for table in tables
    )

    assert set(lang_filtered) <= set(raw) and len(lang_filtered) >= 0.95 * len(raw)
    assert_rows_equal(
        exact_deduped,
        {row.text.encode().lower(): row for row in sorted(lang_filtered)}.values(),
    )
    representative_ids = {
        component for _, _, component in brute_force.simhash_components(exact_deduped)
    }
    assert_rows_equal(
        near_deduped, [row for row in exact_deduped if row.doc_id in representative_ids]
    )
    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 2
    words_before, words_after = (
        sum(len(brute_force.split_words(row.text)) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.03)
    assert (
        brute_force.assert_packed(
            pieces, mixed, Tokenizer.from_file(str(vocabularies / "word_bpe_49k.json"))
        )
        < 0.05
    )
    assert_rows_equal(corpus_pipeline.run(spark, small_data), pieces)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.filter_languages, [3, 4, 5, 9]),
        (corpus_pipeline.drop_exact_copies, [1, 1, 3]),
        (corpus_pipeline.drop_near_copies, [1, 2, 4, 5]),
    ],
)
def test_filter_stages_preserve_schema_and_drop_expected_edge_case_rows(
    spark, odd_docs, stage, dropped
):
    filtered_df = stage(spark, odd_docs, "")
    input_counts = Counter(odd_docs.collect())
    output_counts = Counter(filtered_df.collect())
    assert filtered_df.dtypes == odd_docs.dtypes and output_counts <= input_counts
    assert_rows_equal(
        [(row.doc_id,) for row in (input_counts - output_counts).elements()],
        zip(dropped),
    )


@pytest.mark.usefixtures("vocabularies")
def test_empty_corpus_produces_empty_output(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_preserves_text_larger_than_batch_and_rows_with_duplicate_ids(
    spark, vocabularies, tmp_path
):
    texts = [generate_text(1, 1000) * 800, generate_text(2, 50)]
    tokenizer = Tokenizer.from_file(str(vocabularies / "word_bpe_49k.json"))
    make_documents_df(
        spark, [(1, text, "aa", text[:9]) for text in texts]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    sampled_texts = [
        texts[n_tokens < 4096]
        for _, n_tokens in sorted({(piece.copy, piece.doc_tokens) for piece in pieces})
    ]
    assert len(texts[0]) > 2 * TEXT_BATCH_BYTES and set(sampled_texts) == set(texts)
    brute_force.assert_packed(pieces, [(1, text) for text in sampled_texts], tokenizer)
