"""Tests that grammar-compressed token files round-trip losslessly and support random access."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sharetrail.llm.encoding import TEXT_BATCH_BYTES
from sharetrail.llm.grammar import MAX_SHARD_TOKENS, Grammar
from sharetrail.llm.token_files import (
    TokenFile,
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.helpers import configured
from tests.llm.brute_force import checksum, token_ids
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    MULTI_PARTITION_CONF,
    make_documents_df,
    id_order,
    generate_text,
)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1, max_size=60),
    st.integers(1, 9),
    st.data(),
)
def test_deserialized_grammar_expands_any_range_to_original_ids(pattern, repeats, data):
    ids = pattern * repeats
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    grammar = Grammar.from_bytes(Grammar.compress(np.array(ids)).to_bytes())
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


def test_replaces_more_frequent_of_two_overlapping_pairs():
    ids = [1, 2, 3, 10, 1, 2, 3, 11, 1, 2, 3, 12, 2, 3]
    grammar = Grammar.compress(np.array(ids))
    first_rule = len(grammar.terminals)
    assert grammar.terminals[[grammar.left[0], grammar.right[0]]].tolist() == [2, 3]
    assert (grammar.terminals[grammar.left[1]], grammar.right[1]) == (1, first_rule)
    assert grammar.rule_lengths.tolist() == [2, 3] and len(grammar.sequence) == 7


@pytest.mark.parametrize("period", [1, 500])
def test_full_shard_of_repeated_tokens_has_high_compression_ratio(period):
    ids = np.resize(
        np.random.default_rng(0).integers(50_000, size=period), MAX_SHARD_TOKENS
    )
    compressed = Grammar.compress(ids).to_bytes()
    assert len(compressed) < 5000 and np.array_equal(
        Grammar.from_bytes(compressed).expand(0, len(ids)), ids
    )


def test_edge_case_rows_round_trip_in_id_order_across_files_and_shards(
    spark, odd_docs, vocabularies, tmp_path
):
    vocab_path = str(vocabularies / "byte_bpe_50k.json")
    output_dir = str(tmp_path / "50% of [all] tokens")
    with configured(spark, MULTI_PARTITION_CONF):
        files = write_token_files(
            odd_docs, output_dir, vocab_path, shard_tokens=1000
        ).collect()
    tokenizer = Tokenizer.from_file(vocab_path)
    expected = []
    corpus = []
    for doc_id, text, *_ in sorted(EDGE_CASE_ROWS, key=lambda row: id_order(row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, len(corpus), ids))
        corpus += ids
    loaded = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist())
        for row in loaded
    ] == expected
    assert len(files) > 1 and sum(
        Path(output_dir, file.file).stat().st_size for file in files
    ) < 2 * len(corpus)

    for start, stop in (
        (5, len(corpus) - 3),
        (2999, 3001),
        (len(corpus) - 1, len(corpus) + 9),
    ):
        parts = sorted(read_token_range(spark, output_dir, start, stop).collect())
        assert (
            np.frombuffer(b"".join(part.ids for part in parts), "<u4").tolist()
            == corpus[start:stop]
        )
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, output_dir, vocab_path)
    with pytest.raises(ValueError, match="cut off"):
        TokenFile(pa.BufferReader(Path(output_dir, files[0].file).read_bytes()[:-1]))


def test_duplicate_ids_are_sorted_by_text_including_text_larger_than_batch(
    spark, vocabularies, tmp_path
):
    texts = sorted(
        [generate_text(1, 9), generate_text(2, 1000) * 400, generate_text(3, 70)]
    )
    vocab_path = vocabularies / "byte_bpe_50k.json"
    write_token_files(
        make_documents_df(spark, [(5, text) for text in texts[::-1]]),
        str(tmp_path),
        str(vocab_path),
    )
    loaded_df = read_token_files(spark, str(tmp_path)).orderBy("start")
    tokenizer = Tokenizer.from_file(str(vocab_path))
    assert max(map(len, texts)) > TEXT_BATCH_BYTES
    assert [zlib.crc32(row.ids) for row in loaded_df.collect()] == [
        checksum(token_ids(tokenizer, text)) for text in texts
    ]


def test_documents_with_null_ids_are_distributed_across_files(
    spark, vocabularies, tmp_path
):
    docs = make_documents_df(
        spark, [(None, generate_text(seed, 9)) for seed in range(500)]
    )
    with configured(spark, MULTI_PARTITION_CONF):
        files = write_token_files(
            docs, str(tmp_path), str(vocabularies / "byte_bpe_50k.json"), min_gain=0
        ).collect()
    assert (
        sum(file.n_documents for file in files)
        == 500
        > 3 * max(file.n_documents for file in files)
    )


def test_empty_input_writes_empty_file_set(spark, no_docs, vocabularies, tmp_path):
    assert write_token_files(
        no_docs, str(tmp_path), str(vocabularies / "byte_bpe_50k.json")
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
