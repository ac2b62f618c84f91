"""Test that compression-ratio bands keep prose and reject synthetic low-quality text that the word heuristics miss."""

import base64
from collections import Counter
from random import Random

import numpy as np
import pytest
import zstandard

from sharetrail.llm.compression_bands import (
    PROSE_LIMITS,
    QualityThresholds,
    evaluate_quality,
)
from tests.helpers import assert_rows_equal
from tests.llm.brute_force import split_words
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    generate_text,
)


def reference_base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def make_base64_text(num_bytes: int) -> str:
    return base64.encodebytes(Random(num_bytes).randbytes(num_bytes)).decode()


def make_boilerplate(num_lines: int) -> str:
    return "\n".join(
        f"request {i} completed successfully without warnings" for i in range(num_lines)
    )


def test_edge_case_rows(odd_docs):
    result = evaluate_quality(odd_docs).collect()
    assert_rows_equal(
        [row[:7] for row in result],
        [(doc_id, *reference_base_counts(text)) for doc_id, text, *_ in EDGE_CASE_ROWS],
    )
    assert not any(row.kept and row.base_failed for row in result)


def test_empty_input(no_docs):
    assert evaluate_quality(no_docs).isEmpty()


def test_base_counts_match_reference_for_repetitive_text(spark):
    rng = Random(0)
    rows = [
        (size, "".join(rng.choices(["a ", "a ", "b\n", "é|\r\n", " \n"], k=size)))
        for size in range(300)
    ]
    passage = generate_text(1, 15)
    rows += [
        (-delta, f"{passage} {generate_text(2, 70 - delta)} {passage}")
        for delta in (0, 1)
    ]
    result = evaluate_quality(make_documents_df(spark, rows)).collect()
    assert_rows_equal(
        [row[:7] for row in result],
        [(doc_id, *reference_base_counts(text)) for doc_id, text in rows],
    )
    assert [reference_base_counts(text)[-1] for _, text in rows[-2:]] == [False, True]


def test_prose_of_any_length_is_kept(spark):
    sizes = [20, 30, 50, 100, 340, 1000, 10_000, 200_000]
    rows = [
        (size, generate_text(size, size, language))
        for size in sizes
        for language in SYLLABLES
    ]
    assert_rows_equal(
        evaluate_quality(make_documents_df(spark, rows)).filter("NOT kept"), []
    )


def test_reports_rejection_reasons(spark):
    text_by_reason = {
        "repetitive": make_boilerplate(200),
        "incompressible": make_base64_text(6000),
        "repetitive_chunks": f"{make_boilerplate(200)}\n{make_base64_text(5000)}",
        "incompressible_chunks": f"{generate_text(1, 1000)}\n{make_base64_text(9000)}",
        None: f"{generate_text(1, 3000)}\n{make_base64_text(2000)}",
    }
    result_df = evaluate_quality(
        make_documents_df(spark, enumerate(text_by_reason.values()))
    ).select("doc_id", "reason", "kept")
    assert_rows_equal(
        result_df,
        [
            (doc_id, reason, reason is None)
            for doc_id, reason in enumerate(text_by_reason)
        ],
    )


def test_ratio_limits_depend_on_document_length(spark):
    thresholds = QualityThresholds(
        limits=((100, 0.0, 1.0), (10_000, 0.0, 0.0)), max_chunk_share=1
    )
    result_df = evaluate_quality(
        make_documents_df(
            spark, [(size, generate_text(1, size)) for size in (40, 800)]
        ),
        thresholds,
    )
    assert_rows_equal(result_df.select("doc_id", "kept"), [(40, True), (800, False)])
    with pytest.raises(ValueError, match="rising"):
        QualityThresholds(limits=thresholds.limits[::-1])


def check_compression_ratio(data: bytes) -> tuple[float, bool]:
    frame = zstandard.compress(data, 3)
    ratio = (len(frame) - zstandard.frame_header_size(frame) - 3) / len(data)
    lengths, *limits = zip(*PROSE_LIMITS, strict=True)
    min_ratio, max_ratio = (
        np.interp(np.log(len(data)), np.log(lengths), limit) for limit in limits
    )
    return ratio, bool(min_ratio <= ratio <= max_ratio)


def test_ratios_and_filter_decisions_match_reference(spark):
    rng, rows, expected = Random(0), [], []
    for doc_id in range(300):
        parts = (
            generate_text(doc_id, rng.randrange(900)),
            make_base64_text(rng.randrange(6000)),
            make_boilerplate(rng.randrange(90)),
        )
        rows.append((doc_id, "\n".join([*rng.sample(parts, rng.randint(1, 3)), "end"])))
        data = rows[-1][1].encode()
        chunks = [data[offset : offset + 2048] for offset in range(0, len(data), 2048)]
        outlier_bytes = sum(
            len(chunk) for chunk in chunks if not check_compression_ratio(chunk)[1]
        )
        ratio, within_limits = check_compression_ratio(data)
        expected.append(
            (
                doc_id,
                ratio,
                within_limits
                and outlier_bytes <= 0.4 * len(data)
                and not reference_base_counts(rows[-1][1])[-1],
            )
        )
    assert 30 < sum(kept for *_, kept in expected) < 270
    assert_rows_equal(
        evaluate_quality(make_documents_df(spark, rows)).select(
            "doc_id", "ratio", "kept"
        ),
        expected,
    )
