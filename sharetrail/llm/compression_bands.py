"""Text quality filters based on compression ratio.

The compression ratio of prose falls in a band that depends mainly on its length. Text far below that band is
repetitive, and text above it is close to random, like encoded data. Both the full text and fixed-size chunks are
measured, because repetitive and random sections can average out to a normal ratio. Documents are evaluated
independently, without a shuffle.
"""

from collections import defaultdict
from dataclasses import dataclass
from itertools import chain, count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor

from sharetrail.llm.arrays import encode_windows
from sharetrail.llm.documents import select_text_columns, iter_word_batches
from sharetrail.llm.tasks import rebatch_by_bytes
from sharetrail.operators.batches import Batches, Columns, map_batches

# Entries are (length in bytes, min ratio, max ratio). The limits leave a wide margin around alphabetic prose.
PROSE_LIMITS = (
    (64, 0.45, 1.00),
    (128, 0.40, 0.98),
    (256, 0.35, 0.88),
    (512, 0.30, 0.80),
    (1024, 0.26, 0.75),
    (4096, 0.21, 0.70),
    (65536, 0.15, 0.66),
    (1048576, 0.10, 0.65),
)

_WHITESPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW_WORDS = 8
_FRAME_BYTES = 9
_BATCH_BYTES = 2**22
_METRICS_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_bytes bigint, compressed_bytes bigint, chunks array<struct<n_bytes: int, compressed_bytes: int>>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filters.

    Attributes:
        limits: ``(length, min ratio, max ratio)`` entries in increasing order of length. Limits are interpolated
            between lengths on a log scale and clamped to the first or last entry outside the table.
        level: The Zstandard compression level the limits were calibrated for.
        chunk_bytes: Chunk size. A shorter final chunk is checked against the limits for its own length.
        max_chunk_share: Maximum fraction of a text's bytes in chunks that fall outside their band.
        min_words, max_repeat_percent: The base rules: minimum word count and maximum percentage of words in
            repeated n-grams.
    """

    limits: tuple[tuple[int, float, float], ...] = PROSE_LIMITS
    level: int = 3
    chunk_bytes: int = 2048
    max_chunk_share: float = 0.4
    min_words: int = 20
    max_repeat_percent: int = 30

    def __post_init__(self) -> None:
        lengths = [0, *(length for length, _, _ in self.limits)]
        if (
            not self.limits
            or any(a >= b for a, b in pairwise(lengths))
            or self.chunk_bytes < 1
        ):
            raise ValueError(
                "limits need positive, rising lengths, and chunks a positive size"
            )


def evaluate_quality(
    docs: DataFrame, bands: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Compute metrics on each full text and flag whether it passes the base rules and its compression band.

    Null or empty text has zero counts and a null ratio, and fails the base rules. Ratio limits are inclusive. Every
    input row produces a result, including duplicates and rows with a null ID. Empty input returns no rows. Extra
    columns are ignored.

    Returns:
        ``doc_id``; ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (characters in ``#*$%&|<>``);
        ``n_dup_lines`` (non-blank lines that duplicate an earlier line); ``n_repeat_words`` (words covered by
        repeated 8-grams); ``base_failed``; ``kept``; the rejection ``reason``, if any; the full text's compression
        ``ratio``; and ``repetitive_share`` and ``incompressible_share`` (fractions of bytes in such chunks).
    """
    metrics = map_batches(
        select_text_columns(docs).select("doc_id", F.col("text").cast("binary")),
        _METRICS_SCHEMA,
        _measure,
        bands,
    )

    def compute_chunk_share(side: int) -> Column:
        outliers = F.filter(
            "chunks",
            lambda chunk: _compare_to_band(
                chunk["n_bytes"], chunk["compressed_bytes"], bands
            )
            == side,
        )
        return F.try_divide(
            F.aggregate(outliers, F.lit(0), lambda acc, chunk: acc + chunk["n_bytes"]),
            "n_bytes",
        )

    n_words = F.col("n_words")
    base_failed = (n_words < bands.min_words) | (
        100 * F.col("n_repeat_words") > bands.max_repeat_percent * n_words
    )
    evaluated = metrics.withColumns(
        {
            "base_failed": base_failed,
            "side": _compare_to_band(
                F.col("n_bytes"), F.col("compressed_bytes"), bands
            ),
            "repetitive_share": compute_chunk_share(-1),
            "incompressible_share": compute_chunk_share(1),
        }
    )
    repetitive_share = F.col("repetitive_share")
    incompressible_share = F.col("incompressible_share")
    chunk_reason = F.when(
        repetitive_share >= incompressible_share, "repetitive_chunks"
    ).otherwise("incompressible_chunks")
    reason = (
        F.when(F.col("base_failed"), "base_rules")
        .when(F.col("side") < 0, "repetitive")
        .when(F.col("side") > 0, "incompressible")
        .when(
            repetitive_share + incompressible_share > bands.max_chunk_share,
            chunk_reason,
        )
    )
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        F.try_divide("compressed_bytes", "n_bytes").alias("ratio"),
        repetitive_share,
        incompressible_share,
    )


def _compare_to_band(
    n_bytes: Column, compressed_bytes: Column, bands: QualityThresholds
) -> Column:
    """Return -1 if the compression ratio is below the band for its length, 1 if above, and 0 if within."""

    def interpolate_limit(limit_idx: int) -> Column:
        value = F.when(n_bytes <= bands.limits[0][0], bands.limits[0][limit_idx])
        for lower, upper in pairwise(bands.limits):
            weight = F.log(upper[0] / lower[0], n_bytes / lower[0])
            value = value.when(
                n_bytes < upper[0],
                lower[limit_idx] + weight * (upper[limit_idx] - lower[limit_idx]),
            )
        return value.otherwise(bands.limits[-1][limit_idx])

    ratio = F.try_divide(compressed_bytes, n_bytes)
    return (
        F.when(ratio < interpolate_limit(1), -1)
        .when(ratio > interpolate_limit(2), 1)
        .otherwise(0)
    )


def _measure(batches: Batches, bands: QualityThresholds) -> Columns:
    compressor = ZstdCompressor(level=bands.level, write_content_size=False)

    def measure_sizes(data: bytes) -> tuple[int, int]:
        return len(data), len(compressor.compress(data)) - _FRAME_BYTES

    def measure_text(text: bytes) -> tuple:
        chunks = [
            measure_sizes(text[start : start + bands.chunk_bytes])
            for start in range(0, len(text), bands.chunk_bytes)
        ]
        return (
            *_compute_base_counts(text),
            *(chunks[0] if len(chunks) == 1 else measure_sizes(text)),
            chunks,
        )

    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        yield batch["doc_id"], *zip(
            *map(measure_text, batch["text"].to_pylist()), strict=True
        )


def _compute_base_counts(text: bytes) -> tuple[int, int, int, int, int]:
    vocab = defaultdict(count().__next__)
    word_ids = np.fromiter(
        map(vocab.__getitem__, chain.from_iterable(iter_word_batches(text))), np.uint32
    )
    word_chars = len(text.translate(None, _WHITESPACE).decode(errors="replace"))
    n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return (
        len(word_ids),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_words_in_repeats(word_ids),
    )


def _count_words_in_repeats(word_ids: np.ndarray) -> int:
    ngrams = encode_windows(word_ids, _REPEAT_WINDOW_WORDS)
    sorted_ngrams = np.sort(ngrams)
    duplicates = sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(
        duplicates.take(np.searchsorted(duplicates, ngrams), mode="clip") == ngrams
    )
    return (
        int(np.minimum(np.diff(starts), _REPEAT_WINDOW_WORDS).sum())
        + _REPEAT_WINDOW_WORDS
    )
