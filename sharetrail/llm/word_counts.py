"""Compute corpus word counts and look them up for the words of any text.

A text is tokenized into ASCII-lowercased words followed by one end-of-text token, represented by the empty string. The
counts table grows with the corpus and is never collected. Only a bounded list of the most frequent words is broadcast.
The remaining words are looked up with a join, so no word in the counted corpus can become a hot join key.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetrail.functions.numbers import zero_if_null
from sharetrail.llm.documents import select_text_columns
from sharetrail.llm.tasks import rebatch_by_bytes
from sharetrail.operators.batches import Batches, Columns, map_batches
from sharetrail.runtime import staged

# Additive smoothing: this pseudocount is added to every word so that unseen words have a nonzero probability.
SMOOTHING = 0.1
LOOKUP_SCHEMA = "n_tokens bigint, n_known bigint, evidence double, rare array<struct<word: string, uses: bigint>>"

_BATCH_BYTES = 8 * 2**20
_MAX_FREQUENT_WORD_BYTES = 64


@dataclass(frozen=True)
class WordCounts:
    """Token counts for a corpus.

    Attributes:
        table: Every distinct ``word`` with its ``count``.
        tokens, words: The total token count and the vocabulary size.
        frequent: The most frequent rows of the table, broadcast to the executors.
    """

    table: DataFrame
    tokens: int
    words: int
    frequent: Broadcast[pa.Table]

    def smoothed_tokens(self, unseen_words: int = 1) -> float:
        """Return the sum of all smoothed counts, including ``unseen_words`` out-of-vocabulary entries."""
        return self.tokens + SMOOTHING * (self.words + unseen_words)

    def finish(self, lookup_df: DataFrame) -> DataFrame:
        """Add rare-word counts to the output of :func:`look_up_frequent_words`, preserving any extra columns.

        Returns:
            ``n_tokens``; ``n_known``, the number of in-vocabulary tokens; and ``base_score``, the log10 probability of
            the text under a smoothed unigram model.
        """
        indexed_df = staged(
            lookup_df.withColumn("row", F.monotonically_increasing_id())
        )
        rare_counts = indexed_df.select("row", F.inline("rare")).join(
            self.table.hint("merge"), "word"
        )
        evidence = F.sum(F.col("uses") * F.log10(1 + F.col("count") / SMOOTHING))
        rare_totals = rare_counts.groupBy("row").agg(
            F.sum("uses").alias("rare_known"), evidence.alias("rare_evidence")
        )
        all_unseen_log_prob = F.col("n_tokens") * F.log10(
            F.lit(SMOOTHING / self.smoothed_tokens())
        )
        totals = {
            "n_known": F.col("n_known") + zero_if_null("rare_known"),
            "base_score": all_unseen_log_prob
            + F.col("evidence")
            + zero_if_null("rare_evidence"),
        }
        scored_df = indexed_df.join(
            rare_totals.hint("merge"), "row", "left"
        ).withColumns(totals)
        return scored_df.drop("row", "evidence", "rare", "rare_known", "rare_evidence")


def count_words(docs: DataFrame, *, frequent_words: int = 2**19) -> WordCounts:
    """Count tokens in the full text of every row, duplicates included. A null or empty text is one end-of-text token.

    At most ``frequent_words`` words of at most 64 bytes are broadcast. This limit does not affect the counts.
    """
    partial_counts = map_batches(
        select_text_columns(docs).select("text"), "word string, count bigint", _count
    )
    counts_df = staged(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    bucket_aggs = (
        F.min("count").alias("least"),
        F.count("*").alias("words"),
        F.sum("count").alias("tokens"),
    )
    # Eight histogram buckets per doubling of the count means at most 504 rows are collected.
    buckets = sorted(
        counts_df.groupBy(F.floor(8 * F.log2("count"))).agg(*bucket_aggs).collect(),
        reverse=True,
    )
    cumulative_words = accumulate(bucket.words for bucket in buckets)
    min_count = min(
        (
            bucket.least
            for bucket, words in zip(buckets, cumulative_words)
            if words <= frequent_words
        ),
        default=2**63 - 1,
    )
    frequent_counts = counts_df.filter(
        (F.col("count") >= min_count)
        & (F.octet_length("word") <= _MAX_FREQUENT_WORD_BYTES)
    ).toArrow()
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        frequent_counts.combine_chunks()
    )
    return WordCounts(
        counts_df,
        sum(bucket.tokens for bucket in buckets),
        sum(bucket.words for bucket in buckets),
        broadcast_counts,
    )


def tokenize_texts(text: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened tokens of all texts and the offsets that delimit each text."""
    # Splitting on a trailing space leaves an empty string, which serves as the end-of-text token.
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(pc.ascii_lower(text.cast(pa.string())), "", " ")
    )
    token_lists = pc.ascii_split_whitespace(terminated)
    return (
        token_lists.flatten().dictionary_encode(),
        token_lists.offsets.to_numpy().astype(np.int64),
    )


def look_up_frequent_words(
    tokens: pa.DictionaryArray, offsets: np.ndarray, frequent_counts: pa.Table
) -> tuple:
    """Return the :data:`LOOKUP_SCHEMA` columns for each text: frequent-word totals and a list of its other words."""
    codes = tokens.indices.to_numpy()
    counts = np.zeros(len(tokens.dictionary))
    vocab_indices = pc.index_in(frequent_counts["word"], tokens.dictionary)
    counts[vocab_indices.drop_null().to_numpy()] = (
        frequent_counts["count"].filter(vocab_indices.is_valid()).to_numpy()
    )
    is_known = (counts > 0).take(codes)
    evidence = np.add.reduceat(
        np.log10(1 + counts / SMOOTHING).take(codes), offsets[:-1]
    )

    rare_indices = np.flatnonzero(~is_known)
    keys, occurrences = np.unique(
        np.searchsorted(offsets[1:], rare_indices, "right") << 32 | codes[rare_indices],
        return_counts=True,
    )
    entries = pa.StructArray.from_arrays(
        [tokens.dictionary.take(keys & (2**32 - 1)), occurrences], ["word", "uses"]
    )
    rare_words = pa.ListArray.from_arrays(
        np.searchsorted(keys >> 32, np.arange(len(offsets))), entries
    )
    return (
        np.diff(offsets),
        np.add.reduceat(is_known, offsets[:-1], dtype=np.int64),
        evidence,
        rare_words,
    )


def _count(batches: Batches) -> Columns:
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        tokens, _ = tokenize_texts(batch["text"])
        yield tokens.dictionary, np.bincount(tokens.indices)
