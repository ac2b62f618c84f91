"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``), ``pages.parquet``
(``page_id``, ``url``, ``html``) and ``conversations.parquet`` (``conv_id``, ``turn``, ``role``, ``text``). Vocabulary
files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable. Output files are
written to ``output_dir``, which defaults to a shared scratch directory that lasts for the application's lifetime.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrail.llm.capture_index import read_capture_index, write_capture_index
from sharetrail.llm.compression_bands import evaluate_quality
from sharetrail.llm.digest_index import DigestIndex
from sharetrail.llm.documents import repartition_if_small
from sharetrail.llm.encoding import ID_TYPE
from sharetrail.llm.fuzzy_lines import deduplicate_fuzzy_lines
from sharetrail.llm.language_id import identify_languages, train_language_model
from sharetrail.llm.maxent import score_documents, train_maxent
from sharetrail.llm.maxent_files import read_maxent, write_maxent
from sharetrail.llm.mixing import plan_mix
from sharetrail.llm.packing import pack_documents
from sharetrail.llm.prefix_trie import build_prefix_trie
from sharetrail.llm.simhash import find_near_duplicates
from sharetrail.llm.token_alignment import align_tokens
from sharetrail.llm.token_counts import count_tokens
from sharetrail.llm.token_files import read_token_files, write_token_files
from sharetrail.llm.warc import read_archives, write_archives
from sharetrail.runtime import create_scratch_dir
from sharetrail.sources.filesystem import escape_pattern

CONTEXT_TOKENS = 4096
# Number of id ranges used to load a corpus into the digest index. Each is deduplicated against the earlier ranges.
NUM_INDEX_INCREMENTS = 2


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(f"{escape_pattern(data_dir)}/{table_name}.parquet")


def is_held_out(folds: int = 3, fold: int = 1) -> Column:
    """Return whether a document is in the fold held out from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and return each piece's position, the sequence's token ``ids`` there, and their CRC-32."""
    sequences = pack_documents(
        repartition_if_small(docs),
        _resolve_vocabulary_path(tokenizer_dir, "word_bpe_49k.json"),
    )
    ids = F.substring(
        "ids",
        F.col("offset") * ID_TYPE.itemsize + 1,
        F.col("length") * ID_TYPE.itemsize,
    )
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces")).withColumn(
        "ids", ids
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "ids",
    )


def grammar_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as grammar-compressed token files, then read them back and summarize each document."""
    output_path = output_dir or create_scratch_dir(spark, "tokens")
    write_token_files(
        read_corpus(spark, data_dir),
        output_path,
        _resolve_vocabulary_path(tokenizer_dir, "byte_bpe_50k.json"),
    )
    n_tokens = (F.length("ids") / ID_TYPE.itemsize).cast("bigint").alias("n_tokens")
    return read_token_files(spark, output_path).select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier corpus lines from each document and report their retained representatives."""
    return deduplicate_fuzzy_lines(read_corpus(spark, data_dir))


def spliced_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's exact token count and whether it exceeds the context window."""
    counts = count_tokens(
        repartition_if_small(read_corpus(spark, data_dir)),
        _resolve_vocabulary_path(tokenizer_dir, "piece_bpe_32k.model"),
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks", "overlap_chars"
    )


def balanced_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into training sequences of nearly equal length and return each piece's position."""
    return build_packed_pieces(read_corpus(spark, data_dir), tokenizer_dir).drop("ids")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (Hamming distance <= 2 per edge)."""
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return find_near_duplicates(
        repartition_if_small(read_corpus(spark, data_dir))
    ).select("doc_id", fingerprint, "component_id", "kept")


def exact_dedup(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Flag the row to keep for each distinct text. With ``index_dir``, also deduplicate against previous runs."""
    index = DigestIndex(spark, index_dir or create_scratch_dir(spark, "digests"))
    results = index.add(
        repartition_if_small(read_corpus(spark, data_dir)),
        instalments=NUM_INDEX_INCREMENTS,
    )
    return results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, compression ratios, and quality filter result."""
    return evaluate_quality(repartition_if_small(read_corpus(spark, data_dir)))


def pareto_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a source-weighted mix 1.5 times the size of the corpus."""
    plan = plan_mix(repartition_if_small(read_corpus(spark, data_dir)))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "expected_copies",
        "copies",
    )


def web_archive_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, index the written files, and return each capture with its index position."""
    output_path = output_dir or create_scratch_dir(spark, "warc")
    write_archives(read_corpus(spark, data_dir, "pages"), f"{output_path}/archives")
    write_capture_index(
        read_archives(spark, f"{output_path}/archives", payloads=False),
        f"{output_path}/index",
    )
    return read_capture_index(spark, f"{output_path}/index").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "date",
        "position",
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identification model on two thirds of the corpus and predict every document's languages."""
    docs = repartition_if_small(read_corpus(spark, data_dir))
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    languages = F.to_json("languages").alias("languages")
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", languages
    )


def maxent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a maximum-entropy language model on 90% of the corpus and score every document with it."""
    docs = repartition_if_small(read_corpus(spark, data_dir))
    held_out = is_held_out(folds=10, fold=0)
    model = train_maxent(docs.filter(~held_out))
    train_tokens = F.lit(model.counts.tokens).cast("bigint").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def maxent_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a maximum-entropy model on a full trusted corpus, save it for later crawls, and return its word counts."""
    output_path = output_dir or create_scratch_dir(spark, "maxent")
    write_maxent(
        train_maxent(repartition_if_small(read_corpus(spark, data_dir))), output_path
    )
    return read_maxent(spark, output_path).counts.table


def stored_model_scores(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Score every document with a saved model and add its perplexity, which is normalized for length."""
    scored = score_documents(
        repartition_if_small(read_corpus(spark, data_dir)),
        read_maxent(spark, model_dir),
    )
    return scored.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def conversation_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its conversation count and the bytes saved by prefix sharing."""
    return build_prefix_trie(read_corpus(spark, data_dir, "conversations")).nodes


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and report how common its aligned pairs are in the corpus."""
    paths = (
        _resolve_vocabulary_path(tokenizer_dir, name)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    return align_tokens(
        repartition_if_small(read_corpus(spark, data_dir)), *paths
    ).summaries()


def _resolve_vocabulary_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


JOBS = {
    job.__name__: job
    for job in (
        grammar_token_files,
        fuzzy_line_dedup,
        spliced_token_counts,
        balanced_packing,
        simhash_components,
        exact_dedup,
        compression_quality,
        pareto_source_mix,
        web_archive_index,
        language_mixtures,
        maxent_scores,
        maxent_model,
        stored_model_scores,
        conversation_openings,
        tokenizer_alignment,
    )
}
