"""Build packed training sequences from raw documents: ``spark-submit corpus_pipeline.py <data folder> <output folder>``.

Each stage takes a Spark session, the previous stage's output and the data directory. Its result is written to shared
scratch storage as Parquet and read back, so an executor failure only requires recomputing the current stage. Every
stage except the last returns rows from its input and preserves all columns, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from sharetrail.llm.digest_index import DigestIndex
from sharetrail.llm.documents import repartition_if_small
from sharetrail.llm.language_id import filter_by_language_score, train_language_model
from sharetrail.llm.mixing import mix_documents
from sharetrail.llm.queries import (
    NUM_INDEX_INCREMENTS,
    is_held_out,
    build_packed_pieces,
    read_corpus,
)
from sharetrail.llm.simhash import SimHashConfig, drop_near_duplicates
from sharetrail.runtime import get_spark_session, create_scratch_dir, staged


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half their text in one language, using a model trained on the input's labels.

    Null texts and texts with no letters are dropped. Scoring depends only on the full text, so a document needs no
    label and duplicate rows get the same result. If the input has no labels, only documents with no letters are
    dropped. Empty input returns an empty DataFrame.
    """
    docs = repartition_if_small(docs)
    return filter_by_language_score(
        docs, train_language_model(docs.filter(~is_held_out())), min_score=0.5
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on the full text, ignoring ASCII case and keeping the row with the largest id.

    Null text is treated as empty, null ids sort lowest, and identical rows are kept once. Empty input returns an empty
    DataFrame.
    """
    return DigestIndex(spark, create_scratch_dir(spark, "digests")).admit(
        repartition_if_small(docs), instalments=NUM_INDEX_INCREMENTS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each connected component.

    Documents are connected if their SimHashes, computed over 3-word shingles of the full text, are within a Hamming
    distance of 2. All texts with no words, including nulls, form one group. Null ids sort lowest, and identical rows
    are kept once. Empty input returns an empty DataFrame.
    """
    return drop_near_duplicates(
        repartition_if_small(docs), SimHashConfig(max_distance=2), shingle_words=3
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so each source reaches its target share of a budget of 150% of the input word count.

    Each document is sampled at most twice, keeps its id and is never truncated. Null is treated as a separate source,
    documents with no words are dropped, and duplicate rows count as separate documents. Empty input returns an empty
    DataFrame.
    """
    return mix_documents(repartition_if_small(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into sequences of at most 4096 tokens, and return one row per piece with its token ids.

    Null or empty text yields only the end token, and long text is split. ``copy`` distinguishes pieces from rows that
    share an id, including a null id. Empty input returns an empty DataFrame.
    """
    return build_packed_pieces(docs)


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequence pieces."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the pieces of the sequences")
    args = parser.parse_args()
    run(get_spark_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
