"""Document schema and helpers shared by all operators.

A documents table has an integer ``doc_id`` and a ``text`` column. Operators select the columns they need first, so
extra columns may have any name. Null text is treated as empty. A null ID is valid and sorts lowest.
"""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrail.operators.validation import require_columns
from sharetrail.runtime import staged

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_IDENTITY_TYPE = "struct<doc_id: bigint, content: bigint>"
IDENTITY_FIELD = f"identity {_IDENTITY_TYPE}"

_WHITESPACE_PATTERN = re.compile(rb"\s")
_WORD_LIST_BYTES = 2**20
_SMALL_TABLE_BYTES = 128 * 2**20
_MIN_BYTES_PER_TASK = 2**18


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_text_columns(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, plus ``text`` and ``extra_cols`` as strings. Raises if any column is missing."""
    require_columns(docs, ["doc_id", "text", *extra_cols], "documents")
    string_cols = (F.col(name).cast("string").alias(name) for name in extra_cols)
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().alias("text"),
        *string_cols,
    )


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a small table that has too few files to use all cores. Other tables are returned unchanged."""
    size_bytes = docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    num_partitions = min(
        docs.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_BYTES_PER_TASK,
    )
    return (
        docs.repartition(num_partitions)
        if size_bytes < _SMALL_TABLE_BYTES and len(docs.inputFiles()) < num_partitions
        else docs
    )


def identity(*extra_cols: str) -> Column:
    """Build a compact, non-null join key that distinguishes rows with the same ID by text and ``extra_cols``."""
    content_hash = F.xxhash64(
        text_or_empty(), *(F.col(name).cast("string") for name in extra_cols)
    )
    # Keys read back from Parquet have nullable fields. Joining them to any other type causes a second shuffle.
    return F.struct("doc_id", content_hash).cast(_IDENTITY_TYPE).alias("identity")


def replicate_documents(
    docs: DataFrame, decisions: DataFrame, num_copies: Column, *extra_cols: str
) -> DataFrame:
    """Replicate each document, with all its columns, by the sum of ``num_copies`` for its :func:`identity`.

    ``decisions`` has one row per input row. Only duplicated keys and copy counts other than 1 are joined to the
    documents, so no text is shuffled as long as they are few enough to broadcast. Rows that share an identity are
    represented by the one whose non-text columns sort first when serialized as JSON.
    """
    copy_counts = decisions.groupBy("identity").agg(
        F.sum(num_copies.cast("int")).alias("copies"), F.count("*").alias("rows")
    )
    overrides = staged(copy_counts.filter("copies != 1 OR rows > 1"))
    non_text_cols = [
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"
    ]
    keyed_docs = docs.select(
        identity(*extra_cols),
        F.struct("*").alias("row"),
        F.to_json(F.struct(*non_text_cols)).alias("order"),
    )
    joined = keyed_docs.join(overrides, "identity", "left").fillna(
        1, ["copies", "rows"]
    )
    unique_docs = joined.filter("rows = 1").select("copies", "row")
    if not overrides.filter("rows > 1").isEmpty():
        deduplicated = (
            joined.filter("rows > 1")
            .groupBy("identity", "copies")
            .agg(F.min_by("row", "order").alias("row"))
        )
        unique_docs = unique_docs.union(deduplicated.drop("identity"))
    return unique_docs.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def iter_word_batches(text: bytes) -> Iterator[list[bytes]]:
    """Yield all matches of :data:`WORD_PATTERN` in UTF-8 text, in batches of about 1 MiB."""
    start = 0
    while start < len(text):
        delimiter = _WHITESPACE_PATTERN.search(text, start + _WORD_LIST_BYTES)
        stop = delimiter.end() if delimiter else len(text)
        yield text[start:stop].split()
        start = stop
