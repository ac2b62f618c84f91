"""Incremental exact deduplication against all previous batches, using only built-in Spark operations.

The index is a Parquet table with one row per distinct text, bucketed and sorted by the text's SHA-256. New data is
reduced to its distinct digests and sort-merge joined to it, so neither the index nor any text is shuffled.
"""

import hashlib
import json
import string
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrail.llm.documents import identity, replicate_documents, select_text_columns
from sharetrail.operators.skew import join_group_aggregates, compute_group_aggregates
from sharetrail.runtime import get_shuffle_partitions, staged
from sharetrail.settings import require_positive
from sharetrail.sources.filesystem import Folder

_LAYOUT_FILE = "layout.json"


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 digest of UTF-8 text. The only normalization is ASCII lowercasing."""
    return F.unhex(
        F.sha2(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), 256)
    )


class DigestIndex:
    """A digest index stored in a directory that is created on first use. Supports one writer at a time.

    The number of ``buckets`` defaults to the number of shuffle partitions and is saved in the directory, so later
    sessions can open the index without a persistent catalog. Choose it for the index's eventual size, since each bucket
    is read by a single task.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        folder = Folder(spark, path)
        folder.publish_text(
            _LAYOUT_FILE,
            json.dumps({"buckets": buckets or get_shuffle_partitions(spark)}),
        )
        self.buckets: int = json.loads(folder.read_text(_LAYOUT_FILE))["buckets"]
        if buckets not in (None, self.buckets):
            raise ValueError(f"the index in {folder.path} has {self.buckets} buckets")
        self._spark = spark
        self._table = f"digest_index_{hashlib.sha256(folder.path.encode()).hexdigest()[:32]}_{self.buckets}"
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{location}}""",
            location=f"{folder.path}/digests",
        )

    def entries(self) -> DataFrame:
        """Return each indexed ``digest``, its retained document's ``keep_id``, and the ``batch`` that added it."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return rows whose ``digest`` is not indexed, using a sort-merge anti-join that shuffles only ``df``."""
        return self._merge(df, "left_anti")

    def add(
        self, docs: DataFrame, *, batch: str | None = None, instalments: int = 1
    ) -> DataFrame:
        """Deduplicate documents within the batch and against the index, then append the new digests.

        An already indexed text retains its original document. For a new text, the row with the highest ID is kept,
        with null IDs sorting lowest. Null text is treated as empty, and long texts are hashed in full. Every input row
        produces a result; among duplicate rows or rows tied on ID, exactly one is kept. Empty input adds nothing and
        returns no rows. Extra columns are ignored.

        Args:
            docs: The documents to deduplicate.
            batch: Batch name, defaulting to a fingerprint of all IDs and texts. Re-adding a batch is idempotent, even
                after an interrupted run: it produces the same result and index. A document that reappears in a
                different batch is not kept again.
            instalments: Number of ID ranges to merge and append sequentially, highest first. Each range shuffles
                only its own digests, and completed appends survive an interruption.

        Returns:
            ``doc_id``, ``keep_id``, ``group_size`` (documents in this batch with the same text), ``kept``,
            ``digest`` and the row's ``identity``.
        """
        require_positive("instalments", instalments)
        row_key = F.struct(
            identity(), F.monotonically_increasing_id().alias("row")
        ).alias("place")
        digests = staged(
            select_text_columns(docs).select(
                text_digest(F.col("text")).alias("digest"), row_key
            )
        )
        doc_id = F.col("place.identity.doc_id")
        batch = batch or _fingerprint(digests)
        for range_df in _split_by_id_descending(digests, doc_id, instalments):
            # Materialize first, or Spark pushes the anti-join below the aggregate and sends all duplicates to one task.
            deduplicated = staged(
                range_df.groupBy("digest").agg(F.max(doc_id).alias("keep_id"))
            )
            self.unknown(deduplicated).withColumn(
                "batch", F.lit(batch)
            ).write.insertInto(self._table)
        groups = compute_group_aggregates(
            digests,
            "digest",
            "place",
            F.max("place").alias("last"),
            F.count("*").alias("group_size"),
        )
        resolved = join_group_aggregates(
            digests, self._merge(groups, "inner"), "digest", "place"
        )
        is_kept = F.expr("place = last AND place.identity.doc_id <=> keep_id") & F.col(
            "batch"
        ).eqNullSafe(batch)
        return resolved.select(
            doc_id,
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            "digest",
            "place.identity",
        )

    def admit(
        self, docs: DataFrame, *, batch: str | None = None, instalments: int = 1
    ) -> DataFrame:
        """Run :meth:`add` and return the retained documents with all their columns."""
        return replicate_documents(
            docs, self.add(docs, batch=batch, instalments=instalments), F.col("kept")
        )

    def copy_to(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to another directory, compacting the files from each append into one file per bucket."""
        target = DigestIndex(self._spark, path, buckets or self.buckets)
        target.unknown(self.entries()).write.insertInto(target._table)
        return target

    def _merge(self, df: DataFrame, how: str) -> DataFrame:
        return df.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )


def _fingerprint(df: DataFrame) -> str:
    return str(
        df.agg(F.sum(F.xxhash64("place.identity").cast("decimal(28, 0)"))).first()[0]
    )


def _split_by_id_descending(
    df: DataFrame, doc_id: Column, num_ranges: int
) -> Iterator[DataFrame]:
    """Split rows into ID ranges with roughly equal row counts, highest first. Null IDs fall in the last range."""
    boundaries = (
        df.agg(
            F.percentile_approx(doc_id, [i / num_ranges for i in range(num_ranges)])
        ).first()[0]
        or []
    )
    range_id = sum(
        (F.when(doc_id > boundary, 1).otherwise(0) for boundary in set(boundaries[1:])),
        F.lit(0),
    )
    return (df.filter(range_id == i) for i in range(len(set(boundaries[1:])), -1, -1))
