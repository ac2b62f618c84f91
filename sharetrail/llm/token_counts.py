"""Exact SentencePiece token counts, with large documents encoded as overlapping chunks across many tasks.

Tokens near a chunk's edges can be wrong because context is missing. Adjacent chunks are therefore merged within their
overlap, at a shared token boundary that is *provably stable*: no vocabulary piece contains the character pair around
it, so no token can span it and each side is encoded independently of the other. If an overlap has no such boundary, the
document is re-chunked with larger overlaps, in the worst case until it is a single chunk.
"""

from bisect import bisect_left, bisect_right
from functools import cached_property, lru_cache, reduce
from itertools import pairwise

from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sharetrail.llm.documents import IDENTITY_FIELD, identity, select_text_columns
from sharetrail.llm.encoding import broadcast_vocabulary
from sharetrail.llm.tasks import rebatch_by_bytes
from sharetrail.operators.batches import Batches, Columns, map_batches
from sharetrail.runtime import get_shuffle_partitions, staged

_WIDENING_FACTOR = 8
_BATCH_BYTES = 2**20
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


def count_tokens(
    docs: DataFrame,
    model_path: str,
    *,
    chunk_chars: int = 2**15,
    overlap_chars: int = 256,
) -> DataFrame:
    """Count the tokens in each full text, excluding BOS and EOS tokens.

    A null or empty text has 0 tokens. Every input row is returned, including duplicates and rows with a null id. Empty
    input returns no rows. Other columns are ignored. Token counts do not depend on the chunk or overlap size.

    Returns:
        ``doc_id``, ``n_bytes`` in UTF-8, ``n_tokens``, the ``n_chunks`` that were merged, and the ``overlap_chars``
        at which they aligned, which is 0 for a text that did not need chunking.
    """
    if not 2 <= overlap_chars <= chunk_chars:
        raise ValueError(
            "an overlap has at least two characters, and no more than a chunk"
        )
    model = broadcast_vocabulary(docs.sparkSession, model_path)
    sized_docs = select_text_columns(docs).withColumn(
        "n_bytes", F.octet_length("text").cast("bigint")
    )
    is_long = F.col("n_bytes") > chunk_chars
    short_counts = map_batches(
        sized_docs.filter(~is_long),
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
        _count_whole,
        model,
    )
    results = [
        short_counts.withColumns(
            {
                "n_chunks": F.lit(1).cast("bigint"),
                "overlap_chars": F.lit(0).cast("bigint"),
            }
        )
    ]
    pending_docs = long_docs = sized_docs.filter(is_long).select(
        identity(), "n_bytes", "text"
    )
    while True:
        merged = staged(
            _merge_chunk_counts(
                _encode_chunks(pending_docs, model, chunk_chars, overlap_chars)
            )
        )
        aligned = merged.filter("aligned").withColumn(
            "row", F.explode(F.sequence(F.lit(1), "n_rows"))
        )
        overlap = F.lit(overlap_chars).cast("bigint").alias("overlap_chars")
        results.append(
            aligned.select(
                "identity.doc_id", "n_bytes", "n_tokens", "n_chunks", overlap
            )
        )
        if (unaligned := merged.filter("NOT aligned")).isEmpty():
            return reduce(DataFrame.unionByName, results)
        pending_docs = long_docs.join(unaligned, "identity", "left_semi")
        overlap_chars *= _WIDENING_FACTOR
        chunk_chars = max(chunk_chars, 2 * overlap_chars)


def _encode_chunks(
    docs: DataFrame, model: Broadcast[bytes], chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Return each chunk's stable ``head`` and ``tail`` boundaries and the number of tokens between them."""
    key_fields = f"{IDENTITY_FIELD}, n_bytes bigint, start bigint"
    chunks = map_batches(
        docs,
        f"{key_fields}, is_last boolean, text string",
        _cut,
        chunk_chars,
        overlap_chars,
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(docs.sparkSession), "identity", "start"
    )
    return map_batches(
        repartitioned,
        f"{key_fields}, head bigint, tail bigint, n_tokens bigint",
        _count_inner,
        model,
        overlap_chars,
    )


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    deduplicated = chunks.groupBy(*chunks.columns).agg(F.count("*").alias("n_rows"))
    previous_tail = F.lag("tail", default=0).over(
        Window.partitionBy("identity").orderBy("start")
    )
    compared = deduplicated.withColumn(
        "meets", F.coalesce(previous_tail == F.col("head"), F.lit(False))
    )
    totals = (
        F.sum("n_tokens").alias("n_tokens"),
        F.count("*").alias("n_chunks"),
        F.bool_and("meets").alias("aligned"),
    )
    return compared.groupBy("identity", "n_bytes", "n_rows").agg(*totals)


class _TokenizerModel:
    def __init__(self, stored: bytes) -> None:
        self.processor = SentencePieceProcessor(model_proto=stored)

    def stable_boundary(
        self, text: str, token_starts: list[int], low: int, high: int
    ) -> int | None:
        """Return the first context-independent token boundary strictly between ``low`` and ``high``, if any."""
        escaped = text[low:high].replace(" ", _SPACE_MARKER)
        # Stability depends on the characters the model sees, so the check only holds if normalization preserves them.
        if self.processor.normalize(text[low:high]) not in (
            escaped,
            _SPACE_MARKER + escaped,
        ):
            return None
        candidates = token_starts[
            bisect_right(token_starts, low) : bisect_left(token_starts, high)
        ]
        return next(
            (
                i
                for i in candidates
                if (escaped[i - low - 1], escaped[i - low]) not in self._joinable
            ),
            None,
        )

    @cached_property
    def _joinable(self) -> set[tuple[str, str]]:
        ids = (
            token_id
            for token_id in range(self.processor.piece_size())
            if not self.processor.is_byte(token_id)
        )
        return {
            pair
            for token_id in ids
            for pair in pairwise(self.processor.id_to_piece(token_id))
        }


_load_model = lru_cache(maxsize=1)(_TokenizerModel)


def _count_whole(batches: Batches, stored: Broadcast[bytes]) -> Columns:
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        encoded = _load_model(stored.value).processor.encode(
            batch["text"].to_pylist(), num_threads=1
        )
        yield batch["doc_id"], batch["n_bytes"], list(map(len, encoded))


def _cut(batches: Batches, chunk_chars: int, overlap_chars: int) -> Columns:
    """Split each text into chunks that overlap by ``overlap_chars``."""
    width = chunk_chars + overlap_chars
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        chunks = [
            (row_index, start, start + width >= len(text), text[start : start + width])
            for row_index, text in enumerate(batch["text"].to_pylist())
            for start in range(0, max(len(text) - overlap_chars, 1), chunk_chars)
        ]
        row_indices, *columns = map(list, zip(*chunks, strict=True))
        yield batch["identity"].take(row_indices), batch["n_bytes"].take(
            row_indices
        ), *columns


def _count_inner(
    batches: Batches, stored: Broadcast[bytes], overlap_chars: int
) -> Columns:
    def measure_chunk(start: int, is_last: bool, text: str) -> tuple[int | None, ...]:
        model = _load_model(stored.value)
        starts = [
            begin
            for begin, _ in model.processor.encode_as_offset_mapping(text)["offsets"]
        ]
        head = model.stable_boundary(text, starts, 0, overlap_chars) if start else 0
        tail = (
            len(text) + 1
            if is_last
            else model.stable_boundary(
                text, starts, len(text) - overlap_chars, len(text)
            )
        )
        if head is None or tail is None:
            return None, None, None
        return (
            start + head,
            start + tail,
            bisect_left(starts, tail) - bisect_left(starts, head),
        )

    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        chunk_stats = map(
            measure_chunk,
            *(batch[name].to_pylist() for name in ("start", "is_last", "text")),
        )
        yield batch["identity"], batch["n_bytes"], batch["start"], *zip(
            *chunk_stats, strict=True
        )
