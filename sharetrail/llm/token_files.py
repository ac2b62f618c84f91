"""Store a corpus as grammar-compressed token files that support random access.

Documents are range-partitioned by id, and each task tokenizes, compresses and writes one file. A file's token ids are
split into fixed-length shards, regardless of document boundaries, and each shard is compressed with its own Re-Pair
grammar. All integers are little-endian. A file contains, in order:

- the shards, serialized by :meth:`Grammar.to_bytes`;
- the shard byte offsets, the document token offsets and the document ids, as 64-bit integers;
- a null mask with one byte per document, set to 1 if its id is null;
- the shard count, document count and tokens per shard, as 64-bit integers, then the magic bytes ``REPAIR01``.
"""

import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharetrail.llm import file_sets
from sharetrail.llm.arrays import binary_column, lengths_to_offsets, find_run_offsets
from sharetrail.llm.documents import select_text_columns
from sharetrail.llm.encoding import (
    ID_TYPE,
    TEXT_BATCH_BYTES,
    encoder_for,
    broadcast_vocabulary,
)
from sharetrail.llm.grammar import MAX_SHARD_TOKENS, Grammar
from sharetrail.llm.tasks import rebatch_by_bytes
from sharetrail.operators.batches import Batches, Columns, map_batches
from sharetrail.sources.filesystem import Folder

_TRAILER = struct.Struct("<qqq8s")
_MAGIC_BYTES = b"REPAIR01"


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary_path: str,
    *,
    end_id: int = 2,
    shard_tokens: int = 2**18,
    min_gain: float = 0.01,
) -> DataFrame:
    """Write each document's token ids, followed by ``end_id``, in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``, and a long text spans several shards. Null document ids sort first,
    ties are broken by text, and duplicate rows are kept. Empty input produces an empty file set. Other columns are
    ignored.

    Pair replacement stops once a pass shrinks a shard by no more than the fraction ``min_gain``. At 0 it continues
    while any pair saves enough to cover the cost of its rule, which is much slower and rarely gives a smaller file.

    Returns:
        The manifest: each ``file`` with its ``n_documents``, ``n_tokens``, ``n_bytes`` and ``start`` token offset.
    """
    if not 0 < shard_tokens <= MAX_SHARD_TOKENS:
        raise ValueError(f"a shard holds from 1 to {MAX_SHARD_TOKENS} tokens")
    spark = docs.sparkSession
    folder = file_sets.resolve_output_folder(spark, path)
    vocabulary = broadcast_vocabulary(spark, vocabulary_path)
    # Include a text prefix in the partition key so that a skewed doc_id can be split across several files.
    repartitioned = select_text_columns(docs).repartitionByRange(
        "doc_id", F.substring("text", 1, 64)
    )
    sorted_docs = repartitioned.sortWithinPartitions("doc_id", "text").withColumn(
        "part", F.spark_partition_id()
    )
    schema = "file string, n_documents bigint, n_tokens bigint, n_bytes bigint"
    files = map_batches(
        sorted_docs,
        schema,
        _write_file,
        folder,
        vocabulary,
        end_id,
        shard_tokens,
        min_gain,
    )
    start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    file_sets.commit(files.withColumn("start", start), folder)
    return file_sets.manifest(spark, folder)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every document as ``doc_id``, its ``start`` token offset in the corpus, and ``ids`` as 32-bit integers."""
    files = file_sets.repartition_by_file(file_sets.manifest(spark, path))
    return map_batches(
        files,
        "doc_id bigint, start bigint, ids binary",
        _read_documents,
        Folder(spark, path).path,
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the corpus token range ``[start, stop)`` as rows of ``start`` and ``ids``, skipping shards outside it."""
    overlaps = (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    files = file_sets.repartition_by_file(
        file_sets.manifest(spark, path).filter(overlaps)
    )
    return map_batches(
        files,
        "start bigint, ids binary",
        _read_range,
        Folder(spark, path).path,
        start,
        stop,
    )


class TokenFile:
    """Reader for an open token file. Document ``doc_ids[i]`` spans the token range ``[bounds[i], bounds[i + 1])``."""

    def __init__(self, source: pa.NativeFile) -> None:
        trailer_offset = source.size() - _TRAILER.size
        n_shards, n_docs, self.shard_tokens, magic = _TRAILER.unpack(
            source.read_at(_TRAILER.size, trailer_offset)
        )
        if magic != _MAGIC_BYTES:
            raise ValueError("this is no token file, or it was cut off")
        n_ints = n_shards + 1 + 2 * n_docs + 1
        index_bytes = source.read_at(
            8 * n_ints + n_docs, trailer_offset - 8 * n_ints - n_docs
        )
        offsets, self.bounds, doc_ids = np.split(
            np.frombuffer(index_bytes, "<i8", n_ints), [n_shards + 1, -n_docs]
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index_bytes, bool, offset=8 * n_ints)
        )
        self._grammar = lru_cache(maxsize=1)(
            lambda shard: Grammar.from_bytes(
                source.read_at(offsets[shard + 1] - offsets[shard], offsets[shard])
            )
        )

    def ids(self, start: int, stop: int) -> Iterator[np.ndarray]:
        """Yield the token ids at file positions ``[start, stop)``, one array per overlapping shard."""
        while start < stop:
            shard, offset = divmod(start, self.shard_tokens)
            count = min(stop - start, self.shard_tokens - offset)
            yield self._grammar(shard).expand(offset, offset + count)
            start += count


def _write_file(
    batches: Batches,
    folder: str,
    vocabulary: Broadcast[bytes],
    end_id: int,
    shard_tokens: int,
    min_gain: float,
) -> Columns:
    if (first_batch := next(batches, None)) is None:
        return
    file_name = f"tokens-{first_batch['part'][0].as_py():08d}.repair"
    encoder = encoder_for(vocabulary.value)
    doc_ids, doc_lengths = [], []

    def iter_shards() -> Iterator[np.ndarray]:
        buffer = np.empty(0, ID_TYPE)
        for batch in rebatch_by_bytes(
            chain([first_batch], batches), "text", TEXT_BATCH_BYTES
        ):
            ids, offsets = encoder.encode(batch["text"], end_id)
            # Copy the doc ids so the batch can be freed; they share a buffer with its texts.
            doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
            doc_lengths.append(np.diff(offsets))
            buffer = np.concatenate([buffer, ids])
            *full_shards, buffer = np.split(
                buffer, range(shard_tokens, len(buffer) + 1, shard_tokens)
            )
            yield from full_shards
        if len(buffer):
            yield buffer

    with file_sets.create(folder, file_name) as stream:
        shard_sizes = [
            stream.write(Grammar.compress(shard, min_gain).to_bytes())
            for shard in iter_shards()
        ]
        all_doc_ids = pa.concat_arrays(doc_ids)
        offsets = lengths_to_offsets(np.concatenate(doc_lengths))
        stream.write(
            np.concatenate(
                [lengths_to_offsets(shard_sizes), offsets, all_doc_ids.fill_null(0)]
            )
            .astype("<i8")
            .tobytes()
        )
        stream.write(all_doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
        stream.write(
            _TRAILER.pack(
                len(shard_sizes), len(all_doc_ids), shard_tokens, _MAGIC_BYTES
            )
        )
        size = stream.tell()
    yield [file_name], [len(all_doc_ids)], offsets[-1:], [size]


def _read_documents(batches: Batches, folder: str) -> Columns:
    for file_start, token_file in _opened(batches, folder):
        for first, last in pairwise(
            find_run_offsets(token_file.bounds[:-1] // MAX_SHARD_TOKENS).tolist()
        ):
            offsets = token_file.bounds[first : last + 1]
            ids = np.concatenate(list(token_file.ids(offsets[0], offsets[-1])))
            yield token_file.doc_ids[first:last], file_start + offsets[
                :-1
            ], binary_column(ids, offsets - offsets[0])


def _read_range(batches: Batches, folder: str, start: int, stop: int) -> Columns:
    for file_start, token_file in _opened(batches, folder):
        position = max(start, file_start)
        for ids in token_file.ids(
            position - file_start, min(stop - file_start, token_file.bounds[-1])
        ):
            yield [position], [ids.tobytes()]
            position += len(ids)


def _opened(batches: Batches, folder: str) -> Iterator[tuple[int, TokenFile]]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_sets.open_file(folder, entry["file"]) as source:
            yield entry["start"], TokenFile(source)
