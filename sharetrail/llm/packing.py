"""Pack documents into training sequences using Karmarkar-Karp multiway differencing.

Documents are tokenized and hash-partitioned into pools of roughly fixed size, which also randomizes the corpus order.
This is the only shuffle of the tokens. Each pool is split into pieces no longer than the context window and packed
independently into windows of nearly equal load.
"""

import heapq
import math
from bisect import insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, count, groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sharetrail.llm.arrays import binary_column, lengths_to_offsets
from sharetrail.llm.documents import identity, select_text_columns
from sharetrail.llm.encoding import (
    ID_TYPE,
    TEXT_BATCH_BYTES,
    encoder_for,
    broadcast_vocabulary,
)
from sharetrail.llm.tasks import rebatch_by_bytes
from sharetrail.operators.batches import Batches, Columns, map_batches
from sharetrail.operators.ranking import with_running_totals
from sharetrail.runtime import get_shuffle_partitions, staged

_PIECE_FIELDS = ("doc_id", "copy", "start", "length", "doc_tokens", "offset")
_LOAD_KEY = itemgetter(0)
_TOKENS_PER_BATCH = 2**20


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        end_id, pad_id: The end-of-document and padding token ids.
        pool_pieces: Approximate number of pieces per pool.
        unevenness: How far a window's load may exceed the mean, as a fraction of the capacity. Pieces that cannot be
            balanced within this tolerance, such as many of just over half a window, are split and rebalanced.
    """

    capacity: int = 4096
    end_id: int = 2
    pad_id: int = 0
    pool_pieces: int = 4096
    unevenness: float = 0.02

    def __post_init__(self) -> None:
        if (
            min(self.capacity, self.pool_pieces) < 1
            or min(self.end_id, self.pad_id, self.unevenness) < 0
        ):
            raise ValueError(
                "sizes must be positive, and ids and the unevenness must not be negative"
            )


class _Piece(NamedTuple):
    pool: int
    doc_id: int | None
    copy: int
    start: int
    doc_tokens: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame, vocabulary_path: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents and their end tokens into sequences deterministically. Each token is in exactly one piece.

    Null or empty text is a single end token, and text longer than a window is split. Null ids are kept. Rows sharing an
    id are all packed, whether they are copies from mixing or different texts. ``copy`` numbers these rows from 0 and is
    the same for all pieces of a row. Empty input produces no rows. Other columns are ignored.

    Returns:
        One row per sequence: a unique ``sequence_id``, ``n_tokens``, ``ids`` as little-endian 32-bit integers, and its
        ``pieces``, each with ``doc_id``, ``copy``, its ``start`` in the document, ``length``, ``doc_tokens`` and its
        ``offset`` in the sequence. ``ids`` is padded to the capacity unless ``n_tokens`` is a power of two.
    """
    keyed_docs = select_text_columns(docs).select(identity(), "text")
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)
    narrow_type = np.min_scalar_type(
        max(*Tokenizer.from_file(vocabulary_path).get_vocab().values(), packing.end_id)
    )
    # Every token is at least one byte, so this is an upper bound on the number of pieces.
    max_pieces = F.sum(F.floor(F.octet_length("text") / packing.capacity) + 1).alias(
        "pieces"
    )
    doc_counts = staged(
        keyed_docs.groupBy("identity").agg(F.count("*").alias("rows"), max_pieces)
    )
    pools = math.ceil(
        (doc_counts.agg(F.sum("pieces")).first()[0] or 1) / packing.pool_pieces
    )

    schema = "doc_id bigint, first_copy bigint, ids binary"
    encoded = map_batches(
        _with_copy_offset(keyed_docs, doc_counts),
        schema,
        _encode,
        vocabulary,
        packing.end_id,
        narrow_type,
    )
    pool = (
        F.pmod(F.xxhash64("doc_id", "first_copy"), F.lit(pools))
        .cast("int")
        .alias("pool")
    )
    # Pools are similar in size, so round-robin assignment is balanced, whereas hash partitioning would cause skew.
    partitioned = encoded.select(pool, "*").repartitionById(
        min(pools, get_shuffle_partitions(docs.sparkSession)), "pool"
    )
    fields = ", ".join(f"{name}: bigint" for name in _PIECE_FIELDS)
    schema = f"sequence_id bigint, n_tokens bigint, ids binary, pieces array<struct<{fields}>>"
    ordered = partitioned.sortWithinPartitions("pool", "doc_id", "first_copy")
    return map_batches(ordered, schema, _pack_pools, packing, narrow_type, pools)


def balance_windows(
    lengths: Sequence[int], num_windows: int
) -> list[tuple[int, list[int]]]:
    """Balance items across at most ``num_windows`` windows, returning (load, item indices) pairs by ascending load.

    Each item starts as its own partial partition. The two most imbalanced partitions are merged, pairing the heaviest
    window of one with the lightest of the other, until one partition remains. Empty windows are not stored.
    """
    tiebreaker = count()
    partitions = [
        (-length, next(tiebreaker), [(length, [item])])
        for item, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        small, large = sorted(
            (heapq.heappop(partitions)[2], heapq.heappop(partitions)[2]), key=len
        )
        # Each side's heaviest windows pair with the other's empty windows, so only the lightest need merging.
        overlap = max(len(small) + len(large) - num_windows, 0)
        pairs = zip(large[:overlap], reversed(small[:overlap]), strict=True)
        merged = [
            (load + other_load, items + other_items)
            for (load, items), (other_load, other_items) in pairs
        ]
        del large[:overlap]
        for window in merged + small[overlap:]:
            insort(large, window, key=_LOAD_KEY)
        min_load = large[0][0] if len(large) == num_windows else 0
        heapq.heappush(partitions, (min_load - large[-1][0], next(tiebreaker), large))
    return partitions[0][2] if partitions else []


def fit_windows(pieces: Sequence[range], packing: PackingConfig) -> list[list[range]]:
    """Balance pieces across windows, starting with the minimum number and adding more until none exceeds capacity.

    Pieces too large to balance evenly are split first. Placement is determined solely by the differencing algorithm.
    """
    total_tokens = sum(map(len, pieces))
    num_windows = math.ceil(total_tokens / packing.capacity)
    while True:
        balanced = [
            [pieces[item] for item in items]
            for _, items in balance_windows(list(map(len, pieces)), num_windows)
        ]
        loads, mean_load = [sum(map(len, window)) for window in balanced], math.ceil(
            total_tokens / num_windows
        )
        if max(loads) <= packing.capacity:
            return balanced
        split_threshold = max(
            packing.capacity, mean_load + packing.unevenness * packing.capacity
        )
        refined = [
            (
                _split_overflow(window, load - mean_load)
                if load > split_threshold
                else window
            )
            for window, load in zip(balanced, loads)
        ]
        if refined == balanced:
            num_windows += math.ceil(
                sum(max(load - packing.capacity, 0) for load in loads)
                / packing.capacity
            )
        pieces = list(chain.from_iterable(refined))


def _split_overflow(window: list[range], overflow: int) -> list[range]:
    """Split ``overflow`` tokens off the shortest piece longer than that, or halve the longest if there is none."""
    piece = min(
        (piece for piece in window if len(piece) > overflow),
        key=len,
        default=max(window, key=len),
    )
    split_idx = len(piece) - overflow if len(piece) > overflow else len(piece) // 2
    return (
        [
            *(other for other in window if other is not piece),
            piece[:split_idx],
            piece[split_idx:],
        ]
        if split_idx
        else window
    )


def _with_copy_offset(docs: DataFrame, doc_counts: DataFrame) -> DataFrame:
    """Add ``first_copy``, the count of earlier rows with the same id but different text. Copy numbers start there."""
    first_copy = F.lit(0)
    if not doc_counts.groupBy("identity.doc_id").count().filter("count > 1").isEmpty():
        keyed = doc_counts.withColumn("id", F.struct("identity.doc_id"))
        cumulative = with_running_totals(
            keyed, ["id"], [F.col("identity")], {"rows": F.col("rows")}
        )
        copy_offsets = staged(
            cumulative.selectExpr(
                "identity", "running_rows - rows AS first_copy"
            ).filter("first_copy > 0")
        )
        docs = docs.join(copy_offsets, "identity", "left")
        first_copy = F.coalesce("first_copy", first_copy)
    return docs.select(
        "identity.doc_id", first_copy.cast("bigint").alias("first_copy"), "text"
    )


def _encode(
    batches: Batches, vocabulary: Broadcast[bytes], end_id: int, narrow_type: np.dtype
) -> Columns:
    for batch in rebatch_by_bytes(batches, "text", TEXT_BATCH_BYTES):
        token_ids, offsets = encoder_for(vocabulary.value).encode(batch["text"], end_id)
        yield batch["doc_id"], batch["first_copy"], binary_column(
            token_ids.astype(narrow_type), offsets
        )


def _pack_pools(
    batches: Batches, packing: PackingConfig, narrow_type: np.dtype, pools: int
) -> Columns:
    for pool, pieces in groupby(
        _iter_numbered_pieces(batches, packing.capacity, narrow_type),
        attrgetter("pool"),
    ):
        sequence_ids = count(pool, pools)
        # A very large document or many duplicate rows can make a pool far larger than planned, so pack it in chunks.
        for chunk in batched(pieces, 2 * packing.pool_pieces):
            yield from _build_sequences(chunk, packing, sequence_ids)


def _iter_numbered_pieces(
    batches: Batches, capacity: int, narrow_type: np.dtype
) -> Iterator[_Piece]:
    rows = chain.from_iterable(
        zip(*batch.to_pydict().values())
        for batch in rebatch_by_bytes(batches, "ids", TEXT_BATCH_BYTES)
    )
    for (pool, doc_id, first_copy), duplicate_rows in groupby(
        rows, itemgetter(0, 1, 2)
    ):
        for copy, (*_, encoded) in enumerate(duplicate_rows, first_copy):
            token_ids = np.frombuffer(encoded, narrow_type)
            for start in range(0, len(token_ids), capacity):
                yield _Piece(
                    pool,
                    doc_id,
                    copy,
                    start,
                    len(token_ids),
                    token_ids[start : start + capacity],
                )


def _build_sequences(
    pieces: Sequence[_Piece], packing: PackingConfig, sequence_ids: Iterator[int]
) -> Columns:
    _, doc_ids, copies, starts, doc_tokens, token_arrays = zip(*pieces, strict=True)
    token_ids = np.concatenate(token_arrays)
    row_offsets = lengths_to_offsets(list(map(len, token_arrays)))
    packed_windows = fit_windows(
        [range(*bounds) for bounds in pairwise(row_offsets.tolist())], packing
    )
    for windows in batched(
        packed_windows, math.ceil(_TOKENS_PER_BATCH / packing.capacity)
    ):
        src_offsets, lengths = np.array(
            [(piece.start, len(piece)) for window in windows for piece in window]
        ).T.copy()
        list_offsets = lengths_to_offsets(list(map(len, windows)))
        window_idx = np.repeat(np.arange(len(windows)), np.diff(list_offsets))
        token_offsets = lengths_to_offsets(lengths)
        offsets = token_offsets[:-1] - token_offsets[list_offsets][window_idx]
        loads = np.diff(token_offsets[list_offsets])
        padded_offsets = lengths_to_offsets(
            np.where(loads & (loads - 1), packing.capacity, loads)
        )
        sequences = np.full(padded_offsets[-1], packing.pad_id, ID_TYPE)
        for src, dst, length in np.stack(
            [src_offsets, padded_offsets[window_idx] + offsets, lengths], 1
        ).tolist():
            sequences[dst : dst + length] = token_ids[src : src + length]

        row_idx = np.searchsorted(row_offsets, src_offsets, "right") - 1
        id_fields = pa.array(doc_ids, pa.int64()).take(row_idx), np.take(
            copies, row_idx
        )
        position_fields = (
            np.take(starts, row_idx) + src_offsets - row_offsets[row_idx],
            lengths,
            np.take(doc_tokens, row_idx),
            offsets,
        )
        piece_metadata = pa.ListArray.from_arrays(
            list_offsets,
            pa.StructArray.from_arrays([*id_fields, *position_fields], _PIECE_FIELDS),
        )
        yield np.fromiter(sequence_ids, np.int64, len(windows)), loads, binary_column(
            sequences, padded_offsets
        ), piece_metadata
