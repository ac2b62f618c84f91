"""Align the tokens that two tokenizers produce for the same text, for cross-tokenizer distillation.

Side A is a byte-level ``tokenizers`` vocabulary and side B is a SentencePiece model. B prepends a space to every text,
so one is prepended for A too. Both sequences can be split wherever an A token and a B token end at the same byte
offset. The tokens between two splits form a *group*, and the pair of tokens that ends a group is a *link*.

Texts are tokenized once, in their input partitions, and only id pair counts are shuffled. In every link one token is a
suffix of the other, so the number of distinct pairs is bounded by roughly the total byte length of the vocabularies.
"""

import hashlib
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sharetrail.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from sharetrail.llm.documents import select_text_columns
from sharetrail.llm.encoding import TEXT_BATCH_BYTES, encoder_for
from sharetrail.llm.tasks import rebatch_by_bytes
from sharetrail.operators.batches import Batches, Columns, map_batches
from sharetrail.runtime import staged

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# A byte-level vocabulary maps these bytes to themselves, and the rest to consecutive code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class _Vocabulary:
    """A serialized tokenizer and the byte string for each of its token ids."""

    stored: bytes
    entries: pa.Array

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.entries) - 1)

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each slice of ``ids``, delimited by ``offsets``, to bytes."""
        data, byte_offsets = get_bytes_and_offsets(self.entries.take(ids))
        return binary_column(data, byte_offsets[offsets])

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the end byte offset of each token in a sequence."""
        return np.cumsum(
            pc.binary_length(self.entries).to_numpy().take(ids), dtype=np.int64
        )


_Vocabularies = Broadcast[tuple[_Vocabulary, _Vocabulary]]


@dataclass(frozen=True)
class Alignments:
    """Token alignments for a corpus, as returned by :func:`align_tokens`.

    Attributes:
        rows: One row per document: ``doc_id``; ``a_ids`` and ``b_ids``, packed as the smallest unsigned integer type
            that fits the vocabulary; and ``a_closes`` and ``b_closes``, one byte per token, set to 1 at a group's end.
    """

    rows: DataFrame
    _vocabularies: _Vocabularies

    def groups(self) -> DataFrame:
        """Return one row per group: ``doc_id``, ``start`` byte in the space-prefixed text, ``bytes`` and token ids."""
        schema = "doc_id bigint, start bigint, bytes binary, a_ids array<int>, b_ids array<int>"
        return map_batches(self.rows, schema, _list_groups, self._vocabularies)

    def link_counts(self) -> DataFrame:
        """Count links per ``a_id`` and ``b_id``. ``is_best`` flags each B id's highest ``count``, including ties."""
        partial = map_batches(
            self.rows,
            "a_id int, b_id int, count bigint",
            _count_links,
            self._vocabularies,
        )
        counts = partial.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))
        return counts.withColumn(
            "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
        )

    def summaries(self) -> DataFrame:
        """Summarise each document's token alignment and the corpus frequency of its links.

        Returns:
            ``doc_id``; the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``n_best``, the number of links that
            are the most frequent for their B id; ``count_sum``, the sum of its links' corpus counts; and
            ``groups_sha256``, the hash of its groups serialized as ``1,2|3;4|5,6``, or an empty string if it has none.
        """
        links = self.rows.sparkSession.sparkContext.broadcast(
            self.link_counts().toArrow().combine_chunks()
        )
        bigint_columns = (
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            "n_best",
            "count_sum",
        )
        schema = ", ".join(
            [*(f"{name} bigint" for name in bigint_columns), "groups_sha256 string"]
        )
        return map_batches(self.rows, schema, _summarise, self._vocabularies, links)


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> Alignments:
    """Tokenize each full text on both sides without special tokens, split it into groups and stage the result.

    A text has no tokens if it is null or empty, or if it does not round-trip through both tokenizers, as happens when
    it contains the SentencePiece space marker. Special token strings are treated as plain text. Every input row is
    returned and counted, including duplicates and rows with a null id. Empty input returns no rows. Other columns are
    ignored.
    """
    vocabularies = docs.sparkSession.sparkContext.broadcast(
        (_load_byte_level_vocabulary(a_path), _load_sentencepiece_vocabulary(b_path))
    )
    schema = (
        "doc_id bigint, a_ids binary, b_ids binary, a_closes binary, b_closes binary"
    )
    return Alignments(
        staged(map_batches(select_text_columns(docs), schema, _align, vocabularies)),
        vocabularies,
    )


def find_group_ends(
    a_ends: np.ndarray, b_ends: np.ndarray, a_offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the A tokens that end a group, given all token ends and the text boundaries both sides share.

    Each interval is split recursively at the shared token boundary nearest its midpoint. An interval with no interior
    shared boundary is a group. All intervals at the same recursion depth are split in one vectorized step.
    """
    is_group_end = np.zeros(len(a_ends), bool)
    starts, stops = a_offsets[:-1], a_offsets[1:]
    starts, stops = starts[starts < stops], stops[starts < stops]
    while len(starts):
        splits = _find_midpoint_splits(a_ends, b_ends, starts, stops)
        is_leaf = splits == 0
        is_group_end[stops[is_leaf] - 1] = True
        halves = np.stack([starts, splits, stops], axis=1).compress(~is_leaf, axis=0)
        starts = halves[:, :2].ravel()
        stops = halves[:, 1:].ravel()
    return is_group_end


def _find_midpoint_splits(
    a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the index of the A token to split before in each interval, or 0 if there is none.

    Binary-searches B's end offsets for A's, working outward from the midpoint.
    """
    splits = np.zeros_like(starts)
    pending = np.flatnonzero(stops - starts > 1)
    n_tried = 0
    while len(pending):
        attempts = np.arange(n_tried, n_tried := 2 * n_tried + 1)
        distances = np.where(attempts % 2, attempts // 2 + 1, -(attempts // 2))
        first = starts[pending, None] + 1
        last = stops[pending, None] - 1
        candidates = np.clip((first + last) // 2 + distances, first, last)
        ends = a_ends.take(candidates - 1)
        is_shared = b_ends.take(np.searchsorted(b_ends, ends)) == ends
        nearest = np.arange(len(pending)), is_shared.argmax(axis=1)
        splits[pending] = candidates[nearest] * (found := is_shared[nearest])
        pending = pending[~found & ((last - first).ravel() >= n_tried)]
    return splits


def _load_byte_level_vocabulary(path: str) -> _Vocabulary:
    unprintable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    to_latin_1 = {0x100 + index: byte for index, byte in enumerate(unprintable_bytes)}
    tokenizer = Tokenizer.from_file(path)
    added = {
        token_id: token.content.encode()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    entries = [
        added.get(token_id)
        or tokenizer.id_to_token(token_id).translate(to_latin_1).encode("latin-1")
        for token_id in range(tokenizer.get_vocab_size())
    ]
    return _Vocabulary(Path(path).read_bytes(), pa.array(entries, pa.large_binary()))


def _load_sentencepiece_vocabulary(path: str) -> _Vocabulary:
    processor = SentencePieceProcessor(model_file=path)
    entries = [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )
        for token_id, piece in enumerate(
            map(processor.id_to_piece, range(processor.piece_size()))
        )
    ]
    return _Vocabulary(Path(path).read_bytes(), pa.array(entries, pa.large_binary()))


@lru_cache(maxsize=1)
def _load_processor(stored: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=stored)


def _align(batches: Batches, vocabularies: _Vocabularies) -> Columns:
    a, b = vocabularies.value
    for batch in rebatch_by_bytes(batches, "text", TEXT_BATCH_BYTES):
        text = batch["text"].cast(pa.string())
        prefixed = pc.binary_join_element_wise(" ", text, "").cast(pa.binary())
        a_ids, a_offsets = encoder_for(a.stored, special_as_text=True).encode(prefixed)
        encoded = _load_processor(b.stored).encode_as_numpy(
            text.to_pylist(), num_threads=1
        )
        b_ids = np.concatenate(encoded)
        b_offsets = lengths_to_offsets(list(map(len, encoded)))

        is_exact = pc.and_(
            pc.equal(a.spell(a_ids, a_offsets), prefixed),
            pc.equal(b.spell(b_ids, b_offsets), prefixed),
        )
        a_ids, a_offsets = _filter_tokens_by_text(
            a_ids.astype(a.id_type), a_offsets, is_exact
        )
        b_ids, b_offsets = _filter_tokens_by_text(
            b_ids.astype(b.id_type), b_offsets, is_exact
        )
        a_ends = a.ends(a_ids)
        b_ends = b.ends(b_ids)
        b_closes = np.zeros(len(b_ids), bool)
        a_closes = find_group_ends(a_ends, b_ends, a_offsets)
        b_closes[np.searchsorted(b_ends, a_ends[a_closes])] = True
        yield batch["doc_id"], *map(
            binary_column,
            (a_ids, b_ids, a_closes, b_closes),
            (a_offsets, b_offsets) * 2,
        )


def _filter_tokens_by_text(
    ids: np.ndarray, offsets: np.ndarray, text_mask: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Drop the tokens of texts where ``text_mask`` is false, leaving those texts as empty sequences."""
    mask = text_mask.to_numpy(zero_copy_only=False)
    lengths = np.diff(offsets)
    return ids[np.repeat(mask, lengths)], lengths_to_offsets(lengths * mask)


class _TokenizedSide:
    """One side of a batch of alignment rows: its token ``ids`` with their text and group offsets."""

    def __init__(
        self, batch: pa.RecordBatch, name: str, vocabulary: _Vocabulary
    ) -> None:
        self.vocabulary = vocabulary
        self.ids = (
            get_bytes_and_offsets(batch[f"{name}_ids"])[0]
            .view(vocabulary.id_type)
            .astype(np.int32)
        )
        self.closes, self.text_bounds = get_bytes_and_offsets(batch[f"{name}_closes"])
        self.group_bounds = np.append(0, np.flatnonzero(self.closes.view(bool)) + 1)
        self.groups_by_text = np.searchsorted(self.group_bounds, self.text_bounds)
        self.linked = self.ids.take(self.group_bounds[1:] - 1)


def _unpack_sides(
    batch: pa.RecordBatch, vocabularies: _Vocabularies
) -> list[_TokenizedSide]:
    return [
        _TokenizedSide(batch, name, vocabulary)
        for name, vocabulary in zip("ab", vocabularies.value, strict=True)
    ]


def _pack_pair_keys(a_ids: np.ndarray, b_ids: np.ndarray) -> pa.Array:
    return pa.array(a_ids.astype(np.int64) << 32 | b_ids)


def _list_groups(batches: Batches, vocabularies: _Vocabularies) -> Columns:
    for batch in rebatch_by_bytes(batches, "a_ids", TEXT_BATCH_BYTES):
        a, b = _unpack_sides(batch, vocabularies)
        row_indices = np.repeat(np.arange(len(batch)), np.diff(a.groups_by_text))
        offsets = np.append(0, a.vocabulary.ends(a.ids))
        starts = offsets[a.group_bounds[:-1]] - offsets[a.text_bounds[row_indices]]
        id_lists = (
            pa.ListArray.from_arrays(side.group_bounds, side.ids) for side in (a, b)
        )
        yield batch["doc_id"].take(row_indices), starts, a.vocabulary.spell(
            a.ids, a.group_bounds
        ), *id_lists


def _count_links(batches: Batches, vocabularies: _Vocabularies) -> Columns:
    for batch in rebatch_by_bytes(batches, "a_ids", TEXT_BATCH_BYTES):
        a, b = _unpack_sides(batch, vocabularies)
        keys, counts = (
            column.to_numpy()
            for column in _pack_pair_keys(a.linked, b.linked).value_counts().flatten()
        )
        yield keys >> 32, keys & (2**32 - 1), counts


def _summarise(
    batches: Batches, vocabularies: _Vocabularies, links: Broadcast[pa.Table]
) -> Columns:
    a_ids, b_ids, counts, is_best = (
        column.to_numpy() for column in links.value.columns
    )
    keys = _pack_pair_keys(a_ids, b_ids)
    id_strings = _format_token_ids(
        max(len(side.entries) for side in vocabularies.value)
    )
    for batch in rebatch_by_bytes(batches, "a_ids", TEXT_BATCH_BYTES):
        a, b = _unpack_sides(batch, vocabularies)
        indices, n_groups = pc.index_in(
            _pack_pair_keys(a.linked, b.linked), keys
        ).to_numpy(), np.diff(a.groups_by_text)
        sums = (
            np.diff(lengths_to_offsets(values.take(indices))[a.groups_by_text])
            for values in (is_best, counts)
        )
        sizes = np.diff(a.text_bounds), np.diff(b.text_bounds), n_groups, n_groups
        yield batch["doc_id"], *sizes, *sums, _hash_groups(a, b, id_strings)


@lru_cache(maxsize=1)
def _format_token_ids(ids: int) -> pa.Array:
    """Format every id with each separator: ``,`` within a group, ``|`` after its A side and ``;`` after its B side."""
    return pa.array(
        [f"{token_id}{separator}" for token_id in range(ids) for separator in ",|;"],
        pa.large_string(),
    )


def _hash_groups(
    a: _TokenizedSide, b: _TokenizedSide, id_strings: pa.Array
) -> list[str]:
    sizes = np.stack([np.diff(a.group_bounds), np.diff(b.group_bounds)], axis=1)
    is_b = np.repeat(np.tile([False, True], len(sizes)), sizes.ravel())
    indices = np.empty(len(is_b), np.int32)
    indices[~is_b], indices[is_b] = 3 * a.ids + a.closes, 3 * b.ids + 2 * b.closes
    serialized, offsets = get_bytes_and_offsets(id_strings.take(indices))
    spans = pairwise(offsets[a.text_bounds + b.text_bounds].tolist())
    return [
        hashlib.sha256(serialized[start : stop - 1]).hexdigest() if start < stop else ""
        for start, stop in spans
    ]
