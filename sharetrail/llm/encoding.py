"""Encode text to token ids with a ``tokenizers`` vocabulary file, tokenizing each distinct word only once.

Tokenizers that split on whitespace encode a text as the concatenation of its words' ids. Most words in a corpus are
repeats, so a cache lookup is several times faster than encoding whole texts and produces the same ids. If a tokenizer's
configuration is not known to be safe for this, texts are encoded whole. Cached words and their ids are stored in two
flat arrays of bounded size, because Spark reuses a worker, along with everything it holds in memory, for later jobs.
"""

import json
import os
from functools import cache, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from sharetrail.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from sharetrail.llm.tasks import slice_by_bytes

ID_TYPE = np.dtype("<u4")
TEXT_BATCH_BYTES = 2 * 2**20

_REMEMBERED_BYTES = 32 * 2**20
_MAX_CACHED_WORD_BYTES = 48
_WORDS_PER_BLOCK = 2**20
_BYTES_PER_CALL = 2**13
# Delimits words batched into one tokenizer call. It cannot occur in a word, because texts are split before its space.
_SEPARATOR = "\x00 \x01"

# Normalizer and pre-tokenizer steps that never look across a word boundary. Only the relevant settings are listed.
_LOCAL_STEPS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
# Pre-tokenizer steps that split at every word boundary themselves.
_SPLITTING_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]
_SPACE, _OTHER, _LETTER = range(3)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a driver-local vocabulary file to the executors. Its size is independent of the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


@lru_cache(maxsize=1)
def encoder_for(vocabulary: bytes, *, special_as_text: bool = False) -> "Encoder":
    """Return this worker's encoder, whose word cache is reused across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(vocabulary, special_as_text=special_as_text)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    With ``special_as_text``, special token strings are encoded as ordinary text.
    """

    def __init__(self, vocabulary: bytes, *, special_as_text: bool = False) -> None:
        self._cuts_words = _splits_between_words(json.loads(vocabulary))
        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        if self._cuts_words:
            self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._known = pa.record_batch(
            {"word": pa.array([], pa.binary()), "ids": pa.array([], pa.binary())}
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cuts_words:
            is_boundary[_find_word_boundaries(data)] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_column(data, word_offsets)
        blocks = [
            self._look_up(words[i : i + _WORDS_PER_BLOCK])
            for i in range(0, len(words), _WORDS_PER_BLOCK)
        ]
        encoded, id_offsets = get_bytes_and_offsets(
            pa.chunked_array(blocks, pa.large_binary()).combine_chunks()
        )
        offsets = (
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize
        )
        if end_id is None:
            return encoded.view(ID_TYPE), offsets
        return np.insert(
            encoded.view(ID_TYPE), offsets[1:], end_id
        ), lengths_to_offsets(np.diff(offsets) + 1)

    def _look_up(self, words: pa.Array) -> pa.Array:
        dict_array = words.dictionary_encode()
        # Build the hash table on the block's words, which are fewer than the cached words.
        indices = pc.index_in(self._known["word"], dict_array.dictionary)
        cached_ids = self._known["ids"].filter(indices.is_valid())
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(dict_array.dictionary)), hits)
        new_words = dict_array.dictionary.take(misses)
        new_ids = self._encode_each(new_words)
        self._remember(pa.record_batch({"word": new_words, "ids": new_ids}))
        rows = np.empty(len(dict_array.dictionary), np.int32)
        rows[np.concatenate([hits, misses])] = np.arange(len(rows))
        return (
            pa.concat_arrays([cached_ids, new_ids])
            .cast(pa.large_binary())
            .take(rows.take(dict_array.indices))
        )

    def _encode_each(self, words: pa.Array) -> pa.Array:
        if not self._cuts_words:
            return pa.array(
                [
                    np.array(self._ids([text]), ID_TYPE).tobytes()
                    for text in words.to_pylist()
                ],
                pa.binary(),
            )
        id_chunks = (
            self._ids([*words[chunk].to_pylist(), b""])
            for chunk in slice_by_bytes(words, _BYTES_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_chunks), ID_TYPE)
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))
        return binary_column(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _ids(self, words: list[bytes]) -> list[int]:
        text = _SEPARATOR.encode().join(words).decode()
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _remember(self, entries: pa.RecordBatch) -> None:
        cacheable = entries.filter(
            pc.less_equal(pc.binary_length(entries["word"]), _MAX_CACHED_WORD_BYTES)
        )
        self._known = pa.concat_batches([self._known, cacheable])
        while len(self._known) and self._known.nbytes > _REMEMBERED_BYTES:
            # Frequent words tend to appear early, so evict the newest entries.
            self._known = self._known.take(np.arange(len(self._known) * 3 // 4))


def _splits_between_words(config: dict) -> bool:
    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return (
            config[stage].get(steps_key, [config[stage]]) if config.get(stage) else []
        )

    def matches_any(step: dict, allowed_steps: list[dict]) -> bool:
        return any(settings.items() <= step.items() for settings in allowed_steps)

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    added_tokens_cross_boundaries = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \n,.")
        for token in config.get("added_tokens", [])
    )
    return (
        bool(pre_tokenizers)
        and matches_any(pre_tokenizers[0], _SPLITTING_STEPS)
        and all(
            matches_any(step, _LOCAL_STEPS)
            for step in get_steps("normalizer", "normalizers") + pre_tokenizers[1:]
        )
        and not added_tokens_cross_boundaries
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return offsets where a space or newline follows a visible character, or a comma or period follows a letter."""
    offsets = np.flatnonzero(
        (data == ord(" "))
        | (data == ord("\n"))
        | (data == ord(","))
        | (data == ord("."))
    )
    prev_bytes = (
        data.take(offsets - 2, mode="clip").astype(np.uint16) << 8
    ) | data.take(offsets - 1, mode="clip")
    min_class = (data.take(offsets) > ord(" ")).astype(np.uint8) + _OTHER
    return offsets[_build_char_class_table().take(prev_bytes) >= min_class]


@cache
def _build_char_class_table() -> np.ndarray:
    """Map each byte pair to the class of the character it ends. Ambiguous pairs get the class allowing fewer splits."""
    char_classes = np.full((256, 256), _OTHER, np.uint8)
    for character in map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)):
        *lead_bytes, last_byte = character.encode()
        index = (lead_bytes[-1] if lead_bytes else slice(None), last_byte)
        if character.isspace() or character == "\N{MONGOLIAN VOWEL SEPARATOR}":
            char_classes[index] = _SPACE
        elif len(lead_bytes) <= 1 and character.lower().isalpha():
            char_classes[index] = _LETTER
    return char_classes.ravel()
