"""Brute-force reference implementations of the corpus operators."""

import re
import string
import zlib
from collections import defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations, cycle

import numpy as np
from pyspark.sql import Row
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tests.llm.samples import id_order


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def find_connected_components(edges: Iterable[tuple]) -> dict:
    neighbours, components = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbours[node]
    return components


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    hashes = np.array(
        [
            xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
            for i in starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def simhash_components(rows: Iterable[tuple], max_distance: int = 2) -> list[tuple]:
    """Return the document ID, unsigned SimHash fingerprint and connected component of each row."""
    hashed = [
        (row[0], simhash(row[1]))
        for row in sorted(rows, key=lambda row: id_order(row[0]))
    ]
    pairs = combinations(range(len(hashed)), 2)
    components = find_connected_components(
        (a, b)
        for a, b in pairs
        if (hashed[a][1] ^ hashed[b][1]).bit_count() <= max_distance
    )
    return [(*entry, hashed[components.get(i, i)][0]) for i, entry in enumerate(hashed)]


def remove_fuzzy_duplicate_lines(rows: list[tuple]) -> list[tuple]:
    """Return each row's ID, deduplicated text and line removals. Rows with the same ID must have the same text."""
    doc_lines = {
        row[0]: (row[1] or "").split("\n")
        for row in sorted(rows, key=lambda row: id_order(row[0]))
    }
    lines = [
        (doc_id, line_no, line)
        for doc_id in doc_lines
        for line_no, line in enumerate(doc_lines[doc_id])
        if split_words(line)
    ]
    shingles = [
        {line[i : i + 8] for i in range(max(len(line) - 7, 1))} for _, _, line in lines
    ]
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(range(len(lines)), 2)
    )
    components = find_connected_components(
        (a, b)
        for a, b, overlap in overlaps
        if 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap)
    )
    duplicate_of = {
        lines[node][:2]: lines[root][:2]
        for node, root in components.items()
        if node != root
    }
    return [
        (
            doc_id,
            "\n".join(
                line
                for line_no, line in enumerate(doc_lines[doc_id])
                if (doc_id, line_no) not in duplicate_of
            ),
            sorted(
                (line_no, *canonical)
                for (line_doc_id, line_no), canonical in duplicate_of.items()
                if line_doc_id == doc_id
            ),
        )
        for doc_id, *_ in rows
    ]


def compute_source_targets(sizes: dict[str | None, int]) -> dict[str | None, Fraction]:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    targets, budget = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source, allocation in allocations.items()
                if allocation > 2 * sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_packed(
    segments: list[Row],
    rows: Iterable[tuple],
    tokenizer: Tokenizer,
    capacity: int = 4096,
) -> float:
    """Assert that every token is packed exactly once into gapless sequences, and return the padding fraction."""
    expected_ids, copy_counts = {}, defaultdict(int)
    for doc_id, text, *_ in rows:
        expected_ids[doc_id, copy_counts[doc_id]] = token_ids(tokenizer, text)
        copy_counts[doc_id] += 1
    packed_counts = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.start):
        ids = expected_ids[segment.doc_id, segment.copy]
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id, segment.copy],
            len(ids),
        ) and segment.length > 0
        assert segment.ids_crc32 == checksum(
            ids[segment.start : segment.start + segment.length]
        )
        packed_counts[segment.doc_id, segment.copy] += segment.length
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert (
        packed_counts == {key: len(ids) for key, ids in expected_ids.items()}
        and max(sequence_lengths.values()) <= capacity
    )
    return 1 - sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))
