"""MinHash LSH band keys and exact Jaccard similarities over the character shingles of a batch of lines."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sharetrail.llm.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    expand_ranges,
    find_run_offsets,
    encode_windows,
)

_EMPTY_BIN = 2**32 - 1
_MATRIX_CELLS = 2**22
_SHINGLES_PER_STEP = 2**19


def compute_band_keys(
    lines: pa.Array, shingle_size: int, bands: int, rows_per_band: int, seed: int = 0
) -> np.ndarray:
    """Return one 64-bit key per line and band, independent across seeds. Lines must be at least one shingle long.

    Signatures use one-permutation hashing with optimal densification (Shrivastava, 2017): each shingle is hashed once
    into a single bin, and each empty bin copies the first non-empty bin in its own probe sequence. Two lines collide
    in a bin with probability equal to their Jaccard similarity, just as with one hash function per bin.
    """
    bins = bands * rows_per_band
    probe_offsets, multipliers = _build_random_tables(bins)
    code_points, lengths = _to_code_points(lines)
    code_points = code_points ^ np.uint32(seed * 0x85EBCA6B % 2**32)
    offsets = lengths_to_offsets(lengths)
    min_hashes = np.full(len(lines) * bins, _EMPTY_BIN, np.uint32)
    cross_line_starts = (offsets[1:, None] - np.arange(1, shingle_size)).ravel()
    for start in range(0, len(code_points) - shingle_size + 1, _SHINGLES_PER_STEP):
        hashes = _hash_shingles(
            code_points[start : start + _SHINGLES_PER_STEP + shingle_size - 1],
            shingle_size,
        )
        cross_line_idx = cross_line_starts - start
        hashes[
            cross_line_idx[(cross_line_idx >= 0) & (cross_line_idx < len(hashes))]
        ] = _EMPTY_BIN
        bin_idx = np.repeat(
            np.arange(len(lines)) * bins,
            np.diff(np.clip(offsets - start, 0, len(hashes))),
        )
        bin_idx += hashes // np.uint32(_EMPTY_BIN // bins + 1)
        np.minimum.at(min_hashes, bin_idx, hashes)

    signatures = min_hashes.copy()
    empty_bins = np.flatnonzero(min_hashes == _EMPTY_BIN)
    for distances in probe_offsets:
        if not len(empty_bins):
            break
        signatures[empty_bins] = probed_hashes = min_hashes.take(
            empty_bins + distances.take(empty_bins % bins)
        )
        empty_bins = empty_bins[probed_hashes == _EMPTY_BIN]
    return (
        (signatures.reshape(-1, bins) * multipliers)
        .reshape(-1, rows_per_band, bands)
        .sum(axis=1)
        .view(np.int64)
    )


def compute_jaccard(
    lines: pa.Array, shingle_size: int, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the exact Jaccard similarity matrix between the shingle sets of the lines at ``rows`` and ``columns``."""
    code_points, lengths = _to_code_points(lines)
    shingle_counts = lengths - shingle_size + 1
    shingle_codes = encode_windows(code_points, shingle_size).take(
        expand_ranges(lengths_to_offsets(lengths)[:-1], shingle_counts)
    )
    postings = (np.unique(shingle_codes, return_inverse=True)[1] << 32) | np.repeat(
        np.arange(len(lines)), shingle_counts
    )
    postings.sort()
    postings = postings.take(find_run_offsets(postings)[:-1])
    line_ids = postings & _EMPTY_BIN
    offsets = find_run_offsets(postings >> 32)
    set_sizes = np.bincount(line_ids, minlength=len(lines))
    lines_per_shingle = np.diff(offsets)

    shared_shingles = np.flatnonzero(lines_per_shingle > 1)
    chunk_size = max(_MATRIX_CELLS // len(lines), 1)
    intersection = np.zeros((len(rows), len(columns)))
    for start in range(0, len(shared_shingles), chunk_size):
        shingles = shared_shingles[start : start + chunk_size]
        chunk_line_ids = line_ids.take(
            expand_ranges(offsets[shingles], lines_per_shingle[shingles])
        )
        incidence = np.zeros((len(lines), len(shingles)), np.float32)
        incidence[
            chunk_line_ids,
            np.repeat(np.arange(len(shingles)), lines_per_shingle[shingles]),
        ] = 1
        intersection += incidence[rows] @ incidence[columns].T
    union = set_sizes[rows, None] - intersection
    union += set_sizes[columns]
    return np.divide(intersection, union, out=intersection)


def _to_code_points(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    text = str(get_bytes_and_offsets(lines)[0].data, "utf-8")
    return np.frombuffer(text.encode("utf-32-le"), "<u4"), pc.utf8_length(
        lines
    ).to_numpy().astype(np.int64)


def _hash_shingles(code_points: np.ndarray, width: int) -> np.ndarray:
    hashes, hashed_width = code_points.copy(), 1
    while True:
        hashes *= np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        if hashed_width == width:
            return hashes * np.uint32(0x85EBCA6B)
        step = min(hashed_width, width - hashed_width)
        hashes = hashes[:-step] * np.uint32(0xC2B2AE35) + hashes[step:]
        hashed_width += step


@cache
def _build_random_tables(bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Return densification probe offsets by attempt and bin, and an odd multiplier per bin for the band keys."""
    rng = np.random.RandomState(0)
    probe_offsets = np.stack(
        [rng.permutation(bins) - bin_idx for bin_idx in range(bins)], axis=1
    )
    return probe_offsets, rng.randint(2**64, size=bins, dtype=np.uint64) | 1
