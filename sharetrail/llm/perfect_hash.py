"""Minimal perfect hashing of 128-bit digests using multi-level bit arrays (BBHash; Limasset et al., 2017).

Each level hashes its keys into an array with about two bits per key. Keys that do not collide set their bit, and
colliding keys move to the next, smaller level. A key's slot is its rank: the number of set bits before its own.
"""

import numpy as np
import pyarrow as pa

from sharetrail.llm.arrays import lengths_to_offsets, get_bytes_and_offsets

# Each level resolves about 60% of its keys, so only duplicate keys can remain after this many levels.
_MAX_LEVELS = 100


class PerfectHash:
    """Map ``n`` distinct 16-byte digests to slots 0 to ``n - 1``. ``order`` holds the input index for each slot.

    Raises:
        ValueError: If the digests contain duplicates.
    """

    def __init__(self, digests: pa.Array) -> None:
        remaining = keys = _split_digests(digests)
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(remaining):
            if len(self._levels) == _MAX_LEVELS:
                raise ValueError(
                    f"the digest {remaining[0].tobytes().hex()} stands for two different things"
                )
            size = 64 * (len(remaining) // 32 + 1)
            cells = _hash_to_cells(remaining, len(self._levels), size)
            has_single_key = np.bincount(cells, minlength=size) == 1
            words = np.packbits(has_single_key, bitorder="little").view("<u8")
            self._levels.append(
                (
                    words,
                    lengths_to_offsets(np.bitwise_count(words))
                    + len(keys)
                    - len(remaining),
                )
            )
            remaining = remaining[~has_single_key[cells]]
        self.order = np.empty(len(keys), np.int64)
        self.order[self._ranks(keys)] = np.arange(len(keys))
        self._keys = keys[self.order]

    def slots(self, digests: pa.Array) -> np.ndarray:
        """Return each digest's slot, or -1 if absent. Unknown digests can hash to any slot, so keys are verified."""
        keys = _split_digests(digests)
        slots = self._ranks(keys)
        candidates = np.flatnonzero(slots >= 0)
        slots[
            candidates[(self._keys[slots[candidates]] != keys[candidates]).any(axis=1)]
        ] = -1
        return slots

    def _ranks(self, keys: np.ndarray) -> np.ndarray:
        ranks = np.full(len(keys), -1)
        remaining = np.arange(len(keys))
        for level, (words, rank_offsets) in enumerate(self._levels):
            word_idx, bit_idx = np.divmod(
                _hash_to_cells(keys[remaining], level, 64 * len(words)), 64
            )
            prefix_bits = words[word_idx] << (63 - bit_idx).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            ranks[remaining[is_set]] = (
                rank_offsets[word_idx] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            remaining = remaining[~is_set]
        return ranks


def _split_digests(digests: pa.Array) -> np.ndarray:
    return get_bytes_and_offsets(digests)[0].view("<u8").reshape(-1, 2)


def _hash_to_cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.full(len(keys), level, np.uint64)
    for part in (np.uint64(1), keys[:, 0], keys[:, 1], np.uint64(0)):
        hashes = (hashes + part) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
    return (hashes % size).astype(np.int64)
