"""Re-Pair grammar compression (Larsson and Moffat, 2000) for one shard of token ids.

Frequent pairs of adjacent symbols are repeatedly replaced by new symbols. Each pass replaces many different pairs at
once; where two occurrences overlap, the more frequent pair takes priority, as it would in sequential replacement.
"""

import struct
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from sharetrail.llm.arrays import lengths_to_offsets, find_run_offsets
from sharetrail.llm.encoding import ID_TYPE

# Two symbols and a position are packed into one 64-bit sort key.
_POSITION_BITS, _SYMBOL_BITS = 20, 21
MAX_SHARD_TOKENS = 2**_POSITION_BITS

# Storing a rule costs more than two symbols, so it only saves space when used at least three times.
_MIN_PAIR_COUNT = 3
_ARRAY_HEADER = struct.Struct("<IB")


@dataclass(frozen=True)
class Grammar:
    """A compressed shard. The lowest symbols index ``terminals``, the shard's token ids; the rest refer to rules.

    Rule ``r`` expands to the symbols ``left[r]`` and ``right[r]``, which cover ``rule_lengths[r]`` token ids in total.
    """

    terminals: np.ndarray
    left: np.ndarray
    right: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray, min_gain: float = 0.01) -> "Grammar":
        """Replace pairs until a pass shortens the sequence by no more than the fraction ``min_gain``."""
        is_used = np.bincount(ids) > 0
        terminals = np.flatnonzero(is_used)
        sequence = (np.cumsum(is_used) - 1).take(ids)
        lengths = np.ones(len(terminals), np.int64)
        rules = np.empty((2, 0), np.int64)
        while len(sequence) > 1:
            prev_length = len(sequence)
            sequence, new_rules = _replace_pairs(sequence, first_symbol=len(lengths))
            rules = np.concatenate([rules, new_rules], axis=1)
            lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=0)])
            if prev_length - len(sequence) <= min_gain * prev_length:
                break
        return cls(terminals, *rules, lengths[len(terminals) :], sequence)

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the token ids in ``[start, stop)``, using expansion lengths to skip rules outside the range."""
        ids = np.empty(stop - start, ID_TYPE)
        first = np.searchsorted(self._bounds, start, "right") - 1
        last = np.searchsorted(self._bounds, stop)
        symbols = self.sequence[first:last]
        offsets = self._bounds[first:last] - start
        while len(symbols) and len(ids):
            is_rule = symbols >= len(self.terminals)
            leaves = np.flatnonzero(~is_rule)
            nonterminals = np.flatnonzero(is_rule)
            ids[offsets.take(leaves)] = self.terminals.take(symbols.take(leaves))
            rules = symbols.take(nonterminals) - len(self.terminals)
            offsets = offsets.take(nonterminals)
            left = self.left.take(rules)
            right = self.right.take(rules)
            right_offsets = offsets + self._lengths.take(left)
            left_in_range = right_offsets > 0
            right_in_range = right_offsets < len(ids)
            symbols = np.concatenate([left[left_in_range], right[right_in_range]])
            offsets = np.concatenate(
                [offsets[left_in_range], right_offsets[right_in_range]]
            )
        return ids

    def to_bytes(self) -> bytes:
        """Serialize the five arrays in order, each as its length, bit width and bit-packed values."""
        return b"".join(
            map(
                _pack_bits,
                (
                    self.terminals,
                    self.left,
                    self.right,
                    self.rule_lengths,
                    self.sequence,
                ),
            )
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Grammar":
        """Deserialize a grammar written by :meth:`to_bytes`."""
        arrays, offset, padded = [], 0, data + bytes(8)
        while offset < len(data):
            count, width = _ARRAY_HEADER.unpack_from(data, offset)
            offset += _ARRAY_HEADER.size
            size = (count * width + 7) // 8
            bit_offsets = np.arange(count) * width
            int64_windows = np.ndarray(size, "<i8", padded, offset, strides=1)
            arrays.append(
                (int64_windows[bit_offsets >> 3] >> (bit_offsets & 7)) & (2**width - 1)
            )
            offset += size
        return cls(*arrays)

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(len(self.terminals), np.int64), self.rule_lengths]
        )

    @cached_property
    def _bounds(self) -> np.ndarray:
        return lengths_to_offsets(self._lengths.take(self.sequence))


def _replace_pairs(
    sequence: np.ndarray, first_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass and return the shortened sequence and the new rules' left and right symbols."""
    ranks = _rank_pairs_by_frequency(sequence)
    is_local_max = ranks > 0
    is_local_max[1:] &= ranks[1:] > ranks[:-1]
    is_local_max[:-1] &= ranks[:-1] > ranks[1:]
    positions = np.flatnonzero(is_local_max)
    candidate_ranks = ranks.take(positions)
    is_frequent = np.bincount(candidate_ranks) >= _MIN_PAIR_COUNT
    selected = np.flatnonzero(is_frequent.take(candidate_ranks))
    positions = positions.take(selected)
    rule_ids = (np.cumsum(is_frequent) - 1).take(candidate_ranks.take(selected))
    rule_positions = np.empty(np.count_nonzero(is_frequent), np.int64)
    rule_positions[rule_ids] = positions
    rules = np.stack([sequence[rule_positions], sequence[rule_positions + 1]])
    sequence[positions] = rule_ids + first_symbol
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions + 1] = False
    return sequence.take(np.flatnonzero(keep_mask)), rules


def _rank_pairs_by_frequency(sequence: np.ndarray) -> np.ndarray:
    """Return the pair rank at each position: unique per pair, increasing with frequency, and 0 if not replaceable."""
    keys = sequence[:-1] << _SYMBOL_BITS
    keys |= sequence[1:]
    keys <<= _POSITION_BITS
    keys |= np.arange(len(keys))
    keys.sort()
    counts = np.diff(find_run_offsets(keys >> _POSITION_BITS))
    frequent = np.flatnonzero(counts >= _MIN_PAIR_COUNT)
    pair_ranks = np.zeros(len(counts), np.int32)
    pair_ranks[frequent[np.argsort(counts[frequent], kind="stable")]] = np.arange(
        1, len(frequent) + 1
    )
    ranks = np.empty(len(keys), np.int32)
    keys &= MAX_SHARD_TOKENS - 1
    ranks[keys] = np.repeat(pair_ranks, counts)
    # In a run of one symbol a pair overlaps itself, and only every other occurrence can be replaced.
    overlapping = np.flatnonzero((ranks[1:] == ranks[:-1]) & (ranks[1:] > 0)) + 1
    runs = find_run_offsets(overlapping - np.arange(len(overlapping)))
    ranks[
        overlapping[
            (overlapping - np.repeat(overlapping[runs[:-1]], np.diff(runs))) % 2 == 0
        ]
    ] = 0
    return ranks


def _pack_bits(values: np.ndarray) -> bytes:
    width = max(int(values.max(initial=0)).bit_length(), 1)
    bits = np.unpackbits(
        values.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return (
        _ARRAY_HEADER.pack(len(values), width)
        + np.packbits(bits[:, :width], bitorder="little").tobytes()
    )
