"""Near-duplicate document detection using 64-bit SimHash and the pigeonring principle (Qin and Xiao, 2018).

Each fingerprint is split into a ring of ``m`` segments. If two fingerprints differ in at most ``d`` bits, there is a
start segment from which every chain of ``l`` segments differs in at most ``l * d / m`` bits. For each start, the
longest chain that must match exactly is used as a bucket key. Within a bucket, longer chains prune candidate pairs
before the full Hamming distance check.

Fingerprints are deduplicated before the search. Oversized buckets are split without losing matches: if the unmasked
bits are divided into ``d + 1`` parts, matching fingerprints agree in at least one. Tasks emit at most one edge per
fingerprint rather than every matching pair.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sharetrail.llm.documents import (
    IDENTITY_FIELD,
    identity,
    replicate_documents,
    select_text_columns,
    iter_word_batches,
)
from sharetrail.llm.tasks import rebatch_by_bytes, rebatch_by_key
from sharetrail.llm.union_find import (
    find_component_roots,
    find_local_roots,
    with_representatives,
)
from sharetrail.operators.batches import Batches, Columns, map_batches
from sharetrail.runtime import create_small_dataframe, staged

_BITS = 64
_SEED = 42
_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class SimHashConfig:
    """Match threshold and search settings for SimHash fingerprints.

    Attributes:
        max_distance: Maximum Hamming distance between matching fingerprints.
        segments: Number of ring segments; must exceed ``max_distance``. More segments give more and longer keys.
        bucket_limit: Maximum number of fingerprints compared pairwise in one bucket. Does not affect the result.
    """

    max_distance: int = 2
    segments: int = 8
    bucket_limit: int = 2048

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < self.segments <= _BITS:
            raise ValueError(
                f"there must be more segments than differing bits, and at most {_BITS}"
            )
        if self.bucket_limit < 2**self.max_distance:
            raise ValueError(
                "a bucket must be able to hold 2 ** max_distance fingerprints"
            )

    def chain(self, start: int, length: int) -> int:
        """Return the bitmask covering ``length`` consecutive segments from ``start``."""
        return _build_bitmask(
            [
                bit
                for bit in range(_BITS)
                if (bit * self.segments // _BITS - start) % self.segments < length
            ]
        )

    def budget(self, length: int) -> int:
        """Return the Hamming distance allowed in a chain: its proportional share of ``max_distance``."""
        return length * self.max_distance // self.segments

    @property
    def key_length(self) -> int:
        """The number of segments in the longest chain that must match exactly."""
        return max(
            length for length in range(self.segments + 1) if not self.budget(length)
        )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of ASCII-lowercased text: the bits set in over half of its word shingles' XXH64 hashes."""
    bit_counts, num_shingles, words = np.zeros(_BITS, np.int64), 0, []
    for word_batch in iter_word_batches(text.lower()):
        words = words[max(len(words) - shingle_words + 1, 0) :] + word_batch
        shingles = map(
            b" ".join,
            zip(*(words[shift:] for shift in range(shingle_words)), strict=False),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    if not num_shingles:
        return xxh64_intdigest(b" ".join(words), _SEED) if words else 0
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
    )


def find_near_duplicates(
    docs: DataFrame, ring: SimHashConfig = SimHashConfig(), *, shingle_words: int = 3
) -> DataFrame:
    """Group documents into connected components of matching fingerprints.

    Text shorter than ``shingle_words`` is treated as a single shingle. Null text and text without words get fingerprint
    0 and are matched as usual. Long text is not truncated. Null ids sort first within a component. Every input row
    produces an output row, and exactly one row per component is kept, even with duplicate rows or ties for the minimum
    id. Empty input returns no rows. Other columns are ignored.

    Returns:
        ``doc_id``; ``fingerprint``, as a signed integer; ``component_id``, the minimum id in the component; ``kept``,
        true for one row with that id; and the row's ``identity``.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    texts = select_text_columns(docs).select(identity(), F.col("text").cast("binary"))
    fingerprints = map_batches(
        texts, f"{IDENTITY_FIELD}, node bigint", _fingerprints, shingle_words
    )
    row_key = F.struct("identity", F.monotonically_increasing_id().alias("row")).alias(
        "place"
    )
    members = staged(fingerprints.select("node", row_key))
    buckets = _build_bounded_buckets(members.select("node").distinct(), ring)
    partitioned = buckets.repartition("bucket").sortWithinPartitions("bucket", "node")
    roots = find_component_roots(
        map_batches(partitioned, "node bigint, other bigint", _link, ring)
    )
    representative = F.coalesce("leader", "place")
    return with_representatives(members, roots, "left").select(
        "place.identity.doc_id",
        F.col("node").alias("fingerprint"),
        representative["identity"]["doc_id"].alias("component_id"),
        (representative == F.col("place")).alias("kept"),
        "place.identity",
    )


def drop_near_duplicates(
    docs: DataFrame, ring: SimHashConfig = SimHashConfig(), *, shingle_words: int = 3
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, with all their original columns."""
    return replicate_documents(
        docs,
        find_near_duplicates(docs, ring, shingle_words=shingle_words),
        F.col("kept"),
    )


def _build_bounded_buckets(nodes: DataFrame, ring: SimHashConfig) -> DataFrame:
    """Return ``bucket``, ``start`` and ``node`` rows such that every matching pair shares a size-limited bucket."""
    key_masks = F.array(
        *(
            F.lit(ring.chain(start, ring.key_length)).cast("bigint")
            for start in range(ring.segments)
        )
    )
    pending = nodes.select("node", F.posexplode(key_masks).alias("start", "mask"))
    completed = []
    while True:
        bucketed = pending.withColumn(
            "bucket",
            F.xxhash64("start", "mask", F.col("node").bitwiseAND(F.col("mask"))),
        )
        sizes = bucketed.groupBy("bucket", "mask").count()
        oversized = staged(
            sizes.filter(F.col("count") > ring.bucket_limit).drop("count")
        )
        # Safe to collect: the masks depend only on the ring config, so their number does not grow with the corpus.
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.unionByName, completed, bucketed).select(
                "bucket", "start", "node"
            )
        completed.append(bucketed.join(oversized, "bucket", "left_anti"))
        splits = [(mask, _extend_mask(mask, ring.max_distance + 1)) for mask in masks]
        new_masks = oversized.join(
            create_small_dataframe(
                nodes.sparkSession, splits, "mask bigint, masks array<bigint>"
            ),
            "mask",
        )
        exploded = bucketed.join(new_masks, ["bucket", "mask"]).select(
            "node", "start", F.explode("masks").alias("mask")
        )
        pending = staged(exploded.distinct())


def _extend_mask(mask: int, num_parts: int) -> list[int]:
    unmasked_bits = [bit for bit in range(_BITS) if not mask >> bit & 1]
    return [
        mask | _build_bitmask(unmasked_bits[part::num_parts])
        for part in range(num_parts)
    ]


def _build_bitmask(bits: list[int]) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return sum(-(2**bit) if bit == _BITS - 1 else 2**bit for bit in bits)


def _fingerprints(batches: Batches, shingle_words: int) -> Columns:
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        fingerprints = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        yield batch["identity"], np.array(fingerprints, np.uint64).view(np.int64)


def _link(batches: Batches, ring: SimHashConfig) -> Columns:
    # The last chain covers the whole ring, so it performs the full Hamming distance check.
    chains = [
        (
            np.array(
                [ring.chain(start, length) for start in range(ring.segments)]
            ).view(np.uint64),
            ring.budget(length),
        )
        for length in range(min(ring.key_length + 1, ring.segments), ring.segments + 1)
    ]
    for batch in rebatch_by_key(batches, "bucket"):
        buckets, starts, nodes = (
            batch[name].to_numpy() for name in ("bucket", "start", "node")
        )
        bits = nodes.view(np.uint64)
        bucket_ends = np.searchsorted(buckets, buckets, "right")
        rows = np.arange(len(batch))
        left_indices = []
        right_indices = []
        for offset in count(1):
            rows = rows[rows + offset < bucket_ends[rows]]
            candidates = rows
            diff_bits = bits[rows] ^ bits[rows + offset]
            for masks, budget in chains:
                within_budget = (
                    np.bitwise_count(diff_bits & masks[starts[candidates]]) <= budget
                )
                candidates = candidates[within_budget]
                diff_bits = diff_bits[within_budget]
            left_indices.append(candidates)
            right_indices.append(candidates + offset)
            if not len(rows):
                break
        roots = find_local_roots(
            len(batch), np.concatenate(left_indices), np.concatenate(right_indices)
        )
        non_roots = np.flatnonzero(roots != np.arange(len(batch)))
        yield nodes[non_roots], nodes[roots[non_roots]]
