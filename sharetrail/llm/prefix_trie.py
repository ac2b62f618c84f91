"""Build a trie of shared conversation prefixes to measure the savings from prefix caching or tree-structured training.

1. Compute a digest for each prefix: the sum of its turn hashes, each hashed with its depth. Turns are numbered and
   summed in sorted slices, so no task needs a whole conversation and no text is shuffled.
2. Shard conversations by id, splitting very long ones into segments. This avoids skew even when a third of them share
   a prefix. Deduplicate each shard's prefixes and annotate them with their minimum conversation id and a leaf flag.
   The shard holding that conversation is the prefix's home shard, the only one where it counts as a node.
3. Within each shard, map prefixes to slots with a minimal perfect hash, scatter the counts into flat arrays, and
   aggregate them bottom-up through the array of parent slots.
4. Sum the partial results of nodes that span several shards. This is valid because all metrics are additive.
"""

import hashlib
import math
from dataclasses import dataclass
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharetrail.llm.arrays import find_run_offsets
from sharetrail.llm.perfect_hash import PerfectHash
from sharetrail.llm.tasks import iter_groups
from sharetrail.operators.arranging import stack
from sharetrail.operators.batches import Batches, Columns, map_batches
from sharetrail.operators.ranking import with_running_totals
from sharetrail.operators.validation import require_columns
from sharetrail.runtime import checkpoint_dataframe, get_shuffle_partitions, staged

ROOT_DIGEST = bytes(16)

_LANES = ("high", "low")
_LANE_DIGITS = 15
_NODE_COLUMNS = ("node", "parent", "depth", "n_bytes")
_ACCUMULATED_COLUMNS = ("n_convs", "n_leaves", "saved_bytes")
_SHARD_SCHEMA = (
    "node binary, parent binary, depth bigint, n_bytes bigint, conv_id bigint, parent_conv_id bigint, "
    "n_children bigint, n_convs bigint, n_leaves bigint, saved_bytes bigint"
)
_ID_BLOCK_BITS = 12
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation prefix trie, built by :func:`build_prefix_trie`.

    Attributes:
        nodes: One row per distinct prefix: its digest ``node``, its ``parent`` digest, its ``depth``, and the
            ``n_bytes`` of its last turn's text; ``conv_id`` and ``parent_conv_id``, the minimum conversation ids of
            the node and its parent; ``n_convs``, its conversation count; ``n_children``; and two totals over its
            subtree, including the node itself: ``n_leaves`` and ``saved_bytes``, the bytes saved by storing each
            node's text once instead of once per conversation.
        paths: The ``node`` of each ``conv_id`` at each ``depth`` from 0, and whether the conversation ``ends`` there.
    """

    nodes: DataFrame
    paths: DataFrame

    def ending_hashes(self) -> DataFrame:
        """Return ``ends_sha256`` per terminal ``node``: the hash of the sorted, comma-separated ids that end there.

        Hashing is order-dependent, so the ids are concatenated in blocks, which are then streamed through the hash.
        """
        block = F.shiftright("conv_id", _ID_BLOCK_BITS).alias("block")
        ids_csv = F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        ).alias("ids")
        blocks = self.paths.filter("ends").groupBy("node", block).agg(ids_csv)
        sorted_blocks = (
            blocks.repartition("node")
            .sortWithinPartitions("node", "block")
            .drop("block")
        )
        return map_batches(
            sorted_blocks, "node binary, ends_sha256 string", _hash_blocks
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    shard_turns: int = 2**17,
    stretch_turns: int = 2**12,
) -> PrefixTrie:
    """Build a prefix trie from conversation turns with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Two turns are equal if their role and full text match, with nulls treated as empty strings. Turns are ordered by
    ``turn``, nulls first, with ties broken by hash. Duplicate rows count as separate turns. Rows with a null
    ``conv_id`` are dropped. If there are no conversations, the trie is empty, with no root. Other columns are ignored.

    Args:
        turns: One row per conversation turn.
        conversations: A table of ``conv_id`` values to include even if they have no turns.
        shard_turns, stretch_turns: The approximate maximum turns per shard, and the maximum turns per segment (a run
            of consecutive turns assigned to the same shard). Neither affects the result.
    """
    if shard_turns < 1 or stretch_turns < 2:
        raise ValueError("a shard has at least one turn, and a stretch two")
    paths = staged(_explode_prefixes(turns, conversations))
    partitions = get_shuffle_partitions(turns.sparkSession)
    num_shards = partitions * math.ceil(
        (paths.count() + 1) / (partitions * shard_turns)
    )

    def with_shard(df: DataFrame, depth: Column) -> DataFrame:
        return df.withColumn(
            "shard",
            F.pmod(
                F.xxhash64("conv_id", F.floor(depth / stretch_turns)), F.lit(num_shards)
            ),
        )

    depth = F.col("depth")
    sharded_paths = with_shard(paths, depth)
    # Replicate each segment's parent node to the segment's shard, without counting it, so every parent has a slot.
    segment_parents = with_shard(
        paths.filter(((depth + 1) % stretch_turns == 0) & ~F.col("ends")), depth + 1
    )
    prefixes = _deduplicate_prefixes(
        stack([sharded_paths, segment_parents.select("shard", *_NODE_COLUMNS)])
    )
    counts = sharded_paths.selectExpr(
        "shard", "node", "1L AS n_convs", "0L AS n_leaves", "n_bytes AS saved_bytes"
    )
    suffix_totals = with_shard(
        _sum_later_segments(paths, prefixes, stretch_turns), depth
    ).select(counts.columns)

    partitioned = stack([prefixes, counts, suffix_totals]).repartitionById(
        partitions, (F.col("shard") % partitions).cast("int")
    )
    partials = map_batches(
        partitioned.sortWithinPartitions("shard"),
        _SHARD_SCHEMA,
        _accumulate,
        stretch_turns,
    )
    sums = (F.sum(name).alias(name) for name in ("n_children", *_ACCUMULATED_COLUMNS))
    nodes = partials.groupBy(*_NODE_COLUMNS, "conv_id").agg(
        F.max("parent_conv_id").alias("parent_conv_id"), *sums
    )
    return PrefixTrie(nodes, paths.select("conv_id", "depth", "node", "ends"))


def _explode_prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per prefix of each conversation, including the empty prefix."""
    require_columns(turns, ["conv_id", "turn", "role", "text"], "conversations")
    conv_id = F.col("conv_id").cast("bigint").alias("conv_id")
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    content_hash = F.substring(
        F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)), 1, 16
    )
    hashed = turns.select(
        conv_id,
        "turn",
        content_hash.alias("content"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )
    hashed = hashed.dropna(subset="conv_id").withColumn(
        "row", F.monotonically_increasing_id()
    )

    order = [F.asc_nulls_first("turn"), F.col("content"), F.col("row")]
    numbered = with_running_totals(
        checkpoint_dataframe(hashed, free_shuffles=True),
        ["conv_id"],
        order,
        {"depth": F.lit(1)},
    )
    positional_hash = F.sha2(F.concat_ws(":", "running_depth", F.hex("content")), 256)
    terms = (
        F.conv(F.substring(positional_hash, 1 + i * _LANE_DIGITS, _LANE_DIGITS), 16, 10)
        .cast("bigint")
        .alias(lane)
        for i, lane in enumerate(_LANES)
    )
    ends = F.expr("running_depth = total_depth AS ends")
    numbered = numbered.select(
        "conv_id", F.col("running_depth").alias("depth"), "n_bytes", ends, *terms
    )
    lanes = {lane: F.col(lane).cast("decimal(28, 0)") for lane in _LANES}
    prefix_sums = with_running_totals(numbered, ["conv_id"], [F.col("depth")], lanes)

    node = _digest([F.col(f"running_{lane}") for lane in _LANES]).alias("node")
    parent = _digest(
        [F.col(f"running_{lane}") - term for lane, term in lanes.items()]
    ).alias("parent")
    all_convs = numbered.filter("depth = 1").select(
        "conv_id", F.lit(False).alias("ends")
    )
    if conversations is not None:
        explicit_convs = conversations.select(conv_id, F.lit(True)).dropna()
        all_convs = (
            all_convs.union(explicit_convs)
            .groupBy("conv_id")
            .agg(F.bool_and("ends").alias("ends"))
        )
    roots = all_convs.withColumns(
        {"depth": F.lit(0), "n_bytes": F.lit(0), "node": F.lit(ROOT_DIGEST)}
    )
    return stack(
        [prefix_sums.select("conv_id", "depth", "n_bytes", "ends", node, parent), roots]
    )


def _digest(sums: list[Column]) -> Column:
    return F.unhex(
        F.concat(
            *(
                F.lpad(F.hex((total % 16**_LANE_DIGITS).cast("bigint")), 16, "0")
                for total in sums
            )
        )
    )


def _deduplicate_prefixes(paths: DataFrame) -> DataFrame:
    """Return each shard's distinct nodes. A node's window has at most one row per shard, even for hot prefixes."""
    nodes = paths.groupBy("shard", *_NODE_COLUMNS).agg(
        F.min("conv_id").alias("least"), F.bool_and("ends").alias("ends")
    )
    node_window = Window.partitionBy("node", "depth")
    min_id = F.min("least").over(node_window)
    is_leaf = F.bool_and("ends").over(node_window)
    attributes = (
        min_id.alias("conv_id"),
        min_id.eqNullSafe(F.col("least")).alias("is_home"),
        is_leaf.alias("is_leaf"),
    )
    return nodes.select("shard", *_NODE_COLUMNS, *attributes)


def _sum_later_segments(
    paths: DataFrame, prefixes: DataFrame, stretch_turns: int
) -> DataFrame:
    """For each segment's last node, return the subtree totals contributed by the rest of its conversation."""
    path_metrics = paths.selectExpr(
        "conv_id", "depth", "parent", "0L AS n_leaves", "n_bytes AS saved_bytes"
    )
    node_metrics = prefixes.filter("is_home").selectExpr(
        "conv_id", "depth", "parent", "BIGINT(is_leaf)", "-n_bytes"
    )
    later_metrics = path_metrics.union(node_metrics).filter(
        F.col("depth") >= stretch_turns
    )
    boundary_depth = (F.col("depth") - F.col("depth") % stretch_turns - 1).alias(
        "depth"
    )
    totals = (F.sum(name).alias(name) for name in _ACCUMULATED_COLUMNS[1:])
    segments = later_metrics.groupBy("conv_id", boundary_depth).agg(
        F.min_by("parent", "depth").alias("node"), *totals
    )
    suffix_window = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    suffix_totals = {
        name: F.sum(name).over(suffix_window) for name in _ACCUMULATED_COLUMNS[1:]
    }
    return segments.withColumns({"n_convs": F.lit(0), **suffix_totals})


def _accumulate(batches: Batches, stretch_turns: int) -> Columns:
    for shard in iter_groups(batches, "shard"):
        prefixes = shard.filter(shard["is_home"].is_valid())
        counts = shard.filter(shard["is_home"].is_null())
        node_index = PerfectHash(prefixes["node"])
        nodes = prefixes.take(node_index.order)
        depths = nodes["depth"].to_numpy()
        n_bytes = nodes["n_bytes"].to_numpy()
        is_home, is_leaf = (
            nodes[name].to_numpy(zero_copy_only=False)
            for name in ("is_home", "is_leaf")
        )
        parents = np.where(
            depths > 0, node_index.slots(nodes["parent"].fill_null(ROOT_DIGEST)), -1
        )

        n_convs, n_leaves, saved_bytes = totals = np.stack(
            [0 * depths, is_home & is_leaf, -n_bytes * is_home]
        )
        slots = node_index.slots(counts["node"])
        for total, name in zip(totals, _ACCUMULATED_COLUMNS, strict=True):
            np.add.at(total, slots, counts[name].to_numpy())
        n_children = np.bincount(
            parents[is_home & (parents >= 0)], minlength=len(nodes)
        )

        levels = np.where(parents >= 0, depths % stretch_turns, 0)
        deepest_first = np.argsort(-levels)[: np.count_nonzero(levels)]
        for start, stop in pairwise(find_run_offsets(levels[deepest_first])):
            level_slots = deepest_first[start:stop]
            for total in (n_leaves, saved_bytes):
                np.add.at(total, parents[level_slots], total[level_slots])
        parent_ids = nodes["conv_id"].take(pa.array(parents, mask=parents < 0))
        yield *nodes.select(
            [*_NODE_COLUMNS, "conv_id"]
        ).columns, parent_ids, n_children, n_convs, n_leaves, saved_bytes


def _hash_blocks(batches: Batches) -> Columns:
    def compute_sha256(blocks) -> str:
        hasher = hashlib.sha256(next(blocks)[1].encode())
        for _, ids in blocks:
            hasher.update(f",{ids}".encode())
        return hasher.hexdigest()

    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    hashes = (
        (node, compute_sha256(blocks)) for node, blocks in groupby(rows, itemgetter(0))
    )
    yield from (zip(*chunk, strict=True) for chunk in batched(hashes, _ROWS_PER_BATCH))
