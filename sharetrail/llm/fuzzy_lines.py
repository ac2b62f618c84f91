"""Corpus-wide removal of near-duplicate lines.

1. Identical lines are deduplicated before and after a shuffle, so a very frequent line costs no more than any other.
2. MinHash LSH band keys assign the distinct lines to buckets. Only lines that share a bucket become candidates.
3. Candidates are verified by exact Jaccard similarity, in blocks of bounded size. Instead of all matching pairs, a
   block emits one edge per line, pointing to the first line in its connected component.
4. Union-find merges the edges. A bucket that had to be split into blocks is mostly one component by then. Its remaining
   lines are compared with the whole bucket, tile by tile, so splitting loses no matches. If many lines remain, as with
   templated text, an exact prefix filter first narrows the bucket to the lines that can still match. Lines that the
   filter cannot separate are rebucketed using longer bands with the same high recall.
5. The first line of each component is kept.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrail.llm import minhash
from sharetrail.llm.arrays import binary_column, get_bytes_and_offsets, find_run_offsets
from sharetrail.llm.documents import WORD_PATTERN, identity, select_text_columns
from sharetrail.llm.prefix_filter import largest_component_aggs, narrow_buckets
from sharetrail.llm.sharper_bands import (
    estimate_comparisons_per_line,
    refine_lsh_buckets,
)
from sharetrail.llm.tasks import iter_groups, rebatch_by_bytes, rebatch_by_key
from sharetrail.llm.union_find import (
    find_component_roots,
    find_local_roots,
    merge_components,
    with_representatives,
)
from sharetrail.operators.batches import Batches, Columns, map_batches
from sharetrail.operators.skew import with_group_aggregates
from sharetrail.runtime import checkpoint_dataframe, get_shuffle_partitions, staged

_SIGNATURE_BATCH_BYTES = 2**18
_LINES_PER_CHUNK = 2**16
_KEYS_PER_SHARD = 2**21
_SMALL_CELLS_BYTES = 2**13
_LINE_OVERHEAD_BYTES = 256
_WEIGHT_BITS = 5


@dataclass(frozen=True)
class LineMatchConfig:
    """Similarity and candidate search settings for near-duplicate lines.

    Attributes:
        threshold: Minimum Jaccard similarity between two lines' shingle sets.
        shingle_chars: Shingle length in characters. Case and whitespace are significant.
        bands, band_rows: LSH bands and rows per band. The defaults find 99.8% of the pairs at the threshold, and 99.99%
            of those at 0.85.
        block_bytes, tile_bytes: Approximate amount of text compared at once within a bucket, and on each side of a tile
            when comparing the remaining lines of a split bucket. Neither affects the result.
        narrow_above: Number of tiles a bucket's remaining lines may fill before prefix filtering is cheaper than
            comparing them directly. Does not affect the result.
        sharpen_above: Maximum comparisons per line after prefix filtering, above which longer bands are used instead.
            These miss a further 0.1% of the pairs at the threshold; set to infinity to compare all remaining pairs.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 16
    band_rows: int = 5
    block_bytes: int = 2**18
    tile_bytes: int = 2**20
    narrow_above: int = 2
    sharpen_above: float = 4096

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_chars,
            self.bands - 1,
            self.band_rows,
            self.block_bytes,
            self.tile_bytes,
        )
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], sizes must be positive, and there must be two bands"
            )

    def recall(self, similarity: float) -> float:
        """Return the probability that two lines with this similarity share a bucket."""
        return 1 - (1 - similarity**self.band_rows) ** self.bands


def deduplicate_fuzzy_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove every line that matches an earlier line, directly or transitively.

    Lines are split on ``\\n`` and ordered by ``doc_id``, nulls first, then by zero-based line number. Lines without a
    word are always kept, and lines shorter than a shingle match only exact duplicates. Null text is treated as empty,
    and lines and texts are never truncated. Different texts with the same id are ordered by their hash. Rows with the
    same id and text count as one document, and each gets that document's result. Empty input returns no rows. Other
    columns are ignored.

    Returns:
        One row per input row: ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed``, and ``removed``, which
        lists each removed ``line_no`` with the ``keep_id`` and ``keep_line_no`` of the line kept in its place.
    """
    docs = select_text_columns(docs)
    roots = _find_line_components(_find_candidates(docs, matching), matching)
    position = F.struct("identity", "line_no").alias("place")
    members = staged(
        _explode_lines(docs).select(_digest("line").alias("node"), position)
    )
    removal = F.struct(
        "place.line_no",
        F.col("leader.identity.doc_id").alias("keep_id"),
        F.col("leader.line_no").alias("keep_line_no"),
    )
    duplicates = with_representatives(members, roots, "inner").filter("place != leader")
    removed = duplicates.groupBy("place.identity").agg(
        F.sort_array(F.collect_set(removal)).alias("removed")
    )
    annotated_docs = docs.select(identity(), "text").join(removed, "identity", "left")
    annotated_docs = annotated_docs.select(
        "identity.doc_id",
        F.split("text", "\n").alias("lines"),
        F.coalesce("removed", F.array()).alias("removed"),
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed.line_no"
    )
    return annotated_docs.select(
        "doc_id",
        F.concat_ws(
            "\n",
            F.transform(retained_line_nos, lambda line_no: F.get("lines", line_no)),
        ).alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size("removed").cast("bigint").alias("n_removed"),
        "removed",
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    keyed_docs = docs.select(identity(), "text")
    lines = keyed_docs.select(
        "identity", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(F.col("line").rlike(WORD_PATTERN))


def _digest(line_col: str) -> Column:
    return F.substring(F.unhex(F.sha2(line_col, 256)), 1, 16)


def _find_candidates(docs: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return each distinct ``line`` that shares a bucket, with its ``node``, ``weight`` and ``buckets``.

    The band shuffle represents a line by an 8-byte handle: a hash whose low bits hold the log2 of its size, so bucket
    sizes can be estimated without the text. A handle collision only adds the lines to each other's buckets.
    """
    log2_size = F.ceil(F.log2(F.octet_length("line") + _LINE_OVERHEAD_BYTES))
    # With a nullable handle, Spark would add a null filter for the join below and shuffle the lines a second time.
    handle = (
        F.shiftleft(F.xxhash64("line"), _WEIGHT_BITS)
        .bitwiseOR(F.coalesce(log2_size, F.lit(0)))
        .alias("handle")
    )
    weight = F.expr(f"shiftleft(1L, CAST(handle & {2**_WEIGHT_BITS - 1} AS INT))")
    has_shingle = (
        F.length(F.substring("line", 1, matching.shingle_chars))
        == matching.shingle_chars
    )
    by_handle = (
        _explode_lines(docs)
        .filter(has_shingle)
        .groupBy(handle)
        .agg(F.collect_set("line").alias("lines"))
    )
    distinct_lines = by_handle.select("handle", F.explode("lines").alias("line"))

    members = _find_bucket_members(distinct_lines, _count_lines(docs), matching).hint(
        "merge"
    )
    # The bucket id is a hash of its members, so identical buckets from different bands are compared only once.
    bucket = F.struct(
        F.bit_xor(F.xxhash64("handle")).alias("bucket"),
        F.sum(weight).alias("bucket_weight"),
    )
    members_with_bucket = with_group_aggregates(
        members, "key", "handle", bucket.alias("bucket")
    )
    buckets_by_handle = members_with_bucket.groupBy("handle").agg(
        F.collect_set("bucket").alias("buckets")
    )
    candidates = distinct_lines.join(buckets_by_handle.hint("merge"), "handle")
    columns = _digest("line").alias("node"), "line", weight.alias("weight"), "buckets"
    return checkpoint_dataframe(candidates.select(*columns), free_shuffles=True)


def _count_lines(docs: DataFrame) -> int:
    newline_count = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    return docs.agg(F.sum(newline_count + 1)).first()[0] or 0


def _find_bucket_members(
    lines: DataFrame, max_lines: int, matching: LineMatchConfig
) -> DataFrame:
    """Return ``key`` and ``handle`` for every shared band key. Each partition processes its keys in bounded shards."""
    partitions = get_shuffle_partitions(lines.sparkSession)
    shards = partitions * (
        max_lines * matching.bands // (partitions * _KEYS_PER_SHARD) + 1
    )
    packed_keys = map_batches(
        lines, "shard int, entries binary", _parcel_band_keys, matching, shards
    )
    partitioned = packed_keys.repartitionById(
        partitions, F.col("shard") % partitions
    ).sortWithinPartitions("shard")
    return map_batches(partitioned, "key bigint, handle bigint", _shared_keys)


def _find_line_components(
    candidates: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    members = candidates.select("node", "line", "weight", F.inline("buckets"))
    block = _assign_block(_block_count("bucket_weight", matching.block_bytes))
    blocks = members.withColumns(
        {
            "cell": F.xxhash64("bucket", block),
            "is_row": F.lit(True),
            "is_column": F.lit(True),
        }
    )
    roots = find_component_roots(_find_verified_edges(blocks, matching))

    split_members = members.filter(F.col("bucket_weight") > matching.block_bytes).join(
        roots, "node", "left"
    )
    split_members = split_members.withColumn("root", F.coalesce("root", "node"))
    components = split_members.groupBy("bucket", "root").agg(
        F.sum("weight").alias("weight")
    )
    unresolved = (
        components.groupBy("bucket")
        .agg(*largest_component_aggs(), F.count("*").alias("parts"))
        .filter("rest_weight > 0")
    )
    # A few very long lines have a large weight but produce few pairs.
    remaining_tiles = F.least(
        _block_count("rest_weight", matching.tile_bytes), F.col("parts") - 1
    )
    unresolved = staged(
        unresolved.withColumn("is_crowded", remaining_tiles > matching.narrow_above)
    )
    if (has_oversized := unresolved.agg(F.bool_or("is_crowded")).first()[0]) is None:
        return roots
    row_exprs = {
        "is_row": F.col("root") != F.col("main_root"),
        "row_weight": F.col("rest_weight"),
    }
    grids = split_members.join(unresolved, "bucket").withColumns(row_exprs)
    if has_oversized:
        refined = _refine_oversized_buckets(grids.filter("is_crowded"), matching)
        grids = grids.filter("NOT is_crowded").select(*refined.columns).union(refined)
    # Each line is identified by its component's root here, so only edges between components remain to be merged.
    tiles = grids.select("root", "line", F.inline(_assign_tiles(matching.tile_bytes)))
    return merge_components(
        roots, _find_verified_edges(tiles.withColumnRenamed("root", "node"), matching)
    )


def _refine_oversized_buckets(
    oversized: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    oversized = staged(oversized.select("bucket", "node", "line", "weight", "root"))
    prefix_filtered = narrow_buckets(
        oversized, matching.shingle_chars, matching.threshold
    )
    if (
        comparisons := estimate_comparisons_per_line(prefix_filtered)
    ) <= matching.sharpen_above:
        return prefix_filtered
    return refine_lsh_buckets(
        oversized,
        matching.shingle_chars,
        matching.threshold,
        matching.band_rows,
        comparisons,
    )


def _block_count(weight_col: str, max_bytes: int) -> Column:
    return F.ceil(F.col(weight_col) / max_bytes)


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), num_blocks)


def _assign_tiles(tile_bytes: int) -> Column:
    """Return a line's tiles in the comparison grid: columns are all bucket lines, rows are those with ``is_row``."""
    rows = _block_count("row_weight", tile_bytes)
    columns = _block_count("bucket_weight", tile_bytes)

    def tile(row: Column, column: Column, *, is_row: bool) -> Column:
        flags = F.lit(is_row).alias("is_row"), F.lit(not is_row).alias("is_column")
        return F.struct(F.xxhash64("bucket", row, column).alias("cell"), *flags)

    as_column = F.transform(
        F.sequence(F.lit(0), rows - 1),
        lambda row: tile(row, _assign_block(columns), is_row=False),
    )
    as_row = F.transform(
        F.sequence(F.lit(0), columns - 1),
        lambda col: tile(_assign_block(rows), col, is_row=True),
    )
    return F.when(F.col("is_row"), F.concat(as_column, as_row)).otherwise(as_column)


def _find_verified_edges(cells: DataFrame, matching: LineMatchConfig) -> DataFrame:
    partitioned = cells.select(
        "cell", "is_row", "is_column", "node", "line"
    ).repartition("cell")
    # This sort makes every edge point to the smaller node, so a cell's edges are distributed by their source nodes.
    sorted_cells = partitioned.sortWithinPartitions("cell", "node")
    return map_batches(sorted_cells, "node binary, other binary", _verify, matching)


def _parcel_band_keys(
    batches: Batches, matching: LineMatchConfig, shards: int
) -> Columns:
    """Pack (key, handle) pairs into one binary value per shard; as separate rows they would dominate the job's cost."""
    for keys, handles in _iter_band_entries(batches, matching):
        order = np.argsort(keys)
        entries = np.stack(
            [keys.take(order), handles.take(order // matching.bands)], axis=1
        )
        offsets = find_run_offsets(entries[:, 0])
        counts = np.diff(offsets)
        # Salt hot keys to avoid skew. A key repeated in this chunk is already known to be shared: two entries go to its
        # own shard to match single entries from other tasks, and the rest go to the following shards in pairs.
        rank = np.arange(len(keys)) - np.repeat(offsets[:-1], counts)
        salt = np.minimum(rank, np.repeat(np.maximum(counts - 2, 0), counts)) // 2
        shard = (((entries[:, 0] >> 32) + salt) % shards).astype(
            np.min_scalar_type(shards)
        )
        order = np.argsort(shard, kind="stable")
        offsets = find_run_offsets(shard := shard.take(order))
        yield shard[offsets[:-1]], binary_column(entries.take(order, axis=0), offsets)


def _iter_band_entries(
    batches: Batches, matching: LineMatchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    keys, handles, count = [], [], 0
    for batch in rebatch_by_bytes(batches, "line", _SIGNATURE_BATCH_BYTES):
        keys.append(
            minhash.compute_band_keys(
                batch["line"],
                matching.shingle_chars,
                matching.bands,
                matching.band_rows,
            )
        )
        handles.append(batch["handle"].to_numpy().copy())
        if (count := count + len(batch)) >= _LINES_PER_CHUNK:
            yield np.concatenate(keys, axis=None), np.concatenate(handles)
            keys, handles, count = [], [], 0
    if keys:
        yield np.concatenate(keys, axis=None), np.concatenate(handles)


def _shared_keys(batches: Batches) -> Columns:
    for shard_rows in iter_groups(batches, "shard"):
        keys, handles = (
            get_bytes_and_offsets(shard_rows["entries"])[0]
            .view(np.int64)
            .reshape(-1, 2)
            .T
        )
        order = np.argsort(keys)
        counts = np.diff(find_run_offsets(keys[order]))
        shared_indices = order[np.repeat(counts > 1, counts)]
        yield keys[shared_indices], handles[shared_indices]


def _verify(batches: Batches, matching: LineMatchConfig) -> Columns:
    for batch in rebatch_by_key(batches, "cell"):
        cells = batch["cell"].to_numpy()
        lines = batch["line"]
        is_row, is_column = (
            batch[flag].to_numpy(zero_copy_only=False)
            for flag in ("is_row", "is_column")
        )
        cell_offsets = find_run_offsets(cells)
        roots = np.arange(len(batch))
        # Most cells hold two short lines. Batch small cells into one similarity matrix and ignore cross-cell entries.
        group_offsets = find_run_offsets(
            get_bytes_and_offsets(lines)[1][cell_offsets[:-1]] // _SMALL_CELLS_BYTES
        )
        for start, stop in pairwise(cell_offsets[group_offsets].tolist()):
            rows = np.flatnonzero(is_row[start:stop])
            columns = np.flatnonzero(is_column[start:stop])
            matches = (
                minhash.compute_jaccard(
                    lines[start:stop], matching.shingle_chars, rows, columns
                )
                >= matching.threshold
            )
            left, right = np.nonzero(
                matches & (cells[start + rows, None] == cells[start + columns])
            )
            roots[start:stop] = start + find_local_roots(
                stop - start, rows[left], columns[right]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(batch)))
        yield batch["node"].take(non_roots), batch["node"].take(roots[non_roots])
