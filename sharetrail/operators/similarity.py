"""Fuzzy string matching by edit distance, using equi-joins to avoid a cross join.

Distances are measured in code points, and strings are compared in full regardless of length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_BLOCK_LENGTH = 32


def join_within_distance(
    df: DataFrame,
    text_col: str,
    reference_df: DataFrame,
    reference_col: str,
    max_distance: int,
) -> DataFrame:
    """Join rows whose strings are at most ``max_distance`` edits apart, and add their Levenshtein ``distance``.

    Each reference string is split into ``max_distance + 1`` segments. By the pigeonhole principle, any match contains
    at least one segment unchanged, shifted by at most ``max_distance`` positions. Only those candidates are compared.
    A pair is returned once per matching segment.
    """
    num_segments = max_distance + 1
    offsets = F.sequence(F.lit(-max_distance), F.lit(max_distance))

    def build_join_key(column: str, reference_length: Column, shift: Column) -> Column:
        start = F.floor(reference_length * F.col("_piece") / num_segments).cast("int")
        end = F.floor(reference_length * (F.col("_piece") + 1) / num_segments).cast(
            "int"
        )
        return F.xxhash64(
            reference_length,
            "_piece",
            F.substring(column, start + shift + 1, end - start),
        )

    segment_index = F.explode(F.sequence(F.lit(0), F.lit(max_distance)))
    index_df = reference_df.withColumn("_piece", segment_index)
    index_df = index_df.withColumn(
        "_key", build_join_key(reference_col, F.length(reference_col), F.lit(0))
    ).drop("_piece")
    candidate_lengths = F.transform(offsets, lambda offset: F.length(text_col) + offset)
    candidate_keys = F.transform(
        candidate_lengths,
        lambda length: F.transform(
            offsets, lambda shift: build_join_key(text_col, length, shift)
        ),
    )
    probe_df = df.withColumn("_piece", segment_index).withColumn(
        "_key", F.explode(F.array_distinct(F.flatten(candidate_keys)))
    )
    candidates_df = probe_df.join(index_df, "_key").drop("_piece", "_key")
    return candidates_df.withColumn(
        "distance", F.levenshtein(text_col, reference_col)
    ).filter(F.col("distance") <= max_distance)


def one_edit_patterns(df: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Return ``id_col`` and ``pattern`` rows. Two strings share a pattern if and only if they are within one edit.

    A pattern is the string with a single wildcard, either substituted for a code point or inserted, stored as a 128-bit
    digest. Hashing the whole string for every wildcard position would take quadratic time, so a long string is split
    into blocks of about the square root of its length, and each block's prefix and suffix are hashed only once.
    """
    # ``_gap`` is 1 for an insertion and 0 for a substitution; ``_size`` is the pattern length.
    gap, size, step, start, end = map(
        F.col, ("_gap", "_size", "_step", "_start", "_end")
    )
    blocks_df = (
        df.withColumn("_gap", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("_size", F.length(text_col) + gap)
        .filter(size > 0)
        .withColumn(
            "_step", F.greatest(F.sqrt(size).cast("int"), F.lit(MIN_BLOCK_LENGTH))
        )
        .withColumn("_start", F.explode(F.sequence(F.lit(0), size - 1, step)))
        .withColumn("_end", F.least(start + step, size))
    )
    context_hash = _digest(
        size, start, F.left(text_col, start), F.right(text_col, size - end)
    )
    wildcards_df = blocks_df.select(
        id_col,
        context_hash.alias("_surroundings"),
        F.substring(text_col, start + 1, end - start - gap).alias("_block"),
        (end - start).alias("_width"),
    ).withColumn("_place", F.explode(F.sequence(F.lit(0), F.col("_width") - 1)))
    position = F.col("_place")
    suffix = F.right("_block", F.col("_width") - position - 1)
    pattern = _digest(
        F.col("_surroundings"), position, F.left("_block", position), suffix
    )
    return wildcards_df.select(id_col, F.unhex(pattern).alias("pattern"))


def _digest(*parts: Column) -> Column:
    return F.md5(F.concat_ws(":", *parts))
