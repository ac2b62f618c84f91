"""Lossless splitting of oversized line buckets using prefix and positional filtering (Xiao et al., 2008).

Lines generated from the same template share buckets without matching each other. With shingles ordered globally by
ascending frequency, the overlap of two lines is at most the number of shingles either has from their first shared
shingle onward. Each shingle therefore bounds the size of any matching line for which it is the first shared shingle.
For template shingles, no line is small enough, so they are pruned. Each bucket is then split into sub-buckets by the
remaining shingles, and every matching pair shares at least one sub-bucket.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharetrail.operators.skew import join_group_aggregates, compute_group_aggregates
from sharetrail.runtime import staged

_ROUNDING_TOLERANCE = 1e-6


def largest_component_aggs() -> tuple[Column, Column]:
    """Return aggregates for the ``root`` of a bucket's heaviest component and the total ``weight`` of the others."""
    main_root = F.max(F.struct("weight", "root"))["root"].alias("main_root")
    return main_root, (F.sum("weight") - F.max("weight")).alias("rest_weight")


def narrow_buckets(
    members: DataFrame, shingle_chars: int, threshold: float
) -> DataFrame:
    """Split buckets into smaller ones, preserving every matching pair of lines from different components.

    ``members`` has one row per ``bucket`` and ``line``, with the line's ``node``, ``weight`` and component ``root``.
    It is read several times.

    Returns:
        The input columns plus ``is_row``, true for at least one line of every such pair; ``bucket_weight``, the total
        weight of the bucket's lines; and ``row_weight``, the total weight of its ``is_row`` lines.
    """
    lines = members.groupBy("node", "line", "weight", "root").agg(
        F.collect_set("bucket").alias("buckets")
    )
    prefixes = (
        _extract_prefix_shingles(lines, shingle_chars, threshold)
        .hint("merge")
        .join(lines.drop("line"), "node")
    )
    entries = staged(prefixes).withColumn("bucket", F.explode("buckets"))
    return build_bucket_layout(
        _filter_matchable_entries(
            entries.withColumn("bucket", F.xxhash64("bucket", "shingle"))
        ),
        lines,
    )


def build_bucket_layout(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Convert bucket ``entries`` with a ``may_be_smaller`` flag to the output format of :func:`narrow_buckets`."""
    entries = staged(entries)
    unresolved = entries.join(_find_unresolved_buckets(entries).hint("merge"), "bucket")
    # Every match has a non-main-component line and a may_be_smaller line. Use the lower-weight set as the rows.
    by_component = F.col("row_weight") == F.col("rest_weight")
    is_row = F.when(by_component, F.col("root") != F.col("main_root")).otherwise(
        F.col("may_be_smaller")
    )
    unresolved = unresolved.select(
        "bucket",
        "node",
        "weight",
        "root",
        is_row.alias("is_row"),
        "bucket_weight",
        "row_weight",
    )
    return unresolved.join(lines.select("node", "line").hint("merge"), "node")


def _extract_prefix_shingles(
    lines: DataFrame, shingle_chars: int, threshold: float
) -> DataFrame:
    """Return each ``shingle`` that can be a match's first shared one, with line ``size`` and ``max_partner`` size."""
    shingles = F.array_distinct(
        F.regexp_extract_all("line", F.lit(f"(?s)(?=(.{{{shingle_chars}}}))."))
    )
    shingle_sets = lines.select("node", shingles.alias("shingles")).select(
        "*", F.size("shingles").alias("size")
    )
    postings = shingle_sets.select(
        "node", "size", F.explode("shingles").alias("shingle")
    )
    postings = postings.withColumn("shingle", F.xxhash64("shingle"))
    shared = compute_group_aggregates(
        postings, "shingle", "node", F.count("*").alias("holders")
    ).filter("holders > 1")
    with_counts = join_group_aggregates(
        postings.hint("merge"), shared, "shingle", "node"
    )

    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    ranked = with_counts.withColumn("most_common", F.count("*").over(frequency_window))
    max_overlap = F.col("most_common")
    max_union = F.floor(max_overlap / threshold + _ROUNDING_TOLERANCE)
    max_partner = (max_union - F.col("size") + max_overlap).alias("max_partner")
    return ranked.filter(max_union >= F.col("size")).select(
        "node", "shingle", "size", max_partner
    )


def _filter_matchable_entries(entries: DataFrame) -> DataFrame:
    bounds = F.min("size").alias("least_size"), F.max("max_partner").alias(
        "greatest_partner"
    )
    stats = compute_group_aggregates(
        entries, "bucket", "node", F.count("*").alias("holders"), *bounds
    ).filter("holders > 1")
    with_stats = join_group_aggregates(entries.hint("merge"), stats, "bucket", "node")
    candidates = with_stats.filter(
        "least_size <= max_partner AND size <= greatest_partner"
    )
    return candidates.selectExpr(
        "bucket", "node", "weight", "root", "size <= max_partner AS may_be_smaller"
    )


def _find_unresolved_buckets(entries: DataFrame) -> DataFrame:
    """Return the buckets that can still connect two components, deduplicated by member set."""
    components = entries.groupBy("bucket", "root").agg(
        F.sum("weight").alias("weight"),
        F.sum(F.when(F.col("may_be_smaller"), F.col("weight")).otherwise(0)).alias(
            "smaller_weight"
        ),
        F.bit_xor(F.xxhash64("node", "may_be_smaller")).alias("members"),
    )
    main_root, rest_weight = largest_component_aggs()
    buckets = components.groupBy("bucket").agg(
        main_root,
        rest_weight,
        F.least(rest_weight, F.sum("smaller_weight")).alias("row_weight"),
        F.sum("weight").alias("bucket_weight"),
        F.bit_xor("members").alias("members"),
    )
    return (
        buckets.filter("row_weight > 0")
        .groupBy("members")
        .agg(F.min(F.struct("*")).alias("first"))
        .select("first.*")
    )
