"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only built-in Spark operations.

A source's target determines the expected number of copies of each document. The integer part is always included, and
the fractional part is the probability of one extra copy. Documents are ranked by the ratio of random odds to these
inclusion odds, and the first ones form the sample, whose document count is fixed in advance. Each source is stratified
by length. Lengths within a stratum differ by at most 25%, so the sampled word count has low variance.

Text is read once and never shuffled. The ranking is split into balanced partitions, so no task sorts an entire source.
The same applies to the list of sources, which may have high cardinality (for example, web domains).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharetrail.functions.numbers import zero_if_null
from sharetrail.llm.documents import (
    WORD_PATTERN,
    identity,
    replicate_documents,
    select_text_columns,
)
from sharetrail.operators.ranking import with_running_totals
from sharetrail.operators.skew import join_group_aggregates, compute_group_aggregates
from sharetrail.runtime import create_small_dataframe, staged

# Number of leading bits used to bucket sizes into classes (one probability each) and strata (one sample each).
_CLASS_DIGITS = 6
_STRATUM_DIGITS = 3


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    Attributes:
        weights: Either a mapping from source to weight, where unlisted sources get weight 0, or a list of weights
            assigned round-robin to the sources in code point order, with the null source last.
        budget: Word count of the mix, as a multiple of the corpus word count.
        max_copies: Maximum copies per document. A source's target is capped at this multiple of its size, and the
            excess is redistributed to the other sources by weight.
        length_preference: Within a source, expected copies are proportional to the log of the document size raised to
            this power. The default slightly favours full documents over short fragments; 0 samples uniformly.
        fix_words: Whether to draw one sample per source with a fixed word count instead of stratifying. Each source
            then misses its target by at most half a document, but its document count depends on the seed.
        seed: Random seed for sampling.
    """

    weights: Sequence[float] | Mapping[str | None, float] = (3, 1, 2)
    budget: float = 1.5
    max_copies: int = 2
    length_preference: float = 1.0
    fix_words: bool = False
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(values, default=-1) < 0 or self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "a mix needs weights and a budget that are not negative, and at least one copy"
            )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute the number of copies of each document. Sampling depends on the ids and seed, not on partitioning.

    Sizes are in words. Null or empty text has size 0 and is never sampled, but its source still counts for round-robin
    weight assignment. Null sources and ids are treated as ordinary values. Every input row produces a result; duplicate
    rows are separate documents with adjacent ranks. Empty input produces no rows. Other columns are ignored.

    Returns:
        ``doc_id``, ``source``, ``size``, the ``source_size`` and ``target`` of the source, the ``expected_copies``,
        the sampled ``copies``, and the row's ``identity``.
    """
    size = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("bigint").alias("size")
    row_key = F.struct(
        identity("source"), F.monotonically_increasing_id().alias("row")
    ).alias("place")
    doc_sizes = staged(
        select_text_columns(docs, "source").select(row_key, "source", size)
    )
    # Wrap keys in structs so that comparisons are null-safe.
    bucketed = doc_sizes.withColumn(
        "class",
        F.struct("source", _round_down_size("size", _CLASS_DIGITS).alias("length")),
    )
    units = F.col("size") if config.fix_words else F.least("size", F.lit(1))
    aggregates = F.sum("size").alias("class_size"), F.sum(units).alias("class_units")
    classes = compute_group_aggregates(bucketed, "class", "place", *aggregates)
    # Spark would estimate the size of the classes before they are replicated per salt, causing an oversized broadcast.
    class_plan = staged(
        _with_sample_sizes(_with_expected_copies(classes, config), config)
    )
    joined = join_group_aggregates(bucketed.hint("merge"), class_plan, "class", "place")

    base_copies = F.floor("expected_copies")
    inclusion_prob = F.col("expected_copies") - base_copies
    uniform = (
        F.shiftrightunsigned(
            F.xxhash64(F.lit(config.seed), "place.identity.doc_id"), 12
        )
        + 0.5
    ) / 2**52
    ranked = joined.withColumn(
        "rank",
        F.try_divide(uniform / (1 - uniform), inclusion_prob / (1 - inclusion_prob)),
    )
    order = [F.col("rank").asc_nulls_last(), F.col("place")]
    cumulative = with_running_totals(
        ranked, ["origin", "stratum"], order, {"units": units}
    )
    is_sampled = (inclusion_prob > 0) & (
        F.col("running_units") - units / 2 <= F.col("sample_size")
    )
    copies = (
        F.when(F.col("size") > 0, base_copies + is_sampled.cast("int"))
        .otherwise(0)
        .alias("copies")
    )
    return cumulative.select(
        "place.identity.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "expected_copies",
        copies,
        "place.identity",
    )


def mix_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Replicate each row as many times as :func:`plan_mix` specifies, preserving its id and all other columns."""
    return replicate_documents(docs, plan_mix(docs, config), F.col("copies"), "source")


def _round_down_size(size_col: str, num_bits: int) -> Column:
    shift = f"greatest(length(bin({size_col})) - {num_bits}, 0)"
    return F.expr(f"shiftleft(shiftright({size_col}, {shift}), {shift})")


def _with_expected_copies(classes: DataFrame, config: MixConfig) -> DataFrame:
    """Add the source's ``target`` and the ``expected_copies`` to each size class (under a thousand per source)."""
    classes = staged(classes.withColumn("origin", F.struct("class.source")))
    sources = classes.groupBy("origin").agg(F.sum("class_size").alias("source_size"))
    length_weight = F.pow(F.log2(F.col("class.length") + 2), config.length_preference)
    word_count = F.col("class_size")
    # Water-filling, as in _compute_source_targets. Classes with the highest weight reach max_copies first.
    source_window = Window.partitionBy("origin")
    preceding_words = (
        F.sum(word_count).over(
            source_window.orderBy(length_weight.desc(), F.desc("class.length"))
        )
        - word_count
    )
    remaining_weight = F.sum(length_weight * word_count).over(
        source_window.orderBy(length_weight, "class.length")
    )
    level = F.try_divide(
        F.col("target") - config.max_copies * preceding_words, remaining_weight
    )
    candidate_levels = classes.join(
        _compute_source_targets(sources, config), "origin"
    ).withColumn("level", zero_if_null(level))
    copies = F.least(
        F.max("level").over(source_window) * length_weight, F.lit(config.max_copies)
    )
    return staged(candidate_levels.withColumn("expected_copies", copies).drop("level"))


def _with_sample_sizes(classes: DataFrame, config: MixConfig) -> DataFrame:
    """Add the ``stratum`` and its ``sample_size`` to each size class.

    Each stratum samples the number of documents that best matches its expected word count. The rounding error carries
    over to the next shorter stratum, whose documents can correct it at a finer granularity.
    """
    classes = classes.withColumn(
        "stratum",
        (
            F.lit(0)
            if config.fix_words
            else _round_down_size("class.length", _STRATUM_DIGITS)
        ),
    )
    inclusion_prob = F.col("expected_copies") % 1
    expected_words = F.sum(inclusion_prob * F.col("class_size"))
    # Round so that floating-point summation order cannot affect a document that falls exactly on the cutoff.
    rounded_words = F.round(expected_words, 3).alias("words")
    mean_size = F.round(
        F.try_divide(expected_words, F.sum(inclusion_prob * F.col("class_units"))), 3
    ).alias("mean_size")
    eligible = F.sum(
        F.when(inclusion_prob > 0, F.col("class_units")).otherwise(0)
    ).alias("eligible")
    strata = classes.groupBy("origin", "stratum").agg(
        F.struct(rounded_words, mean_size, eligible).alias("own")
    )

    def compute_sample_size(carry: Column, stratum: Column) -> Column:
        num_docs = F.round(F.try_divide(carry + stratum["words"], stratum["mean_size"]))
        return F.least(F.greatest(num_docs, F.lit(0)), stratum["eligible"])

    def update_carry(carry: Column, stratum: Column) -> Column:
        return (
            carry
            + stratum["words"]
            - zero_if_null(compute_sample_size(carry, stratum) * stratum["mean_size"])
        )

    longer_strata = (
        Window.partitionBy("origin")
        .orderBy(F.desc("stratum"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = F.aggregate(
        F.collect_list("own").over(longer_strata), F.lit(0.0), update_carry
    )
    sample_sizes = strata.withColumn(
        "sample_size",
        (
            F.col("own.words")
            if config.fix_words
            else compute_sample_size(carry, F.col("own"))
        ),
    )
    return classes.join(sample_sizes, ["origin", "stratum"]).drop(
        "own", "class_size", "class_units"
    )


def _compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` by water-filling: ``min(level * weight, cap)``, where the level uses the budget.

    Sources reach their cap in order of ``cap / weight``. Assuming that all preceding sources are capped gives a
    candidate level for each source. No candidate is too high and one is exact, so the maximum is the true level.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    order = [F.try_divide(size, weight).asc_nulls_last(), F.col("origin")]
    weighted = _with_weights(sources.withColumn("all", F.lit(0)), config.weights)
    cumulative = with_running_totals(
        weighted, ["all"], order, {"size": size, "weight": weight}
    )
    remaining_budget = config.budget * F.col("total_size") - config.max_copies * (
        F.col("running_size") - size
    )
    remaining_weight = F.col("total_weight") - F.col("running_weight") + weight
    level = cumulative.agg(
        F.max(F.when(weight > 0, remaining_budget / remaining_weight))
    ).scalar()
    return cumulative.select(
        "origin",
        size,
        F.least(zero_if_null(level) * weight, config.max_copies * size).alias("target"),
    )


def _with_weights(
    sources: DataFrame, weights: Sequence[float] | Mapping[str | None, float]
) -> DataFrame:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        weight_rows = [((name,), float(weight)) for name, weight in weights.items()]
        weights_df = create_small_dataframe(
            sources.sparkSession,
            weight_rows,
            "origin struct<source: string>, weight double",
        )
        return sources.join(weights_df, "origin", "left").fillna({"weight": 0.0})
    numbered = with_running_totals(
        sources, ["all"], [source.asc_nulls_last()], {"turn": F.lit(1)}
    )
    weight_idx = ((F.col("running_turn") - 1) % len(weights)).cast("int")
    return numbered.select(
        *sources.columns, F.lit(list(map(float, weights)))[weight_idx].alias("weight")
    )
