"""LSH refinement with more rows per band, for oversized buckets that the prefix filter cannot split.

Lines generated from one template and a small vocabulary have no rare shingles, and are similar enough to collide in
several short bands without matching. Longer bands produce far fewer false positives, but more bands are needed for the
same recall, so they are only worthwhile for such lines. Band length grows with the number of candidates, which keeps
the cost well below quadratic.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetrail.llm import minhash
from sharetrail.llm.prefix_filter import build_bucket_layout
from sharetrail.llm.tasks import rebatch_by_bytes
from sharetrail.operators.batches import Batches, Columns, map_batches
from sharetrail.runtime import staged

# Maximum false negative rate of the refined bands for pairs exactly at the similarity threshold.
MAX_MISS_PROBABILITY = 0.001

# Approximate cost, in comparisons, of shuffling a line to one more bucket.
_COMPARISONS_PER_BAND = 50
# Approximate factor by which each extra row per band reduces collisions between lines from the same template.
_CANDIDATE_REDUCTION_PER_ROW = 5 / 3
_BANDS_PER_SEED = 8
_BATCH_BYTES = 2**18


def estimate_comparisons_per_line(buckets: DataFrame) -> float:
    """Estimate remaining comparisons per line from :func:`~sharetrail.llm.prefix_filter.build_bucket_layout` output."""
    by_line = buckets.groupBy("node").agg(
        F.sum(F.col("row_weight") / F.col("weight")).alias("comparisons")
    )
    return by_line.agg(F.avg("comparisons")).first()[0] or 0.0


def refine_lsh_buckets(
    members: DataFrame,
    shingle_chars: int,
    threshold: float,
    band_rows: int,
    comparisons: float,
) -> DataFrame:
    """Rebucket lines with longer bands, sized from the current ``band_rows`` and estimated ``comparisons`` per line.

    ``members`` and the result use the same schemas as :func:`~sharetrail.llm.prefix_filter.narrow_buckets`. Each line
    is rebucketed once, regardless of how many buckets it was in.
    """
    rows = band_rows + math.ceil(
        math.log(1 + comparisons / _COMPARISONS_PER_BAND, _CANDIDATE_REDUCTION_PER_ROW)
    )
    seeds = math.ceil(
        -math.log(MAX_MISS_PROBABILITY) / threshold**rows / _BANDS_PER_SEED
    )
    lines = staged(members.select("node", "line", "weight", "root").distinct())
    schema = f"bucket bigint, {lines.drop('line').schema.toDDL()}"
    entries = map_batches(lines, schema, _place, shingle_chars, rows, seeds)
    return build_bucket_layout(entries.withColumn("may_be_smaller", F.lit(True)), lines)


def _place(batches: Batches, shingle_chars: int, rows: int, seeds: int) -> Columns:
    for batch in rebatch_by_bytes(batches, "line", _BATCH_BYTES):
        metadata = batch.drop_columns("line").take(
            np.repeat(np.arange(len(batch)), _BANDS_PER_SEED)
        )
        for seed in range(1, seeds + 1):
            yield minhash.compute_band_keys(
                batch["line"], shingle_chars, _BANDS_PER_SEED, rows, seed
            ).ravel(), *metadata.columns
