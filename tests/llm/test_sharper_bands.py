"""Tests for LSH bucket refinement on synthetic lines built from one template and a small vocabulary."""

from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa

from sharetrail.llm import minhash
from sharetrail.llm.sharper_bands import (
    estimate_comparisons_per_line,
    refine_lsh_buckets,
)
from sharetrail.runtime import create_small_dataframe
from tests.llm.samples import generate_text


def test_refinement_reduces_comparisons_with_high_recall(spark):
    rng = Random(0)
    vocabulary = generate_text(2, 40).split()
    suffixes = [rng.choices(vocabulary, k=8) for _ in range(3000)]
    suffixes += [
        [*words[:5], *rng.choices(vocabulary, k=3)] for words in suffixes[:1000]
    ]
    lines = [" ".join([generate_text(1, 20), *words]) for words in suffixes]
    rows = [
        (bucket, node, line, 1, node)
        for node, line in enumerate(lines)
        for bucket in (0, 1)
    ]
    members = create_small_dataframe(
        spark,
        rows,
        "bucket bigint, node bigint, line string, weight bigint, root bigint",
    )
    refined_df = refine_lsh_buckets(members, 8, 0.8, 5, comparisons=2 * len(lines))

    buckets = defaultdict(set)
    indices = np.arange(len(lines))
    for node, bucket in refined_df.select("node", "bucket").collect():
        buckets[node].add(bucket)
    matches = np.argwhere(
        np.triu(minhash.compute_jaccard(pa.array(lines), 8, indices, indices) >= 0.8, 1)
    )
    recall = np.mean([bool(buckets[a] & buckets[b]) for a, b in matches])
    comparison_ratio = (
        estimate_comparisons_per_line(refined_df)
        * len(buckets)
        / (len(lines) * (len(lines) - 1) / 2)
    )
    assert len(matches) > 500 and recall >= 0.995 and comparison_ratio < 0.5
