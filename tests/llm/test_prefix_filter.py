"""Tests for prefix filtering against a brute-force all-pairs comparison of synthetic lines."""

from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from sharetrail.llm.prefix_filter import narrow_buckets
from sharetrail.runtime import create_small_dataframe

TEMPLATE = "Your parcel has left our warehouse and can be followed with the number "
LETTERS = "abcdefghijklmnopqrstuvwxyzé中🌼\r "


def fill_template(rng: Random, min_length: int, max_length: int) -> str:
    return TEMPLATE + "".join(
        rng.choices(LETTERS, k=rng.randint(min_length, max_length))
    )


def get_candidate_pairs(
    spark, lines: list[str], roots: list[int], threshold: float = 0.8
) -> set[tuple[int, int]]:
    """Return the candidate pairs left after prefix filtering a single bucket containing all lines."""
    rows = [
        (0, node, line, 1, root)
        for node, (line, root) in enumerate(zip(lines, roots, strict=True))
    ]
    members = create_small_dataframe(
        spark,
        rows,
        "bucket bigint, node bigint, line string, weight bigint, root bigint",
    )
    buckets = defaultdict(list)
    for member in narrow_buckets(members, 8, threshold).collect():
        buckets[member.bucket].append(member)
    for bucket in buckets.values():
        weights = len(bucket), sum(member.is_row for member in bucket)
        assert {(member.bucket_weight, member.row_weight) for member in bucket} == {
            weights
        }
    pairs = (
        (a, b)
        for bucket in buckets.values()
        for a, b in combinations(bucket, 2)
        if a.is_row or b.is_row
    )
    return {(min(a.node, b.node), max(a.node, b.node)) for a, b in pairs}


def get_matching_pairs(
    lines: list[str], threshold: Fraction = Fraction(4, 5)
) -> set[tuple[int, int]]:
    shingles = [{line[i : i + 8] for i in range(len(line) - 7)} for line in lines]
    pairs = combinations(range(len(lines)), 2)
    return {
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b]) >= threshold * len(shingles[a] | shingles[b])
    }


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(4, 5)])
def test_candidates_include_all_cross_component_matches(spark, threshold):
    rng = Random(0)
    lines = [fill_template(rng, 0, 30)[rng.randint(0, 3) :] for _ in range(250)]
    lines += [f"{line[:-1]}!" for line in lines[:30]] + ["🌼" * 8, "🌼" * 9]
    roots = [node if node % 3 else 0 for node in range(len(lines))]
    expected = {
        (a, b) for a, b in get_matching_pairs(lines, threshold) if roots[a] != roots[b]
    }
    assert len(expected) > 1000 and expected <= get_candidate_pairs(
        spark, lines, roots, float(threshold)
    )


def test_templated_lines_produce_few_candidate_pairs(spark):
    rng = Random(1)
    # Each line matches the unfilled template but almost no other line.
    lines = [TEMPLATE, *(fill_template(rng, 13, 16) for _ in range(500))]
    candidates = get_candidate_pairs(spark, lines, list(range(len(lines))))
    assert get_matching_pairs(lines) <= candidates and 500 <= len(candidates) < 1000


def test_empty_input(spark):
    assert not get_candidate_pairs(spark, [], [])
