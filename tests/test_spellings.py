"""Tests for the product dictionary and for edit-distance joins, checked against brute-force pairwise comparison."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from sharetrail.analytics.spellings import cluster_spellings, suggest_entries
from sharetrail.functions.text import WHITESPACE
from sharetrail.operators.components import connected_components
from sharetrail.operators.products import ProductDictionary
from sharetrail.plans.inputs import Inputs
from sharetrail.plans.refreshes import alias_backfill
from sharetrail.runtime import create_small_dataframe
from tests.helpers import (
    assert_matches_relation,
    assert_rows_equal,
    run_reference_sql,
    run_sql,
)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def find_connected_components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def make_records_df(spark, names):
    return create_small_dataframe(
        spark, [(name, None) for name in names], "product_name string, date date"
    )


def random_names(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices("abAé:1" + chr(0x1F33C), k=rng.randint(1, 7)))
        for _ in range(count)
    ]


def test_whitespace_matches_python_isspace():
    assert set(WHITESPACE) == {
        chr(code) for code in range(0x110000) if chr(code).isspace()
    }


def test_dictionary_over_inline_limit_joins_with_same_result(spark, awkward_data):
    inputs = Inputs(spark, awkward_data)
    dictionary = ProductDictionary(
        inputs.table("product_aliases"), max_inline_entries=2
    )
    assert_matches_relation(
        dictionary.resolve(inputs.table("sale_records")),
        run_reference_sql(awkward_data, "normalize_product_names"),
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_suggest_entries_matches_brute_force(spark, seed):
    names = random_names(seed, 400)
    spellings = [*random_names(seed + 10, 12), "", "ab "]
    dictionary = ProductDictionary.from_mapping(
        spark, {f"P{index}": [text] for index, text in enumerate(spellings)}
    )
    expected = []
    for name, count in Counter(name for name in names if name not in spellings).items():
        distances = [edit_distance(name.lower(), text.lower()) for text in spellings]
        distance, index = min(distances), distances.index(min(distances))
        expected.append(
            (
                name,
                count,
                *(
                    (spellings[index], f"P{index}", distance)
                    if distance <= 2
                    else [None] * 3
                ),
            )
        )
    assert_rows_equal(
        suggest_entries(make_records_df(spark, [*names, None, " "]), dictionary),
        expected,
    )


def test_cluster_spellings_matches_brute_force(spark):
    counts = Counter(random_names(2, 250))
    edges = [
        pair
        for pair in combinations(counts, 2)
        if edit_distance(pair[0].lower(), pair[1].lower()) <= 1
    ]
    expected = [
        (
            name,
            counts[name],
            min(component, key=lambda member: (-counts[member], member)),
            len(component),
        )
        for name, component in find_connected_components(counts, edges).items()
    ]
    assert_rows_equal(
        cluster_spellings(
            make_records_df(
                spark, [*(f" {name}" for name in counts.elements()), None, ""]
            )
        ),
        expected,
    )


def test_clusters_long_strings_with_single_edit_at_any_position(spark):
    rng, names, expected = Random(3), [], []
    for length, position in [
        (32, 0),
        (32, 31),
        (33, 32),
        (64, 31),
        (64, 32),
        (65, 64),
        (1089, 33),
        (20_000, 19_999),
    ]:
        for replacement in ("", "#", "#{}", "{}#", "##"):
            text = "".join(rng.choices("abcdefé", k=length))
            edited = (
                text[:position]
                + replacement.format(text[position])
                + text[position + 1 :]
            )
            names += [text, edited]
            expected += [
                (name, 1 if replacement == "##" else 2) for name in (text, edited)
            ]
    assert_rows_equal(
        cluster_spellings(make_records_df(spark, names)).select(
            "spelling", "cluster_size"
        ),
        expected,
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = Random(4)
    nodes = rng.sample(range(10_000), 900)
    edges = [
        *zip(nodes[:499], nodes[1:500]),
        *((nodes[500], leaf) for leaf in nodes[501:800]),
    ]
    edges += [tuple(rng.sample(nodes[800:], 2)) for _ in range(60)]
    edges_df = create_small_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "high int, low int"
    )
    expected = [
        (node, min(component))
        for node, component in find_connected_components(nodes, edges).items()
        if node != min(component)
    ]
    assert_rows_equal(connected_components(edges_df), expected)


@pytest.mark.parametrize("folder", ["small_data", "awkward_data", "empty_data"])
def test_alias_backfill_matches_resolving_with_old_and_new_aliases(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    entries = run_sql(
        data_dir, "SELECT spelling, canonical FROM product_aliases ORDER BY entry_id"
    ).fetchall()
    old_aliases = dict(reversed(entries))
    new_aliases = dict(entries)
    metrics = defaultdict(Counter)
    records = run_reference_sql(data_dir, "depot_records").filter(
        "date IS NOT NULL AND product_name IS NOT NULL"
    )
    for raw_name, sale_date, units in records.select(
        "product_name, date, coalesce(unit_sales, 0)"
    ).fetchall():
        name, month_start = raw_name.strip(), sale_date.replace(day=1)
        if name and name not in new_aliases:
            distances = [
                edit_distance(name.lower(), spelling.lower()) for spelling, _ in entries
            ]
            new_aliases[name] = (
                entries[distances.index(min(distances))][1]
                if min(distances) <= 2
                else None
            )
        old_product = old_aliases.get(name)
        new_product = new_aliases.get(name)
        metrics[old_product, month_start].update(
            old=units, lost=old_product != new_product
        )
        metrics[new_product, month_start].update(
            new=units, found=not old_product, found_units=0 if old_product else units
        )
        metrics[new_product, month_start].update(
            gained=old_product not in (None, new_product)
        )
    columns = "old", "new", "found", "found_units", "gained", "lost"
    expected = [
        (*key, *(int(counts[column]) for column in columns))
        for key, counts in metrics.items()
        if key[0]
    ]
    assert_rows_equal(alias_backfill(spark, data_dir), expected)
