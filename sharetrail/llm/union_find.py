"""Distributed union-find for connected components.

Each iteration has two phases. *Union*: a node's edges are shuffled to one task, which runs a local union-find and
points every node at the minimum node of its local set. *Find*: a join points every node at its grandparent (pointer
jumping), halving all paths. The edge count never grows. Edges are partitioned by their larger endpoint, so a huge
component is never collected in one task. The join is a plain join, which adaptive query execution splits when a root
with many children causes skew.

Before the first iteration, edges are partitioned by both endpoints and unioned within each partition. This deduplicates
them and reduces a high-degree node to one edge per task, regardless of its degree.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetrail.llm.tasks import rebatch_by_key
from sharetrail.operators.batches import Batches, Columns, map_batches
from sharetrail.operators.skew import (
    join_group_aggregates,
    compute_group_aggregates,
    with_group_aggregates,
)
from sharetrail.runtime import staged

_EDGES_PER_UNION = 2**19


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum node in the connected component of each node in ``range(n_nodes)``."""
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return parents


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Given edges between ``node`` and ``other``, map each connected ``node`` to ``root``, its component's minimum."""
    node_type = edges.schema["node"].dataType.simpleString()
    schema = f"node {node_type}, parent {node_type}, is_home boolean, changed boolean"
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("parent")
    distinct_edges = (
        edges.filter("node != other")
        .select(*endpoints)
        .distinct()
        .withColumn("changed", F.lit(True))
    )
    pointers = map_batches(distinct_edges, schema, _unite).drop("is_home")
    while True:
        repartitioned = (
            pointers.withColumn("slot", F.xxhash64("node"))
            .repartition("slot")
            .sortWithinPartitions("slot")
        )
        forest = staged(map_batches(repartitioned, schema, _unite_slots))
        if forest.filter("changed").isEmpty():
            break
        parents = forest.filter("is_home").selectExpr(
            "node AS parent", "parent AS grandparent"
        )
        pointers = forest.join(parents, "parent", "left").selectExpr(
            "node",
            "coalesce(grandparent, parent) AS parent",
            "grandparent IS NOT NULL OR NOT is_home AS changed",
        )
    roots = (
        forest.select("parent")
        .distinct()
        .selectExpr("parent AS node", "parent AS root")
    )
    return forest.selectExpr("node", "parent AS root").unionByName(roots)


def merge_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Update a :func:`find_component_roots` result with new edges between roots or previously unconnected nodes."""
    new_roots = find_component_roots(edges)
    root_mapping = new_roots.selectExpr("node AS root", "root AS new_root")
    updated_roots = roots.join(root_mapping, "root", "left").selectExpr(
        "node", "coalesce(new_root, root) AS root"
    )
    return updated_roots.union(new_roots.join(roots, "node", "left_anti"))


def with_representatives(members: DataFrame, roots: DataFrame, how: str) -> DataFrame:
    """Add ``leader``, the minimum ``place`` in the node's component, to rows of ``node`` and ``place``.

    Any number of rows may share a node. A singleton, meaning the only row of a node with no edges, has no ``leader``:
    it is dropped if ``how`` is ``inner`` and kept with a null if ``how`` is ``left``.
    """
    nodes = compute_group_aggregates(
        members,
        "node",
        "place",
        F.min("place").alias("first"),
        F.count("*").alias("uses"),
    )
    non_singletons = nodes.join(roots, "node", "left").filter(
        "uses > 1 OR root IS NOT NULL"
    )
    node_roots = staged(
        non_singletons.selectExpr(
            "node", "first", "coalesce(root, node) AS root", "_salts AS node_salts"
        )
    )
    representatives = with_group_aggregates(
        node_roots, "root", "node", F.min("first").alias("leader")
    )
    return join_group_aggregates(
        members,
        representatives.selectExpr("node", "leader", "node_salts AS _salts"),
        "node",
        "place",
        how,
    )


def _unite_slots(batches: Batches) -> Columns:
    return _unite(rebatch_by_key(batches, "slot"))


def _unite(batches: Batches) -> Columns:
    """Run a local union-find over buffered batches of edges.

    ``is_home`` flags a node whose own edges were sent to this task. Other tasks only see it as a parent.
    """
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_edges := n_edges + len(batch)) >= _EDGES_PER_UNION:
            yield _compress_paths(pa.concat_batches(buffer))
            buffer, n_edges = [], 0
    if buffer:
        yield _compress_paths(pa.concat_batches(buffer))


def _compress_paths(edges: pa.RecordBatch) -> tuple:
    nodes = pa.concat_arrays([edges["node"], edges["parent"]]).unique().sort()
    children, parents = (
        pc.index_in(edges[endpoint], nodes).to_numpy()
        for endpoint in ("node", "parent")
    )
    roots = find_local_roots(len(nodes), children, parents)
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    changed = np.full(len(non_roots), edges["changed"].true_count > 0)
    return (
        nodes.take(non_roots),
        nodes.take(roots[non_roots]),
        np.isin(non_roots, children),
        changed,
    )
