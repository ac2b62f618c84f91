"""k-means on a few standardised features, with results independent of partitioning and row order.

All restarts run together. Each initialisation step and each Lloyd iteration is a single aggregation over all points,
and only per-centroid results are collected to the driver.
"""

import warnings
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrail.errors import ConvergenceWarning
from sharetrail.functions.numbers import sum_columns, constant

RESTARTS = 64
# A restart has converged when an iteration lowers its cost (mean squared distance) by no more than this fraction.
TOLERANCE = 0.001
DECIMALS = 6

Centroids = list[list[float]]


def fit_centroids(
    points_df: DataFrame,
    id_col: str,
    feature_cols: Sequence[str],
    k: int,
    seed: int = 0,
    max_iterations: int = 200,
) -> Centroids:
    """Return ``k`` centroids sorted by their coordinates, or fewer if there are not enough distinct points.

    ``id_col`` identifies a point and seeds its random draws. If a restart has not converged after ``max_iterations``, a
    :class:`~sharetrail.errors.ConvergenceWarning` is issued and its latest centroids remain a candidate solution.
    """
    assignment_cols = _nearest_centroid_columns(feature_cols, F.col("centres"), k)
    active_restarts, results = (
        _init_centroids(points_df, id_col, feature_cols, assignment_cols, k, seed),
        {},
    )
    for _ in range(max_iterations):
        if not active_restarts:
            break
        step_results = _lloyd_step(
            points_df, feature_cols, assignment_cols, active_restarts
        )
        active_restarts = {
            restart_id: centroids
            for restart_id, (cost, centroids) in step_results.items()
            if restart_id not in results
            or results[restart_id][0] - cost > TOLERANCE * cost
        }
        results |= step_results
    if active_restarts:
        message = f"{len(active_restarts)} of {RESTARTS} k-means restarts did not converge in {max_iterations} iterations"
        warnings.warn(message, ConvergenceWarning, stacklevel=2)
    return min(results.values())[1] if results else [[0.0] * len(feature_cols)]


def nearest_centroid(feature_cols: Sequence[str], centroids: Centroids) -> Column:
    """Return the zero-based index of each row's nearest centroid."""
    return _nearest_centroid_columns(
        feature_cols, constant(centroids, "array<array<double>>"), len(centroids)
    )["centre"]


def _nearest_centroid_columns(
    feature_cols: Sequence[str], centroids: Column, k: int
) -> dict[str, Column]:
    """Return the squared ``distance`` to the nearest of up to ``k`` centroids, and its index as ``centre``."""

    def squared_distance(index: int) -> Column:
        diffs = [
            F.col(column) - F.get(centroids, index)[axis]
            for axis, column in enumerate(feature_cols)
        ]
        return sum_columns(diff * diff for diff in diffs)

    distances = F.array(*map(squared_distance, range(k)))
    nearest_index = (F.array_position(distances, F.array_min(distances)) - 1).cast(
        "int"
    )
    return {"distance": F.array_min(distances), "centre": nearest_index}


def _assign_clusters(
    points_df: DataFrame,
    assignment_cols: dict[str, Column],
    restarts: Mapping[int, Centroids],
) -> DataFrame:
    """Return one row per point and ``restart``, assigned to the nearest centroid in that restart."""
    entries = [
        {"restart": restart_id, "centres": centroids}
        for restart_id, centroids in restarts.items()
    ]
    exploded_restarts = F.inline(
        constant(entries, "array<struct<restart: int, centres: array<array<double>>>>")
    )
    return points_df.select("*", exploded_restarts).withColumns(assignment_cols)


def _init_centroids(
    points_df: DataFrame,
    id_col: str,
    feature_cols: Sequence[str],
    assignment_cols: dict[str, Column],
    k: int,
    seed: int,
) -> dict[int, Centroids]:
    """Initialise with k-means++, weighting each point by its squared distance to the nearest chosen centroid."""
    restarts: dict[int, Centroids] = {restart_id: [] for restart_id in range(RESTARTS)}
    for step in range(k):
        uniform = (
            F.shiftrightunsigned(
                F.xxhash64(id_col, "restart", F.lit(seed), F.lit(step)), 12
            )
            + 0.5
        ) / 2**52
        weight = F.col("distance") if step else F.lit(1.0)
        sampled_point = F.array(
            *(F.min_by(column, -F.log(uniform) / weight) for column in feature_cols)
        )
        candidates_df = _assign_clusters(points_df, assignment_cols, restarts).filter(
            weight > 0
        )
        for restart_id, centroid in (
            candidates_df.groupBy("restart").agg(sampled_point).collect()
        ):
            restarts[restart_id].append(centroid)
    return {
        restart_id: centroids for restart_id, centroids in restarts.items() if centroids
    }


def _lloyd_step(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    assignment_cols: dict[str, Column],
    restarts: Mapping[int, Centroids],
) -> dict[int, tuple[float, Centroids]]:
    """Run one Lloyd iteration and return each restart's pre-update mean squared distance and updated centroids."""
    means = F.array(*(F.round(F.avg(column), DECIMALS) for column in feature_cols))
    clusters = _assign_clusters(points_df, assignment_cols, restarts).groupBy(
        "restart", "centre"
    )
    stats_by_restart = defaultdict(list)
    for restart_id, _, *cluster_stats in clusters.agg(
        means, F.sum("distance"), F.count("*")
    ).collect():
        stats_by_restart[restart_id].append(cluster_stats)
    summaries = {
        restart_id: zip(*sorted(rows), strict=True)
        for restart_id, rows in stats_by_restart.items()
    }
    return {
        restart_id: (round(sum(distances) / sum(sizes), DECIMALS), list(centroids))
        for restart_id, (centroids, distances, sizes) in summaries.items()
    }
