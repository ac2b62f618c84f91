"""Regress sales on contacts with account and month fixed effects, in a single pass over the rows.

Alternately demeaning by account and by month needs many passes on an unbalanced panel. By the Frisch-Waugh-Lovell
theorem it is enough to demean by account once and then solve for the month effects. Each account covers one contiguous
span of months, so the normal equations follow from the number of accounts per span and one sum per month. They are
solved with matrix-free conjugate gradients: the spans stay in Spark, where each needs two prefix-sum lookups, and the
driver holds only a few values per month.
"""

import warnings

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharetrail.errors import ConvergenceWarning
from sharetrail.functions.dates import month_index
from sharetrail.functions.numbers import constant, clipped_log1p
from sharetrail.runtime import checkpoint_dataframe, create_small_dataframe

SCHEMA = "slope double, row_count bigint, account_count bigint, month_count bigint"
# Convergence threshold for the squared error, relative to the variation in contacts.
TOLERANCE = 1e-22


def fit_two_way_slope(features: DataFrame) -> DataFrame:
    """Return one row with the slope of log sales on log weighted contacts; null if fixed effects absorb contacts."""
    summary = checkpoint_dataframe(_aggregate_deviations(features))
    month_stats = (
        summary.where("month IS NOT NULL").toArrow().to_pandas().sort_values("month")
    )
    slope = (
        _estimate_slope(summary.where("month IS NULL"), month_stats)
        if len(month_stats)
        else None
    )
    counts = (
        int(month_stats["rows"].sum()),
        int(month_stats["accounts"].sum()),
        len(month_stats),
    )
    return create_small_dataframe(features.sparkSession, [(slope, *counts)], SCHEMA)


def _aggregate_deviations(features: DataFrame) -> DataFrame:
    """Sum the deviations from account means by month span and by month. Accounts are counted in their first month."""
    panel = features.where("lagged_weighted_sum_events IS NOT NULL").select(
        "acct_id",
        month_index("date").alias("month"),
        clipped_log1p("lagged_weighted_sum_events").alias("x"),
        clipped_log1p("unit_sales").alias("y"),
    )
    account_window = Window.partitionBy("acct_id")
    x = F.col("x")
    y = F.col("y")
    deviations = panel.select(
        "month",
        F.min("month").over(account_window).alias("first"),
        F.max("month").over(account_window).alias("last"),
        (x - F.avg(x).over(account_window)).alias("x"),
        (y - F.avg(y).over(account_window)).alias("y"),
    )
    sum_terms = {"x": x, "y": y, "xx": x * x, "xy": x * y}
    return deviations.groupingSets(
        [["first", "last"], ["month"]], "first", "last", "month"
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("month") == F.col("first")).alias("accounts"),
        *(F.sum(value).alias(name) for name, value in sum_terms.items()),
    )


def _estimate_slope(spans: DataFrame, month_stats: pd.DataFrame) -> float | None:
    variation = month_stats["xx"].sum()
    noise_floor = 1e-24 * month_stats["rows"].sum()
    month_effects = _solve_month_effects(
        spans, month_stats, max(TOLERANCE * variation, noise_floor)
    )
    residual_variation = variation - month_effects @ month_stats["x"]
    if residual_variation <= 1e-11 * variation + noise_floor:
        return None
    return float(
        (month_stats["xy"].sum() - month_effects @ month_stats["y"])
        / residual_variation
    )


def _solve_month_effects(
    spans: DataFrame, month_stats: pd.DataFrame, tolerance: float
) -> np.ndarray:
    """Solve by conjugate gradients, preconditioned by row count so that large months do not dominate small ones."""
    row_counts = month_stats["rows"].to_numpy()
    residual = month_stats["x"].to_numpy()
    effects = np.zeros(len(month_stats))
    direction = residual / row_counts
    error = residual @ direction
    # In exact arithmetic, one iteration per month is enough.
    for _ in range(2 * len(month_stats) + 10):
        if error <= tolerance:
            return effects
        matvec = row_counts * direction - _sum_account_means(
            spans, month_stats["month"].to_numpy(), direction
        )
        step = error / (direction @ matvec)
        effects = effects + step * direction
        residual = residual - step * matvec
        error, previous_error = residual @ (residual / row_counts), error
        direction = residual / row_counts + error / previous_error * direction
    warnings.warn(
        "the month constants did not converge", ConvergenceWarning, stacklevel=2
    )
    return effects


def _sum_account_means(
    spans: DataFrame, months: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """For each month, sum the per-account means of the monthly ``values`` over the accounts that cover it."""
    offsets = months - months[0]
    dense_values = np.zeros(months[-1] - months[0] + 2)
    dense_values[offsets + 1] = values
    prefix_sums = constant(np.cumsum(dense_values).tolist(), "array<double>")
    start = F.col("first") - int(months[0])
    stop = F.col("last") - int(months[0]) + 1
    means = (
        F.col("accounts") * (prefix_sums[stop] - prefix_sums[start]) / (stop - start)
    )
    intervals = spans.select(
        start.alias("start"), stop.alias("stop"), means.alias("means")
    )
    deltas = (
        intervals.selectExpr("stack(2, start, means, stop, -means) AS (place, step)")
        .groupBy("place")
        .sum("step")
    )
    return np.cumsum(
        np.bincount(*deltas.toArrow().columns, minlength=len(dense_values))
    )[offsets]
