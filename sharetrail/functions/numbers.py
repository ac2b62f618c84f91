"""Numeric column expressions with the null handling required by the reports."""

import json
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(values: list, sql_type: str) -> Column:
    """Build a single literal from a list, avoiding the JVM call and plan node that ``lit`` needs per element."""
    return F.from_json(F.lit(json.dumps(values)), sql_type)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column with nulls treated as 0, so that an all-null group returns 0."""
    return F.sum(zero_if_null(value))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Add one or more columns from left to right. The result is null if any input is null."""
    return reduce(add, columns)


def clipped_log1p(count: Column | str) -> Column:
    """Return ln(1 + count), clipping negative counts to 0. The log keeps very large accounts from dominating a fit."""
    return F.log1p(F.greatest(count, F.lit(0)))


def varies(value: Column | str) -> Column:
    """Return an aggregate that checks whether the values differ by more than a floating-point tolerance."""
    min_value, max_value = F.min(value), F.max(value)
    return (
        max_value - min_value > F.greatest(F.abs(min_value), F.abs(max_value)) * 1e-13
    )


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation, or null if either column is constant. Both must be null in the same rows.

    On a constant column, Spark's ``corr`` raises in ANSI mode, or returns noise if merging partial aggregates leaves a
    tiny variance.
    """
    return F.when(
        varies(x) & varies(y),
        F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y))),
    )
