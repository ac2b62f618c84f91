"""Regression models that scan the training data in Spark and return predictions as native column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrail.functions.numbers import sum_columns, varies
from sharetrail.runtime import checkpoint_dataframe

# Terms are treated as collinear if their correlation matrix has an eigenvalue this small relative to its largest.
RANK_TOLERANCE = 1e-11

# Partial sums are merged in nondeterministic order. Rounding off the affected digits keeps scores reproducible.
STABLE_DIGITS = 6


def round_to_stable_digits(value: float) -> float:
    """Round a fitted value to ``STABLE_DIGITS`` significant digits to remove run-to-run floating-point noise."""
    return float(f"{value:.{STABLE_DIGITS}g}")


@dataclass(frozen=True)
class LinearFit:
    """A least-squares fit with an intercept. Arrays follow the order of ``terms``.

    If the fit is not ``unique``, the coefficients are the minimum-norm solution and the standard errors are invalid.
    """

    terms: Sequence[str]
    row_count: int
    unique: bool
    coefficients: np.ndarray
    std_errors: np.ndarray
    constant: float
    constant_std_error: float

    def predict(self) -> Column:
        """Return a column expression for the fitted value."""
        return _linear_predictor(self.terms, self.coefficients, self.constant)


def fit_least_squares(
    df: DataFrame, target_col: str, terms: Sequence[str]
) -> LinearFit:
    """Regress ``target_col`` on ``terms`` with an intercept, ignoring rows with a null in any of these columns.

    A single aggregation computes the means and covariances, which are more numerically stable than raw sums of squares.
    The normal equations then have one row per term, regardless of the input size.
    """
    columns = [*terms, target_col]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    moments = (
        df.dropna(subset=columns)
        .agg(
            F.count("*").alias("row_count"),
            F.array(*map(F.avg, columns)).alias("means"),
            F.array(*map(varies, columns)).alias("varying"),
            F.array(*(F.covar_pop(columns[i], columns[j]) for i, j in pairs)).alias(
                "covariances"
            ),
        )
        .first()
    )
    means = np.array([mean or 0.0 for mean in moments.means])
    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, moments.covariances, strict=True):
        if moments.varying[i] and moments.varying[j]:
            covariance[i, j] = covariance[j, i] = value
    return _solve_least_squares(terms, moments.row_count, means, covariance)


def _solve_least_squares(
    terms: Sequence[str], row_count: int, means: np.ndarray, covariance: np.ndarray
) -> LinearFit:
    std_devs = np.sqrt(np.diag(covariance)[:-1])
    scale = np.outer(*[np.where(std_devs > 0, std_devs, 1.0)] * 2)
    correlations = covariance[:-1, :-1] / scale
    inverse = np.linalg.pinv(correlations, rtol=RANK_TOLERANCE, hermitian=True) / scale
    coefficients = inverse @ covariance[:-1, -1]
    residual_variance = max(
        covariance[-1, -1] - coefficients @ covariance[:-1, -1], 0.0
    )
    degrees_of_freedom = row_count - len(terms) - 1
    variance_factor = (
        residual_variance / degrees_of_freedom if degrees_of_freedom > 0 else np.nan
    )
    return LinearFit(
        terms=terms,
        row_count=row_count,
        unique=bool(
            np.linalg.matrix_rank(correlations, rtol=RANK_TOLERANCE, hermitian=True)
            == len(terms)
        ),
        coefficients=coefficients,
        std_errors=np.sqrt(variance_factor * np.abs(np.diag(inverse))),
        constant=float(means[-1] - coefficients @ means[:-1]),
        constant_std_error=float(
            np.sqrt(variance_factor * (1 + means[:-1] @ inverse @ means[:-1]))
        ),
    )


def logistic_probability(
    df: DataFrame, label_col: str, terms: Sequence[str], reg_param: float = 1e-3
) -> Column:
    """Fit a logistic regression on a boolean ``label_col`` and return the predicted probability as an expression.

    Identical rows are aggregated into one weighted row before training. Unless both classes are present, no model is
    fitted and every row gets the Laplace-smoothed positive rate.
    """
    weighted_df = checkpoint_dataframe(
        df.groupBy(F.col(label_col).cast("double").alias("label"), *terms).count()
    )
    row_count, positive_count = (
        weighted_df.agg(F.sum("count"), F.sum(F.col("count") * F.col("label")))
        .fillna(0)
        .first()
    )
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="count", regParam=reg_param
    )
    model = estimator.fit(
        weighted_df.withColumn("features", array_to_vector(F.array(*terms)))
    )
    return 1 / (
        1 + F.exp(-_linear_predictor(terms, model.coefficients, model.intercept))
    )


def _linear_predictor(
    terms: Sequence[str], coefficients: Sequence[float], intercept: float
) -> Column:
    weighted_terms = (
        F.col(term) * round_to_stable_digits(coefficient)
        for term, coefficient in zip(terms, coefficients, strict=True)
    )
    return sum_columns(weighted_terms) + round_to_stable_digits(intercept)
