"""Regressions of focus product sales on contacts."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharetrail.analytics.environment import allergy_rates, build_area_features
from sharetrail.functions.numbers import clipped_log1p
from sharetrail.operators.arranging import stack
from sharetrail.operators.monthly import monthly_events
from sharetrail.operators.regression import fit_least_squares
from sharetrail.runtime import create_small_dataframe
from sharetrail.settings import require_positive

# Weighted contact sums with a range below this threshold differ only by floating-point noise.
MIN_CONTACT_SPAN = 1e-9


def fit_account_slopes(features: DataFrame, min_months: int = 6) -> DataFrame:
    """Fit a least-squares line of focus units on weighted contacts per account; null if its contacts are constant."""
    x = F.col("lagged_weighted_sum_events")
    y = F.col("unit_sales")
    contacts_vary = F.max(x) - F.min(x) >= MIN_CONTACT_SPAN
    sales_vary = F.max(y) > F.min(y)
    slope = F.when(
        contacts_vary,
        F.when(sales_vary, F.try_divide(F.covar_pop(x, y), F.var_pop(x))).otherwise(
            0.0
        ),
    )
    r_squared = F.try_divide(F.pow(F.covar_pop(x, y), 2), F.var_pop(x) * F.var_pop(y))
    return (
        features.filter(x.isNotNull())
        .groupBy("acct_id")
        .agg(
            F.count("*").alias("month_count"),
            slope.alias("slope"),
            (F.avg(y) - slope * F.avg(x)).alias("intercept"),
            F.when(contacts_vary & sales_vary, r_squared).alias("r_squared"),
        )
        .filter(F.col("month_count") >= min_months)
    )


def with_contact_lags(features: DataFrame, months: int) -> tuple[DataFrame, list[str]]:
    """Add log contacts at lags 0 to ``months - 1``. Return the DataFrame and the new column names in lag order."""
    require_positive("months", months)
    account_window = Window.partitionBy("acct_id").orderBy("date")
    lags = {
        f"contacts_{lag}": F.lag(clipped_log1p("sum_events"), lag).over(account_window)
        for lag in range(months)
    }
    return features.withColumns(lags), list(lags)


def build_context_features(
    monthly_totals: DataFrame,
    competitor_events: DataFrame,
    areas: DataFrame,
    conditions: DataFrame,
    *,
    by_account: bool = False,
) -> DataFrame:
    """Extend :func:`~sharetrail.analytics.environment.build_area_features` with log-transformed ``rival_events``."""
    combined_df = stack(
        [monthly_totals, monthly_events(competitor_events, name="rival_events")]
    )
    features = build_area_features(
        combined_df, areas, conditions, by_account=by_account
    )
    return features.withColumn("rival_events", clipped_log1p("rival_events"))


def event_weights(features: DataFrame, months: int = 3) -> DataFrame:
    """Regress log sales on lagged log contacts, returning the coefficients and weights normalised to sum to 1."""
    lagged_df, terms = with_contact_lags(features, months)
    fit = fit_least_squares(
        lagged_df.withColumn("sales", clipped_log1p("unit_sales")), "sales", terms
    )
    total = fit.coefficients.sum()
    sums_to_zero = abs(total) <= 1e-12 * np.abs(fit.coefficients).sum()
    rows = [
        (lag, coefficient, None if sums_to_zero else coefficient / total, fit.row_count)
        for lag, coefficient in enumerate(fit.coefficients)
    ]
    schema = "months_back int, coefficient double, weight double, row_count bigint"
    return create_small_dataframe(
        features.sparkSession, rows if fit.unique else [], schema
    )


def fit_demand_regression(
    monthly_totals: DataFrame,
    competitor_events: DataFrame,
    areas: DataFrame,
    surveys: DataFrame,
) -> DataFrame:
    """Regress log sales on own and competitor log contacts and the allergy rate, using months that have a rate."""
    features = build_context_features(
        monthly_totals, competitor_events, areas, allergy_rates(surveys)
    ).filter("allergy_rate IS NOT NULL")
    features = features.withColumns(
        {
            "sales": clipped_log1p("unit_sales"),
            "own_events": clipped_log1p("sum_events"),
        }
    )
    fit = fit_least_squares(
        features, "sales", ["own_events", "rival_events", "allergy_rate"]
    )
    estimates = [("constant", fit.constant, fit.constant_std_error)]
    estimates += zip(fit.terms, fit.coefficients, fit.std_errors, strict=True)
    is_estimable = fit.unique and fit.row_count > len(estimates)
    return create_small_dataframe(
        monthly_totals.sparkSession,
        [(*estimate, fit.row_count) for estimate in estimates if is_estimable],
        "term string, coefficient double, std_error double, row_count bigint",
    )
