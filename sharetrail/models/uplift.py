"""Estimate the incremental focus product units from one additional contact with an account.

Large accounts are contacted more and buy more, and both contacts and sales rise in the allergy season, so a naive
comparison would attribute baseline sales to contacts. The model therefore

1. normalises an account's units by its own mean and uses only within-account variation;
2. controls for competitor contacts, the local allergy level and total market size;
3. allows a contact to affect the current and following months, with diminishing returns;
4. shrinks each account's response towards the pooled estimate, depending on its own evidence (empirical Bayes).

The estimate is causal only if there are no other confounders of an account's contacts and sales.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharetrail.analytics.environment import AREA_MONTH_KEYS, allergy_rates
from sharetrail.functions.numbers import sum_columns, clipped_log1p, zero_if_null
from sharetrail.models.allergy import predict_rates
from sharetrail.models.effects import build_context_features, with_contact_lags
from sharetrail.operators.regression import (
    LinearFit,
    fit_least_squares,
    round_to_stable_digits,
)
from sharetrail.runtime import checkpoint_dataframe

TERMS = ["pressure", "rival_events", "allergy_level", "market_level"]
# Accounts with fewer months have too little data for an individual response and use the pooled estimate.
MIN_OWN_MONTHS = 6


def estimate_allergy_levels(
    surveys: DataFrame, weather_reports: DataFrame
) -> DataFrame:
    """Return each area's monthly ``allergy_level``: the measured rate, falling back to the weather-based prediction."""
    predicted_rates = predict_rates(surveys, weather_reports, held_out_months=0).select(
        *AREA_MONTH_KEYS, "predicted_rate"
    )
    rates = allergy_rates(surveys).join(predicted_rates, AREA_MONTH_KEYS, "full")
    return rates.select(
        *AREA_MONTH_KEYS,
        F.coalesce("allergy_rate", "predicted_rate").alias("allergy_level"),
    )


def estimate_uplift(
    monthly_totals: DataFrame,
    competitor_events: DataFrame,
    areas: DataFrame,
    allergy_levels: DataFrame,
    effect_months: int = 3,
) -> DataFrame:
    """Return one row per account in the feature table, with the expected ``uplift`` in units from one more contact.

    ``response`` is the relative change in units per unit increase in ln(1 + contacts). ``own_weight``, from 0 to 1, is
    the weight given to the account's own estimate rather than the pooled one.

    Args:
        monthly_totals: The monthly aggregates used to build the feature table.
        competitor_events: Cleaned competitor events.
        areas: The area of each account.
        allergy_levels: The result of :func:`estimate_allergy_levels`.
        effect_months: The number of months a contact can affect, including the month it occurs in.
    """
    features = build_context_features(
        monthly_totals, competitor_events, areas, allergy_levels, by_account=True
    )
    lagged_df, lag_columns = with_contact_lags(features, effect_months)
    features = lagged_df.withColumn(
        "pressure", sum_columns(map(F.col, lag_columns)) / effect_months
    )
    panel = checkpoint_dataframe(_demean_by_account(features))
    pooled_fit = fit_least_squares(panel, "relative_units", TERMS)
    account_stats = checkpoint_dataframe(
        _aggregate_account_residuals(panel, pooled_fit)
    )
    credibility = _credibility_weight(account_stats)
    slope_deviation = zero_if_null(F.try_divide("agreement", "information"))
    response = (
        round_to_stable_digits(pooled_fit.coefficients[0])
        + credibility * slope_deviation
    )
    return account_stats.select(
        "acct_id",
        "month_count",
        "mean_unit_sales",
        "mean_events",
        response.alias("response"),
        credibility.alias("own_weight"),
        (response * F.col("contact_step") * F.col("mean_unit_sales")).alias("uplift"),
    )


def _demean_by_account(df: DataFrame) -> DataFrame:
    """Subtract the account mean from each term. ``relative_units`` is null for months that cannot be fitted."""
    account_window = Window.partitionBy("acct_id")
    is_usable = F.col("pressure").isNotNull() & (F.col("all_product_unit_sales") > 0)
    df = df.withColumns(
        {
            "units": F.greatest("unit_sales", F.lit(0)),
            "market_level": clipped_log1p("all_product_unit_sales"),
        }
    )
    masked_columns = {
        name: F.when(is_usable, F.col(name)) for name in ("units", *TERMS)
    }
    units = masked_columns.pop("units")
    return df.select(
        "acct_id",
        "units",
        "sum_events",
        (F.try_divide(units, F.avg(units).over(account_window)) - 1).alias(
            "relative_units"
        ),
        *(
            zero_if_null(value - F.avg(value).over(account_window)).alias(name)
            for name, value in masked_columns.items()
        ),
    )


def _aggregate_account_residuals(panel: DataFrame, pooled_fit: LinearFit) -> DataFrame:
    """Compute per-account sufficient statistics for regressing the pooled residuals on the account's contacts."""
    residual = F.col("relative_units") - pooled_fit.predict()
    pressure = F.when(residual.isNotNull(), F.col("pressure"))
    sum_squares = F.sum(pressure * pressure)
    is_estimable = (F.count(residual) >= MIN_OWN_MONTHS) & (sum_squares > 1e-9)
    return panel.groupBy("acct_id").agg(
        F.count("*").alias("month_count"),
        F.avg("units").alias("mean_unit_sales"),
        F.avg("sum_events").alias("mean_events"),
        F.avg(
            clipped_log1p(F.col("sum_events") + 1) - clipped_log1p("sum_events")
        ).alias("contact_step"),
        F.when(is_estimable, sum_squares).alias("information"),
        F.when(is_estimable, F.sum(pressure * residual)).alias("agreement"),
        F.when(is_estimable, F.var_samp(residual)).alias("noise"),
    )


def _credibility_weight(account_stats: DataFrame) -> Column:
    """Return the weight of an account's own slope, using a method-of-moments estimate of between-account variance."""
    sum_squares = F.col("information")
    sum_products = F.col("agreement")
    residual_variance = F.col("noise")
    excess_variance = F.try_divide(
        F.sum(sum_products * sum_products - sum_squares * residual_variance),
        F.sum(sum_squares * sum_squares),
    )
    slope_variance = round_to_stable_digits(
        max(account_stats.agg(excess_variance).first()[0] or 0.0, 0.0)
    )
    return zero_if_null(
        F.try_divide(
            slope_variance * sum_squares,
            slope_variance * sum_squares + residual_variance,
        )
    )
