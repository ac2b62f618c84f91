"""Jobs that fit a model and return its estimates or predictions."""

from pyspark.sql import DataFrame, SparkSession

from sharetrail.models import (
    allergy,
    effects,
    fixed_effects,
    forecast,
    propensity,
    segments,
    switching,
    uplift,
)
from sharetrail.plans.inputs import Inputs
from sharetrail.settings import DEFAULT_SETTINGS, FeatureSettings


def contact_effect_two_way(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the association between contacts and sales, controlling for account and month fixed effects."""
    return fixed_effects.fit_two_way_slope(Inputs(spark, data_dir).features(settings))


def learn_event_weights(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Learn the monthly contact weights from the data, to replace the manually configured ones."""
    return effects.event_weights(
        Inputs(spark, data_dir).features(settings), len(settings.event_weights)
    )


def account_contact_slopes(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Regress focus product units on weighted contacts per account, to find the most responsive accounts."""
    return effects.fit_account_slopes(Inputs(spark, data_dir).features(settings))


def demand_factor_regression(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Regress focus product sales on own contacts, competitor contacts and the local allergy rate."""
    inputs = Inputs(spark, data_dir)
    area_tables = map(inputs.table, ("account_areas", "allergy_surveys"))
    return effects.fit_demand_regression(
        inputs.sums(settings), inputs.rival_events, *area_tables
    )


def contact_uplift(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each account's uplift in focus units per extra contact, controlling for competitors and seasonality."""
    inputs = Inputs(spark, data_dir)
    allergy_levels = uplift.estimate_allergy_levels(
        inputs.table("allergy_surveys"), inputs.table("weather_reports")
    )
    return uplift.estimate_uplift(
        inputs.sums(settings),
        inputs.rival_events,
        inputs.table("account_areas"),
        allergy_levels,
    )


def allergy_from_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict allergy rates from weather data, to impute values for areas and months without measurements."""
    inputs = Inputs(spark, data_dir)
    return allergy.predict_rates(
        inputs.table("allergy_surveys"), inputs.table("weather_reports")
    )


def purchase_propensity(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each account's propensity to buy the focus product in the following month, for the latest six months."""
    inputs = Inputs(spark, data_dir)
    return propensity.score_accounts(
        inputs.sales, inputs.events, settings.focus_product
    )


def forecast_account_units(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each account's focus product units three months ahead, backtested against a trailing mean baseline."""
    return forecast.backtest_units(
        Inputs(spark, data_dir).sales, settings.focus_product
    )


def account_segments(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster accounts into five segments by volume, purchase regularity and contact intensity."""
    return segments.segment_accounts(Inputs(spark, data_dir).features(settings))


def long_run_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly transitions in each account's primary product, and project the product mix five years ahead."""
    return switching.project_mix(Inputs(spark, data_dir).sales)
