"""Jobs that explore the feature table for relationships between contacts and sales."""

from pyspark.sql import DataFrame, SparkSession

from sharetrail.analytics import correlations, environment, matching, panels
from sharetrail.plans.inputs import Inputs
from sharetrail.settings import DEFAULT_SETTINGS, FeatureSettings


def feature_window_sweep(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the trailing features for windows of two, three and six months in one run, for comparison."""
    inputs = Inputs(spark, data_dir)
    return panels.sweep_window_settings(
        inputs.sales, inputs.events, focus_product=settings.focus_product
    )


def account_panel_sample(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a deterministic 10% sample of accounts, each with its full feature series, for exploratory analysis."""
    return panels.sample_accounts(Inputs(spark, data_dir).features(settings))


def account_drilldown(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    account: str | None = None,
) -> DataFrame:
    """Look up one account's full market share and contact history, including months that the feature table omits.

    ``account`` defaults to the largest buyer of the focus product that was not contacted in the latest sales month.
    """
    inputs = Inputs(spark, data_dir)
    if account is None:
        account = panels.find_largest_uncontacted_buyer(
            inputs.sales, inputs.events, settings.focus_product
        )
    return panels.get_account_history(inputs.sales, inputs.events, account, settings)


def matched_control_study(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare newly contacted accounts with uncontacted ones matched on area and size, to control for seasonality."""
    inputs = Inputs(spark, data_dir)
    return matching.match_controls(
        inputs.sales,
        inputs.events,
        inputs.table("account_areas"),
        settings.focus_product,
    )


def allergy_weather_features(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Enrich the feature table with the local allergy rate, and with weather as a proxy where no rate was measured."""
    inputs = Inputs(spark, data_dir)
    environment_tables = map(
        inputs.table, ("account_areas", "allergy_surveys", "weather_reports")
    )
    return environment.with_local_conditions(inputs.sums(settings), *environment_tables)


def contact_sales_correlation(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Correlate each CRM measure with each sales measure. This is the feature table's primary use case."""
    return correlations.compute_pearson_correlations(
        Inputs(spark, data_dir).features(settings)
    )


def contact_sales_rank_correlation(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute Spearman correlations of contacts and sales, per year and overall, so large accounts cannot dominate."""
    return correlations.compute_spearman_correlations(
        Inputs(spark, data_dir).features(settings)
    )


def contact_lag_correlation(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute within-account lagged correlations to show by how many months contacts lead or lag sales."""
    return correlations.compute_lag_correlations(
        Inputs(spark, data_dir).features(settings)
    )


def contact_frequency_response(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the response curve: focus product sales by the number of contacts in the trailing window."""
    return correlations.compute_response_curve(
        Inputs(spark, data_dir).features(settings), settings.events_window
    )


def contact_gap_bootstrap(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the purchase rate lift in months with a contact, and its uncertainty."""
    return correlations.estimate_purchase_rate_lift(
        Inputs(spark, data_dir).features(settings)
    )
