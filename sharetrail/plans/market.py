"""Jobs for market and buyer analytics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sharetrail.analytics import buyers, legacy, shares, sketches
from sharetrail.operators.monthly import pivot_products
from sharetrail.plans.inputs import Inputs
from sharetrail.settings import DEFAULT_SETTINGS, PRODUCTS, FeatureSettings


def market_share_compat(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reproduce legacy market shares for reconciliation, including their inflated or null denominators."""
    inputs = Inputs(spark, data_dir)
    return legacy.market_share(inputs.sales, inputs.dictionary, settings)


def month_totals_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce legacy monthly totals, which are null whenever any product has no sales."""
    inputs = Inputs(spark, data_dir)
    return legacy.month_totals(inputs.sales, inputs.dictionary)


def share_reconciliation(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List each incorrect legacy market share with the correct value and the cause of the discrepancy."""
    inputs = Inputs(spark, data_dir)
    return legacy.compare_legacy_shares(
        inputs.sales, inputs.dictionary, settings.focus_product
    )


def pivot_product_sales(
    spark: SparkSession, data_dir: str, products: Sequence[str] = PRODUCTS
) -> DataFrame:
    """Pivot monthly units to one column per product, to highlight each product's missing months."""
    return pivot_products(Inputs(spark, data_dir).sales, products)


def resample_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample sparse sales to a dense monthly series per account and product."""
    return buyers.build_dense_monthly_sales(Inputs(spark, data_dir).sales)


def market_share_all_products(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the market share table for all products in one run."""
    return shares.compute_all_product_shares(Inputs(spark, data_dir).sales, settings)


def trailing_share_averages(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the trailing average of each account's market share, which differs from ``lagged_market_share``."""
    return shares.compute_share_averages(Inputs(spark, data_dir).sales, settings)


def own_purchase_share(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the focus product's share of wallet per account, to identify growth opportunities."""
    return shares.compute_share_of_wallet(Inputs(spark, data_dir).sales, settings)


def share_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each product's monthly market share change by new, returning, retained and lost buyers."""
    return shares.compute_share_bridge(Inputs(spark, data_dir).sales)


def product_share_trend(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Track each product's market share, trailing volume and year-over-year volume."""
    return shares.compute_product_trends(Inputs(spark, data_dir).sales, settings)


def area_market_share(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the focus product's share in each area with its overall share, to find strong and weak territories."""
    inputs = Inputs(spark, data_dir)
    return shares.compute_shares_by_area(
        inputs.sales, inputs.table("account_areas"), settings.focus_product
    )


def market_share_as_first_known(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each share as of month end with its final value, to show the impact of late-arriving records."""
    return shares.compare_initial_and_final_shares(
        Inputs(spark, data_dir).sales, settings.focus_product
    )


def top_accounts_by_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten accounts by market share for each product and month."""
    return shares.get_top_accounts(Inputs(spark, data_dir).sales)


def account_volume_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each product's buyers into deciles of equal annual volume, for targeting and concentration analysis."""
    return buyers.compute_volume_deciles(Inputs(spark, data_dir).sales)


def sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes in an account's monthly sales versus the prior six months, suggesting bulk orders or entry errors."""
    return buyers.detect_sales_spikes(Inputs(spark, data_dir).sales)


def buyer_cohort_retention(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly retention for account cohorts defined by their first purchase of the focus product."""
    return buyers.compute_cohort_retention(
        Inputs(spark, data_dir).sales, settings.focus_product
    )


def approx_buyer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's distinct buyers per month, per year and overall, without shuffling account IDs."""
    return sketches.estimate_distinct_buyers(Inputs(spark, data_dir).sales)


def approx_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the buyers' market shares for each product and month."""
    return sketches.estimate_share_quantiles(Inputs(spark, data_dir).sales)


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts with at least 0.1% of a product's sales records, without counting every account."""
    return sketches.find_heavy_hitter_accounts(Inputs(spark, data_dir).sales)
