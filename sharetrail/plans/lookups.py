"""Jobs that look up a single product or account in the clustered sales table without a full scan.

``store_dir`` is the location of the sales store; see :mod:`sharetrail.sources.clustered`. Lookups use the stored data
without refreshing it, and populate the store only if it is empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrail.plans.inputs import Inputs
from sharetrail.settings import DEFAULT_SETTINGS, FeatureSettings
from sharetrail.sources.clustered import ClusteredSales
from sharetrail.sources.store import Store


def clustered_focus_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rewrite the cleaned direct sales, clustered by product and account, and return the focus product's sales."""
    clustered_sales = ClusteredSales(Store(spark, store_dir))
    clustered_sales.write(Inputs(spark, data_dir).sales)
    return clustered_sales.lookup(settings.focus_product)


def account_sales_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    account: str | None = None,
) -> DataFrame:
    """Return all sales for an account, defaulting to the most frequent buyer of the focus product."""
    clustered_sales = _ensure_clustered_sales(spark, data_dir, store_dir)
    return clustered_sales.lookup(
        account=(
            _get_top_buyer(clustered_sales, DEFAULT_SETTINGS)
            if account is None
            else account
        )
    )


def account_share_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    account: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute an account's market share series, defaulting to the most frequent buyer of the focus product."""
    clustered_sales = _ensure_clustered_sales(spark, data_dir, store_dir)
    return clustered_sales.market_share(
        _get_top_buyer(clustered_sales, settings) if account is None else account,
        settings,
    )


def _ensure_clustered_sales(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> ClusteredSales:
    clustered_sales = ClusteredSales(Store(spark, store_dir))
    if not clustered_sales.store.latest().version:
        clustered_sales.write(Inputs(spark, data_dir).sales)
    return clustered_sales


def _get_top_buyer(clustered_sales: ClusteredSales, settings: FeatureSettings) -> str:
    """Return the ID of the focus product's most frequent buyer (lowest ID on ties), or an empty string if none."""
    counts_df = (
        clustered_sales.lookup(settings.focus_product)
        .dropna(subset="acct_id")
        .groupBy("acct_id")
        .count()
    )
    return (counts_df.orderBy(F.desc("count"), "acct_id").first() or [""])[0]
