"""Jobs that read their tables as streams, process all available data, and return the stored table.

``store_dir`` persists the table and the stream offsets, so that the next run reads only new files; without it they last
only as long as the application. ``files_per_batch`` limits the micro-batch size. To update a table continuously, call
the functions in :mod:`sharetrail.streaming` with a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from sharetrail.incremental.history import as_initial_load
from sharetrail.operators.arranging import stack
from sharetrail.plans.inputs import Inputs
from sharetrail.settings import DEFAULT_SETTINGS, FeatureSettings
from sharetrail.sources.store import Store
from sharetrail.streaming import accounts, sales


def stream_load_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest sales files as they arrive, keeping the clean sales of each file's latest well-formed version."""
    inputs = Inputs(spark, data_dir, files_per_batch)
    deliveries = stack(
        [
            as_initial_load(inputs.stream("sales_files")),
            inputs.stream("sales_refreshes"),
        ]
    )
    return sales.live_sales(
        deliveries, inputs.dictionary, Store(spark, store_dir)
    ).finish()


def stream_month_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each product's monthly units and the market totals from the sales stream."""
    inputs = Inputs(spark, data_dir, files_per_batch)
    return sales.live_month_totals(
        inputs.stream("sale_records"), inputs.dictionary, Store(spark, store_dir)
    ).finish()


def stream_sales_feed_health(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor the daily data quality of the sales feed: unknown names, missing values and late-arriving records."""
    inputs = Inputs(spark, data_dir, files_per_batch)
    return sales.live_feed_health(
        inputs.stream("sale_records"), inputs.dictionary, Store(spark, store_dir)
    ).finish()


def stream_market_share(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update the market share table from the sales stream, restating past months for late-arriving sales."""
    inputs = Inputs(spark, data_dir, files_per_batch)
    store = Store(spark, store_dir)
    return accounts.live_market_share(
        inputs.stream("sale_records"), inputs.dictionary, store, settings
    ).finish()


def stream_crm_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update each account's monthly contact counts and their trailing aggregates from the event stream."""
    inputs = Inputs(spark, data_dir, files_per_batch)
    store = Store(spark, store_dir)
    return accounts.live_crm_activity(
        inputs.stream("crm_events"), store, settings
    ).finish()


def stream_account_features(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update the feature table from the sales and event streams, even if one lags behind the other."""
    inputs = Inputs(spark, data_dir, files_per_batch)
    store = Store(spark, store_dir)
    streams = inputs.stream("sale_records"), inputs.stream("crm_events")
    return accounts.live_account_features(
        *streams, inputs.dictionary, store, settings
    ).finish()


def stream_contact_followups(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Join the contact and sales streams to find an account's focus product purchases within 30 days of a contact."""
    inputs = Inputs(spark, data_dir, files_per_batch)
    store = Store(spark, store_dir)
    streams = inputs.stream("sale_records"), inputs.stream("crm_events")
    return accounts.live_contact_followups(
        *streams, inputs.dictionary, store, settings.focus_product
    ).finish()
