"""Jobs that update stored tables incrementally instead of rebuilding them.

``store_dir`` persists the tables between runs; without it they last only as long as the application. Rerunning a job
on the same store, including after an interruption, ingests only data that the store has not yet processed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrail.analytics.spellings import revise_dictionary, compute_revision_impact
from sharetrail.functions.dates import month_index
from sharetrail.incremental.closing import FileStateHistory
from sharetrail.incremental.corrections import MonthlyUnits
from sharetrail.incremental.history import SalesHistory, as_initial_load
from sharetrail.incremental.tables import MaintainedAccountTable
from sharetrail.incremental.versions import UnitVersions
from sharetrail.operators.arranging import stack
from sharetrail.operators.features import ACCOUNT_FEATURES, account_sums
from sharetrail.operators.monthly import combine_sums, focus_and_rest, monthly_events
from sharetrail.operators.products import ProductDictionary
from sharetrail.plans.inputs import Inputs
from sharetrail.runtime import checkpoint_dataframe
from sharetrail.settings import DEFAULT_SETTINGS, FeatureSettings
from sharetrail.sources.store import Store


def sales_history_reload(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Maintain a sales history, reading past months' files once and reloading only current and new files."""
    return _reload_sales_history(spark, data_dir, store_dir).sales()


def delivery_outcomes(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Report the outcome of :func:`sales_history_reload` for each depot file, with the reason for any it ignored."""
    return _reload_sales_history(spark, data_dir, store_dir).deliveries()


def sales_corrections_merge(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Merge redelivered files of any month into the stored monthly units, and report every key that changed."""
    inputs = Inputs(spark, data_dir)
    units = MonthlyUnits(Store(spark, store_dir), inputs.dictionary)
    if not units.store.latest().version:
        units.merge(as_initial_load(inputs.files("sales_files")))
    return units.merge(inputs.files("sales_refreshes"))


def sales_version_history(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Track every version of each account's monthly units, with the range of deliveries for which it was valid."""
    return _update_unit_versions(spark, data_dir, store_dir).rows()


def sales_as_of_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    delivery: int | None = None
) -> DataFrame:
    """Reconstruct the monthly units as of a delivery from the version history; by default, before the first one."""
    return _update_unit_versions(spark, data_dir, store_dir).as_of(delivery)


def rolling_month_close(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Reload the sales folder month by month, loading only new or changed files and closing each after its month."""
    inputs = Inputs(spark, data_dir)
    history = FileStateHistory(Store(spark, store_dir), inputs.dictionary)
    if not history.store.latest().version:
        history.load_folder(inputs.files("sales_files"))
    history.take(inputs.files("sales_refreshes"))
    return history.states()


def alias_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    dictionary: ProductDictionary | None = None
) -> DataFrame:
    """Backfill the stored history after a dictionary change, and report the sales recovered or reassigned.

    An empty store is first initialised with the data folder's dictionary. The revised ``dictionary`` defaults to that
    one with all suggestions for the stored unknown names accepted; the last entry for a spelling takes precedence.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir)
    original = MonthlyUnits(store, inputs.dictionary)
    if not store.latest().version:
        original.merge(as_initial_load(inputs.files("sales_files")))
    revised = MonthlyUnits(
        store,
        dictionary
        or revise_dictionary(original.history.typed_records(), inputs.dictionary),
    )
    revised.follow_dictionary()
    return compute_revision_impact(revised.history.typed_records(), inputs.dictionary)


def account_features_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Close a month by upserting its data and any late-arriving sales into the stored feature table.

    The cutoff is the start of the latest month that has a sale. An empty store is initialised with the data recorded
    before the cutoff, and the remaining records are then merged in as an increment. A store populated by an earlier run
    is reconciled with the source tables. Either way the result equals a full rebuild, only changed rows are written,
    and ``change_type`` records how each row changed.
    """
    inputs = Inputs(spark, data_dir)
    table = MaintainedAccountTable(Store(spark, store_dir), ACCOUNT_FEATURES, settings)
    if table.store.latest().version:
        table.reconcile(
            account_sums(inputs.sales, inputs.events, settings.focus_product)
        )
    else:
        before_cutoff, after_cutoff = _split_at_cutoff(
            inputs.sales, inputs.events, settings.focus_product
        )
        table.merge(before_cutoff, "before_cut_off")
        table.merge(after_cutoff, "after_cut_off")
    return table.rows_with_changes()


def _split_at_cutoff(
    sales: DataFrame, events: DataFrame, focus_product: str
) -> tuple[DataFrame, DataFrame]:
    """Return monthly sums for data recorded before the latest sales month, and for the rest, from a single scan."""
    recorded_month = month_index(F.coalesce(F.to_date("created_at"), "date")).alias(
        "recorded"
    )
    units = focus_and_rest(sales, focus_product, recorded_month)
    sums = checkpoint_dataframe(
        stack([units, monthly_events(events).withColumn("recorded", F.col("month"))])
    )
    cutoff = sums.filter("unit_sales IS NOT NULL").agg(F.max("month")).first()[0]
    is_before = F.lit(False) if cutoff is None else F.col("recorded") < cutoff
    return combine_sums(sums.filter(is_before).drop("recorded")), combine_sums(
        sums.filter(~is_before).drop("recorded")
    )


def _update_unit_versions(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> UnitVersions:
    inputs = Inputs(spark, data_dir)
    versions = UnitVersions(Store(spark, store_dir), inputs.dictionary)
    if not versions.store.latest().version:
        versions.load_folder(inputs.files("sales_files"))
    versions.extend(inputs.files("sales_refreshes"))
    return versions


def _reload_sales_history(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> SalesHistory:
    inputs = Inputs(spark, data_dir)
    history = SalesHistory(Store(spark, store_dir), inputs.dictionary)
    if not history.store.latest().version:
        history.ingest(as_initial_load(inputs.files("sales_files")))
    history.ingest(inputs.files("sales_refreshes"), close_past_months=True)
    return history
