"""Jobs that build and publish the feature table and its intermediate stages, as CSV unless stated otherwise.

Each job returns its published output. Common options:

``output_dir``
    The :class:`~sharetrail.sources.store.Store` where the result replaces previous output, alongside a ``quarantine``
    table of rejected files and records. If omitted, the output is kept only for the lifetime of the application.
``strict``
    Instead of quarantining, raise an error identifying the first invalid file or value and publish nothing.
``settings``
    The focus product, windows and weights.
``sales_path``, ``crm_path``, ``dictionary``
    Raw file directories and product aliases that override the tables in ``data_dir``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrail.analytics import ledger, legacy
from sharetrail.analytics.quality import compute_control_totals
from sharetrail.incremental.history import SalesHistory, as_initial_load
from sharetrail.operators import features, monthly
from sharetrail.operators.arranging import stack, with_account_row_number
from sharetrail.operators.cleaning import validate_events, validate_sales
from sharetrail.operators.field_counts import FIELD_COUNT_SCHEMA
from sharetrail.operators.products import ProductDictionary
from sharetrail.operators.validation import LoadResult, ValidationResult
from sharetrail.plans.inputs import Inputs
from sharetrail.runtime import (
    checkpoint_dataframe,
    run_concurrently,
    create_small_dataframe,
)
from sharetrail.settings import DEFAULT_SETTINGS, FeatureSettings
from sharetrail.sources import crm_log
from sharetrail.sources.exports import Export
from sharetrail.sources.sales_files import is_sales_path, load_sales_files
from sharetrail.sources.store import Snapshot, Store

# Events without an account are unusable but do not indicate a corrupt export.
# In strict mode, only the full pipeline fails on them.
_TOLERATED_REASONS = ("no_account",)


def account_features_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    sales_path: str | None = None,
    crm_path: str | None = None,
    dictionary: ProductDictionary | None = None,
    output_dir: str | None = None,
    export_dir: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    strict: bool = False,
    compat: bool = False,
) -> DataFrame:
    """Run the full pipeline from sales files and CRM exports to the feature table, writing every stage.

    The tables ``sales``, ``month_totals``, ``market_share``, ``crm_activity`` and ``account_features`` are published
    together, either to the store or to fixed paths under ``export_dir`` if set. With ``compat``, totals and shares
    match the legacy reports; see :mod:`sharetrail.analytics.legacy`.
    """
    if output_dir and export_dir:
        raise ValueError("the run publishes either to output_dir or to export_dir")
    inputs = Inputs(spark, data_dir)
    dictionary = dictionary or inputs.dictionary
    sales, events = _load_sales_and_crm(spark, inputs, sales_path, crm_path, dictionary)
    stages = _build_stage_tables(sales.accepted, events.accepted, settings)
    if compat:
        stages["month_totals"] = legacy.month_totals(sales.accepted, dictionary)
        stages["market_share"] = shares_df = legacy.market_share(
            sales.accepted, dictionary, settings
        )
        stages["account_features"] = shares_df.join(
            stages["crm_activity"].hint("merge"), ["acct_id", "date"]
        )
    tables = _with_quarantine(stages, [sales, events], strict, tolerated=())
    if not export_dir:
        return Store(spark, output_dir).publish(tables).read("account_features")
    export = Export(spark, export_dir)
    export.publish(tables)
    return export.read("account_features", stages["account_features"].schema)


def published_run_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    sales_path: str | None = None,
    crm_path: str | None = None,
    dictionary: ProductDictionary | None = None,
    export_dir: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    strict: bool = False,
) -> DataFrame:
    """Run the daily pipeline: publish the five tables once to fixed paths and reconcile every input record.

    ``quarantine``, ``field_counts`` and ``ledger`` are written alongside the tables. The run reads the feature files
    back as a consumer would and fails if they do not match the ledger; see :mod:`sharetrail.analytics.ledger`.
    """
    inputs = Inputs(spark, data_dir)
    export = Export(spark, export_dir)
    sales, events = _load_sales_and_crm(
        spark, inputs, sales_path, crm_path, dictionary or inputs.dictionary
    )
    tables = _with_quarantine(
        _build_stage_tables(sales.accepted, events.accepted, settings),
        [sales, events],
        strict,
        tolerated=(),
    )
    features_df = tables["account_features"]
    ledger_df = checkpoint_dataframe(
        ledger.build_reconciliation_ledger(
            sales.records, events.records, features_df, settings.focus_product
        )
    )
    export.publish(
        {
            **tables,
            "ledger": ledger_df,
            "field_counts": _build_field_counts(spark, sales=sales, crm=events),
        }
    )
    ledger.assert_reconciled(
        ledger_df, export.read("account_features", features_df.schema)
    )
    return ledger_df


def load_field_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    sales_path: str | None = None,
    crm_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load sales files and CRM exports, counting missing, null and malformed values per field in the same pass."""
    inputs = Inputs(spark, data_dir)
    sales, events = _load_sales_and_crm(
        spark, inputs, sales_path, crm_path, inputs.dictionary, require_fields=False
    )
    field_counts_df = _build_field_counts(spark, sales=sales, crm=events)
    tables = {
        "sales": sales.accepted,
        "events": events.accepted,
        "field_counts": field_counts_df,
    }
    return _publish(
        Store(spark, output_dir), tables, [sales, events], strict=False, csv=False
    ).read("field_counts")


def publish_current_outputs(
    spark: SparkSession,
    data_dir: str,
    *,
    export_dir: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the five pipeline tables to fixed paths for external consumers and return their control totals.

    The tables are published after the initial sales load and again after ingesting the later deliveries. Each table is
    written to ``<export_dir>/<table>``, which contains no other files; see :mod:`sharetrail.sources.exports`. Control
    totals are computed by reading the files back as a consumer would.
    """
    inputs = Inputs(spark, data_dir)
    export = Export(spark, export_dir)
    history = SalesHistory(Store(spark), inputs.dictionary)
    events_df = inputs.crm_exports().accepted
    for deliveries_df in (
        as_initial_load(inputs.files("sales_files")),
        inputs.files("sales_refreshes"),
    ):
        history.ingest(deliveries_df)
        stages = _build_stage_tables(
            history.sales().drop("delivery_id"), events_df, settings
        )
        export.publish(stages)
    return stack(
        compute_control_totals(export.read(name, df.schema), name)
        for name, df in stages.items()
    )


def load_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    sales_path: str | None = None,
    dictionary: ProductDictionary | None = None,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the depots' double-encoded JSON files into one typed sales table with canonical product names."""
    inputs = Inputs(spark, data_dir)
    sales = load_sales_files(
        inputs.files("sales_files", sales_path, is_sales_path()),
        dictionary or inputs.dictionary,
    )
    return _publish(
        Store(spark, output_dir), {"sales": sales.accepted}, [sales], strict
    ).read("sales")


def load_crm_events(
    spark: SparkSession,
    data_dir: str,
    *,
    crm_path: str | None = None,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the field teams' CSV exports into one typed Parquet events table, using each file's own header."""
    events = Inputs(spark, data_dir).crm_exports(crm_path)
    return _publish(
        Store(spark, output_dir),
        {"events": events.accepted},
        [events],
        strict,
        csv=False,
    ).read("events")


def load_crm_log(
    spark: SparkSession,
    data_dir: str,
    *,
    crm_path: str | None = None,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load a single CSV log of any size (default ``crm_log.csv``), preserving record and line numbers."""
    return crm_log.load_crm_log(
        crm_path or f"{data_dir}/crm_log.csv", Store(spark, output_dir), strict=strict
    )


def month_totals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute total market units across all accounts and products for each month with sales."""
    totals_df = monthly.month_totals(Inputs(spark, data_dir).sales)
    return (
        Store(spark, output_dir)
        .publish({"month_totals": totals_df})
        .read("month_totals")
    )


def market_share(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    strict: bool = False,
) -> DataFrame:
    """Compute the monthly and trailing share of the total market for each buyer of the focus product."""
    inputs = Inputs(spark, data_dir)
    sales = validate_sales(inputs.table("sale_records"), inputs.dictionary)
    shares_df = features.market_share(sales.accepted, settings)
    return _publish(
        Store(spark, output_dir), {"market_share": shares_df}, [sales], strict
    ).read("market_share")


def crm_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    crm_path: str | None = None,
    output_dir: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    strict: bool = False,
) -> DataFrame:
    """Count contacts in the CRM exports per account and month, with a trailing mean and a weighted sum."""
    events = Inputs(spark, data_dir).crm_exports(crm_path)
    activity_df = features.crm_activity(events.accepted, settings)
    return _publish(
        Store(spark, output_dir), {"crm_activity": activity_df}, [events], strict
    ).read("crm_activity")


def account_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    strict: bool = False,
) -> DataFrame:
    """Combine market share and contact activity by account and month, to relate contacts to sales."""
    inputs = Inputs(spark, data_dir)
    sales = validate_sales(inputs.table("sale_records"), inputs.dictionary)
    events = validate_events(inputs.table("crm_events"))
    tables = {
        "account_features": features.account_features(
            sales.accepted, events.accepted, settings
        )
    }
    return _publish(Store(spark, output_dir), tables, [sales, events], strict).read(
        "account_features"
    )


def export_sorted_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the feature table as CSV files, with each account's rows contiguous and sorted by date.

    Returns the written records with their ``file_name`` and ``line_in_account``.
    """
    # An account's rows all come from one packed row, so they land in the same partition and file without a shuffle.
    sorted_df = (
        Inputs(spark, data_dir)
        .features(settings)
        .sortWithinPartitions("acct_id", "date")
    )
    published_df = (
        Store(spark, output_dir)
        .publish({"account_features": sorted_df}, split=False)
        .read("account_features")
    )
    with_file_name_df = published_df.withColumn(
        "file_name", F.col("_metadata.file_name")
    )
    return with_account_row_number(with_file_name_df).select(
        *sorted_df.columns, "line_in_account", "file_name"
    )


def _load_sales_and_crm(
    spark: SparkSession,
    inputs: Inputs,
    sales_path: str | None,
    crm_path: str | None,
    dictionary: ProductDictionary,
    *,
    require_fields: bool = True,
) -> list[LoadResult]:
    sales_files_df = inputs.files("sales_files", sales_path, is_sales_path())
    return run_concurrently(
        spark,
        lambda: load_sales_files(
            sales_files_df, dictionary, require_fields=require_fields
        ),
        lambda: inputs.crm_exports(crm_path),
    )


def _build_field_counts(spark: SparkSession, **sources: LoadResult) -> DataFrame:
    rows = [
        (source, *count)
        for source, result in sources.items()
        for count in result.field_counts
    ]
    return create_small_dataframe(
        spark, rows, f"source string, {FIELD_COUNT_SCHEMA}"
    ).coalesce(1)


def _build_stage_tables(
    sales: DataFrame, events: DataFrame, settings: FeatureSettings
) -> dict[str, DataFrame]:
    account_sums_df = features.account_sums(
        sales, events, settings.focus_product, by_year=True
    )
    histories_df = checkpoint_dataframe(
        features.build_histories(
            account_sums_df, market_sums=monthly.monthly_units(sales)
        )
    )
    table_specs = (
        features.MARKET_SHARE,
        features.CRM_ACTIVITY,
        features.ACCOUNT_FEATURES,
    )
    feature_tables = {
        spec.name: spec.build(histories_df, settings) for spec in table_specs
    }
    return {
        "sales": sales,
        "month_totals": monthly.month_totals(sales),
        **feature_tables,
    }


def _publish(
    store: Store,
    tables: Mapping[str, DataFrame],
    inputs: Sequence[ValidationResult],
    strict: bool,
    *,
    csv: bool = True,
) -> Snapshot:
    return store.publish(
        _with_quarantine(tables, inputs, strict, _TOLERATED_REASONS), csv=csv
    )


def _with_quarantine(
    tables: Mapping[str, DataFrame],
    inputs: Sequence[ValidationResult],
    strict: bool,
    tolerated: Sequence[str],
) -> dict[str, DataFrame]:
    if strict:
        for result in inputs:
            result.enforce(tolerated)
    # Rejected rows are sparse across partitions; rebalance to avoid writing one small file per scan task.
    return {
        **tables,
        "quarantine": stack(result.rejected for result in inputs).hint("rebalance"),
    }
