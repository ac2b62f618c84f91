"""Jobs for auditing input data quality and maintaining the product alias dictionary."""

from pyspark.sql import DataFrame, SparkSession

from sharetrail.analytics import calendars, quality, spellings
from sharetrail.functions.dates import month_index_to_date
from sharetrail.operators import features
from sharetrail.operators.arranging import stack
from sharetrail.operators.cleaning import (
    EVENT_COLUMNS,
    SALE_COLUMNS,
    validate_events,
    validate_sales,
)
from sharetrail.operators.monthly import (
    MONTH_TOTAL_COLUMNS,
    focus_and_rest,
    month_totals,
)
from sharetrail.operators.schemas import DRIFT_SCHEMA, reconcile
from sharetrail.plans.inputs import Inputs
from sharetrail.runtime import create_small_dataframe
from sharetrail.settings import DEFAULT_SETTINGS, FeatureSettings
from sharetrail.sources import crm_files, sales_files
from sharetrail.sources.inference import infer_sales
from sharetrail.sources.store import Store

REQUIRED_COLUMNS = {
    "sale_records": SALE_COLUMNS,
    "crm_events": EVENT_COLUMNS,
    "month_totals": MONTH_TOTAL_COLUMNS,
    "market_share": (
        "acct_id",
        "date",
        "market_share",
        "lagged_unit_sales",
        "lagged_market_share",
    ),
    "account_features": (
        "acct_id",
        "date",
        "sum_events",
        "lagged_sum_events",
        "lagged_weighted_sum_events",
    ),
}


def sales_file_audit(
    spark: SparkSession, data_dir: str, *, sales_path: str | None = None
) -> DataFrame:
    """Report the status (skipped, malformed or loadable) and a content summary for each file in the sales directory."""
    return sales_files.get_file_statuses(
        Inputs(spark, data_dir).files("sales_files", sales_path)
    )


def required_fields_audit(
    spark: SparkSession, data_dir: str, *, sales_path: str | None = None
) -> DataFrame:
    """Count records with missing or null required fields per file, to detect depot schema drift."""
    return sales_files.count_missing_fields(
        Inputs(spark, data_dir).files("sales_files", sales_path)
    )


def sales_repair_list(
    spark: SparkSession, data_dir: str, *, sales_path: str | None = None
) -> DataFrame:
    """List values that are nulled or cause a dropped record on load, with location and raw text, for depots to fix."""
    inputs = Inputs(spark, data_dir)
    files_df = inputs.files("sales_files", sales_path, sales_files.is_sales_path())
    return sales_files.find_invalid_values(files_df, inputs.dictionary)


def union_sales_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union depot records and direct sales by column name into one raw table, without cleaning."""
    inputs = Inputs(spark, data_dir)
    depot_records_df = sales_files.read_records(
        inputs.files("sales_files"), (*SALE_COLUMNS, "channel")
    )
    return stack([depot_records_df, inputs.table("sale_records")])


def sales_schema_inference(
    spark: SparkSession,
    data_dir: str,
    *,
    sales_path: str | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Infer the schema of the sales files, write all records with that schema, and report conflicting files."""
    inferred = infer_sales(
        Inputs(spark, data_dir).files(
            "sales_files", sales_path, sales_files.is_sales_path()
        )
    )
    return Store(spark, output_dir).publish(vars(inferred), csv=False).read("files")


def sales_batch_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    sales_path: str | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Write the initial load, later deliveries and direct sales with one widened schema, and report drift per batch."""
    inputs = Inputs(spark, data_dir)
    initial_load_df = inputs.files(
        "sales_files", sales_path, sales_files.is_sales_path()
    )
    files_by_batch = {
        "sales_files": initial_load_df,
        "sales_refreshes": inputs.files("sales_refreshes"),
    }
    batches = {
        name: infer_sales(files_df).records for name, files_df in files_by_batch.items()
    }
    reconciled = reconcile({"sale_records": inputs.table("sale_records"), **batches})
    tables = {
        "records": reconciled.rows,
        "drifts": create_small_dataframe(
            spark, reconciled.drifts, DRIFT_SCHEMA
        ).coalesce(1),
    }
    return Store(spark, output_dir).publish(tables, csv=False).read("drifts")


def stray_month_audit(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    gap_limit: int = calendars.MAX_GAP_MONTHS,
) -> DataFrame:
    """Report outlier months that would extend the gap-filled series, and how many rows each adds, before a run."""
    inputs = Inputs(spark, data_dir)
    return calendars.compute_month_costs(
        inputs.sales, inputs.events, settings.focus_product, gap_limit
    )


def column_contract_audit(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate required columns and count their nulls at every stage, from raw tables to features."""
    inputs = Inputs(spark, data_dir)
    # The three derived stages use the same aggregation, so they share a single scan of the sales data.
    monthly_sums_df = focus_and_rest(inputs.sales, settings.focus_product)
    stages = {
        "sale_records": inputs.table("sale_records"),
        "crm_events": inputs.table("crm_events"),
        "month_totals": month_totals(
            monthly_sums_df.withColumn("date", month_index_to_date("month"))
        ),
        "market_share": features.market_share(inputs.sales, settings),
        "account_features": inputs.features(settings),
    }
    return stack(
        quality.count_nulls(df, stage, REQUIRED_COLUMNS[stage])
        for stage, df in stages.items()
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and records that a load would quarantine from each of the four inputs, by rejection reason."""
    inputs = Inputs(spark, data_dir)
    dictionary = inputs.dictionary
    validation_results = {
        "sale_records": validate_sales(inputs.table("sale_records"), dictionary),
        "crm_events": validate_events(inputs.table("crm_events")),
        "sales_files": sales_files.load_sales_files(
            inputs.files("sales_files"), dictionary, require_fields=False
        ),
        "crm_files": crm_files.load_crm_files(inputs.files("crm_files")),
    }
    return quality.count_rejections(validation_results)


def account_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that differ only in case or padding and therefore create duplicate accounts."""
    inputs = Inputs(spark, data_dir)
    return quality.find_id_variants(inputs.sales, inputs.events)


def invalid_crm_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List CRM date strings that would fail a strict load, with the reason and the affected events."""
    return quality.find_invalid_dates(Inputs(spark, data_dir).table("crm_events"))


def feature_join_coverage(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how many months each account has in the feature table, or why it has none."""
    inputs = Inputs(spark, data_dir)
    return quality.compute_join_coverage(
        inputs.sales, inputs.events, settings.focus_product
    )


def late_sales_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late-arriving records add to each monthly total, to decide when a month can be closed."""
    return quality.compute_reporting_lag(Inputs(spark, data_dir).sales)


def repeated_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate records, which the load retains, inflate each product's monthly units."""
    return quality.count_duplicate_sales(Inputs(spark, data_dir).sales)


def normalize_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the canonical product name, or null if unresolved, alongside the raw name of each direct sale."""
    inputs = Inputs(spark, data_dir)
    return inputs.dictionary.resolve(inputs.table("sale_records"))


def unknown_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spellings missing from the dictionary, with the direct sales excluded because of each."""
    inputs = Inputs(spark, data_dir)
    return spellings.find_unknown_spellings(
        inputs.table("sale_records"), inputs.dictionary
    )


def alias_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify dictionary entries as used, unused, duplicate or conflicting, based on all direct sales."""
    inputs = Inputs(spark, data_dir)
    return spellings.classify_entry_usage(
        inputs.table("sale_records"), inputs.dictionary
    )


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a dictionary entry for each unknown spelling based on its closest known match."""
    inputs = Inputs(spark, data_dir)
    return spellings.suggest_entries(inputs.table("sale_records"), inputs.dictionary)


def spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster raw product names connected by single edits, to discover new products without a dictionary."""
    return spellings.cluster_spellings(Inputs(spark, data_dir).table("sale_records"))
