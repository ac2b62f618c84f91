"""The individual pipeline steps from raw input to the feature table, each exposed as a standalone job.

Use these to inspect the intermediate data after each step when a figure looks wrong.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharetrail.analytics.spellings import find_unknown_spellings
from sharetrail.functions.dates import (
    lenient_date_error,
    month_index_to_date,
    month_start,
    parse_lenient_date,
)
from sharetrail.operators import features
from sharetrail.operators.arranging import (
    partition_and_sort_by_account,
    stack,
    with_account_row_number,
)
from sharetrail.operators.monthly import monthly_events, monthly_units
from sharetrail.operators.schemas import reconcile
from sharetrail.operators.series import fill_missing_months
from sharetrail.plans.inputs import Inputs
from sharetrail.settings import DEFAULT_SETTINGS, FeatureSettings
from sharetrail.sources import sales_files
from sharetrail.sources.store import Store


def sales_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON payload from every sales file that has a valid wrapper."""
    payloads = sales_files.extract_payload(Inputs(spark, data_dir).files("sales_files"))
    return payloads.filter("payload IS NOT NULL").select("file_path", "payload")


def depot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed sales files into typed records, before product names are normalised."""
    return sales_files.read_records(Inputs(spark, data_dir).files("sales_files"))


def named_depot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the canonical product name, or null if unknown, alongside the raw name of every sales file record."""
    return Inputs(spark, data_dir).dictionary.resolve(depot_records(spark, data_dir))


def unknown_depot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unknown product spellings in the sales files, which would fail a strict load."""
    return find_unknown_spellings(
        depot_records(spark, data_dir), Inputs(spark, data_dir).dictionary
    )


def crm_records(
    spark: SparkSession, data_dir: str, *, crm_path: str | None = None
) -> DataFrame:
    """Read the CRM export records as strings, mapping columns by header and leaving dates unparsed."""
    return Inputs(spark, data_dir).crm_records(crm_path)


def all_contact_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the CRM export records with the stored events, which have no ``file_path``."""
    return stack(
        [crm_records(spark, data_dir), Inputs(spark, data_dir).table("crm_events")]
    )


def widened_contact_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the typed CRM export events with the untyped stored ones, own and competitor, widening types losslessly."""
    inputs = Inputs(spark, data_dir)
    stored_events = {
        name: inputs.table(name) for name in ("crm_events", "rival_events")
    }
    return reconcile({"crm_files": inputs.crm_exports().accepted, **stored_events}).rows


def parsed_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored event's raw date string with its parsed date, or the parse error in ``fault``."""
    date_text = F.col("date_text")
    records = (
        Inputs(spark, data_dir)
        .table("crm_events")
        .withColumnRenamed("date", "date_text")
    )
    return records.withColumns(
        {"date": parse_lenient_date(date_text), "fault": lenient_date_error(date_text)}
    )


def export_clean_sales(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the cleaned direct sales as CSV, overwriting earlier output, and read the result back."""
    return (
        Store(spark, output_dir)
        .publish({"sales": Inputs(spark, data_dir).sales})
        .read("sales")
    )


def sales_with_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``sales_month``, each sale's date truncated to the first day of the month."""
    return Inputs(spark, data_dir).sales.withColumn("sales_month", month_start("date"))


def sales_with_counted_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale with null units filled with 0, matching what they contribute to a sum."""
    return Inputs(spark, data_dir).sales.fillna({"unit_sales": 0})


def market_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns that the market totals need from every sale: product, date, units and a count of one."""
    return Inputs(spark, data_dir).sales.select(
        F.col("product_name").alias("product"),
        "date",
        "unit_sales",
        F.lit(1).alias("sale_count"),
    )


def focus_sales(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    account: str | None = None,
) -> DataFrame:
    """Filter sales to the focus product, regardless of its raw spelling, and optionally to one account."""
    sales = Inputs(spark, data_dir).sales.filter(
        F.col("product_name") == settings.focus_product
    )
    return sales if account is None else sales.filter(F.col("acct_id") == account)


def focus_accounts(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the accounts that get a market share series: those with any sale of the focus product."""
    return focus_sales(spark, data_dir, settings).select("acct_id").dropna().distinct()


def focus_purchase_series(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Number each account's months with a focus product sale, and compute the ``months_since`` the previous one."""
    sums = monthly_units(
        focus_sales(spark, data_dir, settings).filter("acct_id IS NOT NULL"), "acct_id"
    )
    account_window = Window.partitionBy("acct_id").orderBy("month")
    return sums.select(
        "acct_id",
        _month_date_column(),
        "unit_sales",
        F.row_number().over(account_window).alias("position"),
        (F.col("month") - F.lag("month").over(account_window)).alias("months_since"),
    )


def monthly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events per account and month, omitting months without events."""
    return monthly_events(Inputs(spark, data_dir).events).select(
        "acct_id", _month_date_column(), "sum_events"
    )


def sorted_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the monthly counts by account and sort by date; ``line_in_account`` is the resulting row number."""
    return with_account_row_number(
        partition_and_sort_by_account(monthly_event_counts(spark, data_dir))
    )


def gapless_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill the missing months between each account's first and last event."""
    return fill_missing_months(
        monthly_events(Inputs(spark, data_dir).events), ["acct_id"]
    ).drop("month_number")


def trailing_event_means(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Average each account's gap-filled event counts over the trailing window."""
    return _select_activity_measures(
        spark, data_dir, settings, "sum_events", "lagged_sum_events"
    )


def weighted_event_sums(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the weighted trailing sum of each account's gap-filled monthly event counts."""
    return _select_activity_measures(
        spark, data_dir, settings, "sum_events", "lagged_weighted_sum_events"
    )


def units_with_month_totals(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per focus account and market month, with the account's units and the monthly market total."""
    return _select_share_measures(
        spark, data_dir, settings, "unit_sales", "all_product_unit_sales"
    )


def monthly_shares(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Divide each account's focus product units by the month's total."""
    return _select_share_measures(spark, data_dir, settings, "market_share")


def trailing_shares(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Divide the trailing mean of each account's focus product units by the current month's total."""
    return _select_share_measures(
        spark, data_dir, settings, "lagged_unit_sales", "lagged_market_share"
    )


def shares_with_activity(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the feature table without publishing it: the account-months with both market share and CRM activity."""
    return Inputs(spark, data_dir).features(settings)


def _month_date_column() -> Column:
    return month_index_to_date("month").alias("date")


def _select_activity_measures(
    spark: SparkSession, data_dir: str, settings: FeatureSettings, *measures: str
) -> DataFrame:
    return features.crm_activity(Inputs(spark, data_dir).events, settings).select(
        "acct_id", "date", *measures
    )


def _select_share_measures(
    spark: SparkSession, data_dir: str, settings: FeatureSettings, *measures: str
) -> DataFrame:
    return features.market_share(Inputs(spark, data_dir).sales, settings).select(
        "acct_id", "date", *measures
    )
