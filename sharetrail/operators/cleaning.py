"""Clean and validate sales and events. The rules are row-level, so they work for both batch and streaming input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetrail.functions.dates import lenient_date_error, parse_lenient_date
from sharetrail.operators.arranging import filter_without_pushdown
from sharetrail.operators.products import ProductDictionary
from sharetrail.operators.validation import (
    ValidationResult,
    to_quarantine_records,
    require_columns,
)

SALE_COLUMNS = ("acct_id", "product_name", "date", "unit_sales", "created_at")
EVENT_COLUMNS = ("acct_id", "event_type", "date")

_IS_SALE = "date IS NOT NULL AND product_name IS NOT NULL"


def clean_sales(df: DataFrame, dictionary: ProductDictionary) -> DataFrame:
    """Return dated records of known products with canonical names. Duplicates and null accounts are preserved."""
    return (
        dictionary.resolve(require_columns(df, SALE_COLUMNS, "sales"))
        .filter(_IS_SALE)
        .drop("raw_name")
    )


def validate_sales(df: DataFrame, dictionary: ProductDictionary) -> ValidationResult:
    """Return the output of :func:`clean_sales` together with the rejected records."""
    return split_sales(dictionary.resolve(require_columns(df, SALE_COLUMNS, "sales")))


def split_sales(resolved_df: DataFrame) -> ValidationResult:
    """Split name-resolved records into valid sales and those rejected as ``unknown_name`` or ``undated``.

    If the input has a ``date_text`` column, quarantined records use it in place of a missing date.
    """
    valid_df = resolved_df.filter(_IS_SALE).drop("raw_name", "date_text")
    is_unknown_product = F.col("product_name").isNull()
    date_text = (
        F.col("date_text") if "date_text" in resolved_df.columns else F.lit(None)
    )
    rejected_df = resolved_df.filter(f"NOT ({_IS_SALE})").withColumns(
        {
            "_reason": F.when(is_unknown_product, "unknown_name").otherwise("undated"),
            "_value": F.when(is_unknown_product, F.col("raw_name")).otherwise(
                date_text
            ),
            "product_name": F.col("raw_name"),
            "date": F.coalesce(F.col("date").cast("string"), date_text),
        }
    )
    return ValidationResult(
        valid_df,
        to_quarantine_records(
            rejected_df, "sales", F.col("_reason"), F.col("_value"), valid_df.columns
        ),
    )


def clean_events(df: DataFrame) -> DataFrame:
    """Keep records with an account and a valid ``yyyy-M-d`` date, and parse it. Duplicates and null types are kept."""
    attributed_df = require_columns(df, EVENT_COLUMNS, "events").filter(
        "acct_id IS NOT NULL"
    )
    return filter_without_pushdown(
        attributed_df.withColumn("date", parse_lenient_date(F.col("date"))),
        F.col("date").isNotNull(),
    )


def validate_events(df: DataFrame) -> ValidationResult:
    """Return the output of :func:`clean_events` and the records rejected for an invalid date or as ``no_account``."""
    valid_df = clean_events(df)
    date_reason = F.concat(F.lit("date_"), lenient_date_error(F.col("date")))
    reason = F.coalesce(date_reason, F.when(F.col("acct_id").isNull(), "no_account"))
    rejected_df = df.withColumn("_reason", reason).filter("_reason IS NOT NULL")
    invalid_value = F.when(F.col("_reason") != "no_account", F.col("date"))
    return ValidationResult(
        valid_df,
        to_quarantine_records(
            rejected_df, "events", F.col("_reason"), invalid_value, df.columns
        ),
    )
