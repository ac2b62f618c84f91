"""Reconcile input records against the feature table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrail.errors import ReconciliationError
from sharetrail.functions.dates import month_start
from sharetrail.functions.numbers import sum_or_zero, zero_if_null
from sharetrail.operators.arranging import stack


def build_reconciliation_ledger(
    sales: DataFrame, events: DataFrame, features: DataFrame, focus_product: str
) -> DataFrame:
    """Aggregate record counts and, for sales, units by ``source``, ``period`` and outcome (``fate``).

    ``sales`` and ``events`` must contain all records, with invalid dates and unknown names set to null. A record's
    outcome is the first match among ``no_date``, ``unknown_name``, ``other_product``, ``no_account``, ``not_joined``
    and ``in_features``. Records are pre-aggregated by account and month to avoid hot keys in the join to the features.
    """
    date_exclusion = F.when(F.isnull("date"), "no_date")
    sales_exclusion = date_exclusion.when(F.isnull("product_name"), "unknown_name")
    sales_exclusion = sales_exclusion.when(
        F.col("product_name") != focus_product, "other_product"
    )
    units = zero_if_null("unit_sales")
    outcome_totals = stack(
        [
            _aggregate_by_outcome(sales, "sales", sales_exclusion, units),
            _aggregate_by_outcome(events, "crm", date_exclusion, F.lit(None)),
        ]
    )
    # Force a sort-merge join: Spark estimates the feature table's size before gap filling and would broadcast too much.
    feature_keys = features.select(
        "acct_id", "date", F.lit("in_features").alias("found")
    ).hint("merge")
    outcome = F.coalesce("fate", "found", F.lit("not_joined")).alias("fate")
    agg_exprs = (F.sum(name).alias(name) for name in ("record_count", "unit_sales"))
    return (
        outcome_totals.join(feature_keys, ["acct_id", "date"], "left")
        .groupBy("source", _period_column(), outcome)
        .agg(*agg_exprs)
    )


def assert_reconciled(ledger: DataFrame, features: DataFrame) -> None:
    """Check that the features' monthly unit and event totals match the ledger's ``in_features`` totals.

    Raises:
        ReconciliationError: If any totals differ. The message names one mismatched month.
    """
    event_count = F.when(F.col("source") == "crm", F.col("record_count")).alias(
        "sum_events"
    )
    expected = ledger.filter("fate = 'in_features'").select(
        "period", "unit_sales", event_count
    )
    actual = features.select(
        _period_column(),
        F.col("unit_sales").alias("units"),
        F.col("sum_events").alias("events"),
    )
    agg_exprs = (
        sum_or_zero(name).alias(name)
        for name in ("unit_sales", "sum_events", "units", "events")
    )
    monthly_totals = stack([expected, actual]).groupBy("period").agg(*agg_exprs)
    if mismatch := monthly_totals.filter(
        "unit_sales != units OR sum_events != events"
    ).first():
        raise ReconciliationError(
            f"the features of {mismatch.period} hold {mismatch.units} units and {mismatch.events} events, "
            f"but the ledger has {mismatch.unit_sales} and {mismatch.sum_events}"
        )


def _aggregate_by_outcome(
    records: DataFrame, source: str, exclusion_reason: Column, units: Column
) -> DataFrame:
    classified = records.withColumn(
        "fate", exclusion_reason.when(F.isnull("acct_id"), "no_account")
    )
    keys = F.when(F.isnull("fate"), F.col("acct_id")).alias("acct_id"), month_start(
        "date"
    ).alias("date")
    agg_exprs = F.count("*").alias("record_count"), F.sum(units.cast("bigint")).alias(
        "unit_sales"
    )
    return (
        classified.groupBy("fate", *keys)
        .agg(*agg_exprs)
        .withColumn("source", F.lit(source))
    )


def _period_column() -> Column:
    return F.coalesce(
        F.substring(F.col("date").cast("string"), 1, 7), F.lit("none")
    ).alias("period")
