"""Approximate aggregations using mergeable sketches, whose size is independent of the number of accounts."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharetrail.functions.dates import (
    month_index_to_date,
    month_index,
    month_start,
    inclusive_range,
)
from sharetrail.functions.numbers import sum_or_zero
from sharetrail.operators.monthly import monthly_units
from sharetrail.runtime import checkpoint_dataframe

# 2^14 HyperLogLog (HLL) registers give a standard error of 0.8%, so a 5% error is six standard deviations.
LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Pre-merge per-task frequency sketches in this many groups, so no single task merges all sketches for a product.
MERGE_GROUPS = 64


def estimate_distinct_buyers(sales: DataFrame) -> DataFrame:
    """Count sales and estimate distinct buyers per product for each month, each year and overall (``all``).

    Only monthly sketches are built from the sales; longer periods are unions of those sketches.
    """
    monthly_sketches = (
        sales.filter("acct_id IS NOT NULL")
        .groupBy("product_name", month_start("date").alias("date"))
        .agg(F.count("*").alias("sale_count"), _sketch_accounts().alias("accounts"))
    )
    date_str = F.col("date").cast("string")
    periods = F.array(
        F.left(date_str, F.length(date_str) - 3),
        F.left(date_str, F.length(date_str) - 6),
        F.lit("all"),
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("product_name", "period")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            _estimate_union(F.col("accounts")).alias("buyer_estimate"),
        )
    )


def estimate_contact_reach(
    events: DataFrame, windows: Sequence[int] = (1, 3, 12)
) -> DataFrame:
    """Return gap-filled monthly event counts, with estimated distinct accounts per trailing window as ``reach_<n>``."""
    monthly_sketches = events.groupBy(month_index("date").alias("source")).agg(
        F.count("*").alias("events"), _sketch_accounts().alias("accounts")
    )
    monthly_sketches = checkpoint_dataframe(monthly_sketches)
    age = F.col("age")
    contributions = monthly_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(windows) - 1)))
    )
    bounds = monthly_sketches.agg(
        F.min("source").alias("first"), F.max("source").alias("last")
    )
    calendar = bounds.select(
        "first",
        F.explode(inclusive_range(F.col("first"), F.col("last"))).alias("month"),
    )

    def estimate_reach(window_size: int) -> Column:
        estimate = _estimate_union(F.when(age < window_size, F.col("accounts")))
        return F.when(
            F.col("month") - F.col("first") >= window_size - 1, estimate
        ).alias(f"reach_{window_size}")

    return (
        calendar.join(
            contributions.withColumn("month", F.col("source") + age), "month", "left"
        )
        .groupBy(month_index_to_date("month").alias("date"), "month", "first")
        .agg(
            sum_or_zero(F.when(age == 0, F.col("events"))).alias("sum_events"),
            *map(estimate_reach, windows),
        )
        .drop("month", "first")
    )


def _sketch_accounts() -> Column:
    """Build an HLL sketch of account IDs, hashing them first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(F.xxhash64("acct_id"), LOG_REGISTERS)


def _estimate_union(sketches: Column) -> Column:
    """Estimate the merged distinct count. The self-union forces a register-only estimate, independent of row order."""
    merged = F.hll_union_agg(sketches, True)
    return F.hll_sketch_estimate(F.hll_union(merged, merged))


def estimate_share_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of buyers' market shares per product, for months with a positive market total."""
    buyer_units = F.when(
        F.col("acct_id").isNotNull() & (F.col("unit_sales") > 0), F.col("unit_sales")
    )
    quantiles = F.percentile_approx(
        buyer_units, [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    product_stats = (
        monthly_units(sales, "acct_id", "product_name")
        .groupBy("product_name", "month")
        .agg(
            F.sum("unit_sales").alias("units"),
            F.count(buyer_units).alias("buyer_count"),
            quantiles.alias("quantiles"),
        )
        .withColumn("total", F.sum("units").over(Window.partitionBy("month")))
    )
    shares = (
        (F.col("quantiles")[i] / F.col("total")).alias(f"p{percent}")
        for i, percent in enumerate(percentiles)
    )
    return product_stats.filter("buyer_count > 0 AND total > 0").select(
        "product_name",
        month_index_to_date("month").alias("date"),
        "buyer_count",
        *shares,
    )


def find_heavy_hitter_accounts(sales: DataFrame, fraction: float = 0.001) -> DataFrame:
    """Return all accounts with at least ``fraction`` of a product's sale records, and none with under half of that.

    The frequent-items sketch never underestimates. When tracking n accounts, it overestimates by less than 2.7 / n of
    all records. The sketch is sized to keep this error below half of ``fraction``.
    """
    if not 2e-5 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0.00002 and 1, not {fraction!r}")
    capacity = math.ceil(6 / fraction)
    top_k = math.ceil(2 / fraction)
    partial_sketches = (
        sales.filter("acct_id IS NOT NULL")
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("product_name", "merge_group")
        .agg(
            F.count("*").alias("sales"),
            F.expr(f"approx_top_k_accumulate(acct_id, {capacity})").alias("sketch"),
        )
    )
    merged_sketches = partial_sketches.groupBy("product_name").agg(
        F.sum("sales").alias("product_sale_count"),
        F.expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
    )
    top_accounts = merged_sketches.select(
        "*", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    )
    return top_accounts.filter(
        F.col("count") >= F.col("product_sale_count") * (fraction * 0.99)
    ).select(
        "product_name",
        F.col("item").alias("acct_id"),
        F.col("count").alias("sale_estimate"),
        "product_sale_count",
    )
