"""Account purchase volume, frequency and retention analyses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharetrail.functions.dates import month_index_to_date
from sharetrail.functions.numbers import sum_columns, sum_or_zero
from sharetrail.functions.series import MonthlySeries
from sharetrail.operators.arranging import filter_without_pushdown, stack
from sharetrail.operators.monthly import (
    filter_purchase_months,
    focus_and_rest,
    monthly_events,
    monthly_sales,
    monthly_units,
)
from sharetrail.operators.ranking import with_running_totals
from sharetrail.operators.series import (
    Layout,
    fill_missing_months,
    pack_series,
    unpack,
    with_totals,
)
from sharetrail.settings import FOCUS_PRODUCT, require_positive


def build_dense_monthly_sales(sales: DataFrame) -> DataFrame:
    """Return monthly sale counts and units per account and product, filling gaps between the first and last sale."""
    keys = ["acct_id", "product_name"]
    return fill_missing_months(
        monthly_sales(sales.filter("acct_id IS NOT NULL"), *keys), keys
    )


def compute_volume_deciles(sales: DataFrame) -> DataFrame:
    """Rank buyers into equal-volume deciles per product and year. Decile 10 contains the largest buyers."""
    partition_cols = ["product_name", "sales_year"]
    yearly_sales = (
        sales.filter("acct_id IS NOT NULL")
        .groupBy("product_name", F.year("date").alias("sales_year"), "acct_id")
        .agg(F.sum("unit_sales").alias("unit_sales"))
        .filter("unit_sales > 0")
    )
    order_cols = [F.desc("unit_sales"), F.asc("acct_id")]
    ranked = with_running_totals(
        yearly_sales,
        partition_cols,
        order_cols,
        {"accounts": F.lit(1), "units": F.col("unit_sales")},
    )
    return ranked.select(
        *yearly_sales.columns,
        F.col("running_accounts").alias("place"),
        (F.col("running_units") / F.col("total_units")).alias("cumulative_share"),
        F.expr(
            "CAST(10 - 10 * (running_units - unit_sales) DIV total_units AS INT)"
        ).alias("decile"),
    )


def detect_sales_spikes(
    sales: DataFrame, months: int = 6, num_stddevs: int = 3
) -> DataFrame:
    """Return account-months with units more than ``num_stddevs`` sample standard deviations above the trailing mean.

    The baseline is the preceding ``months`` months, all of which must fall between the account's first and last sale.
    Both sides of the comparison are squared to use exact integer arithmetic, so rounding never flags a month that is
    exactly at the threshold.
    """
    require_positive("months - 1", months - 1)
    require_positive("deviations", num_stddevs)
    units = MonthlySeries("unit_sales")
    lag_cols = [f"prior_{lag}" for lag in range(1, months + 1)]
    measures = {"unit_sales": units.value()} | {
        name: units.value(lag) for lag, name in enumerate(lag_cols, start=1)
    }
    packed = pack_series(
        monthly_units(sales.filter("acct_id IS NOT NULL"), "acct_id"),
        ["acct_id"],
        ["unit_sales"],
    )
    series = unpack(
        packed, ["acct_id"], Layout(units.first + months, units.last, measures)
    )

    prior_total = sum_columns(map(F.col, lag_cols))
    scaled_deviation = F.col("unit_sales") * months - prior_total
    scaled_variance = sum_columns(
        _exact_square(F.col(name)) for name in lag_cols
    ) * months - _exact_square(prior_total)
    scored = filter_without_pushdown(series, scaled_deviation > 0).withColumn(
        "scatter", scaled_variance
    )
    exceeds_threshold = _exact_square(scaled_deviation) * (months - 1) > F.col(
        "scatter"
    ) * (months * num_stddevs**2)
    return filter_without_pushdown(
        scored, (F.col("scatter") > 0) & exceeds_threshold
    ).select(
        "acct_id",
        "date",
        "unit_sales",
        (prior_total / months).alias("prior_mean"),
        F.sqrt(F.col("scatter").cast("double") / (months * (months - 1))).alias(
            "prior_stddev"
        ),
    )


def _exact_square(value: Column) -> Column:
    decimal_value = value.cast("decimal(19, 0)")
    return decimal_value * decimal_value


def compute_cohort_retention(
    sales: DataFrame, focus_product: str = FOCUS_PRODUCT
) -> DataFrame:
    """Compute monthly retention for account cohorts defined by the month of their first focus product purchase."""
    monthly_totals = focus_and_rest(sales, focus_product)
    cohorts = (
        filter_purchase_months(monthly_totals)
        .withColumn(
            "cohort_month",
            month_index_to_date(F.min("month").over(Window.partitionBy("acct_id"))),
        )
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("buyers"), F.sum("unit_sales").alias("units"))
    )
    buyers = MonthlySeries("buyers")
    cohort_size = buyers.at(buyers.first)
    measures = {
        "age_months": F.col("month") - buyers.first,
        "cohort_size": cohort_size,
        "buyer_count": buyers.value(),
        "unit_sales": MonthlySeries("units").value(),
        "retention": buyers.value() / cohort_size,
    }
    packed = with_totals(
        pack_series(cohorts, ["cohort_month"], ["buyers", "units"]),
        monthly_totals,
        "unit_sales",
    )
    layout = Layout(buyers.first, MonthlySeries("total_unit_sales").last, measures)
    return unpack(packed, ["cohort_month"], layout).drop("date")


def find_purchase_gaps(
    sales: DataFrame,
    events: DataFrame,
    focus_product: str = FOCUS_PRODUCT,
    min_months: int = 3,
) -> DataFrame:
    """Find gaps of at least ``min_months`` from a focus product purchase to the next, or to the end of the sales data."""
    require_positive("min_months", min_months)
    monthly_totals = focus_and_rest(sales, focus_product)
    month = F.col("month")
    purchase_month = F.col("bought")
    market_end = MonthlySeries("total_unit_sales").last
    # Use a range frame so a contact row's window includes a purchase in the same month, regardless of row order.
    running_window = (
        Window.partitionBy("acct_id")
        .orderBy("month")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    purchase_intervals = (
        stack([filter_purchase_months(monthly_totals), monthly_events(events)])
        .withColumn(
            "bought",
            F.max(F.when(F.col("unit_sales").isNotNull(), month)).over(running_window),
        )
        .filter(purchase_month.isNotNull())
        .transform(with_totals, monthly_totals, "unit_sales")
        .groupBy("acct_id", "bought", market_end)
        .agg(
            sum_or_zero(
                F.when(
                    month.between(purchase_month + 1, market_end), F.col("sum_events")
                )
            ).alias("sum_events")
        )
        .withColumn(
            "next_bought",
            F.lead("bought").over(Window.partitionBy("acct_id").orderBy("bought")),
        )
    )
    gap_end = F.coalesce(F.col("next_bought") - 1, market_end)
    return purchase_intervals.filter(gap_end - purchase_month >= min_months).select(
        "acct_id",
        month_index_to_date(purchase_month + 1).alias("first_month"),
        month_index_to_date(gap_end).alias("last_month"),
        (gap_end - purchase_month).alias("month_count"),
        "sum_events",
        F.col("next_bought").isNotNull().alias("won_back"),
    )
