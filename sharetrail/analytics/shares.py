"""Additional market share reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharetrail.functions.dates import month_index_to_date, month_index
from sharetrail.functions.numbers import sum_columns, sum_or_zero
from sharetrail.functions.series import MonthlySeries
from sharetrail.operators.features import build_histories, share_layout
from sharetrail.operators.monthly import (
    filter_purchase_months,
    focus_account,
    focus_and_rest,
    monthly_units,
    filter_known_accounts,
)
from sharetrail.operators.series import Layout, unpack, with_totals
from sharetrail.settings import (
    DEFAULT_SETTINGS,
    FOCUS_PRODUCT,
    FeatureSettings,
    require_positive,
)


def compute_all_product_shares(
    sales: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the market share table with one series per account and product pair that has a sale."""
    keys = ["acct_id", "product_name"]
    return unpack(
        build_histories(monthly_units(sales, *keys), keys), keys, share_layout(settings)
    )


def compute_share_averages(
    sales: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each focus product buyer's market share and two moving averages over the sales window.

    ``mean_share`` weights months equally and is null if any month's share is null. ``pooled_share`` weights them by
    market size.
    """
    window_size = settings.sales_window
    market = MonthlySeries("total_unit_sales")
    units = MonthlySeries("unit_sales", since=market.first)
    shares = [
        F.try_divide(units.value(lag), market.value(lag))
        for lag in reversed(range(window_size))
    ]
    measures = {
        "market_share": shares[-1],
        "mean_share": sum_columns(shares) / window_size,
        "pooled_share": F.try_divide(
            units.trailing_sum(window_size), market.trailing_sum(window_size)
        ),
    }
    histories = build_histories(focus_and_rest(sales, settings.focus_product))
    return unpack(histories, ["acct_id"], Layout(market.first, market.last, measures))


def compute_share_of_wallet(
    sales: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the focus product's share of each account's units, per month with a sale and over the sales window."""
    sums = _sum_focus_and_total_units(
        sales.filter("acct_id IS NOT NULL"), settings.focus_product
    )
    sums = sums.withColumnRenamed("all_units", "account_units")
    window = (
        Window.partitionBy("acct_id")
        .orderBy("month")
        .rangeBetween(1 - settings.sales_window, 0)
    )
    trailing_share = F.try_divide(
        F.sum("focus_units").over(window), F.sum("account_units").over(window)
    )
    return sums.select(
        "acct_id",
        month_index_to_date("month").alias("date"),
        "focus_units",
        "account_units",
        F.try_divide("focus_units", "account_units").alias("own_share"),
        trailing_share.alias("trailing_own_share"),
    )


def compute_product_trends(
    sales: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each product's gap-filled monthly units, market share, trailing mean and year-over-year ratio."""
    market = MonthlySeries("total_unit_sales")
    units = MonthlySeries("unit_sales", since=market.first)
    measures = {
        "unit_sales": units.value(),
        "market_share": F.try_divide(units.value(), market.value()),
        "lagged_unit_sales": units.trailing_mean(settings.sales_window),
        "year_ratio": F.try_divide(units.value(), units.value(12)),
    }
    keys = ["product_name"]
    return unpack(
        build_histories(monthly_units(sales, *keys), keys),
        keys,
        Layout(market.first, market.last, measures),
    )


def compute_shares_by_area(
    sales: DataFrame, areas: DataFrame, focus_product: str = FOCUS_PRODUCT
) -> DataFrame:
    """Compute the focus product's monthly share per area, and its ratio to the overall share as ``share_index``.

    Sales with no matching area are grouped under a null area, so each month's areas sum to the market total.
    """
    measures = ("focus_units", "all_units")
    with_areas = _sum_focus_and_total_units(sales, focus_product).join(
        areas, "acct_id", "left"
    )
    sums = with_areas.groupBy("area_id", "month").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    share = F.try_divide(*measures)
    overall_share = F.try_divide(
        *(MonthlySeries(f"total_{name}").value() for name in measures)
    )
    return with_totals(sums, sums, *measures).select(
        "area_id",
        month_index_to_date("month").alias("date"),
        "focus_units",
        F.col("all_units").alias("area_units"),
        share.alias("area_share"),
        F.try_divide(share, overall_share).alias("share_index"),
    )


def compare_initial_and_final_shares(
    sales: DataFrame, focus_product: str = FOCUS_PRODUCT
) -> DataFrame:
    """Compare units and share as of month end with their final values, per account-month with a focus product sale."""
    is_on_time = month_index("created_at") <= month_index("date")
    sums = sales.groupBy(
        focus_account(focus_product), month_index("date").alias("month")
    ).agg(
        sum_or_zero(F.when(is_on_time, F.col("unit_sales"))).alias("first_unit_sales"),
        sum_or_zero("unit_sales").alias("unit_sales"),
    )
    account_months = with_totals(
        filter_known_accounts(sums), sums, "first_unit_sales", "unit_sales"
    )
    return account_months.select(
        "acct_id",
        month_index_to_date("month").alias("date"),
        "first_unit_sales",
        F.try_divide(
            "first_unit_sales", MonthlySeries("total_first_unit_sales").value()
        ).alias("first_market_share"),
        "unit_sales",
        F.try_divide("unit_sales", MonthlySeries("total_unit_sales").value()).alias(
            "market_share"
        ),
    )


def get_top_accounts(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` buyers by units per product and month, breaking ties by lowest account ID.

    Spark applies the limit within each task before the shuffle, so no task sorts all buyers of a month.
    """
    require_positive("count", count)
    sums = monthly_units(sales, "acct_id", "product_name")
    rank_window = Window.partitionBy("product_name", "month").orderBy(
        F.desc("unit_sales"), "acct_id"
    )
    top_accounts = (
        filter_purchase_months(sums)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= count)
    )
    share = F.try_divide("unit_sales", MonthlySeries("total_unit_sales").value()).alias(
        "market_share"
    )
    return with_totals(top_accounts, sums, "unit_sales").select(
        "product_name",
        month_index_to_date("month").alias("date"),
        "place",
        "acct_id",
        "unit_sales",
        share,
    )


def _sum_focus_and_total_units(sales: DataFrame, focus_product: str) -> DataFrame:
    focus_units = F.when(F.col("product_name") == focus_product, F.col("unit_sales"))
    return sales.groupBy("acct_id", month_index("date").alias("month")).agg(
        sum_or_zero(focus_units).alias("focus_units"),
        sum_or_zero("unit_sales").alias("all_units"),
    )


def compute_share_bridge(sales: DataFrame) -> DataFrame:
    """Break down each product's month-over-month change in market share by buyer ``movement``.

    An account is active in a month if its net units are positive. It is ``retained`` if active in both months, ``lost``
    if only in the previous one, ``new`` if active for the first time, ``returning`` if active again after a gap, and
    otherwise ``other``. Sales without an account are ``no_account``. Month pairs are skipped if either total is 0.
    """
    keys = ["acct_id", "product_name"]
    units = MonthlySeries("unit_sales")
    market = MonthlySeries("total_unit_sales")
    first_purchase = F.array_min(
        F.map_keys(F.map_filter(units.values, lambda _, value: value > 0))
    )
    histories = build_histories(monthly_units(sales, *keys), keys).withColumn(
        "first_purchase", first_purchase
    )
    sale_months = F.map_keys(units.values)
    df = histories.withColumn(
        "month",
        F.explode(
            F.array_union(sale_months, F.transform(sale_months, lambda m: m + 1))
        ),
    )
    was_active = units.value(1) > 0
    is_active = units.value() > 0
    movement = (
        F.when(F.isnull("acct_id"), "no_account")
        .when(was_active, F.when(is_active, "retained").otherwise("lost"))
        .when(
            is_active,
            F.when(F.col("month") == F.col("first_purchase"), "new").otherwise(
                "returning"
            ),
        )
        .otherwise("other")
    )
    previous_units = F.sum(units.value(1))
    current_units = F.sum(units.value())
    return (
        df.filter((market.value(1) != 0) & (market.value() != 0))
        .groupBy(
            "product_name",
            month_index_to_date("month").alias("date"),
            movement.alias("movement"),
        )
        .agg(
            F.count("acct_id").alias("account_count"),
            previous_units.alias("previous_units"),
            current_units.alias("unit_sales"),
            (
                current_units / F.max(market.value())
                - previous_units / F.max(market.value(1))
            ).alias("share_change"),
        )
    )
