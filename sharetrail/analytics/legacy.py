"""Market share using the legacy denominator, for reproducing and explaining figures in older reports.

The legacy denominator has two bugs. It counts the monthly total once for each of the account's focus product sales in
that month, and it is undefined for months in which any product in the dictionary has no sales.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrail.functions.dates import month_index_to_date
from sharetrail.functions.series import MonthlySeries
from sharetrail.operators.arranging import filter_without_pushdown
from sharetrail.operators.features import share_measures
from sharetrail.operators.monthly import (
    focus_account,
    monthly_sales,
    filter_known_accounts,
)
from sharetrail.operators.products import ProductDictionary
from sharetrail.operators.series import Layout, pack_series, unpack, with_totals
from sharetrail.settings import DEFAULT_SETTINGS, FOCUS_PRODUCT, FeatureSettings


def month_totals(sales: DataFrame, dictionary: ProductDictionary) -> DataFrame:
    """Return total units for each month with sales. The total is null if any product has no sales that month."""
    totals = _compute_monthly_totals(monthly_sales(sales, "product_name"), dictionary)
    return totals.select(
        month_index_to_date("month").alias("date"),
        F.col("legacy_units").alias("all_product_unit_sales"),
    )


def market_share(
    sales: DataFrame,
    dictionary: ProductDictionary,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the market share table with the legacy denominator, using 0 where the denominator is undefined."""
    account_sales, totals = _aggregate_accounts_and_totals(
        sales, dictionary, settings.focus_product
    )
    packed = pack_series(account_sales, ["acct_id"], ["unit_sales", "sale_count"])
    market = MonthlySeries("total_units")
    units = MonthlySeries("unit_sales", since=market.first)
    measures = share_measures(
        units,
        _legacy_denominator(MonthlySeries("sale_count").value()),
        settings.sales_window,
    )
    layout = Layout(market.first, market.last, measures)
    return unpack(
        with_totals(packed, totals, "units", "legacy_units"), ["acct_id"], layout
    )


def compare_legacy_shares(
    sales: DataFrame, dictionary: ProductDictionary, focus_product: str = FOCUS_PRODUCT
) -> DataFrame:
    """Return account-months where the correct and legacy market shares differ.

    Each row includes both values and a ``cause`` of ``inflated`` or ``voided``.
    """
    account_sales, totals = _aggregate_accounts_and_totals(
        sales, dictionary, focus_product
    )
    shares = with_totals(account_sales, totals, "units", "legacy_units").select(
        "acct_id",
        month_index_to_date("month").alias("date"),
        "sale_count",
        F.try_divide("unit_sales", MonthlySeries("total_units").value()).alias(
            "market_share"
        ),
        F.try_divide("unit_sales", _legacy_denominator(F.col("sale_count"))).alias(
            "legacy_market_share"
        ),
    )
    cause = F.when(F.col("legacy_market_share").isNull(), "voided").otherwise(
        "inflated"
    )
    return filter_without_pushdown(
        shares, ~F.equal_null("market_share", "legacy_market_share")
    ).withColumn("cause", cause)


def _aggregate_accounts_and_totals(
    sales: DataFrame, dictionary: ProductDictionary, focus_product: str
) -> tuple[DataFrame, DataFrame]:
    sales_by_month = monthly_sales(sales, focus_account(focus_product), "product_name")
    return filter_known_accounts(sales_by_month), _compute_monthly_totals(
        sales_by_month, dictionary
    )


def _compute_monthly_totals(
    sales_by_month: DataFrame, dictionary: ProductDictionary
) -> DataFrame:
    """Compute each month's actual ``units`` and its ``legacy_units``, which is null unless every product was sold."""
    products_sold = F.count_distinct(
        F.when(F.col("sale_count") > 0, F.col("product_name"))
    )
    units = F.sum("unit_sales")
    legacy_units = F.when(products_sold == dictionary.product_count(), units)
    return sales_by_month.groupBy("month").agg(
        units.alias("units"), legacy_units.alias("legacy_units")
    )


def _legacy_denominator(sale_count: Column) -> Column:
    return MonthlySeries("total_legacy_units").value() * F.greatest(
        sale_count, F.lit(1)
    )
