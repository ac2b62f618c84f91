"""Monthly aggregation, the only shuffle applied to raw sales and events.

Map-side partial aggregation limits skew: even an account with a third of all rows shuffles only one row per task and
month. Downstream, each account's row count is bounded by the number of months. ``month`` is always a
:func:`~sharetrail.functions.dates.month_index`.

``by_year`` gives the same sums but pivots each key's months into one row per year for the shuffle. This reduces shuffle
volume when a task reads many months of the same accounts, as with files split by depot or team.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrail.functions.dates import month_index, month_start
from sharetrail.functions.numbers import sum_columns, sum_or_zero, zero_if_null
from sharetrail.operators.arranging import filter_without_pushdown
from sharetrail.operators.validation import require_columns

MONTH_TOTAL_COLUMNS = ("date", "all_product_unit_sales")


def monthly_units(
    sales: DataFrame, *keys: Column | str, by_year: bool = False
) -> DataFrame:
    """Sum ``unit_sales`` for each key and month with at least one sale."""
    if by_year:
        return _sum_with_yearly_shuffle(
            sales, keys, zero_if_null("unit_sales"), "unit_sales"
        )
    return sales.groupBy(*keys, month_index("date").alias("month")).agg(
        sum_or_zero("unit_sales").alias("unit_sales")
    )


def monthly_sales(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``sale_count`` and ``unit_sales`` for each key and month with at least one sale."""
    return sales.groupBy(*keys, month_index("date").alias("month")).agg(
        F.count("*").alias("sale_count"), sum_or_zero("unit_sales").alias("unit_sales")
    )


def monthly_events(
    events: DataFrame,
    *more_keys: Column | str,
    name: str = "sum_events",
    by_year: bool = False,
) -> DataFrame:
    """Count events of all types for each account and month with at least one event."""
    if by_year:
        return _sum_with_yearly_shuffle(events, ["acct_id", *more_keys], F.lit(1), name)
    return events.groupBy(
        "acct_id", *more_keys, month_index("date").alias("month")
    ).agg(F.count("*").alias(name))


def get_measure_columns(
    sums: DataFrame, keys: Sequence[str] = ("acct_id",)
) -> list[str]:
    """Return all column names except the keys and ``month``."""
    return [column for column in sums.columns if column not in (*keys, "month")]


def combine_sums(sums: DataFrame) -> DataFrame:
    """Aggregate unioned sums to one row per account and month. A measure that is null in every row stays null."""
    return sums.groupBy("acct_id", "month").agg(
        *(F.sum(name).alias(name) for name in get_measure_columns(sums))
    )


def focus_account(focus_product: str) -> Column:
    """Return ``acct_id`` for sales of the focus product, and null otherwise."""
    return F.when(F.col("product_name") == focus_product, F.col("acct_id")).alias(
        "acct_id"
    )


def focus_and_rest(
    sales: DataFrame,
    focus_product: str,
    *more_keys: Column | str,
    by_year: bool = False,
) -> DataFrame:
    """Sum monthly focus product units per account, grouping all other sales under a null account.

    Both the per-account series and the market totals derive from this result, so the sales are scanned only once.
    """
    return monthly_units(
        sales, focus_account(focus_product), *more_keys, by_year=by_year
    )


def filter_known_accounts(sums: DataFrame) -> DataFrame:
    """Keep monthly sums with a non-null account. The filter is not pushed down, so market totals can share the scan."""
    return filter_without_pushdown(sums, F.col("acct_id").isNotNull())


def filter_purchase_months(sums: DataFrame) -> DataFrame:
    """Keep monthly sums with a non-null account and positive unit sales net of returns."""
    return filter_known_accounts(sums.filter("unit_sales > 0"))


def month_totals(sales: DataFrame) -> DataFrame:
    """Sum units across all accounts and products for each month with at least one sale."""
    require_columns(sales, ("date", "unit_sales"), "month_totals input")
    totals_df = sales.groupBy(month_start("date").alias("date")).agg(
        sum_or_zero("unit_sales").alias("all_product_unit_sales")
    )
    return require_columns(totals_df, MONTH_TOTAL_COLUMNS, "month_totals")


def pivot_products(sales: DataFrame, products: Sequence[str]) -> DataFrame:
    """Pivot monthly units into one column per product (null if it has no sales), plus their ``complete_total``.

    Conditional aggregation needs one shuffle, whereas ``pivot`` needs two.
    """
    units = zero_if_null("unit_sales")
    product_sums = {
        product: F.sum(F.when(F.col("product_name") == product, units))
        for product in products
    }
    return sales.groupBy(month_start("date").alias("date")).agg(
        *(
            product_sum.alias(f"unit_sales_{product.lower()}")
            for product, product_sum in product_sums.items()
        ),
        sum_columns(product_sums.values()).alias("complete_total"),
    )


def _sum_with_yearly_shuffle(
    df: DataFrame, keys: Sequence[Column | str], value: Column, name: str
) -> DataFrame:
    keyed_df = df.select(*keys, month_index("date").alias("month"), value.alias(name))
    key_cols = keyed_df.columns[:-2]
    month_offset = F.pmod("month", F.lit(12))
    month_sums = (F.sum(F.when(month_offset == i, F.col(name))) for i in range(12))
    yearly_df = keyed_df.groupBy(
        *key_cols, (F.col("month") - month_offset).alias("_january")
    ).agg(F.array(*month_sums).alias("_cells"))
    monthly_df = yearly_df.select(
        "*", F.posexplode("_cells").alias("_place", name)
    ).filter(F.isnotnull(name))
    return monthly_df.select(
        *key_cols, (F.col("_january") + F.col("_place")).alias("month"), name
    )
