"""Estimate the effect of a new contact by matching to uncontacted accounts in the same area with similar prior sales.

Individual case-control pairs are never materialized. Both groups are aggregated to one row per area, month and
pre-period unit total, so the nearest controls are adjacent rows in a short sorted list. Integers whose absolute values
sum to n have at most about 2 * sqrt(n) distinct values, regardless of the number of accounts in an area.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharetrail.functions.numbers import sum_columns, zero_if_null
from sharetrail.functions.series import MonthlySeries
from sharetrail.operators.arranging import filter_without_pushdown
from sharetrail.operators.features import account_sums
from sharetrail.operators.monthly import get_measure_columns
from sharetrail.operators.series import Layout, pack_series, unpack, with_totals
from sharetrail.operators.skew import join_group_aggregates, compute_group_aggregates
from sharetrail.runtime import checkpoint_dataframe
from sharetrail.settings import FOCUS_PRODUCT, require_positive


def match_controls(
    sales: DataFrame,
    events: DataFrame,
    areas: DataFrame,
    focus_product: str = FOCUS_PRODUCT,
    months: int = 3,
) -> DataFrame:
    """Match cases to their nearest controls and return one difference-in-differences estimate per case.

    A case is an account-month with a contact and none in the preceding ``months`` months (the pre-period). The
    post-period has the same length and starts in the contact month; both must fall within the overall sales date range.
    Controls are accounts in the same area with no contact in either period. A case matches the controls nearest to it
    in pre-period units, including ties. ``effect`` is the case's change in units minus the controls' mean change, or
    null if there is no match.
    """
    require_positive("months", months)
    monthly_totals = account_sums(sales, events, focus_product)
    account_areas = areas.select("acct_id", "area_id").dropna()
    packed = account_areas.join(
        pack_series(monthly_totals, ["acct_id"], get_measure_columns(monthly_totals)),
        "acct_id",
        "left",
    )
    packed = checkpoint_dataframe(with_totals(packed, monthly_totals, "unit_sales"))
    units, contacts, market = map(
        MonthlySeries, ("unit_sales", "sum_events", "total_unit_sales")
    )
    pre_lags = range(1, months + 1)
    post_lags = range(1 - months, 1)
    no_recent_contact = sum_columns(map(contacts.value, pre_lags)) == 0
    measures = {
        "units_before": sum_columns(map(units.value, pre_lags)),
        "units_after": sum_columns(map(units.value, post_lags)),
        "is_case": no_recent_contact & (contacts.value() > 0),
        "is_control": no_recent_contact
        & (sum_columns(map(contacts.value, post_lags)) == 0),
    }
    account_months = unpack(
        packed,
        ["acct_id", "area_id"],
        Layout(market.first + months, market.last + 1 - months, measures),
    )
    candidates = filter_without_pushdown(
        account_months, F.col("is_case") | F.col("is_control")
    )
    candidates = candidates.withColumn(
        "level", F.struct("area_id", "date", "units_before")
    )

    units_change = F.col("units_after") - F.col("units_before")
    control_aggs = F.count_if("is_control").alias("size"), F.sum(
        F.when(F.col("is_control"), units_change)
    ).alias("change")
    strata = _with_nearest_controls(
        compute_group_aggregates(candidates, "level", "acct_id", *control_aggs)
    )
    return join_group_aggregates(
        candidates.filter("is_case").hint("merge"), strata, "level", "acct_id"
    ).select(
        *(
            "acct_id",
            "date",
            "area_id",
            "units_before",
            "units_after",
            "control_count",
            "match_distance",
        ),
        (units_change - F.try_divide("control_change", "control_count")).alias(
            "effect"
        ),
    )


def _with_nearest_controls(strata: DataFrame) -> DataFrame:
    units = F.col("level.units_before")
    area_month_window = Window.partitionBy("level.area_id", "level.date")
    nearest = F.last(
        F.when(F.col("size") > 0, F.struct(units.alias("units"), "size", "change")),
        ignorenulls=True,
    )
    neighbours = {
        "at_or_below": nearest.over(
            area_month_window.orderBy(units).rowsBetween(Window.unboundedPreceding, 0)
        ),
        "above": nearest.over(
            area_month_window.orderBy(units.desc()).rowsBetween(
                Window.unboundedPreceding, -1
            )
        ),
    }
    distances = {side: F.abs(F.col(side)["units"] - units) for side in neighbours}
    min_distance = F.least(*distances.values())
    control_totals = (
        sum_columns(
            zero_if_null(F.when(distance == min_distance, F.col(side)[field]))
            for side, distance in distances.items()
        ).alias(name)
        for name, field in (("control_count", "size"), ("control_change", "change"))
    )
    return strata.withColumns(neighbours).select(
        *strata.columns, min_distance.alias("match_distance"), *control_totals
    )
