"""Top-down forecast of each account's focus product units.

Account-level sales are too sparse to estimate seasonality. The seasonal total is therefore forecast across all
accounts and allocated to each account in proportion to its recent share.
"""

from collections.abc import Mapping
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrail.functions.numbers import sum_columns
from sharetrail.functions.series import MonthlySeries
from sharetrail.operators.monthly import focus_and_rest
from sharetrail.operators.series import Layout, pack_series, unpack
from sharetrail.runtime import checkpoint_dataframe
from sharetrail.settings import FOCUS_PRODUCT, require_positive

BASELINE_MONTHS = 3
GROWTH_MONTHS = 6
# Weight of each month relative to the following month when computing an account's share of the total.
DECAY_FACTOR = 0.85


def backtest_units(
    sales: DataFrame, focus_product: str = FOCUS_PRODUCT, horizon: int = 3
) -> DataFrame:
    """Forecast the last ``horizon`` months from earlier sales, alongside actual units and a trailing-mean baseline."""
    require_positive("horizon", horizon)
    monthly_sales = checkpoint_dataframe(focus_and_rest(sales, focus_product))
    purchased_units = F.when(
        F.col("acct_id").isNotNull() & (F.col("unit_sales") > 0), F.col("unit_sales")
    ).otherwise(0)
    totals = dict(monthly_sales.groupBy("month").agg(F.sum(purchased_units)).collect())
    origin = max(totals, default=0) - horizon
    history = {
        month: units for month, units in sorted(totals.items()) if month <= origin
    }
    decayed_total = sum(
        units * DECAY_FACTOR ** (origin - month) for month, units in history.items()
    )
    projected_totals = [
        project_total(history, origin, step) for step in range(1, horizon + 1)
    ]
    scale_factors = [
        total / decayed_total if decayed_total else 0.0 for total in projected_totals
    ]

    def add_decayed_units(acc: Column, entry: Column) -> Column:
        return acc + F.greatest(entry["value"], F.lit(0)) * F.pow(
            DECAY_FACTOR, origin - entry["key"]
        )

    units = MonthlySeries("unit_sales")
    history_entries = F.filter(
        F.sort_array(F.map_entries(units.values)), lambda entry: entry["key"] <= origin
    )
    level = F.aggregate(history_entries, F.lit(0.0), add_decayed_units)
    accounts = (
        pack_series(monthly_sales, ["acct_id"], ["unit_sales"])
        .filter(units.first <= origin)
        .withColumn("level", level)
    )
    measures = {
        "unit_sales": units.value(),
        "baseline": sum_columns(
            units.at(F.lit(origin - lag)) for lag in range(BASELINE_MONTHS)
        )
        / BASELINE_MONTHS,
        "forecast": F.col("level")
        * F.element_at(F.lit(scale_factors), F.col("month") - origin),
    }
    return unpack(
        accounts,
        ["acct_id"],
        Layout(F.lit(origin + 1), F.lit(origin + horizon), measures),
    )


def project_total(history: Mapping[int, int], origin: int, step: int) -> float:
    """Forecast the total ``step`` months after ``origin`` as the prior-year total times recent year-over-year growth.

    Months without sales are treated as outages. Without prior-year data, the recent level is carried forward.
    """
    recent_months = [
        month
        for month in range(origin - GROWTH_MONTHS + 1, origin + 1)
        if history.get(month)
    ]
    growth_ratios = [
        history[month] / history[month - 12]
        for month in recent_months
        if history.get(month - 12)
    ]
    prior_year_total = history.get(origin + step - 12)
    if growth_ratios and prior_year_total:
        return prior_year_total * median(growth_ratios)
    return float(
        median([history[month] for month in recent_months[-BASELINE_MONTHS:]] or [0])
    )
