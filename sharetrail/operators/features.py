"""Market share, CRM activity and the feature table that joins them.

Each table is defined once, as a layout over an account's packed history. Batch runs, monthly refreshes and streams all
share these definitions. "Lagged" columns are trailing aggregates whose window includes the current month.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrail.functions.series import MonthlySeries, is_long_window
from sharetrail.operators.arranging import stack
from sharetrail.operators.cleaning import EVENT_COLUMNS, SALE_COLUMNS
from sharetrail.operators.monthly import (
    focus_and_rest,
    get_measure_columns,
    monthly_events,
)
from sharetrail.operators.series import Layout, pack_series, unpack, with_totals
from sharetrail.operators.validation import require_columns
from sharetrail.settings import DEFAULT_SETTINGS, FeatureSettings

KEY_TYPES = {"acct_id": "string", "date": "date"}
SHARE_TYPES = {
    "unit_sales": "bigint",
    "all_product_unit_sales": "bigint",
    "market_share": "double",
    "lagged_unit_sales": "double",
    "lagged_market_share": "double",
}
ACTIVITY_TYPES = {
    "sum_events": "bigint",
    "lagged_sum_events": "double",
    "lagged_weighted_sum_events": "double",
}


def build_histories(
    sums: DataFrame,
    keys: Sequence[str] = ("acct_id",),
    market_sums: DataFrame | None = None,
) -> DataFrame:
    """Pack monthly sums into one row per key, adding a market total series for each unit sales measure.

    Pass ``market_sums`` to compute the same market totals from a cheaper source.
    """
    measures = get_measure_columns(sums, keys)
    unit_measures = [measure for measure in measures if measure.endswith("unit_sales")]
    packed_df = pack_series(sums, keys, measures)
    return (
        with_totals(
            packed_df, sums if market_sums is None else market_sums, *unit_measures
        )
        if unit_measures
        else packed_df
    )


def share_measures(
    units: MonthlySeries, market_total: Column, window_size: int
) -> dict[str, Column]:
    """Return unit sales, their trailing mean and each as a share of the month's total (null if the total is 0)."""
    current_units = units.value()
    trailing_mean = units.trailing_mean(window_size)
    return {
        "unit_sales": current_units,
        "all_product_unit_sales": market_total,
        "market_share": F.try_divide(current_units, market_total),
        "lagged_unit_sales": trailing_mean,
        "lagged_market_share": F.try_divide(trailing_mean, market_total),
    }


def activity_measures(
    events: MonthlySeries, settings: FeatureSettings
) -> dict[str, Column]:
    """Return the event count, its trailing mean and its weighted trailing sum."""
    return {
        "sum_events": events.value(),
        "lagged_sum_events": events.trailing_mean(settings.events_window),
        "lagged_weighted_sum_events": events.trailing_weighted_sum(
            settings.event_weights
        ),
    }


def share_layout(settings: FeatureSettings, prefix: str = "") -> Layout:
    """Build the market share layout, covering all market months for accounts with any sale, even of 0 units."""
    dense = is_long_window(settings.sales_window)
    market = MonthlySeries(f"total_{prefix}unit_sales", dense=dense)
    units = MonthlySeries(f"{prefix}unit_sales", since=market.first, dense=dense)
    first_month = F.when(units.first.isNotNull(), market.first)
    return Layout(
        first_month,
        market.last,
        share_measures(units, market.value(), settings.sales_window),
    )


def activity_layout(settings: FeatureSettings, prefix: str = "") -> Layout:
    """Build the CRM activity layout, covering each account's first through last event month."""
    dense = is_long_window(max(settings.events_window, len(settings.event_weights)))
    events = MonthlySeries(f"{prefix}sum_events", dense=dense)
    return Layout(events.first, events.last, activity_measures(events, settings))


def feature_layout(settings: FeatureSettings, prefix: str = "") -> Layout:
    """Inner join the share and activity layouts on month. Trailing windows still include earlier months."""
    return share_layout(settings, prefix).join(activity_layout(settings, prefix))


@dataclass(frozen=True)
class AccountTable:
    """Definition of a table with one row per account and month.

    Attributes:
        name: Table name used in stores and error messages.
        measure_types: Names and data types of the columns that follow the keys.
        layout: Function that builds the table's layout from the settings and a series name prefix.
    """

    name: str
    measure_types: dict[str, str]
    layout: Callable[[FeatureSettings, str], Layout]

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return ", ".join(
            f"{column} {dtype}"
            for column, dtype in (KEY_TYPES | self.measure_types).items()
        )

    def build(self, packed_df: DataFrame, settings: FeatureSettings) -> DataFrame:
        """Build the table from the output of :func:`build_histories`."""
        df = unpack(packed_df, ["acct_id"], self.layout(settings, ""))
        return require_columns(df, KEY_TYPES | self.measure_types, self.name)


MARKET_SHARE = AccountTable("market_share", SHARE_TYPES, share_layout)
CRM_ACTIVITY = AccountTable("crm_activity", ACTIVITY_TYPES, activity_layout)
ACCOUNT_FEATURES = AccountTable(
    "account_features", SHARE_TYPES | ACTIVITY_TYPES, feature_layout
)


def account_sums(
    sales: DataFrame, events: DataFrame, focus_product: str, *, by_year: bool = False
) -> DataFrame:
    """Union the monthly ``unit_sales`` and ``sum_events`` aggregates that feed the feature table.

    ``by_year`` affects only the shuffle strategy; see :mod:`sharetrail.operators.monthly`.
    """
    require_columns(sales, SALE_COLUMNS, "sales")
    require_columns(events, EVENT_COLUMNS, "events")
    return stack(
        [
            focus_and_rest(sales, focus_product, by_year=by_year),
            monthly_events(events, by_year=by_year),
        ]
    )


def market_share(
    sales: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each buyer's monthly focus product units as a share of units across all accounts and products."""
    require_columns(sales, SALE_COLUMNS, "sales")
    return MARKET_SHARE.build(
        build_histories(focus_and_rest(sales, settings.focus_product)), settings
    )


def crm_activity(
    events: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute gap-filled monthly event counts and trailing aggregates for each account."""
    require_columns(events, EVENT_COLUMNS, "events")
    return CRM_ACTIVITY.build(build_histories(monthly_events(events)), settings)


def account_features(
    sales: DataFrame, events: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the inner join of :func:`market_share` and :func:`crm_activity` on account and month.

    Each input is scanned once. The result is partitioned by account, so grouping it by account needs no extra shuffle.
    """
    return ACCOUNT_FEATURES.build(
        build_histories(account_sums(sales, events, settings.focus_product)), settings
    )
