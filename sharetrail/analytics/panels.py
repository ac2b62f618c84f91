"""Variants and subsets of the feature table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetrail.functions.series import MonthlySeries
from sharetrail.operators.arranging import filter_without_pushdown
from sharetrail.operators.features import (
    account_sums,
    activity_layout,
    feature_layout,
    build_histories,
    share_layout,
)
from sharetrail.operators.series import Layout, unpack
from sharetrail.settings import DEFAULT_SETTINGS, FOCUS_PRODUCT, FeatureSettings

# Default weight lists to compare, oldest month first. The length of each list sets its window size.
SWEEP_WEIGHTS = ((0.4, 0.6), (0.2, 0.2, 0.6), (0.1, 0.1, 0.1, 0.1, 0.2, 0.4))
TRAILING_MEASURES = (
    "lagged_unit_sales",
    "lagged_market_share",
    "lagged_sum_events",
    "lagged_weighted_sum_events",
)


def sweep_window_settings(
    sales: DataFrame,
    events: DataFrame,
    weight_lists: Sequence[Sequence[float]] = SWEEP_WEIGHTS,
    focus_product: str = FOCUS_PRODUCT,
) -> DataFrame:
    """Compute trailing features for each weight list, reusing the same packed histories to avoid extra shuffles."""
    if not weight_lists or len({len(weights) for weights in weight_lists}) < len(
        weight_lists
    ):
        raise ValueError(
            "weight_lists must hold one or more lists, all of different lengths"
        )
    measures, variants = {}, []
    for weights in weight_lists:
        window_size = len(weights)
        layout = feature_layout(
            FeatureSettings(focus_product, window_size, window_size, weights)
        )
        measures |= {
            f"{name}_{window_size}": layout.measures[name] for name in TRAILING_MEASURES
        }
        trailing_cols = (
            F.col(f"{name}_{window_size}").alias(name) for name in TRAILING_MEASURES
        )
        variants.append(
            F.struct(F.lit(window_size).alias("window_months"), *trailing_cols)
        )
    histories = build_histories(account_sums(sales, events, focus_product))
    df = unpack(histories, ["acct_id"], Layout(layout.first, layout.last, measures))
    return df.select("*", F.inline(F.array(*variants))).select(
        "window_months", "acct_id", "date", *TRAILING_MEASURES
    )


def sample_accounts(df: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all rows for a random ``fraction`` of accounts. Sampling depends only on the account ID and the seed."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction!r}")
    return df.filter(
        F.pmod(F.xxhash64(F.lit(seed), "acct_id"), F.lit(2**32)) < fraction * 2**32
    )


def get_account_history(
    sales: DataFrame,
    events: DataFrame,
    account_id: str | None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one account's months with share or activity data. Measures are null outside their series' date range.

    Other accounts' sales only contribute to market totals, so the shuffle size is bounded by the number of months.
    """
    is_target_account = F.col("acct_id") == account_id
    masked_sales = sales.withColumn(
        "acct_id", F.when(is_target_account, F.col("acct_id"))
    )
    histories = build_histories(
        account_sums(
            masked_sales, events.filter(is_target_account), settings.focus_product
        )
    )
    share = share_layout(settings)
    activity = activity_layout(settings)
    measures = {
        name: F.when(layout.has_month(), value)
        for layout in (share, activity)
        for name, value in layout.measures.items()
    }
    measures["in_either"] = share.has_month() | activity.has_month()
    combined_layout = Layout(
        F.least(share.first, activity.first),
        F.greatest(share.last, activity.last),
        measures,
    )
    return (
        unpack(histories, ["acct_id"], combined_layout)
        .filter("in_either")
        .drop("in_either")
    )


def find_largest_uncontacted_buyer(
    sales: DataFrame, events: DataFrame, focus_product: str = FOCUS_PRODUCT
) -> str | None:
    """Return the top focus product buyer by units with no contact in the latest sales month. Lowest ID breaks ties."""
    units, contacts, market = map(
        MonthlySeries, ("unit_sales", "sum_events", "total_unit_sales")
    )
    is_candidate = (
        F.col("acct_id").isNotNull()
        & units.first.isNotNull()
        & (contacts.at(market.last) == 0)
    )
    buyers = filter_without_pushdown(
        build_histories(account_sums(sales, events, focus_product)), is_candidate
    )
    total_units = F.aggregate(
        F.map_values(units.values), F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return buyers.agg(
        F.min(F.struct((-total_units).alias("order"), "acct_id"))["acct_id"]
    ).first()[0]
