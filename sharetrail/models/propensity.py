"""Estimate the probability that an account buys the focus product next month."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrail.functions.numbers import clipped_log1p
from sharetrail.functions.series import MonthlySeries
from sharetrail.operators.features import account_sums, feature_layout, build_histories
from sharetrail.operators.regression import logistic_probability
from sharetrail.operators.series import Layout, unpack
from sharetrail.runtime import checkpoint_dataframe
from sharetrail.settings import FOCUS_PRODUCT, FeatureSettings, require_positive


def score_accounts(
    sales: DataFrame,
    events: DataFrame,
    focus_product: str = FOCUS_PRODUCT,
    scored_months: int = 6,
) -> DataFrame:
    """Return the next-month purchase label and probability for the feature rows of the last ``scored_months``.

    A logistic regression is trained on the earlier rows. Whether an account has a feature row depends on its later
    sales and contacts, so training uses only rows that existed as of the first scored month. This prevents data
    leakage: no score depends on anything dated after its own month.
    """
    require_positive("scored_months", scored_months)
    month = F.col("month")
    market = MonthlySeries("total_unit_sales")
    units = MonthlySeries("unit_sales")
    contacts = MonthlySeries("sum_events")
    scoring_start = market.last - (scored_months - 1)
    predictors = _build_predictors(units, contacts)
    measures = {
        "bought_next": F.when(month < market.last, units.value(-1) > 0),
        **predictors,
    }
    full_layout = feature_layout(FeatureSettings(focus_product))
    histories = checkpoint_dataframe(
        build_histories(account_sums(sales, events, focus_product))
    )

    last_known_contact = F.array_max(
        F.filter(F.map_keys(contacts.values), lambda key: key <= scoring_start)
    )
    has_history = (units.first <= scoring_start) & (contacts.first <= scoring_start)
    training_layout = Layout(
        F.when(has_history, full_layout.first),
        F.least(last_known_contact, scoring_start - 1),
        measures,
    )
    probability = logistic_probability(
        unpack(histories, ["acct_id"], training_layout), "bought_next", list(predictors)
    )

    scoring_df = unpack(
        histories,
        ["acct_id"],
        full_layout.join(Layout(scoring_start, market.last, measures)),
    )
    return scoring_df.select(
        "acct_id", "date", "bought_next", probability.alias("probability")
    )


def _build_predictors(
    units: MonthlySeries, contacts: MonthlySeries
) -> dict[str, Column]:
    """Build an account's point-in-time predictors as of the end of the row's month."""
    month = F.col("month")
    season_angle = month * (math.tau / 12)
    tenure_months = F.when(units.first <= month, month - units.first + 1).otherwise(0)
    return {
        "units_now": clipped_log1p(units.value()),
        "units_quarter": clipped_log1p(units.recent_sum(3)),
        "units_year": clipped_log1p(units.recent_sum(12)),
        "has_bought": (tenure_months > 0).cast("double"),
        "tenure": clipped_log1p(F.least(tenure_months, F.lit(12))),
        "contacts_now": clipped_log1p(contacts.value()),
        "contacts_quarter": clipped_log1p(contacts.recent_sum(3)),
        "season_sine": F.sin(season_angle),
        "season_cosine": F.cos(season_angle),
    }
