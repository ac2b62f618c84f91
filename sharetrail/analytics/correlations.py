"""Correlation and response analyses of contacts and sales in the feature table."""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharetrail.functions.numbers import correlation, clipped_log1p
from sharetrail.operators.ranking import with_centred_ranks, flag_median_rows
from sharetrail.runtime import checkpoint_dataframe, create_small_dataframe
from sharetrail.settings import DEFAULT_SETTINGS, require_positive

CRM_MEASURES = ("sum_events", "lagged_sum_events", "lagged_weighted_sum_events")
SALES_MEASURES = (
    "unit_sales",
    "market_share",
    "lagged_unit_sales",
    "lagged_market_share",
)


def compute_pearson_correlations(features: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each CRM measure with each sales measure, using pairwise complete rows."""
    pairs = list(product(CRM_MEASURES, SALES_MEASURES))
    pair_structs = (
        F.struct(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
        for x, y in pairs
    )
    exploded = features.select(
        F.posexplode(F.array(*pair_structs)).alias("pair", "values")
    )
    complete_pairs = exploded.select("pair", "values.*").dropna()
    correlations = complete_pairs.groupBy("pair").agg(
        F.count("*").alias("pair_count"), correlation("x", "y").alias("correlation")
    )
    labels = [(index, *pair) for index, pair in enumerate(pairs)]
    all_pairs = create_small_dataframe(
        features.sparkSession,
        labels,
        "pair int, crm_measure string, sales_measure string",
    )
    return (
        all_pairs.join(correlations, "pair", "left")
        .drop("pair")
        .fillna({"pair_count": 0})
    )


def compute_spearman_correlations(features: DataFrame) -> DataFrame:
    """Compute the Spearman correlation of ``sum_events`` and ``unit_sales``, per year and overall (``all``).

    Both columns are small integers, so rows are first aggregated to counts per value pair. This gives exact ranks
    without sorting the input rows.
    """
    counts = features.groupBy(
        F.year("date").alias("year"), "sum_events", "unit_sales"
    ).agg(F.count("*").alias("rows"))
    periods = F.array(F.lpad(F.col("year").cast("string"), 4, "0"), F.lit("all"))
    period_counts = checkpoint_dataframe(counts).withColumn(
        "period", F.explode(periods)
    )
    ranked = period_counts
    for measure in ("sum_events", "unit_sales"):
        ranked = ranked.join(
            with_centred_ranks(period_counts, "period", measure, "rows"),
            ["period", measure],
        )
    weight = F.col("rows")
    x = F.col("sum_events_rank")
    y = F.col("unit_sales_rank")
    coefficient = F.try_divide(
        F.sum(weight * x * y), F.sqrt(F.sum(weight * x * x) * F.sum(weight * y * y))
    )
    return ranked.groupBy("period").agg(
        F.sum(weight).alias("pair_count"), coefficient.alias("correlation")
    )


def compute_lag_correlations(features: DataFrame, max_lag: int = 6) -> DataFrame:
    """Compute the within-account correlation of contacts with sales ``lag_months`` later, both log-transformed.

    Pairs are demeaned per account and lag, so differences in account size are not mistaken for an effect.
    """
    require_positive("max_lag", max_lag)
    lags = range(-max_lag, max_lag + 1)
    # An account's feature rows have no gaps, so a row offset equals a month offset.
    account_window = Window.partitionBy("acct_id").orderBy("date")
    series = features.select(
        "acct_id",
        "date",
        clipped_log1p("sum_events").alias("x"),
        clipped_log1p("unit_sales").alias("y"),
    )
    shifted = series.withColumn(
        "later", F.array(*(F.lead("y", lag).over(account_window) for lag in lags))
    )
    pairs = shifted.select(
        "acct_id", "x", F.posexplode("later").alias("place", "y")
    ).filter("y IS NOT NULL")
    pair_count = F.count("*")
    account_stats = pairs.groupBy("acct_id", "place").agg(
        pair_count.alias("pair_count"),
        (pair_count * F.var_pop("x")).alias("xx"),
        (pair_count * F.var_pop("y")).alias("yy"),
        (pair_count * F.covar_pop("x", "y")).alias("xy"),
    )
    correlations = account_stats.groupBy("place").agg(
        F.sum("pair_count").alias("pair_count"),
        F.try_divide(F.sum("xy"), F.sqrt(F.sum("xx") * F.sum("yy"))).alias(
            "correlation"
        ),
    )
    all_lags = create_small_dataframe(
        features.sparkSession, enumerate(lags), "place int, lag_months int"
    )
    return (
        all_lags.join(correlations, "place", "left")
        .drop("place")
        .fillna({"pair_count": 0})
    )


def compute_response_curve(
    features: DataFrame,
    events_window: int = DEFAULT_SETTINGS.events_window,
    max_contacts: int = 10,
) -> DataFrame:
    """Aggregate focus product sales by contact count in the features' ``events_window``, capped at ``max_contacts``."""
    contacts = (
        F.least(F.rint(F.col("lagged_sum_events") * events_window), F.lit(max_contacts))
        .cast("int")
        .alias("contacts")
    )
    account_counts = (
        features.filter("lagged_sum_events IS NOT NULL")
        .groupBy("acct_id", contacts, "unit_sales")
        .count()
    )
    is_first = (
        F.row_number().over(
            Window.partitionBy("acct_id", "contacts").orderBy("unit_sales")
        )
        == 1
    )
    histogram = (
        account_counts.withColumn("is_first", is_first)
        .groupBy("contacts", "unit_sales")
        .agg(
            F.sum("count").alias("months"), F.count_if("is_first").alias("new_accounts")
        )
    )
    month_count = F.col("months")
    units = F.col("unit_sales")
    return (
        flag_median_rows(histogram, "contacts", "unit_sales", "months")
        .groupBy("contacts")
        .agg(
            F.sum(month_count).alias("month_count"),
            F.sum("new_accounts").alias("account_count"),
            (F.sum(month_count * units) / F.sum(month_count)).alias("mean_unit_sales"),
            F.avg(F.when(F.col("is_middle"), units)).alias("median_unit_sales"),
            (
                F.sum(F.when(units > 0, month_count).otherwise(0)) / F.sum(month_count)
            ).alias("buying_rate"),
        )
    )


def estimate_purchase_rate_lift(
    features: DataFrame, resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Estimate the yearly purchase rate difference between months with and without a contact.

    The standard error is bootstrapped over accounts. Each account-year reduces to a profile of four month counts, with
    only 1,819 possible combinations, and Spark counts the accounts per profile. Sampling accounts with replacement is
    then equivalent to one multinomial draw over the profiles, so the bootstrap cost does not grow with the data.
    """
    require_positive("resamples", resamples)
    has_contact = F.col("sum_events") > 0
    has_purchase = F.col("unit_sales") > 0
    conditions = {
        "contacted": has_contact,
        "contacted_buys": has_contact & has_purchase,
        "other": ~has_contact,
        "other_buys": ~has_contact & has_purchase,
    }
    profile_cols = list(conditions)
    account_years = features.groupBy("acct_id", F.year("date").alias("sales_year")).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )

    # Nested so that Spark serializes it by value and executors do not need this package installed.
    def bootstrap_year(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in profile_cols])
        month_counts = np.column_stack(
            [table[name].to_numpy() for name in profile_cols]
        )
        account_counts = table["count"].to_numpy()
        year = table["sales_year"][0].as_py()

        def compute_rate_diffs(weights: np.ndarray) -> np.ndarray:
            totals = weights @ month_counts
            totals = totals[(totals[:, 0] > 0) & (totals[:, 2] > 0)]
            return totals[:, 1] / totals[:, 0] - totals[:, 3] / totals[:, 2]

        rng = np.random.default_rng([seed, abs(year)])
        bootstrap_diffs = compute_rate_diffs(
            rng.multinomial(
                account_counts.sum(),
                account_counts / account_counts.sum(),
                size=resamples,
            )
        )
        observed_diff = compute_rate_diffs(account_counts[None, :])
        columns = {
            "sales_year": pa.array([year], pa.int32()),
            "account_count": pa.array([account_counts.sum()], pa.int64()),
            "rate_gap": pa.array([observed_diff.sum()], pa.float64()),
            "std_error": pa.array(
                [bootstrap_diffs.std(ddof=1) if len(bootstrap_diffs) > 1 else None],
                pa.float64(),
            ),
        }
        return pa.table(columns).slice(0, len(observed_diff))

    schema = "sales_year int, account_count bigint, rate_gap double, std_error double"
    return (
        account_years.groupBy("sales_year", *profile_cols)
        .count()
        .groupBy("sales_year")
        .applyInArrow(bootstrap_year, schema)
    )
