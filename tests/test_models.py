"""Validate models against dense solvers, simulated effects and holdout months."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from sharetrail.errors import ConvergenceWarning
from sharetrail.operators.kmeans import fit_centroids
from sharetrail.plans import modelling
from sharetrail.plans.catalog import JOBS
from tests.helpers import (
    assert_rows_equal,
    configured,
    make_event,
    run_reference_sql,
    month,
    make_sale,
)
from tests.samples import generate_edge_case_tables

MODEL_JOBS = [
    name for name, job in JOBS.items() if job.__module__ == modelling.__name__
]


@pytest.fixture(params=["small_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def monotonous_data(data_folder):
    """Create a dataset of three accounts, each with one identical sale and contact per month."""
    account_months = [
        (account, month_num) for account in "ABC" for month_num in range(1, 13)
    ]
    return data_folder(
        sale_records=[
            make_sale(account, "q", month_num, 1)
            for account, month_num in account_months
        ],
        crm_events=[
            make_event(account, month_num) for account, month_num in account_months
        ],
        account_areas=[("A", 1)],
        allergy_surveys=[
            (month_num, 1, month(month_num), 10, 1) for month_num in range(1, 13)
        ],
        weather_reports=[
            (1, month(month_num), None, None) for month_num in range(1, 13)
        ],
    )


def load_feature_rows(data_dir: str) -> pd.DataFrame:
    features_pdf = (
        run_reference_sql(data_dir, "account_features")
        .df()
        .sort_values(["acct_id", "date"])
    )
    return features_pdf.assign(
        y=np.log1p(features_pdf.unit_sales.clip(lower=0)),
        x=np.log1p(features_pdf.sum_events),
        constant=1.0,
    )


def test_two_way_slope_matches_dummy_variable_regression(spark, data):
    features_pdf = load_feature_rows(data).dropna(subset="lagged_weighted_sum_events")
    dummies = pd.get_dummies(features_pdf.acct_id), pd.get_dummies(features_pdf.date)
    design = np.column_stack(
        [np.log1p(features_pdf.lagged_weighted_sum_events), *dummies]
    )
    slope = np.linalg.lstsq(design, features_pdf.y)[0][0]
    expected = (
        slope,
        len(features_pdf),
        features_pdf.acct_id.nunique(),
        features_pdf.date.nunique(),
    )
    assert_rows_equal(modelling.contact_effect_two_way(spark, data), [expected])


def test_two_way_slope_is_null_when_accounts_have_identical_contacts(
    spark, data_folder
):
    account_months = [
        (account, month_num) for account in "ABC" for month_num in range(1, 10)
    ]
    data_dir = data_folder(
        sale_records=[
            make_sale(account, "q", month_num, ord(account) * month_num % 7)
            for account, month_num in account_months
        ],
        crm_events=[
            make_event(account, month_num)
            for account, month_num in account_months
            for _ in range(1 + month_num * month_num % 5)
        ],
    )
    assert_rows_equal(
        modelling.contact_effect_two_way(spark, data_dir), [(None, 21, 3, 7)]
    )


@pytest.mark.filterwarnings("error::sharetrail.errors.ConvergenceWarning")
def test_two_way_slope_keeps_all_rows_when_outlier_date_extends_calendar(
    spark, data_folder
):
    account_months = [
        (account, month_num) for account in "ABC" for month_num in range(1, 10)
    ]
    data_dir = data_folder(
        sale_records=[make_sale(a, "q", m, ord(a) * m % 7) for a, m in account_months]
        + [("A", "q", date(202, 1, 1), 1, None)],
        crm_events=[
            make_event(a, m)
            for a, m in account_months
            for _ in range(1 + ord(a) * m % 4)
        ]
        + [("A", "call", "0202-01-01")],
    )
    features_pdf = load_feature_rows(data_dir).dropna(
        subset="lagged_weighted_sum_events"
    )
    # A single-row month is fitted exactly by its fixed effect, so it does not affect the slope.
    non_singleton_pdf = features_pdf[features_pdf.duplicated("date", keep=False)]
    dummies = pd.get_dummies(non_singleton_pdf.acct_id), pd.get_dummies(
        non_singleton_pdf.date
    )
    slope = np.linalg.lstsq(
        np.column_stack(
            [np.log1p(non_singleton_pdf.lagged_weighted_sum_events), *dummies]
        ),
        non_singleton_pdf.y,
    )[0][0]
    assert len(features_pdf) > 21_000
    assert_rows_equal(
        modelling.contact_effect_two_way(spark, data_dir),
        [(slope, len(features_pdf), 3, features_pdf.date.nunique())],
    )


def test_kmeans_warns_when_not_converged(spark):
    with pytest.warns(ConvergenceWarning, match="did not converge in 1 iterations"):
        fit_centroids(
            spark.range(100).selectExpr("id", "id / 10 AS x"),
            "id",
            ["x"],
            k=2,
            max_iterations=1,
        )


def test_event_weights_match_dense_least_squares(spark, data):
    pdf = load_feature_rows(data)
    pdf = pdf.assign(
        x1=pdf.groupby("acct_id").x.shift(1), x2=pdf.groupby("acct_id").x.shift(2)
    ).dropna(subset="x2")
    slopes = np.linalg.lstsq(pdf[["x", "x1", "x2", "constant"]], pdf.y)[0][:3]
    expected = [
        (lag, slope, slope / slopes.sum(), len(pdf)) for lag, slope in enumerate(slopes)
    ]
    assert_rows_equal(modelling.learn_event_weights(spark, data), expected)


def test_demand_regression_matches_dense_least_squares(spark, data):
    pdf = (
        load_feature_rows(data)
        .merge(run_reference_sql(data, "allergy_weather_features").df())
        .dropna(subset="allergy_rate")
    )
    pdf = pdf.merge(run_reference_sql(data, "monthly_rival_counts").df(), how="left")
    design = np.column_stack(
        [
            pdf.constant,
            pdf.x,
            np.log1p(pdf.sum_rival_events.fillna(0)),
            pdf.allergy_rate,
        ]
    )
    coefficients, (squared_error,), *_ = np.linalg.lstsq(design, pdf.y)
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design.T @ design)) * squared_error / (len(pdf) - 4)
    )
    terms = ["constant", "own_events", "rival_events", "allergy_rate"]
    assert_rows_equal(
        modelling.demand_factor_regression(spark, data),
        zip(terms, coefficients, std_errors, [len(pdf)] * 4),
    )


def test_product_mix_matches_markov_chain_iteration(spark, data):
    products_by_account_month = defaultdict(list)
    purchases = run_reference_sql(data, "account_product_months").filter(
        "unit_sales > 0"
    )
    for account, product, start, _, units in purchases.fetchall():
        products_by_account_month[account, start.year * 12 + start.month].append(
            (-units, product)
        )
    top_products = {
        key: min(products)[1] for key, products in products_by_account_month.items()
    }
    transitions = {product: Counter() for product in top_products.values()}
    for (account, month_num), product in top_products.items():
        if (account, month_num + 1) in top_products:
            transitions[product][top_products[account, month_num + 1]] += 1
    transitions = {
        product: counts or Counter([product]) for product, counts in transitions.items()
    }
    start = shares = {
        product: count / len(top_products)
        for product, count in Counter(top_products.values()).items()
    }
    for _ in range(60):
        shares = {
            target: sum(
                shares[source] * counts[target] / counts.total()
                for source, counts in transitions.items()
            )
            for target in start
        }
    expected = [
        (name, start[name], counts[name] / counts.total(), shares[name])
        for name, counts in transitions.items()
    ]
    assert_rows_equal(modelling.long_run_product_mix(spark, data), expected)


def test_product_without_outgoing_transitions_is_absorbing(spark, data_folder):
    data_dir = data_folder(
        sale_records=[
            make_sale("A", "q", 1, 1),
            make_sale("A", "p", 2, 1),
            make_sale("A", "q", 4, 1),
        ]
    )
    expected = [("Plimsorin", 1 / 3, 1.0, 1.0), ("Quandrivex", 2 / 3, 0.0, 0.0)]
    assert_rows_equal(modelling.long_run_product_mix(spark, data_dir), expected)


def test_weather_predicts_holdout_allergy_rates(spark, medium_data):
    result_pdf = modelling.allergy_from_weather(spark, medium_data).toPandas()
    assert (
        result_pdf.predicted_rate.between(0, 1).all()
        and result_pdf[result_pdf.held_out].date.nunique() == 6
    )
    holdout_pdf = result_pdf[result_pdf.held_out].dropna()
    mse = ((holdout_pdf.predicted_rate - holdout_pdf.allergy_rate) ** 2).mean()
    baseline_mse = (
        (
            result_pdf[~result_pdf.held_out].allergy_rate.mean()
            - holdout_pdf.allergy_rate
        )
        ** 2
    ).mean()
    assert len(holdout_pdf) >= 100 and mse <= 0.7 * baseline_mse


def test_allergy_rate_is_predicted_for_every_area_month_with_weather(
    spark, awkward_data
):
    tables = generate_edge_case_tables(seed=1)
    area_months = {
        (area, day.replace(day=1))
        for area, day, *_ in tables["weather_reports"]
        if area and day
    }
    observed_rates = {
        row[:2]: row[2]
        for row in run_reference_sql(awkward_data, "allergy_rates").fetchall()
    }
    holdout_start = sorted({month_start for _, month_start in area_months})[-6]
    result_df = modelling.allergy_from_weather(spark, awkward_data)
    expected = [
        (*key, observed_rates.get(key), key[1] >= holdout_start) for key in area_months
    ]
    assert_rows_equal(
        result_df.where("predicted_rate BETWEEN 0 AND 1").drop("predicted_rate"),
        expected,
    )


def test_propensity_ranks_holdout_buyers(spark, medium_data):
    result_pdf = modelling.purchase_propensity(spark, medium_data).toPandas()
    assert result_pdf.probability.between(0, 1).all()
    holdout_pdf = result_pdf.dropna().astype({"bought_next": bool})
    positives = holdout_pdf.bought_next.sum()
    negatives = (~holdout_pdf.bought_next).sum()
    auc = (
        holdout_pdf.probability.rank()[holdout_pdf.bought_next].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert auc >= 0.68
    assert (
        (holdout_pdf.probability - holdout_pdf.bought_next) ** 2
    ).mean() < holdout_pdf.bought_next.var(ddof=0)


def test_propensity_labels_last_six_months_of_features(spark, data):
    shares_pdf = run_reference_sql(data, "market_share").df().sort_values("date")
    shares_pdf["next_units"] = shares_pdf.groupby("acct_id").unit_sales.shift(-1)
    recent_pdf = load_feature_rows(data).merge(
        shares_pdf[shares_pdf.date.isin(shares_pdf.date.unique()[-6:])],
        on=["acct_id", "date"],
    )
    expected = [
        (
            row.acct_id,
            row.date.date(),
            None if pd.isna(row.next_units) else row.next_units > 0,
        )
        for row in recent_pdf.itertuples()
    ]
    assert_rows_equal(
        modelling.purchase_propensity(spark, data).drop("probability"), expected
    )


def test_forecast_outperforms_trailing_mean(spark, medium_data):
    result_pdf = modelling.forecast_account_units(spark, medium_data).toPandas()
    assert np.isfinite(result_pdf.forecast).all() and (result_pdf.forecast >= 0).all()
    assert (result_pdf.forecast - result_pdf.unit_sales).abs().mean() <= 0.85 * (
        result_pdf.baseline - result_pdf.unit_sales
    ).abs().mean()
    assert result_pdf.forecast.sum() == pytest.approx(
        result_pdf.unit_sales.sum(), rel=0.3
    )


def test_forecast_covers_accounts_with_prior_sales(spark, data):
    units_pdf = (
        run_reference_sql(data, "market_share")
        .df()
        .pivot(index="acct_id", columns="date", values="unit_sales")
    )
    first_sale_month = (
        run_reference_sql(data, "focus_months").df().groupby("acct_id").date.min()
    )
    expected = [
        (
            account,
            month_start.date(),
            int(series[month_start]),
            series.iloc[-6:-3].sum() / 3,
        )
        for account, series in units_pdf[
            first_sale_month < units_pdf.columns[-3]
        ].iterrows()
        for month_start in units_pdf.columns[-3:]
    ]
    assert_rows_equal(
        modelling.forecast_account_units(spark, data).drop("forecast"), expected
    )


@pytest.mark.parametrize(
    ("job", "prediction", "last_unaffected"),
    [
        ("purchase_propensity", "probability", 23),
        ("forecast_account_units", "forecast", 26),
        ("allergy_from_weather", "predicted_rate", 23),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, data_folder, job, prediction, last_unaffected
):
    tables = generate_edge_case_tables(seed=3, size=600)
    accounts = {row[0] for row in tables["crm_events"]}
    future_rows = {
        "sale_records": [
            make_sale(account, "QDX", month_num, 50)
            for account in accounts
            for month_num in (24, 26)
        ],
        "crm_events": [make_event(account, 24) for account in accounts],
        "allergy_surveys": [
            (9000 + area, area, month(24), 1000, 1000) for area in range(5)
        ],
        "weather_reports": [(area, month(24), 45, 300) for area in range(5)],
    }
    data_dirs = data_folder(**tables), data_folder(
        **{name: rows + future_rows.get(name, []) for name, rows in tables.items()}
    )
    before, after = (
        {row[:2]: row[prediction] for row in JOBS[job](spark, data_dir).collect()}
        for data_dir in data_dirs
    )
    unaffected_keys = [key for key in before if key[1] <= month(last_unaffected)]
    assert len({before[key] for key in unaffected_keys}) > 10
    assert [after[key] for key in unaffected_keys] == pytest.approx(
        [before[key] for key in unaffected_keys], rel=1e-4
    )


def best_inertia(points: np.ndarray, runs: int) -> float:
    rng, inertias = np.random.default_rng(6), []
    for _ in range(runs):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(100):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(points)
                .groupby(squared_distances.argmin(axis=1))
                .mean()
                .to_numpy()
            )
        inertias.append(squared_distances.min(axis=1).sum())
    return min(inertias)


@pytest.mark.parametrize("folder", ["medium_data", "awkward_data"])
def test_segment_inertia_is_comparable_to_kmeans_with_restarts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    segments_pdf = modelling.account_segments(spark, data_dir).toPandas()
    expected = [
        (
            account,
            np.log1p(max(g.unit_sales.mean(), 0)),
            (g.unit_sales > 0).mean(),
            np.log1p(g.sum_events.mean()),
        )
        for account, g in load_feature_rows(data_dir).groupby("acct_id")
    ]
    assert_rows_equal(
        segments_pdf.drop(columns="segment").itertuples(index=False), expected
    )
    features_pdf = segments_pdf[["volume", "regularity", "contact_level"]]
    scaled_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    inertia = (
        ((scaled_pdf - scaled_pdf.groupby(segments_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(segments_pdf.segment) == set(
        range(5)
    ) and inertia <= 1.05 * best_inertia(scaled_pdf.to_numpy(), runs=10)


@pytest.mark.parametrize("effect", [0.0, 0.4])
def test_uplift_recovers_simulated_effect_despite_confounders(
    spark, data_folder, effect
):
    rng = np.random.default_rng(7)
    num_accounts = 300
    num_months = 24
    area_ids = np.arange(num_accounts) % 10
    account_sizes = rng.uniform(2, 30, (num_accounts, 1))
    allergy_counts = (
        250 + 200 * np.sin(np.arange(num_months) / 2 + np.arange(10)[:, None])
    ).astype(int)
    rival_contacts = rng.poisson(1, (num_accounts, num_months))
    contacts = rng.poisson(
        account_sizes / 30 + allergy_counts[area_ids] / 200 + rival_contacts / 2
    )
    units = rng.poisson(
        account_sizes
        * (
            0.6
            + allergy_counts[area_ids] / 400
            - 0.2 * np.log1p(rival_contacts)
            + effect * np.log1p(contacts)
        )
    )
    account_months = list(np.ndindex(num_accounts, num_months))
    data_dir = data_folder(
        sale_records=[
            make_sale(str(a), "q", m + 1, units[a, m]) for a, m in account_months
        ],
        crm_events=[
            make_event(str(a), m + 1)
            for a, m in account_months
            for _ in range(contacts[a, m])
        ],
        rival_events=[
            make_event(str(a), m + 1)
            for a, m in account_months
            for _ in range(rival_contacts[a, m])
        ],
        account_areas=[(str(a), area_ids[a]) for a in range(num_accounts)],
        allergy_surveys=[
            (a * num_months + m, a, month(m + 1), 1000, allergy_counts[a, m])
            for a, m in np.ndindex(7, num_months)
        ],
        weather_reports=[
            (a, month(m + 1), allergy_counts[a, m] // 10, 5)
            for a, m in np.ndindex(10, num_months)
        ],
    )
    result_pdf = modelling.contact_uplift(spark, data_dir).toPandas()
    per_unit_effect = (
        account_sizes * (np.log1p(contacts + 1) - np.log1p(contacts))
    ).mean(axis=1)[result_pdf.acct_id.astype(int)]
    assert len(result_pdf) == num_accounts and not result_pdf.isna().any(axis=None)
    assert (
        result_pdf.uplift - effect * per_unit_effect
    ).abs().mean() < 0.06 * per_unit_effect.mean()


def test_uplift_is_finite_for_every_account_in_edge_case_data(spark, awkward_data):
    result_pdf = (
        modelling.contact_uplift(spark, awkward_data).toPandas().set_index("acct_id")
    )
    assert (
        result_pdf.month_count.to_dict()
        == load_feature_rows(awkward_data).groupby("acct_id").size().to_dict()
    )
    assert (
        np.isfinite(result_pdf).all(axis=None)
        and result_pdf.own_weight.between(0, 1).all()
    )


@pytest.mark.parametrize(
    "job",
    [
        "account_segments",
        "allergy_from_weather",
        "forecast_account_units",
        "purchase_propensity",
    ],
)
def test_results_are_independent_of_partitioning(spark, small_data, job):
    expected = JOBS[job](spark, small_data).collect()
    partition_conf = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, partition_conf):
        assert_rows_equal(JOBS[job](spark, small_data), expected)


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_empty_tables_produce_no_estimates(spark, empty_data, job):
    assert_rows_equal(
        JOBS[job](spark, empty_data),
        [(None, 0, 0, 0)] if job == "contact_effect_two_way" else [],
    )


@pytest.mark.parametrize(
    ("job", "column", "values"),
    [
        ("learn_event_weights", "weight", []),
        ("demand_factor_regression", "coefficient", []),
        ("contact_effect_two_way", "slope", [None]),
        ("account_contact_slopes", "slope", [None]),
        ("account_segments", "segment", [0]),
        ("contact_uplift", "uplift", [0.0]),
        ("allergy_from_weather", "predicted_rate", [0.1]),
        ("purchase_propensity", "probability", [0.95]),
        ("forecast_account_units", "forecast", [1.0]),
    ],
)
def test_models_handle_zero_variance_data(spark, monotonous_data, job, column, values):
    assert_rows_equal(
        JOBS[job](spark, monotonous_data).select(column).distinct(),
        [(value,) for value in values],
    )
