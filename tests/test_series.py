"""Property-based tests for gap filling and trailing window aggregates over monthly series."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sharetrail.functions.series import MAX_UNROLLED_WINDOW, MonthlySeries
from sharetrail.operators.features import ACCOUNT_FEATURES, build_histories
from sharetrail.operators.series import Layout, fill_missing_months, pack_series, unpack
from sharetrail.runtime import create_small_dataframe
from sharetrail.settings import FeatureSettings
from tests.helpers import assert_rows_equal, get_final_plan, month

# Month index of December 2020, which is month(0) in the test helpers.
BASE_MONTH = 611

sums = st.dictionaries(
    st.tuples(st.sampled_from(["A", "B", "", None]), st.integers(1, 30)),
    st.integers(-9, 9),
)
weight_lists = st.lists(
    st.integers(-4, 4), min_size=1, max_size=MAX_UNROLLED_WINDOW + 6
)
few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)


def make_series_df(spark, values: dict):
    rows = [
        (key, BASE_MONTH + offset, value) for (key, offset), value in values.items()
    ]
    return create_small_dataframe(spark, rows, "key string, month int, units bigint")


def get_month_ranges(values: dict, shared_calendar: bool = False) -> dict[str, range]:
    offsets_by_key = {
        key: [offset for row_key, offset in values if shared_calendar or row_key == key]
        for key, _ in values
    }
    return {
        key: range(min(offsets), max(offsets) + 1)
        for key, offsets in offsets_by_key.items()
        if key is not None
    }


@few_examples
@given(sums, st.booleans())
def test_fill_missing_months_fills_all_gaps_with_zeros(spark, values, shared_calendar):
    expected = [
        (key, month(offset), position, values.get((key, offset), 0))
        for key, month_range in get_month_ranges(values, shared_calendar).items()
        for position, offset in enumerate(month_range, start=1)
    ]
    assert_rows_equal(
        fill_missing_months(
            make_series_df(spark, values), ["key"], shared_calendar=shared_calendar
        ),
        expected,
    )


@pytest.mark.parametrize("dense", [False, True])
@few_examples
@given(sums, weight_lists)
def test_trailing_aggregates_match_zero_filled_series(spark, dense, values, weights):
    window = len(weights)
    units = MonthlySeries("units", dense=dense)
    expected = []
    for key, month_range in get_month_ranges(values).items():
        for offset in month_range:
            window_values = [
                values.get((key, earlier), 0)
                for earlier in month_range
                if 0 <= offset - earlier < window
            ]
            aggregates = sum(window_values) / window, float(
                sum(value * weight for value, weight in zip(window_values, weights))
            )
            expected.append(
                (
                    key,
                    month(offset),
                    *(aggregates if len(window_values) == window else (None, None)),
                )
            )
    measures = {
        "mean": units.trailing_mean(window),
        "weighted": units.trailing_weighted_sum(weights),
    }
    packed_df = pack_series(make_series_df(spark, values), ["key"], ["units"])
    assert_rows_equal(
        unpack(packed_df, ["key"], Layout(units.first, units.last, measures)), expected
    )


def test_rolling_sum_is_correct_across_series_lengths(spark):
    values = {
        (str(size), 3 * index): 7 * index - 20
        for size in range(1, 70)
        for index in range(size)
    }
    expected = [
        (
            key,
            month(offset),
            sum(values.get((key, offset - lag), 0) for lag in range(50)),
        )
        for key, month_range in get_month_ranges(values).items()
        for offset in range(month_range.start - 2, month_range.stop + 2)
    ]
    units = MonthlySeries("units")
    packed_df = pack_series(make_series_df(spark, values), ["key"], ["units"])
    assert_rows_equal(
        unpack(
            packed_df,
            ["key"],
            Layout(units.first - 2, units.last + 2, {"sum": units.recent_sum(50)}),
        ),
        expected,
    )


def test_long_window_avoids_per_row_search_and_short_window_skips_dense_array(spark):
    packed_df = build_histories(
        spark.range(9).selectExpr(
            "'A' acct_id", "INT(id) month", "id unit_sales", "id sum_events"
        )
    )
    short_plan, long_plan = (
        get_final_plan(
            ACCOUNT_FEATURES.build(packed_df, FeatureSettings("", size, size))
        )
        for size in (3, 120)
    )
    per_row_plan, _, per_account_plan = long_plan.partition("Generate")
    assert "_running" not in short_plan and "array_repeat" in per_account_plan
    assert not [token for token in ("_by_month", "lambda") if token in per_row_plan]
