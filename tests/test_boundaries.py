"""Test business rule boundary conditions against hand-calculated results."""

from datetime import datetime, time, timedelta

import pytest

from sharetrail.analytics import buyers, contacts
from sharetrail.operators.arranging import stack
from sharetrail.plans import market, outreach, steps, streams, studies
from tests.helpers import assert_rows_equal, make_event, month, make_sale


def make_sale_after(days: int, time_of_day: time = time.min) -> tuple:
    """Build a focus product sale recorded ``days`` days after 2021-01-10, with ``days`` as its unit count."""
    return (
        "A",
        "q",
        month(1),
        days,
        datetime.combine(month(1, 10) + timedelta(days), time_of_day),
    )


@pytest.fixture(params=["sales first", "contacts first"])
def either_arrival_order(request, monkeypatch):
    """Run with both union orders: same-month rows reach a task in any order on a cluster, but in union order locally."""
    if request.param == "contacts first":
        for module in (buyers, contacts):
            monkeypatch.setattr(module, "stack", lambda dfs: stack(reversed(dfs)))


@pytest.mark.usefixtures("either_arrival_order")
def test_lapses_exclude_contacts_in_purchase_months(spark, data_folder):
    purchases = [make_sale("A", "q", month_num, 1) for month_num in (1, 5, 8)]
    data_dir = data_folder(
        sale_records=[
            *purchases,
            make_sale("A", "q", 3, 0),
            make_sale(None, "p", 11, 1),
        ],
        crm_events=[make_event("A", month_num) for month_num in range(1, 14)],
    )
    expected = [
        ("A", month(2), month(4), 3, 3, True),
        ("A", month(9), month(11), 3, 3, False),
    ]
    assert_rows_equal(outreach.buying_lapses(spark, data_dir), expected)


@pytest.mark.usefixtures("either_arrival_order")
def test_buyer_is_neglected_from_third_month_after_contact(spark, data_folder):
    purchases = [make_sale("A", "q", month_num, 1) for month_num in range(1, 6)]
    data_dir = data_folder(
        sale_records=purchases, crm_events=[make_event("A", 2, day=28)]
    )
    assert_rows_equal(
        outreach.neglected_buyers(spark, data_dir),
        [("A", month(1), 1, None), ("A", month(5), 1, month(2, 28))],
    )


def test_attribution_uses_90_day_lookback_and_breaks_ties_by_min_event_type(
    spark, data_folder
):
    data_dir = data_folder(
        sale_records=[
            make_sale_after(-1, time.max),
            make_sale_after(0),
            make_sale_after(90, time.max),
            make_sale_after(91),
        ],
        crm_events=[
            make_event("A", 1, kind=event_type)
            for event_type in (None, "call", "Visit")
        ],
    )
    attributed_df = outreach.last_contact_attribution(spark, data_dir).select(
        "unit_sales", "event_type", "days_since"
    )
    assert_rows_equal(
        attributed_df,
        [(-1, None, None), (0, "Visit", 0), (90, "Visit", 90), (91, None, None)],
    )


def test_followup_window_covers_contact_day_and_next_29_days(spark, data_folder):
    records = [
        make_sale_after(-1, time.max),
        make_sale_after(0),
        make_sale_after(29, time.max),
        make_sale_after(30),
    ]
    data_dir = data_folder(sale_records=records, crm_events=[make_event("A", 1)] * 2)
    assert_rows_equal(
        streams.stream_contact_followups(spark, data_dir),
        [("A", month(1, 10), 2, 2, 29, records[1][-1])],
    )


def test_first_known_share_includes_sales_recorded_through_month_end(
    spark, data_folder
):
    data_dir = data_folder(
        sale_records=[
            make_sale_after(21, time.max),
            make_sale_after(22),
            ("B", "p", month(1), 7, None),
        ]
    )
    assert_rows_equal(
        market.market_share_as_first_known(spark, data_dir),
        [("A", month(1), 21, 1.0, 43, 0.86)],
    )


@pytest.mark.parametrize("level", [3, 10**15])
def test_month_exactly_three_stddevs_above_mean_is_not_a_spike(
    spark, data_folder, level
):
    # These offsets from the baseline level have mean 0 and sample standard deviation 2.
    offsets = [3, -3, 1, -1, 0, 0]
    records = [
        make_sale(account, "p", month_num, level + offset)
        for account, last_offset in (("on the limit", 6), ("beyond it", 7))
        for month_num, offset in enumerate([*offsets, last_offset], start=1)
    ]
    expected = [("beyond it", month(7), level + 7, level, 2.0)]
    assert_rows_equal(
        market.sales_spikes(spark, data_folder(sale_records=records)), expected
    )


def test_empty_month_after_steady_negative_sales_is_a_spike(spark, data_folder):
    records = [
        make_sale("A", "p", month_num, -100 - month_num % 2)
        for month_num in (1, 2, 3, 4, 5, 6, 8)
    ]
    spikes_df = market.sales_spikes(spark, data_folder(sale_records=records))
    assert_rows_equal(spikes_df.select("date", "unit_sales"), [(month(7), 0)])


def test_deciles_break_ties_by_account_id_in_code_point_order(spark, data_folder):
    account_ids = sorted(
        ["", " ", "B", "a", "é", "Я", "10", "9", chr(0xFF21), chr(0x1F33C)]
    )
    data_dir = data_folder(
        sale_records=[make_sale(account, "q", 1, 3) for account in account_ids]
    )
    ranked_df = market.account_volume_deciles(spark, data_dir).select(
        "acct_id", "place", "decile"
    )
    assert_rows_equal(
        ranked_df, [(account, i + 1, 10 - i) for i, account in enumerate(account_ids)]
    )


def test_median_of_even_count_interpolates_middle_values(spark, data_folder):
    records = [
        make_sale("A", "q", month_num, units)
        for month_num, units in enumerate([9, 9, -2, 1, 4, 50], start=1)
    ]
    data_dir = data_folder(
        sale_records=records,
        crm_events=[make_event("A", month_num) for month_num in range(1, 7)],
    )
    assert_rows_equal(
        studies.contact_frequency_response(spark, data_dir),
        [(3, 4, 1, 13.25, 2.5, 0.75)],
    )


def test_account_lookup_includes_months_from_sales_and_events(spark, data_folder):
    records = [
        make_sale("A", "q", 1, 1),
        make_sale("B", "q", 1, 3),
        make_sale(None, "p", 2, 5),
    ]
    data_dir = data_folder(
        sale_records=records, crm_events=[make_event("A", 4), make_event("B", 1)]
    )
    history_df = studies.account_drilldown(spark, data_dir, account="A").select(
        "date", "market_share", "sum_events"
    )
    assert_rows_equal(
        history_df, [(month(1), 0.25, None), (month(2), 0.0, None), (month(4), None, 1)]
    )
    assert studies.account_drilldown(spark, data_dir, account="a").isEmpty()
    assert_rows_equal(
        steps.focus_sales(spark, data_dir, account="B").select("unit_sales"), [(3,)]
    )


def test_case_matches_nearest_controls_above_and_below(spark, data_folder):
    units = {
        "case": (5, 20),
        "below": (3, 4),
        "above": (7, 10),
        "far": (0, 90),
        "called": (5, 0),
        "alone": (1, 1),
    }
    data_dir = data_folder(
        sale_records=[
            make_sale(account, "q", month_num, qty)
            for account in units
            for month_num, qty in zip((1, 6), units[account])
        ],
        crm_events=[
            make_event("case", 4),
            make_event("called", 6),
            make_event("alone", 4),
        ],
        account_areas=[(account, 2 if account == "alone" else 1) for account in units],
    )
    expected = [
        ("case", month(4), 1, 5, 20, 2, 2, 13.0),
        ("alone", month(4), 2, 1, 1, 0, None, None),
    ]
    assert_rows_equal(studies.matched_control_study(spark, data_dir), expected)
