"""Contact activity metrics and time-based attribution of purchases to contacts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharetrail.functions.dates import month_index_to_date, month_index
from sharetrail.functions.numbers import sum_or_zero, zero_if_null
from sharetrail.functions.series import MonthlySeries
from sharetrail.functions.text import normalize_event_type
from sharetrail.operators.arranging import stack
from sharetrail.operators.asof import join_asof
from sharetrail.operators.features import (
    account_sums,
    activity_measures,
    build_histories,
)
from sharetrail.operators.monthly import monthly_events, monthly_units
from sharetrail.operators.series import Layout, pack_series, unpack, with_totals
from sharetrail.operators.skew import with_group_aggregates
from sharetrail.settings import (
    DEFAULT_SETTINGS,
    FOCUS_PRODUCT,
    FeatureSettings,
    require_positive,
)


def compute_activity_by_type(
    events: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly CRM activity per account and event type. Each series spans the account's full date range.

    Event types are free text with unbounded cardinality, so an account's types are never collected into a single task.
    """
    keys = ["acct_id", "event_type"]
    counts = monthly_events(
        events, normalize_event_type("event_type").alias("event_type")
    )
    series = MonthlySeries("sum_events")
    span_aggs = F.min(series.first).alias("start"), F.max(series.last).alias("end")
    # Force a sort-merge join: most spans are replicated across salts, which Spark's broadcast size estimate ignores.
    packed = with_group_aggregates(
        pack_series(counts, keys, ["sum_events"]).hint("merge"),
        "acct_id",
        "event_type",
        *span_aggs,
    )
    measures = activity_measures(
        MonthlySeries("sum_events", since=F.col("start")), settings
    )
    return unpack(packed, keys, Layout(F.col("start"), F.col("end"), measures))


def carryover(events: DataFrame, retention: float = 0.5) -> DataFrame:
    """Compute contact carryover (adstock): each month's event count plus ``retention`` times the previous month's value.

    Each series runs from the account's first event to the last month in the event data. The recurrence is evaluated
    only for months with events; the remaining months are filled by exponential decay.
    """
    if not 0 <= retention <= 1:
        raise ValueError(f"retention must lie between 0 and 1, not {retention!r}")

    def append_step(acc: Column, entry: Column) -> Column:
        previous = F.try_element_at(acc, F.lit(-1))
        month, count = entry["key"], entry["value"]
        decayed_level = zero_if_null(
            previous["level"] * F.pow(float(retention), month - previous["month"])
        )
        step = F.struct(
            month.alias("month"),
            count.alias("events"),
            (count + decayed_level).alias("level"),
        )
        return F.array_append(acc, step)

    counts = monthly_events(events)
    sorted_entries = F.sort_array(F.map_entries(MonthlySeries("sum_events").values))
    initial_steps = F.array().cast(
        "array<struct<month: int, events: bigint, level: double>>"
    )
    packed = with_totals(
        pack_series(counts, ["acct_id"], ["sum_events"]), counts, "sum_events"
    ).select(
        "acct_id",
        F.aggregate(sorted_entries, initial_steps, append_step).alias("steps"),
        MonthlySeries("total_sum_events").last.alias("end"),
    )
    contact_months = packed.select("*", F.posexplode("steps").alias("place", "step"))
    step = F.col("step")
    months_since_contact = F.col("months_since_contact")
    gap_months = (
        F.coalesce(F.get("steps", F.col("place") + 1)["month"] - 1, F.col("end"))
        - step["month"]
    )
    dense_months = contact_months.withColumn(
        "months_since_contact", F.explode(F.sequence(F.lit(0), gap_months))
    )
    return dense_months.select(
        "acct_id",
        month_index_to_date(step["month"] + months_since_contact).alias("date"),
        F.when(months_since_contact == 0, step["events"])
        .otherwise(0)
        .alias("sum_events"),
        (step["level"] * F.pow(float(retention), months_since_contact)).alias(
            "carryover"
        ),
        months_since_contact,
    )


def share_of_voice(
    events: DataFrame,
    rival_events: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute monthly own and competitor contact counts and share of voice per account.

    Each series runs from the account's first to its last contact in either source.
    """
    counts = stack(
        [monthly_events(events, name="own"), monthly_events(rival_events, name="rival")]
    )
    first_month = F.least(MonthlySeries("own").first, MonthlySeries("rival").first)
    own = MonthlySeries("own", since=first_month)
    rival = MonthlySeries("rival", since=first_month)
    own_mean = own.trailing_mean(settings.events_window)
    rival_mean = rival.trailing_mean(settings.events_window)
    measures = {
        "sum_events": own.value(),
        "sum_rival_events": rival.value(),
        "lagged_sum_events": own_mean,
        "lagged_rival_events": rival_mean,
        "share_of_voice": F.try_divide(own_mean, own_mean + rival_mean),
    }
    return unpack(
        build_histories(counts),
        ["acct_id"],
        Layout(first_month, F.greatest(own.last, rival.last), measures),
    )


def attribute_to_last_contact(
    sales: DataFrame,
    events: DataFrame,
    focus_product: str = FOCUS_PRODUCT,
    max_days: int = 90,
) -> DataFrame:
    """Attribute each focus product sale to the account's latest contact up to ``max_days`` before it was recorded.

    Ties between contacts on the same day are broken by the smallest ``event_type``.
    """
    focus_sales = sales.filter(F.col("product_name") == focus_product).drop(
        "product_name"
    )
    contact_days = events.groupBy("acct_id", F.col("date").alias("contact_date")).agg(
        F.min("event_type").alias("event_type")
    )
    recorded_on = F.to_date("created_at")
    attributed = join_asof(
        focus_sales, recorded_on, contact_days, "acct_id", "contact_date", max_days
    )
    return attributed.withColumn("days_since", F.datediff(recorded_on, "contact_date"))


def find_purchases_without_contact(
    sales: DataFrame, events: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return account-months with a focus product purchase but no contact in the events window."""
    focus_sales = sales.filter(
        (F.col("product_name") == settings.focus_product) & F.col("acct_id").isNotNull()
    )
    purchases = monthly_units(focus_sales, "acct_id").filter("unit_sales > 0")
    contacts = events.groupBy("acct_id", month_index("date").alias("month")).agg(
        F.max("date").alias("contacted")
    )
    last_contact_date = F.max("contacted").over(
        Window.partitionBy("acct_id").orderBy("month")
    )
    months_since_contact = F.col("month") - month_index("last_contact_date")
    return (
        stack([purchases, contacts])
        .withColumn("last_contact_date", last_contact_date)
        .filter(
            F.col("unit_sales").isNotNull()
            & (
                months_since_contact.isNull()
                | (months_since_contact >= settings.events_window)
            )
        )
        .select(
            "acct_id",
            month_index_to_date("month").alias("date"),
            "unit_sales",
            "last_contact_date",
        )
    )


def compute_sales_around_first_contact(
    sales: DataFrame,
    events: DataFrame,
    focus_product: str = FOCUS_PRODUCT,
    months: int = 6,
) -> DataFrame:
    """Aggregate focus product sales by month offset from each account's first contact.

    An account is included only if the overall sales data covers ``months`` months before and after that contact.
    """
    require_positive("months", months)
    market = MonthlySeries("total_unit_sales")
    first_contact_month = MonthlySeries("sum_events").first
    has_full_window = first_contact_month.between(
        market.first + months, market.last - months
    )
    measures = {
        "offset_months": F.col("month") - first_contact_month,
        "units": MonthlySeries("unit_sales").value(),
    }
    layout = Layout(
        F.when(has_full_window, first_contact_month - months),
        first_contact_month + months,
        measures,
    )
    account_months = unpack(
        build_histories(account_sums(sales, events, focus_product)), ["acct_id"], layout
    )
    return account_months.groupBy("offset_months").agg(
        F.count("*").alias("account_count"),
        F.count_if(F.col("units") > 0).alias("buyer_count"),
        F.avg("units").alias("mean_unit_sales"),
    )


def union_contacts_and_sales(
    sales: DataFrame, events: DataFrame, focus_product: str = FOCUS_PRODUCT
) -> DataFrame:
    """Union events and focus product sales with a common ``day`` column, dating sales by ``created_at``.

    Supports streaming DataFrames.
    """
    focus_sales = sales.filter(F.col("product_name") == focus_product).dropna(
        subset=["acct_id", "created_at"]
    )
    one = F.lit(1).cast("bigint")
    sale_entries = focus_sales.select(
        "acct_id",
        F.to_date("created_at").alias("day"),
        one.alias("sale_count"),
        "unit_sales",
        "created_at",
    )
    return stack(
        [
            events.select(
                "acct_id", F.col("date").alias("day"), one.alias("event_count")
            ),
            sale_entries,
        ]
    )


def daily_sums(entries: DataFrame) -> DataFrame:
    """Aggregate to one row per account and day. Can be reapplied to a union of partial results to merge them."""
    agg_exprs = (
        sum_or_zero(name).alias(name)
        for name in ("event_count", "sale_count", "unit_sales")
    )
    return entries.groupBy("acct_id", "day").agg(
        *agg_exprs, F.min("created_at").alias("created_at")
    )


def compute_followup_sales(daily_totals: DataFrame, within_days: int = 30) -> DataFrame:
    """Sum sales over the ``within_days`` days starting on each contact day. Expects :func:`daily_sums` output."""
    require_positive("within_days", within_days)
    followup_window = (
        Window.partitionBy("acct_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(0, within_days - 1)
    )
    return daily_totals.select(
        "acct_id",
        F.col("day").alias("contact_date"),
        "event_count",
        F.sum("sale_count").over(followup_window).alias("sale_count"),
        F.sum("unit_sales").over(followup_window).alias("unit_sales"),
        F.min("created_at").over(followup_window).alias("first_sale_at"),
    ).filter("event_count > 0")
