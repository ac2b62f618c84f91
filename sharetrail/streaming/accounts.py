"""Account-level live tables. Each function starts its streaming queries and returns without blocking.

When a table needs both sales and events, the two streams are unioned into one query instead of joined. A stream-stream
join without a watermark would keep every record in state indefinitely, with a hot account's records skewed to one task.
With a union only aggregates are stored, and it does not matter which stream runs ahead.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetrail.analytics.contacts import union_contacts_and_sales, daily_sums
from sharetrail.functions.dates import month_index
from sharetrail.functions.numbers import zero_if_null
from sharetrail.incremental.tables import (
    MaintainedAccountTable,
    MaintainedFollowups,
    MaintainedTable,
)
from sharetrail.operators.arranging import stack
from sharetrail.operators.cleaning import validate_events, validate_sales
from sharetrail.operators.features import ACCOUNT_FEATURES, CRM_ACTIVITY, MARKET_SHARE
from sharetrail.operators.monthly import focus_account, focus_and_rest, monthly_events
from sharetrail.operators.products import ProductDictionary
from sharetrail.operators.validation import ValidationResult
from sharetrail.settings import DEFAULT_SETTINGS, FOCUS_PRODUCT, FeatureSettings
from sharetrail.sources.store import Store
from sharetrail.streaming.queries import LiveTable


def live_market_share(
    sale_records: DataFrame,
    dictionary: ProductDictionary,
    store: Store,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> LiveTable:
    """Maintain the market share table. A late-arriving sale restates its month for every account."""
    sales = validate_sales(sale_records, dictionary)
    table = MaintainedAccountTable(store, MARKET_SHARE, settings)
    aggregate = partial(focus_and_rest, focus_product=settings.focus_product)
    return _maintain_live_table(
        table, sales.accepted, aggregate, [sales], interval, dictionary
    )


def live_crm_activity(
    event_records: DataFrame,
    store: Store,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> LiveTable:
    """Maintain the CRM activity table. A late-arriving event may extend its account's time series backwards."""
    events = validate_events(event_records)
    table = MaintainedAccountTable(store, CRM_ACTIVITY, settings)
    return _maintain_live_table(
        table, events.accepted, monthly_events, [events], interval
    )


def live_account_features(
    sale_records: DataFrame,
    event_records: DataFrame,
    dictionary: ProductDictionary,
    store: Store,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> LiveTable:
    """Maintain the account feature table from the sales and event streams."""
    sales = validate_sales(sale_records, dictionary)
    events = validate_events(event_records)
    account = focus_account(settings.focus_product)
    units = sales.accepted.select(
        account, "date", zero_if_null("unit_sales").alias("units")
    )
    contacts = events.accepted.select("acct_id", "date", F.lit(1).alias("contacts"))

    def aggregate(batch: DataFrame) -> DataFrame:
        by_month = batch.groupBy("acct_id", month_index("date").alias("month"))
        return by_month.agg(
            F.sum("units").alias("unit_sales"), F.sum("contacts").alias("sum_events")
        )

    table = MaintainedAccountTable(store, ACCOUNT_FEATURES, settings)
    return _maintain_live_table(
        table,
        stack([units, contacts]),
        aggregate,
        [sales, events],
        interval,
        dictionary,
    )


def live_contact_followups(
    sale_records: DataFrame,
    event_records: DataFrame,
    dictionary: ProductDictionary,
    store: Store,
    focus_product: str = FOCUS_PRODUCT,
    within_days: int = 30,
    interval: str | None = None,
) -> LiveTable:
    """Maintain one row per account and contact date, with focus product sales recorded within ``within_days`` of it."""
    sales = validate_sales(sale_records, dictionary)
    events = validate_events(event_records)
    contacts_and_sales = union_contacts_and_sales(
        sales.accepted, events.accepted, focus_product
    )
    table = MaintainedFollowups(store, focus_product, within_days)
    return _maintain_live_table(
        table, contacts_and_sales, daily_sums, [sales, events], interval, dictionary
    )


def _maintain_live_table(
    table: MaintainedTable,
    stream: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    validation_results: Sequence[ValidationResult],
    interval: str | None,
    dictionary: ProductDictionary | None = None,
) -> LiveTable:
    live_table = LiveTable(table.store, table.name, table.rows, interval)
    if dictionary:
        live_table.bind(dictionary)
    live_table.feed(
        stream,
        lambda batch, batch_id: table.merge(aggregate(batch), "stream", batch_id),
    )
    return live_table.set_aside(stack(result.rejected for result in validation_results))
