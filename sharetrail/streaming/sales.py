"""Live tables built from the sales stream alone. Each function starts its queries and returns without blocking."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharetrail.analytics.quality import feed_health
from sharetrail.functions.dates import month_index_to_date
from sharetrail.incremental.history import VERSION_KEYS, SalesHistory
from sharetrail.operators.cleaning import SALE_COLUMNS, validate_sales
from sharetrail.operators.monthly import monthly_sales
from sharetrail.operators.products import ProductDictionary
from sharetrail.operators.validation import to_quarantine_records
from sharetrail.sources.store import Store
from sharetrail.streaming.queries import LiveTable

TOTALS_SCHEMA = "date date, product_name string, sale_count bigint, unit_sales bigint, all_product_unit_sales bigint"


def live_sales(
    deliveries: DataFrame,
    dictionary: ProductDictionary,
    store: Store,
    interval: str | None = None,
) -> LiveTable:
    """Maintain the valid sales from the latest well-formed version of each delivered file."""
    history = SalesHistory(store, dictionary)

    def ingest(batch: DataFrame, _: int) -> None:
        # A single shuffle both distributes the parsing and co-locates duplicate deliveries for deduplication.
        history.ingest(batch.repartition(*VERSION_KEYS).dropDuplicates(VERSION_KEYS))

    return LiveTable(store, "sales", history.sales, interval).feed(deliveries, ingest)


def live_month_totals(
    records: DataFrame,
    dictionary: ProductDictionary,
    store: Store,
    interval: str | None = None,
) -> LiveTable:
    """Maintain monthly sale counts and units per product, along with each month's total units across all products."""
    sales = validate_sales(records, dictionary)

    def publish(products: DataFrame, _: int) -> None:
        market_units = (
            F.sum("unit_sales")
            .over(Window.partitionBy("month"))
            .alias("all_product_unit_sales")
        )
        totals = products.select(
            month_index_to_date("month").alias("date"),
            "product_name",
            "sale_count",
            "unit_sales",
            market_units,
        )
        with store.commit() as draft:
            draft.replace("month_totals", totals)

    live_table = LiveTable(
        store,
        "month_totals",
        lambda: store.latest().read("month_totals", TOTALS_SCHEMA),
        interval,
    )
    live_table.bind(dictionary).feed_totals(
        monthly_sales(sales.accepted, "product_name"), publish
    )
    return live_table.set_aside(sales.rejected)


def live_feed_health(
    records: DataFrame,
    dictionary: ProductDictionary,
    store: Store,
    interval: str | None = None,
) -> LiveTable:
    """Maintain daily counts of invalid and late sale records.

    Records without ``created_at`` cannot be assigned to a day and are quarantined.
    """
    daily_counts = feed_health(records, dictionary)
    missing_created_at = records.filter("created_at IS NULL")
    rejected = to_quarantine_records(
        missing_created_at,
        "sales",
        F.lit("no_created_at"),
        F.lit(None).cast("string"),
        SALE_COLUMNS,
    )

    def publish(counts: DataFrame, _: int) -> None:
        with store.commit() as draft:
            draft.replace("feed_health", counts)

    live_table = LiveTable(
        store,
        "feed_health",
        lambda: store.latest().read("feed_health", daily_counts.schema.toDDL()),
        interval,
    )
    return (
        live_table.bind(dictionary)
        .feed_totals(daily_counts, publish)
        .set_aside(rejected)
    )
