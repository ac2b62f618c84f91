"""Reports on input data quality issues and their downstream impact."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharetrail.functions.dates import (
    lenient_date_error,
    month_index_to_date,
    month_index,
    month_start,
)
from sharetrail.functions.numbers import sum_or_zero, zero_if_null
from sharetrail.functions.text import trim_whitespace
from sharetrail.operators.arranging import stack, with_column_once
from sharetrail.operators.cleaning import SALE_COLUMNS
from sharetrail.operators.products import ProductDictionary
from sharetrail.operators.skew import with_group_aggregates
from sharetrail.operators.validation import ValidationResult, require_columns
from sharetrail.runtime import checkpoint_dataframe
from sharetrail.settings import FOCUS_PRODUCT

# Five years: the most whole years that fit in a 64-bit mask at one bit per month.
_MONTHS_PER_MASK = 60


def count_nulls(df: DataFrame, stage: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per required column of a stage with its null count. Raises if a column is missing."""
    require_columns(df, columns, stage)
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
        )
        for name in columns
    )
    counts = df.agg(F.array(*column_stats).alias("counts")).select(
        F.lit(stage).alias("stage"), F.inline("counts")
    )
    return counts.withColumn(
        "all_null", F.expr("row_count > 0 AND null_count = row_count")
    )


def find_invalid_dates(event_records: DataFrame) -> DataFrame:
    """Return each distinct unparseable date string with its failure reason, row count and account count."""
    date_errors = event_records.select(
        "acct_id",
        F.coalesce("date", F.lit("")).alias("date_text"),
        lenient_date_error(F.col("date")).alias("reason"),
    )
    return (
        date_errors.filter("reason IS NOT NULL")
        .groupBy("date_text", "reason")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("acct_id").alias("account_count"),
        )
    )


def count_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Count the sales and units that dropping exact duplicates would remove, per product and month.

    The three aggregations use progressively coarser keys, so partial aggregation reduces a heavily skewed record or
    account to one row per task before it is first shuffled.
    """
    copies = F.col("copies")
    units = zero_if_null("unit_sales")
    measures = {
        "sale_count": copies,
        "unit_sales": copies * units,
        "surplus_count": copies - 1,
        "surplus_units": (copies - 1) * units,
    }
    distinct_sales = sales.groupBy(*SALE_COLUMNS).agg(F.count("*").alias("copies"))
    per_account = distinct_sales.groupBy(
        "product_name", month_start("date").alias("date"), "acct_id"
    ).agg(*(F.sum(value).alias(name) for name, value in measures.items()))
    return per_account.groupBy("product_name", "date").agg(
        *(F.sum(name).alias(name) for name in measures),
        F.count(F.when(F.col("sale_count") > 1, F.col("acct_id"))).alias(
            "multi_row_accounts"
        ),
    )


def compute_reporting_lag(sales: DataFrame) -> DataFrame:
    """Aggregate each month's sales by reporting lag in months, with the cumulative completeness at each lag."""
    delay = (month_index("created_at") - month_index("date")).alias("delay_months")
    by_delay = (
        sales.filter("created_at IS NOT NULL")
        .groupBy(month_start("date").alias("date"), delay)
        .agg(
            F.count("*").alias("sale_count"),
            sum_or_zero("unit_sales").alias("unit_sales"),
        )
    )
    window = Window.partitionBy("date")
    running_sum = F.sum("unit_sales").over(window.orderBy("delay_months"))
    return by_delay.withColumns(
        {
            "cumulative_units": running_sum,
            "completeness": F.try_divide(running_sum, F.sum("unit_sales").over(window)),
        }
    )


def compute_join_coverage(
    sales: DataFrame, events: DataFrame, focus_product: str = FOCUS_PRODUCT
) -> DataFrame:
    """Count each account's share, activity and joined months, with a status explaining why an account is unmatched."""
    month = month_index("date")
    sale_months = sales.select(
        "acct_id",
        month.alias("sold"),
        (F.col("product_name") == focus_product).alias("is_focus"),
    )
    accounts = (
        stack([sale_months, events.select("acct_id", month.alias("contacted"))])
        .groupBy("acct_id")
        .agg(
            F.bool_or("is_focus").alias("has_focus"),
            *(F.min(name).alias(f"first_{name}") for name in ("sold", "contacted")),
            *(F.max(name).alias(f"last_{name}") for name in ("sold", "contacted")),
        )
    )
    accounts = checkpoint_dataframe(accounts)
    first, last = (
        F.lit(bound).cast("int")
        for bound in accounts.agg(F.min("first_sold"), F.max("last_sold")).first()
    )
    has_focus = F.col("has_focus")
    has_events = F.col("first_contacted").isNotNull()
    overlap = F.least("last_contacted", last) - F.greatest("first_contacted", first) + 1
    status = (
        F.when(has_focus.isNull(), "no_sales")
        .when(~has_focus, "no_focus_sales")
        .when(~has_events, "no_events")
        .when(overlap < 1, "no_overlap")
        .otherwise("joined")
    )
    return accounts.filter("acct_id IS NOT NULL").select(
        "acct_id",
        F.when(has_focus, last - first + 1).otherwise(0).alias("share_months"),
        zero_if_null(F.col("last_contacted") - F.col("first_contacted") + 1).alias(
            "activity_months"
        ),
        F.when(status == "joined", overlap).otherwise(0).alias("joined_months"),
        status.alias("status"),
    )


def find_id_variants(sales: DataFrame, events: DataFrame) -> DataFrame:
    """Return account IDs that differ from a more frequent ``usual_id`` only in case or padding, with row counts."""
    df = stack(
        [
            sales.select("acct_id", F.lit(1).alias("sale")),
            events.select("acct_id", F.lit(1).alias("event")),
        ]
    )
    id_counts = (
        df.filter("acct_id IS NOT NULL")
        .groupBy("acct_id")
        .agg(F.count("sale").alias("sale_count"), F.count("event").alias("event_count"))
        .transform(with_column_once, "folded", F.lower(trim_whitespace("acct_id")))
    )
    most_frequent_first = F.struct(
        -(F.col("sale_count") + F.col("event_count")), "acct_id"
    )
    aggs = F.min_by("acct_id", most_frequent_first).alias("usual_id"), F.count(
        "*"
    ).alias("ids")
    variants = with_group_aggregates(id_counts, "folded", "acct_id", *aggs).filter(
        "ids > 1 AND acct_id != usual_id"
    )
    return variants.select("acct_id", "usual_id", "sale_count", "event_count")


def count_rejections(inputs: Mapping[str, ValidationResult]) -> DataFrame:
    """Count rejected rows and affected files per input and reason, with the minimum rejected value as an example."""
    rejected = stack(
        result.rejected.withColumn("input_table", F.lit(name))
        for name, result in inputs.items()
    )
    return rejected.groupBy("input_table", "reason").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("file_path").alias("file_count"),
        F.min("value").alias("example"),
    )


def feed_health(records: DataFrame, dictionary: ProductDictionary) -> DataFrame:
    """Count invalid and late-arriving sale records by the date they were recorded. Supports streaming DataFrames."""
    checks = {
        "unknown_name_count": F.col("product_name").isNull(),
        "no_account_count": F.col("acct_id").isNull(),
        "no_date_count": F.col("date").isNull(),
        "no_units_count": F.col("unit_sales").isNull(),
        "late_count": month_index("date") < month_index("created_at"),
    }
    resolved = dictionary.resolve(records.filter("created_at IS NOT NULL"))
    return resolved.groupBy(F.to_date("created_at").alias("recorded_on")).agg(
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items()),
    )


def compute_control_totals(df: DataFrame, table_name: str) -> DataFrame:
    """Compute monthly control totals for reconciliation: row count, distinct accounts and the main measure's sum.

    The table is scanned once. Each account is shuffled with a bitmask of its months instead of one row per month.
    """
    measure = next(
        name
        for name in ("unit_sales", "sum_events", "all_product_unit_sales")
        if name in df.columns
    )
    account_id = (
        F.col("acct_id") if "acct_id" in df.columns else F.lit(None).cast("string")
    )
    keyed = df.select(
        account_id.alias("acct_id"), month_index("date").alias("month"), measure
    )
    bit_position = F.coalesce(F.pmod("month", F.lit(_MONTHS_PER_MASK)), F.lit(0))
    with_positions = keyed.withColumns(
        {"place": bit_position, "first": F.col("month") - bit_position}
    )
    groups = with_positions.groupingSets(
        [["month"], ["acct_id", "first"]], "month", "acct_id", "first"
    ).agg(
        (F.grouping("month") == 0).alias("is_month"),
        F.count("*").alias("row_count"),
        F.sum(measure).alias("total"),
        F.expr("bit_or(shiftleft(1L, place))").alias("mask"),
    )
    exploded = groups.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(_MONTHS_PER_MASK - 1)))
    )
    months = exploded.filter("bit_get(mask, place) = 1").withColumn(
        "month", F.expr("IF(is_month, month, first + place)")
    )
    return months.groupBy(
        F.lit(table_name).alias("table_name"),
        month_index_to_date("month").alias("date"),
    ).agg(
        sum_or_zero(F.when(F.col("is_month"), F.col("row_count"))).alias("row_count"),
        F.count("acct_id").alias("account_count"),
        sum_or_zero(F.when(F.col("is_month"), F.col("total"))).alias("control_total"),
    )
