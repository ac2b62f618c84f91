"""Detect outlier months that would inflate the gap-filled tables, and predict table sizes before building them.

No series is expanded. Records are aggregated to monthly counts and series to their start and end months, so the cost
does not depend on how far an outlier date is from the rest of the data.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharetrail.functions.dates import month_index_to_date, month_index
from sharetrail.functions.numbers import sum_or_zero, zero_if_null
from sharetrail.operators.arranging import stack
from sharetrail.operators.monthly import focus_account, monthly_events
from sharetrail.runtime import checkpoint_dataframe
from sharetrail.settings import require_positive

MAX_GAP_MONTHS = 12


def compute_month_costs(
    sales: DataFrame,
    events: DataFrame,
    focus_product: str,
    gap_limit: int = MAX_GAP_MONTHS,
) -> DataFrame:
    """Compute the gap length and output row cost of each month with records in the ``sales`` and ``crm`` sources.

    Gaps are measured towards the source's median month, which is the month of its median record.

    Returns:
        A DataFrame with ``source``, ``date`` and ``record_count``; ``gap_months``, the longest run of empty months
        between this month and the median month; ``outlying``, whether that run is at least ``gap_limit``; and
        ``row_cost``, the number of market share or CRM activity rows for this month and the adjacent empty months on
        the median's side. Row costs sum to the table's row count.
    """
    require_positive("gap_limit", gap_limit)
    sale_counts = sales.groupBy(
        focus_account(focus_product), month_index("date").alias("month")
    ).count()
    sources = {"sales": sale_counts, "crm": monthly_events(events, name="count")}
    counts = checkpoint_dataframe(
        stack(df.withColumn("source", F.lit(name)) for name, df in sources.items())
    )
    span_aggs = F.min("month").alias("starting"), F.max("month").alias("ending")
    spans = (
        counts.filter("acct_id IS NOT NULL")
        .groupBy("source", "acct_id")
        .agg(*span_aggs)
    )
    boundaries = spans.selectExpr(
        "source", "stack(2, starting, 1, 0, ending, 0, 1) AS (month, starting, ending)"
    )
    agg_exprs = (
        sum_or_zero(name).alias(name) for name in ("count", "starting", "ending")
    )
    monthly_counts = (
        stack([counts.drop("acct_id"), boundaries])
        .groupBy("source", "month")
        .agg(*agg_exprs)
    )

    # Each source now has one row per month, so window partition size is bounded by the number of months.
    source_window = Window.partitionBy("source")
    month = F.col("month")
    asc_window = source_window.orderBy(month)
    desc_window = source_window.orderBy(month.desc())
    # Every market share series spans the full date range, regardless of when the account had sales.
    share_series_count = F.when(
        F.col("source") == "sales", F.sum("starting").over(source_window)
    )
    open_series_count = F.sum(F.col("starting") - F.col("ending")).over(asc_window)
    series_counts = monthly_counts.withColumns(
        {
            "series_before": share_series_count.otherwise(
                open_series_count + F.col("ending") - F.col("starting")
            ),
            "series": share_series_count.otherwise(open_series_count + F.col("ending")),
            "series_after": share_series_count.otherwise(open_series_count),
            "past_half": 2 * F.sum("count").over(asc_window)
            >= F.sum("count").over(source_window),
        }
    )
    median_month = F.min(F.when(F.col("past_half"), month)).over(source_window)
    gaps = series_counts.withColumns(
        {
            "gap_before": zero_if_null(
                F.when(month > median_month, month - F.lag(month).over(asc_window) - 1)
            ),
            "gap_after": zero_if_null(
                F.when(month < median_month, F.lead(month).over(asc_window) - month - 1)
            ),
        }
    )
    longest_gap = F.greatest(
        F.max("gap_before").over(asc_window), F.max("gap_after").over(desc_window)
    )
    return gaps.select(
        "source",
        month_index_to_date(month).alias("date"),
        F.col("count").alias("record_count"),
        longest_gap.alias("gap_months"),
        (longest_gap >= gap_limit).alias("outlying"),
        F.expr(
            "gap_before * series_before + series + gap_after * series_after AS row_cost"
        ),
    )
