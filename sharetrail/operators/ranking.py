"""Exact ranks, running totals and medians for groups that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharetrail.runtime import checkpoint_dataframe


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add ``running_<name>`` (including the current row) and the group's ``total_<name>`` for each measure.

    A plain window would sort each group in a single task. Instead, rows are evenly range-partitioned, and each
    partition's running total is offset by the sums of the preceding partitions. Group keys and measures must not be
    null, and ``order_cols`` must not produce ties.
    """
    # Range boundaries are sampled. Checkpoint so that both downstream branches see the same partitions.
    partitioned_df = checkpoint_dataframe(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*group_cols, "_slice"]
    group_window = Window.partitionBy(*group_cols)
    partition_sums_df = partitioned_df.groupBy(partition_keys).agg(
        *(F.sum(value).alias(f"_{name}") for name, value in measures.items())
    )
    offsets_df = partition_sums_df.withColumns(
        {f"total_{name}": F.sum(f"_{name}").over(group_window) for name in measures}
        | {
            f"_{name}": F.sum(f"_{name}").over(group_window.orderBy("_slice"))
            - F.col(f"_{name}")
            for name in measures
        }
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": F.col(f"_{name}") + F.sum(value).over(running_window)
        for name, value in measures.items()
    }
    return (
        partitioned_df.join(offsets_df, partition_keys)
        .withColumns(running_totals)
        .drop(*(f"_{name}" for name in measures))
    )


def with_centred_ranks(
    histogram_df: DataFrame, group_col: str, value_col: str, count_col: str
) -> DataFrame:
    """Return ``<value_col>_rank``, each distinct value's rank minus its group's mean rank. Ties get their average rank.

    Only distinct values are sorted. Integers whose absolute values sum to n have at most about 2 * sqrt(n) of them.
    """
    value_counts_df = histogram_df.groupBy(group_col, value_col).agg(
        F.sum(count_col).alias(count_col)
    )
    cumulative_count = F.sum(count_col).over(
        Window.partitionBy(group_col).orderBy(value_col)
    )
    total_count = F.sum(count_col).over(Window.partitionBy(group_col))
    return value_counts_df.select(
        group_col,
        value_col,
        (cumulative_count - (F.col(count_col) + total_count) / 2).alias(
            f"{value_col}_rank"
        ),
    )


def flag_median_rows(
    histogram_df: DataFrame, group_col: str, value_col: str, count_col: str
) -> DataFrame:
    """Add ``is_middle`` to a histogram of distinct values per group. The flagged values average to the exact median."""
    cumulative_count = F.sum(count_col).over(
        Window.partitionBy(group_col).orderBy(value_col)
    )
    total_count = F.sum(count_col).over(Window.partitionBy(group_col))
    return histogram_df.withColumn(
        "is_middle",
        (cumulative_count * 2 >= total_count)
        & ((cumulative_count - F.col(count_col)) * 2 <= total_count),
    )
