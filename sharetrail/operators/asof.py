"""A day-level as-of join that avoids a per-key Cartesian product of rows and events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_DAYS = 16


def join_asof(
    df: DataFrame,
    row_date: Column,
    events: DataFrame,
    join_key: str,
    event_date_col: str,
    max_age_days: int,
) -> DataFrame:
    """Left-join each row to the latest event with the same key, dated 0 to ``max_age_days`` before ``row_date``.

    An event is valid from its date until it is superseded or expires. These intervals do not overlap, so the join
    never duplicates rows. The join uses the key and a date bucket: each row is compared with at most
    ``BUCKET_DAYS + 1`` events, and a hot key is spread across all the buckets in its history. If a bucket is still too
    large, adaptive query execution splits it.

    Args:
        df: The rows to enrich; all are preserved.
        row_date: The date of each row.
        events: At most one row per ``join_key`` and ``event_date_col``.
        join_key: The key column shared by both tables.
        event_date_col: The date column of ``events``.
        max_age_days: The maximum age of a matching event, in days.
    """
    valid_from = F.unix_date(event_date_col)
    day_before_next = (
        F.lead(valid_from).over(Window.partitionBy(join_key).orderBy(event_date_col))
        - 1
    )
    intervals = events.withColumns(
        {
            "_from": valid_from,
            "_until": F.least(day_before_next, valid_from + max_age_days),
        }
    )
    intervals = intervals.withColumn(
        "_bucket",
        F.explode(
            F.sequence(_day_bucket(F.col("_from")), _day_bucket(F.col("_until")))
        ),
    )

    # Rows with a null key or date never match. Salt them so that they do not all land in one partition.
    is_matchable = F.col(join_key).isNotNull() & row_date.isNotNull()
    bucket = F.when(is_matchable, _day_bucket(F.unix_date(row_date))).otherwise(
        F.xxhash64(*df.columns)
    )
    probe_df = df.withColumns({"_day": F.unix_date(row_date), "_probe": bucket})
    # Force a sort-merge join: Spark estimates from the compressed event size and might broadcast far too much data.
    intervals = intervals.withColumnRenamed(join_key, "_key").hint("merge")
    same_bucket = (F.col(join_key) == F.col("_key")) & (
        F.col("_probe") == F.col("_bucket")
    )
    joined_df = probe_df.join(
        intervals,
        same_bucket & F.col("_day").between(F.col("_from"), F.col("_until")),
        "left",
    )
    return joined_df.drop("_day", "_probe", "_key", "_bucket", "_from", "_until")


def _day_bucket(epoch_day: Column) -> Column:
    return F.floor(epoch_day / BUCKET_DAYS)
