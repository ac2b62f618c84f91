"""Helpers for unioning and sorting DataFrames and for controlling predicate pushdown."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, without re-evaluating an expensive expression in downstream filters.

    Predicate pushdown copies the expressions a filter references, so they are evaluated again. Spark does not push a
    filter through a generator.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter rows like ``where``, but prevent predicate pushdown.

    Use this when pushdown would evaluate large expressions twice or prevent another branch of the plan from reusing
    the upstream scan and shuffle.
    """
    return rows.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def partition_and_sort_by_account(rows: DataFrame) -> DataFrame:
    """Repartition by account and sort each partition by account and date.

    Intended for tables with one row per account and month, where no account is large enough to cause skew.
    """
    return rows.repartition("acct_id").sortWithinPartitions("acct_id", "date")


def with_account_row_number(rows: DataFrame) -> DataFrame:
    """Number each account's rows from 1 in physical order, to verify that delivered data is sorted."""
    account_window = Window.partitionBy("acct_id").orderBy("line_in_account")
    indexed_df = rows.withColumn("line_in_account", F.monotonically_increasing_id())
    return indexed_df.withColumn("line_in_account", F.row_number().over(account_window))
