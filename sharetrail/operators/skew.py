"""Salted joins that distribute the rows of a hot key across multiple tasks.

Adaptive query execution cannot split a skewed join when the other side is aggregated by the same key, because that side
is not reshuffled. Adding a salt to the join key distributes a hot key and lets Spark split any remaining skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookup tables are replicated for every salt, so they use fewer. Groups are replicated only for the salts they contain.
LOOKUP_SALTS = 8
GROUP_SALTS = 32


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key. The ``salt_by`` columns should vary within each key."""
    salted_df = df.withColumn("_salt", _salt_column(salt_by, LOOKUP_SALTS))
    return salted_df.join(
        lookup_df.withColumn("_salt", _explode_salts(LOOKUP_SALTS)),
        [*join_keys, "_salt"],
        how,
    ).drop("_salt")


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window over the non-null ``key`` but without a single task per group."""
    return join_group_aggregates(
        df, compute_group_aggregates(df, key, salt_by, *aggregates), key, salt_by
    )


def compute_group_aggregates(
    df: DataFrame, key: str, salt_by: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by ``key``, including the ``_salts`` bitmask required by :func:`join_group_aggregates`."""
    salted_df = df.withColumn("_salt", _salt_column([salt_by], GROUP_SALTS))
    return salted_df.groupBy(key).agg(
        *aggregates, F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts")
    )


def join_group_aggregates(
    df: DataFrame, aggregates_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join the output of :func:`compute_group_aggregates`, optionally filtered or extended, back to its source rows."""
    salted_df = df.withColumn("_salt", _salt_column([salt_by], GROUP_SALTS))
    replicated_df = aggregates_df.withColumn(
        "_salt", _explode_salts(GROUP_SALTS)
    ).filter(F.bit_get("_salts", "_salt") == 1)
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt", "_salts")


def _salt_column(columns: Sequence[str], num_salts: int) -> Column:
    """Hash ``columns`` to a salt value. ``num_salts`` must be a power of two.

    Uses a bitmask because modulo is nullable, which would make Spark push a null check down into the scan.
    """
    return F.xxhash64(*columns).bitwiseAND(num_salts - 1).cast("int")


def _explode_salts(num_salts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
