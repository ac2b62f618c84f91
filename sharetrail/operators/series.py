"""Gap-filled monthly tables built from sparse monthly sums.

A gap-filled table is several times larger than its input, so the sums are first packed into one row per key and only
exploded into months after the last shuffle. Gap filling, trailing windows and joins between series all become lookups
within that row; see :class:`~sharetrail.functions.series.MonthlySeries`.

A packed series has one entry per month, regardless of the number of source records. Three years take about 500 bytes,
and all months of the years 1 to 9999 would take 1.5 MB.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrail.functions.dates import month_index_to_date, inclusive_range
from sharetrail.functions.series import MonthlySeries
from sharetrail.operators.monthly import get_measure_columns

# Running totals of a map, forward-filled across missing months. Spark has no array scan and appending copies the array,
# so this uses a Hillis-Steele prefix sum: step n adds the element 2^n positions back.
_RUNNING_TOTALS = """
    transform(array(sort_array(map_entries(`{}`))), entries -> aggregate(
        sequence(0, INT(log2(greatest(size(entries), 2) - 0.5))),
        entries.value,
        (sums, step) -> transform(sums, (own, place) -> own + coalesce(get(sums, place - shiftleft(1, step)), 0)),
        sums -> flatten(transform(
            sums, (own, place) -> array_repeat(own, coalesce(get(entries, place + 1).key - entries[place].key, 1))
        ))
    ))[0]
"""


@dataclass(frozen=True)
class Layout:
    """The month range and measures that a packed row expands to. The range is empty if either bound is null."""

    first: Column
    last: Column
    measures: Mapping[str, Column]

    def join(self, other: "Layout") -> "Layout":
        """Inner join two layouts on month, combining their measures over the overlapping range."""
        overlaps = (self.first <= other.last) & (other.first <= self.last)
        first_month = F.when(overlaps, F.greatest(self.first, other.first))
        return Layout(
            first_month,
            F.least(self.last, other.last),
            {**self.measures, **other.measures},
        )

    def has_month(self) -> Column:
        """Return whether the row's ``month`` is within the layout's range."""
        return F.coalesce(F.col("month").between(self.first, self.last), F.lit(False))


def pack_series(
    sums: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per key, with each measure stored as a packed series.

    ``sums`` must have at most one value per key, ``month`` and measure. Nulls are skipped, so sums from different
    sources can simply be unioned.
    """
    # A key's months come from different partitions, so partial aggregation before the shuffle would only add a sort.
    return sums.repartition(*keys).groupBy(*keys).agg(*_pack_measures(measures))


def with_totals(rows: DataFrame, sums: DataFrame, *measures: str) -> DataFrame:
    """Add a packed series ``total_<measure>`` to every row, holding each measure's monthly totals across all keys.

    The totals form a single row whose size is bounded by the number of months. A scalar subquery makes them available
    to every task without a join.
    """
    total_cols = [f"total_{measure}" for measure in measures]
    # If the input is a union, this filter lets Spark prune the sources that lack these measures.
    non_null_df = sums.filter(F.coalesce(*measures).isNotNull())
    totals_df = non_null_df.groupBy("month").agg(
        *(F.sum(measure).alias(f"total_{measure}") for measure in measures)
    )
    packed_totals = totals_df.agg(F.struct(*_pack_measures(total_cols))).scalar()
    return rows.withColumn("_totals", packed_totals).select(*rows.columns, "_totals.*")


def unpack(
    packed_df: DataFrame,
    keys: Sequence[str],
    layout: Layout,
    selected_months: Column | None = None,
) -> DataFrame:
    """Explode to one row per layout month with the keys, ``date`` and measures, dropping rows whose first key is null.

    If the ``selected_months`` array is given and not null, months outside it are never generated. Measures may read the
    dense form of any integer series; Spark prunes the unused ones.
    """
    map_cols = [
        name
        for name, dtype in packed_df.dtypes
        if name.endswith("_by_month") and dtype == "map<int,bigint>"
    ]
    running_totals = {
        f"{name.removesuffix('_by_month')}_running": F.expr(
            _RUNNING_TOTALS.format(name)
        )
        for name in map_cols
    }
    months = inclusive_range(layout.first, layout.last)
    if selected_months is not None:
        months = F.coalesce(F.array_intersect(months, selected_months), months)
    months = F.when(F.col(keys[0]).isNotNull(), months)
    return (
        packed_df.withColumns(running_totals)
        .withColumn("month", F.explode(months))
        .select(
            *keys,
            month_index_to_date("month").alias("date"),
            *(value.alias(name) for name, value in layout.measures.items()),
        )
    )


def fill_missing_months(
    sums: DataFrame, keys: Sequence[str], *, shared_calendar: bool = False
) -> DataFrame:
    """Return monthly sums with missing months zero-filled, a ``date`` and a one-based ``month_number``.

    Each key covers its own first through last month or, with ``shared_calendar``, the first through last month across
    all keys. The measures must not be null.
    """
    measure_cols = get_measure_columns(sums, keys)
    packed_df = pack_series(sums, keys, measure_cols)
    calendar = MonthlySeries(measure_cols[0])
    if shared_calendar:
        packed_df = with_totals(packed_df, sums, measure_cols[0])
        calendar = MonthlySeries(f"total_{measure_cols[0]}")
    values = {name: MonthlySeries(name).value() for name in measure_cols}
    measures = {"month_number": F.col("month") - calendar.first + 1, **values}
    return unpack(packed_df, keys, Layout(calendar.first, calendar.last, measures))


def _pack_measures(measures: Sequence[str]) -> Iterator[Column]:
    for name in measures:
        map_expr = f"map_from_entries(collect_list(IF(`{name}` IS NULL, NULL, struct(month, `{name}`))))"
        yield F.expr(f"{map_expr} AS `{name}_by_month`")
        yield F.expr(f"array_min(map_keys({map_expr})) AS `{name}_first`")
        yield F.expr(f"array_max(map_keys({map_expr})) AS `{name}_last`")
