"""Trailing-window expressions over a packed monthly series.

A packed series consists of three columns created by :func:`sharetrail.operators.series.pack_series`: the map
``<name>_by_month`` and its first and last month, ``<name>_first`` and ``<name>_last``. Map lookups give the same result
as a window function over a gap-filled table, without shuffling or sorting the filled rows.

A map lookup is a linear scan, which is fastest for a few lookups over a few years. Longer ranges use the *dense* form,
``<name>_running``, provided by :func:`~sharetrail.operators.series.unpack`: an array of cumulative sums for every month
from the first to the last. A window sum is the difference of two elements accessed by index, so the cost per row is
independent of both window size and calendar length.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sharetrail.functions.numbers import sum_columns, zero_if_null

# Windows up to this size are unrolled to benefit from Spark's code generation; longer ones use the dense form.
MAX_UNROLLED_WINDOW = 12


def is_long_window(window_size: int) -> bool:
    """Return whether a window is too long to unroll and uses the dense form instead."""
    return window_size > MAX_UNROLLED_WINDOW


class MonthlySeries:
    """Accessor for a packed series, relative to each row's ``month`` column. Missing months are treated as 0.

    Args:
        name: The name of the series.
        since: The first month of the series' calendar. Defaults to the month of its first entry. Trailing values are
            null if their window starts before this month.
        dense: Whether to use the dense form for all lookups, including single months, rather than only long windows.
    """

    def __init__(
        self, name: str, since: Column | None = None, *, dense: bool = False
    ) -> None:
        self._name, self._dense = name, dense
        self.values = F.col(f"{name}_by_month")
        self.first = F.col(f"{name}_first")
        self.last = F.col(f"{name}_last")
        self._month = F.col("month")
        self._since = self.first if since is None else since

    def at(self, month: Column) -> Column:
        """Return the value for the given month."""
        return (
            self._sum_between(month - 1, month)
            if self._dense
            else zero_if_null(self.values[month])
        )

    def value(self, lag: int = 0) -> Column:
        """Return the value ``lag`` months before the row's month."""
        return self.at(self._month - lag if lag else self._month)

    def recent_sum(self, window_size: int) -> Column:
        """Sum the ``window_size`` months ending at the row's month, even if the window starts before the calendar."""
        if self._dense or is_long_window(window_size):
            return self._sum_between(self._month - window_size, self._month)
        return sum_columns(self.value(lag) for lag in range(window_size))

    def trailing_sum(self, window_size: int) -> Column:
        """Sum the ``window_size`` months ending at the row's month. Incomplete windows return null."""
        return self._once_filled(window_size, self.recent_sum(window_size))

    def trailing_mean(self, window_size: int) -> Column:
        """Average the ``window_size`` months ending at the row's month. Incomplete windows return null."""
        return self.trailing_sum(window_size) / window_size

    def trailing_weighted_sum(self, weights: Sequence[float]) -> Column:
        """Return the weighted sum of the window ending at the row's month. Weights are ordered oldest month first."""
        max_lag = len(weights) - 1
        if not is_long_window(len(weights)):
            total = sum_columns(
                self.value(max_lag - index) * float(weight)
                for index, weight in enumerate(weights)
            )
        else:
            weight_array = F.lit([float(weight) for weight in weights])
            terms = F.transform(
                weight_array,
                lambda weight, index: self.at(self._month - max_lag + index) * weight,
            )
            total = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        return self._once_filled(len(weights), total)

    def _sum_between(self, start_exclusive: Column, end_inclusive: Column) -> Column:
        indices = (
            F.least(month, self.last) - self.first
            for month in (start_exclusive, end_inclusive)
        )
        start_total, end_total = (
            zero_if_null(F.get(f"{self._name}_running", index)) for index in indices
        )
        return end_total - start_total

    def _once_filled(self, window_size: int, value: Column) -> Column:
        return F.when(self._month - self._since >= window_size - 1, value)
