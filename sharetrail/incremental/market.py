"""Monthly market totals, persisted between updates to avoid re-aggregating the stored sums."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from sharetrail.runtime import create_small_dataframe


@dataclass(frozen=True)
class MarketTotals:
    """Total ``units`` across accounts and products for each month with sales. Size is bounded by the calendar."""

    units: dict[int, int] = field(default_factory=dict)

    @classmethod
    def of(cls, sums: DataFrame) -> "MarketTotals":
        """Aggregate monthly sums into market totals. Event-only sums produce empty totals."""
        if "unit_sales" not in sums.columns:
            return cls()
        return cls(
            dict(
                sums.filter("unit_sales IS NOT NULL")
                .groupBy("month")
                .sum("unit_sales")
                .collect()
            )
        )

    def __add__(self, other: "MarketTotals") -> "MarketTotals":
        return MarketTotals(
            {month: self[month] + other[month] for month in self.units | other.units}
        )

    def __getitem__(self, month: int) -> int:
        return self.units.get(month, 0)

    @property
    def calendar(self) -> range:
        """The range of months from the first sale to the last, inclusive."""
        return range(min(self.units), max(self.units) + 1) if self.units else range(0)

    def restated_since(self, previous: "MarketTotals", sales_window: int) -> list[int]:
        """Return the months whose market shares must be recomputed even for accounts with unchanged sales."""
        if not previous.units:
            return []
        previous_calendar = previous.calendar
        months = {
            month
            for month in self.calendar
            if month not in previous_calendar or self[month] != previous[month]
        }
        if self.calendar.start < previous_calendar.start:
            # An earlier start also completes trailing windows that previously began before the calendar.
            months.update(previous_calendar[: sales_window - 1])
        return sorted(months)

    def beside(self, previous: "MarketTotals", spark: SparkSession) -> DataFrame:
        """Return one row per month, with these totals as ``unit_sales`` and the previous ones as ``old_unit_sales``."""
        rows = [
            (month, self.units.get(month), previous.units.get(month))
            for month in self.units | previous.units
        ]
        return create_small_dataframe(
            spark, rows, "month int, unit_sales bigint, old_unit_sales bigint"
        ).coalesce(1)
