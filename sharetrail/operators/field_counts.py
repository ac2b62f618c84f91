"""Per-field counts of absent, null and malformed values, collected while a load writes its records.

The counts are Spark observed metrics computed during the write, so they need no extra scan or job.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

FIELD_COUNT_SCHEMA = "field_name string, record_count bigint, absent_count bigint, null_count bigint, bad_form_count bigint"


class FieldCount(NamedTuple):
    """Counts of the records in a load where a field is absent, null or malformed."""

    field_name: str
    record_count: int
    absent_count: int
    null_count: int
    bad_form_count: int

    @property
    def is_missing(self) -> bool:
        """Whether the load is non-empty and the field is absent from every record."""
        return 0 < self.record_count == self.absent_count


class FieldCounter:
    """Accumulates per-field data quality counts across any number of writes."""

    def __init__(self, fields: Sequence[str]) -> None:
        self._fields = fields
        self._observations: list[Observation] = []

    def watch(
        self,
        df: DataFrame,
        is_record: Column,
        field_states: Mapping[str, Sequence[Column]],
    ) -> DataFrame:
        """Attach observed metrics to ``df`` without changing its rows.

        The result must be written next, without a shuffle: Spark guarantees exactly-once counts only in the final
        stage. ``field_states`` maps each field to three columns: an is-absent flag, the raw value and the typed value.
        """
        conditions = [is_record]
        for name in self._fields:
            is_absent, raw_value, typed_value = field_states[name]
            conditions += [
                is_record & is_absent,
                is_record & raw_value.isNull(),
                is_record & typed_value.isNull(),
            ]
        # Precompute the flags because observed metrics are evaluated outside whole-stage codegen.
        flags = {f"_flag_{i}": condition for i, condition in enumerate(conditions)}
        self._observations.append(Observation())
        metrics = (F.count_if(flag).alias(flag) for flag in flags)
        return (
            df.withColumns(flags).observe(self._observations[-1], *metrics).drop(*flags)
        )

    def counts(self) -> list[FieldCount]:
        """Return the counts across all observed DataFrames, once they have been written."""
        observed_metrics = [observation.get for observation in self._observations]
        flags = (f"_flag_{i}" for i in range(1 + 3 * len(self._fields)))
        record_count, *totals = (
            sum(metrics.get(flag, 0) for metrics in observed_metrics) for flag in flags
        )
        return [
            FieldCount(
                name, record_count, absent, raw_nulls - absent, typed_nulls - raw_nulls
            )
            for name, absent, raw_nulls, typed_nulls in zip(
                self._fields, totals[::3], totals[1::3], totals[2::3], strict=True
            )
        ]
