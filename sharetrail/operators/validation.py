"""Required-column validation and quarantine handling for invalid files and records."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrail.errors import DataQualityError, MissingColumnError
from sharetrail.operators.field_counts import FieldCount

QUARANTINE_SCHEMA = (
    "source string, file_path string, reason string, value string, record string"
)


def require_columns(df: DataFrame, columns: Iterable[str], stage: str) -> DataFrame:
    """Return ``df`` if it contains all ``columns``, otherwise raise. Unlike Spark, this check is case-sensitive."""
    actual_columns = df.columns
    if missing := [column for column in columns if column not in actual_columns]:
        raise MissingColumnError(
            f"{stage} lacks the required column(s) {', '.join(missing)}"
        )
    return df


def to_quarantine_records(
    rejected_df: DataFrame,
    source: str,
    reason: Column,
    value: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Convert rejected rows to the shared quarantine schema.

    Args:
        rejected_df: The rejected files or records.
        source: The type of input source.
        reason: The rejection reason for each row.
        value: The invalid value.
        columns: The columns to serialize as JSON so that the row can be corrected and resubmitted.
    """
    return rejected_df.select(
        F.lit(source).alias("source"),
        (
            F.col("file_path") if "file_path" in columns else F.lit(None).cast("string")
        ).alias("file_path"),
        reason.alias("reason"),
        value.alias("value"),
        F.to_json(
            F.struct(*columns), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
        ).alias("record"),
    )


@dataclass(frozen=True)
class ValidationResult:
    """The accepted and rejected rows of an input. Rejected rows use the quarantine schema."""

    accepted: DataFrame
    rejected: DataFrame

    def enforce(self, tolerated: Sequence[str] = ()) -> None:
        """Raise ``DataQualityError`` identifying the first rejected file or value whose reason is not ``tolerated``.

        Runs as a separate action because Spark prunes a ``raise_error`` expression if its column is unused.
        """
        violation = self.rejected.filter(~F.col("reason").isin(*tolerated)).first()
        if violation:
            location = f" in {violation.file_path}" if violation.file_path else ""
            raise DataQualityError(
                f"{violation.source}: {violation.reason} {violation.value!r}{location}: {violation.record}"
            )


@dataclass(frozen=True)
class LoadResult(ValidationResult):
    """The result of loading and validating files.

    Attributes:
        records: All records from readable files, whether accepted or rejected, with unusable values set to null.
        field_counts: Per-field counts of missing, null and malformed values in these records.
    """

    records: DataFrame
    field_counts: Sequence[FieldCount]
