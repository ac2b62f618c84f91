"""Strict date parsing and month arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts accept padding, missing components and trailing text, so validate the format before casting.
STRICT_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
LENIENT_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_strict_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null for other formats and invalid dates."""
    return F.when(text.rlike(STRICT_DATE_PATTERN), text.try_cast("date"))


def parse_lenient_date(text: Column) -> Column:
    """Parse a ``yyyy-M-d`` date with optional zero padding, returning null for other formats and invalid dates."""
    return F.when(
        text.rlike(LENIENT_DATE_PATTERN) & ~text.startswith("0000"),
        text.try_cast("date"),
    )


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``, returning null for other formats and invalid timestamps."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def lenient_date_error(text: Column) -> Column:
    """Return why :func:`parse_lenient_date` fails (``missing``, ``bad_format``, ``no_such_day``), or null if valid."""
    return (
        F.when(parse_lenient_date(text).isNotNull(), None)
        .when(text.isNull() | (text == ""), "missing")
        .when(text.rlike(LENIENT_DATE_PATTERN), "no_such_day")
        .otherwise("bad_format")
    )


def month_start(date: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Convert a date or timestamp to months since January 1970, so month differences are a simple subtraction."""
    return F.year(date) * 12 + F.month(date) - (1970 * 12 + 1)


def month_index_to_date(index: Column | str) -> Column:
    """Convert a :func:`month_index` to the first day of that month."""
    return F.add_months(F.expr("DATE '1970-01-01'"), index)


def inclusive_range(first: Column, last: Column) -> Column:
    """Return the integers from ``first`` to ``last``, or null if ``first > last`` (``sequence`` would count down)."""
    return F.when(first <= last, F.sequence(first, last))
