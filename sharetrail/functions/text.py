"""Normalization of manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters plus the separators U+001C to U+001F. Excludes the zero-width space.
_WHITESPACE_RANGES = (
    (0x0009, 0x000D),
    (0x001C, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITESPACE = "".join(
    chr(code) for first, last in _WHITESPACE_RANGES for code in range(first, last + 1)
)


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes plain spaces only."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_event_type(event_type: Column | str) -> Column:
    """Trim and lowercase an event type, mapping null or blank values to ``unknown``."""
    return F.coalesce(
        F.nullif(F.lower(trim_whitespace(event_type)), F.lit("")), F.lit("unknown")
    )
