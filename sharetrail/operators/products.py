"""Lookup from raw product names to canonical names."""

import json
from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sharetrail.functions.text import WHITESPACE, trim_whitespace
from sharetrail.operators.skew import salted_join
from sharetrail.operators.validation import require_columns
from sharetrail.runtime import create_small_dataframe

ENTRY_COLUMNS = ("entry_id", "spelling", "canonical")

# Map literal lookups are linear scans, so they only outperform a join for small maps.
MAX_INLINE_ENTRIES = 128


class ProductDictionary:
    """Maps a whitespace-trimmed product name to the canonical name of the first exactly matching entry.

    A dictionary of at most ``max_inline_entries`` is inlined in the query plan as a literal, avoiding a join and a
    shuffle. A larger one is joined without a hint: Spark broadcasts it if it is small enough, and otherwise salting
    mitigates skew from frequent spellings.

    Args:
        entries_df: Alias table with ``entry_id`` (which orders the entries), ``spelling`` and ``canonical``.
        max_inline_entries: Maximum number of entries to collect and inline.
    """

    def __init__(
        self, entries_df: DataFrame, max_inline_entries: int = MAX_INLINE_ENTRIES
    ) -> None:
        self.entries = require_columns(
            entries_df, ENTRY_COLUMNS, "product_aliases"
        ).select(*ENTRY_COLUMNS)
        self._max_inline_entries = max_inline_entries

    @classmethod
    def from_mapping(
        cls, spark: SparkSession, aliases_by_product: Mapping[str, Iterable[str]]
    ) -> "ProductDictionary":
        """Build a dictionary from canonical names and their aliases. A canonical name matches only if also an alias."""
        pairs = [
            (spelling, canonical)
            for canonical, aliases in aliases_by_product.items()
            for spelling in aliases
        ]
        rows = [(entry_id, *pair) for entry_id, pair in enumerate(pairs, start=1)]
        return cls(
            create_small_dataframe(
                spark, rows, "entry_id bigint, spelling string, canonical string"
            )
        )

    def winners(self) -> DataFrame:
        """Deduplicate entries by spelling, keeping the one with the lowest ``entry_id``."""
        return self.entries.groupBy("spelling").agg(
            F.min("entry_id").alias("entry_id"),
            F.min_by("canonical", "entry_id").alias("canonical"),
        )

    @cached_property
    def fingerprint(self) -> str:
        """A checksum that changes whenever a spelling is added, removed or mapped to a different product."""
        hashes = F.xxhash64("spelling", "canonical").cast("decimal(20, 0)")
        return str(self.winners().agg(F.sum(hashes)).first()[0])

    def product_count(self) -> int:
        """Count distinct canonical names, including those of entries dropped by deduplication."""
        if self._inline_entries is None:
            return self.entries.select("canonical").distinct().count()
        return len({entry.canonical for entry in self._inline_entries})

    def resolve(self, df: DataFrame) -> DataFrame:
        """Replace ``product_name`` with its canonical name (null if unknown), keeping the original as ``raw_name``."""
        raw_name = F.col("product_name")
        if self._inline_entries is None:
            lookup_df = self.winners().select(
                F.col("spelling").alias("_spelling"),
                F.col("canonical").alias("_canonical"),
            )
            trimmed_df = df.withColumn("_spelling", trim_whitespace(raw_name))
            hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
            joined_df = salted_join(trimmed_df, lookup_df, ["_spelling"], hashable_cols)
            resolved_df = joined_df.withColumns(
                {"raw_name": raw_name, "product_name": F.col("_canonical")}
            )
            return resolved_df.select(*df.columns, "raw_name")
        canonical_by_spelling = {
            entry.spelling: entry.canonical
            for entry in reversed(self._inline_entries)
            if entry.spelling == entry.spelling.strip(WHITESPACE)
        }
        lookup = F.from_json(
            F.lit(json.dumps(canonical_by_spelling)), "map<string, string>"
        )
        # Try the raw name first: trimming costs more than the lookup, and most names have no padding.
        canonical = F.coalesce(lookup[raw_name], lookup[trim_whitespace(raw_name)])
        return df.withColumns({"raw_name": raw_name, "product_name": canonical})

    @cached_property
    def _inline_entries(self) -> list[Row] | None:
        entries = self.entries.take(self._max_inline_entries + 1)
        return sorted(entries) if len(entries) <= self._max_inline_entries else None
