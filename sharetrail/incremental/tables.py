"""Materialized tables that are maintained incrementally to match a full rebuild as new sales and events arrive.

Each table stores its rows along with the sums they were computed from. New records are aggregated and added to those
sums, so old records are never reread. Only new or changed rows are written.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrail.analytics.contacts import daily_sums, compute_followup_sales
from sharetrail.functions.numbers import constant
from sharetrail.incremental.market import MarketTotals
from sharetrail.operators.arranging import filter_without_pushdown, stack
from sharetrail.operators.features import KEY_TYPES, AccountTable, build_histories
from sharetrail.operators.monthly import combine_sums, get_measure_columns
from sharetrail.operators.series import Layout, unpack
from sharetrail.runtime import checkpoint_dataframe
from sharetrail.settings import DEFAULT_SETTINGS, FOCUS_PRODUCT, FeatureSettings
from sharetrail.sources.store import Draft, Snapshot, Store


class MaintainedTable(ABC):
    """Base class that manages state for incrementally maintained tables.

    Args:
        store: The store that holds the rows and sums.
        name: The name of the output table in the store.
        schema: The schema of the output table.
        keys: The primary key columns.
        parameters: The configuration the output depends on. A store built with different parameters is rejected.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: str,
        keys: Sequence[str],
        parameters: dict,
    ) -> None:
        self.store = store
        self.name = name
        self._schema = schema
        self._keys = list(keys)
        self._sums_name = f"{name}_sums"
        self._parameters = json.dumps(parameters)

    def merge(self, increments: DataFrame, feed: str, sequence: int = 0) -> None:
        """Merge the sums of new records. No-op if this ``sequence`` or a later one was already merged for ``feed``."""
        snapshot = self.store.latest()
        if sequence <= self._notes_in(snapshot)["merged"].get(feed, -1):
            return
        with self.store.commit(snapshot) as draft:
            metadata = self._open_notes(draft)
            metadata["merged"][feed] = sequence
            stored = draft.read(self._sums_name) if self._sums_name in draft else None
            delta = draft.append(self._sums_name, increments, compact=self._combine)
            self._upsert(draft, self._changes(stored, delta, metadata))

    def rows(self) -> DataFrame:
        """Read the table from the latest snapshot."""
        return self.rows_with_changes().drop("change_type")

    def rows_with_changes(self) -> DataFrame:
        """Read the table with each row's ``change_type`` in the latest update: ``insert``, ``update`` or ``none``."""
        snapshot = self.store.latest()
        df = snapshot.read(
            self.name, f"{self._schema}, change_type string, changed_in int"
        )
        in_latest_update = F.col("changed_in") == self._notes_in(snapshot)["version"]
        change_type = F.when(in_latest_update, F.col("change_type")).otherwise("none")
        return df.withColumn("change_type", change_type).drop("changed_in")

    def _open_notes(self, draft: Draft) -> dict:
        draft.notes[self.name] = self._notes_in(draft) | {"version": draft.version}
        return draft.notes[self.name]

    def _upsert(self, draft: Draft, changes: DataFrame) -> None:
        versioned_changes = changes.withColumn("changed_in", F.lit(draft.version))
        draft.upsert(
            self.name,
            versioned_changes,
            self._keys,
            deleted=F.col("change_type") == "delete",
        )

    def _notes_in(self, snapshot: Snapshot) -> dict:
        """Return the table's metadata, raising ``ValueError`` if it was written with different parameters."""
        metadata = snapshot.notes.get(
            self.name, {"parameters": self._parameters, "merged": {}, "version": 0}
        )
        if metadata["parameters"] != self._parameters:
            raise ValueError(
                f"{self.name} in {self.store.path} was built with {metadata['parameters']}; use a new store"
            )
        return metadata

    @abstractmethod
    def _combine(self, sums: DataFrame) -> DataFrame:
        """Aggregate partial sums into one row per key."""

    @abstractmethod
    def _changes(
        self, stored: DataFrame | None, delta: DataFrame, metadata: dict
    ) -> DataFrame:
        """Return the rows created or changed by adding ``delta`` to the stored sums, if any, with a ``change_type``.

        Changes to ``metadata`` are committed with these rows and passed to the next update.
        """


class MaintainedAccountTable(MaintainedTable):
    """A maintained market share, CRM activity or feature table. Increments are the monthly sums it is built from.

    Changes are detected by evaluating the table's layout over an account's old and new series in the same row. The
    stored rows, which far outnumber the sums, are neither read nor shuffled. Accounts with new records are recomputed
    for all their months. Other accounts are affected only through the market totals, so they are recomputed only for
    months whose total or position in the calendar has changed. The totals are committed with each version, so an update
    only aggregates its own sums.
    """

    def __init__(
        self,
        store: Store,
        table: AccountTable,
        settings: FeatureSettings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(
            store, table.name, table.schema, list(KEY_TYPES), asdict(settings)
        )
        self._table, self._settings = table, settings

    def reconcile(self, all_sums: DataFrame) -> None:
        """Reconcile a populated store with the sums of all records, for use when the new records cannot be identified.

        Corrected and deleted records are also handled. Nothing is written if the stored sums already match.
        """
        snapshot = self.store.latest()
        measure_names = get_measure_columns(all_sums)
        stored = snapshot.read(self._sums_name)
        old_sums = stored.withColumnsRenamed(
            {name: f"old_{name}" for name in measure_names}
        )
        combined = checkpoint_dataframe(combine_sums(stack([all_sums, old_sums])))
        if not combined.filter(~_is_unchanged(measure_names)).isEmpty():
            old_totals = _load_market_totals(self._notes_in(snapshot), stored)
            new_totals = MarketTotals.of(combined)
            with self.store.commit(snapshot) as draft:
                self._open_notes(draft)["market"] = sorted(new_totals.units.items())
                draft.rewrite(
                    self._sums_name,
                    combined.select(all_sums.columns).dropna(
                        how="all", subset=measure_names
                    ),
                )
                series = build_histories(
                    combined, market_sums=new_totals.beside(old_totals, draft.spark)
                )
                self._upsert(draft, self._differences(self._side_by_side(series)))

    def rows_in_reach(
        self, stored: DataFrame, delta: DataFrame, metadata: dict | None = None
    ) -> DataFrame:
        """Return the rows that adding ``delta`` to the stored sums might affect, with their old and new values.

        Market totals are read from the table's ``metadata`` and updated in place. The stored sums are aggregated only
        if the metadata has no totals.
        """
        metadata = {} if metadata is None else metadata
        old_totals = _load_market_totals(metadata, stored)
        new_totals = old_totals + MarketTotals.of(delta)
        metadata["market"] = sorted(new_totals.units.items())
        months = new_totals.restated_since(old_totals, self._settings.sales_window)
        calendar = new_totals.calendar
        if not months:
            required_sums = stored.join(
                delta.select("acct_id").distinct(), "acct_id", "left_semi"
            )
        else:
            # Pruning the stored sums is only worth the cost if it removes most of them.
            required_sums = (
                self._with_context(stored, delta, months)
                if 2 * len(months) < len(calendar)
                else stored
            )
        old_columns = {
            f"old_{name}": F.col(name) for name in get_measure_columns(stored)
        }
        sums = combine_sums(
            stack(
                [
                    required_sums.withColumns(old_columns),
                    delta.withColumn("added", F.lit(1)),
                ]
            )
        )
        month_filter = F.when(F.isnull("added_first"), constant(months, "array<int>"))
        return self._side_by_side(
            build_histories(
                sums, market_sums=new_totals.beside(old_totals, delta.sparkSession)
            ),
            month_filter,
        )

    def _with_context(
        self, stored: DataFrame, delta: DataFrame, months: list[int]
    ) -> DataFrame:
        """Keep all sums for accounts in ``delta``; for others, the lookback windows of ``months`` and series bounds."""
        settings = self._settings
        measure_names = get_measure_columns(stored)
        max_window = max(
            settings.sales_window, settings.events_window, len(settings.event_weights)
        )
        lookback_months_sql = ", ".join(
            map(str, {month - lag for month in months for lag in range(max_window)})
        )
        flagged = stored.join(
            delta.select("acct_id", F.lit(True).alias("touched")).distinct(),
            "acct_id",
            "left",
        )
        required_sums = flagged.filter(
            f"touched OR month IN ({lookback_months_sql})"
        ).drop("touched")

        def build_boundary(agg_func: Callable[[Column], Column], series: str) -> Column:
            placeholders = (
                F.lit(0 if name == series else None).cast("bigint").alias(name)
                for name in measure_names
            )
            return F.struct(
                agg_func(F.when(F.col(series).isNotNull(), F.col("month"))).alias(
                    "month"
                ),
                *placeholders,
            )

        markers = F.array(
            *(
                build_boundary(agg_func, series)
                for agg_func in (F.min, F.max)
                for series in measure_names
            )
        ).alias("markers")
        boundary_rows = (
            stored.groupBy("acct_id")
            .agg(markers)
            .select("acct_id", F.inline("markers"))
        )
        return stack([required_sums, boundary_rows.filter("month IS NOT NULL")])

    def _combine(self, sums: DataFrame) -> DataFrame:
        # Co-locate each account's sums in one file so its series bounds can be aggregated before the shuffle.
        return combine_sums(sums.repartition("acct_id"))

    def _changes(
        self, stored: DataFrame | None, delta: DataFrame, metadata: dict
    ) -> DataFrame:
        if stored is not None:
            return self._differences(self.rows_in_reach(stored, delta, metadata))
        market_totals = MarketTotals.of(delta)
        metadata["market"] = sorted(market_totals.units.items())
        series = build_histories(
            delta, market_sums=market_totals.beside(MarketTotals(), delta.sparkSession)
        )
        return _mark_as_inserts(self._table.build(series, self._settings))

    def _side_by_side(
        self, series: DataFrame, month_filter: Column | None = None
    ) -> DataFrame:
        old_layout = self._table.layout(self._settings, "old_")
        new_layout = self._table.layout(self._settings, "")
        measures = {
            **new_layout.measures,
            **{f"old_{name}": value for name, value in old_layout.measures.items()},
        }
        measures |= {
            "existed": old_layout.has_month(),
            "exists": new_layout.has_month(),
        }
        combined_layout = Layout(
            F.least(old_layout.first, new_layout.first),
            F.greatest(old_layout.last, new_layout.last),
            measures,
        )
        return unpack(series, ["acct_id"], combined_layout, month_filter)

    def _differences(self, df: DataFrame) -> DataFrame:
        measure_names = self._table.measure_types
        existed = F.col("existed")
        exists = F.col("exists")
        change_type = (
            F.when(exists & ~existed, "insert")
            .when(existed & ~exists, "delete")
            .when(exists & ~_is_unchanged(measure_names), "update")
        )
        changes = filter_without_pushdown(df, change_type.isNotNull())
        return changes.select(
            *KEY_TYPES, *measure_names, change_type.alias("change_type")
        )


class MaintainedFollowups(MaintainedTable):
    """Follow-up sales for each contact date. Increments are :func:`~sharetrail.analytics.contacts.daily_sums`."""

    def __init__(
        self, store: Store, focus_product: str = FOCUS_PRODUCT, within_days: int = 30
    ) -> None:
        schema = (
            "acct_id string, contact_date date, event_count bigint, sale_count bigint, unit_sales bigint, "
            "first_sale_at timestamp_ntz"
        )
        parameters = {"focus_product": focus_product, "within_days": within_days}
        super().__init__(
            store, "contact_followups", schema, ["acct_id", "contact_date"], parameters
        )
        self._within_days = within_days

    def _combine(self, sums: DataFrame) -> DataFrame:
        return daily_sums(sums)

    def _build(self, sums: DataFrame) -> DataFrame:
        return compute_followup_sales(sums, self._within_days)

    def _changes(
        self, stored: DataFrame | None, delta: DataFrame, metadata: dict
    ) -> DataFrame:
        if stored is None:
            return _mark_as_inserts(self._build(delta))
        # New data only affects contacts up to within_days earlier, which only depend on data up to within_days later.
        date_ranges = delta.groupBy(F.col("acct_id").alias("account")).agg(
            F.date_sub(F.min("day"), self._within_days).alias("from_day"),
            F.date_add(F.max("day"), self._within_days).alias("to_day"),
        )
        required_sums = stored.join(
            date_ranges,
            F.expr("acct_id = account AND day BETWEEN from_day AND to_day"),
            "left_semi",
        )
        new_rows = self._build(daily_sums(stack([required_sums, delta])))
        values = F.struct(*new_rows.drop(*self._keys).columns)
        old_values = F.col("old")
        old_rows = self._build(daily_sums(required_sums)).select(
            *self._keys, values.alias("old")
        )
        changes = new_rows.join(old_rows, self._keys, "left").filter(
            ~values.eqNullSafe(old_values)
        )
        return changes.select(
            *new_rows.columns,
            F.when(old_values.isNull(), "insert")
            .otherwise("update")
            .alias("change_type"),
        )


def _load_market_totals(metadata: dict, stored: DataFrame) -> MarketTotals:
    return (
        MarketTotals(dict(metadata["market"]))
        if "market" in metadata
        else MarketTotals.of(stored)
    )


def _mark_as_inserts(df: DataFrame) -> DataFrame:
    return df.withColumn("change_type", F.lit("insert"))


def _is_unchanged(measure_names: Iterable[str]) -> Column:
    return reduce(and_, (F.equal_null(name, f"old_{name}") for name in measure_names))
