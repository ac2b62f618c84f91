"""A sales history that closes files after their month ends, so each run only processes files that can still change."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharetrail.functions.numbers import sum_or_zero, zero_if_null
from sharetrail.incremental.history import (
    INITIAL_LOAD_ID,
    VERSION_KEYS,
    SalesHistory,
    as_initial_load,
    read_current_sales,
    file_month,
    find_new_versions,
)
from sharetrail.operators.products import ProductDictionary
from sharetrail.operators.skew import with_group_aggregates
from sharetrail.runtime import staged
from sharetrail.sources.sales_files import get_first_row_per_file, parse
from sharetrail.sources.store import Snapshot, Store

TABLE_NAME = "file_states"

_SCHEMA = (
    "file_path string, delivery_id bigint, load_count bigint, closed_by bigint, sale_count bigint, unit_sales bigint, "
    "digest string, seen_id bigint"
)
# Deliveries are pre-aggregated in segments of 2**_SEGMENT_BITS ids, so no single task sorts all of a path's deliveries.
_SEGMENT_BITS = 16


class FileStateHistory:
    """A :class:`~sharetrail.incremental.history.SalesHistory` wrapper that tracks the state of every loaded file."""

    def __init__(self, store: Store, dictionary: ProductDictionary) -> None:
        self.store = store
        self.history = SalesHistory(store, dictionary)

    def load_folder(self, files: DataFrame) -> None:
        """Run the initial load, immediately closing well-formed files older than the latest month among them."""
        parsed = self._parse(as_initial_load(files))
        latest_month = (
            get_first_row_per_file(parsed)
            .filter("status = 'ok'")
            .agg(F.max(file_month()))
            .scalar()
        )
        self._apply(parsed, closes=file_month() < latest_month)

    def take(self, deliveries: DataFrame) -> None:
        """Apply deliveries in id order, skipping those already processed. Requires an ``arrived_at`` column.

        A well-formed delivery to an open path replaces its sales, unless the content is unchanged. In either case, it
        closes the path if it arrived after the month in the file name. Pending deliveries are identified by path and
        id, so no content is read if none are pending, and each pending file is parsed only once.
        """
        snapshot = self.store.latest()
        file_states = _read_file_states(snapshot).select(
            F.col("file_path").alias("path"), "closed_by", "seen_id"
        )
        is_closed_or_seen = F.expr(
            "file_path = path AND (closed_by IS NOT NULL OR delivery_id <= seen_id)"
        )
        pending = staged(
            find_new_versions(snapshot, deliveries).join(
                file_states, is_closed_or_seen, "left_anti"
            )
        )
        parsed = None
        min_pending_id = pending.agg(F.min("delivery_id")).first()[0]
        if min_pending_id is not None:
            recent_deliveries = deliveries.filter(
                F.col("delivery_id") >= min_pending_id
            )
            parsed = self._parse(
                recent_deliveries.join(pending, VERSION_KEYS, "left_semi"), "arrived_at"
            )
        self._apply(
            parsed,
            closes=F.substring(F.col("arrived_at").cast("string"), 1, 7) > file_month(),
        )

    def states(self) -> DataFrame:
        """Return each file's last loaded delivery, load count, closed flag, closing delivery and current totals."""
        return _read_file_states(self.store.latest()).select(
            "file_path",
            F.nullif(F.col("delivery_id"), F.lit(INITIAL_LOAD_ID)).alias("delivery_id"),
            "load_count",
            F.col("closed_by").isNotNull().alias("closed"),
            F.nullif(F.col("closed_by"), F.lit(INITIAL_LOAD_ID)).alias("closed_by"),
            "sale_count",
            "unit_sales",
        )

    def _parse(self, deliveries: DataFrame, *extra_columns: str) -> DataFrame:
        files = deliveries.select(
            *VERSION_KEYS,
            "content",
            F.sha2("content", 256).alias("digest"),
            *extra_columns
        )
        return parse(files, self.history.dictionary)

    def _apply(self, parsed: DataFrame | None, closes: Column) -> None:
        with self.store.commit() as draft:
            if self.history.restate_into(draft) and TABLE_NAME in draft:
                draft.rewrite(
                    TABLE_NAME,
                    _with_totals(
                        _read_file_states(draft), read_current_sales(draft), F.lit(True)
                    ),
                )
            if parsed is None:
                return
            versions = get_first_row_per_file(parsed).select(
                *VERSION_KEYS, "status", "digest", closes.alias("closes")
            )
            new_states = staged(
                _update_file_states(
                    versions.filter("status = 'ok'"), _read_file_states(draft)
                )
            )
            load_keys = (
                new_states.filter("reloaded")
                .select(VERSION_KEYS)
                .union(versions.filter("status != 'ok'").select(VERSION_KEYS))
            )
            new_records = parsed.drop("digest", "arrived_at").join(
                find_new_versions(draft, load_keys), VERSION_KEYS, "left_semi"
            )
            new_sales = self.history.append_parsed(draft, new_records)
            if not new_states.isEmpty():
                draft.upsert(
                    TABLE_NAME,
                    _with_totals(new_states, new_sales, F.col("reloaded")).drop(
                        "reloaded"
                    ),
                    ["file_path"],
                )


def _read_file_states(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(TABLE_NAME, _SCHEMA)


def _update_file_states(valid_deliveries: DataFrame, states: DataFrame) -> DataFrame:
    """Return the new state of each delivered path with a ``reloaded`` flag. Sales totals are not recomputed."""
    closing_id = F.min(F.when(F.col("closes"), F.col("delivery_id"))).alias("closed_by")
    accepted = with_group_aggregates(
        valid_deliveries, "file_path", "delivery_id", closing_id
    )
    accepted = accepted.filter("closed_by IS NULL OR delivery_id <= closed_by")
    segmented = accepted.withColumn(
        "stretch", F.shiftright("delivery_id", _SEGMENT_BITS)
    )
    is_changed = F.col("digest") != F.lag("digest").over(
        Window.partitionBy("file_path", "stretch").orderBy("delivery_id")
    )
    version = F.struct("delivery_id", "digest")
    flagged = segmented.withColumn("load", F.when(is_changed, F.col("delivery_id")))
    segment_stats = flagged.groupBy("file_path", "stretch", "closed_by").agg(
        F.min(version).alias("first"),
        F.max(version).alias("last"),
        F.count("load").alias("loads"),
        F.max("load").alias("last_load"),
    )
    old_states = states.select("file_path", F.struct("*").alias("old"))
    prev_digest = F.coalesce(
        F.lag("last.digest").over(Window.partitionBy("file_path").orderBy("stretch")),
        "old.digest",
    )
    boundary_load_id = F.when(
        ~F.col("first.digest").eqNullSafe(prev_digest), F.col("first.delivery_id")
    )
    new_load_count = F.sum("loads") + F.count("opening")
    return (
        segment_stats.join(old_states, "file_path", "left")
        .withColumn("opening", boundary_load_id)
        .groupBy("file_path")
        .agg(
            F.max(F.coalesce("last_load", "opening", "old.delivery_id")).alias(
                "delivery_id"
            ),
            (zero_if_null(F.max("old.load_count")) + new_load_count).alias(
                "load_count"
            ),
            F.max("closed_by").alias("closed_by"),
            F.max("old.sale_count").alias("sale_count"),
            F.max("old.unit_sales").alias("unit_sales"),
            F.max("last")["digest"].alias("digest"),
            F.max("last.delivery_id").alias("seen_id"),
            (new_load_count > 0).alias("reloaded"),
        )
    )


def _with_totals(
    states: DataFrame, sales: DataFrame, should_recompute: Column
) -> DataFrame:
    totals = sales.groupBy("file_path").agg(
        F.count("*").alias("sales"), sum_or_zero("unit_sales").alias("units")
    )
    updated_columns = {
        target: F.when(should_recompute, zero_if_null(source)).otherwise(F.col(target))
        for target, source in (("sale_count", "sales"), ("unit_sales", "units"))
    }
    return (
        states.join(totals, "file_path", "left")
        .withColumns(updated_columns)
        .select(states.columns)
    )
