"""Version history of each account's monthly unit sales (SCD Type 2), so that any earlier report can be reproduced.

A *cell* is an (account, product, month) key. A valid delivery replaces all sales for its file path, which produces two
sets of signed deltas: retractions of the path's previous contributions and additions of its new ones. A cell's states
are the running totals of its deltas. Any number of deliveries can therefore be applied in one batch, only the affected
cells are written, and no task has to hold all deliveries for a path or all deltas for a cell.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrail.errors import DataQualityError
from sharetrail.functions.dates import month_start
from sharetrail.functions.numbers import sum_or_zero, zero_if_null
from sharetrail.operators.arranging import stack
from sharetrail.operators.products import ProductDictionary
from sharetrail.operators.ranking import with_running_totals
from sharetrail.runtime import run_concurrently, staged
from sharetrail.sources.sales_files import get_first_row_per_file, parse
from sharetrail.sources.store import Draft, Store

CELL_KEYS = ["acct_id", "product_name", "date"]
TABLE_NAME = "unit_versions"

_MEASURES = ("sale_count", "unit_sales")


class UnitVersions:
    """Stored version history, plus the state for incremental runs: cell totals and per-path contributions."""

    def __init__(self, store: Store, dictionary: ProductDictionary) -> None:
        self.store = store
        self._dictionary = dictionary

    def load_folder(self, files: DataFrame) -> None:
        """Write the initial snapshot. No-op if the store already has one."""
        if TABLE_NAME in self.store.latest():
            return
        null_delivery_id = F.lit(None).cast("bigint")
        with self.store.commit() as draft:
            draft.notes["dictionary"] = self._dictionary.fingerprint
            contributions = _aggregate_by_cell(
                parse(files, self._dictionary), "file_path"
            )
            contributions = draft.upsert(
                "path_shares", contributions, ["file_path", *CELL_KEYS]
            )
            cells = contributions.groupBy(CELL_KEYS).agg(
                *_sum_measures(), F.lit(1).cast("bigint").alias("version")
            )
            cells = draft.upsert(
                "cells", cells.withColumn("valid_from", null_delivery_id), CELL_KEYS
            )
            draft.upsert(
                TABLE_NAME,
                _select_version_columns(cells.withColumn("valid_to", null_delivery_id)),
                [*CELL_KEYS, "version"],
            )

    def extend(self, deliveries: DataFrame) -> None:
        """Atomically apply unprocessed deliveries in ID order.

        Raises:
            DataQualityError: If a new delivery is older than one already applied, since history is never rewritten.
            ValueError: If the store was built with a different product dictionary.
        """
        snapshot = self.store.latest()
        if snapshot.notes["dictionary"] != self._dictionary.fingerprint:
            raise ValueError(
                f"the versions in {self.store.path} were built with another dictionary; use a new store"
            )
        processed_ids = snapshot.read("deliveries", "delivery_id bigint")
        new_ids = deliveries.select("delivery_id").join(
            processed_ids, "delivery_id", "left_anti"
        )
        min_id, max_id = new_ids.agg(F.min("delivery_id"), F.max("delivery_id")).first()
        if min_id is None:
            return
        if min_id < snapshot.notes.get("newest", min_id):
            raise DataQualityError(
                f"delivery {min_id} came after delivery {snapshot.notes['newest']} was applied"
            )
        pending = deliveries.filter(F.col("delivery_id") >= min_id).select(
            "file_path", "delivery_id", "content"
        )
        with self.store.commit(snapshot) as draft:
            draft.notes["newest"] = max_id
            _apply(draft, parse(pending, self._dictionary))

    def rows(self) -> DataFrame:
        """Return every ``version`` of each cell's ``unit_sales``, with its validity interval as delivery IDs.

        ``valid_from`` is null for the initial snapshot, and ``valid_to`` is null for a current version.
        """
        return self.store.latest().read(TABLE_NAME)

    def as_of(self, delivery_id: int | None) -> DataFrame:
        """Return monthly unit sales as of ``delivery_id`` (inclusive), or the initial snapshot if it is None."""
        has_started, has_ended = (
            (F.col(bound) <= delivery_id).eqNullSafe(True)
            for bound in ("valid_from", "valid_to")
        )
        return (
            self.rows()
            .filter((F.isnull("valid_from") | has_started) & ~has_ended)
            .select(*CELL_KEYS, "unit_sales")
        )


def _apply(draft: Draft, parsed: DataFrame) -> None:
    deliveries = get_first_row_per_file(parsed).select(
        "file_path", "delivery_id", "status"
    )
    ranked = with_running_totals(
        deliveries.filter("status = 'ok'"),
        ["file_path"],
        [F.col("delivery_id")],
        {"turn": F.lit(1)},
    )
    ranked = staged(
        ranked.selectExpr(
            "file_path", "delivery_id", "running_turn AS turn", "total_turn"
        )
    )
    successors = ranked.selectExpr(
        "file_path", "turn - 1 AS turn", "delivery_id AS replaced_by"
    )
    existing = draft.read("path_shares").join(
        successors.filter("turn = 0"), "file_path"
    )
    incoming = _aggregate_by_cell(parsed, "file_path", "delivery_id").join(
        ranked, ["file_path", "delivery_id"]
    )
    contributions = staged(
        stack([existing, incoming.join(successors, ["file_path", "turn"], "left")])
    )

    additions = contributions.select(*CELL_KEYS, "delivery_id", *_MEASURES)
    retractions = contributions.select(
        *CELL_KEYS, "replaced_by", *(-F.col(name) for name in _MEASURES)
    )
    deltas = (
        additions.union(retractions)
        .dropna(subset="delivery_id")
        .groupBy(*CELL_KEYS, "delivery_id")
        .agg(*_sum_measures())
    )
    transitions = staged(
        _compute_transitions(
            deltas.filter("sale_count != 0 OR unit_sales != 0"), draft.read("cells")
        )
    )

    current_sums = (
        sum_or_zero(F.when(F.isnull("replaced_by"), F.col(name))).alias(name)
        for name in _MEASURES
    )
    current = contributions.groupBy("file_path", *CELL_KEYS).agg(*current_sums)
    run_concurrently(
        draft.spark,
        lambda: draft.upsert(
            TABLE_NAME, _build_versions(transitions), [*CELL_KEYS, "version"]
        ),
        lambda: draft.upsert("cells", _get_latest_states(transitions), CELL_KEYS),
        lambda: draft.upsert(
            "path_shares",
            current,
            ["file_path", *CELL_KEYS],
            deleted=F.col("sale_count") == 0,
        ),
        lambda: draft.append(
            "deliveries",
            deliveries.select("delivery_id"),
            compact=lambda ids: ids.hint("rebalance"),
        ),
    )


def _compute_transitions(deltas: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute the cell state after each delta, and whether the delta ``closes`` or ``opens`` a version."""
    previous = cells.join(deltas, CELL_KEYS, "left_semi").select(
        *CELL_KEYS, F.struct(*cells.drop(*CELL_KEYS).columns).alias("old")
    )
    order_by = [F.col("delivery_id")]
    measures = {name: F.col(name) for name in _MEASURES}
    running_totals = with_running_totals(
        deltas.join(previous, CELL_KEYS, "left"), CELL_KEYS, order_by, measures
    )
    sale_count, unit_sales = (
        zero_if_null(f"old.{name}") + F.col(f"running_{name}") for name in _MEASURES
    )
    existed = sale_count > F.col("sale_count")
    exists = sale_count > 0
    units_changed = F.col("unit_sales") != 0
    flagged = running_totals.select(
        *CELL_KEYS,
        "delivery_id",
        "old",
        sale_count.alias("sale_count"),
        unit_sales.alias("unit_sales"),
        (existed & (units_changed | ~exists)).alias("closes"),
        (exists & (units_changed | ~existed)).alias("opens"),
    )
    numbered = with_running_totals(
        flagged, CELL_KEYS, order_by, {"opened": F.col("opens").cast("int")}
    )
    return numbered.withColumn(
        "version", zero_if_null("old.version") + F.col("running_opened")
    )


def _build_versions(transitions: DataFrame) -> DataFrame:
    """Build a row per opened or closed version. A version that is only closed takes its values from stored state."""
    opened = transitions.filter("opens").selectExpr(
        *CELL_KEYS, "version", "unit_sales", "delivery_id AS valid_from"
    )
    closing_exprs = "version - INT(opens) AS version", "delivery_id AS valid_to", "old"
    closed = transitions.filter("closes").selectExpr(*CELL_KEYS, *closing_exprs)
    opening_aggs = (
        F.coalesce(F.max(name), F.max(f"old.{name}")).alias(name)
        for name in ("unit_sales", "valid_from")
    )
    versions = (
        stack([opened, closed])
        .groupBy(*CELL_KEYS, "version")
        .agg(*opening_aggs, F.max("valid_to").alias("valid_to"))
    )
    return _select_version_columns(versions)


def _get_latest_states(transitions: DataFrame) -> DataFrame:
    latest_values = (
        F.max_by(name, "delivery_id").alias(name) for name in (*_MEASURES, "version")
    )
    return transitions.groupBy(CELL_KEYS).agg(
        *latest_values,
        F.expr("max(IF(opens, delivery_id, old.valid_from)) AS valid_from"),
    )


def _aggregate_by_cell(parsed: DataFrame, *source_cols: str) -> DataFrame:
    cell_cols = "acct_id", "product_name", month_start("date").alias("date")
    aggs = F.count("*").alias("sale_count"), sum_or_zero("unit_sales").alias(
        "unit_sales"
    )
    return parsed.dropna(subset=CELL_KEYS).groupBy(*source_cols, *cell_cols).agg(*aggs)


def _sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in _MEASURES]


def _select_version_columns(df: DataFrame) -> DataFrame:
    return df.select(*CELL_KEYS, "version", "unit_sales", "valid_from", "valid_to")
