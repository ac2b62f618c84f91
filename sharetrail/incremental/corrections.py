"""A stored table of monthly unit sales, updated incrementally as files are redelivered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetrail.functions.dates import month_start
from sharetrail.functions.numbers import sum_or_zero, zero_if_null
from sharetrail.incremental.history import (
    VERSION_KEYS,
    SalesHistory,
    read_current_sales,
    read_stored_sales,
    find_superseded_versions,
)
from sharetrail.operators.arranging import stack
from sharetrail.operators.products import ProductDictionary
from sharetrail.runtime import checkpoint_dataframe
from sharetrail.sources.store import Snapshot, Store

KEYS = ["acct_id", "product_name", "date"]
TABLE_NAME = "monthly_units"


class MonthlyUnits:
    """Unit sales by account, product and month across all delivered files.

    The store also holds the file ``history``, which must only ingest deliveries through :meth:`merge`. A merge retracts
    the sales of superseded file versions and adds those of the new versions, so it shuffles and writes only the
    affected keys.
    """

    def __init__(self, store: Store, dictionary: ProductDictionary) -> None:
        self.store = store
        self.history = SalesHistory(store, dictionary)

    def merge(self, deliveries: DataFrame) -> DataFrame:
        """Ingest deliveries and return a change record for each key whose units were inserted, updated or deleted."""
        self.follow_dictionary()
        snapshot = self.store.latest()
        with self.store.commit(snapshot) as draft:
            new_sales = self.history.ingest_into(draft, deliveries)
            if TABLE_NAME in snapshot:
                merged = _apply_change(
                    checkpoint_dataframe(
                        _compute_net_change(snapshot, draft, new_sales)
                    ),
                    snapshot.read(TABLE_NAME),
                )
            else:
                merged = _aggregate_signed_sales(
                    _with_sign(read_current_sales(draft), 1)
                ).withColumn("old_unit_sales", F.lit(None).cast("long"))
            upserted = draft.upsert(
                TABLE_NAME, merged, KEYS, deleted=F.col("sale_count") == 0
            )
        old_units = F.col("old_unit_sales")
        new_units = F.when(F.col("sale_count") > 0, F.col("unit_sales"))
        change_type = (
            F.when(old_units.isNull(), "insert")
            .when(new_units.isNull(), "delete")
            .otherwise("update")
        )
        return upserted.filter(~old_units.eqNullSafe(new_units)).select(
            *KEYS,
            old_units,
            new_units.alias("new_unit_sales"),
            change_type.alias("change_type"),
        )

    def follow_dictionary(self) -> None:
        """If the store was filled under another dictionary, restate its history, quarantine and units in one step."""
        snapshot = self.store.latest()
        if TABLE_NAME in snapshot and self.history.is_stale(snapshot):
            with self.store.commit(snapshot) as draft:
                self.history.restate_into(draft)
                draft.rewrite(
                    TABLE_NAME,
                    _aggregate_signed_sales(_with_sign(read_current_sales(draft), 1)),
                )

    def rows(self) -> DataFrame:
        """Read the table from the latest snapshot."""
        return (
            self.store.latest()
            .read(TABLE_NAME)
            .select(*KEYS, "sale_count", "unit_sales")
        )


def _with_sign(sales: DataFrame, sign: int) -> DataFrame:
    return sales.withColumn("sign", F.lit(sign))


def _aggregate_signed_sales(signed_sales: DataFrame) -> DataFrame:
    return (
        signed_sales.filter("acct_id IS NOT NULL")
        .groupBy("acct_id", "product_name", month_start("date").alias("date"))
        .agg(
            F.sum("sign").alias("sale_count"),
            sum_or_zero(F.col("sign") * F.col("unit_sales")).alias("unit_sales"),
        )
    )


def _compute_net_change(
    old_snapshot: Snapshot, new_snapshot: Snapshot, new_sales: DataFrame
) -> DataFrame:
    superseded = find_superseded_versions(new_snapshot)
    newly_superseded = superseded.join(
        find_superseded_versions(old_snapshot), VERSION_KEYS, "left_anti"
    )
    retractions = _with_sign(
        read_stored_sales(old_snapshot).join(
            newly_superseded, VERSION_KEYS, "left_semi"
        ),
        -1,
    )
    additions = _with_sign(new_sales.join(superseded, VERSION_KEYS, "left_anti"), 1)
    return _aggregate_signed_sales(stack([retractions, additions])).filter(
        "sale_count != 0 OR unit_sales != 0"
    )


def _apply_change(delta: DataFrame, stored: DataFrame) -> DataFrame:
    old_totals = stored.select(
        *KEYS,
        F.col("sale_count").alias("old_sale_count"),
        F.col("unit_sales").alias("old_unit_sales"),
    )
    # The semi-join lets Spark broadcast a small delta; an outer join alone would shuffle the entire stored table.
    affected_totals = old_totals.join(delta, KEYS, "left_semi")
    new_totals = (
        (F.col(name) + zero_if_null(f"old_{name}")).alias(name)
        for name in ("sale_count", "unit_sales")
    )
    return delta.join(affected_totals, KEYS, "left").select(
        *KEYS, *new_totals, "old_unit_sales"
    )
