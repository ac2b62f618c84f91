"""A stored sales history that holds the latest well-formed version of every delivered file."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrail.functions.dates import month_start
from sharetrail.operators.arranging import stack
from sharetrail.operators.cleaning import SALE_COLUMNS
from sharetrail.operators.products import ProductDictionary
from sharetrail.operators.skew import with_group_aggregates
from sharetrail.operators.validation import QUARANTINE_SCHEMA
from sharetrail.runtime import (
    ZSTD_PARQUET_OPTIONS,
    run_concurrently,
    staged,
    staging_area,
)
from sharetrail.sources.files import LISTING_SCHEMA, list_files, read_listed
from sharetrail.sources.sales_files import (
    is_sales_path,
    get_first_row_per_file,
    parse,
    validate_parsed,
)
from sharetrail.sources.store import Draft, Snapshot, Store

# Internal sentinel for files from the initial load, which have no delivery id. It sorts before all other ids.
INITIAL_LOAD_ID = -(2**63)
VERSION_KEYS = ["file_path", "delivery_id"]
# Version lists up to this size (about 800,000 versions) are broadcast. Larger ones use a shuffle join.
MAX_BROADCAST_BYTES = 64 * 2**20
# New records are repartitioned by month only if the output files would otherwise average fewer records than this.
MIN_RECORDS_PER_FILE = 5_000

# Size of one version in a join's hash table, excluding its path.
_VERSION_BYTES = 48
# A scan assigns a limited number of files to each task, so capping the records per file bounds how many records a task
# sorts by month, regardless of the compression ratio.
_STAGING_OPTIONS = ZSTD_PARQUET_OPTIONS | {"maxRecordsPerFile": 100_000}
_LEDGER_SCHEMA = "file_path string, delivery_id bigint, status string"
_RECORDS_SCHEMA = (
    "file_path string, delivery_id bigint, acct_id string, product_name string, date date, unit_sales bigint, "
    "created_at timestamp_ntz, status string, position int, raw_name string, date_text string, sales_month date"
)
_FILE_MONTH_PATTERN = r"([0-9]{4}-(?:0[1-9]|1[0-2]))-01\.json\z"


def as_initial_load(files: DataFrame) -> DataFrame:
    """Tag files as initial-load deliveries, which any later delivery to the same path supersedes. Works on streams."""
    return files.withColumn("delivery_id", F.lit(INITIAL_LOAD_ID))


def file_month() -> Column:
    """Extract ``yyyy-MM`` from a ``file_path`` ending in ``yyyy-MM-01.json``, or return null if it does not match."""
    return F.nullif(F.regexp_extract("file_path", _FILE_MONTH_PATTERN, 1), F.lit(""))


@dataclass(frozen=True)
class SalesHistory:
    """Parsed records stored as Parquet partitioned by ``sales_month``, with a delivery ledger and a quarantine table.

    Records are append-only; those that are not valid sales have a null month. The ledger determines the current version
    of each file, so replacing a file's rows, even with an empty version, takes one ledger entry and no rewrite of old
    partitions. Superseded versions are dropped when their part is compacted with newer ones. Raw product names are also
    stored, so a history opened with a different dictionary is restated before any new data is ingested.
    """

    store: Store
    dictionary: ProductDictionary

    def ingest(self, deliveries: DataFrame, *, close_past_months: bool = False) -> None:
        """Ingest rows of ``file_path``, ``delivery_id`` and ``content``. Replays and out-of-order deliveries are safe.

        With ``close_past_months``, deliveries to closed paths are recorded in the ledger without being parsed. Closed
        paths are the well-formed initial-load files whose names contain an earlier month than the latest among them.
        """
        with self.store.commit() as draft:
            self.ingest_into(draft, deliveries, close_past_months=close_past_months)

    def ingest_into(
        self,
        draft: Draft,
        deliveries: DataFrame,
        *,
        close_past_months: bool = False,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Run :meth:`ingest` as part of an open commit and return the appended sales.

        New versions are identified by path and id alone, taken from ``only`` if given and otherwise from
        ``deliveries``. File contents therefore pass through just one join, or none on the initial load.
        """
        self.restate_into(draft)
        new_files = deliveries.select(*VERSION_KEYS, "content")
        ledger_entries = []
        if "ledger" in draft or only is not None:
            new_keys = find_new_versions(draft, new_files if only is None else only)
            closed_paths = (
                _find_closed_paths(draft)
                .filter(F.lit(close_past_months))
                .withColumn("status", F.lit("closed"))
            )
            new_keys = staged(new_keys.join(closed_paths, "file_path", "left"))
            ignored_keys = new_keys.filter("status IS NOT NULL")
            load_keys = new_keys.filter("status IS NULL")
            if load_keys.isEmpty():
                if not ignored_keys.isEmpty():
                    draft.append("ledger", ignored_keys, compact=_rebalance)
                return read_stored_sales(draft).limit(0)
            new_files = new_files.join(
                _broadcast_if_small(load_keys), VERSION_KEYS, "left_semi"
            )
            ledger_entries = [ignored_keys]
        with staging_area(draft.spark, _STAGING_OPTIONS) as stage:
            return self.append_parsed(
                draft, parse(new_files, self.dictionary, stage), *ledger_entries
            )

    def append_parsed(
        self, draft: Draft, parsed: DataFrame, *ledger_entries: DataFrame
    ) -> DataFrame:
        """Append parsed deliveries not yet in the ledger, plus extra ``ledger_entries``. Return the appended sales."""
        records = draft.append(
            "records",
            _prepare_for_append(parsed),
            partition_by=["sales_month"],
            options=ZSTD_PARQUET_OPTIONS,
        )
        ledger_entries = *ledger_entries, get_first_row_per_file(records).select(
            *VERSION_KEYS, "status"
        )
        run_concurrently(
            draft.spark,
            lambda: draft.append("ledger", stack(ledger_entries), compact=_rebalance),
            lambda: draft.append(
                "quarantine", _get_rejected_records(records), compact=_rebalance
            ),
        )
        draft.condense(
            "records",
            lambda recent_records: _by_month(_drop_superseded(recent_records, draft)),
        )
        return _select_valid_sales(records)

    def is_stale(self, snapshot: Snapshot) -> bool:
        """Whether the records were stored under another dictionary."""
        return (
            "records" in snapshot
            and snapshot.notes.get("dictionary") != self.dictionary.fingerprint
        )

    def restate_into(self, draft: Draft) -> bool:
        """If the records were stored under another dictionary, resolve their names again, and say whether it was so.

        No file is read. The quarantine is rebuilt from the versions that count, which releases the recovered records.
        """
        is_stale = self.is_stale(draft)
        draft.notes["dictionary"] = self.dictionary.fingerprint
        if is_stale:
            records = draft.rewrite(
                "records",
                _by_month(
                    self.dictionary.resolve(
                        _restore_raw_product_name(_read_current_records(draft))
                    )
                ),
            )
            draft.rewrite("quarantine", _rebalance(_get_rejected_records(records)))
        return is_stale

    def reload_folder(self, path: str) -> None:
        """Incrementally ingest the current contents of a folder of individual files.

        A file is read only if it is not closed and is either new or has a different size or modification time.
        Unreadable files are quarantined and retried on the next run.
        """
        with self.store.commit() as draft:
            listing = list_files(draft.spark, path).filter(is_sales_path())
            changed = listing.join(
                draft.read("listing", LISTING_SCHEMA), listing.columns, "left_anti"
            )
            changed = staged(
                changed.join(_find_closed_paths(draft), "file_path", "left_anti")
            )
            delivery_id = (
                F.lit(draft.version - 1 or INITIAL_LOAD_ID)
                .cast("bigint")
                .alias("delivery_id")
            )
            self.ingest_into(
                draft,
                read_listed(changed, path).select("*", delivery_id),
                only=changed.select("*", delivery_id),
            )
            unreadable = _read_ledger(draft).filter(
                (F.col("status") == "unreadable")
                & (F.col("delivery_id") == delivery_id)
            )
            draft.replace("listing", listing.join(unreadable, "file_path", "left_anti"))

    def compact(self) -> None:
        """Compact the records into a single part, dropping superseded versions. Query results are unaffected."""
        with self.store.commit() as draft:
            draft.rewrite("records", _by_month(_read_current_records(draft)))

    def typed_records(self) -> DataFrame:
        """Return the current records with raw product names, and the resolved name, if any, as ``stored_name``."""
        records = _read_current_records(self.store.latest()).filter(
            "position IS NOT NULL"
        )
        return _restore_raw_product_name(
            records.withColumn("stored_name", F.col("product_name"))
        ).select(*SALE_COLUMNS, "stored_name")

    def sales(self) -> DataFrame:
        """Return the sales from the current file versions. ``delivery_id`` is null for the initial load."""
        return read_current_sales(self.store.latest()).select(
            "file_path", *SALE_COLUMNS, _public_delivery_id()
        )

    def deliveries(self) -> DataFrame:
        """Return each delivery's outcome: ``current``, ``superseded``, ``closed``, ``skipped`` or its error status."""
        snapshot = self.store.latest()
        superseded = find_superseded_versions(snapshot).withColumn(
            "outcome", F.lit("superseded")
        )
        outcome = F.coalesce(
            "outcome", F.nullif(F.col("status"), F.lit("ok")), F.lit("current")
        )
        ledger_entries = _read_ledger(snapshot).join(superseded, VERSION_KEYS, "left")
        return ledger_entries.select(
            "file_path", _public_delivery_id(), outcome.alias("outcome")
        )

    def quarantine(self) -> DataFrame:
        """Return the malformed deliveries and rejected records from all loads."""
        return self.store.latest().read("quarantine", QUARANTINE_SCHEMA)


def find_new_versions(snapshot: Snapshot, deliveries: DataFrame) -> DataFrame:
    """Return the paths and ids of deliveries not yet in the ledger, without reading their content."""
    return deliveries.select(VERSION_KEYS).join(
        _read_ledger(snapshot), VERSION_KEYS, "left_anti"
    )


def read_stored_sales(snapshot: Snapshot) -> DataFrame:
    """Read the sales from all stored file versions, including superseded ones."""
    return _select_valid_sales(snapshot.read("records", _RECORDS_SCHEMA))


def read_current_sales(snapshot: Snapshot) -> DataFrame:
    """Read the sales from current versions. Superseded versions are few, so excluding them rarely needs a shuffle."""
    return _drop_superseded(read_stored_sales(snapshot), snapshot)


def find_superseded_versions(snapshot: Snapshot) -> DataFrame:
    """Return the keys of well-formed deliveries whose path has a well-formed delivery with a higher ``delivery_id``."""
    valid_deliveries = _read_ledger(snapshot).filter("status = 'ok'")
    versions = with_group_aggregates(
        valid_deliveries,
        "file_path",
        "delivery_id",
        F.max("delivery_id").alias("latest"),
    )
    return versions.filter("delivery_id < latest").select(VERSION_KEYS)


def _read_ledger(snapshot: Snapshot) -> DataFrame:
    return snapshot.read("ledger", _LEDGER_SCHEMA)


def _find_closed_paths(snapshot: Snapshot) -> DataFrame:
    initial_load = _read_ledger(snapshot).filter(
        (F.col("delivery_id") == INITIAL_LOAD_ID) & (F.col("status") == "ok")
    )
    return initial_load.filter(
        file_month() < initial_load.agg(F.max(file_month())).scalar()
    ).select("file_path")


def _read_current_records(snapshot: Snapshot) -> DataFrame:
    return _drop_superseded(snapshot.read("records", _RECORDS_SCHEMA), snapshot)


def _drop_superseded(records: DataFrame, snapshot: Snapshot) -> DataFrame:
    return records.join(
        _broadcast_if_small(find_superseded_versions(snapshot)),
        VERSION_KEYS,
        "left_anti",
    )


def _broadcast_if_small(versions: DataFrame) -> DataFrame:
    """Broadcast the versions if small. Sized eagerly, or Spark would shuffle the other join side while sizing them."""
    (size_bytes,) = versions.agg(
        F.sum(F.coalesce(F.octet_length("file_path"), F.lit(0)) + _VERSION_BYTES)
    ).first()
    return (
        F.broadcast(versions) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else versions
    )


def _with_sales_month(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "sales_month", F.when(F.col("product_name").isNotNull(), month_start("date"))
    )


def _by_month(records: DataFrame) -> DataFrame:
    return _with_sales_month(records).hint("rebalance", "sales_month")


def _prepare_for_append(parsed: DataFrame) -> DataFrame:
    """Add ``sales_month``, rebalancing by it only if writing one file per task and month would produce small files."""
    records = _with_sales_month(parsed)
    record_counts = (
        records.select("sales_month")
        .groupBy(F.spark_partition_id(), "sales_month")
        .count()
    )
    (avg_records_per_file,) = record_counts.agg(F.avg("count")).first()
    return (
        records
        if (avg_records_per_file or 0) >= MIN_RECORDS_PER_FILE
        else _by_month(parsed)
    )


def _restore_raw_product_name(records: DataFrame) -> DataFrame:
    return records.withColumn("product_name", F.col("raw_name")).drop("raw_name")


def _get_rejected_records(records: DataFrame) -> DataFrame:
    return validate_parsed(records.filter("sales_month IS NULL"), VERSION_KEYS).rejected


def _select_valid_sales(records: DataFrame) -> DataFrame:
    return records.filter("sales_month IS NOT NULL").select(
        *VERSION_KEYS, *SALE_COLUMNS
    )


def _rebalance(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance")


def _public_delivery_id() -> Column:
    return F.nullif(F.col("delivery_id"), F.lit(INITIAL_LOAD_ID)).alias("delivery_id")
