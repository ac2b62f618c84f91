"""Start, await and stop the streaming queries that write to a store."""

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sharetrail.operators.products import ProductDictionary
from sharetrail.operators.validation import QUARANTINE_SCHEMA
from sharetrail.sources.filesystem import Folder, escape_pattern
from sharetrail.sources.store import Store

# Spark keeps one state store per shuffle partition. Thousands, as on a cluster, are wasteful for a few rows per month.
STATE_PARTITIONS = 4


class LiveTable:
    """A stored table and the streaming queries that keep it up to date.

    The queries checkpoint inside the store, so restarting on the same store resumes from the last committed offsets.
    Writes are idempotent: a replayed micro-batch is either detected and skipped, or overwrites its previous output.

    Args:
        store: The store that holds the table, the quarantine and the checkpoints.
        name: The table name, used to separate its checkpoints from those of other tables.
        rows: A callable that reads the table's current contents.
        interval: The trigger interval, such as ``"1 minute"``. If omitted, the queries process all available input
            and then terminate.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        rows: Callable[[], DataFrame],
        interval: str | None = None,
    ) -> None:
        self.rows = rows
        self.queries: dict[str, StreamingQuery] = {}
        self._store = store
        self._offsets_path = f"{store.path}/_offsets/{name}"
        self._quarantine_path = f"{store.path}/{name}_quarantine"
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def bind(self, dictionary: ProductDictionary) -> "LiveTable":
        """Refuse to go on under another dictionary than the first. Sums have no names that could be resolved again."""
        folder = Folder(self._store.spark, self._offsets_path)
        folder.publish_text("dictionary", dictionary.fingerprint)
        if folder.read_text("dictionary") != dictionary.fingerprint:
            raise ValueError(
                f"the sums in {self._store.path} were built with another dictionary; use a new store"
            )
        return self

    def feed(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> "LiveTable":
        """Start a query that passes each micro-batch and its batch ID to ``process_batch``."""
        return self._start("table", stream.writeStream.foreachBatch(process_batch))

    def feed_totals(
        self, totals: DataFrame, process_totals: Callable[[DataFrame, int], None]
    ) -> "LiveTable":
        """Start a complete-mode query that passes a small aggregate to ``process_totals`` after each micro-batch.

        The query runs in a separate session with few shuffle partitions, so the caller's session does not list it.
        """
        writer = _clone_to_new_session(
            totals, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
        ).writeStream
        return self._start(
            "table", writer.outputMode("complete").foreachBatch(process_totals)
        )

    def set_aside(self, rejected: DataFrame) -> "LiveTable":
        """Start a query that appends rejected rows to the quarantine with exactly-once semantics."""
        return self._start(
            "quarantine",
            rejected.writeStream.format("parquet").option(
                "path", self._quarantine_path
            ),
        )

    def quarantine(self) -> DataFrame:
        """Return the rows quarantined so far, whether written by a dedicated query or committed with the table."""
        if "quarantine" in self.queries:
            return self._store.spark.read.schema(QUARANTINE_SCHEMA).parquet(
                escape_pattern(self._quarantine_path)
            )
        return self._store.latest().read("quarantine", QUARANTINE_SCHEMA)

    def finish(self) -> DataFrame:
        """Wait for the queries to terminate and return the table. If one fails, the others are stopped."""
        try:
            running = list(self.queries.values())
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            self.stop()
        return self.rows()

    def stop(self) -> None:
        """Stop the queries. Committed output is preserved."""
        for query in self.queries.values():
            query.stop()

    def _start(self, name: str, writer: DataStreamWriter) -> "LiveTable":
        writer = writer.option(
            "checkpointLocation", f"{self._offsets_path}/{name}"
        ).trigger(**self._trigger)
        try:
            self.queries[name] = writer.start()
        except Exception:
            self.stop()
            raise
        return self


def _clone_to_new_session(
    stream: DataFrame, conf_overrides: dict[str, str]
) -> DataFrame:
    """Return the stream in a new session that inherits its current session's config, plus ``conf_overrides``."""
    spark = stream.sparkSession
    view = f"stream_{uuid.uuid4().hex}"
    session = spark.newSession()
    for name, value in (
        spark.conf.getAll | conf_overrides
    ).items() - session.conf.getAll.items():
        try:
            session.conf.set(name, value)
        except AnalysisException as error:
            # Unmodifiable configs are application-wide, so they already apply to the new session.
            if error.getCondition() not in (
                "CANNOT_MODIFY_CONFIG",
                "CANNOT_MODIFY_STATIC_CONFIG",
            ):
                raise
    stream.createGlobalTempView(view)
    try:
        return session.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)
