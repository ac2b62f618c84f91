"""A versioned output directory with atomic multi-table commits.

Spark writes each table to its own directory; a small manifest then lists the directories that make up the current
version. An interrupted run publishes nothing, and a rerun replaces the previous output atomically::

    <store>/_manifests/00000002.json
    <store>/<table>/v00000002-<id>/part-*

Superseded directories are not deleted, since readers may still be using them. :meth:`Store.superseded` lists them for
retention cleanup. A store supports one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharetrail.errors import ConcurrentWriteError
from sharetrail.operators.arranging import stack
from sharetrail.runtime import (
    run_concurrently,
    create_scratch_dir,
    create_small_dataframe,
)
from sharetrail.sources.compaction import count_retained_parts
from sharetrail.sources.csv_files import MAX_RECORDS_PER_FILE, read_csv, write_csv
from sharetrail.sources.filesystem import Folder, escape_pattern

# When a compactable table exceeds this many parts, its newer parts are merged.
MAX_PARTS = 16
_DELETED = "_deleted"
_PART = "part"
_PART_NAME = re.compile(rf"(?:{_PART}=)?v(?P<version>\d{{8}})-[0-9a-f]{{12}}")


@dataclass(frozen=True)
class _Table:
    schema: str
    parts: Sequence[str]
    csv: bool = False
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    split: bool = True


class Snapshot:
    """A store's tables at one version, with the metadata (``notes``) that writers saved for the next run."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        version: int,
        tables: dict[str, _Table],
        notes: dict,
    ) -> None:
        self.spark = spark
        self.version = version
        self.notes = notes
        self._path = path
        self._tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def locations(self) -> dict[str, list[str]]:
        """Return the data directories of each table."""
        return {name: self._folders(name) for name in self._tables}

    def read(self, name: str, fallback_schema: str | None = None) -> DataFrame:
        """Read a table. With ``fallback_schema``, a missing table returns an empty DataFrame instead of raising."""
        if name not in self and fallback_schema:
            return create_small_dataframe(self.spark, [], fallback_schema)
        table = self._tables[name]
        folders = self._folders(name)
        if not table.keys or len(folders) == 1:
            return self._scan(table, folders)
        changes = self._upserts(table, folders[1:])
        latest = _get_latest_records(changes, table.keys).filter(~F.col(_DELETED))
        base = self._scan(table, folders[:1])
        return stack(
            [base.join(changes, list(table.keys), "left_anti"), latest]
        ).select(base.columns)

    def next_draft(self) -> "Draft":
        """Create a draft of the next version, initialized from this snapshot."""
        return Draft(
            self.spark,
            self._path,
            self.version + 1,
            dict(self._tables),
            deepcopy(self.notes),
        )

    def _folders(self, name: str) -> list[str]:
        return [f"{self._path}/{name}/{part}" for part in self._tables[name].parts]

    def _upserts(self, table: _Table, folders: list[str]) -> DataFrame:
        with_deleted_flag = replace(table, schema=f"{table.schema}, {_DELETED} boolean")
        upserts = (
            self._scan(with_deleted_flag, [folder]) for folder in reversed(folders)
        )
        return stack(
            rows.withColumn("_age", F.lit(age)) for age, rows in enumerate(upserts)
        )

    def _scan(self, table: _Table, folders: list[str]) -> DataFrame:
        patterns = [escape_pattern(folder) for folder in folders]
        if table.csv:
            return read_csv(self.spark, patterns, table.schema)
        reader = self.spark.read.schema(table.schema)
        if table.partition_by:
            return (
                reader.option("basePath", folders[0].rpartition("/")[0])
                .parquet(*patterns)
                .drop(_PART)
            )
        return reader.parquet(*patterns)


class Draft(Snapshot):
    """The uncommitted next version of a store. Each write returns the written rows, read back from storage."""

    def replace(
        self,
        name: str,
        rows: DataFrame,
        *,
        csv: bool = False,
        split: bool = True,
        options: Mapping | None = None,
    ) -> DataFrame:
        """Overwrite a table with ``rows``, as Parquet with ``options`` or as CSV, optionally ``split`` into files."""
        return self._add_part(
            name, _Table(_get_schema_ddl(rows), (), csv=csv, split=split), rows, options
        )

    def condense(
        self, name: str, compact: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Merge the newer parts of a table that exceeds ``MAX_PARTS``, applying ``compact`` to their rows."""
        table = self._tables[name]
        if len(table.parts) <= MAX_PARTS:
            return
        folders = self._folders(name)
        num_retained = count_retained_parts(
            [Folder(self.spark, folder).size_bytes() for folder in folders],
            upserted=bool(table.keys),
        )
        if table.keys:
            rows = (
                _get_latest_records(
                    self._upserts(table, folders[num_retained:]), table.keys
                )
                if num_retained
                else self.read(name)
            )
        else:
            rows = self._scan(table, folders[num_retained:])
        self._add_part(
            name, replace(table, parts=table.parts[:num_retained]), compact(rows)
        )

    def append(
        self,
        name: str,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        compact: Callable[[DataFrame], DataFrame] | None = None,
        options: Mapping | None = None,
    ) -> DataFrame:
        """Append rows to a table. With ``compact``, which must work on any subset of parts, also :meth:`condense`."""
        table = self._tables.get(name) or _Table(
            _get_schema_ddl(rows), (), partition_by=partition_by
        )
        written = self._add_part(name, table, rows, options)
        if compact:
            self.condense(name, compact)
        return written

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        *,
        deleted: Column | None = None,
    ) -> DataFrame:
        """Upsert rows by their non-null keys, and delete those for which ``deleted`` is true.

        Only the given rows are written; they are merged with existing rows on read. The first write determines the
        table's schema.
        """
        deleted = F.lit(False) if deleted is None else deleted
        if name not in self:
            return self._add_part(
                name,
                _Table(_get_schema_ddl(rows), (), keys=keys),
                rows.filter(~deleted),
            )
        table = self._tables[name]
        if list(table.keys) != list(keys):
            raise ValueError(
                f"{name} in {self._path} is not kept by the keys {', '.join(keys)}; use a new store"
            )
        written = self._add_part(name, table, rows.withColumn(_DELETED, deleted))
        self.condense(name)
        return written.drop(_DELETED)

    def rewrite(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace all parts of an existing table with a single part, preserving its keys and partitioning."""
        return self._add_part(name, replace(self._tables[name], parts=()), rows)

    def manifest(self) -> str:
        """Serialize this version's manifest to JSON."""
        tables = {name: asdict(table) for name, table in sorted(self._tables.items())}
        return json.dumps({"tables": tables, "notes": self.notes}, indent=1)

    def _add_part(
        self, name: str, table: _Table, rows: DataFrame, options: Mapping | None = None
    ) -> DataFrame:
        # Spark reads several partitioned directories in one scan only if they are named like partitions themselves.
        prefix = f"{_PART}=" if table.partition_by else ""
        part = f"{prefix}v{self.version:08d}-{uuid.uuid4().hex[:12]}"
        folder = f"{self._path}/{name}/{part}"
        if table.csv:
            write_csv(rows, folder, MAX_RECORDS_PER_FILE if table.split else None)
        else:
            rows.write.options(**options or {}).partitionBy(
                *table.partition_by
            ).parquet(folder)
        self._tables[name] = replace(table, parts=(*table.parts, part))
        return self._scan(replace(table, schema=_get_schema_ddl(rows)), [folder])


class Store:
    """A directory of versioned tables.

    Args:
        spark: The session used to read and write the tables.
        path: The root directory. Defaults to shared scratch space that lasts until the application ends.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = (
            str(path).rstrip("/") if path else create_scratch_dir(spark, "store")
        )
        self._manifests = Folder(spark, f"{self.path}/_manifests")

    def latest(self) -> Snapshot:
        """Return the latest published snapshot; version 0 has no tables."""
        name = self._manifests.last_name("[0-9]*.json")
        if name is None:
            return Snapshot(self.spark, self.path, 0, {}, {})
        manifest = json.loads(self._manifests.read_text(name))
        tables = {table: _Table(**entry) for table, entry in manifest["tables"].items()}
        return Snapshot(
            self.spark,
            self.path,
            int(name.removesuffix(".json")),
            tables,
            manifest["notes"],
        )

    @contextmanager
    def commit(self, base: Snapshot | None = None) -> Iterator[Draft]:
        """Yield a draft of the version after ``base`` (default: latest). Publish it only if the block succeeds."""
        draft = (base or self.latest()).next_draft()
        yield draft
        if not self._manifests.publish_text(
            f"{draft.version:08d}.json", draft.manifest()
        ):
            raise ConcurrentWriteError(
                f"version {draft.version} of {self.path} was published by another writer"
            )

    def publish(
        self, tables: Mapping[str, DataFrame], *, csv: bool = True, split: bool = True
    ) -> Snapshot:
        """Write tables concurrently, as CSV or Parquet, and atomically replace their previous versions."""
        with self.commit() as draft:
            writes = (
                partial(draft.replace, name, rows, csv=csv, split=split)
                for name, rows in tables.items()
            )
            run_concurrently(self.spark, *writes)
        return draft

    def superseded(self) -> list[str]:
        """List the directories left by previous versions and abandoned runs, excluding those of a run in progress."""
        latest = self.latest()
        candidates = []
        for name in latest.locations():
            parts = filter(
                None,
                map(
                    _PART_NAME.fullmatch,
                    Folder(self.spark, f"{self.path}/{name}").names(),
                ),
            )
            candidates += [
                f"{self.path}/{name}/{part[0]}"
                for part in parts
                if int(part["version"]) <= latest.version
            ]
        return sorted(set(candidates).difference(*latest.locations().values()))


def _get_latest_records(upserts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record for each key. Tombstones are kept, since an older part may still contain the row."""
    recency_rank = F.row_number().over(Window.partitionBy(*keys).orderBy("_age"))
    return upserts.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")


def _get_schema_ddl(rows: DataFrame) -> str:
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in rows.dtypes
    )
