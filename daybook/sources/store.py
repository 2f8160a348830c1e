"""A Parquet table store with atomic multi-table commits.

Plain Parquet cannot publish two tables atomically or replace a partition without its files briefly
going missing. Each write therefore goes to a new folder, and a small versioned manifest then lists
the folders that make up each table::

    ROOT/events/write_id=v1-5f0c.../event_date=2025-01-19/part-....parquet
    ROOT/courses/write_id=v1-9ab2.../part-....parquet
    ROOT/_commits/1.json

Readers use the latest manifest, so uncommitted files from interrupted jobs are never visible.
Files are never overwritten or deleted, so reads in progress keep a consistent snapshot.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from daybook.session import create_small_df
from daybook.sources.files import Folder
from daybook.sources.parquet import write_parquet


@dataclass(frozen=True)
class Table:
    """A table definition: its schema, date partition column and sort order within files."""

    name: str
    columns: StructType | str
    day_column: str | None = None
    order: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        """The declared columns as a ``StructType``."""
        return (
            StructType.fromDDL(self.columns)
            if isinstance(self.columns, str)
            else self.columns
        )


class WriteConflictError(RuntimeError):
    """Raised when a concurrent writer has committed a conflicting change."""


def _rebase_entries(
    before: dict, after: dict, latest: dict, merge: Callable | None = None
) -> dict:
    """Apply the entries that changed between ``before`` and ``after`` on top of ``latest``.

    An entry that also changed in ``latest`` is a write conflict unless ``merge`` resolves it.
    """
    changed = {
        name: value for name, value in after.items() if value != before.get(name)
    }
    for name in [name for name in changed if latest.get(name) != before.get(name)]:
        if not merge:
            raise WriteConflictError(f"another writer has changed {name}")
        changed[name] = merge(before.get(name, []), after[name], latest[name])
    return latest | changed


def _merge_appends(before: list[str], after: list[str], latest: list[str]) -> list[str]:
    dropped = set(before) - set(after)
    added = set(after) - set(before)
    if not dropped <= set(latest):
        raise WriteConflictError("another writer has replaced or dropped rows")
    return [folder for folder in latest if folder not in dropped] + sorted(added)


def _parse_partition_day(folder: str) -> str:
    return folder.rpartition("=")[2]


@dataclass(frozen=True)
class Snapshot:
    """The state of all tables at one commit, with small job metadata values in ``notes``."""

    root: Folder
    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)

    def days(self, table: Table) -> list[date]:
        """Return the sorted dates of a table's non-empty partitions, without reading data."""
        return sorted(
            {
                date.fromisoformat(_parse_partition_day(folder))
                for folder in self.folders_of(table)
            }
        )

    def has_rows(self, table: Table) -> bool:
        """Return whether the table has any rows. Partitioned tables never have empty folders."""
        return (
            bool(self.folders_of(table))
            if table.day_column
            else not self.read(table).isEmpty()
        )

    def folders_of(self, table: Table, days: Iterable[date] | None = None) -> list[str]:
        """Return the data folders relative to the table root, optionally filtered by ``days``."""
        folders = self.folders.get(table.name, [])
        if days is None:
            return folders
        partition_values = {day.isoformat() for day in days}
        return [
            folder
            for folder in folders
            if _parse_partition_day(folder) in partition_values
        ]

    def read(self, table: Table, days: Iterable[date] | None = None) -> DataFrame:
        """Read the table with its declared schema.

        If ``days`` is given, only those partitions are listed and scanned.
        """
        reader = self.root.spark.read.format("parquet").schema(table.schema)
        return self._load(reader, table, days, table.schema)

    def partition_columns(
        self, table: Table, days: Iterable[date] | None = None
    ) -> DataFrame:
        """Return each row's ``write_id`` and partition date, optionally filtered by ``days``."""
        reader = self.root.spark.read.format("parquet").schema(table.schema)
        schema = StructType.fromDDL(f"write_id string, {table.day_column} date")
        return self._load(reader, table, days, schema)

    def files(self, table: Table) -> DataFrame:
        """Return the date and ``length`` in bytes of each data file in a partitioned table."""
        schema = StructType.fromDDL(f"{table.day_column} date, length bigint")
        return self._load(
            self.root.spark.read.format("binaryFile"), table, None, schema
        )

    def _load(
        self,
        reader: DataFrameReader,
        table: Table,
        days: Iterable[date] | None,
        schema: StructType,
    ) -> DataFrame:
        table_dir = self.root.child(table.name)
        paths = [
            table_dir.child(folder).path for folder in self.folders_of(table, days)
        ]
        if not paths:
            return create_small_df(self.root.spark, schema)
        return (
            reader.option("basePath", table_dir.path)
            .load(paths)
            .select(*schema.fieldNames())
        )


class Transaction:
    """A set of writes committed atomically on top of the ``before`` snapshot."""

    def __init__(self, before: Snapshot):
        self.before = before
        self.after = Snapshot(
            before.root, before.version + 1, dict(before.folders), dict(before.notes)
        )

    def append(
        self, table: Table, df: DataFrame, *, rebalance: bool = True
    ) -> Snapshot:
        """Append rows to a table and return a snapshot containing only those rows.

        With ``rebalance=False``, the partitioning of ``df`` determines which rows share a file.
        """
        df = df.select(
            *[col(column.name).cast(column.dataType) for column in table.schema]
        )
        partition_by = [table.day_column] if table.day_column else []
        write_dir = f"write_id=v{self.after.version}-{uuid.uuid4().hex}"
        target = self.after.root.child(table.name).child(write_dir)
        write_parquet(df, target.path, partition_by, table.order, rebalance=rebalance)

        added = [write_dir]
        if partition_by:
            prefix = f"{table.day_column}="
            added = [
                f"{write_dir}/{name}"
                for name in target.names()
                if name.startswith(prefix)
            ]
        self.after.folders[table.name] = self.after.folders_of(table) + added
        return Snapshot(self.after.root, folders={table.name: added})

    def replace(
        self, table: Table, df: DataFrame, days: Iterable[date] | None = None
    ) -> None:
        """Overwrite the whole table, or only the partitions for ``days``, with ``df``."""
        self.drop(table, days)
        self.append(table, df)

    def drop(self, table: Table, days: Iterable[date] | None = None) -> None:
        """Logically delete all rows, or the partitions for ``days``. Data files stay in place."""
        self.drop_folders(table, set(self.after.folders_of(table, days)))

    def drop_folders(self, table: Table, folders_to_drop: set[str]) -> None:
        """Remove the given folders from the table's manifest entry."""
        self.after.folders[table.name] = [
            folder
            for folder in self.after.folders_of(table)
            if folder not in folders_to_drop
        ]

    def note(self, name: str, value: object) -> None:
        """Attach a small JSON metadata value, such as a stream's last batch ID, to the commit."""
        self.after.notes[name] = value


class Store:
    """A folder of tables that share one commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._commits = self.root.child("_commits")

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Later commits do not affect it."""
        version = self._latest_version()
        if not version:
            return Snapshot(self.root)
        manifest = json.loads(self._commits.read_text(f"{version}.json"))
        return Snapshot(self.root, version, manifest["folders"], manifest["notes"])

    def read(self, table: Table, days: Iterable[date] | None = None) -> DataFrame:
        """Read a table from the latest snapshot; see :meth:`Snapshot.read`."""
        return self.snapshot().read(table, days)

    @contextmanager
    def change(self, *, allow_appends: bool = False) -> Iterator[Transaction]:
        """Open a transaction that commits if the ``with`` block exits without an error.

        Raises :class:`WriteConflictError` and commits nothing if a concurrent writer has changed
        any of the same tables. The job is then safe to retry. Maintenance jobs that are unaffected
        by new rows can set ``allow_appends`` to run concurrently with a loader.
        """
        txn = Transaction(self.snapshot())
        yield txn
        before, after = txn.before, txn.after
        if (after.folders, after.notes) != (before.folders, before.notes):
            self._commit(before, after, _merge_appends if allow_appends else None)

    def _commit(
        self, before: Snapshot, after: Snapshot, merge: Callable | None
    ) -> None:
        latest = before
        while True:
            manifest = {
                "folders": _rebase_entries(
                    before.folders, after.folders, latest.folders, merge
                ),
                "notes": _rebase_entries(before.notes, after.notes, latest.notes),
            }
            try:
                self._commits.create_text(
                    f"{latest.version + 1}.json", json.dumps(manifest)
                )
                return
            except FileExistsError:
                latest = self.snapshot()

    def create(self, table: Table) -> None:
        """Create an empty table if it does not already exist."""
        with self.change() as txn:
            txn.after.folders.setdefault(table.name, [])

    def publish(
        self, table: Table, df: DataFrame, days: Iterable[date] | None = None
    ) -> DataFrame:
        """Overwrite a table, or only its partitions for ``days``, and return the stored table."""
        with self.change() as txn:
            txn.replace(table, df, days)
        return txn.after.read(table)

    def unused_folders(self) -> list[str]:
        """List orphaned folders left by overwrites, drops and interrupted jobs, for cleanup.

        Call only when no writer is running, since uncommitted writes also appear orphaned.
        """
        orphans = []
        for name, folders in self.snapshot().folders.items():
            table_dir, active = self.root.child(name), set(folders)
            active_writes = {folder.partition("/")[0] for folder in active}
            paths = [write for write in table_dir.names() if write not in active_writes]
            for write in active_writes - active:
                paths += [
                    f"{write}/{day}"
                    for day in table_dir.child(write).names()
                    if "=" in day
                ]
            orphans += [
                table_dir.child(folder).path for folder in paths if folder not in active
            ]
        return sorted(orphans)

    def _latest_version(self) -> int:
        """Find the latest commit version by exponential search.

        Versions are contiguous, so there is no need to list the commit log.
        """

        def is_missing(version: int) -> bool:
            return not self._commits.has(f"{version}.json")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
