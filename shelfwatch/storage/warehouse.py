"""A directory of Parquet tables with atomic incremental loads.

A newly built table is plain Parquet in ``<location>/<table>``. Incremental loads never modify the
files that readers use. Each attempt writes to its own directories, and then creates one small
commit file that lists the directories belonging to each table::

    <table>/                              rows from the last full build
    <table>/_loads/7-<attempt>-added/     rows added by load 7
    <table>/_loads/7-<attempt>-retired/   tombstones for keys updated or deleted by load 7
    <table>/_loads/9-<attempt>-all/       a full rewrite of the table
    _commits/000000000007.json

A failed or rejected load has no commit file, so it is invisible to readers. A warehouse supports
one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.concurrency import run_concurrently
from shelfwatch.operators.joins import anti_join, semi_join
from shelfwatch.schemas import Table, to_ddl
from shelfwatch.storage import filesystem
from shelfwatch.storage.pruning import SMALL_PAGE_OPTIONS, build_key_filter

# Number of same-tier change sets that are compacted into one. This keeps both the directories per
# table and the rewrites per row logarithmic in the number of loads.
_COMPACTION_FACTOR = 4


class TableNotBuiltError(LookupError):
    """A table was never built, or its last rebuild did not finish."""


class StaleSnapshotError(LookupError):
    """A table was rebuilt after the snapshot was taken."""


@dataclass
class _ChangeSet:
    """The directories written by a single load, or by compacting several ``loads``."""

    load: int
    loads: int = 1
    added: str | None = None
    retired: str | None = None


@dataclass
class _TableLayout:
    """A table's base directory, the attempt and load that last built it, and later change sets."""

    base: str
    attempt: str
    created: int
    changes: list[_ChangeSet] = field(default_factory=list)


class Snapshot:
    """A read-only view of a warehouse's tables as of its latest commit."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._location = location
        commit_path = filesystem.find_last_match(
            spark, self._path("_commits", "*.json")
        )
        commit = (
            json.loads(filesystem.read_text(spark, commit_path)) if commit_path else {}
        )
        if commit and "folders" not in commit:
            raise ValueError(
                f"{location} has an older layout; build the warehouse in a new place"
            )
        self._number: int = commit.get("load", 0)
        self._tables = {
            name: _TableLayout(
                **layout
                | {"changes": [_ChangeSet(**change) for change in layout["changes"]]}
            )
            for name, layout in commit.get("folders", {}).items()
        }

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this snapshot."""
        return table.name in self._tables

    def created_by(self, table: Table) -> int:
        """Return the load number of the table's last full build."""
        return self._folders(table).created

    def is_compact(self, table: Table) -> bool:
        """Return whether the table is stored entirely in its base directory."""
        return not self._folders(table).changes

    def paths(self) -> set[str]:
        """Return all data directories referenced by this snapshot."""
        layouts = self._tables.values()
        changes = [change for layout in layouts for change in layout.changes]
        directories = [layout.base for layout in layouts]
        directories += [
            path
            for change in changes
            for path in (change.added, change.retired)
            if path
        ]
        return set(map(self._path, directories))

    def read(self, table: Table, internal: bool = False) -> DataFrame:
        """Read the table, including its internal columns if ``internal`` is set."""
        return self._rows(table, F.lit(True)).drop(
            *(() if internal else table.internal)
        )

    def lookup(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df`` on all its columns, including internal columns.

        If the table is sorted by the lookup columns, only pages that may contain the keys are read.
        """
        distinct_keys_df = keys_df.distinct()
        return semi_join(
            self._rows(table, build_key_filter(distinct_keys_df)),
            distinct_keys_df,
            keys_df.columns,
        )

    def _rows(self, table: Table, predicate: Column) -> DataFrame:
        layout = self._folders(table)
        self._require_own_files(table.name)
        df = self._scan(table.stored_columns, layout.base)
        if not layout.changes:
            return df.filter(predicate)
        df = df.withColumn("load", F.lit(0)).unionByName(
            self._added(table, layout.changes)
        )
        return self._unretired(table, df, layout.changes, predicate).drop("load")

    def _added(self, table: Table, changes: Sequence[_ChangeSet]) -> DataFrame:
        directories = (change.added for change in changes if change.added)
        return self._scan(_added_rows_schema(table), *directories)

    def _retired(self, table: Table, changes: Sequence[_ChangeSet]) -> DataFrame:
        directories = (change.retired for change in changes if change.retired)
        return self._scan(_tombstone_schema(table), *directories)

    def _unretired(
        self,
        table: Table,
        df: DataFrame,
        changes: Sequence[_ChangeSet],
        predicate: Column,
    ) -> DataFrame:
        if not any(change.retired for change in changes):
            return df.filter(predicate)
        tombstones_df = self._retired(table, changes).filter(predicate)
        return anti_join(
            df.filter(predicate), tombstones_df, table.key, F.expr("load < retired_by")
        )

    def _folders(self, table: Table) -> _TableLayout:
        if not self.has(table):
            raise TableNotBuiltError(f"{table.name} is not built in {self._location}")
        return self._tables[table.name]

    def _require_own_files(self, table_name: str) -> None:
        """Raise if the build marker is missing. Rebuilds reuse the directory and replace it."""
        if not filesystem.exists(self.spark, self._mark(table_name)):
            raise StaleSnapshotError(
                f"{table_name} has been rebuilt in {self._location} meanwhile"
            )

    def _mark(self, table_name: str) -> str:
        return self._path(table_name, f"_built-{self._tables[table_name].attempt}")

    def _path(self, *parts: str) -> str:
        return filesystem.join(self._location, *parts)

    def _scan(self, schema: Mapping[str, str], *directories: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(schema)).parquet(
            *map(self._path, directories)
        )


class LoadTransaction(Snapshot):
    """A set of writes that commit atomically. The transaction can read its own writes.

    Each write reads back and returns the rows it stored, so downstream steps do not recompute
    them. Different tables may be written from different threads.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._number += 1
        self._attempt = f"{self._number}-{uuid.uuid4().hex}"
        self._changed: set[Table] = set()
        # Directories created by this attempt.
        self.made: set[str] = set()

    def create(self, table: Table, df: DataFrame | None = None) -> DataFrame:
        """Create a new table, overwriting its directory. It is empty if ``df`` is omitted."""
        if self.has(table):
            raise ValueError(
                f"{table.name} is already built; start the load with replacing=..."
            )
        if filesystem.exists(self.spark, self._commit_path()):
            raise FileExistsError(f"another load has committed {self._commit_path()}")
        if df is None:
            df = self._scan(table.stored_columns)
        stored_df = self._write(
            table, df, table.stored_columns, table.name, "overwrite"
        )
        self._tables[table.name] = _TableLayout(table.name, self._attempt, self._number)
        filesystem.create_text_file(self.spark, self._mark(table.name), "")
        return stored_df

    def rewrite(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace all rows of a table. ``df`` may be derived from the table itself."""
        layout = self._folders(table)
        new_base_dir = self._new_folder(table, "all")
        stored_df = self._write(table, df, table.stored_columns, new_base_dir)
        layout.base, layout.changes = new_base_dir, []
        return stored_df

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table."""
        change = self._own_change(table)
        directory = self._new_folder(table, "added")
        added_df = df.withColumn("load", F.lit(self._number))
        stored_df = self._write(table, added_df, _added_rows_schema(table), directory)
        change.added = directory
        return stored_df.drop("load")

    def retire(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Write tombstones that delete the rows stored under these keys by earlier loads."""
        change = self._own_change(table)
        directory = self._new_folder(table, "retired")
        tombstones_df = keys_df.withColumn("retired_by", F.lit(self._number))
        stored_df = self._write(
            table, tombstones_df, _tombstone_schema(table), directory
        )
        change.retired = directory
        return stored_df.drop("retired_by")

    def upsert(
        self, table: Table, df: DataFrame, keys_df: DataFrame | None
    ) -> DataFrame:
        """Append ``df`` and delete the existing rows that match ``keys_df``, if provided."""
        if keys_df is None:
            return self.append(table, df)
        self._own_change(table)
        stored_df, _ = run_concurrently(
            self.spark,
            lambda: self.append(table, df),
            lambda: self.retire(table, keys_df),
        )
        return stored_df

    def drop(self, table: Table) -> None:
        """Drop a table from the metadata. Its files remain until it is recreated."""
        self._tables.pop(table.name, None)

    def commit(self) -> None:
        """Commit the writes. Fails if another load has committed since this one began."""
        run_concurrently(
            self.spark, *(partial(self._fold, table) for table in self._changed)
        )
        for name, layout in self._tables.items():
            if layout.attempt == self._attempt:
                self._require_own_files(name)
        layouts = {name: asdict(layout) for name, layout in self._tables.items()}
        commit_json = json.dumps(
            {"load": self._number, "folders": layouts}, sort_keys=True
        )
        filesystem.create_text_file(self.spark, self._commit_path(), commit_json)

    def _fold(self, table: Table) -> None:
        """Run tiered compaction on a table's latest change sets, cascading as each tier fills."""
        changes = self._folders(table).changes
        sizes = [change.loads for change in changes]
        while sizes and sizes[-_COMPACTION_FACTOR:] == [sizes[-1]] * _COMPACTION_FACTOR:
            sizes[-_COMPACTION_FACTOR:] = [sizes[-1] * _COMPACTION_FACTOR]
        if len(sizes) == len(changes):
            return
        to_compact = changes[len(sizes) - 1 :]
        compacted = _ChangeSet(self._number, sizes[-1])
        compacted.added = self._new_folder(table, "folded-added")
        live_df = self._unretired(
            table, self._added(table, to_compact), to_compact, F.lit(True)
        )
        self._write(
            table, live_df.hint("rebalance"), _added_rows_schema(table), compacted.added
        )
        if any(change.retired for change in to_compact):
            compacted.retired = self._new_folder(table, "folded-retired")
            max_retired_by = F.max("retired_by").alias("retired_by")
            tombstones_df = (
                self._retired(table, to_compact).groupBy(*table.key).agg(max_retired_by)
            )
            self._write(
                table, tombstones_df, _tombstone_schema(table), compacted.retired
            )
        changes[len(sizes) - 1 :] = [compacted]

    def _commit_path(self) -> str:
        return self._path("_commits", f"{self._number:012d}.json")

    def _own_change(self, table: Table) -> _ChangeSet:
        changes = self._folders(table).changes
        if not changes or changes[-1].load != self._number:
            changes.append(_ChangeSet(self._number))
        self._changed.add(table)
        return changes[-1]

    def _new_folder(self, table: Table, suffix: str) -> str:
        directory = filesystem.join(table.name, "_loads", f"{self._attempt}-{suffix}")
        if self._path(directory) in self.made:
            raise ValueError(f"this load has already written {directory}")
        self.made.add(self._path(directory))
        return directory

    def _write(
        self,
        table: Table,
        df: DataFrame,
        schema: Mapping[str, str],
        directory: str,
        mode: str = "error",
    ) -> DataFrame:
        casts = (
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in schema.items()
        )
        typed_df = df.selectExpr(*casts)
        writer = typed_df.write
        if table.is_sorted:
            writer = typed_df.orderBy(*table.key).write.options(**SMALL_PAGE_OPTIONS)
        writer.parquet(self._path(directory), mode=mode, compression=table.compression)
        return self._scan(schema, directory)


class Warehouse:
    """A collection of tables stored under any path or URI that Spark can write to."""

    def __init__(self, spark: SparkSession, location: str, kept_loads: int = 8) -> None:
        """Retain directories this instance writes for ``kept_loads`` loads after their last use.

        Readers of older snapshots fail. Directories written by other runs remain until a rebuild.
        """
        self.spark = spark
        self.location = str(location)
        self._kept_loads = kept_loads
        self._idle_loads: dict[str, int] = {}

    def path(self, *parts: str) -> str:
        """Return a path inside the warehouse, for exports and streaming checkpoints."""
        return filesystem.join(self.location, *parts)

    def snapshot(self) -> Snapshot:
        """Return a snapshot for consistent reads across tables."""
        return Snapshot(self.spark, self.location)

    def read(self, table: Table, internal: bool = False) -> DataFrame:
        """Read a table's current rows, including its internal columns if ``internal`` is set."""
        return self.snapshot().read(table, internal)

    def is_source_of(self, df: DataFrame, tables: Iterable[Table]) -> bool:
        """Return whether ``df`` reads files from any of the given tables."""
        root = filesystem.absolute_path(self.spark, self.location)
        table_dirs = tuple(filesystem.join(root, table.name, "") for table in tables)
        return any(
            unquote(urlparse(uri).path).startswith(table_dirs)
            for uri in df.inputFiles()
        )

    @contextmanager
    def load(self, replacing: Iterable[Table] = ()) -> Iterator[LoadTransaction]:
        """Open a load transaction that commits when the block exits without an error.

        Tables in ``replacing`` are dropped first, because rebuilding them overwrites their files.
        If the load then fails, readers see them as not built rather than partially written.
        """
        txn = LoadTransaction(self.spark, self.location)
        existing_tables = [table for table in replacing if txn.has(table)]
        if existing_tables:
            for table in existing_tables:
                txn.drop(table)
            txn.commit()
            txn = LoadTransaction(self.spark, self.location)
        yield txn
        txn.commit()
        self._remove_idle_folders(txn)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the stored rows. ``df`` must not read from that table."""
        with self.load(replacing=[table]) as txn:
            return txn.create(table, df).drop(*table.internal)

    def create_missing(self, *tables: Table) -> None:
        """Create an empty table for each of ``tables`` that does not exist yet."""
        snapshot = self.snapshot()
        missing = [table for table in tables if not snapshot.has(table)]
        if missing:
            with self.load() as txn:
                run_concurrently(
                    self.spark, *(partial(txn.create, table) for table in missing)
                )

    def compact(self, table: Table) -> None:
        """Compact a table and its incremental loads into one directory for faster reads."""
        if not self.snapshot().is_compact(table):
            with self.load() as txn:
                txn.rewrite(table, txn.read(table, internal=True))

    def _remove_idle_folders(self, txn: LoadTransaction) -> None:
        active_paths = txn.paths()
        for path in (*self._idle_loads, *txn.made):
            self._idle_loads[path] = (
                0 if path in active_paths else self._idle_loads.get(path, 0) + 1
            )
            if self._idle_loads[path] > self._kept_loads:
                filesystem.remove(self.spark, path)
                del self._idle_loads[path]


def _added_rows_schema(table: Table) -> dict[str, str]:
    return {**table.stored_columns, "load": "int"}


def _tombstone_schema(table: Table) -> dict[str, str]:
    if not table.key:
        raise ValueError(f"{table.name} has no key to replace rows by")
    return {
        **{name: table.stored_columns[name] for name in table.key},
        "retired_by": "int",
    }
