"""A Parquet table store with atomic multi-table commits.

Every write goes to a new folder, `TABLE/ID`, and becomes visible once the next numbered commit file under
`_commits` references it. A job that fails before committing has no visible effect, and a progress marker
committed together with the data makes replayed batches detectable. Files are never overwritten or
deleted. A store supports one writer job at a time; a concurrent writer fails on commit.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starforge.files import Folder
from starforge.operators.columns import conform_to_schema, union_by_name
from starforge.operators.dedup import keep_last
from starforge.parallel import run_concurrently
from starforge.session import configure_session, scratch_folder

# Upserts are stored as merge-on-read patches. Exceeding this limit triggers compaction.
MAX_PATCHES = 8

_VERSION_DIGITS = 9
# These tables consist mostly of IDs and keys, which the default Snappy codec compresses poorly.
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class _TableMetadata:
    """A table's schema and data locations. `superseded` maps each folder to its replaced partition values."""

    types: dict[str, str]
    folders: list[str]
    partition_by: list[str] = field(default_factory=list)
    superseded: dict[str, list[str]] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)


class TableStore:
    """A snapshot of the tables under a root folder, loaded on open and updated by this instance's commits."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Open the store at `root`, or create one in the cluster's checkpoint folder."""
        self.spark = configure_session(spark)
        self._folder = Folder(spark, root or scratch_folder(spark, "store"))
        self.root = self._folder.path
        self._lock = Lock()
        self.version = self._latest_version()
        commit = (
            json.loads(self._folder.read_text(_commit_file(self.version)))
            if self.version
            else {}
        )
        self.tables = {
            name: _TableMetadata(**entry)
            for name, entry in commit.get("tables", {}).items()
        }
        self.marks: dict[str, Any] = commit.get("marks", {})

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def paths(self, name: str) -> list[str]:
        """Return the paths of the table's data and patch folders."""
        table = self.tables[name]
        return [f"{self.root}/{folder}" for folder in table.folders + table.patches]

    def unused_paths(self) -> list[str]:
        """Return the folders written by this store that no table currently references."""
        referenced_paths = {path for name in self.tables for path in self.paths(name)}
        return sorted(
            set(self._folder.find(f"*/{'[0-9]' * _VERSION_DIGITS}-*"))
            - referenced_paths
        )

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. The DataFrame stays valid if the table is later replaced."""
        if name not in self:
            raise LookupError(f"{self.root} holds no table {name}")
        return self._read(self.tables[name])

    def save(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace one table and read it back."""
        with self.change() as change:
            change.replace(name, rows, partition_by)
        return self.read(name)

    def save_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables in one commit."""
        with self.change() as change:
            change.replace_all(tables)

    def export(
        self, name: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """Export `rows` to the plain Parquet folder `NAME`, for tools that do not read the commit log.

        The data is staged and moved into place once complete. Any previous export is kept under `replaced_NAME`.
        """
        staging_folder = Change(self)._write(f"draft_{name}", rows, partition_by)
        if self._folder.has(name):
            self._folder.move(name, staging_folder.replace("draft_", "replaced_", 1))
        self._folder.move(staging_folder, name)
        return self._scan(_TableMetadata(dict(rows.dtypes), [name]), name).select(
            rows.columns
        )

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction and commit its writes atomically if the block exits without an error.

        Threads may run concurrent transactions as long as they modify different tables and progress markers.
        """
        with self._lock:
            change = Change(self)
            tables_before = self.tables
            marks_before = self.marks
        yield change
        with self._lock:
            tables = _apply_diff(self.tables, tables_before, change.tables)
            marks = _apply_diff(self.marks, marks_before, change.marks)
            if (tables, marks) != (self.tables, self.marks):
                commit = {
                    "tables": {name: asdict(table) for name, table in tables.items()},
                    "marks": marks,
                }
                self._folder.publish_text(
                    _commit_file(self.version + 1), json.dumps(commit, indent=1)
                )
                self.version, self.tables, self.marks = self.version + 1, tables, marks

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions have no gaps, so no file listing is needed."""
        version, step = 0, 1
        while step:
            if self._folder.has(_commit_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _scan(self, table: _TableMetadata, *folders: str) -> DataFrame:
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in table.types.items())
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        )

    def _read(self, table: _TableMetadata) -> DataFrame:
        if table.partition_by:
            return union_by_name(
                self._live_partitions(table, folder) for folder in table.folders
            ).select(*table.types)
        base_df = self._scan(table, *table.folders)
        if not table.patches:
            return base_df
        patch_dfs = (
            self._scan(table, folder).withColumn("_age", lit(index))
            for index, folder in enumerate(table.patches)
        )
        latest_df = keep_last(union_by_name(patch_dfs), table.key, "_age").drop("_age")
        return (
            base_df.join(latest_df, table.key, "left_anti")
            .unionByName(latest_df)
            .select(*table.types)
        )

    def _live_partitions(self, table: _TableMetadata, folder: str) -> DataFrame:
        df = self._scan(table, folder)
        superseded_values = table.superseded.get(folder)
        return (
            df.filter(~_is_in(table.partition_by[0], superseded_values))
            if superseded_values
            else df
        )


class Change:
    """A transaction's uncommitted writes. Different tables may be written from different threads."""

    def __init__(self, store: TableStore) -> None:
        self.store = store
        self.tables = dict(store.tables)
        self.marks = dict(store.marks)

    def read(self, name: str) -> DataFrame:
        """Read a table, including this transaction's uncommitted writes."""
        return self.store._read(self.tables[name])

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Replace the entire table with `rows`, partitioned by `partition_by`."""
        self.tables[name] = _TableMetadata(
            dict(rows.dtypes),
            [self._write(name, rows, partition_by)],
            list(partition_by),
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables, writing them concurrently."""
        run_concurrently(
            self.store.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows, matching columns by name. Existing files are not modified."""
        if name not in self.tables:
            return self.replace(name, rows)
        table = self.tables[name]
        folder = self._write(
            name, conform_to_schema(rows, table.types), table.partition_by
        )
        self.tables[name] = replace(table, folders=[*table.folders, folder])

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert rows, replacing existing rows with the same `key`. Keys must be unique and non-null.

        In a partitioned table, a key must not move between partitions; the partitions in `rows` are rewritten.
        """
        if name not in self.tables:
            return self.replace(name, rows)
        table = self.tables[name]
        rows = conform_to_schema(rows, table.types)
        if table.partition_by:
            # Only one value per partition folder is collected to the driver.
            partition_values = [
                row[0]
                for row in rows.select(table.partition_by[0]).distinct().collect()
            ]
            merged_df = (
                self.read(name).join(rows, list(key), "left_anti").unionByName(rows)
            )
            return self.replace_partitions(name, merged_df, partition_values)
        self.tables[name] = replace(
            table, key=list(key), patches=[*table.patches, self._write(name, rows)]
        )
        if len(table.patches) >= MAX_PATCHES:
            self.compact(name)

    def replace_partitions(
        self, name: str, rows: DataFrame, values: Sequence[object]
    ) -> None:
        """Replace the partitions whose first partition column is in `values` with the matching `rows`."""
        table = self.tables[name]
        partition_values = {str(value) for value in values}
        if not partition_values:
            return
        rows = conform_to_schema(rows, table.types).filter(
            _is_in(table.partition_by[0], sorted(partition_values))
        )
        folder = self._write(name, rows, table.partition_by)
        superseded = {
            old: sorted(partition_values.union(table.superseded.get(old, ())))
            for old in table.folders
        }
        self.tables[name] = replace(
            table, folders=[*table.folders, folder], superseded=superseded
        )

    def compact(self, name: str) -> None:
        """Rewrite a table into one folder of plain Parquet files."""
        self.replace(name, self.read(name), self.tables[name].partition_by)

    def add_column(self, name: str, column: str, kind: str) -> None:
        """Add a column to the table's schema without rewriting files. It is null for existing rows."""
        table = self.tables[name]
        self.tables[name] = replace(table, types={**table.types, column: kind})

    def rename(self, name: str, new_name: str) -> None:
        """Rename a table without moving its files, replacing any table already named `new_name`."""
        self.tables[new_name] = self.tables.pop(name)

    def _write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        folder = f"{name}/{self.store.version + 1:0{_VERSION_DIGITS}d}-{uuid.uuid4().hex[:12]}"
        if partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            rows = rows.hint("rebalance", *partition_by)
        rows.write.partitionBy(*partition_by).parquet(
            f"{self.store.root}/{folder}", compression=_COMPRESSION
        )
        return folder


def _apply_diff(
    current: dict[str, Any], before: dict[str, Any], after: dict[str, Any]
) -> dict[str, Any]:
    """Return a copy of `current` with the diff from `before` to `after` applied."""
    retained = {
        name: value
        for name, value in current.items()
        if name in after or name not in before
    }
    return retained | {
        name: value
        for name, value in after.items()
        if name not in before or value != before[name]
    }


def _commit_file(version: int) -> str:
    return f"_commits/{version:0{_VERSION_DIGITS}d}.json"


def _is_in(column: str, values: Sequence[str]) -> Column:
    return col(column).cast("string").isin(*values).eqNullSafe(True)
