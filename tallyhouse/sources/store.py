"""Parquet tables with atomic multi-table commits.

Spark's built-in overwrite deletes before it writes and covers only one table. Here every write goes to a new
directory, and a versioned commit file then lists the directories that make up each table::

    <root>/<table>/write=<id>/[<column>=<value>/]part-*.parquet
    <root>/_commits/<version>.json

Readers use the latest commit, so partial writes from a failed job are never visible. A commit also
stores *marks*, small metadata values that jobs use to track their progress. Data is never deleted.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Container, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources import folders
from tallyhouse.sources.scratch import new_scratch_path


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


class FileLayout(NamedTuple):
    """Sort order within a partition's files, and Parquet writer options."""

    sort_by: Sequence[str] = ()
    options: Mapping[str, Any] = {}


@dataclass(frozen=True)
class Snapshot:
    """A read-only view of the tables and marks as of one commit."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def schema(self, name: str) -> StructType:
        """Return a table's schema."""
        if name not in self:
            raise LookupError(f"Table {name} has not been written to {self.root}.")
        return StructType.fromJson(self.tables[name]["schema"])

    def folders(self, name: str) -> list[str]:
        """Return a table's data directories, oldest first, or an empty list if the table does not exist."""
        return self.tables.get(name, {}).get("folders", [])

    def partitions(self, name: str) -> set[str]:
        """Return the partition values of a partitioned table."""
        return set(map(_parse_partition_value, self.folders(name)))

    def read(
        self,
        name: str,
        like: DataFrame | None = None,
        partitions: Container[str] | None = None,
    ) -> DataFrame:
        """Read a table, optionally restricted to the given ``partitions``.

        If the table does not exist and ``like`` is provided, return an empty DataFrame with the schema of ``like``.
        """
        if like is not None and name not in self:
            return like.limit(0)
        selected_folders = self.folders(name)
        if partitions is not None:
            selected_folders = [
                folder
                for folder in selected_folders
                if _parse_partition_value(folder) in partitions
            ]
        return self.read_folders(name, selected_folders)

    def read_folders(self, name: str, selected_folders: Sequence[str]) -> DataFrame:
        """Read a subset of a table's data directories, as listed by ``folders``."""
        schema = self.schema(name)
        base_path = f"{self.root}/{name}"
        reader = self.spark.read.schema(schema)
        if selected_folders:
            reader = reader.option("basePath", base_path)
        return reader.parquet(
            *(f"{base_path}/{folder}" for folder in selected_folders)
        ).select(*schema.names)


class Transaction:
    """A set of writes that commit atomically. Writes run concurrently, and each table can be written only once."""

    def __init__(self, before: Snapshot, pool: ThreadPoolExecutor):
        self.before = before
        self._pool = pool
        self._writes: dict[str, Future] = {}
        self._marks: dict[str, Any] = {}

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        layout: FileLayout = FileLayout(),
    ) -> None:
        """Overwrite the entire table with ``df``."""
        self._start(name, df, partition_by, layout, keep=lambda folder: False)

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append ``df`` to the table without rewriting existing data."""
        self._start(name, df, partition_by, FileLayout(), keep=lambda folder: True)

    def replace_folders(
        self, name: str, df: DataFrame, replaced_folders: Container[str]
    ) -> None:
        """Replace the given data directories of an unpartitioned table with ``df``."""
        self._start(
            name,
            df,
            None,
            FileLayout(),
            keep=lambda folder: folder not in replaced_folders,
        )

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        values: Iterable,
        layout: FileLayout = FileLayout(),
    ) -> None:
        """Overwrite the partitions with the given ``values``, including those for which ``df`` has no rows."""
        replaced_suffixes = tuple(f"/{partition_by}={value}" for value in values)
        self._start(
            name,
            df,
            partition_by,
            layout,
            keep=lambda folder: not folder.endswith(replaced_suffixes),
        )

    def mark(self, **marks: Any) -> None:
        """Record JSON-serializable metadata in the same commit."""
        self._marks.update(marks)

    def staged(self) -> Snapshot:
        """Wait for pending writes and return the snapshot that committing them would publish."""
        before = self.before
        tables = {
            **before.tables,
            **{name: future.result() for name, future in self._writes.items()},
        }
        return Snapshot(
            before.spark,
            before.root,
            before.version + 1,
            tables,
            {**before.marks, **self._marks},
        )

    def _start(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        layout: FileLayout,
        keep: Callable[[str], bool],
    ) -> None:
        if name in self._writes:
            raise ValueError(f"Table {name} is written twice in one transaction.")
        spark = self.before.spark
        retained_folders = list(filter(keep, self.before.folders(name)))
        if retained_folders and _get_column_types(df.schema) != _get_column_types(
            self.before.schema(name)
        ):
            raise ValueError(
                f"The new rows of table {name} have other columns than the stored ones."
            )
        folder = f"write=w{uuid4().hex}"
        path = f"{self.before.root}/{name}/{folder}"

        def write_table() -> dict:
            if partition_by is None:
                df.write.parquet(path)
                new_folders = [folder]
            else:
                # Rebalance so that small partitions get a single file and large ones are split across tasks.
                sorted_df = df.hint("rebalance", partition_by).sortWithinPartitions(
                    partition_by, *layout.sort_by
                )
                sorted_df.write.options(**layout.options).partitionBy(
                    partition_by
                ).parquet(path)
                entries = folders.list_names(spark, path)
                new_folders = [
                    f"{folder}/{entry}"
                    for entry in entries
                    if entry.startswith(f"{partition_by}=")
                ]
            return {
                "schema": df.schema.jsonValue(),
                "folders": retained_folders + new_folders,
            }

        self._writes[name] = self._pool.submit(
            inheritable_thread_target(spark)(write_table)
        )


class TableStore:
    """A directory of tables that supports one writer at a time. ``root`` defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "tables")).rstrip("/")

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit. It remains readable after later commits."""
        commits = [
            name
            for name in folders.list_names(self.spark, f"{self.root}/_commits")
            if name.endswith(".json")
        ]
        if not commits:
            return Snapshot(self.spark, self.root)
        manifest = json.loads(
            folders.read_text(self.spark, f"{self.root}/_commits/{commits[-1]}")
        )
        return Snapshot(self.spark, self.root, **manifest)

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table as of the latest commit; see ``Snapshot.read``."""
        return self.snapshot().read(name, like)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits its writes and marks on exit, unless the block raises or changes nothing."""
        before = self.snapshot()
        with ThreadPoolExecutor() as pool:
            txn = Transaction(before, pool)
            yield txn
            after = txn.staged()
        if (after.tables, after.marks) != (before.tables, before.marks):
            self.publish(after)

    def publish(self, snapshot: Snapshot) -> None:
        """Write the commit file. Raises ``FileExistsError`` if another writer already committed this version."""
        manifest = {
            "version": snapshot.version,
            "tables": snapshot.tables,
            "marks": snapshot.marks,
        }
        folders.create_text_atomically(
            self.spark,
            f"{self.root}/_commits/{snapshot.version:012d}.json",
            json.dumps(manifest),
        )
