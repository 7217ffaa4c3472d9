"""Detect which files of the input tables have changed since a job last processed them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folders import escape_glob
from tallyhouse.sources.store import Transaction
from tallyhouse.sources.tables import SCHEMAS, table_path


class InputFile(NamedTuple):
    """One version of a table's file. A rewritten file is treated as a deletion plus an addition."""

    name: str
    path: str
    length: int
    modified_at: int


@dataclass(frozen=True)
class InputFiles:
    """The input tables' current files (``present``) and those already processed (``known``, None on the first run)."""

    spark: SparkSession
    present: frozenset[InputFile]
    known: frozenset[InputFile] | None

    @classmethod
    def take(
        cls, txn: Transaction, tracking_table: str, input_dir: str, *tables: str
    ) -> InputFiles:
        """List the tables' files and compare them with ``tracking_table``, which is updated when ``txn`` commits.

        No input file is opened. Files that arrive after this call are picked up by the next one.
        """
        snapshot = txn.before
        reader = snapshot.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        columns = ["path", "length", "unix_micros(modificationTime) AS modified_at"]
        listings = (
            reader.load(table_path(input_dir, table)).selectExpr(
                f"'{table}' AS name", *columns
            )
            for table in tables
        )
        listing = reduce(DataFrame.union, listings)
        files = cls(
            snapshot.spark,
            _collect_file_set(listing),
            (
                _collect_file_set(snapshot.read(tracking_table))
                if tracking_table in snapshot
                else None
            ),
        )
        if files.have_changed:
            txn.replace(tracking_table, listing.coalesce(1))
        return files

    @property
    def have_changed(self) -> bool:
        """Whether the current files differ from those already processed. Always true on the first run."""
        return self.present != self.known

    def only_added_to(self, *tables: str) -> bool:
        """Return whether all known files are unchanged and all new files belong to ``tables``."""
        return (
            self.known is not None
            and self.known <= self.present
            and all(file.name in tables for file in self.present - self.known)
        )

    def all_rows(self, table: str) -> DataFrame:
        """Read all of a table's files as of the listing."""
        return self._read(table, self.present)

    def new_rows(self, table: str) -> DataFrame:
        """Read only a table's new and rewritten files."""
        return self._read(table, self.present.difference(self.known or ()))

    def _read(self, table: str, files: frozenset[InputFile]) -> DataFrame:
        paths = sorted(escape_glob(file.path) for file in files if file.name == table)
        return self.spark.read.schema(SCHEMAS[table]).parquet(*paths)


def _collect_file_set(listing: DataFrame) -> frozenset[InputFile]:
    return frozenset(map(InputFile._make, listing.collect()))
