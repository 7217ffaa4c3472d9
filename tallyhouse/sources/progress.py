"""Incremental log ingestion that does not miss rows, regardless of file arrival order.

A single high-water mark would skip rows from lagging logs and late-arriving files. Instead, each job keeps a progress
table that tracks how far each file has been read and is committed together with the job's results. Files are
identified by path, size and modification time. A renamed, copied or rewritten file is therefore read again, and the
job is responsible for deduplicating its rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.sources import folders
from tallyhouse.sources.landing import ParseResult, parse_records
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import REQUIRED_COLUMNS, SCHEMAS, table_path

# Sentinel log timestamps, in microseconds, that sort before and after every row.
_START, _END = -(1 << 63), (1 << 63) - 1
_FILE_KEY_COLUMNS = ["log", "file", "length", "modified_at"]


@dataclass(frozen=True)
class LogFolders:
    """Maps each log's table name to the paths that are searched recursively for its 'parquet' or 'json' files."""

    patterns: Mapping[str, list[str]]
    file_format: str

    @classmethod
    def of_tables(cls, input_dir: str, *log_names: str) -> LogFolders:
        """Build from input tables that grow by appending files."""
        return cls(
            {log_name: [table_path(input_dir, log_name)] for log_name in log_names},
            "parquet",
        )

    @classmethod
    def of_landing(
        cls, spark: SparkSession, landing_dir: str, file_format: str, *log_names: str
    ) -> LogFolders:
        """Build from one subdirectory per log. A missing one is treated as empty, but ``landing_dir`` must exist."""
        if not folders.exists(spark, landing_dir):
            raise FileNotFoundError(landing_dir)
        subdirs = folders.list_names(spark, landing_dir)
        patterns = {
            name: (
                [folders.escape_glob(f"{landing_dir}/{name}")]
                if name in subdirs
                else []
            )
            for name in log_names
        }
        return cls(patterns, file_format)

    def unread(
        self,
        spark: SparkSession,
        progress_df: DataFrame | None,
        until: int | None = None,
    ) -> UnreadLogs:
        """Use ``progress_df`` to list files that may have unread rows logged before ``until``, without opening them."""
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        columns = [
            "_metadata.file_path AS file",
            "length",
            "modificationTime AS modified_at",
            "path",
        ]
        listings = (
            reader.load(paths).selectExpr(f"'{name}' AS log", *columns)
            for name, paths in self.patterns.items()
        )
        files = reduce(DataFrame.union, listings)
        until = _END if until is None else until
        if progress_df is None:
            files = files.withColumn("since", lit(_START))
        else:
            offsets_df = progress_df.groupBy(_FILE_KEY_COLUMNS).agg(
                F.max("read_before").alias("since")
            )
            files = files.join(offsets_df, _FILE_KEY_COLUMNS, "left").withColumn(
                "since", coalesce("since", lit(_START))
            )
        return UnreadLogs(
            self.file_format, materialize(files.filter(col("since") < until)), until
        )


class UnreadLogs:
    """The log files to process in one run. Files that arrive during the run are picked up by the next one."""

    def __init__(self, file_format: str, files: DataFrame, until: int):
        self._format = file_format
        self._files = files
        self._until = until
        self._paths: dict[str, dict[int, list[str]]] = defaultdict(
            lambda: defaultdict(list)
        )
        for log_name, since, path in files.select("log", "since", "path").collect():
            self._paths[log_name][since].append(folders.escape_glob(path))

    def __bool__(self) -> bool:
        return bool(self._paths)

    def read(self, log_name: str) -> tuple[ParseResult, DataFrame]:
        """Return a log's unread records and the progress rows to append in the commit that processes them."""
        row_dfs, malformed_dfs, deferred_dfs = [], [], []
        for since, paths in self._paths.get(log_name, {_START: []}).items():
            parsed = self._parse(log_name, paths)
            unread_df = (
                parsed.rows
                if since == _START
                else parsed.rows.filter(f"logged_at >= timestamp_micros({since})")
            )
            if self._until != _END:
                unread_df = unread_df.filter(
                    f"logged_at < timestamp_micros({self._until})"
                )
                deferred_dfs.append(
                    parsed.rows.filter(f"logged_at >= timestamp_micros({self._until})")
                )
            row_dfs.append(unread_df.drop("source_file"))
            malformed_dfs.append(
                parsed.unreadable if since == _START else parsed.unreadable.limit(0)
            )

        progress_df = self._files.filter(col("log") == log_name).select(
            *_FILE_KEY_COLUMNS, lit(_END).alias("read_before")
        )
        if deferred_dfs:
            # Only files with rows at or after the cutoff need to be read again.
            cutoffs_df = reduce(DataFrame.union, deferred_dfs).selectExpr(
                "source_file AS file", f"{self._until}L AS cut"
            )
            progress_df = progress_df.join(cutoffs_df.distinct(), "file", "left")
            progress_df = progress_df.selectExpr(
                *_FILE_KEY_COLUMNS, "coalesce(cut, read_before) AS read_before"
            )
        return (
            ParseResult(
                reduce(DataFrame.union, row_dfs), reduce(DataFrame.union, malformed_dfs)
            ),
            progress_df,
        )

    def _parse(self, log_name: str, paths: list[str]) -> ParseResult:
        spark = self._files.sparkSession
        if self._format != "parquet":
            return parse_records(
                spark,
                paths,
                self._format,
                log_name,
                REQUIRED_COLUMNS[log_name],
                with_source=True,
            )
        df = (
            spark.read.schema(SCHEMAS[log_name])
            .parquet(*paths)
            .selectExpr("*", "_metadata.file_path AS source_file")
        )
        return ParseResult(
            df, df.selectExpr("source_file", "string(NULL) AS raw_text").limit(0)
        )
