"""Tables that are hash-bucketed by key, so that a lookup or update touches only the relevant buckets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    collect_set,
    expr,
    lit,
)

from tallyhouse.sources.scratch import materialize, materialize_measured
from tallyhouse.sources.store import FileLayout, Snapshot, Transaction
from tallyhouse.sources.tables import stored_bytes

BUCKET_BYTES = 32 << 20
MIN_BUCKETS, MAX_BUCKETS = 8, 4096
# Maximum number of keys pushed down to the Parquet reader as an IN filter. Larger key sets are hashed into a bitmap.
MAX_LISTED_KEYS = 5000
# Keys per 64-bit bitmap word. The bitmap is broadcast, so its size is capped; more keys only add false positives.
_KEYS_PER_WORD, MAX_BITMAP_WORDS = 4, 1 << 20
# Rows per Bloom filter, and a false positive rate low enough to probe it for every key in the IN filter.
ROWS_PER_FILTER, _FILTER_ERROR = 20_000, 1e-5

# Overflow bucket for appended rows, so that a small append writes one file. The next rewrite rebuckets them.
_LOOSE = -1
# Overflow files are compacted after this many appends, and rebucketed once they exceed this fraction of the table.
MAX_LOOSE_WRITES, _LOOSE_SHARE = 8, 1 / 8


@dataclass(frozen=True)
class KeyedTable:
    """A table bucketed by ``key`` and sorted by it within each file.

    Sorting enables data skipping for point and range lookups. ``filtered`` tables also get Parquet Bloom filters,
    which let a lookup of many scattered keys skip the row groups that contain none of them.
    """

    name: str
    key: str
    filtered: bool = False

    def replace(self, txn: Transaction, rows: DataFrame, n_bytes: int) -> None:
        """Overwrite the table with ``rows``, choosing the bucket count from the estimated size ``n_bytes``."""
        n_buckets = min(max(n_bytes // BUCKET_BYTES, MIN_BUCKETS), MAX_BUCKETS)
        txn.replace(
            self.name,
            rows.withColumn("bucket", self._bucket(n_buckets)),
            "bucket",
            self._layout(),
        )
        txn.mark(**{f"{self.name}_buckets": n_buckets})

    def append(self, txn: Transaction, rows: DataFrame) -> None:
        """Append rows to the overflow bucket, leaving the hash buckets untouched."""
        txn.append(self.name, rows.withColumn("bucket", lit(_LOOSE)), "bucket")

    def add(self, txn: Transaction, rows: DataFrame, n_bytes: int = 0) -> None:
        """Append rows with automatic compaction, so that lookups stay cheap on a table that is not otherwise rewritten.

        Creates the table, sized for about ``n_bytes``, if it does not exist.
        """
        snapshot = txn.before
        if self.name not in snapshot:
            self.replace(txn, rows, n_bytes)
        elif (
            sum(folder.endswith(f"={_LOOSE}") for folder in snapshot.folders(self.name))
            < MAX_LOOSE_WRITES
        ):
            self._write_loose(txn, rows, replaced=set())
        else:
            overflow_rows = self.read(snapshot, set())
            existing_rows = self.read(snapshot)
            if stored_bytes(overflow_rows) > max(
                _LOOSE_SHARE * stored_bytes(existing_rows), BUCKET_BYTES
            ):
                self.replace(
                    txn, existing_rows.unionByName(rows), stored_bytes(existing_rows)
                )
            else:
                self._write_loose(
                    txn, overflow_rows.unionByName(rows), replaced={_LOOSE}
                )

    def rewrite(self, txn: Transaction, rows: DataFrame, buckets: set[int]) -> None:
        """Overwrite ``buckets`` and the overflow bucket with ``rows``. Existing files in other buckets are untouched."""
        bucketed_rows = rows.withColumn("bucket", self._stored_bucket(txn.before))
        txn.replace_partitions(
            self.name, bucketed_rows, "bucket", {*buckets, _LOOSE}, self._layout()
        )

    def buckets_of(self, snapshot: Snapshot, rows: DataFrame) -> set[int]:
        """Return the bucket IDs of the keys in ``rows``."""
        return {
            bucket
            for (bucket,) in rows.select(self._stored_bucket(snapshot))
            .distinct()
            .collect()
        }

    def locate(self, snapshot: Snapshot, rows: DataFrame) -> tuple[DataFrame, set[int]]:
        """Materialize ``rows`` and collect the bucket IDs of their keys in the same pass."""
        materialized, metrics = materialize_measured(
            rows, buckets=collect_set(self._stored_bucket(snapshot))
        )
        return materialized, set(metrics["buckets"])

    def read(self, snapshot: Snapshot, buckets: set[int] | None = None) -> DataFrame:
        """Read the whole table, or only ``buckets`` plus the overflow rows appended since the last rewrite."""
        partitions = None if buckets is None else set(map(str, {*buckets, _LOOSE}))
        return snapshot.read(self.name, partitions=partitions).drop("bucket")

    def look_up(self, snapshot: Snapshot, keys: DataFrame) -> DataFrame:
        """Return the rows whose key appears in the materialized ``keys``."""
        keys = keys.select(self.key).dropna().distinct()
        if (matched_rows := self._listed(snapshot, keys)) is not None:
            return matched_rows
        # AQE can split a skewed key's rows when both join sides come directly from a shuffle.
        return self.read(snapshot, self.buckets_of(snapshot, keys)).join(
            keys.hint("rebalance"), self.key, "left_semi"
        )

    def candidates(self, snapshot: Snapshot, keys: DataFrame) -> DataFrame:
        """Return a superset of the ``look_up`` result without shuffling the table's rows.

        May include a few false positives, so it is meant for callers that join on the key afterwards.
        """
        keys = keys.select(self.key).dropna()
        n_keys, buckets = keys.agg(
            approx_count_distinct(self.key), collect_set(self._stored_bucket(snapshot))
        ).first()
        if (
            n_keys <= 2 * MAX_LISTED_KEYS
            and (matched_rows := self._listed(snapshot, keys.distinct())) is not None
        ):
            return matched_rows
        n_words = min(n_keys // _KEYS_PER_WORD + 1, MAX_BITMAP_WORDS)
        word_index = expr(f"pmod(xxhash64({self.key}), {n_words}) AS _word")
        bit_mask = f"shiftleft(1L, hash({self.key}))"
        bitmap = materialize(
            keys.groupBy(word_index).agg(expr(f"bit_or({bit_mask}) AS _bits"))
        )
        joined = (
            self.read(snapshot, set(buckets))
            .select("*", word_index)
            .join(broadcast(bitmap), "_word")
        )
        return joined.filter(f"(_bits & {bit_mask}) != 0").drop("_word", "_bits")

    def _listed(self, snapshot: Snapshot, keys: DataFrame) -> DataFrame | None:
        """Look up distinct ``keys`` with a pushed-down IN filter, or return None if there are too many."""
        key_buckets = keys.select(self.key, self._stored_bucket(snapshot)).take(
            MAX_LISTED_KEYS + 1
        )
        if len(key_buckets) > MAX_LISTED_KEYS:
            return None
        in_list = ", ".join(_to_sql_literal(key) for key, _ in key_buckets) or "NULL"
        return self.read(snapshot, {bucket for _, bucket in key_buckets}).filter(
            f"{self.key} IN ({in_list})"
        )

    def _write_loose(
        self, txn: Transaction, rows: DataFrame, replaced: set[int]
    ) -> None:
        overflow_rows = rows.withColumn("bucket", lit(_LOOSE))
        txn.replace_partitions(
            self.name, overflow_rows, "bucket", replaced, self._layout()
        )

    def _bucket(self, n_buckets: int) -> Column:
        return expr(f"int(pmod(xxhash64({self.key}), {n_buckets}))")

    def _stored_bucket(self, snapshot: Snapshot) -> Column:
        if (n_buckets := snapshot.marks.get(f"{self.name}_buckets")) is None:
            raise LookupError(
                f"Table {self.name} has not been written in buckets to {snapshot.root}."
            )
        return self._bucket(n_buckets)

    def _layout(self) -> FileLayout:
        bloom_filter_options = {
            "parquet.block.row.count.limit": ROWS_PER_FILTER,
            f"parquet.bloom.filter.enabled#{self.key}": True,
            f"parquet.bloom.filter.expected.ndv#{self.key}": ROWS_PER_FILTER,
            f"parquet.bloom.filter.fpp#{self.key}": _FILTER_ERROR,
        }
        return FileLayout([self.key], bloom_filter_options if self.filtered else {})


def _to_sql_literal(key: int | str) -> str:
    """Format a key as a SQL literal to avoid a JVM call per key. Strings are hex-encoded to prevent SQL injection."""
    return f"string(X'{key.encode().hex()}')" if isinstance(key, str) else f"{key}L"
