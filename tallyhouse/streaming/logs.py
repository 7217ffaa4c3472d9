"""Deduplication and join state for the request and delivery streams, independent of file arrival order.

A watermark would silently drop rows from a lagging collector. Instead, each job stores the few columns it needs
in a journal table that is committed together with its results. Matching rows fall within a bounded time range, so
each micro-batch reads only the date partitions around its own rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.functions.instants import micros_between
from tallyhouse.sources.journal import LogTimes, read_journal, write_journal
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Snapshot, Transaction


@dataclass(frozen=True)
class LogBatch:
    """A micro-batch's deduplicated ``new`` rows and the log ``times`` that the batch covers."""

    before: Snapshot
    journal: str
    new: DataFrame
    times: LogTimes

    @classmethod
    def record(cls, txn: Transaction, journal: str, batch_df: DataFrame) -> LogBatch:
        """Deduplicate ``batch_df`` (request_id, logged_at, ...) against ``journal`` and append the new rows to it."""
        new_df = batch_df.distinct()
        times = LogTimes.of(batch_df)
        if journal in txn.before:
            new_df = new_df.join(
                read_journal(txn.before, journal, times), "request_id", "left_anti"
            )
        new_df = materialize(new_df)
        write_journal(txn, journal, new_df)
        return cls(txn.before, journal, new_df, times)

    def earlier_near(self, other: LogBatch, max_gap_micros: int) -> DataFrame:
        """Return rows from earlier batches that may have been logged within ``max_gap_micros`` of ``other.new``."""
        if self.journal not in self.before:
            return self.new.limit(0)
        return read_journal(
            self.before, self.journal, other.times.widened(max_gap_micros)
        )


def join_logs(
    requests_df: DataFrame,
    deliveries_df: DataFrame,
    max_gap_micros: int,
    how: str = "inner",
) -> DataFrame:
    """Join each request to its delivery if the two were logged at most ``max_gap_micros`` apart."""
    renamed_df = deliveries_df.withColumnsRenamed(
        {"request_id": "delivery_request_id", "logged_at": "delivery_logged_at"}
    )
    is_within_gap = (
        F.abs(micros_between("logged_at", "delivery_logged_at")) <= max_gap_micros
    )
    return requests_df.join(
        renamed_df, expr("request_id = delivery_request_id") & is_within_gap, how
    ).drop("delivery_request_id")


def join_new_log_pairs(
    requests: LogBatch, deliveries: LogBatch, max_gap_micros: int
) -> DataFrame:
    """Return the ``join_logs`` matches for which at least one side is new in this micro-batch."""
    deliveries_df = deliveries.new.unionByName(
        deliveries.earlier_near(requests, max_gap_micros)
    )
    earlier_request_pairs_df = join_logs(
        requests.earlier_near(deliveries, max_gap_micros),
        deliveries.new,
        max_gap_micros,
    )
    return join_logs(requests.new, deliveries_df, max_gap_micros).unionByName(
        earlier_request_pairs_df
    )
