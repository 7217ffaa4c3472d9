"""Journals: append-only tables of the log records a job retains, partitioned by the date of ``logged_at``.

A duplicate has the same ``logged_at`` as the original row. To deduplicate, a batch therefore only needs to read the
date partitions of its own rows, no matter how late it arrives.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    timestamp_micros,
    unix_micros,
)

from tallyhouse.functions.instants import DAY, parse_micros, period_number, utc_date
from tallyhouse.sources.scratch import materialize_measured
from tallyhouse.sources.store import Snapshot, Transaction


def _time_range_aggregates() -> dict[str, Column]:
    start_micros, end_micros = (
        coalesce(agg_fn(unix_micros("logged_at")), lit(0)) for agg_fn in (F.min, F.max)
    )
    return {
        "first": start_micros,
        "last": end_micros,
        "days": collect_set(period_number("logged_at", DAY)),
    }


@dataclass(frozen=True)
class LogTimes:
    """An inclusive range from ``first`` to ``last`` in epoch microseconds, restricted to the epoch days in ``days``."""

    first: int
    last: int
    days: Collection[int]

    @classmethod
    def between(cls, start_micros: int, end_micros: int) -> LogTimes:
        """Create a contiguous time range."""
        return cls(
            start_micros, end_micros, range(start_micros // DAY, end_micros // DAY + 1)
        )

    @classmethod
    def of(cls, df: DataFrame) -> LogTimes:
        """Compute the ``logged_at`` range of ``df``, skipping empty days such as those between a late row and the rest."""
        start_micros, end_micros, days = df.agg(
            *_time_range_aggregates().values()
        ).first()
        return cls(start_micros, end_micros, set(days))

    @classmethod
    def while_storing(cls, df: DataFrame) -> tuple[DataFrame, LogTimes]:
        """Materialize ``df`` and compute its ``logged_at`` range in the same pass."""
        materialized, metrics = materialize_measured(df, **_time_range_aggregates())
        return materialized, cls(
            metrics["first"], metrics["last"], set(metrics["days"])
        )

    def widened(self, margin_micros: int) -> LogTimes:
        """Return a range extended to cover every timestamp within ``margin_micros`` of this one."""
        margin_days = -(-margin_micros // DAY)
        days = {
            day + offset
            for day in self.days
            for offset in range(-margin_days, margin_days + 1)
        }
        return LogTimes(self.first - margin_micros, self.last + margin_micros, days)


def write_journal(txn: Transaction, journal: str, df: DataFrame) -> None:
    """Append ``df`` to a journal, partitioned by the UTC date of its ``logged_at`` column."""
    txn.append(
        journal,
        df.withColumn("logged_date", utc_date("logged_at")),
        partition_by="logged_date",
    )


def read_journal(snapshot: Snapshot, journal: str, time_range: LogTimes) -> DataFrame:
    """Read the journal rows logged within ``time_range``, pruning the partitions of all other days."""
    days = {
        day
        for day in snapshot.partitions(journal)
        if parse_micros(day) // DAY in time_range.days
    }
    start_ts, end_ts = (
        timestamp_micros(lit(micros)) for micros in (time_range.first, time_range.last)
    )
    return (
        snapshot.read(journal, partitions=days)
        .drop("logged_date")
        .filter(col("logged_at").between(start_ts, end_ts))
    )
