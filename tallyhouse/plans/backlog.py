"""Backlog of log rows awaiting a match in another log, partitioned by the run that ingested them.

Most rows match within a few runs, but some never do and rows never expire, so the backlog keeps growing. Each run
therefore rewrites only the partitions in which it has a match and leaves all other files untouched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.operators.skew import build_id_range_filter
from tallyhouse.sources.store import Transaction
from tallyhouse.sources.tables import stored_bytes


@dataclass(frozen=True)
class Backlog:
    """The working set of a backlog ``table``: ``rows`` holds the new rows plus all pending rows from ``runs``."""

    change: Transaction
    table: str
    run_column: str
    runs: frozenset[str]
    rows: DataFrame

    @classmethod
    def reopen(
        cls,
        txn: Transaction,
        table: str,
        run_column: str,
        new_rows: DataFrame,
        match_ids: DataFrame,
    ) -> Backlog:
        """Load the run partitions containing any of ``match_ids``, a materialized table with only the id column."""
        snapshot, [key] = txn.before, match_ids.columns
        if not snapshot.folders(table):
            return cls(txn, table, run_column, frozenset(), new_rows)
        pending = snapshot.read(table)
        # A match falls within both sides' id ranges. Computing the ranges takes two scans, so use the smaller side.
        in_id_range = build_id_range_filter(
            min(pending, match_ids, key=stored_bytes), key
        )
        matched = pending.filter(in_id_range).join(
            match_ids.filter(in_id_range).hint("merge"), key, "left_semi"
        )
        runs = frozenset(
            str(run) for (run,) in matched.select(run_column).distinct().collect()
        )
        return cls(
            txn,
            table,
            run_column,
            runs,
            new_rows.unionByName(snapshot.read(table, partitions=runs)),
        )

    def keep(self, unmatched: DataFrame) -> None:
        """Write the still-unmatched subset of ``rows`` to the backlog, replacing the reopened partitions."""
        self.change.replace_partitions(
            self.table, unmatched.select(self.rows.columns), self.run_column, self.runs
        )
