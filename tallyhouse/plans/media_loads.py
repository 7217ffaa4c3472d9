"""Shared framework for incremental media jobs: detect new log rows and track unmatched rows across runs.

A job called ``<name>`` maintains these state tables and commits them together with its results:

``<name>_files``
    A ledger of read progress for each log file.
``<name>_receipts``
    A journal of loaded rows, used to deduplicate rows that are resent in any file.
``<name>_unreadable``
    Malformed lines from text files.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyhouse.operators import events
from tallyhouse.operators.requests import (
    with_authorization_outcome,
    route_requests,
    with_uses_left,
)
from tallyhouse.plans.backlog import Backlog
from tallyhouse.plans.stored_rules import look_up_targets
from tallyhouse.session import overriding
from tallyhouse.sources.journal import LogTimes, read_journal, write_journal
from tallyhouse.sources.progress import LogFolders
from tallyhouse.sources.scratch import materialize, temporary_tables
from tallyhouse.sources.store import TableStore, Transaction
from tallyhouse.sources.tables import LOG_TABLES


@dataclass(frozen=True)
class IncrementalLoad:
    """One run of an incremental job: its run number, and the routed requests and deliveries not previously loaded.

    ``landed`` is a materialized table of all rows the run read from both logs, including duplicates.
    """

    change: Transaction
    run: int
    input_dir: str
    requests: DataFrame
    deliveries: DataFrame
    landed: DataFrame

    def authorize(
        self,
        requests: DataFrame,
        get_balances: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Authorize and deduplicate a subset of the load's requests, looking up only the stored grants they reference.

        Token balances come from the input, or from the (token_id, uses_left) rows that ``get_balances`` returns
        for those grants.
        """
        targets = look_up_targets(self.change, self.input_dir, requests)
        if get_balances:
            # Materialize the metered grants so one lookup serves both fetching their balances and joining to them.
            metered = materialize(
                targets.filter("token_id IS NOT NULL").drop("uses_left")
            )
            unmetered = targets.filter("token_id IS NULL").drop("uses_left")
            targets = with_uses_left(metered, get_balances(metered)).unionByName(
                unmetered, allowMissingColumns=True
            )
        return with_authorization_outcome(requests, targets).dropDuplicates(
            ["request_id"]
        )

    def pair(
        self,
        authorized: DataFrame,
        backlog_prefix: str,
        matters: str,
        also_listed: str = "false",
    ) -> DataFrame:
        """Full outer join new and backlogged requests and deliveries; ``came_in`` is the run that loaded the request.

        The result includes new unmatched rows and may include older ones. Unmatched rows remain in the backlogs
        ``<backlog_prefix>_requests`` and ``<backlog_prefix>_deliveries``. Only requests that satisfy ``matters`` are
        backlogged; others are also excluded from the result unless they satisfy ``also_listed``. Both are SQL
        predicates.
        """

        def open_backlog(
            log_name: str, run_column: str, new_rows: DataFrame, other_side_filter: str
        ) -> Backlog:
            other_side = self.landed.filter(other_side_filter)
            new_rows = new_rows.withColumn(run_column, lit(self.run))
            return Backlog.reopen(
                self.change,
                f"{backlog_prefix}_{log_name}",
                run_column,
                new_rows,
                other_side.select("request_id"),
            )

        deliveries = self.deliveries.select(
            "request_id", "started_at", "ended_at", "end_reason"
        )
        request_backlog = open_backlog(
            "requests", "came_in", authorized, "NOT is_request"
        )
        delivery_backlog = open_backlog(
            "deliveries", "delivery_came_in", deliveries, "is_request"
        )
        joined = events.join_deliveries(
            request_backlog.rows, delivery_backlog.rows, "full"
        )
        transfers = materialize(
            joined.filter(f"came_in IS NULL OR ({matters}) OR ({also_listed})")
        )
        request_backlog.keep(transfers.filter(f"started_at IS NULL AND ({matters})"))
        delivery_backlog.keep(transfers.filter("came_in IS NULL"))
        return transfers


def run_incremental_load(
    store: TableStore,
    input_dir: str,
    job_name: str,
    cutoff: int | None,
    process_load: Callable[[IncrementalLoad], None],
    logs: LogFolders | None = None,
    counts_if_idle: bool = False,
) -> None:
    """Run ``process_load`` in one transaction on rows logged before ``cutoff`` that the job has not loaded yet.

    ``cutoff`` is in microseconds; if None, all remaining rows are loaded. ``logs`` defaults to the input tables.
    The logs need not be complete up to any time: late-arriving rows are picked up by the next load. A load is
    skipped if its cutoff precedes a previous one. A load with no new cutoff or files is also skipped, and
    increments the run number only if ``counts_if_idle`` is set.
    """
    logs = logs or LogFolders.of_tables(input_dir, *LOG_TABLES)
    # Log rows are mostly ids, timestamps and tokens, which Spark's default codec compresses poorly.
    zstd_compression = overriding(
        store.spark, "spark.sql.parquet.compression.codec", "zstd"
    )
    with zstd_compression, temporary_tables(), store.transaction() as txn:
        last_cutoff, last_run = txn.before.marks.get(f"{job_name}_load", (None, 0))
        if None not in (cutoff, last_cutoff) and cutoff < last_cutoff:
            return
        unread_files = logs.unread(
            store.spark,
            txn.before.read(f"{job_name}_files") if last_run else None,
            cutoff,
        )
        is_idle = last_run and not unread_files and cutoff in (None, last_cutoff)
        if counts_if_idle or not is_idle:
            txn.mark(
                **{
                    f"{job_name}_load": [
                        last_cutoff if cutoff is None else cutoff,
                        last_run + 1,
                    ]
                }
            )
        if is_idle:
            return

        (requests, request_files), (deliveries, delivery_files) = map(
            unread_files.read, LOG_TABLES
        )
        txn.append(f"{job_name}_files", request_files.union(delivery_files))
        if logs.file_format != "parquet":
            txn.append(
                f"{job_name}_unreadable",
                requests.unreadable.union(deliveries.unreadable),
            )
        load_dfs = _register_new_rows(
            txn, f"{job_name}_receipts", route_requests(requests.rows), deliveries.rows
        )
        process_load(IncrementalLoad(txn, last_run + 1, input_dir, *load_dfs))


def _register_new_rows(
    txn: Transaction, journal_table: str, requests: DataFrame, deliveries: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Record previously unseen rows in the journal.

    Returns the new requests, the new deliveries and a materialized table of all input rows.
    """
    landed, log_times = LogTimes.while_storing(events.union_logs(requests, deliveries))
    new_rows = landed
    if journal_table in txn.before:
        new_rows = _exclude_journaled_rows(
            landed, log_times, read_journal(txn.before, journal_table, log_times)
        )
    write_journal(
        txn, journal_table, new_rows.select("is_request", "request_id", "logged_at")
    )
    new_requests = new_rows.filter("is_request")
    new_deliveries = new_rows.filter("NOT is_request")
    return (
        new_requests.select(requests.columns),
        new_deliveries.select(deliveries.columns),
        landed,
    )


def _exclude_journaled_rows(
    landed: DataFrame, log_times: LogTimes, journal: DataFrame
) -> DataFrame:
    """Return the ``landed`` rows that are not in ``journal``, which covers their ``log_times``.

    If there are no duplicates, nothing is read twice.
    """
    if not journal.inputFiles():
        return landed
    # Find the duplicates' time range by joining on ids alone. Only full rows in that range are shuffled, and only once.
    join_keys = ["is_request", "request_id"]
    journal = journal.hint("merge")
    # Duplicates with a null timestamp must be detected too.
    logged_at = f"coalesce(logged_at, timestamp_micros({log_times.first})) AS logged_at"
    duplicate_times = LogTimes.of(
        landed.join(journal, join_keys, "left_semi").selectExpr(logged_at)
    )
    if not duplicate_times.days:
        return landed
    may_be_duplicate = expr(
        f"(unix_micros(logged_at) BETWEEN {duplicate_times.first} AND {duplicate_times.last}) IS NOT FALSE"
    )
    new_in_range = materialize(
        landed.filter(may_be_duplicate).join(journal, join_keys, "left_anti")
    )
    return landed.filter(~may_be_duplicate).unionByName(new_in_range)
