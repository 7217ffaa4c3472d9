"""Jobs that ingest files from a landing directory into stored tables.

Reruns are idempotent: each job either overwrites its tables from the whole directory or reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.instants import utc_date
from tallyhouse.operators.constraints import deduplicate_with_counts
from tallyhouse.operators.descriptions import with_validation_status
from tallyhouse.sources import landing
from tallyhouse.sources.progress import LogFolders
from tallyhouse.sources.scratch import materialize, temporary_tables
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import (
    LOG_TABLES,
    REQUIRED_COLUMNS,
    append_bucketed,
    scan_table,
)


def load_queue_files(
    spark: SparkSession,
    input_dir: str,
    landing_dir: str,
    output_dir: str | None = None,
    file_format: str = "csv",
    crlf: bool = False,
) -> DataFrame:
    """Load customers' CSV or JSON Lines description files and validate them against ``code_master``.

    Writes valid rows to ``loaded_queue``, invalid rows to ``rejected_descriptions`` and malformed
    records to ``unreadable_descriptions``. Returns the valid and invalid rows with their ``copies`` and ``status``.
    """
    parsed = landing.parse_records(
        spark, landing_dir, file_format, "description_queue", ["id"], crlf
    )
    validated = materialize(
        with_validation_status(
            deduplicate_with_counts(parsed.rows, "id"),
            scan_table(spark, input_dir, "code_master"),
        )
    )
    store = TableStore(spark, output_dir)
    with store.transaction() as txn:
        txn.replace("loaded_queue", validated.filter("status = 'valid'"))
        txn.replace("rejected_descriptions", validated.filter("status != 'valid'"))
        txn.replace("unreadable_descriptions", parsed.unreadable)
    snapshot = store.snapshot()
    return snapshot.read("loaded_queue").unionByName(
        snapshot.read("rejected_descriptions")
    )


def load_request_logs(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load JSON Lines request logs into the ``requests`` table, deduplicated and partitioned by ``request_date``.

    Files may be compressed. Malformed lines are written to ``unreadable_requests`` with their raw text.
    """
    parsed = landing.parse_records(
        spark, landing_dir, "json", "media_requests", REQUIRED_COLUMNS["media_requests"]
    )
    requests = deduplicate_with_counts(parsed.rows, "request_id").withColumn(
        "request_date", utc_date("requested_at")
    )
    store = TableStore(spark, output_dir)
    with store.transaction() as txn:
        txn.replace("requests", requests, partition_by="request_date")
        txn.replace("unreadable_requests", parsed.unreadable)
    return store.read("requests")


def load_logs_into_buckets(
    spark: SparkSession, landing_dir: str, output_dir: str, n_buckets: int | None = None
) -> DataFrame:
    """Append new request and delivery Parquet files to their tables in ``output_dir``, bucketed by ``request_id``.

    Media jobs that read from that directory join requests to deliveries without shuffling the deliveries. The
    first run fixes ``n_buckets``, which defaults to the number of shuffle partitions. An interrupted run may leave
    duplicate rows, which downstream jobs deduplicate like any resent row. Returns the stored deliveries.
    """
    n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with temporary_tables(), TableStore(
        spark, f"{output_dir}/bucketing"
    ).transaction() as txn:
        ledger = txn.before.read("files") if "files" in txn.before else None
        unread_files = LogFolders.of_tables(landing_dir, *LOG_TABLES).unread(
            spark, ledger
        )
        ledger_entries = []
        if unread_files or ledger is None:
            for log_table in LOG_TABLES:
                parsed, file_progress = unread_files.read(log_table)
                append_bucketed(parsed.rows, output_dir, log_table, n_buckets)
                ledger_entries.append(file_progress)
            txn.append("files", DataFrame.union(*ledger_entries))
    return scan_table(spark, output_dir, "media_deliveries")


def load_media_files(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of audio and waveform files as raw bytes into the ``media_files`` table."""
    store = TableStore(spark, output_dir)
    with store.transaction() as txn:
        txn.replace("media_files", landing.scan_media(spark, landing_dir))
    return store.read("media_files")
