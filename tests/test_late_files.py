"""Scheduled media jobs must not drop or duplicate rows when a log lags or a file arrives late or twice.

All tokens, emails and malformed lines are synthetic.
"""

from __future__ import annotations

import json
import re
import shutil
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from tallyhouse.plans import delivery, delivery_sql, loading
from tallyhouse.plans.media_tables import read_current_balances
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import LOG_TABLES
from tests.odd_tables import START
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    list_scratch_tables,
    stop_at_commit,
    to_sorted_tuples,
    write_tables,
)

NOW = START + timedelta(hours=50)
# SQL for the run that first ingests each row. Run 1 is missing the last day of deliveries and one collector's requests.
REQUEST_RUN_SQL = f"CASE WHEN logged_at < TIMESTAMPTZ '{NOW}' AND request_id % 5 != 0 THEN 1 ELSE 2 END"
DELIVERY_RUN_SQL = f"CASE WHEN delivery_logged_at < TIMESTAMPTZ '{NOW - timedelta(days=1)}' THEN 1 ELSE 2 END"


@pytest.fixture
def landings(odd_rows) -> tuple[dict, dict]:
    """Return the input batches for two runs. The second also redelivers a third of the first batch's rows."""
    first_batch_filters = {
        "media_requests": lambda row: row[-1] < NOW and row[0] % 5,
        "media_deliveries": lambda row: row[-1] < NOW - timedelta(days=1),
    }
    return (
        {
            log: list(filter(is_early, odd_rows[log]))
            for log, is_early in first_batch_filters.items()
        },
        {
            log: [row for row in odd_rows[log] if not is_early(row) or row[0] % 3 == 0]
            for log, is_early in first_batch_filters.items()
        },
    )


@pytest.mark.parametrize(
    ("job", "sql", "cuts"),
    [
        (
            delivery.media_event_log_incremental,
            delivery_sql.MEDIA_EVENT_LOG_INCREMENTAL,
            [],
        ),
        (
            delivery.promotional_download_log,
            delivery_sql.PROMOTIONAL_DOWNLOAD_LOG,
            [str(NOW - timedelta(hours=9))],
        ),
    ],
    ids=["events", "promotions behind a cut"],
)
def test_incremental_loads_with_late_data_match_full_load(
    spark, odd_rows, landings, tmp_path, job, sql, cuts
):
    input_dir = write_tables(tmp_path / "100% é in", odd_rows | landings[0])
    output_dir = str(tmp_path / "out")
    first_run_count = job(spark, input_dir, output_dir, cuts).count()
    result = job(spark, write_tables(input_dir, landings[1]), output_dir, cuts).drop(
        "load_run"
    )
    assert 0 < first_run_count < result.count()
    assert_matches_sql(result, input_dir, f"SELECT * EXCLUDE (load_run) FROM ({sql})")


def test_late_downloads_decrement_token_balances(spark, odd_rows, landings, tmp_path):
    # Use high balances so that no outcome depends on which run authorizes the request.
    high_balances = {"media_tokens": [(token_id, 1000) for token_id in range(8)]}
    input_dir = write_tables(tmp_path / "in", odd_rows | high_balances | landings[0])
    store = TableStore(spark, str(tmp_path))
    delivery.weekly_download_allowances(
        spark, input_dir, store.root, str(NOW - timedelta(hours=9))
    )
    result = delivery.weekly_download_allowances(
        spark, write_tables(input_dir, landings[1]), store.root
    )

    redemptions_sql = (
        f"WITH {delivery_sql.EVENTS_CTES} SELECT request_id FROM redemptions"
    )
    assert_matches_sql(
        result.filter("redeemed_run IS NOT NULL").select("request_id"),
        input_dir,
        redemptions_sql,
    )
    balances_sql = f"SELECT token_id, uses_left FROM ({delivery_sql.REDEEM_TOKENS})"
    assert_matches_sql(read_current_balances(store.snapshot()), input_dir, balances_sql)


def test_delivery_job_commits_logs_balances_and_progress_atomically(
    spark, odd_dir, landings, tmp_path
):
    landing_dir = tmp_path / "landing [a]"
    store = TableStore(spark, str(tmp_path / "out"))
    job = partial(
        delivery.delivery_job_from_landed_files,
        spark,
        odd_dir,
        str(landing_dir),
        store.root,
        "parquet",
    )

    def write_batch(run_index: int) -> None:
        for log in LOG_TABLES:
            write_tables(
                landing_dir / log / f"run {run_index}", {log: landings[run_index][log]}
            )

    initial_scratch_tables = list_scratch_tables(spark)
    write_batch(0)
    with stop_at_commit(1, published=True):
        job()
    write_batch(1)
    committed_snapshot = store.snapshot()
    with stop_at_commit(1):
        job()
    assert store.snapshot() == committed_snapshot

    expected_sql = delivery_sql.incremental_logs_sql(REQUEST_RUN_SQL, DELIVERY_RUN_SQL)
    assert_matches_sql(job(), odd_dir, expected_sql)
    shutil.copytree(
        landing_dir / LOG_TABLES[0] / "run 0",
        landing_dir / LOG_TABLES[0] / "sent again",
    )
    shutil.copytree(
        landing_dir / LOG_TABLES[1] / "run 1",
        landing_dir / LOG_TABLES[1] / "sent again",
    )
    assert_matches_sql(job(), odd_dir, expected_sql)
    assert list_scratch_tables(spark) == initial_scratch_tables


def test_reads_only_new_or_modified_files_and_quarantines_malformed_lines(
    spark, odd_dir, tmp_path
):
    landing_dir = tmp_path / "landing"
    store = TableStore(spark, str(tmp_path / "out"))
    timestamp = START.isoformat()
    request_json = json.dumps(
        {
            "request_id": 1,
            "requested_at": timestamp,
            "query_params": {"sa": "hot+token"},
            "logged_at": timestamp,
        }
    )
    delivery_json = json.dumps(
        {"request_id": 1, "started_at": timestamp, "logged_at": timestamp}
    )

    def run_job(log: str | None = None, text: str = "") -> list[tuple]:
        if log:
            Path(landing_dir, log).mkdir(parents=True, exist_ok=True)
            Path(landing_dir, log, "today.json").write_text(text)
        log_df = delivery.delivery_job_from_landed_files(
            spark, odd_dir, str(landing_dir), store.root
        )
        return to_sorted_tuples(log_df.select("entry", "load_run"))

    with pytest.raises(FileNotFoundError):
        run_job()
    assert run_job("media_deliveries", delivery_json[:30]) == []
    tables = store.snapshot().tables
    assert run_job() == [] and store.snapshot().tables == tables

    Path(landing_dir, "media_deliveries", "today.json").write_text(delivery_json)
    assert run_job("media_requests", request_json) == [("artist_radio_start", 3)]
    assert to_sorted_tuples(store.read("landed_unreadable").select("raw_text")) == [
        (delivery_json[:30],)
    ]
    assert store.read("landed_files").count() == 3


def test_rewrites_only_backlog_partitions_with_new_matches(spark, odd_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    store = TableStore(spark, str(tmp_path / "out"))
    timestamp = START.isoformat()
    fields_per_log = [
        {"requested_at": timestamp, "query_params": {"sa": "hot+token"}},
        {"started_at": timestamp},
    ]
    backlog_tables = ["waiting_logged_requests", "waiting_logged_deliveries"]

    def run_job(*request_and_delivery_ids: list[int]) -> list[tuple]:
        for log, ids, fields in zip(
            LOG_TABLES, request_and_delivery_ids, fields_per_log
        ):
            Path(landing_dir, log).mkdir(parents=True, exist_ok=True)
            lines = (
                json.dumps({"request_id": request_id, "logged_at": timestamp, **fields})
                for request_id in ids
            )
            Path(landing_dir, log, f"{store.snapshot().version}.json").write_text(
                "\n".join(lines)
            )
        log_df = delivery.delivery_job_from_landed_files(
            spark, odd_dir, str(landing_dir), store.root
        )
        return to_sorted_tuples(log_df.select("request_id", "load_run"))

    def list_backlog_files() -> set[str]:
        return {
            file for table in backlog_tables for file in store.read(table).inputFiles()
        }

    assert run_job([1, 2], [3, 4]) == []
    first_run_files = list_backlog_files()
    assert run_job([5, 6], [6, 7]) == [(6, 2)]
    second_run_files = list_backlog_files() - first_run_files
    assert (
        len(first_run_files) == len(second_run_files) == 2
        and first_run_files <= list_backlog_files()
    )

    assert run_job([3, 5], [1, 7]) == [(1, 3), (3, 3), (6, 2)]
    assert (
        second_run_files <= list_backlog_files()
        and not first_run_files & list_backlog_files()
    )
    assert [
        to_sorted_tuples(store.read(table).select("request_id"))
        for table in backlog_tables
    ] == [[(2,), (5,)], [(4,), (7,)]]


def test_bucketed_logs_join_without_shuffling_deliveries(
    spark, odd_rows, odd_dir, landings, tmp_path
):
    data_dir = write_tables(
        tmp_path / "it's here",
        {name: rows for name, rows in odd_rows.items() if name not in LOG_TABLES},
    )
    for batch in (*landings, {}):
        bucketed_df = loading.load_logs_into_buckets(
            spark, write_tables(tmp_path / "landing", batch), data_dir, 4
        )
    assert bucketed_df.count() == sum(
        len(batch["media_deliveries"]) for batch in landings
    )

    playback_df = delivery.playback_events(spark, data_dir)
    assert_matches_sql(playback_df, odd_dir, delivery_sql.PLAYBACK_EVENTS)
    assert (
        len(
            re.findall(
                r"[-:] Exchange hashpartitioning\(request_id#",
                get_executed_plan(playback_df),
            )
        )
        == 1
    )
    with pytest.raises(FileExistsError):
        loading.load_logs_into_buckets(spark, data_dir, str(tmp_path / "landing"))
