"""Test that stored grants and allowances are updated incrementally from their input. All tokens are synthetic."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.plans import delivery
from tallyhouse.plans.media_inputs import scan_rules
from tallyhouse.plans.media_loads import IncrementalLoad, run_incremental_load
from tallyhouse.plans.media_tables import read_current_balances
from tallyhouse.plans.stored_rules import TARGETS, look_up_targets
from tallyhouse.sources import keyed
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import table_path
from tests.odd_tables import START
from tests.support import (
    create_dataframe,
    collect_scan_metrics,
    stop_at_commit,
    to_sorted_tuples,
    write_tables,
)

LATER = START + timedelta(days=9)


def grant(token_id: int, media_id: int = 1) -> tuple:
    return f"token{token_id}", media_id, "purchase", LATER, None, token_id


def downloads(first_request_id: int, *token_ids: int) -> dict[str, list[tuple]]:
    """Return request and delivery log rows for one completed download per token."""
    id_pairs = list(enumerate(token_ids, first_request_id))
    return {
        "media_requests": [
            (n, 1, START, {"d": f"token{t}"}, None, None, None, None, START)
            for n, t in id_pairs
        ],
        "media_deliveries": [(n, START, START, "eof", 0, START) for n, _ in id_pairs],
    }


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "out"))


@pytest.fixture
def folder(tmp_path) -> str:
    """Write input tables where grant 3 has no allowance yet and grant 4 references missing media."""
    grants = [grant(1), grant(2), grant(3), grant(4, media_id=2)]
    tokens = [(1, 1), (2, 5), (4, 5)]
    tables = {
        "media_grants": grants,
        "media_tokens": tokens,
        "media_objects": [(1, "track")],
    }
    return write_tables(tmp_path / "in", tables)


def refresh_and_verify_targets(spark, store: TableStore, input_dir: str) -> set[str]:
    """Refresh the stored targets, assert that they match a full recomputation, and return their file paths."""
    with store.transaction() as txn:
        look_up_targets(
            txn,
            input_dir,
            create_dataframe(spark, [], "token string, track_ref string"),
        )
    stored_df = TARGETS.read(store.snapshot())
    assert to_sorted_tuples(stored_df) == to_sorted_tuples(
        scan_rules(spark, input_dir).targets()
    )
    return set(stored_df.inputFiles())


def test_new_grants_and_allowances_do_not_rewrite_existing_files(spark, store, folder):
    files_before = refresh_and_verify_targets(spark, store, folder)
    initial_snapshot = store.snapshot()
    assert (
        refresh_and_verify_targets(spark, store, folder) == files_before
        and store.snapshot() == initial_snapshot
    )

    write_tables(folder, {"media_grants": [grant(5)], "media_tokens": [(5, 2)]})
    with stop_at_commit(1):
        refresh_and_verify_targets(spark, store, folder)
    files_after = refresh_and_verify_targets(spark, store, folder)
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == 1
    )


def test_refresh_detects_changes_affecting_stored_grants(spark, store, folder):
    [tokens_file] = Path(table_path(folder, "media_tokens")).iterdir()
    refresh_and_verify_targets(spark, store, folder)
    refresh_and_verify_targets(
        spark, store, write_tables(folder, {"media_tokens": [(3, 7)]})
    )
    refresh_and_verify_targets(
        spark,
        store,
        write_tables(folder, {"media_objects": [(0, "track"), (2, "other track")]}),
    )

    original_size = tokens_file.stat().st_size
    pq.write_table(
        pq.read_table(tokens_file).set_column(
            1, "uses_left", pa.array([2, 6, 6], pa.int32())
        ),
        tokens_file,
    )
    assert tokens_file.stat().st_size == original_size
    refresh_and_verify_targets(spark, store, folder)


def test_small_load_scans_small_fraction_of_grants(spark, store, folder, monkeypatch):
    monkeypatch.setattr(keyed, "ROWS_PER_FILTER", 200)
    write_tables(
        folder, {"media_grants": map(grant, range(10, 20_000)), **downloads(1, 1, 2, 3)}
    )
    results = []

    def record_outcomes(load: IncrementalLoad) -> None:
        outcomes_df = load.authorize(load.requests).select("request_id", "outcome")
        results.append(
            (
                collect_scan_metrics(outcomes_df, TARGETS.name)["rows"],
                to_sorted_tuples(outcomes_df),
            )
        )

    run_incremental_load(store, folder, "trial", None, record_outcomes)
    [(n_read, outcomes)] = results
    assert 0 < n_read <= 3 * 200 and outcomes == [
        (1, "accepted"),
        (2, "accepted"),
        (3, "token_rejected"),
    ]


def test_weekly_run_initializes_new_allowances_and_writes_only_changed_balances(
    spark, store, folder, tmp_path
):
    delivery.weekly_download_allowances(
        spark, write_tables(folder, downloads(1, 1, 3)), store.root
    )
    files_before = set(store.read("balances").inputFiles())
    top_ups_path = str(tmp_path / "top-ups")

    create_dataframe(spark, [(2, 4)], "token_id int, added_uses int").write.parquet(
        top_ups_path
    )
    write_tables(folder, {"media_tokens": [(3, 2)], **downloads(3, 1, 3)})
    outcomes_df = delivery.weekly_download_allowances(
        spark, folder, store.root, top_ups=top_ups_path
    )
    assert to_sorted_tuples(
        outcomes_df.select("request_id", "uses_seen", "outcome")
    ) == [
        (1, 1, "accepted"),
        (2, None, "token_rejected"),
        (3, 0, "token_rejected"),
        (4, 2, "accepted"),
    ]
    assert to_sorted_tuples(read_current_balances(store.snapshot())) == [
        (1, 0),
        (2, 9),
        (3, 1),
        (4, 5),
    ]
    files_after = set(store.read("balances").inputFiles())
    written_df = spark.read.parquet(*files_after - files_before).select(
        "token_id", "uses_left"
    )
    assert files_before < files_after and to_sorted_tuples(written_df) == [
        (2, 9),
        (3, 1),
        (3, 2),
    ]


def test_full_allowance_export_does_not_restore_consumed_uses(
    spark, store, folder, tmp_path
):
    def run_job(logs: dict[str, list[tuple]]) -> list[tuple]:
        for table_name, rows in logs.items():
            write_tables(tmp_path / "landing" / table_name, {table_name: rows})
        result_df = delivery.delivery_job_from_landed_files(
            spark, folder, str(tmp_path / "landing"), store.root, "parquet"
        )
        return to_sorted_tuples(
            result_df.filter("entry = 'purchase_complete'").select(
                "request_id", "uses_left"
            )
        )

    assert run_job(downloads(1, 2, 3)) == [(1, 4)]
    [tokens_file] = Path(table_path(folder, "media_tokens")).iterdir()
    pq.write_table(
        pa.table([[1, 2, 3, 4], [1, 50, 2, 5]], pq.read_schema(tokens_file)),
        tokens_file,
    )
    assert run_job(downloads(3, 2, 3)) == [(1, 4), (3, 3), (4, 1)]
