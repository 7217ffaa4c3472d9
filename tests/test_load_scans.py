"""Loads must avoid redundant scans of large tables. All tokens and emails are synthetic."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

import pytest

from tallyhouse.plans import delivery
from tallyhouse.plans.backlog import Backlog
from tallyhouse.plans.media_loads import IncrementalLoad, run_incremental_load
from tallyhouse.plans.stored_rules import TARGETS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore
from tests.odd_tables import START
from tests.support import (
    create_dataframe,
    recorded_plans,
    collect_scan_metrics,
    settings,
    to_sorted_tuples,
    write_tables,
)

LATER = START + timedelta(days=9)


def make_request_row(
    request_id: int | None, logged_at: datetime | None = START, **query_params: str
) -> tuple:
    return request_id, 1, START, query_params, None, None, None, None, logged_at


def sent(request_id: int | None, logged_at: datetime | None = START) -> tuple:
    return request_id, START, START, "eof", 0, logged_at


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "out"))


@pytest.fixture
def folder(tmp_path) -> str:
    """Return an input directory whose grants have valid, null and dangling allowance references."""
    grants = [
        ("bought", 1, "purchase", LATER, None, 1),
        ("gift", 1, "viral_download", LATER, None, 1),
        ("radio", 1, "artist_radio", LATER, None, None),
        ("lost", 1, "purchase", LATER, None, 2),
    ]
    tables = {
        "media_grants": grants,
        "media_tokens": [(1, 5)],
        "media_objects": [(1, "track")],
    }
    return write_tables(tmp_path / "in", tables)


def test_authorization_with_balances_scans_stored_grants_once(spark, store, folder):
    request_rows = [
        make_request_row(1, d="bought"),
        make_request_row(2, d="radio"),
        make_request_row(3, d="lost"),
        make_request_row(4, sa="radio"),
        make_request_row(5),
    ]
    write_tables(folder, {"media_requests": request_rows * 2, "media_deliveries": []})
    requested_token_ids, captured = [], []

    def get_balances(grants):
        requested_token_ids.extend(to_sorted_tuples(grants.select("token_id")))
        return create_dataframe(spark, [(1, 3)], "media_tokens")

    def capture_results(load: IncrementalLoad) -> None:
        outcomes_df = load.authorize(load.requests, get_balances).select(
            "request_id", "uses_left", "outcome"
        )
        captured.append(
            (
                collect_scan_metrics(outcomes_df, TARGETS.name)["files"],
                to_sorted_tuples(outcomes_df),
            )
        )
        captured.append(
            collect_scan_metrics(TARGETS.read(load.change.staged()), TARGETS.name)[
                "files"
            ]
        )

    run_incremental_load(store, folder, "trial", None, capture_results)
    [(n_files_read, outcomes), n_files_stored] = captured
    assert requested_token_ids == [(1,), (2,)] and 0 < n_files_read <= n_files_stored
    assert outcomes == [
        (1, 3, "accepted"),
        (2, None, "token_rejected"),
        (3, None, "token_rejected"),
        (4, None, "accepted"),
        (5, None, "unrouted"),
    ]


def test_delivery_job_scans_transfers_for_redemptions_once(
    spark, store, folder, tmp_path
):
    request_rows = [
        make_request_row(1, d="bought"),
        make_request_row(1, d="bought"),
        make_request_row(2, d="gift"),
        make_request_row(None, d="bought"),
    ]
    logs = {
        "media_requests": request_rows,
        "media_deliveries": [sent(1), sent(1), sent(2), sent(None)],
    }
    for log, rows in logs.items():
        write_tables(tmp_path / "landing" / log, {log: rows})
    with recorded_plans(spark) as plans:
        log_df = delivery.delivery_job_from_landed_files(
            spark, folder, str(tmp_path / "landing"), store.root, "parquet"
        )
    assert sum("Not(EqualTo(mode,viral_download))" in plan for plan in plans) == 1
    assert to_sorted_tuples(
        log_df.filter("uses_left IS NOT NULL").select("request_id", "uses_left")
    ) == [(1, 4)]


@pytest.mark.parametrize(
    ("waiting", "partners", "runs", "n_partner_scans"),
    [
        ([(7, 1), (7, 1), (None, 2), (-5, 3)], [None, 7, *range(5000)], {"1"}, 1),
        ([(None, 1)], [None, *range(5000)], set(), 0),
        ([(None, 1), (-5, 3), *((n, 2) for n in range(5000))], [None, 7, 7], {"2"}, 3),
    ],
    ids=["small backlog", "no waiting id", "small run"],
)
def test_backlog_reopen_scans_larger_side_at_most_once(
    spark, store, waiting, partners, runs, n_partner_scans
):
    backlog_df = create_dataframe(spark, waiting, "request_id bigint, came_in int")
    with store.transaction() as txn:
        txn.append("waiting", backlog_df, "came_in")
    join_keys_df = materialize(
        create_dataframe(spark, zip(partners), "request_id bigint")
    )
    with store.transaction() as txn, recorded_plans(spark) as plans:
        assert (
            Backlog.reopen(
                txn, "waiting", "came_in", backlog_df.limit(0), join_keys_df
            ).runs
            == runs
        )
    assert sum("/rows-" in plan for plan in plans) == n_partner_scans
    assert (
        min(sum(table in plan for plan in plans) for table in ("/rows-", "/waiting/"))
        <= 1
    )


def test_viral_and_error_logs_do_not_scan_all_transfers(spark, store, folder, tmp_path):
    request_rows = [make_request_row(n, sa="radio") for n in (1, 1, 2, 3, 4, None)]
    request_rows += [
        make_request_row(5, d="bought"),
        make_request_row(6, trid="track", email="a@example.org"),
        make_request_row(7, sa="unknown"),
    ]
    end_reasons = {
        1: "eof",
        2: "error",
        3: None,
        5: "eof",
        6: "eof",
        8: "error",
        None: "eof",
    }
    delivery_rows = [
        (n, START, START, reason, 0, START) for n, reason in end_reasons.items()
    ]
    for log, rows in {
        "media_requests": request_rows,
        "media_deliveries": delivery_rows * 2,
    }.items():
        write_tables(tmp_path / "landing" / log, {log: rows})
    with recorded_plans(spark) as plans:
        log_df = delivery.delivery_job_from_landed_files(
            spark, folder, str(tmp_path / "landing"), store.root, "parquet"
        )
    assert to_sorted_tuples(
        log_df.select("request_id", "log_name", "entry", "uses_left")
    ) == [
        (1, "event", "artist_radio_incomplete", None),
        (1, "event", "artist_radio_start", None),
        (2, "error", "delivery_failed", None),
        (2, "event", "artist_radio_start", None),
        (3, "event", "artist_radio_start", None),
        (5, "event", "purchase_complete", 4),
        (5, "event", "purchase_start", None),
        (6, "viral", "a@example.org", None),
        (7, "error", "bad_token", None),
    ]
    [join_plan] = (plan for plan in plans if "FullOuter" in plan)
    transfers_table = re.search(r"Arguments: \S+/(rows-\w+)", join_plan)[1]
    transfer_plans = [plan for plan in plans if transfers_table in plan]
    assert any("/event_log/" in plan for plan in transfer_plans)
    assert not any(
        "/viral_log/" in plan or "/error_log/" in plan for plan in transfer_plans
    )


@pytest.mark.parametrize(
    ("landed", "new", "joins"),
    [
        (
            [
                make_request_row(2, LATER),
                make_request_row(2, LATER),
                make_request_row(None, LATER),
            ],
            [2, 2, None],
            [],
        ),
        ([], [], []),
        ([make_request_row(2), make_request_row(None)], [2, None], ["LeftSemi"]),
        ([make_request_row(1), make_request_row(2)], [2], ["LeftSemi", "LeftAnti"]),
        (
            [make_request_row(1, None), make_request_row(2), make_request_row(3, None)],
            [2, 3],
            ["LeftSemi", "LeftAnti"],
        ),
    ],
    ids=["new day", "no rows", "known day", "copy", "copy without a time"],
)
def test_deduplication_checks_only_loaded_dates_and_skips_anti_join_without_duplicates(
    spark, store, folder, landed, new, joins
):
    ids_per_run = []

    def capture_request_ids(load: IncrementalLoad) -> None:
        ids_per_run.append(
            [
                request_id
                for (request_id,) in to_sorted_tuples(
                    load.requests.select("request_id")
                )
            ]
        )

    write_tables(
        folder,
        {
            "media_requests": [make_request_row(1), make_request_row(None)],
            "media_deliveries": [sent(2)],
        },
    )
    run_incremental_load(store, folder, "trial", None, capture_request_ids)
    with recorded_plans(spark) as plans:
        run_incremental_load(
            store,
            write_tables(folder, {"media_requests": landed}),
            "trial",
            None,
            capture_request_ids,
        )
    assert ids_per_run == [[1, None], new]
    assert [
        join for join in ("LeftSemi", "LeftAnti") if any(join in plan for plan in plans)
    ] == joins


def test_promotional_log_authorizes_only_viral_and_download_routes(
    spark, store, folder, monkeypatch
):
    request_rows = [
        make_request_row(1, d="gift"),
        make_request_row(2, trid="track", email="a@example.org"),
        make_request_row(3, d="bought"),
    ]
    request_rows += [
        make_request_row(4, sa="radio"),
        make_request_row(5),
        make_request_row(None, d="gift"),
        make_request_row(6, LATER, sa="radio"),
    ]
    delivery_rows = [sent(1), sent(2, LATER), *map(sent, (3, 4, 5, 6, 7, None))]
    write_tables(
        folder,
        {"media_requests": request_rows * 2, "media_deliveries": delivery_rows * 2},
    )
    original_authorize = IncrementalLoad.authorize
    routes = set()

    def authorize_spy(load: IncrementalLoad, requests):
        routes.update(route for (route,) in to_sorted_tuples(requests.select("route")))
        return original_authorize(load, requests)

    monkeypatch.setattr(IncrementalLoad, "authorize", authorize_spy)
    log_df = delivery.promotional_download_log(spark, folder, store.root, [str(LATER)])
    assert to_sorted_tuples(log_df.select("request_id", "route", "load_run")) == [
        (1, "download", 1),
        (2, "viral", 2),
    ]
    assert to_sorted_tuples(
        store.read("waiting_promotion_requests").select("request_id")
    ) == [(None,)]
    assert to_sorted_tuples(
        store.read("waiting_promotion_deliveries").select("request_id")
    ) == [(7,), (None,)]
    assert routes == {"download", "viral"}
