"""Use hand-computed results to catch bugs shared by a job and its reference SQL. Tokens and emails are synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.plans import billing, delivery, media_reports, quality, trees
from tallyhouse.sources.store import TableStore
from tests.support import (
    create_dataframe,
    stop_at_commit,
    to_sorted_tuples,
    write_tables,
)

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)
HOUR, DAY = 3600, 86_400
SONG, MISSING = 1, 2
ONE_USE, NO_USE = 1, 2


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


class MediaLogBuilder:
    """Builds the media tables one request at a time. Request IDs start at 0, and each request has its own grant."""

    def __init__(self, input_dir):
        self._folder = input_dir
        self._tables = {
            "media_objects": [
                (SONG, "song", 128, "wav", "song.wav", 999, bytes(1_000_000))
            ],
            "media_tokens": [(ONE_USE, 1), (NO_USE, 0)],
            **{f"media_{name}": [] for name in ("grants", "requests", "deliveries")},
        }

    def add(
        self,
        query_param,
        mode,
        start=0,
        end=1,
        reason="eof",
        *,
        session=1,
        paced=0,
        told=None,
        **grant,
    ) -> None:
        """Add a request and delivery from ``start`` to ``end`` (seconds after noon), and a grant if ``mode`` is set."""
        request_id = len(self._tables["media_requests"])
        token = "song" if query_param == "trid" else f"t{request_id}"
        cookies = {} if mode == "no cookie" else {token: token, "vradio": "visitor"}
        request_fields = (
            {query_param: token, "email": "fan@example.com"},
            cookies,
            "192.0.2.1",
            None,
            None,
        )
        self._tables["media_requests"].append(
            (request_id, session, at(start), *request_fields, at(start))
        )
        self._tables["media_deliveries"].append(
            (request_id, at(start), at(end), reason, paced, at(told or end))
        )
        grant = {
            "media": SONG,
            "mode": mode,
            "expires": at(99 * DAY),
            "offset": None,
            "allowance": ONE_USE,
        } | grant
        if mode:
            self._tables["media_grants"].append((token, *grant.values()))

    def write(self) -> str:
        return write_tables(self._folder, self._tables)


@pytest.fixture
def logs(spark, tmp_path) -> MediaLogBuilder:
    return MediaLogBuilder(tmp_path / "in")


def test_first_failed_check_determines_authorization_outcome(spark, logs):
    invalid_grant = {"expires": NOON, "allowance": NO_USE, "media": MISSING}
    cases = [
        ("s", "no cookie", invalid_grant, "missing_cookie"),
        ("s", None, {}, "bad_token"),
        ("s", "download", invalid_grant, "expired"),
        ("s", "download", {"media": MISSING}, "missing_media"),
        ("s", "download", {}, "invalid_mode"),
        ("s", "lib", {"allowance": NO_USE, "expires": at(0.000001)}, "accepted"),
        ("d", None, {}, "bad_token"),
        ("d", "download", invalid_grant, "expired"),
        ("d", "download", {"allowance": NO_USE, "media": MISSING}, "token_rejected"),
        ("d", "download", {"media": MISSING}, "missing_media"),
        ("d", "lib", {}, "accepted"),
        ("sa", "download", invalid_grant, "missing_media"),
        ("sa", "download", {"expires": NOON}, "accepted"),
        ("x", "lib", {}, "unrouted"),
    ]
    for query_param, mode, grant, _ in cases:
        logs.add(query_param, mode, **grant)
    assert [
        row[-1]
        for row in to_sorted_tuples(delivery.authorize_requests(spark, logs.write()))
    ] == [case[-1] for case in cases]


def test_manifests_and_bytes_served(spark, logs):
    logs.add("s", "waveform")
    logs.add("s", "sample_link", paced=7, offset=Decimal("0.7"))
    logs.add("sa", "sample", paced=50)
    logs.add("d", "download", reason="disconnect")
    input_dir = logs.write()
    assert to_sorted_tuples(delivery.delivery_manifest(spark, input_dir)) == [
        (0, "application/xml", 999, None),
        (1, "audio/mpeg", 999, None),
        (2, "audio/mpeg", 480_000, None),
        (3, "audio/x-wav", 999, "song.wav"),
    ]
    assert [
        row[1:]
        for row in to_sorted_tuples(media_reports.bytes_served_daily(spark, input_dir))
    ] == [
        ("download", "download", 1, 0, 0, 0, 1),
        ("sample", "sample", 1, 938 * 512, 50, 0, 0),
        ("stream", "sample_link", 1, 300_000, 0, 0, 0),
        ("stream", "waveform", 1, 0, 0, 1_000_000, 0),
    ]


def test_pacing_with_default_and_custom_settings(spark, logs):
    for mode in ("artist_radio", "sample", "lib", "sample_link"):
        logs.add("s", mode, paced=64_000)
    logs.add("s", "lib", end=3, paced=64_000)
    input_dir = logs.write()
    assert to_sorted_tuples(delivery.delivery_rate_audit(spark, input_dir)) == [
        (0, 160, 352_000, 2200),
        (1, 192, 320_000, 1666),
        (2, 256, 256_000, 1000),
        (4, 256, -256_000, 0),
    ]
    totals_df = delivery.delivery_job(
        spark, input_dir, None, "1", "2", "4", preview_seconds=1, buffer_bytes=10_000
    )
    assert to_sorted_tuples(totals_df) == [
        (SONG, 5, 5 * 999, 1, 20_000, 2, 3000 + 1000)
    ]


@pytest.mark.parametrize(
    "setting",
    [
        {"radio_ratio": "fast"},
        {"sample_ratio": 0},
        {"library_ratio": "1.0001"},
        {"buffer_bytes": 0},
    ],
)
def test_invalid_setting_is_rejected_before_writing_output(
    spark, logs, tmp_path, setting
):
    with pytest.raises(ValueError):
        delivery.delivery_job(spark, logs.write(), str(tmp_path / "out"), **setting)
    assert not (tmp_path / "out").exists()


def test_concurrent_downloads_can_exceed_allowance(spark, logs):
    for start, end, reason in (
        (0, 1, "disconnect"),
        (2, 10, "eof"),
        (5, 12, "eof"),
        (10, 11, "eof"),
        (20, 21, "eof"),
    ):
        logs.add("d", "download", start, end, reason)
    replayed = [
        row[2:]
        for row in to_sorted_tuples(delivery.token_ledger_replay(spark, logs.write()))
    ]
    assert replayed == [(1, True), (1, True), (1, True), (0, False), (-1, False)]


def test_weekly_allowances_account_for_prior_usage_and_top_ups(spark, logs, tmp_path):
    logs.add("d", "download", told=7 * DAY)
    for week in (1, 2, 3):
        logs.add("d", "download", week * 7 * DAY, week * 7 * DAY + 1)
    input_dir = logs.write()
    output_dir = str(tmp_path / "out")
    top_ups_path = str(tmp_path / "top-ups")
    create_dataframe(
        spark, [(ONE_USE, 2), (ONE_USE, 3)], "token_id bigint, added_uses int"
    ).write.parquet(top_ups_path)

    for until in ("2024-03-04", "2024-03-11", "2024-03-11", "2024-03-18"):
        delivery.weekly_download_allowances(spark, input_dir, output_dir, until)
    with stop_at_commit(2):
        delivery.weekly_download_allowances(
            spark, input_dir, output_dir, top_ups=top_ups_path
        )
    assert to_sorted_tuples(
        delivery.weekly_download_allowances(
            spark, input_dir, output_dir, top_ups=top_ups_path
        )
    ) == [
        (0, 1, ONE_USE, 1, "accepted", 2, 4),
        (1, 2, ONE_USE, 1, "accepted", 2, 4),
        (2, 3, ONE_USE, 0, "token_rejected", None, 4),
        (3, 4, ONE_USE, 5, "accepted", 4, 4),
    ]


def test_promotional_log_records_link_and_grant_downloads_with_completion_run(
    spark, logs, tmp_path
):
    logs.add("trid", None, told=2 * DAY)
    logs.add("d", "viral_download")
    logs.add("d", "download")
    logs.add("trid", None, reason="disconnect")
    input_dir = logs.write()
    store = TableStore(spark, str(tmp_path / "out"))
    for _ in range(2):
        assert to_sorted_tuples(
            delivery.promotional_download_log(
                spark, input_dir, store.root, ["2024-03-02"]
            )
        ) == [
            (
                0,
                "viral",
                SONG,
                at(1),
                "fan@example.com",
                "visitor",
                "visitor",
                3_221_225_985,
                NOON.date(),
                2,
            ),
            (1, "download", SONG, at(1), None, None, None, None, NOON.date(), 1),
        ]


def test_peak_concurrency_uses_half_open_intervals(spark, logs):
    for start, end in ((0, 2 * HOUR), (10, 20), (20, 30), (25, 26), (40, 40)):
        logs.add("s", "lib", start, end)
    peaks = to_sorted_tuples(
        media_reports.peak_concurrent_deliveries(spark, logs.write())
    )
    assert peaks == [(at(0), 4, 3, at(25)), (at(HOUR), 1, 1, at(HOUR))]


def test_download_is_attributed_to_latest_session_preview_within_one_day(spark, logs):
    for start, session in ((0, 1), (5, 1), (8, 2)):
        logs.add("sa", "sample", start, start + 1, session=session)
    for start in (10, DAY + 5, DAY + 6):
        logs.add("d", "download", start, start + 1)
    attributed = to_sorted_tuples(
        media_reports.preview_to_download(spark, logs.write())
    )
    assert attributed == [
        (3, SONG, 1, 5 * 10**6),
        (4, SONG, 1, DAY * 10**6),
        (5, SONG, None, None),
    ]


def test_daily_active_users_and_cohort_retention(spark, tmp_path):
    periods = [
        (1, "10-30", "10-31"),
        (1, "10-31", "10-31"),
        (2, "10-31", "11-01"),
        (3, "11-05", "11-04"),
    ]
    users = [
        (user, None, 7, *(date.fromisoformat(f"2024-{day}") for day in days))
        for user, *days in periods
    ]
    input_dir = write_tables(
        tmp_path,
        {"subscription_users": [*users, (1, None, 7, date(2024, 12, 31), None)]},
    )
    assert [
        (str(day)[5:], *counts)
        for _, day, *counts in to_sorted_tuples(
            billing.daily_active_users(spark, input_dir)
        )
    ] == [
        ("10-30", 1, 1),
        ("10-31", 3, 2),
        ("11-01", 1, 1),
        ("12-31", 1, 1),
    ]
    assert to_sorted_tuples(billing.seat_cohort_retention(spark, input_dir)) == [
        ("2024-10", "2024-10", 2, 2, 1.0),
        ("2024-10", "2024-11", 2, 1, 0.5),
        ("2024-10", "2024-12", 2, 1, 0.5),
    ]


def test_display_order_is_depth_first_by_id(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, {"code_master": [(5, 0), (9, 5), (7, 5), (8, 7), (1, 9), (6, 0)]}
    )
    numbered_df = trees.tree_display_order(spark, input_dir)
    assert to_sorted_tuples(
        numbered_df.select("root_id", "position", "last_position", "code_id")
    ) == [
        *[(5, 1, 5, 5), (5, 2, 3, 7), (5, 3, 3, 8), (5, 4, 5, 9), (5, 5, 5, 1)],
        (6, 1, 1, 6),
    ]


def test_data_quality_checks(spark, tmp_path):
    tables = {
        "code_master": [(1, 0)],
        "code_documents": [(1,), (0,)],
        "description_queue": [
            (1, 1, "é" * 8000),
            (2, None, "x" * 8001),
            (3, 5, ""),
            (3, 5, ""),
        ],
        "description_history": [(4, 6, None)],
        "subscription_users": [(8, "A", 1), (8, None, 1), (8, None, 1)],
        "media_requests": [],
        "media_deliveries": [],
    }
    input_dir = write_tables(tmp_path, tables)
    duplicates = [("description_queue", 3, 2, 1), ("subscription_users", 8, 3, 2)]
    orphans = [
        ("code_documents", 0, 0),
        ("description_history", 4, 6),
        ("description_queue", 3, 5),
    ]
    assert to_sorted_tuples(quality.duplicate_keys(spark, input_dir)) == duplicates
    assert to_sorted_tuples(quality.orphan_rows(spark, input_dir)) == orphans
    assert to_sorted_tuples(quality.column_violations(spark, input_dir)) == [
        ("description_queue", 2, "code_id", "not_null", None),
        ("description_queue", 2, "description", "max_length", 8001),
    ]
