"""Tests for media requests, events and stored logs. All tokens and emails are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.operators import previews
from tallyhouse.plans import delivery, delivery_sql
from tallyhouse.sources.store import TableStore
from tests.support import (
    assert_matches_sql,
    create_dataframe,
    stop_at_commit,
    to_sorted_tuples,
    write_tables,
)

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)


def test_routing_uses_first_non_null_entry_and_ascii_only_case_folding(spark, tmp_path):
    cases = [
        (
            [("s", None), ("s", "Deck"), ("s", "other")],
            [("DECK", "a b"), ("deck", "c")],
            ("stream", "a b"),
        ),
        ([("d", "a b"), ("S", "")], [("", "unnamed")], ("stream", "unnamed")),
        ([("s", "\N{KELVIN SIGN}")], [("k", "a")], ("stream", None)),
        ([("D", ""), ("sa", "a")], None, ("download", "")),
        ([("trid", " "), ("EMAIL", " "), ("sa", "a")], None, ("viral", None)),
        ([("trid", "t"), ("email", ""), ("sa", " ")], None, ("sample", "+")),
        (
            [("\N{LATIN SMALL LETTER LONG S}", "a"), ("sa", "")],
            None,
            ("unrouted", None),
        ),
        (None, None, ("unrouted", None)),
    ]
    input_dir = write_tables(
        tmp_path,
        {"media_requests": [(n, 1, NOON, *case[:2]) for n, case in enumerate(cases)]},
    )
    assert [
        row[1:] for row in to_sorted_tuples(delivery.route_requests(spark, input_dir))
    ] == [case[2] for case in cases]


def test_event_log_matches_expected_entries(spark, tmp_path):
    cases = [
        (
            "s",
            "artist_radio",
            29.999999,
            "eof",
            {"artist_radio_start", "artist_radio_incomplete"},
        ),
        (
            "s",
            "artist_radio",
            30,
            "disconnect",
            {"artist_radio_start", "artist_radio_complete"},
        ),
        ("s", "lib", 2, "disconnect", {"lib_start", "lib_complete"}),
        ("s", "lib", 40, "error", {"lib_start", "delivery_failed"}),
        ("s", "waveform", 1, "eof", set()),
        ("s", "download", 1, "eof", {"invalid_mode"}),
        ("sa", "sample_link", 5, "eof", {"sample_link"}),
        ("sa", None, 5, "eof", {"_start", "_complete"}),
        ("d", "download", 5, "eof", {"download_start", "download_complete"}),
        ("d", "download", 5, "disconnect", {"download_start"}),
        ("d", "viral_download", 5, "eof", {"viral_download_start"}),
        ("trid", None, 5, "eof", {"fan@example.com"}),
    ]
    tables = {"media_objects": [(1, f"t{len(cases) - 1}", 2)], "media_tokens": [(1, 1)]}
    for n, (parameter, mode, seconds, reason, _) in enumerate(cases):
        parameters = {parameter: f"t{n}", "email": "fan@example.com"}
        tables.setdefault("media_requests", []).append(
            (n, 1, NOON, parameters, {f"t{n}": f"t{n}"})
        )
        tables.setdefault("media_grants", []).append(
            (f"t{n}", 1, mode, NOON + timedelta(microseconds=1), None, 1)
        )
        tables.setdefault("media_deliveries", []).append(
            (n, NOON, NOON + timedelta(seconds=seconds), reason)
        )
    entries = to_sorted_tuples(
        delivery.media_event_log(spark, write_tables(tmp_path, tables)).select(
            "request_id", "entry"
        )
    )
    assert entries == sorted(
        (n, entry) for n, case in enumerate(cases) for entry in case[-1]
    )


@pytest.mark.parametrize(
    ("job", "sql", "commit"),
    [
        (delivery.media_event_log, delivery_sql.MEDIA_EVENT_LOG, 1),
        (delivery.redeem_tokens, delivery_sql.REDEEM_TOKENS, 2),
    ],
    ids=["event log", "allowances"],
)
def test_crashes_and_overlapping_logs_do_not_double_count(
    spark, odd_rows, odd_dir, tmp_path, job, sql, commit
):
    partial_dir = write_tables(
        tmp_path / "in",
        {**odd_rows, "media_deliveries": odd_rows["media_deliveries"][::2]},
    )
    output_dir = str(tmp_path / "out")
    with stop_at_commit(commit, published=True):
        job(spark, partial_dir, output_dir)
    with stop_at_commit(1):
        job(spark, odd_dir, output_dir)
    assert_matches_sql(job(spark, odd_dir, output_dir), odd_dir, sql)


def test_incremental_load_resumes_after_crash(spark, odd_dir, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with stop_at_commit(4):
        delivery.media_event_log_incremental(spark, odd_dir, store.root)
    assert (
        store.read("waiting_requests").count() > 0
        and store.read("waiting_deliveries").count() > 0
    )
    assert store.read("waiting_requests").filter("outcome != 'accepted'").isEmpty()

    result_df = delivery.media_event_log_incremental(spark, odd_dir, store.root)
    assert_matches_sql(result_df, odd_dir, delivery_sql.MEDIA_EVENT_LOG_INCREMENTAL)
    delivery.media_event_log_incremental(spark, odd_dir, store.root)
    assert store.snapshot().version == 4


def test_clips_are_read_in_full_buffers_from_exact_offset(spark):
    content = bytes(n % 251 for n in range(1_000_000))
    grants = [
        (fraction, 1, "sample_link", None, Decimal(fraction))
        for fraction in ("0.25", "0.2501", "0.7", "1.5")
    ]
    offsets_df = previews.preview_offsets(
        create_dataframe(spark, grants, "media_grants")
    )
    media_df = create_dataframe(
        spark, [(1, None, 128, "mp3", None, None, content)], "media_objects"
    )
    clips = to_sorted_tuples(
        previews.extract_previews(offsets_df, media_df, buffer_bytes=65536).select(
            "start_byte", "n_bytes", "clip"
        )
    )
    assert [clip[:2] for clip in clips] == [
        (250_000, 524_288),
        (250_100, 524_288),
        (700_000, 300_000),
        (1_500_000, 0),
    ]
    assert all(clip == content[start : start + size] for start, size, clip in clips)


def test_each_token_resolves_to_its_stored_clip(spark, odd_rows, odd_dir, tmp_path):
    store = TableStore(spark, str(tmp_path))
    content_by_id = {row[0]: row[-1] for row in odd_rows["media_objects"]}
    n_tokens = delivery.extract_previews(spark, odd_dir, store.root).count()
    clips = to_sorted_tuples(
        delivery.read_token_clips(store).select(
            "media_id", "start_byte", "n_bytes", "clip"
        )
    )
    assert len(clips) == n_tokens > store.read("clips").count()
    assert all(
        clip == content_by_id[media_id][start : start + size]
        for media_id, start, size, clip in clips
    )
