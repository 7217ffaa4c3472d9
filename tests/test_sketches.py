"""Compare sketch estimates with exact results, on tables large enough to force approximation."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from tallyhouse.plans import media_reports, media_reports_sql
from tallyhouse.sources.tables import table_path
from tests.support import run_sql, to_sorted_tuples, write_tables

MODES = ["lib", "sample", "artist_radio"]


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    """Write 200,000 synthetic plays of three tracks across tens of thousands of sessions and addresses."""
    tables = {
        "media_grants": [(str(n), n, mode) for n, mode in enumerate(MODES)],
        "media_objects": [(n,) for n in range(len(MODES))],
        "media_tokens": [],
    }
    input_dir = write_tables(tmp_path_factory.mktemp("crowded"), tables)
    plays_df = spark.range(0, 200_000, 1, 4).selectExpr(
        "id AS request_id", "timestamp_seconds(1708300800 + id * 5) AS logged_at"
    )
    plays_df.selectExpr(
        "*",
        "logged_at AS requested_at",
        "pmod(hash(request_id), 40000) + request_id % 3 * 25000 AS session_id",
        "map('sa', string(request_id % 3)) AS query_params",
        "map('vradio', '') AS cookies",
        "'' AS forwarded_for",
        "string(if(request_id % 2 = 0, request_id, -int(exp(pmod(hash(request_id), 9000) / 1000)))) AS remote_addr",
    ).write.parquet(table_path(input_dir, "media_requests"))
    plays_df.selectExpr(
        "*",
        "logged_at AS started_at",
        "timestamp_millis(unix_millis(logged_at) + pmod(hash(request_id, 1), 90000)) AS ended_at",
        "'eof' AS end_reason",
    ).write.parquet(table_path(input_dir, "media_deliveries"))
    return input_dir


@pytest.fixture(params=["odd_dir", "crowded_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_heavy_hitter_addresses_are_within_error_bounds(spark, folder):
    counts = dict(
        to_sorted_tuples(run_sql(folder, media_reports_sql.EXACT_ADDRESS_COUNTS))
    )
    total = sum(counts.values())
    reported = to_sorted_tuples(media_reports.approx_heavy_addresses(spark, folder))
    assert (
        {address for address, n in counts.items() if n >= 0.002 * total}
        <= {row[0] for row in reported}
        != set()
    )
    for address, estimate, reported_total in reported:
        assert (
            counts[address] >= 0.001 * total >= abs(estimate - counts[address])
            and reported_total == total
        )


def test_weekly_listeners_are_within_error_bounds(spark, folder):
    exact = to_sorted_tuples(run_sql(folder, media_reports_sql.EXACT_TRACK_LISTENERS))
    estimated = to_sorted_tuples(media_reports.approx_track_listeners(spark, folder))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=1
    )


def test_audience_overlap_is_within_error_bounds(spark, folder):
    audiences = {
        mode: set(sessions)
        for mode, sessions in to_sorted_tuples(
            run_sql(folder, media_reports_sql.EXACT_AUDIENCES)
        )
    }
    estimated = to_sorted_tuples(media_reports.approx_audience_overlap(spark, folder))
    assert [row[:2] for row in estimated] == list(combinations(sorted(audiences), 2))
    for a, b, n_union, n_intersection in estimated:
        exact = len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b])
        assert (n_union, n_intersection) == pytest.approx(
            exact, abs=0.06 * exact[0]
        ) and 0 <= n_intersection <= n_union


def test_listening_quantiles_are_within_rank_error_bounds(spark, folder):
    durations = {
        mode: np.array(seconds)
        for mode, seconds in to_sorted_tuples(
            run_sql(folder, media_reports_sql.EXACT_DURATIONS)
        )
    }
    estimated = to_sorted_tuples(
        media_reports.approx_listening_quantiles(spark, folder)
    )
    assert {row[0]: row[1] for row in estimated} == {
        mode: len(seconds) for mode, seconds in durations.items()
    }
    for mode, _, *percentiles in estimated:
        for quantile, value in zip((0.1, 0.5, 0.9, 0.99), percentiles):
            assert value in durations[mode]
            assert (
                (durations[mode] < value).mean() - 0.005
                <= quantile
                <= (durations[mode] <= value).mean() + 0.005
            )
