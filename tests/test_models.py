"""Model tests for holdout quality against simple baselines, temporal leakage and edge-case inputs."""

from __future__ import annotations

import math
from collections import Counter
from datetime import UTC, date, datetime

import numpy as np
import pytest

from tallyhouse.models import radio_recommender
from tallyhouse.plans.delivery_sql import EVENTS_CTES
from tests.support import create_dataframe, run_sql, to_sorted_tuples

SPLIT_TIME = datetime(2024, 3, 11, tzinfo=UTC)


def known_code_rows(input_dir: str, table: str) -> list[tuple]:
    return to_sorted_tuples(
        run_sql(
            input_dir,
            f"SELECT DISTINCT * FROM {table} SEMI JOIN code_master USING (code_id)",
        )
    )


def most_frequent_value(counts: Counter):
    return min(counts, key=lambda value: (-counts[value], value))


def test_recommends_all_unplayed_tracks_when_few_remain(spark):
    tracks_by_session = {1: range(9), 2: range(7), 3: [8, 8]}
    listens = [
        (session, track, SPLIT_TIME)
        for session, tracks in tracks_by_session.items()
        for track in tracks
    ]
    listens = create_dataframe(
        spark, listens, "session_id bigint, media_id bigint, ended_at timestamp"
    )
    recommendations = to_sorted_tuples(radio_recommender.recommend_tracks(listens))
    assert Counter(session for session, _, _ in recommendations) == {2: 2, 3: 5}
    assert {track for session, _, track in recommendations if session == 2} == {7, 8}


def test_recommendations_use_full_history_of_long_sessions(spark):
    tracks_by_session = {1: range(5000), 2: [*range(4990), *range(5000, 5003)]}
    listens = [
        (session, track)
        for session, tracks in tracks_by_session.items()
        for track in tracks
    ]
    recommendations = radio_recommender.recommend_tracks(
        create_dataframe(spark, listens, "session_id bigint, media_id bigint"), n=10
    )
    unplayed = [(1, track) for track in range(5000, 5003)] + [
        (2, track) for track in range(4990, 5000)
    ]
    assert to_sorted_tuples(recommendations.drop("rank")) == unplayed
