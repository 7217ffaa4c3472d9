"""Sessionization: split each session's requests into visits at inactivity gaps of more than 30 minutes.

A session window would send all requests from a shared player to one task. Instead, requests are
pre-aggregated in parallel into half-hour fragments, leaving at most 48 per session per day to merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from tallyhouse.functions.instants import MINUTE, micros_between, period_number

MAX_INACTIVITY_GAP = 30 * MINUTE
_COUNT_COLUMNS = ("n_requests", "n_streams", "n_downloads")


def to_visit_fragments(requests: DataFrame) -> DataFrame:
    """Aggregate routed requests into fragments: (session_id, first_at, last_at, n_requests, n_streams, n_downloads)."""
    return (
        requests.groupBy(
            "session_id",
            period_number("requested_at", MAX_INACTIVITY_GAP).alias("period"),
        )
        .agg(
            expr("min(requested_at) AS first_at"),
            expr("max(requested_at) AS last_at"),
            expr("count(*) AS n_requests"),
            expr("count_if(route = 'stream') AS n_streams"),
            expr("count_if(route = 'download') AS n_downloads"),
        )
        .drop("period")
    )


def merge_visits(fragments: DataFrame) -> DataFrame:
    """Merge fragments or previously merged visits that overlap or are at most ``MAX_INACTIVITY_GAP`` apart."""
    window = Window.partitionBy("session_id").orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = (F.sum(column).alias(column) for column in _COUNT_COLUMNS)
    return (
        fragments.withColumn(
            "after_pause",
            micros_between(max_previous_end, "first_at") > MAX_INACTIVITY_GAP,
        )
        .withColumn("visit", count_if("after_pause").over(window))
        .groupBy("session_id", "visit")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *totals,
        )
        .drop("visit")
    )
