"""Operational reports for the media server: request outcomes, log reconciliation, shared tokens and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from tallyhouse.functions.instants import HOUR, SECOND, utc_date
from tallyhouse.operators.constraints import explode_findings
from tallyhouse.operators.events import IS_AUDIO
from tallyhouse.operators.previews import max_clip_bytes
from tallyhouse.operators.requests import content_length
from tallyhouse.sources.scratch import materialize

_SKETCHES_PER_MERGE = 512


def build_outcome_report(authorized: DataFrame) -> DataFrame:
    """Aggregate requests, distinct sessions and declared bytes by day, route and outcome, with 'all' in subtotals."""
    dimensions = ["day", "route", "outcome"]
    declared_bytes = when(expr("outcome = 'accepted'"), content_length())
    # The cube expands each input row into eight, so pre-aggregate requests by session.
    sessions = (
        authorized.withColumn("day", utc_date("requested_at").cast("string"))
        .groupBy(*dimensions, "session_id")
        .agg(
            count("*").alias("n_requests"),
            F.sum(declared_bytes).alias("declared_bytes"),
        )
    )
    totals = sessions.cube(*dimensions).agg(
        expr("sum(n_requests) AS n_requests"),
        expr("count(DISTINCT session_id) AS n_sessions"),
        expr("coalesce(sum(declared_bytes), 0) AS declared_bytes"),
    )
    return totals.fillna("all", dimensions)


def reconcile_logs(transfers: DataFrame) -> DataFrame:
    """Return discrepancies as (request_id, finding, outcome). ``transfers`` must be a full outer join of both logs."""
    return explode_findings(
        transfers,
        no_delivery="outcome = 'accepted' AND started_at IS NULL",
        unknown_request="outcome IS NULL",
        refused_but_delivered="outcome != 'accepted' AND started_at IS NOT NULL",
        never_closed="started_at IS NOT NULL AND ended_at IS NULL",
        ends_before_start="ended_at < started_at",
        starts_before_request="started_at < requested_at",
    ).select("request_id", "finding", "outcome")


def find_shared_grants(authorized: DataFrame) -> DataFrame:
    """Find stream and download tokens used by two or more sessions, regardless of outcome."""
    return (
        authorized.filter("route IN ('stream', 'download') AND mode IS NOT NULL")
        .groupBy("token")
        .agg(
            expr("count(DISTINCT session_id) AS n_sessions"),
            expr("count(*) AS n_requests"),
            expr("count_if(outcome = 'accepted') AS n_accepted"),
            expr("count(DISTINCT address) AS n_addresses"),
            expr("min(requested_at) AS first_at"),
            expr("max(requested_at) AS last_at"),
        )
        .filter("n_sessions > 1")
    )


def compute_peak_concurrency(transfers: DataFrame) -> DataFrame:
    """Compute peak concurrent transfers per UTC hour as (hour_start, n_deliveries, peak, peak_at).

    Transfers are half-open intervals [start, end), split at hour boundaries so that each hour is
    independent. The running count is computed within each second and then across the seconds of an
    hour, so no window partition exceeds a million rows regardless of load.
    """
    intervals = transfers.filter("ended_at > started_at").selectExpr(
        "unix_micros(started_at) AS opens", "unix_micros(ended_at) AS closes"
    )
    deltas = (
        intervals.selectExpr(
            "*",
            f"explode(sequence(opens - pmod(opens, {HOUR}), closes - 1, {HOUR})) AS hour",
        )
        .selectExpr(
            "hour",
            "inline(array((greatest(opens - hour, 0), 1), (closes - hour, -1))) AS (micros, change)",
        )
        .filter(f"micros < {HOUR}")
        .groupBy("hour", "micros")
        .agg(expr("sum(change) AS change"), expr("count_if(change > 0) AS n_opened"))
        .withColumn("second", expr(f"micros DIV {SECOND}"))
    )
    per_second = (
        deltas.withColumn(
            "rise",
            F.sum("change").over(
                Window.partitionBy("hour", "second").orderBy("micros")
            ),
        )
        .groupBy("hour", "second")
        .agg(
            expr("sum(change) AS change"),
            expr("sum(n_opened) AS n_opened"),
            expr("max(rise) AS rise"),
            expr("min_by(micros, struct(-rise, micros)) AS micros"),
        )
    )
    open_at_second_end = F.sum("change").over(
        Window.partitionBy("hour").orderBy("second")
    )
    return (
        per_second.withColumn(
            "n_open", open_at_second_end - col("change") + col("rise")
        )
        .groupBy("hour")
        .agg(
            expr("sum(n_opened) AS n_deliveries"),
            expr("max(n_open) AS peak"),
            expr("min_by(micros, struct(-n_open, micros)) AS micros"),
        )
        .withColumn("peak_at", expr("timestamp_micros(hour + micros)"))
        .selectExpr(
            "timestamp_micros(hour) AS hour_start", "n_deliveries", "peak", "peak_at"
        )
    )


def compute_bytes_served(transfers: DataFrame, media: DataFrame) -> DataFrame:
    """Sum the bytes served for accepted transfers by day, route and mode.

    Audio starts with a burst the size of a preview clip, then continues at a fixed rate except for sample links.
    Other media is served as a file, whose byte count is known only if the transfer completed.
    """
    sizes = materialize(media.selectExpr("media_id", "bigint(length(content)) AS size"))
    clip_bytes = "greatest(least(budget, size - floor(skipped * size)), 0)"
    burst_bytes = f"if(bit_rate > 0 AND size > 0 AND skipped >= 0, {clip_bytes}, 0)"
    return (
        transfers.filter("started_at IS NOT NULL")
        .join(sizes, "media_id")
        .withColumns({"budget": max_clip_bytes(), "day": utc_date("started_at")})
        .selectExpr(
            "*",
            f"{IS_AUDIO} AS is_audio",
            "if(mode = 'sample_link', offset_fraction, 0) AS skipped",
        )
        .groupBy("day", "route", "mode")
        .agg(
            expr("count(*) AS n_transfers"),
            expr(f"sum(if(is_audio, bigint({burst_bytes}), 0)) AS burst_bytes"),
            expr(
                "sum(if(is_audio AND mode != 'sample_link', coalesce(paced_bytes, 0), 0)) AS paced_bytes"
            ),
            expr(
                "sum(if(NOT is_audio AND end_reason = 'eof', coalesce(size, 0), 0)) AS file_bytes"
            ),
            expr(
                "count_if(NOT is_audio AND NOT end_reason <=> 'eof') AS n_partial_files"
            ),
        )
    )


def find_frequent_addresses(requests: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find addresses with at least ``min_share`` of all requests, as (remote_addr, approx_requests, total_requests).

    Builds a fixed-size frequent-items sketch per task in a single pass, then merges the sketches in two stages.
    The error is below ``min_share / 4``, so every qualifying address is reported and none below ``min_share / 2`` is.
    """
    max_results = int(2 / min_share) + 1
    capacity = 10 * max_results
    summary = (
        requests.filter("remote_addr != ''")
        .selectExpr(
            "remote_addr", f"spark_partition_id() div {_SKETCHES_PER_MERGE} AS merge"
        )
        .groupBy("merge")
        .agg(
            expr(f"approx_top_k_accumulate(remote_addr, {capacity}) AS sketch"),
            expr("count(*) AS n_requests"),
        )
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
            expr("sum(n_requests) AS total_requests"),
        )
        .selectExpr(
            f"approx_top_k_estimate(sketch, {max_results}) AS leaders", "total_requests"
        )
    )
    return summary.selectExpr(
        "inline(leaders) AS (remote_addr, approx_requests)", "total_requests"
    ).filter(col("approx_requests") >= col("total_requests") * (0.75 * min_share))
