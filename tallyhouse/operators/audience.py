"""Audience analytics: top tracks, preview-to-download attribution, campaign reach and approximate listener counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    theta_sketch_agg,
    trunc,
    when,
)

from tallyhouse.functions.instants import DAY, SECOND, micros_between, utc_date
from tallyhouse.functions.web import contact, null_if_empty
from tallyhouse.operators import events
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import attach, assign_consecutive_ids, running_max, top_k
from tallyhouse.sources.scratch import materialize

# Sketches hold up to 2 ** 14 entries, giving a standard error of about 0.8%.
SKETCH_BITS = 14
# Approximate percentiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def top_tracks_daily(transfers: DataFrame, media: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` tracks per UTC day, ranked by completed library and radio plays."""
    daily_counts = (
        events.closed_plays(transfers)
        .filter(f"complete AND (mode = 'lib' OR {events.IS_RADIO})")
        .groupBy(utc_date("ended_at").alias("day"), "media_id")
        .agg(
            count("*").alias("n_plays"),
            count_distinct("session_id").alias("n_sessions"),
        )
    )
    top_tracks = top_k(daily_counts, ["day"], [desc("n_plays"), "media_id"], n).join(
        media, "media_id"
    )
    return top_tracks.select(
        "day", "media_id", "rank", "file_name", "n_plays", "n_sessions"
    )


def preview_to_download(transfers: DataFrame, within_micros: int = DAY) -> DataFrame:
    """Match each completed download to the session's latest preview of that track within ``within_micros``, if any.

    This is an as-of join: previews and downloads share one timeline per session and track, and the
    latest preview is forward-filled along it. This avoids joining each download to every preview.
    """
    is_preview = f"route IN {events.AUDIO_ROUTES} AND mode IN ('sample', 'sample_link') AND session_id IS NOT NULL"
    timeline = transfers.filter(
        f"outcome = 'accepted' AND started_at IS NOT NULL "
        f"AND ({is_preview} OR {events.IS_DOWNLOAD} AND {events.IS_REDEMPTION})"
    ).selectExpr(
        "request_id",
        "session_id",
        "media_id",
        "route = 'download' AS is_download",
        "if(route = 'download', requested_at, started_at) AS at",
    )
    preview = expr("if(is_download, NULL, struct(at, request_id))")
    downloads = running_max(
        timeline,
        ["session_id", "media_id"],
        ["at", "is_download", "request_id"],
        preview,
        "preview",
    ).filter("is_download")
    lag = micros_between("preview.at", "at")
    return downloads.select(
        "request_id",
        "media_id",
        when(lag <= within_micros, col("preview.request_id")).alias(
            "preview_request_id"
        ),
        when(lag <= within_micros, lag).alias("lag_micros"),
    )


def campaign_report(downloads: DataFrame) -> DataFrame:
    """Report the reach of each promoted track in ``viral_downloads``, using first-touch attribution for contacts."""
    required_cols = [
        "request_id",
        "media_id",
        "downloaded_at",
        "visitor_cookie",
        "ip_number",
    ]
    downloads = materialize(
        downloads.select(*required_cols, contact(col("email")).alias("contact"))
    )
    acquisitions = (
        downloads.filter("contact IS NOT NULL")
        .groupBy("contact")
        .agg(expr("min_by(media_id, struct(downloaded_at, request_id)) AS media_id"))
        .groupBy("media_id")
        .agg(count("*").alias("n_won"))
    )
    reach = downloads.groupBy("media_id").agg(
        expr("count(*) AS n_downloads"),
        expr("count(DISTINCT contact) AS n_contacts"),
        expr("count_if(visitor_cookie IS NULL) AS n_new_visitors"),
        expr("count(DISTINCT nullif(ip_number, 0)) AS n_addresses"),
    )
    return reach.join(acquisitions, "media_id", "left").selectExpr(
        "media_id",
        "n_downloads",
        "n_contacts",
        "coalesce(n_won, 0) AS n_won",
        "n_new_visitors",
        "n_addresses",
    )


def visitor_clusters(downloads: DataFrame) -> DataFrame:
    """Cluster ``viral_downloads`` transitively by shared email or cookie, as (request_id, cluster_id, cluster_size).

    Each download is linked only to the first download with its email and the first with its cookie, so a
    frequent email produces one edge per download rather than one per pair.
    """
    email = concat(lit("email:"), contact(col("email")))
    cookie = concat(lit("cookie:"), null_if_empty(col("visitor_cookie")))
    downloads = materialize(
        downloads.select("request_id", array(email, cookie).alias("traits"))
    )
    identifiers = downloads.selectExpr(
        "request_id AS a", "explode(traits) AS trait"
    ).filter("trait IS NOT NULL")
    edges = attach(
        identifiers, identifiers.groupBy("trait").agg(F.min("a").alias("b")), "trait"
    )
    components = connected_components(edges).selectExpr(
        "node AS request_id", "component"
    )
    members = downloads.join(components, "request_id", "left").selectExpr(
        "request_id", "coalesce(component, request_id) AS cluster_id"
    )
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return attach(members, cluster_sizes, "cluster_id").select(
        "request_id", "cluster_id", "cluster_size"
    )


def _plays_with_session(transfers: DataFrame) -> DataFrame:
    return events.started_plays(transfers).filter("session_id IS NOT NULL")


def daily_listener_sketches(transfers: DataFrame) -> DataFrame:
    """Build play counts and HyperLogLog session sketches per track and UTC day: (media_id, day, n_plays, listeners)."""
    return (
        _plays_with_session(transfers)
        .groupBy("media_id", utc_date("started_at").alias("day"))
        .agg(
            count("*").alias("n_plays"),
            hll_sketch_agg("session_id", SKETCH_BITS).alias("listeners"),
        )
    )


def weekly_listeners(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into weeks starting on Monday, as (media_id, week_start, n_plays, approx_listeners)."""
    return sketches.groupBy("media_id", trunc("day", "week").alias("week_start")).agg(
        F.sum("n_plays").alias("n_plays"),
        hll_sketch_estimate(hll_union_agg("listeners")).alias("approx_listeners"),
    )


def audience_overlap(transfers: DataFrame) -> DataFrame:
    """Estimate session union and intersection sizes for each pair of modes, using one theta sketch per mode."""
    sketch = theta_sketch_agg("session_id", SKETCH_BITS).alias("sketch")
    sketches = _plays_with_session(transfers).groupBy("mode").agg(sketch)
    indexed_modes, _ = assign_consecutive_ids(sketches, ["mode"], "place")
    modes_b = indexed_modes.filter("place > 1").selectExpr(
        "mode AS mode_b", "sketch AS b", "explode(sequence(1, place - 1)) AS place"
    )
    return (
        modes_b.join(
            indexed_modes.selectExpr("mode AS mode_a", "sketch AS a", "place"), "place"
        )
        .selectExpr(
            "*",
            f"theta_sketch_estimate(theta_union(a, b, {SKETCH_BITS})) AS approx_either",
        )
        .selectExpr(
            "mode_a",
            "mode_b",
            "approx_either",
            "least(theta_sketch_estimate(theta_intersection(a, b)), approx_either) AS approx_both",
        )
    )


def listening_quantiles(
    transfers: DataFrame, percentiles: tuple[int, ...] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of closed play duration in seconds for each mode, as (mode, n_plays, p10, ...)."""
    quantiles = [percentile / 100 for percentile in percentiles]
    mode_stats = (
        events.closed_plays(transfers)
        .filter("ended_at >= started_at")
        .groupBy("mode")
        .agg(
            count("*").alias("n_plays"),
            percentile_approx(
                expr(events.ELAPSED_MICROS) / SECOND, quantiles, QUANTILE_ACCURACY
            ).alias("seconds"),
        )
    )
    percentile_exprs = (
        f"seconds[{index}] AS p{percentile}"
        for index, percentile in enumerate(percentiles)
    )
    return mode_stats.selectExpr("mode", "n_plays", *percentile_exprs)
