"""Plays, downloads and errors derived from transfers (requests with an authorization outcome, joined to deliveries)."""

from __future__ import annotations

import re
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tallyhouse.functions.instants import SECOND
from tallyhouse.functions.web import ip_number
from tallyhouse.operators.requests import VIRAL_MODE

AUDIO_ROUTES = ("stream", "sample")
# Minimum wall-clock duration for a radio play to incur royalties.
PAYABLE_SECONDS = 30

IS_RADIO = "endswith(mode, 'radio')"
ELAPSED_MICROS = "(unix_micros(ended_at) - unix_micros(started_at))"
IS_FULLY_SENT = "end_reason = 'eof' AND ended_at IS NOT NULL"
IS_DOWNLOAD = "outcome = 'accepted' AND route = 'download'"
IS_REDEMPTION = f"{IS_FULLY_SENT} AND mode != '{VIRAL_MODE}'"
IS_VIRAL_DOWNLOAD = f"outcome = 'accepted' AND route = 'viral' AND {IS_FULLY_SENT}"
IS_PROMOTION = (
    f"outcome = 'accepted' AND route IN ('viral', 'download') AND mode = '{VIRAL_MODE}'"
)
IS_INVALID_REQUEST = (
    "outcome IN ('missing_cookie', 'bad_token', 'missing_media', 'invalid_mode')"
)
IS_AUDIO = f"route IN {AUDIO_ROUTES} AND NOT (route = 'stream' AND mode = 'waveform')"
_IS_CLOSED = "mode != 'sample_link' AND ended_at IS NOT NULL AND end_reason IN ('eof', 'disconnect')"


class PacingRatios(NamedTuple):
    """Maximum audio delivery rate for each mode category, as a multiple of the bit rate."""

    radio: Decimal = Decimal("1.25")
    sample: Decimal = Decimal("1.5")
    library: Decimal = Decimal("2")

    @classmethod
    def checked(cls, *ratios: Decimal | float | str) -> PacingRatios:
        """Parse the ratios, raising ``ValueError`` unless each is above 0 and below 1000 with at most three decimals."""
        for ratio in map(str, ratios):
            if not re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}0*)?", ratio) or not Decimal(
                ratio
            ):
                raise ValueError(
                    f"{ratio} is no pacing ratio above 0 and below 1000 with at most three decimals."
                )
        return cls(*(Decimal(str(ratio)) for ratio in ratios))


def union_logs(requests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Union the request and delivery logs (batch or streaming), marking each row's source with ``is_request``."""
    request_log = requests.withColumn("is_request", lit(True))
    delivery_log = deliveries.withColumn("is_request", lit(False))
    return request_log.unionByName(delivery_log, allowMissingColumns=True)


def join_deliveries(
    requests: DataFrame, deliveries: DataFrame, how: str = "left"
) -> DataFrame:
    """Build transfers by joining requests to deduplicated deliveries, whose log time becomes ``delivery_logged_at``."""
    deduplicated = deliveries.dropDuplicates(["request_id"]).withColumnRenamed(
        "logged_at", "delivery_logged_at"
    )
    return requests.join(deduplicated.hint("merge"), "request_id", how)


def _is_complete(payable_seconds: int) -> str:
    return f"NOT ({IS_RADIO} AND {ELAPSED_MICROS} < {payable_seconds * SECOND})"


def _explode_events(transfers: DataFrame, *events: tuple[str, str]) -> DataFrame:
    """Explode each transfer into one row per (tag, time) pair of SQL expressions, dropping null tags."""
    event_structs = ", ".join(
        f"struct({tag} AS event_tag, {time} AS event_at)" for tag, time in events
    )
    return transfers.selectExpr("*", f"inline(array({event_structs}))").filter(
        "event_tag IS NOT NULL"
    )


def started_plays(transfers: DataFrame) -> DataFrame:
    """Return accepted audio requests whose delivery started, excluding waveform streams."""
    return transfers.filter(
        f"outcome = 'accepted' AND started_at IS NOT NULL AND {IS_AUDIO}"
    )


def closed_plays(
    transfers: DataFrame, payable_seconds: int = PAYABLE_SECONDS
) -> DataFrame:
    """Return plays that ended without an error. ``complete`` is false only for radio plays under ``payable_seconds``."""
    return (
        started_plays(transfers)
        .filter(_IS_CLOSED)
        .withColumn("complete", expr(_is_complete(payable_seconds)))
    )


def playback_events(
    transfers: DataFrame, payable_seconds: int = PAYABLE_SECONDS
) -> DataFrame:
    """Emit start and end events (``event_tag``, ``event_at``) for each play, or a single event for a sample link."""
    end_tag = (
        f"concat(mode, if({_is_complete(payable_seconds)}, '_complete', '_incomplete'))"
    )
    return _explode_events(
        started_plays(transfers),
        ("if(mode = 'sample_link', mode, concat(mode, '_start'))", "started_at"),
        (f"if({_IS_CLOSED}, {end_tag}, NULL)", "ended_at"),
    )


def download_events(transfers: DataFrame) -> DataFrame:
    """Emit a start event (``event_tag``, ``event_at``) per accepted download and a completion event per redemption."""
    return _explode_events(
        transfers.filter(IS_DOWNLOAD),
        ("concat(mode, '_start')", "requested_at"),
        (f"if({IS_REDEMPTION}, concat(mode, '_complete'), NULL)", "ended_at"),
    )


def delivery_events(transfers: DataFrame) -> DataFrame:
    """Return the union of playback and download events."""
    return playback_events(transfers).unionByName(download_events(transfers))


def redemptions(transfers: DataFrame) -> DataFrame:
    """Return completed non-promotional downloads, each of which consumes one use of its allowance."""
    return transfers.filter(f"{IS_DOWNLOAD} AND {IS_REDEMPTION}")


def payable_radio_plays(plays: DataFrame, *keys: str) -> DataFrame:
    """Count the ``payable`` and ``unpaid`` radio plays from ``closed_plays``, grouped by ``keys``."""
    grouped_plays = plays.filter(IS_RADIO).groupBy(*keys)
    return grouped_plays.agg(
        expr("count_if(complete) AS payable"), expr("count_if(NOT complete) AS unpaid")
    )


def promotional_downloads(transfers: DataFrame) -> DataFrame:
    """Return completed promotional downloads from links (route 'viral') and grants, with visitor details.

    Only link downloads have an email, visitor ID and IP address. If the visitor has no cookie, the ID is
    derived from the request ID so that reruns are deterministic.
    """
    is_link_download = expr("route = 'viral'")
    return transfers.filter(f"{IS_PROMOTION} AND {IS_FULLY_SENT}").select(
        "request_id",
        "route",
        "media_id",
        col("ended_at").alias("downloaded_at"),
        "email",
        "visitor_cookie",
        when(
            is_link_download,
            expr("coalesce(visitor_cookie, md5(concat('visitor:', request_id)))"),
        ).alias("visitor_id"),
        when(is_link_download, ip_number(col("address"))).alias("ip_number"),
    )


def viral_downloads(transfers: DataFrame) -> DataFrame:
    """Return the ``promotional_downloads`` that came from links."""
    return promotional_downloads(transfers.filter("route = 'viral'")).drop("route")


def request_errors(transfers: DataFrame) -> DataFrame:
    """Return invalid requests and failed deliveries with ``reason`` and ``error_at``.

    Expired or exhausted tokens are not treated as errors.
    """
    return transfers.filter(
        f"{IS_INVALID_REQUEST} OR (outcome = 'accepted' AND end_reason = 'error')"
    ).selectExpr(
        "*",
        f"if({IS_INVALID_REQUEST}, outcome, 'delivery_failed') AS reason",
        f"if({IS_INVALID_REQUEST}, requested_at, coalesce(ended_at, started_at)) AS error_at",
    )


def log_entries(transfers: DataFrame) -> dict[str, DataFrame]:
    """Return the rows for the 'event', 'viral' and 'error' logs, each with ``entry`` and ``event_at`` columns."""
    return {
        "event": delivery_events(transfers).withColumnRenamed("event_tag", "entry"),
        "viral": transfers.filter(IS_VIRAL_DOWNLOAD).selectExpr(
            "*", "email AS entry", "ended_at AS event_at"
        ),
        "error": request_errors(transfers).withColumnsRenamed(
            {"reason": "entry", "error_at": "event_at"}
        ),
    }


def delivery_rate_audit(
    transfers: DataFrame, ratios: PacingRatios = PacingRatios()
) -> DataFrame:
    """Compute how far each paced play ran ahead of its rate limit.

    Returns (request_id, media_id, allowed_kbps, ahead_bits, ahead_ms). Uses decimal arithmetic, so
    ``ahead_ms`` is rounded down from the exact quotient.
    """
    ratio = f"if({IS_RADIO}, {ratios.radio}, if(mode = 'sample', {ratios.sample}, {ratios.library}))"
    return (
        started_plays(transfers)
        .filter(
            "mode != 'sample_link' AND ended_at IS NOT NULL AND paced_bytes IS NOT NULL AND bit_rate > 0"
        )
        .selectExpr("*", f"bit_rate * CAST({ratio} AS DECIMAL(6, 3)) AS allowed")
        .selectExpr(
            "*",
            f"CAST(paced_bytes AS DECIMAL(19)) * 8000 - allowed * {ELAPSED_MICROS} AS millibits",
        )
        .selectExpr(
            "request_id",
            "media_id",
            "double(allowed) AS allowed_kbps",
            "double(millibits) / 1000 AS ahead_bits",
            "if(millibits > 0, millibits DIV (allowed * 1000), 0) AS ahead_ms",
        )
    )
