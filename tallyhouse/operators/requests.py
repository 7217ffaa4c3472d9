"""Derive the route, grant and authorization outcome of each request logged by the media server."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from tallyhouse.functions.web import (
    ascii_lower,
    lowercase_map_keys,
    get_value_ignore_case,
)

# The grant modes that the stream route serves.
STREAM_MODES = (
    "sample",
    "sample_link",
    "release_radio",
    "people_radio",
    "person_radio",
    "artist_radio",
    "feature_radio",
    "decibel_radio",
    "lib",
    "waveform",
)
VIRAL_MODE = "viral_download"
# The query parameters that determine the route, and the cookie that identifies a visitor to a promotion.
ROUTING_PARAMETERS = ("s", "d", "trid", "email", "sa")
VISITOR_COOKIE = "vradio"
PREVIEW_SECONDS = 30


def preview_bytes(seconds: int = PREVIEW_SECONDS) -> Column:
    """Return the size in bytes of ``seconds`` of audio at the row's ``bit_rate`` (kbit/s)."""
    return expr(f"bigint(bit_rate) * {seconds * 125}")


def _with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a single-row generator so Spark does not inline their expressions into downstream filters."""
    packed = rows.withColumn(
        "_packed", struct(*(column.alias(name) for name, column in columns.items()))
    )
    return packed.selectExpr("*", "inline(array(_packed))")


def route_requests(requests: DataFrame) -> DataFrame:
    """Parse requests into route, token, track_ref, email, visitor_cookie and address, dropping the raw maps.

    The first matching route is used: ``s`` names the cookie holding a stream token, ``d`` is a download
    token, ``trid`` with ``email`` requests a promotional download, and ``sa`` is a sample token. URL
    decoding turns "+" into spaces in query parameter tokens, so the "+" is restored here.
    The transformation is stateless and also supports streaming DataFrames.
    """
    route_sql = """CASE WHEN s IS NOT NULL THEN 'stream' WHEN d IS NOT NULL THEN 'download'
                    WHEN trid != '' AND email != '' THEN 'viral' WHEN sa != '' THEN 'sample' ELSE 'unrouted' END"""
    token_sql = """CASE route WHEN 'stream' THEN stream_token WHEN 'download' THEN replace(d, ' ', '+')
                          WHEN 'sample' THEN replace(sa, ' ', '+') END"""
    parameters = {
        name: get_value_ignore_case("query_params", "parameter_names", f"'{name}'")
        for name in ROUTING_PARAMETERS
    }
    parameters["s"] = ascii_lower(parameters["s"])

    parsed = _with_columns_evaluated_once(
        requests,
        parameter_names=lowercase_map_keys("query_params"),
        cookie_names=lowercase_map_keys("cookies"),
    )
    parsed = _with_columns_evaluated_once(parsed, **parameters).withColumns(
        {
            "route": expr(route_sql),
            "stream_token": get_value_ignore_case("cookies", "cookie_names", "s"),
            "visitor_cookie": get_value_ignore_case(
                "cookies", "cookie_names", f"'{VISITOR_COOKIE}'"
            ),
        }
    )
    return parsed.selectExpr(
        "request_id",
        "session_id",
        "requested_at",
        "logged_at",
        "route",
        f"{token_sql} AS token",
        "if(route = 'viral', trid, NULL) AS track_ref",
        "if(route = 'viral', email, NULL) AS email",
        "if(route = 'viral', visitor_cookie, NULL) AS visitor_cookie",
        "coalesce(nullif(forwarded_for, ''), nullif(remote_addr, '')) AS address",
    )


_TARGET = "coalesce(concat(token, ':token'), concat(track_ref, ':track'))"

# Checks run in order. The sample route checks neither expiry nor mode, and a null mode means no grant was found.
_OUTCOME = f"""CASE
    WHEN route = 'unrouted' THEN 'unrouted'
    WHEN route = 'stream' AND token IS NULL THEN 'missing_cookie'
    WHEN route != 'viral' AND mode IS NULL THEN 'bad_token'
    WHEN route IN ('stream', 'download') AND (requested_at < expires_at) IS NOT TRUE THEN 'expired'
    WHEN route = 'download' AND (uses_left > 0) IS NOT TRUE THEN 'token_rejected'
    WHEN stored IS NULL THEN 'missing_media'
    WHEN route = 'stream' AND mode NOT IN {STREAM_MODES} THEN 'invalid_mode'
    ELSE 'accepted' END"""

# Target predicates implied by acceptance on each route. Making them explicit lets Spark prune all other grants.
_SERVABLE_BY_ROUTE = {
    "stream": "NOT is_track",
    "sample": "NOT is_track",
    "download": "uses_left > 0",
    "viral": "is_track",
}


def requested_targets(routed: DataFrame) -> DataFrame:
    """Return the ``target`` join key of each routed request, or null if it has none."""
    return routed.selectExpr(f"{_TARGET} AS target")


def with_uses_left(grants: DataFrame, balances: DataFrame) -> DataFrame:
    """Add ``uses_left`` to each grant from ``balances`` (token_id, uses_left), or null if there is no match."""
    # Most grants have no allowance, so they bypass the join to avoid skew on the null key.
    metered_grants = grants.filter("token_id IS NOT NULL").join(
        balances, "token_id", "left"
    )
    return metered_grants.unionByName(
        grants.filter("token_id IS NULL"), allowMissingColumns=True
    )


def with_authorization_outcome(routed: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each routed request's grant, media and ``outcome`` (the first failed check, or 'accepted').

    ``targets`` must include all requested rows of ``AccessRules.targets``. Checks use only logged timestamps,
    and every request is evaluated against the ``uses_left`` snapshot in ``targets``.
    """
    # Give requests without a target a unique join key to avoid skew.
    join_key = expr(f"coalesce({_TARGET}, concat(request_id, ':none'))")
    mode = expr(f"if(route = 'viral', '{VIRAL_MODE}', mode)")
    # Both sides grow with traffic. Force a sort-merge join, as highly compressed logs can look small enough to broadcast.
    resolved = routed.withColumn("target", join_key).join(
        targets.hint("merge"), "target", "left"
    )
    return resolved.withColumns({"outcome": expr(_OUTCOME), "mode": mode}).drop(
        "target", "expires_at"
    )


@dataclass(frozen=True)
class AccessRules:
    """The tables used to authorize requests: grants, download allowances and stored media."""

    grants: DataFrame
    tokens: DataFrame
    media: DataFrame

    def targets(self) -> DataFrame:
        """Build a lookup table keyed by token or promotional track reference, so requests need only one join."""
        media_columns = [
            "media_id",
            "bit_rate",
            "media_tag",
            "file_name",
            "length",
            "stored",
        ]
        media = self.media.withColumn("stored", lit(True))
        token_targets = (
            with_uses_left(self.grants, self.tokens)
            .join(media.select(*media_columns), "media_id", "left")
            .selectExpr(
                "concat(token, ':token') AS target",
                "coalesce(mode, '') AS mode",
                "false AS is_track",
                "expires_at",
                "offset_fraction",
                "token_id",
                "uses_left",
                *media_columns,
            )
        )
        track_targets = (
            media.groupBy("track_ref")
            .agg(F.min(struct(*media_columns)).alias("first_edition"))
            .selectExpr(
                "concat(track_ref, ':track') AS target",
                "true AS is_track",
                "first_edition.*",
            )
        )
        return token_targets.unionByName(track_targets, allowMissingColumns=True)

    def authorize(self, routed: DataFrame, n_buckets: int | None = None) -> DataFrame:
        """Apply ``with_authorization_outcome`` and deduplicate by ``request_id``.

        Deduplicating last leaves the rows partitioned for the join with deliveries, including when deliveries
        are stored in ``n_buckets`` buckets.
        """
        return _deduplicate_requests(
            with_authorization_outcome(routed, self.targets()), n_buckets
        )

    def accepted(
        self, routed: DataFrame, *routes: str, n_buckets: int | None = None
    ) -> DataFrame:
        """Return the accepted rows of ``authorize`` for ``routes`` (default: all), filtering out other rows early."""
        routes = routes or tuple(_SERVABLE_BY_ROUTE)
        is_servable = " OR ".join(_SERVABLE_BY_ROUTE[route] for route in routes)
        outcomes = with_authorization_outcome(
            routed.filter(col("route").isin(*routes)), self.targets()
        )
        return _deduplicate_requests(
            outcomes.filter(f"stored AND ({is_servable}) AND outcome = 'accepted'"),
            n_buckets,
        )


def _deduplicate_requests(requests: DataFrame, n_buckets: int | None) -> DataFrame:
    return (
        requests.repartition(n_buckets, "request_id") if n_buckets else requests
    ).dropDuplicates(["request_id"])


def content_length(preview_seconds: int = PREVIEW_SECONDS) -> Column:
    """Return an accepted request's content length: the preview size on the sample route, otherwise the file size."""
    return when(expr("route = 'sample'"), preview_bytes(preview_seconds)).otherwise(
        col("length")
    )


def build_delivery_manifest(
    accepted: DataFrame, preview_seconds: int = PREVIEW_SECONDS
) -> DataFrame:
    """Return response metadata per accepted request: (request_id, media_id, content_type, content_length, file_name)."""
    is_download = "route IN ('download', 'viral')"
    content_type_sql = f"""CASE WHEN route = 'stream' AND mode = 'waveform' THEN 'application/xml'
                            WHEN {is_download} AND media_tag = 'wav' THEN 'audio/x-wav' ELSE 'audio/mpeg' END"""
    return accepted.select(
        "request_id",
        "media_id",
        expr(content_type_sql).alias("content_type"),
        content_length(preview_seconds).alias("content_length"),
        expr(f"if({is_download}, file_name, NULL) AS file_name"),
    )
