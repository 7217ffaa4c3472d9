"""DuckDB SQL equivalents of the jobs in ``delivery``."""

import string


def _map_lookup_sql(map_expr: str, key_expr: str) -> str:
    def ascii_lower(expr: str) -> str:
        return (
            f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
        )

    predicate = (
        f"e.value IS NOT NULL AND {ascii_lower('e.key')} = {ascii_lower(key_expr)}"
    )
    return f"list_filter(map_entries({map_expr}), lambda e: {predicate})[1].value"


def utc_date_sql(column: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp column."""
    return f"make_timestamp(epoch_us({column}))::DATE"


_PARAMETERS = ", ".join(
    f"{_map_lookup_sql('query_params', repr(name))} AS {name}"
    for name in ("s", "d", "trid", "email", "sa")
)

ROUTED_CTES = f"""
named AS (
    SELECT DISTINCT ON (request_id) *,
           {_PARAMETERS}
    FROM media_requests
),
routed AS (
    SELECT request_id, session_id, requested_at, logged_at, trid, email,
           CASE WHEN s IS NOT NULL THEN 'stream' WHEN d IS NOT NULL THEN 'download'
                WHEN trid != '' AND email != '' THEN 'viral' WHEN sa != '' THEN 'sample' ELSE 'unrouted' END AS route,
           CASE route WHEN 'stream' THEN {_map_lookup_sql("cookies", "s")}
                      WHEN 'download' THEN replace(d, ' ', '+') WHEN 'sample' THEN replace(sa, ' ', '+') END AS token,
           {_map_lookup_sql("cookies", "'vradio'")} AS visitor_cookie,
           CASE WHEN forwarded_for != '' THEN forwarded_for ELSE coalesce(remote_addr, '') END AS address
    FROM named
)"""

AUTHORIZED_CTES = f"""{ROUTED_CTES},
granted AS (
    SELECT r.*, g.token IS NOT NULL AS has_grant, g.token_id, t.uses_left,
           coalesce(g.expires_at > r.requested_at, false) AS is_live,
           CASE WHEN route = 'viral' THEN (SELECT min(media_id) FROM media_objects WHERE track_ref = r.trid)
                ELSE g.media_id END AS media_id,
           CASE WHEN route = 'viral' THEN 'viral_download' WHEN has_grant THEN coalesce(g.mode, '') END AS mode
    FROM routed r LEFT JOIN media_grants g ON g.token = r.token LEFT JOIN media_tokens t ON t.token_id = g.token_id
),
authorized AS (
    SELECT g.*, o.bit_rate, o.media_tag, o.file_name,
           CASE WHEN route = 'sample' THEN 3750 * o.bit_rate::BIGINT ELSE o.length END AS content_length,
           coalesce(CASE route
               WHEN 'unrouted' THEN 'unrouted'
               WHEN 'stream' THEN CASE
                   WHEN token IS NULL THEN 'missing_cookie' WHEN NOT has_grant THEN 'bad_token'
                   WHEN NOT is_live THEN 'expired' WHEN o.media_id IS NULL THEN 'missing_media'
                   WHEN mode NOT IN ('sample', 'sample_link', 'release_radio', 'people_radio', 'person_radio',
                                     'artist_radio', 'feature_radio', 'decibel_radio', 'lib', 'waveform')
                       THEN 'invalid_mode' END
               WHEN 'download' THEN CASE
                   WHEN NOT has_grant THEN 'bad_token' WHEN NOT is_live THEN 'expired'
                   WHEN coalesce(uses_left, 0) <= 0 THEN 'token_rejected'
                   WHEN o.media_id IS NULL THEN 'missing_media' END
               WHEN 'viral' THEN CASE WHEN o.media_id IS NULL THEN 'missing_media' END
               WHEN 'sample' THEN CASE
                   WHEN NOT has_grant THEN 'bad_token' WHEN o.media_id IS NULL THEN 'missing_media' END
           END, 'accepted') AS outcome
    FROM granted g LEFT JOIN media_objects o ON o.media_id = g.media_id
)"""

EVENTS_CTES = rf"""{AUTHORIZED_CTES},
deliveries AS (SELECT DISTINCT * RENAME (logged_at AS delivery_logged_at) FROM media_deliveries),
served AS (FROM authorized LEFT JOIN deliveries USING (request_id) WHERE outcome = 'accepted'),
plays AS (
    SELECT *, epoch_us(ended_at) - epoch_us(started_at) AS micros FROM served
    WHERE started_at IS NOT NULL AND (route = 'sample' OR route = 'stream' AND mode != 'waveform')
),
closed AS (
    SELECT *, NOT (mode LIKE '%radio' AND micros < 30000000) AS complete FROM plays
    WHERE mode != 'sample_link' AND ended_at IS NOT NULL AND end_reason IN ('eof', 'disconnect')
),
playback AS (
    SELECT request_id, CASE mode WHEN 'sample_link' THEN mode ELSE mode || '_start' END AS event_tag,
           started_at AS event_at, media_id, mode
    FROM plays
    UNION ALL
    SELECT request_id, mode || CASE WHEN complete THEN '_complete' ELSE '_incomplete' END, ended_at, media_id, mode
    FROM closed
),
finished AS (FROM served WHERE end_reason = 'eof' AND ended_at IS NOT NULL),
redemptions AS (FROM finished WHERE route = 'download' AND mode != 'viral_download'),
downloads AS (
    SELECT request_id, mode || '_start' AS event_tag, requested_at AS event_at, media_id
    FROM served WHERE route = 'download'
    UNION ALL
    SELECT request_id, mode || '_complete', ended_at, media_id FROM redemptions
),
viral AS (
    SELECT request_id, media_id, ended_at AS downloaded_at, email, visitor_cookie,
           coalesce(visitor_cookie, md5('visitor:' || request_id)) AS visitor_id,
           CASE WHEN address = '' THEN 0
                WHEN regexp_full_match(address, '\d{{1,3}}(\.\d{{1,3}}){{3}}') AND list_max(octets) <= 255
                    THEN (octets[1] << 24) + (octets[2] << 16) + (octets[3] << 8) + octets[4] END AS ip_number
    FROM (SELECT *, [try_cast(octet AS BIGINT) FOR octet IN string_split(address, '.')] AS octets FROM finished)
    WHERE route = 'viral'
),
errors AS (
    SELECT request_id, session_id, outcome AS reason, requested_at AS error_at FROM authorized
    WHERE outcome NOT IN ('accepted', 'expired', 'token_rejected', 'unrouted')
    UNION ALL
    SELECT request_id, session_id, 'delivery_failed', coalesce(ended_at, started_at)
    FROM served WHERE end_reason = 'error'
)"""

ROUTE_REQUESTS = f"WITH {ROUTED_CTES} SELECT request_id, route, token FROM routed"

AUTHORIZE_REQUESTS = f"WITH {AUTHORIZED_CTES} SELECT request_id, route, media_id, mode, outcome FROM authorized"

DELIVERY_MANIFEST = f"""
WITH {AUTHORIZED_CTES}
SELECT request_id,
       CASE WHEN route = 'stream' AND mode = 'waveform' THEN 'application/xml'
            WHEN route IN ('download', 'viral') AND media_tag = 'wav' THEN 'audio/x-wav'
            ELSE 'audio/mpeg' END AS content_type,
       content_length, CASE WHEN route IN ('download', 'viral') THEN file_name END AS file_name
FROM authorized WHERE outcome = 'accepted'"""

PLAYBACK_EVENTS = f"WITH {EVENTS_CTES} SELECT * FROM playback"

PAYABLE_RADIO_PLAYS = f"""
WITH {EVENTS_CTES}
SELECT media_id, mode, count(*) FILTER (complete) AS payable, count(*) FILTER (NOT complete) AS unpaid
FROM closed WHERE mode LIKE '%radio' GROUP BY ALL"""

DOWNLOAD_EVENTS = f"WITH {EVENTS_CTES} SELECT * FROM downloads"

BUCKETED_DELIVERY_EVENTS = (
    f"WITH {EVENTS_CTES} SELECT * EXCLUDE (mode) FROM playback UNION ALL FROM downloads"
)

VIRAL_DOWNLOADS = f"WITH {EVENTS_CTES} SELECT * FROM viral"

REQUEST_ERRORS = f"WITH {EVENTS_CTES} SELECT * FROM errors"

DELIVERY_RATE_AUDIT = f"""
WITH {EVENTS_CTES},
paced AS (
    SELECT request_id,
           bit_rate::HUGEINT * CASE WHEN mode LIKE '%radio' THEN 5 WHEN mode = 'sample' THEN 6 ELSE 8 END AS quarters,
           paced_bytes::HUGEINT * 32000 - quarters * micros AS ahead
    FROM plays WHERE mode != 'sample_link' AND bit_rate > 0 AND ahead IS NOT NULL
)
SELECT request_id, quarters / 4 AS allowed_kbps, ahead / 4000 AS ahead_bits,
       (greatest(ahead, 0) // (quarters * 1000))::BIGINT AS ahead_ms
FROM paced"""

MEDIA_EVENT_LOG = f"""
WITH {EVENTS_CTES},
entries AS (
    SELECT 'event' AS log_name, request_id, event_tag AS entry, event_at FROM playback
    UNION ALL SELECT 'event', request_id, event_tag, event_at FROM downloads
    UNION ALL SELECT 'viral', request_id, email, downloaded_at FROM viral
    UNION ALL SELECT 'error', request_id, reason, error_at FROM errors
)
SELECT log_name, request_id, entry, session_id, media_id, event_at, {utc_date_sql("event_at")} AS event_date
FROM entries JOIN authorized USING (request_id)"""

MEDIA_EVENT_LOG_INCREMENTAL = f"""
WITH {EVENTS_CTES},
known AS (
    SELECT request_id, event_tag, event_at,
           CASE WHEN route = 'download' AND event_tag = mode || '_start' THEN logged_at
                ELSE greatest(logged_at, delivery_logged_at) END AS known_at
    FROM (SELECT * EXCLUDE (mode) FROM playback UNION ALL FROM downloads) JOIN served USING (request_id)
)
SELECT request_id, event_tag, event_at, {utc_date_sql("event_at")} AS event_date,
       CASE WHEN known_at < TIMESTAMPTZ '2024-02-26 00:00:00+00' THEN 1
            WHEN known_at < TIMESTAMPTZ '2024-03-04 00:00:00+00' THEN 2
            WHEN known_at < TIMESTAMPTZ '2024-03-11 00:00:00+00' THEN 3 ELSE 4 END AS load_run
FROM known"""

REDEEM_TOKENS = f"""
WITH {EVENTS_CTES}
SELECT t.token_id, count(r.request_id) AS redeemed,
       CASE WHEN redeemed = 0 THEN t.uses_left ELSE greatest(t.uses_left - redeemed, 0) END::INT AS uses_left
FROM media_tokens t LEFT JOIN redemptions r USING (token_id) GROUP BY t.token_id, t.uses_left"""

TOKEN_LEDGER_REPLAY = f"""
WITH RECURSIVE {EVENTS_CTES},
turns AS MATERIALIZED (
    SELECT request_id, token_id, uses_left, requested_at,
           CASE WHEN request_id IN (SELECT request_id FROM redemptions) THEN ended_at END AS spends_at,
           row_number() OVER (PARTITION BY token_id ORDER BY requested_at, request_id) AS turn
    FROM served WHERE route = 'download'
),
replay AS (
    SELECT request_id, token_id, turn, uses_left::BIGINT AS balance, [spends_at] AS spent FROM turns WHERE turn = 1
    UNION ALL
    SELECT request_id, token_id, turn, balance, CASE WHEN balance > 0 THEN list_append(spent, spends_at) ELSE spent END
    FROM (SELECT t.*, r.spent, t.uses_left - len(list_filter(r.spent, lambda x: x <= t.requested_at)) AS balance
          FROM replay r JOIN turns t ON t.token_id = r.token_id AND t.turn = r.turn + 1)
)
SELECT request_id, token_id, balance, balance > 0 AS admitted FROM replay"""

EXTRACT_PREVIEWS = """
SELECT token, media_id,
       CASE mode WHEN 'sample' THEN 0
            ELSE floor(offset_fraction::DECIMAL(38, 8) * octet_length(content)) END::BIGINT AS start_byte,
       greatest(least((bit_rate::BIGINT * 3750 + 511) // 512 * 512, octet_length(content) - start_byte), 0) AS n_bytes,
       md5(content[start_byte + 1:start_byte + n_bytes]) AS clip_md5
FROM media_grants JOIN media_objects USING (media_id)
WHERE content IS NOT NULL AND bit_rate > 0 AND (mode = 'sample' OR mode = 'sample_link' AND offset_fraction >= 0)"""


def _run_number_sql(column: str) -> str:
    cutoff_flags = (
        f"({column} >= TIMESTAMPTZ '2024-{day} 00:00:00+00')::INT"
        for day in ("02-26", "03-04", "03-11")
    )
    return f"(1 + {' + '.join(cutoff_flags)})"


PROMOTIONAL_DOWNLOAD_LOG = f"""
WITH {EVENTS_CTES}
SELECT request_id, route, f.media_id, ended_at AS downloaded_at, v.email, v.visitor_cookie, visitor_id, ip_number,
       {utc_date_sql("ended_at")} AS event_date, {_run_number_sql("greatest(logged_at, delivery_logged_at)")} AS load_run
FROM finished f LEFT JOIN viral v USING (request_id)
WHERE v.request_id IS NOT NULL OR route = 'download' AND mode = 'viral_download'"""


def incremental_logs_sql(request_run_expr: str, delivery_run_expr: str) -> str:
    """Build the query for the scheduled delivery job's logs.

    The arguments are SQL expressions for the run numbers that first load a request and its delivery.
    """
    return f"""
WITH {EVENTS_CTES},
seen AS (
    SELECT request_id, route, mode, outcome,
           {request_run_expr} AS asked_run, greatest(asked_run, {delivery_run_expr}) AS paired_run
    FROM authorized LEFT JOIN deliveries USING (request_id)
),
balances AS (
    SELECT request_id, 'event' AS log_name, r.mode || '_complete' AS entry,
           greatest(uses_left - count(*) OVER (PARTITION BY token_id ORDER BY paired_run), 0)::INT AS uses_left
    FROM redemptions r JOIN seen USING (request_id)
)
SELECT e.*,
       CASE WHEN outcome != 'accepted' OR route = 'download' AND entry = mode || '_start' THEN asked_run
            ELSE paired_run END AS load_run,
       uses_left
FROM ({MEDIA_EVENT_LOG}) e JOIN seen USING (request_id) LEFT JOIN balances USING (log_name, request_id, entry)"""


def weekly_downloads_sql(balance_overrides: dict[int, str]) -> str:
    """Build the query that authorizes downloads over four weekly runs.

    ``balance_overrides`` maps a run number to a SQL expression that replaces ``uses_left`` before that run.
    """
    run_ctes = "".join(f""",
seen_{run} AS MATERIALIZED (SELECT token_id, {balance_overrides.get(run, "uses_left")} AS uses FROM left_{run - 1}),
judged_{run} AS MATERIALIZED (
    SELECT a.*, uses AS uses_seen,
           CASE WHEN NOT has_grant THEN 'bad_token' WHEN NOT is_live THEN 'expired'
                WHEN coalesce(uses, 0) <= 0 THEN 'token_rejected' WHEN is_stored THEN 'accepted'
                ELSE 'missing_media' END AS outcome
    FROM asked a LEFT JOIN seen_{run} USING (token_id) WHERE load_run = {run}
    {f"UNION ALL FROM judged_{run - 1}" if run > 1 else ""}
),
left_{run} AS MATERIALIZED (
    SELECT token_id, CASE WHEN uses > 0 THEN greatest(uses - count(request_id), 0) ELSE uses END::INT AS uses_left
    FROM seen_{run} LEFT JOIN (FROM judged_{run} WHERE outcome = 'accepted' AND ended_run = {run}) USING (token_id)
    GROUP BY token_id, uses
)""" for run in range(1, 5))
    return f"""
WITH {EVENTS_CTES}, left_0 AS (FROM media_tokens),
asked AS MATERIALIZED (
    SELECT request_id, token_id, has_grant, is_live, media_id IN (SELECT media_id FROM media_objects) AS is_stored,
           {_run_number_sql("logged_at")} AS load_run,
           CASE WHEN end_reason = 'eof' AND ended_at IS NOT NULL AND mode != 'viral_download'
                THEN {_run_number_sql("greatest(logged_at, delivery_logged_at)")} END AS ended_run
    FROM granted LEFT JOIN deliveries USING (request_id) WHERE route = 'download'
){run_ctes}
SELECT request_id, load_run, token_id, uses_seen, outcome,
       CASE outcome WHEN 'accepted' THEN ended_run END AS redeemed_run, uses_left
FROM judged_4 LEFT JOIN left_4 USING (token_id)"""


def _track_totals_sql(
    name: str,
    rate_quarters: tuple[int, int, int],
    preview_seconds: int,
    buffer_bytes: int,
) -> str:
    radio_quarters, sample_quarters, library_quarters = rate_quarters
    return f"""(
WITH {EVENTS_CTES},
declared AS (
    SELECT media_id, count(*) AS n,
           sum(CASE route WHEN 'sample' THEN bit_rate::BIGINT * 125 * {preview_seconds} ELSE content_length END) AS total
    FROM served GROUP BY ALL
),
clipped AS (
    SELECT media_id, count(*) AS n,
           sum(greatest(least((bit_rate::BIGINT * 125 * {preview_seconds} + {buffer_bytes - 1}) // {buffer_bytes} * {buffer_bytes},
                              octet_length(content) - start_byte), 0)) AS total
    FROM ({EXTRACT_PREVIEWS}) JOIN media_objects USING (media_id) GROUP BY ALL
),
paced AS (
    SELECT media_id, bit_rate::HUGEINT * CASE WHEN mode LIKE '%radio' THEN {radio_quarters}
                                              WHEN mode = 'sample' THEN {sample_quarters} ELSE {library_quarters} END AS rate,
           paced_bytes::HUGEINT * 32000 - rate * micros AS ahead
    FROM plays WHERE mode != 'sample_link' AND bit_rate > 0 AND ahead > 0
),
early AS (SELECT media_id, count(*) AS n, sum(ahead // (rate * 1000)) AS total FROM paced GROUP BY ALL)
SELECT '{name}' AS settings, media_id, coalesce(d.n, 0) AS n_accepted, coalesce(d.total, 0)::BIGINT AS declared_bytes,
       coalesce(c.n, 0) AS n_clips, coalesce(c.total, 0)::BIGINT AS clip_bytes,
       coalesce(e.n, 0) AS n_ahead, coalesce(e.total, 0)::BIGINT AS total_ahead_ms
FROM media_objects LEFT JOIN declared d USING (media_id) LEFT JOIN clipped c USING (media_id)
LEFT JOIN early e USING (media_id))"""


COMPARE_DELIVERY_SETTINGS = f"""
{_track_totals_sql("standard", (5, 6, 8), 30, 512)} UNION ALL {_track_totals_sql("lean", (4, 5, 7), 20, 1024)}"""
