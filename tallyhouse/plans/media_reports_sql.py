"""DuckDB reference queries for ``media_reports``, including exact values for its sketch-based estimates."""

from tallyhouse.plans.delivery_sql import AUTHORIZED_CTES, EVENTS_CTES, utc_date_sql

REQUEST_OUTCOME_REPORT = f"""
WITH {AUTHORIZED_CTES}
SELECT coalesce(d, 'all') AS day, coalesce(r, 'all') AS route, coalesce(o, 'all') AS outcome, count(*) AS n_requests,
       count(DISTINCT session_id) AS n_sessions, coalesce(sum(n_bytes), 0)::BIGINT AS declared_bytes
FROM (SELECT {utc_date_sql("requested_at")}::VARCHAR AS d, route AS r, outcome AS o, session_id,
             CASE outcome WHEN 'accepted' THEN content_length END AS n_bytes FROM authorized)
GROUP BY CUBE (d, r, o) HAVING count(*) > 0"""

LOG_RECONCILIATION = f"""
WITH {EVENTS_CTES},
found AS (
    SELECT request_id, 'no_delivery' AS finding FROM served WHERE started_at IS NULL
    UNION ALL SELECT request_id, 'unknown_request' FROM deliveries ANTI JOIN authorized USING (request_id)
    UNION ALL SELECT request_id, 'refused_but_delivered' FROM deliveries JOIN authorized USING (request_id)
              WHERE outcome != 'accepted'
    UNION ALL SELECT request_id, 'never_closed' FROM deliveries WHERE ended_at IS NULL
    UNION ALL SELECT request_id, 'ends_before_start' FROM deliveries WHERE ended_at < started_at
    UNION ALL SELECT request_id, 'starts_before_request' FROM deliveries JOIN authorized USING (request_id)
              WHERE started_at < requested_at
)
SELECT request_id, finding, outcome FROM found LEFT JOIN authorized USING (request_id)"""

SHARED_GRANT_AUDIT = f"""
WITH {AUTHORIZED_CTES}
SELECT token, count(DISTINCT session_id) AS n_sessions, count(*) AS n_requests,
       count(*) FILTER (outcome = 'accepted') AS n_accepted, count(DISTINCT nullif(address, '')) AS n_addresses,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM authorized WHERE has_grant AND route IN ('stream', 'download') GROUP BY token HAVING n_sessions > 1"""

PEAK_CONCURRENT_DELIVERIES = f"""
WITH {EVENTS_CTES},
clipped AS (
    SELECT hour, greatest(epoch_us(started_at), hour) AS opens, epoch_us(ended_at) AS closes
    FROM (SELECT *, epoch_us(started_at) // 3600000000 * 3600000000 AS first_hour,
                 unnest(range(first_hour, epoch_us(ended_at), 3600000000)) AS hour
          FROM served WHERE ended_at > started_at)
),
levels AS (
    SELECT a.hour, a.opens, count(*) AS n_open
    FROM (SELECT DISTINCT hour, opens FROM clipped) a JOIN clipped b ON a.hour = b.hour
    WHERE b.opens <= a.opens AND a.opens < b.closes GROUP BY ALL
)
SELECT make_timestamptz(hour) AS hour_start, n_deliveries, max(n_open) AS peak,
       make_timestamptz(first(opens ORDER BY n_open DESC, opens)) AS peak_at
FROM levels JOIN (SELECT hour, count(*) AS n_deliveries FROM clipped GROUP BY hour) USING (hour)
GROUP BY hour, n_deliveries"""

MEDIA_CATALOG_AUDIT = """
WITH audio AS (FROM media_objects WHERE media_tag IS DISTINCT FROM 'xml'),
found AS (
    SELECT media_id, 'missing_media' AS finding FROM media_grants ANTI JOIN media_objects USING (media_id)
    WHERE media_id IS NOT NULL
    UNION SELECT media_id, 'no_content' FROM media_objects WHERE content IS NULL OR content = ''
    UNION SELECT media_id, 'length_mismatch' FROM media_objects
          WHERE content IS NOT NULL AND length IS DISTINCT FROM octet_length(content)
    UNION SELECT media_id, 'bad_bit_rate' FROM audio WHERE bit_rate IS NULL OR bit_rate < 1
    UNION SELECT media_id, 'shorter_than_preview' FROM audio
          WHERE octet_length(content) BETWEEN 1 AND bit_rate::BIGINT * 3750 - 1
)
SELECT media_id, finding, count(token) AS n_grants FROM found LEFT JOIN media_grants USING (media_id) GROUP BY ALL"""

TOP_TRACKS_DAILY = f"""
WITH {EVENTS_CTES},
tracks AS (
    SELECT {utc_date_sql("ended_at")} AS day, media_id, file_name,
           count(*) AS n_plays, count(DISTINCT session_id) AS n_sessions
    FROM closed WHERE complete AND (mode = 'lib' OR mode LIKE '%radio') GROUP BY ALL
)
SELECT day, media_id, row_number() OVER (PARTITION BY day ORDER BY n_plays DESC, media_id)::INT AS rank,
       file_name, n_plays, n_sessions
FROM tracks QUALIFY rank <= 10"""

PREVIEW_TO_DOWNLOAD = f"""
WITH {EVENTS_CTES},
previews AS (FROM playback JOIN routed USING (request_id) WHERE event_tag IN ('sample_link', 'sample_start'))
SELECT d.request_id, d.media_id, p.request_id AS preview_request_id,
       epoch_us(d.requested_at) - epoch_us(p.event_at) AS lag_micros
FROM redemptions d LEFT JOIN previews p ON p.session_id = d.session_id AND p.media_id = d.media_id
    AND epoch_us(d.requested_at) - epoch_us(p.event_at) BETWEEN 0 AND 86400000000
QUALIFY row_number() OVER (PARTITION BY d.request_id ORDER BY p.event_at DESC, p.request_id DESC) = 1"""

_CONTACTS_CTES = f"{EVENTS_CTES}, contacts AS (SELECT *, nullif(trim(lower(email), ' '), '') AS contact FROM viral)"

VIRAL_CAMPAIGN_REPORT = f"""
WITH {_CONTACTS_CTES}
SELECT media_id, count(*) AS n_downloads, count(DISTINCT contact) AS n_contacts,
       count(contact) FILTER (turn = 1) AS n_won, count(*) - count(visitor_cookie) AS n_new_visitors,
       count(DISTINCT ip_number) FILTER (ip_number != 0) AS n_addresses
FROM (SELECT *, row_number() OVER (PARTITION BY contact ORDER BY downloaded_at, request_id) AS turn FROM contacts)
GROUP BY media_id"""

VIRAL_VISITOR_CLUSTERS = f"""
WITH RECURSIVE {_CONTACTS_CTES},
traits AS MATERIALIZED (
    SELECT request_id::VARCHAR AS a, unnest(['email ' || contact, 'cookie ' || nullif(visitor_cookie, '')]) AS b
    FROM contacts
),
steps AS MATERIALIZED (SELECT a, b FROM traits WHERE b IS NOT NULL UNION ALL SELECT b, a FROM traits),
linked AS (
    SELECT request_id, request_id::VARCHAR AS a FROM viral UNION SELECT request_id, b FROM linked JOIN steps USING (a)
)
SELECT request_id, min(try_cast(a AS BIGINT)) AS cluster_id, count(try_cast(a AS BIGINT)) AS cluster_size
FROM linked GROUP BY request_id"""

EXACT_ADDRESS_COUNTS = "SELECT remote_addr, count(*) FROM media_requests WHERE remote_addr != '' GROUP BY ALL"

EXACT_TRACK_LISTENERS = f"""
WITH {EVENTS_CTES}
SELECT media_id, date_trunc('week', {utc_date_sql("started_at")})::DATE, count(*), count(DISTINCT session_id)
FROM plays WHERE session_id IS NOT NULL GROUP BY ALL"""

EXACT_AUDIENCES = f"""
WITH {EVENTS_CTES} SELECT mode, list(DISTINCT session_id) FROM plays WHERE session_id IS NOT NULL GROUP BY mode"""

EXACT_DURATIONS = f"WITH {EVENTS_CTES} SELECT mode, list(micros / 1e6) FROM closed WHERE micros >= 0 GROUP BY mode"

BYTES_SERVED_DAILY = f"""
WITH {EVENTS_CTES},
sized AS (
    SELECT s.*, request_id IN (SELECT request_id FROM playback) AS is_audio, octet_length(content) AS size,
           CASE s.mode WHEN 'sample_link' THEN offset_fraction::DECIMAL(38, 8) ELSE 0 END AS fraction,
           least((s.bit_rate::BIGINT * 3750 + 511) // 512 * 512, size - floor(fraction * size)::BIGINT) AS burst
    FROM served s JOIN media_objects o ON o.media_id = s.media_id LEFT JOIN media_grants g ON g.token = s.token
    WHERE started_at IS NOT NULL
)
SELECT {utc_date_sql("started_at")} AS day, route, mode, count(*) AS n_transfers,
       coalesce(sum(burst) FILTER (is_audio AND burst > 0 AND bit_rate > 0 AND size > 0 AND fraction >= 0), 0)::BIGINT
           AS burst_bytes,
       coalesce(sum(sized.paced_bytes) FILTER (is_audio AND mode != 'sample_link'), 0)::BIGINT AS paced_bytes,
       coalesce(sum(size) FILTER (NOT is_audio AND end_reason = 'eof'), 0)::BIGINT AS file_bytes,
       count(*) FILTER (NOT is_audio AND end_reason IS DISTINCT FROM 'eof') AS n_partial_files
FROM sized GROUP BY ALL"""
