"""DuckDB reference queries that compute the expected corpus report results by enumerating every word n-gram."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS content
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hit_words AS (
    SELECT docs.id, items.id::VARCHAR AS item, unnest(range(docs.start, docs.start + docs.width)) AS word
    FROM windows docs JOIN windows items USING (content)
    WHERE items.is_item AND NOT docs.is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
"""

REPEATED_SUBSTRINGS = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS content
    FROM words
), repeats AS (
    SELECT *, place + 20 <= n_words AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS repeated
    FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
), counts AS (
    SELECT lang, phrase, count(*) AS f
    FROM (
        SELECT lang, unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)])
            AS phrase
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS width FROM pieces)
    )
    GROUP BY lang, phrase
), candidates AS (
    SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE f >= 30 AND len(words) > 1
), inner_phrases AS (
    SELECT lang, f, array_to_string(words[low:high], ' ') AS phrase
    FROM (SELECT *, unnest(range(low + 1, len(words) + 1)) AS high
          FROM (SELECT *, unnest(range(1, len(words))) AS low FROM candidates))
    WHERE high - low + 1 < len(words)
), weakest AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, tail.f AS r, (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts tail ON tail.lang = c.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest w JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
WHERE NOT EXISTS (FROM inner_phrases i WHERE i.lang = w.lang AND i.phrase = w.phrase AND 100 * i.f >= 80 * a)
QUALIFY rank <= 2000
"""
