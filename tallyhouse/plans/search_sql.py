"""DuckDB reference queries for ``search``. They always rebuild the index and score every match."""

from tallyhouse.plans.documents_sql import (
    REFRESHED_CTES,
    SEEDED_CTES,
    VALID_QUEUE_CTE,
    append_descriptions_cte,
    tokenize_sql,
)
from tallyhouse.plans.trees_sql import REACHED


def postings_sql(documents: str) -> str:
    """Build the postings query for a (code_id, description) table."""
    return f"""
SELECT term, code_id, count(*) AS tf, (sum(count(*)) OVER (PARTITION BY code_id))::BIGINT AS doc_len
FROM (SELECT code_id, unnest({tokenize_sql("description")}) AS term FROM {documents}) GROUP BY term, code_id"""


def document_changes_sql(snapshots: list[str]) -> str:
    """Build the change log query for successive (code_id, description) snapshot tables, one per run."""
    selects = (
        f"SELECT {run} AS run, code_id, description FROM {table}"
        for run, table in enumerate(snapshots, 1)
    )
    return f"""
WITH editions AS (SELECT *, coalesce({tokenize_sql("description")}, []) AS terms FROM ({" UNION ALL ".join(selects)})),
earlier AS (SELECT * REPLACE (run + 1 AS run) FROM editions WHERE run < {len(snapshots)})
SELECT run, code_id,
       CASE WHEN e.terms IS NULL THEN 'inserted' WHEN n.terms IS NULL THEN 'deleted' ELSE 'changed' END AS change,
       len(list_distinct(list_concat(e.terms, n.terms))) - len(list_distinct(coalesce(e.terms, []))) AS n_added,
       len(list_distinct(list_concat(e.terms, n.terms))) - len(list_distinct(coalesce(n.terms, []))) AS n_removed,
       coalesce(len(n.terms), 0) AS doc_len
FROM earlier e FULL JOIN editions n USING (run, code_id)
WHERE change != 'changed' OR e.description IS DISTINCT FROM n.description"""


def _matches_sql(documents: str, queries: str = "search_queries") -> str:
    return f"""(
WITH postings AS ({postings_sql(documents)}),
corpus AS (SELECT count(DISTINCT code_id) AS n, sum(tf) / count(DISTINCT code_id) AS avg_len FROM postings),
weights AS (
    SELECT term, code_id, count(*) OVER (PARTITION BY term) AS df,
           ln(1 + ((SELECT n FROM corpus) - df + 0.5) / (df + 0.5)) * 2.2 * tf
               / (tf + 1.2 * (0.25 + 0.75 * doc_len / (SELECT avg_len FROM corpus))) AS weight
    FROM postings
),
asked AS (SELECT DISTINCT query_id, unnest({tokenize_sql("query_text")}) AS term FROM {queries})
SELECT query_id, code_id, sum(weight::DECIMAL(18, 6))::DOUBLE AS score,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, code_id)::INT AS rank
FROM asked JOIN weights USING (term) GROUP BY query_id, code_id)"""


def _allowed_matches_sql(documents: str) -> str:
    return f"""(
SELECT query_id, code_id, rank, score, m.system_id, coalesce(top_n, 2) AS top_n
FROM {_matches_sql(documents)} JOIN search_queries q USING (query_id) JOIN code_master m USING (code_id)
WHERE q.system_id IS NULL OR q.system_id = m.system_id)"""


DOCUMENT_TERMS = (
    f"SELECT code_id, unnest({tokenize_sql('description')}) AS term FROM code_documents"
)

BUILD_TEXT_INDEX = postings_sql("code_documents")

TERM_STATISTICS = f"""
WITH postings AS ({BUILD_TEXT_INDEX})
SELECT term, count(*) AS df, sum(tf)::BIGINT AS total_tf, max(tf) AS max_tf,
       ln(1 + ((SELECT count(DISTINCT code_id) FROM postings) - df + 0.5) / (df + 0.5)) AS idf
FROM postings GROUP BY term"""

SEARCH_CODES = f"""
SELECT query_id, code_id, rank, score, description, system_id
FROM {_allowed_matches_sql("code_documents")} JOIN code_documents USING (code_id) WHERE rank <= top_n"""

TAXONOMY_SEARCH_END_TO_END = f"""
WITH RECURSIVE {SEEDED_CTES}, {VALID_QUEUE_CTE}, {append_descriptions_cte("seeded", "valid", "grown")}
SELECT query_id, code_id, rank, score, system_id, length(description) AS n_chars
FROM {_allowed_matches_sql("grown")} JOIN grown USING (code_id) WHERE rank <= top_n"""

_CORPUS = "(SELECT doc_id AS code_id, text AS description FROM documents)"
_PASSAGES = "(SELECT item_id AS query_id, text AS query_text FROM benchmark)"
FREETEXT_TOP_N = f"""
SELECT query_id AS item_id, code_id AS doc_id, rank, score FROM {_matches_sql(_CORPUS, _PASSAGES)} WHERE rank <= 10"""

_QUEUED_QUERIES = (
    "(SELECT id AS query_id, description AS query_text FROM description_queue)"
)
MATCH_DESCRIPTIONS = f"""
SELECT query_id AS id, rank, code_id, score FROM {_matches_sql("code_documents", _QUEUED_QUERIES)} WHERE rank <= 2"""

SEARCH_WITHIN_SYSTEM = f"""
SELECT query_id, code_id, place AS rank, score, rank > top_n AS recovered
FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY rank)::INT AS place
      FROM {_allowed_matches_sql("code_documents")})
WHERE place <= top_n"""

SEARCH_RANK_SHIFT = f"""
WITH {REFRESHED_CTES},
earlier AS (
    SELECT query_id, code_id, rank AS old_rank
    FROM {_matches_sql("code_documents")} JOIN search_queries USING (query_id) WHERE rank <= coalesce(top_n, 2)
),
later AS (
    SELECT query_id, code_id, rank AS new_rank
    FROM {_matches_sql("refreshed")} JOIN search_queries USING (query_id) WHERE rank <= coalesce(top_n, 2)
)
SELECT query_id, code_id, old_rank, new_rank,
       CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
            ELSE ['up', 'same', 'down'][2 + sign(new_rank - old_rank)] END AS shift
FROM earlier FULL JOIN later USING (query_id, code_id)"""

SEARCH_BRANCH_FACETS = f"""
WITH RECURSIVE {REACHED},
trees AS (
    SELECT query_id, root_id, count(*) AS n_matches, arg_min(code_id, rank) AS best_code_id, max(score) AS best_score
    FROM {_allowed_matches_sql("code_documents")} JOIN reached USING (code_id) GROUP BY ALL
)
SELECT query_id, root_id, row_number() OVER (PARTITION BY query_id ORDER BY n_matches DESC, root_id)::INT AS rank,
       n_matches, best_code_id, best_score
FROM trees QUALIFY rank <= 5"""

# DuckDB computes edit distance in bytes, so first map the characters in each pair of terms to single bytes.
SEARCH_UNKNOWN_TERMS = f"""
WITH vocabulary AS (SELECT term AS suggestion, count(*) AS df FROM ({BUILD_TEXT_INDEX}) GROUP BY term),
asked AS (SELECT DISTINCT query_id, unnest({tokenize_sql("query_text")}) AS term FROM search_queries),
missing AS (FROM asked WHERE term NOT IN (SELECT suggestion FROM vocabulary)),
pairs AS (
    SELECT term, suggestion, df,
           CASE WHEN strlen(term || suggestion) = length(term || suggestion) THEN levenshtein(term, suggestion)
           ELSE levenshtein(
               array_to_string([chr(instr(term || suggestion, c)::INT) FOR c IN string_split(term, '')], ''),
               array_to_string([chr(instr(term || suggestion, c)::INT) FOR c IN string_split(suggestion, '')], '')
           ) END::INT AS distance
    FROM (SELECT DISTINCT term FROM missing) JOIN vocabulary ON abs(length(term) - length(suggestion)) <= 2
),
closest AS (
    FROM pairs WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY distance, df DESC, suggestion) = 1
)
SELECT query_id, term, suggestion, distance, df FROM missing LEFT JOIN closest USING (term)"""

REFRESH_TEXT_INDEX = f"""
WITH {REFRESHED_CTES},
current AS (
    SELECT code_id, description FROM refreshed SEMI JOIN code_master USING (code_id)
    UNION ALL
    SELECT code_id, description FROM code_master ANTI JOIN code_documents USING (code_id) WHERE is_taxable
)
SELECT *, code_id IN (SELECT code_id FROM (FROM current EXCEPT FROM code_documents)) AS reindexed
FROM ({postings_sql("current")})"""

EVALUATE_SEARCH_QUALITY = f"""
WITH RECURSIVE {REACHED}, {VALID_QUEUE_CTE}, official AS (FROM reached WHERE is_taxable),
{append_descriptions_cte("official", "description_history", "enriched")},
searches AS (SELECT id AS query_id, code_id, description AS query_text FROM valid SEMI JOIN official USING (code_id)),
kinds AS (
    SELECT query_id, code_id, bool_or(term NOT IN (SELECT term FROM ({postings_sql("official")}))) AS has_unofficial_term
    FROM (SELECT query_id, code_id, unnest({tokenize_sql("query_text")}) AS term FROM searches) GROUP BY query_id, code_id
),
ranks AS (
    SELECT 'official' AS corpus, * FROM kinds LEFT JOIN {_matches_sql("official", "searches")} USING (query_id, code_id)
    UNION ALL
    SELECT 'enriched', * FROM kinds LEFT JOIN {_matches_sql("enriched", "searches")} USING (query_id, code_id)
)
SELECT corpus, has_unofficial_term, count(*) AS n_searches, count(*) FILTER (rank = 1) AS n_top1,
       count(*) FILTER (rank <= 2) AS n_top2, count(*) FILTER (rank <= 10) AS n_top10,
       avg(CASE WHEN rank <= 10 THEN 1 / rank ELSE 0 END) AS mrr
FROM ranks GROUP BY ALL"""
