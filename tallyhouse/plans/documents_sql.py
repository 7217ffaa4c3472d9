"""DuckDB SQL equivalents of the jobs in ``documents``."""

from tallyhouse.functions.text import STOP_WORDS
from tallyhouse.plans.trees_sql import REACHED


def tokenize_sql(column: str) -> str:
    """Return SQL that tokenizes text into a list of terms. DuckDB also strips accents from non-Latin scripts."""
    return rf"""list_transform(
        list_filter(regexp_extract_all(strip_accents(lower({column})), '[\pL\pN]+'),
                    lambda w: w NOT IN {tuple(STOP_WORDS)}),
        lambda w: CASE WHEN length(w) <= 3 THEN w
                       WHEN regexp_matches(w, '[^ae]ies$') THEN w[:-4] || 'y'
                       WHEN regexp_matches(w, '[^us]s$') THEN w[:-2] ELSE w END)"""


VALID_QUEUE_CTE = """
valid AS (
    SELECT DISTINCT * FROM description_queue
    WHERE code_id IN (SELECT code_id FROM code_master) AND coalesce(length(description), 0) <= 8000
)"""


def append_descriptions_cte(
    documents_table: str, descriptions_table: str, cte_name: str
) -> str:
    """Build the CTE ``cte_name``, which appends the text in ``descriptions_table`` to each matching document."""
    return f"""
{cte_name} AS (
    SELECT d.code_id,
           CASE WHEN count(r.id) = 0 THEN d.description
                ELSE concat(d.description, string_agg(' ' || r.description, '' ORDER BY r.id)) END AS description,
           count(r.id) AS n_rows
    FROM {documents_table} d LEFT JOIN {descriptions_table} r USING (code_id) GROUP BY d.code_id, d.description
)"""


REFRESHED_CTES = f"{VALID_QUEUE_CTE}, {append_descriptions_cte('code_documents', 'valid', 'refreshed')}"

SEEDED_CTES = f"""{REACHED},
seeded AS (
    SELECT code_id, description,
           CASE WHEN code_id IN (SELECT code_id FROM code_documents) THEN 'updated' ELSE 'inserted' END AS action
    FROM reached WHERE is_taxable
    UNION ALL
    SELECT code_id, description, 'kept' FROM code_documents
    WHERE code_id NOT IN (SELECT code_id FROM reached WHERE is_taxable)
)"""

_ESCAPED_CTES = f"""{VALID_QUEUE_CTE},
escaped AS (
    SELECT id, code_id, ' ' || replace(replace(replace(description, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') AS piece
    FROM valid
)"""

SEED_CODE_DOCUMENTS = f"WITH RECURSIVE {SEEDED_CTES} SELECT * FROM seeded"

WEEKLY_DESCRIPTION_REFRESH = f"WITH {REFRESHED_CTES} SELECT * FROM refreshed"

REBUILD_DOCUMENTS_FROM_HISTORY = f"""
WITH RECURSIVE {REACHED}, {append_descriptions_cte("(FROM reached WHERE is_taxable)", "description_history", "rebuilt")}
SELECT * FROM rebuilt"""

MERGE_TAXABLE = f"""
WITH RECURSIVE {SEEDED_CTES}
FROM seeded s WHERE NOT EXISTS (
    FROM code_documents d WHERE d.code_id = s.code_id AND d.description IS NOT DISTINCT FROM s.description)"""

APPEND_DESCRIPTIONS = f"WITH {REFRESHED_CTES} SELECT * FROM refreshed WHERE n_rows > 0"

APPEND_WITH_IDENTITY = f"""
WITH {VALID_QUEUE_CTE}
SELECT (SELECT coalesce(max(id), 0) FROM description_history) + row_number() OVER (ORDER BY v.id) AS id,
       code_id, description, v.id AS queue_id
FROM valid v"""

ARCHIVE_BATCH = f"""
SELECT *, false AS is_new FROM description_history
UNION ALL
SELECT id, code_id, description, true FROM ({APPEND_WITH_IDENTITY})"""

PENDING_BATCH = """
SELECT DISTINCT *,
       CASE WHEN code_id IS NULL THEN 'null_code'
            WHEN code_id NOT IN (SELECT code_id FROM code_master) THEN 'unknown_code'
            WHEN length(description) > 8000 THEN 'too_long' ELSE 'valid' END AS status
FROM description_queue"""

CONCAT_DESCRIPTIONS = f"""
WITH {VALID_QUEUE_CTE}
SELECT code_id, count(*) AS n_rows, coalesce(string_agg(' ' || description, '' ORDER BY id), '') AS batch_text
FROM valid GROUP BY code_id"""

CONCAT_DESCRIPTIONS_ESCAPED = f"""
WITH {_ESCAPED_CTES}
SELECT code_id, count(*) AS n_rows, coalesce(string_agg(piece, '' ORDER BY id), '') AS batch_text
FROM escaped GROUP BY code_id"""

CONCAT_DESCRIPTIONS_GLOBAL = f"""
WITH {_ESCAPED_CTES}
SELECT code_id, coalesce(length(description), 0) AS old_length,
       (old_length + coalesce(sum(length(piece)), 0))::BIGINT AS own_length,
       (old_length + (SELECT coalesce(sum(length(piece)), 0) FROM escaped))::BIGINT AS global_length
FROM code_documents JOIN escaped USING (code_id) GROUP BY code_id, description"""

CONFLICTING_DESCRIPTIONS = rf"""
WITH RECURSIVE {REACHED},
filed AS (
    SELECT trim(regexp_replace(lower(h.description), '[ \t\n\r]+', ' ', 'g'), ' ') AS wording,
           code_id, path, count(*) AS n
    FROM description_history h JOIN reached USING (code_id) GROUP BY ALL
),
conflicts AS (
    SELECT wording, sum(n)::BIGINT AS n_rows, count(*) AS n_codes,
           first(code_id ORDER BY n DESC, code_id) AS top_code_id
    FROM filed WHERE wording != '' GROUP BY wording HAVING count(*) > 1
),
above AS (
    SELECT wording, code_id, count(*) AS n_codes FROM (SELECT wording, unnest(path) AS code_id FROM filed) GROUP BY ALL
)
SELECT wording, n_rows, n_codes, top_code_id, arg_max(code_id, level) AS common_code_id
FROM conflicts LEFT JOIN (FROM above JOIN reached USING (code_id)) USING (wording, n_codes) GROUP BY ALL"""

DOCUMENT_COVERAGE_AUDIT = f"""
WITH {VALID_QUEUE_CTE},
found AS (
    SELECT code_id, 'missing_document' AS finding
    FROM code_master ANTI JOIN code_documents USING (code_id) WHERE is_taxable
    UNION SELECT code_id, 'stale_document'
    FROM code_documents ANTI JOIN (FROM code_master WHERE is_taxable) USING (code_id)
    UNION SELECT code_id, 'blank_document' FROM code_documents WHERE coalesce(len({tokenize_sql("description")}), 0) = 0
    UNION SELECT code_id, 'lost_text' FROM valid ANTI JOIN code_documents USING (code_id) WHERE description IS NOT NULL
)
SELECT code_id, finding, count(description) AS n_queued FROM found LEFT JOIN valid USING (code_id) GROUP BY ALL"""

DESCRIPTION_FINDABILITY = f"""
WITH {VALID_QUEUE_CTE},
compared AS (
    SELECT code_id, {tokenize_sql("v.description")} AS asked, held
    FROM valid v
    JOIN (SELECT code_id, coalesce({tokenize_sql("description")}, []) AS held FROM code_documents) USING (code_id)
)
SELECT code_id, count(*) AS n_rows, count(*) FILTER (list_has_any(held, asked)) AS n_found,
       count(*) FILTER (list_has_all(held, asked)) AS n_covered,
       len(list_distinct(flatten(list(list_filter(asked, lambda t: NOT list_contains(held, t)))))) AS n_new_terms
FROM compared WHERE len(asked) > 0 GROUP BY code_id"""
