"""DuckDB reference queries for ``quality``."""

DUPLICATE_KEYS = """
WITH landed AS (
    SELECT 'description_queue' AS table_name, id AS key_value, t::VARCHAR AS version FROM description_queue t
    UNION ALL SELECT 'subscription_users', user_id, t::VARCHAR FROM subscription_users t
    UNION ALL SELECT 'media_requests', request_id, t::VARCHAR FROM media_requests t
    UNION ALL SELECT 'media_deliveries', request_id, t::VARCHAR FROM media_deliveries t
)
SELECT table_name, key_value, count(*) AS n_rows, count(DISTINCT version) AS n_versions
FROM landed GROUP BY ALL HAVING count(*) > 1"""

ORPHAN_ROWS = """
FROM (
    SELECT 'description_queue' AS table_name, id AS row_id, code_id FROM description_queue
    UNION SELECT 'description_history', id, code_id FROM description_history
    UNION SELECT 'code_documents', code_id, code_id FROM code_documents
) WHERE code_id IS NOT NULL AND code_id NOT IN (SELECT code_id FROM code_master)"""

COLUMN_VIOLATIONS = """
WITH checked AS (
    SELECT 'description_queue' AS table_name, * FROM description_queue
    UNION SELECT 'description_history', * FROM description_history
)
SELECT table_name, id, 'code_id' AS column_name, 'not_null' AS rule, NULL::BIGINT AS actual_length
FROM checked WHERE code_id IS NULL
UNION ALL
SELECT table_name, id, 'description', 'max_length', length(description) FROM checked WHERE length(description) > 8000"""
