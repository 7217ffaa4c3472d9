"""DuckDB SQL equivalents of the ``trees`` jobs, using recursive CTEs that traverse one level at a time."""

REACHED = """
marker AS (SELECT min(parent_id) AS id FROM code_master),
reached AS (
    SELECT code_id, code_id AS root_id, parent_id AS root_parent_id, 0 AS level, is_taxable,
           '' AS description, [code_id] AS path
    FROM code_master WHERE parent_id = (SELECT id FROM marker)
    UNION ALL
    SELECT m.code_id, r.root_id, r.root_parent_id, r.level + 1, m.is_taxable,
           r.description || ' ' || m.description, list_append(r.path, m.code_id)
    FROM reached r JOIN code_master m ON m.parent_id = r.code_id AND m.parent_id != (SELECT id FROM marker)
)"""


def closure_cte(edge_table: str, cte_name: str) -> str:
    """Build a recursive CTE named ``cte_name`` that computes the transitive closure of ``edge_table``."""
    return f"""
{cte_name} AS (
    SELECT parent_id AS ancestor, code_id AS descendant, 0 AS depth, [parent_id] AS listed FROM {edge_table}
    UNION ALL
    SELECT l.parent_id, c.descendant, c.depth + 1, list_append(c.listed, l.parent_id)
    FROM {cte_name} c JOIN {edge_table} l ON l.code_id = c.ancestor
    WHERE l.parent_id IS NULL OR NOT list_contains(c.listed, l.parent_id)
)"""


_CLOSURE = closure_cte("code_master", "closure")

HIERARCHY_ROOTS = "SELECT * FROM code_master WHERE parent_id = (SELECT min(parent_id) FROM code_master)"

HIERARCHY_CLOSURE = (
    f"WITH RECURSIVE {_CLOSURE} SELECT ancestor, descendant, depth FROM closure"
)

CLOSURE_COUNT = f"""
WITH RECURSIVE {_CLOSURE}
SELECT depth, count(*) AS n_pairs, (SELECT count(*) FROM closure) AS total_pairs FROM closure GROUP BY depth"""

HIERARCHY_BRANCH = f"""
WITH RECURSIVE {_CLOSURE}
SELECT ancestor, descendant, depth, description, is_taxable
FROM closure JOIN code_master ON code_id = descendant
WHERE ancestor IN (SELECT code_id FROM code_master WHERE NOT is_taxable)
  AND ancestor IN (SELECT code_id FROM description_queue)"""

PATH_DESCRIPTIONS = f"WITH RECURSIVE {REACHED} SELECT * EXCLUDE (path) FROM reached"

HIERARCHY_INTEGRITY = f"""
WITH RECURSIVE {REACHED}, {_CLOSURE},
visited AS (
    SELECT code_id, code_id AS seen FROM code_master UNION SELECT descendant, ancestor FROM closure
),
cyclic AS (SELECT descendant AS code_id FROM closure WHERE ancestor = descendant),
blamed AS (
    SELECT v.code_id, v.seen,
           CASE WHEN m.parent_id IS NULL THEN 'null_parent'
                WHEN m.parent_id NOT IN (SELECT code_id FROM code_master) THEN 'unknown_parent'
                WHEN v.code_id IN (FROM cyclic) THEN 'on_cycle'
                WHEN v.seen IN (FROM cyclic) THEN 'under_cycle' END AS problem
    FROM visited v JOIN code_master m ON m.code_id = v.seen
    WHERE v.code_id NOT IN (SELECT code_id FROM reached)
)
SELECT code_id, problem, min(seen) AS culprit_id FROM blamed WHERE problem IS NOT NULL GROUP BY ALL"""

SUBTREE_ROLLUP = f"""
WITH RECURSIVE {REACHED},
members AS (
    SELECT unnest(path) AS top_id, level, is_taxable,
           (SELECT count(*) FROM description_history h WHERE h.code_id = r.code_id) AS n_filed
    FROM reached r
)
SELECT top_id AS code_id, count(*) AS n_codes, count(*) FILTER (is_taxable) AS n_taxable,
       sum(n_filed)::BIGINT AS n_descriptions, max(level) - min(level) AS height
FROM members GROUP BY top_id"""

TREE_DISPLAY_ORDER = f"""
WITH RECURSIVE {REACHED},
numbered AS (SELECT *, row_number() OVER (PARTITION BY root_id ORDER BY path) AS place FROM reached)
SELECT top_id AS code_id, root_id, min(level) AS level, min(place) AS position, max(place) AS last_position
FROM (SELECT unnest(path) AS top_id, root_id, level, place FROM numbered) GROUP BY top_id, root_id"""
