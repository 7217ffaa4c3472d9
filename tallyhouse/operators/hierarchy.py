"""Code hierarchies stored as (code_id, parent_id): transitive closure, inherited text, rollups and integrity checks.

Most operations are built on one upward walk per code. Each walk is extended with the path segments already
computed by other walks (pointer jumping), so a tree with 16 levels takes two passes and one with 256 takes four.
Each pass holds one row per code and uses plain lookup joins that Spark can split when a parent key is skewed.

Roots are the rows with the minimum non-null ``parent_id``, by convention a sentinel value such as 0.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, expr, lit, when

from tallyhouse.operators.skew import with_row_numbers
from tallyhouse.sources.scratch import materialize, materialize_measured, release

MAX_DEPTH = 100
_HOPS_PER_PASS = 3

# Maps a materialized table of ancestor or descendant keys to the matching closure rows.
LookUp = Callable[[DataFrame], DataFrame]


class MaxDepthExceededError(ValueError):
    """Raised when a code exceeds the maximum depth, which usually indicates corrupt parent links."""


def _is_root(master: DataFrame) -> Column:
    return col("parent_id") == master.agg(F.min("parent_id")).scalar()


def _init_walks(
    master: DataFrame, initial_value: Column, is_root: Column | None = None
) -> DataFrame:
    """Initialize one walk per code, starting at the code itself.

    ``top_id`` is the last code visited and ``next_id`` is its parent. ``ending`` is the termination reason,
    or null while the walk is active. ``trail`` is a caller-defined accumulator seeded with ``initial_value``.
    """
    end_reason = when(col("parent_id").isNull(), "null_parent")
    if is_root is not None:
        end_reason = end_reason.when(is_root, "root")
    walks = master.withColumns({"ending": end_reason, "trail": initial_value})
    return walks.selectExpr(
        "code_id",
        "code_id AS top_id",
        "parent_id AS next_id",
        "1L AS steps",
        "ending",
        "trail",
    )


def _extend_walks(
    walks: DataFrame,
    merge_sql: str,
    should_stop: Callable[..., bool],
    ending: str = "above.ending",
    **metric_exprs: str,
) -> DataFrame:
    """Extend active walks until ``should_stop(max_steps, **metrics)``; those still active span ``max_steps`` codes.

    ``merge_sql`` and ``ending`` are SQL expressions for the new accumulator and termination reason. They can
    reference the walk's columns and ``above``, the walk being appended.
    """
    max_steps = 1
    while True:
        segments = walks.selectExpr(
            "code_id AS above_id",
            "struct(top_id, next_id, steps, ending, trail) AS above",
        )
        active_walks = walks.filter("ending IS NULL")
        for _ in range(_HOPS_PER_PASS):
            # Walks that have just terminated join on their own code_id to avoid skew.
            joined = active_walks.join(
                segments,
                expr("if(ending IS NULL, next_id, code_id) = above_id"),
                "left",
            )
            active_walks = joined.selectExpr(
                "*", "ending IS NULL AND above_id IS NOT NULL AS moves"
            ).selectExpr(
                "code_id",
                "if(moves, above.top_id, top_id) AS top_id",
                "if(moves, above.next_id, next_id) AS next_id",
                "if(moves, steps + above.steps, steps) AS steps",
                f"if(moves, {ending}, coalesce(ending, 'unknown_parent')) AS ending",
                f"if(moves, {merge_sql}, trail) AS trail",
            )
        extended_walks, metrics = materialize_measured(
            walks.filter("ending IS NOT NULL").unionByName(active_walks), **metric_exprs
        )
        if max_steps > 1:
            release(walks)
        walks = extended_walks
        max_steps = max_steps * (_HOPS_PER_PASS + 1)
        if should_stop(max_steps, **metrics):
            return walks


def _check_depth(depth: int | None, max_depth: int | None) -> None:
    if max_depth is not None and (depth or 0) > max_depth:
        raise MaxDepthExceededError(
            f"The code trees are deeper than {max_depth} levels."
        )


def _walk_to_roots(
    master: DataFrame, initial_value: Column, max_depth: int | None
) -> DataFrame:
    """Return walks that reach a root, concatenating each code's ``initial_value`` into ``trail`` from the root down."""

    def should_stop(max_steps: int, level: int | None) -> bool:
        _check_depth(level, max_depth)
        return level is None or level + 1 < max_steps

    initial_walks = _init_walks(master, initial_value, _is_root(master))
    walks = _extend_walks(
        initial_walks,
        "concat(above.trail, trail)",
        should_stop,
        level="max(if(ending = 'root', steps - 1, NULL))",
    )
    return walks.filter("ending = 'root'").selectExpr(
        "code_id",
        "top_id AS root_id",
        "next_id AS root_parent_id",
        "int(steps - 1) AS level",
        "trail",
    )


def hierarchy_roots(master: DataFrame) -> DataFrame:
    """Return the root row of each tree."""
    return master.filter(_is_root(master))


def code_paths(master: DataFrame) -> DataFrame:
    """Return (code_id, root_id, level, path) for codes reachable from a root. ``path`` lists IDs from root to code."""
    return _walk_to_roots(master, array("code_id"), None).selectExpr(
        "code_id", "root_id", "level", "trail AS path"
    )


def path_descriptions(master: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Concatenate the descriptions along each code's path from its root, prefixing each with a space.

    The root's description is excluded, and a null description propagates to all descendants.
    """
    description_part = when(_is_root(master), "").otherwise(
        concat(lit(" "), "description")
    )
    return (
        _walk_to_roots(master, description_part, max_depth)
        .join(master.select("code_id", "is_taxable"), "code_id")
        .selectExpr(
            "code_id",
            "root_id",
            "root_parent_id",
            "level",
            "is_taxable",
            "trail AS description",
        )
    )


def _list_ancestors(walks: DataFrame, max_depth: int | None) -> DataFrame:
    """Complete walks that collect ancestors in ``trail``, nearest first. Each stops before repeating an ancestor."""

    def should_stop(_max_steps: int, n_open: int, depth: int | None) -> bool:
        _check_depth(depth, max_depth)
        return not n_open

    return _extend_walks(
        walks,
        "array_union(trail, above.trail)",
        should_stop,
        ending="if(arrays_overlap(trail, above.trail), 'cycle', above.ending)",
        n_open="count_if(ending IS NULL)",
        depth="max(size(trail)) - 1",
    )


def _explode_ancestor_pairs(walks: DataFrame) -> DataFrame:
    pairs = walks.selectExpr(
        "code_id AS descendant", "posexplode(trail) AS (depth, ancestor)"
    )
    return pairs.select("ancestor", "descendant", "depth")


def hierarchy_closure(
    master: DataFrame, max_depth: int | None = MAX_DEPTH
) -> DataFrame:
    """Compute the transitive closure as (ancestor, descendant, depth), with depth 0 for a direct parent.

    The terminal parent value (the root sentinel, an unknown ID or null) also counts as an ancestor. In
    a cycle, each pair appears once, at its minimum depth.
    """
    return _explode_ancestor_pairs(
        _list_ancestors(_init_walks(master, array("parent_id")), max_depth)
    )


def closure_count(closure: DataFrame) -> DataFrame:
    """Count closure rows per depth and in total, returning (depth, n_pairs, total_pairs)."""
    depth_counts = closure.groupBy("depth").agg(count("*").alias("n_pairs"))
    return depth_counts.withColumn(
        "total_pairs", depth_counts.agg(F.sum("n_pairs")).scalar()
    )


def subtree_closure(master: DataFrame, subtree_roots: DataFrame) -> DataFrame:
    """Return the closure rows whose ancestor is in ``subtree_roots``, which must not contain duplicates.

    Traverses top-down from those codes, so no other pairs are built. In this direction a cycle can only
    lead back to the starting code, where the traversal stops.
    """
    children = master.selectExpr("parent_id AS descendant", "code_id")
    frontier = subtree_roots.selectExpr("code_id AS ancestor", "code_id AS descendant")
    results = []
    depth = -1
    while True:
        levels = []
        for depth in range(depth + 1, depth + _HOPS_PER_PASS + 2):
            pair_exprs = ["ancestor", "code_id AS descendant", f"{depth} AS depth"]
            levels.append(frontier.join(children, "descendant").selectExpr(pair_exprs))
            frontier = levels[-1].filter("ancestor != descendant")
        is_frontier = f"depth = {depth} AND ancestor != descendant"
        pairs, metrics = materialize_measured(
            reduce(DataFrame.union, levels), n_open=f"count_if({is_frontier})"
        )
        results.append(pairs)
        if not metrics["n_open"]:
            return reduce(DataFrame.union, results)
        frontier = pairs.filter(is_frontier)


def get_ancestors_and_descendants(
    descendants: DataFrame, ancestors: DataFrame
) -> DataFrame:
    """Return (relation, code_id, distance) for a code ('self'), its descendants ('below') and its ancestors ('above').

    ``descendants`` holds the closure rows where the code is the ancestor, and ``ancestors`` those where it is the
    descendant. The result is empty for an unknown code.
    """
    relations = (
        ancestors.filter("depth = 0")
        .selectExpr("'self' AS relation", "descendant AS code_id", "0 AS distance")
        .union(ancestors.selectExpr("'above'", "ancestor", "depth + 1"))
        .union(descendants.selectExpr("'below'", "descendant", "depth + 1"))
    )
    # The root sentinel and unknown parent IDs also have descendants, but are not valid codes.
    return relations.limit(0) if ancestors.isEmpty() else relations


def closure_changes(
    get_descendants: LookUp,
    get_ancestors: LookUp,
    edits: DataFrame,
    max_depth: int | None = MAX_DEPTH,
) -> DataFrame:
    """Compute the incremental deletes and inserts for a closure, as (change, ancestor, descendant, depth).

    ``edits`` has one row (code_id, parent_id, deleted) per moved, new or deleted code. Only edited codes
    and their descendants are recomputed, and only up to the first unaffected ancestor. The closure is
    read only through ``get_descendants`` (keyed by ancestor) and ``get_ancestors`` (keyed by descendant).
    """
    edits = materialize(edits)
    descendants = get_descendants(edits.selectExpr("code_id AS ancestor")).select(
        "descendant"
    )
    old_pairs = materialize(
        get_ancestors(materialize(descendants.union(edits.select("code_id"))))
    )

    old_edges = old_pairs.filter("depth = 0").selectExpr(
        "descendant AS code_id", "ancestor AS parent_id"
    )
    new_edges = old_edges.join(edits, "code_id", "left_anti").unionByName(
        edits.filter("NOT deleted").drop("deleted")
    )
    unaffected_parents = (
        new_edges.selectExpr("parent_id AS code_id")
        .distinct()
        .join(old_edges, "code_id", "left_anti")
    )
    stored_walks = (
        get_ancestors(
            materialize(unaffected_parents.selectExpr("code_id AS descendant"))
        )
        .groupBy(col("descendant").alias("code_id"))
        .agg(
            expr("sort_array(collect_list(struct(depth, ancestor))).ancestor AS trail")
        )
        .withColumn("ending", lit("stored"))
    )
    initial_walks = _init_walks(new_edges, array("parent_id")).unionByName(
        stored_walks, allowMissingColumns=True
    )
    new_pairs = _explode_ancestor_pairs(
        _list_ancestors(materialize(initial_walks), max_depth).join(
            new_edges, "code_id", "left_semi"
        )
    )

    signed_pairs = old_pairs.withColumn("balance", lit(-1)).unionByName(
        new_pairs.withColumn("balance", lit(1))
    )
    return (
        signed_pairs.groupBy("ancestor", "descendant", "depth")
        .agg(F.sum("balance").alias("balance"))
        .filter("balance != 0")
        .selectExpr(
            "if(balance > 0, 'inserted', 'deleted') AS change",
            "ancestor",
            "descendant",
            "depth",
        )
    )


def apply_closure_changes(closure: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the deletes and inserts from ``closure_changes`` to a closure."""
    unchanged = closure.join(
        changes.filter("change = 'deleted'"), ["descendant", "depth"], "left_anti"
    )
    return changes.filter("change = 'inserted'").drop("change").unionByName(unchanged)


def hierarchy_integrity(master: DataFrame) -> DataFrame:
    """Find codes that are unreachable from any root, returning (code_id, problem, culprit_id).

    ``culprit_id`` is the code with the null or unknown parent, or the minimum code ID in the cycle.
    """
    # Two consecutive segments with the same minimum ID have traversed a cycle, and that ID is the cycle's minimum.
    merge_sql = """struct(
        least(trail.least_id, above.trail.least_id) AS least_id,
        coalesce(trail.cycle_id, above.trail.cycle_id, if(trail.least_id = above.trail.least_id, trail.least_id, NULL))
            AS cycle_id)"""
    initial_walks = _init_walks(
        master,
        expr("struct(code_id AS least_id, bigint(NULL) AS cycle_id)"),
        _is_root(master),
    )
    walks = _extend_walks(
        initial_walks,
        merge_sql,
        lambda _max_steps, undecided: not undecided,
        undecided="count_if(ending IS NULL AND trail.cycle_id IS NULL)",
    )
    orphans = walks.filter("ending != 'root'").selectExpr(
        "code_id", "ending AS problem", "top_id AS culprit_id"
    )

    # All unterminated walks have the same step count, so their top_id values cover every code in every cycle.
    unterminated_walks = walks.filter("ending IS NULL")
    cycle_members = unterminated_walks.selectExpr(
        "top_id AS code_id", "'on_cycle' AS problem"
    ).distinct()
    cycle_findings = unterminated_walks.join(
        cycle_members, "code_id", "left"
    ).selectExpr(
        "code_id",
        "coalesce(problem, 'under_cycle') AS problem",
        "trail.cycle_id AS culprit_id",
    )
    return orphans.unionByName(cycle_findings)


def subtree_rollup(master: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Compute subtree height and counts of codes, taxable codes and ``descriptions`` per code reachable from a root."""
    description_counts = descriptions.groupBy("code_id").agg(
        count("*").alias("n_filed")
    )
    code_stats = (
        code_paths(master)
        .join(master.select("code_id", "is_taxable"), "code_id")
        .join(description_counts, "code_id", "left")
    )
    return (
        code_stats.selectExpr(
            "level", "is_taxable", "n_filed", "posexplode(path) AS (top_level, code_id)"
        )
        .groupBy("code_id")
        .agg(
            expr("count(*) AS n_codes"),
            expr("count_if(is_taxable) AS n_taxable"),
            expr("coalesce(sum(n_filed), 0) AS n_descriptions"),
            expr("max(level - top_level) AS height"),
        )
    )


def tree_display_order(master: DataFrame) -> DataFrame:
    """Number each tree in preorder, with siblings sorted by ID, so a subtree spans ``position`` to ``last_position``."""
    paths = code_paths(master)
    subtree_sizes = (
        paths.selectExpr("explode(path) AS code_id")
        .groupBy("code_id")
        .agg(count("*").alias("n_codes"))
    )
    # Sorting by ID path gives depth-first order.
    numbered = with_row_numbers(paths, ["root_id"], ["path"], "position")
    return numbered.join(subtree_sizes, "code_id").selectExpr(
        "code_id",
        "root_id",
        "level",
        "position",
        "position + n_codes - 1 AS last_position",
    )
