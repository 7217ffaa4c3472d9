"""Jobs and reports on the tariff code hierarchy in ``code_master``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators import hierarchy
from tallyhouse.operators.skew import build_id_range_filter
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import scan_table, scan_tables, stored_bytes

# The closure is stored twice: keyed by ancestor for subtree lookups, and by descendant for ancestor lookups.
BRANCHES = KeyedTable("closure", "ancestor")
TRAILS = KeyedTable("closure_by_descendant", "descendant")


def hierarchy_roots(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the root codes, where browsing and seeding start."""
    return hierarchy.hierarchy_roots(scan_table(spark, input_dir, "code_master"))


def hierarchy_closure(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every ancestor-descendant pair to the ``closure`` table, so that reading a subtree is a single lookup.

    ``closure_by_descendant`` does the same for a code's ancestors. Fails before writing anything if a depth
    exceeds 100.
    """
    master = scan_table(spark, input_dir, "code_master")
    store = TableStore(spark, output_dir)
    closure = hierarchy.hierarchy_closure(master)
    with store.transaction() as txn:
        for table in (BRANCHES, TRAILS):
            table.replace(txn, closure, stored_bytes(master))
    return BRANCHES.read(store.snapshot())


def browse_branch(
    spark: SparkSession, input_dir: str, output_dir: str, code_id: int | None
) -> DataFrame:
    """List a code with all its descendants and ancestors, using the closure stored in ``output_dir``."""
    snapshot = TableStore(spark, output_dir).snapshot()
    code_id_col = lit(code_id).cast("bigint")
    lookup_key = spark.range(1, numPartitions=1).select(
        code_id_col.alias("ancestor"), code_id_col.alias("descendant")
    )
    related_codes = hierarchy.get_ancestors_and_descendants(
        BRANCHES.look_up(snapshot, lookup_key), TRAILS.look_up(snapshot, lookup_key)
    )
    enriched = related_codes.join(
        scan_table(spark, input_dir, "code_master").filter(
            build_id_range_filter(related_codes, "code_id")
        ),
        "code_id",
    )
    return enriched.select(
        *related_codes.columns, "parent_id", "description", "is_taxable"
    )


def edit_closure(store: TableStore, edits: DataFrame) -> DataFrame:
    """Apply edits (code_id, parent_id, deleted) to a stored closure in one commit and return the changed rows.

    Only the buckets of the edited subtrees and their new parents are read, and only changed buckets are rewritten.
    """
    with store.transaction() as txn:
        snapshot = txn.before
        look_up_descendants = partial(BRANCHES.look_up, snapshot)
        look_up_ancestors = partial(TRAILS.look_up, snapshot)
        changes = materialize(
            hierarchy.closure_changes(look_up_descendants, look_up_ancestors, edits)
        )
        for table in (BRANCHES, TRAILS):
            buckets = table.buckets_of(snapshot, changes)
            table.rewrite(
                txn,
                hierarchy.apply_closure_changes(table.read(snapshot, buckets), changes),
                buckets,
            )
    return changes


def closure_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count closure rows per depth and in total, to size the table before storing it."""
    return hierarchy.closure_count(
        hierarchy.hierarchy_closure(scan_table(spark, input_dir, "code_master"), None)
    )


def hierarchy_branch(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the descendants of non-taxable headings that customers filed under, so they can pick a more specific code."""
    master, queue = scan_tables(spark, input_dir, "code_master", "description_queue")
    headings = master.filter("NOT is_taxable").join(
        queue.select("code_id").distinct(), "code_id", "left_semi"
    )
    subtrees = hierarchy.subtree_closure(
        master, materialize(headings.select("code_id"))
    )
    enriched = subtrees.join(
        master.withColumnRenamed("code_id", "descendant"), "descendant"
    )
    return enriched.select(
        "ancestor", "descendant", "depth", "description", "is_taxable"
    )


def path_descriptions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each code's root, level and the concatenated descriptions along its path, excluding the root's."""
    return hierarchy.path_descriptions(scan_table(spark, input_dir, "code_master"))


def hierarchy_integrity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find unreachable codes that seeding would miss, each with the broken parent link or cycle that causes it."""
    return hierarchy.hierarchy_integrity(scan_table(spark, input_dir, "code_master"))


def subtree_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up the counts of codes, taxable codes and archived descriptions displayed next to each subtree."""
    return hierarchy.subtree_rollup(
        *scan_tables(spark, input_dir, "code_master", "description_history")
    )


def tree_display_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number each tree in display order (preorder), so that every subtree is a contiguous range of positions."""
    return hierarchy.tree_display_order(scan_table(spark, input_dir, "code_master"))
