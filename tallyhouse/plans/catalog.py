"""Persistent state for tariff-code search, and the transactions that update it.

Tables:

``document_parts``
    (code_id, id, description). A document consists of its base text, which has a null ``id``, followed by
    the appended customer descriptions, keyed by history id. Appending therefore writes only the
    new text, and no job needs to collect a hot code's full document in one task.
``part_changes``
    The parts that edits added or removed since the last index refresh, with a ``sign`` of 1 or -1.
``queue``, ``history``, ``quarantine``
    Pending, accepted and rejected descriptions, respectively. Rejected rows include a ``reason``.
``receipts``
    Processed queue ids, used to deduplicate redelivered rows regardless of how late they arrive.
``source_digests``
    A hash of each source document as last ingested, used for change detection.
``tracked_changes``
    The changes detected by each run of ``track_source``.

Parts and digests are bucketed by code, and an edit rewrites only the affected buckets. The ``stored_index`` tables lag
behind the documents until ``refresh_index`` runs.

Marks: ``appended_through`` is the last history id appended, and ``indexed`` holds its value as of the last index
refresh. ``is_edited`` indicates that ``part_changes`` contains unindexed rows.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.operators import descriptions, text_index
from tallyhouse.operators.skew import attach, build_id_range_filter
from tallyhouse.operators.text_index import TextIndex
from tallyhouse.plans import stored_index
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.scratch import (
    materialize,
    materialize_measured,
    temporary_tables,
)
from tallyhouse.sources.store import Snapshot, TableStore, Transaction
from tallyhouse.sources.tables import stored_bytes

log = logging.getLogger(__name__)

PARTS = KeyedTable("document_parts", "code_id")
DIGESTS = KeyedTable("source_digests", "code_id")


def _to_base_parts(documents: DataFrame) -> DataFrame:
    return documents.selectExpr("code_id", "bigint(NULL) AS id", "description")


def _read_base_parts(snapshot: Snapshot) -> DataFrame:
    return PARTS.read(snapshot).filter("id IS NULL")


def _read_appended_parts(snapshot: Snapshot, after: int | None = None) -> DataFrame:
    return PARTS.read(snapshot).filter(
        "id IS NOT NULL" if after is None else f"id > {after}"
    )


def _read_unindexed_parts(snapshot: Snapshot) -> DataFrame:
    """Return the parts (code_id, description, sign) not yet added to or removed from the index."""
    indexed_through = snapshot.marks["indexed"]["through"]
    has_new_parts = lit(indexed_through != snapshot.marks.get("appended_through"))
    parts = (
        _read_appended_parts(snapshot, after=indexed_through)
        .filter(has_new_parts)
        .withColumn("sign", lit(1))
    )
    if snapshot.marks.get("is_edited"):
        # Skip parts both appended and removed since the last refresh, as they were never indexed.
        edited_parts = snapshot.read("part_changes").filter(
            col("id").isNull() | (col("id") <= indexed_through)
        )
        if snapshot.marks.get("appended_through") is None:
            # Each document has a single part. Co-locating the old and new text avoids shuffling their terms.
            return edited_parts.repartition("code_id")
        parts = parts.unionByName(edited_parts)
    return parts


def _hash_descriptions(documents: DataFrame) -> DataFrame:
    return documents.selectExpr("code_id", "xxhash64(description) AS description")


def _exclude_stored_ids(rows: DataFrame, snapshot: Snapshot, *tables: str) -> DataFrame:
    stored_ids = [
        snapshot.read(name).select("id") for name in tables if name in snapshot
    ]
    return (
        rows.join(
            reduce(DataFrame.union, stored_ids).filter(
                build_id_range_filter(rows, "id")
            ),
            "id",
            "left_anti",
        )
        if stored_ids
        else rows
    )


def _apply_edits(
    txn: Transaction, edits: DataFrame, keep_appended: bool = False
) -> DataFrame:
    """Apply edits (code_id, description, action) to the affected buckets and return the materialized edits."""
    snapshot = txn.before
    edits, buckets = PARTS.locate(snapshot, edits)
    if not buckets:
        return edits
    parts = PARTS.read(snapshot, buckets).join(
        edits.select("code_id", "action"), "code_id", "left"
    )
    is_retained = F.expr(
        f"action IS NULL OR ({keep_appended} AND action != 'deleted' AND id IS NOT NULL)"
    )
    base_parts = _to_base_parts(edits.filter("action != 'deleted'"))
    PARTS.rewrite(
        txn, parts.filter(is_retained).drop("action").unionByName(base_parts), buckets
    )
    if snapshot.marks.get("indexed"):
        removed_parts = (
            parts.filter(~is_retained).drop("action").withColumn("sign", lit(-1))
        )
        write = txn.append if snapshot.marks.get("is_edited") else txn.replace
        write(
            "part_changes",
            removed_parts.unionByName(base_parts.withColumn("sign", lit(1))),
        )
        txn.mark(is_edited=True)
    return edits


def _sync_documents(txn: Transaction, documents: DataFrame) -> DataFrame:
    """Ingest changes from the source ``documents`` and return the edits (code_id, description, action)."""
    snapshot = txn.before
    if DIGESTS.name not in snapshot:
        DIGESTS.replace(txn, _hash_descriptions(documents), stored_bytes(documents))
        inserted = documents.selectExpr(
            "code_id", "description", "'inserted' AS action"
        )
        if PARTS.name in snapshot:
            # Preserve documents rebuilt from history. Only subsequent source changes are applied.
            return inserted.limit(0)
        PARTS.replace(txn, _to_base_parts(documents), stored_bytes(documents))
        return inserted

    changed_codes = descriptions.document_changes(
        DIGESTS.read(snapshot), _hash_descriptions(documents)
    ).drop("description")
    changed_codes, buckets = DIGESTS.locate(snapshot, changed_codes)
    edits = changed_codes.join(documents, "code_id", "left")
    if not buckets:
        return edits.limit(0)
    edits = _apply_edits(txn, edits, keep_appended=True)
    unchanged = DIGESTS.read(snapshot, buckets).join(edits, "code_id", "left_anti")
    DIGESTS.rewrite(
        txn,
        unchanged.unionByName(_hash_descriptions(edits.filter("action != 'deleted'"))),
        buckets,
    )
    return edits


def _refresh_index(txn: Transaction, from_scratch: bool = False) -> DataFrame | None:
    """Index the documents as staged in ``txn``. Return the count deltas for an incremental update, otherwise None."""
    snapshot = txn.staged()
    high_water_mark = {"through": snapshot.marks.get("appended_through")}
    txn.mark(indexed=high_water_mark, is_edited=False)
    if from_scratch or not snapshot.marks.get("indexed"):
        stored_index.rebuild_index(
            txn,
            PARTS.read(snapshot),
            is_one_part_each=high_water_mark["through"] is None,
        )
    elif snapshot.marks["indexed"] != high_water_mark or snapshot.marks["is_edited"]:
        return stored_index.update_index(txn, _read_unindexed_parts(snapshot))
    return None


def _find_added_and_removed_terms(
    snapshot: Snapshot, edits: DataFrame, count_deltas: DataFrame
) -> DataFrame:
    """Filter ``count_deltas`` to terms that ``edits`` introduce to a document (tf > 0) or remove from it entirely."""
    term_changes = count_deltas.filter("is_one_way")
    if snapshot.marks.get("appended_through") is None:
        return term_changes
    # An edit replaces the entire base text, so only appended text can contain these terms both before and after it.
    appended_parts = PARTS.read(snapshot, PARTS.buckets_of(snapshot, edits)).filter(
        "id IS NOT NULL"
    )
    retained_terms = text_index.explode_terms(
        appended_parts.join(edits, "code_id", "left_semi"), ["code_id"], "description"
    )
    return term_changes.join(
        retained_terms.distinct().hint("merge"), ["code_id", "term"], "left_anti"
    )


def with_row_counts(rows: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add a column for each keyword argument, holding that table's row count per code."""
    for column, table in tables.items():
        rows = rows.join(
            table.groupBy("code_id").agg(count("*").alias(column)), "code_id", "left"
        )
    return rows.fillna(0, list(tables))


class CodeCatalog:
    """Manages search documents and their queue, history and index. Each write method commits atomically."""

    def __init__(self, store: TableStore):
        self.store = store

    def load(
        self,
        documents: DataFrame | None = None,
        history: DataFrame | None = None,
        queue: DataFrame | None = None,
    ) -> None:
        """Load the initial ``documents`` and ``history`` if not already stored, and append new ``queue`` rows."""
        with self.store.transaction() as txn:
            snapshot = txn.before
            if documents is not None and PARTS.name not in snapshot:
                _sync_documents(txn, documents)
            if queue is not None:
                new_rows = _exclude_stored_ids(queue, snapshot, "receipts", "queue")
                if "queue" not in snapshot or not new_rows.isEmpty():
                    txn.append("queue", descriptions.pending_batch(new_rows))
            if history is not None and "history" not in snapshot:
                txn.replace("history", history)
                last_id = descriptions.get_max_id(history) or 0
                txn.mark(opening_history_id=last_id, last_history_id=last_id)

    def follow_source(self, documents: DataFrame) -> None:
        """Ingest changes to the source ``documents`` since the last sync, preserving appended text."""
        with temporary_tables(), self.store.transaction() as txn:
            _sync_documents(txn, documents)

    def index_source(self, documents: DataFrame, from_scratch: bool = False) -> None:
        """Perform ``follow_source`` and ``refresh_index`` in a single commit."""
        with temporary_tables(), self.store.transaction() as txn:
            _sync_documents(txn, documents)
            if PARTS.name in txn.before:
                _refresh_index(txn, from_scratch)
            else:
                # The initial load matches the source, so index the source without waiting for the write.
                stored_index.rebuild_index(txn, documents, is_one_part_each=True)
                txn.mark(indexed={"through": None}, is_edited=False)

    def track_source(self, documents: DataFrame) -> None:
        """Sync source changes, update the index and append to ``tracked_changes`` in a single commit.

        A run with no changes only increments the run counter.
        """
        if PARTS.name in self.store.snapshot():
            # Index pending changes from other jobs first so they are not attributed to this run.
            self.refresh_index()
        with temporary_tables(), self.store.transaction() as txn:
            run_number = txn.before.marks.get("tracked_runs", 0) + 1
            txn.mark(tracked_runs=run_number)
            edits = _sync_documents(txn, documents).selectExpr(
                "code_id", "replace(action, 'updated', 'changed') AS change"
            )
            count_deltas = _refresh_index(txn)
            snapshot = txn.staged()
            if count_deltas is not None:
                term_changes = _find_added_and_removed_terms(
                    snapshot, edits, count_deltas
                )
            elif run_number == 1:
                term_changes = stored_index.read_index(snapshot).postings
            else:
                return
            count_exprs = {
                "n_added": F.expr("count_if(tf > 0)"),
                "n_removed": F.expr("count_if(tf < 0)"),
            }
            change_counts = term_changes.groupBy("code_id").agg(
                *(expr.alias(name) for name, expr in count_exprs.items())
            )
            report = stored_index.with_doc_lengths(snapshot, edits).join(
                change_counts.hint("merge"), "code_id", "left"
            )
            report = report.fillna(0, list(count_exprs))
            txn.append(
                "tracked_changes",
                report.selectExpr(
                    f"{run_number} AS run", *edits.columns, *count_exprs, "doc_len"
                ),
            )

    def documents(
        self, only: DataFrame | None = None, counted_after: int | None = None
    ) -> DataFrame:
        """Return full documents (code_id, description, n_rows), optionally limited to the codes in ``only``.

        ``n_rows`` counts the appended rows, limited to history ids above ``counted_after`` if given.
        """
        snapshot = self.store.snapshot()
        if only is None:
            parts = PARTS.read(snapshot)
        else:
            parts = PARTS.read(snapshot, PARTS.buckets_of(snapshot, only)).join(
                only, "code_id", "left_semi"
            )
        base_parts = parts.filter("id IS NULL")
        appended_parts = parts.filter("id IS NOT NULL")
        if snapshot.marks.get("appended_through") is None:
            return base_parts.selectExpr("code_id", "description", "0L AS n_rows")
        full_documents = descriptions.append_descriptions(
            base_parts, descriptions.concat_descriptions(appended_parts)
        )
        if counted_after is None:
            return full_documents
        return with_row_counts(
            full_documents.drop("n_rows"),
            n_rows=appended_parts.filter(col("id") > counted_after),
        )

    def document_lengths(self) -> DataFrame:
        """Return (code_id, n_chars) without concatenating parts. The length is null for a null document."""
        n_chars = "sum(if(id IS NULL, length(description), coalesce(length(description) + 1, 0))) AS n_chars"
        return PARTS.read(self.store.snapshot()).groupBy("code_id").agg(F.expr(n_chars))

    def index(self) -> TextIndex:
        """Return the index as of the last refresh. Term filters are pushed down to the file scan."""
        return stored_index.read_index(self.store.snapshot())

    @property
    def indexed_through(self) -> int | None:
        """The last history id included in the index."""
        return (self.store.snapshot().marks.get("indexed") or {}).get("through")

    def stale_codes(self) -> DataFrame:
        """Return the codes whose documents were inserted, updated or deleted since the last index refresh."""
        parts = _read_unindexed_parts(self.store.snapshot())
        return (
            parts.filter("id IS NULL OR description IS NOT NULL")
            .select("code_id")
            .distinct()
        )

    @property
    def is_seeded(self) -> bool:
        """Whether the documents have been seeded with their inherited descriptions."""
        return self.store.snapshot().marks.get("seeded", False)

    def seed(self, paths: DataFrame) -> DataFrame:
        """Upsert the taxable rows of ``path_descriptions`` as documents and return their (code_id, action)."""
        with self.store.transaction() as txn:
            merged = descriptions.merge_taxable(_read_base_parts(txn.before), paths)
            txn.mark(seeded=True)
            return _apply_edits(txn, merged.filter("action != 'kept'")).drop(
                "description"
            )

    def replace_documents(self, documents: DataFrame) -> DataFrame:
        """Replace the stored documents with ``documents`` and return (code_id, action) for those that changed."""
        with self.store.transaction() as txn:
            return _apply_edits(
                txn, descriptions.document_changes(self.documents(), documents)
            ).drop("description")

    def follow_master(self, master: DataFrame) -> None:
        """Delete documents for retired codes, and insert missing taxable codes using their master description."""
        with self.store.transaction() as txn:
            base_parts = _read_base_parts(txn.before)
            deletes = (
                base_parts.join(master, "code_id", "left_anti")
                .drop("id")
                .withColumn("action", lit("deleted"))
            )
            inserts = master.filter("is_taxable").join(
                base_parts, "code_id", "left_anti"
            )
            _apply_edits(
                txn,
                deletes.unionByName(
                    inserts.selectExpr("code_id", "description", "'inserted' AS action")
                ),
            )

    def rebuild(self, paths: DataFrame) -> None:
        """Rebuild the documents from ``path_descriptions`` and replay each code's full history."""
        taxable_parts = _to_base_parts(paths.filter("is_taxable"))
        with self.store.transaction() as txn:
            history = txn.before.read("history")
            archived = attach(
                history, taxable_parts.select("code_id"), "code_id", "left_semi"
            )
            PARTS.replace(
                txn, taxable_parts.unionByName(archived), stored_bytes(history)
            )
            txn.mark(
                seeded=True,
                appended_through=txn.before.marks["last_history_id"],
                indexed=None,
            )

    def fold_queue(self, master: DataFrame, cutoff: int) -> None:
        """Atomically append, archive and purge the queue rows up to ``cutoff``."""
        with self.store.transaction() as txn:
            queue = txn.before.read("queue")
            batch = queue.filter(col("id") <= cutoff)
            if self.fold_rows(txn, batch, master) or not batch.isEmpty():
                txn.replace("queue", descriptions.purge_batch(queue, cutoff))

    @staticmethod
    def fold_rows(txn: Transaction, rows: DataFrame, master: DataFrame) -> int:
        """Append, archive or quarantine unprocessed ``rows`` within ``txn``, and return their count.

        ``rows`` must be unique by id. A valid row for a code without a document is archived, but
        becomes searchable only after ``rebuild``.
        """
        snapshot = txn.before
        validated = descriptions.with_validation_status(
            _exclude_stored_ids(rows, snapshot, "receipts"), master
        )
        batch, metrics = materialize_measured(validated, n_rows="count(*)")
        if not metrics["n_rows"]:
            return 0
        txn.append("receipts", batch.select("id"))
        txn.append(
            "quarantine",
            batch.filter("status != 'valid'").withColumnRenamed("status", "reason"),
        )

        archived, last_id = descriptions.assign_history_ids(
            batch.filter("status = 'valid'"), snapshot.marks["last_history_id"]
        )
        archived = archived.drop("queue_id")
        txn.append("history", archived)
        txn.mark(last_history_id=last_id)
        if PARTS.name in snapshot:
            PARTS.append(
                txn, archived.join(_read_base_parts(snapshot), "code_id", "left_semi")
            )
            txn.mark(appended_through=last_id)
        return metrics["n_rows"]

    def refresh_index(self, from_scratch: bool = False) -> None:
        """Bring the index up to date.

        Unless ``from_scratch`` is set, the refresh is incremental: only text added or removed since the last refresh
        is tokenized, and only changes are written.
        """
        with temporary_tables(), self.store.transaction() as txn:
            _refresh_index(txn, from_scratch)

    def refresh_cycle(self, master: DataFrame, cutoff: int | None = None) -> None:
        """Run one scheduled cycle: process the queue up to ``cutoff`` (default: all rows), then refresh the index.

        Queue processing is retried once on failure. Safe to rerun after an interruption at any point:
        it resumes from the stored state alone and performs only the remaining work.
        """
        if cutoff is None:
            cutoff = descriptions.get_max_id(self.store.read("queue"))
        if cutoff is not None:
            try:
                self.fold_queue(master, cutoff)
            except Exception:
                log.warning(
                    "Folding in the queue up to id %d failed; trying once more.",
                    cutoff,
                    exc_info=True,
                )
                self.fold_queue(master, cutoff)
        self.refresh_index()
