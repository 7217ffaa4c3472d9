"""Jobs that seed and update the codes' search documents, and dry-run previews of their changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import description_audits, descriptions, hierarchy
from tallyhouse.plans.catalog_inputs import open_catalog, scan_valid_queue
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import scan_table, scan_tables


def seed_code_documents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each taxable code's inherited descriptions into the stored documents to make them searchable.

    Returns all documents with their ``action``: 'inserted', 'updated' or 'kept'. Seeding overwrites
    appended customer text; ``rebuild_documents_from_history`` preserves it. Nothing is written if a code
    is more than 100 levels below its root.
    """
    paths = hierarchy.path_descriptions(
        scan_table(spark, input_dir, "code_master"), hierarchy.MAX_DEPTH
    )
    catalog = open_catalog(spark, input_dir, output_dir, "documents")
    actions = catalog.seed(paths)
    documents = catalog.documents().join(actions, "code_id", "left")
    return documents.selectExpr(
        "code_id", "description", "coalesce(action, 'kept') AS action"
    )


def weekly_description_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: int | None = None,
) -> DataFrame:
    """Append queued descriptions to their codes' documents, archive and purge them, then refresh the index.

    This is the job to schedule. The first run copies the initial tables to ``output_dir``, and every
    run ingests new queue rows. Returns the documents with ``n_rows``, the number of rows appended
    to each by this run or by the interrupted run it resumes.
    """
    catalog = open_catalog(
        spark, input_dir, output_dir, "documents", "history", "queue"
    )
    index_watermark = catalog.indexed_through
    catalog.refresh_cycle(scan_table(spark, input_dir, "code_master"), cutoff)
    return catalog.documents(counted_after=index_watermark)


def rebuild_documents_from_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the documents and index for a new edition of the codes.

    Unlike reseeding, this preserves customer text.
    """
    catalog = open_catalog(spark, input_dir, output_dir, "history")
    catalog.rebuild(
        hierarchy.path_descriptions(scan_table(spark, input_dir, "code_master"))
    )
    catalog.refresh_index()
    return catalog.documents()


def archive_batch(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid queue rows to the stored history with new consecutive ids. Retries are idempotent.

    Returns the history, with ``is_new`` marking rows that were not in the initial table.
    """
    queue, master = scan_tables(spark, input_dir, "description_queue", "code_master")
    catalog = open_catalog(spark, input_dir, output_dir, "history")
    with catalog.store.transaction() as txn:
        catalog.fold_rows(txn, descriptions.pending_batch(queue), master)
    snapshot = catalog.store.snapshot()
    return snapshot.read("history").selectExpr(
        "*", f"id > {snapshot.marks['opening_history_id']} AS is_new"
    )


def merge_taxable(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the documents that seeding would insert or change, without storing anything."""
    master, documents = scan_tables(spark, input_dir, "code_master", "code_documents")
    merged = descriptions.merge_taxable(documents, hierarchy.path_descriptions(master))
    return descriptions.document_changes(documents, merged)


def append_descriptions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the documents the next refresh would append to, with their new text, without storing anything."""
    batch_texts = concat_descriptions(spark, input_dir)
    return descriptions.append_descriptions(
        scan_table(spark, input_dir, "code_documents"), batch_texts
    ).filter("n_rows > 0")


def append_with_identity(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the history id each valid queue row will be assigned, to trace rows after the queue is purged."""
    last_id = (
        descriptions.get_max_id(scan_table(spark, input_dir, "description_history"))
        or 0
    )
    rows_with_ids, _ = descriptions.assign_history_ids(
        scan_valid_queue(spark, input_dir), last_id
    )
    return rows_with_ids


def pending_batch(
    spark: SparkSession, input_dir: str, cutoff: int | None = None
) -> DataFrame:
    """List the deduplicated queue rows the next refresh will process, with their validation ``status``."""
    queue, master = scan_tables(spark, input_dir, "description_queue", "code_master")
    return descriptions.pending_batch(
        descriptions.with_validation_status(queue, master), cutoff
    )


def concat_descriptions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the text that the next refresh will append for each code."""
    return descriptions.concat_descriptions(scan_valid_queue(spark, input_dir))


def concat_descriptions_escaped(spark: SparkSession, input_dir: str) -> DataFrame:
    """Concatenate each code's queued descriptions, escaping ``&``, ``<`` and ``>`` for storage as XML text."""
    return descriptions.concat_descriptions(
        scan_valid_queue(spark, input_dir), xml_escape=True
    )


def concat_descriptions_global(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report how much documents would grow if every queued code received the whole batch's escaped text.

    That text is stored once in the ``shared_text`` table, as chunks to be read in ascending ``stretch`` order.
    """
    valid_queue = materialize(scan_valid_queue(spark, input_dir))
    with TableStore(spark, output_dir).transaction() as txn:
        txn.replace(
            "shared_text", descriptions.shared_text(valid_queue, xml_escape=True)
        )
    return descriptions.shared_text_growth(
        scan_table(spark, input_dir, "code_documents"), valid_queue, xml_escape=True
    )


def conflicting_descriptions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find descriptions assigned to multiple codes, with the most frequent code and the lowest common ancestor."""
    history, master = scan_tables(
        spark, input_dir, "description_history", "code_master"
    )
    return description_audits.conflicting_descriptions(
        history, hierarchy.code_paths(master)
    )


def document_coverage_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find missing, blank and stale documents, and queued descriptions with no matching document."""
    master, documents = scan_tables(spark, input_dir, "code_master", "code_documents")
    return description_audits.document_coverage(
        master, documents, scan_valid_queue(spark, input_dir)
    )


def description_findability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure each document's term coverage of its queued descriptions, and how many terms the next refresh adds."""
    documents = scan_table(spark, input_dir, "code_documents")
    return description_audits.description_match_stats(
        documents, scan_valid_queue(spark, input_dir)
    )
