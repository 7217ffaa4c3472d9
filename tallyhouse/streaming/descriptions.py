"""Merge customer descriptions into the search documents as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.descriptions import pending_batch
from tallyhouse.plans.catalog import with_row_counts
from tallyhouse.plans.catalog_inputs import open_catalog
from tallyhouse.sources.tables import scan_table, stream_table
from tallyhouse.streaming.sink import process_available_batches


def stream_description_refresh(
    spark: SparkSession, input_dir: str, landing_dir: str, output_dir: str
) -> DataFrame:
    """Merge new descriptions into the documents, history and index exactly once, even across retries and restarts.

    Each micro-batch is validated, appended and archived exactly as in the weekly job. Returns the documents,
    each with its history row count and indexed term count.
    """
    master_df = scan_table(spark, input_dir, "code_master")
    catalog = open_catalog(spark, input_dir, output_dir, "documents", "history")
    process_available_batches(
        stream_table(spark, landing_dir, "description_queue"),
        catalog.store,
        "descriptions",
        lambda txn, batch_df: catalog.fold_rows(
            txn, pending_batch(batch_df), master_df
        ),
        after_commit=catalog.refresh_index,
    )
    tables_to_count = {
        "n_history": catalog.store.read("history"),
        "n_terms": catalog.index().postings,
    }
    return with_row_counts(catalog.documents().drop("n_rows"), **tables_to_count)
