"""Shared input helpers for the document and search jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.descriptions import filter_valid_rows
from tallyhouse.operators.text_index import TextIndex
from tallyhouse.plans.catalog import CodeCatalog
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import scan_table, scan_tables

_INITIAL_TABLES = {
    "documents": "code_documents",
    "history": "description_history",
    "queue": "description_queue",
}


def open_catalog(
    spark: SparkSession, input_dir: str, output_dir: str | None, *tables: str
) -> CodeCatalog:
    """Open the catalog in ``output_dir`` and load the given input ``tables`` ('documents', 'history' or 'queue')."""
    catalog = CodeCatalog(TableStore(spark, output_dir))
    catalog.load(
        **{
            table: scan_table(spark, input_dir, _INITIAL_TABLES[table])
            for table in tables
        }
    )
    return catalog


def scan_valid_queue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the queue rows that would pass validation in the next refresh."""
    return filter_valid_rows(
        *scan_tables(spark, input_dir, "description_queue", "code_master")
    )


def build_scratch_index(spark: SparkSession, input_dir: str) -> TextIndex:
    """Build a temporary index of the input documents for reporting, without modifying the stored index."""
    return TextIndex.of_documents(
        scan_table(spark, input_dir, "code_documents"), "code_id", "description"
    )
