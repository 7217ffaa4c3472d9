"""Data quality checks for uniqueness, foreign key and column constraints on the landed tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators import constraints
from tallyhouse.operators.descriptions import MAX_DESCRIPTION_LENGTH
from tallyhouse.sources.tables import scan_table


def _union_with_table_name(results: Mapping[str, DataFrame]) -> DataFrame:
    labelled = (
        df.select(lit(name).alias("table_name"), "*") for name, df in results.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def duplicate_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate keys, distinguishing exact duplicate rows from conflicting versions."""
    keys = {
        "description_queue": "id",
        "subscription_users": "user_id",
        "media_requests": "request_id",
        "media_deliveries": "request_id",
    }
    return _union_with_table_name(
        {
            name: constraints.find_duplicate_keys(
                scan_table(spark, input_dir, name), key
            )
            for name, key in keys.items()
        }
    )


def orphan_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find queue, history and document rows whose code is not in the master table."""
    master = scan_table(spark, input_dir, "code_master")

    def find_orphans(table_name: str, key: str) -> DataFrame:
        df = scan_table(spark, input_dir, table_name).selectExpr(
            f"{key} AS row_id", "code_id"
        )
        return constraints.find_orphan_rows(df, master, "code_id")

    return _union_with_table_name(
        {
            "description_queue": find_orphans("description_queue", "id").distinct(),
            "description_history": find_orphans("description_history", "id"),
            "code_documents": find_orphans("code_documents", "code_id"),
        }
    )


def column_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find queue and history rows with a null ``code_id`` or a description longer than 8000 characters."""
    rules = {
        "not_null": ["code_id"],
        "max_length": {"description": MAX_DESCRIPTION_LENGTH},
    }
    return _union_with_table_name(
        {
            name: constraints.find_column_violations(
                scan_table(spark, input_dir, name), "id", **rules
            )
            for name in ("description_queue", "description_history")
        }
    )
