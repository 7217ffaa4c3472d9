"""Key and column constraints that Parquet does not enforce. Each check returns its violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    first,
    inline,
    lit,
    map_entries,
    struct,
)
from pyspark.sql.types import MapType


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys as (key_value, n_rows, n_versions). A single version means exact duplicates."""
    grouping_cols = [
        (
            map_entries(field.name).alias(field.name)
            if isinstance(field.dataType, MapType)
            else field.name
        )
        for field in rows.schema
    ]
    versions = rows.groupBy(*grouping_cols).agg(count("*").alias("_copies"))
    return (
        versions.groupBy(col(key).alias("key_value"))
        .agg(F.sum("_copies").alias("n_rows"), count("*").alias("n_versions"))
        .filter("n_rows > 1")
    )


def deduplicate_with_counts(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, adding the row count as ``copies``. Rows sharing a key are assumed identical."""
    first_values = (
        first(column).alias(column) for column in rows.columns if column != key
    )
    return rows.groupBy(key).agg(*first_values, count("*").alias("copies"))


def find_orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return ``child`` rows whose non-null foreign ``key`` has no match in ``parent``."""
    return (
        child.filter(col(key).isNotNull())
        .join(parent, key, "left_anti")
        .select(*child.columns)
    )


def find_column_violations(
    rows: DataFrame, key: str, not_null: Sequence[str], max_length: Mapping[str, int]
) -> DataFrame:
    """Find each key's distinct constraint violations in a single scan, as (key, column_name, rule, actual_length)."""
    rules = [
        (column, "not_null", lit(None), col(column).isNull()) for column in not_null
    ]
    rules += [
        (column, "max_length", F.length(column), F.length(column) > limit)
        for column, limit in max_length.items()
    ]
    checks = (
        struct(
            lit(column).alias("column_name"),
            lit(rule).alias("rule"),
            length.cast("bigint").alias("actual_length"),
            is_violated.alias("broken"),
        )
        for column, rule, length, is_violated in rules
    )
    return (
        rows.select(key, inline(array(*checks)))
        .filter("broken")
        .drop("broken")
        .distinct()
    )


def explode_findings(rows: DataFrame, **conditions: str) -> DataFrame:
    """Emit each row once per SQL condition it matches, with the condition's name as ``finding``."""
    case_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return rows.selectExpr("*", f"explode(array({case_exprs})) AS finding").filter(
        "finding IS NOT NULL"
    )
