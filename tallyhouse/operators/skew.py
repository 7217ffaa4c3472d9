"""Skew-resistant joins, running aggregates and rankings.

A window partitioned by a key sends all of that key's rows to one task. These operators instead
range-partition the rows into evenly sized partitions, aggregate within each partition, and combine
the result with the aggregate of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tallyhouse.sources.scratch import materialize, materialize_measured

SortOrder = Sequence[Column | str]


def attach(
    rows: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``summary`` that was just grouped or joined by ``on``.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Without
    the rebalance hint, the summary would keep its partitioning and pin the hot key to one task.
    """
    return rows.join(summary.hint("rebalance"), on, how)


def build_id_range_filter(batch: DataFrame, column: str, n_ranges: int = 32) -> Column:
    """Build a predicate covering all ids in a materialized ``batch``, for data skipping on tables sorted by id.

    Uses up to ``n_ranges`` ranges, so an outlier does not pull in every id between it and the rest.
    """
    min_id, max_id = batch.agg(F.min(column), F.max(column)).first()
    if min_id is None:
        return lit(False)
    normalized_id = (col(column).cast("double") - min_id) / float(max_id - min_id + 1)
    bucket = least(floor(normalized_id * n_ranges), lit(n_ranges - 1)).alias("cell")
    ranges = batch.groupBy(bucket).agg(F.min(column), F.max(column)).dropna().collect()
    return expr(
        " OR ".join(
            f"({column} >= {lower} AND {column} <= {upper})"
            for _, lower, upper in ranges
        )
    )


def _with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    name: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to ensure both branches see the same partitions.
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_slice", spark_partition_id()
    )
    materialized, metrics = materialize_measured(
        partitioned, n_slices="coalesce(max(_slice), 0) + 1"
    )
    join_key = struct("_slice", *keys).alias("_part")

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = materialized.groupBy("_slice", *keys).agg(aggregate(value).alias("_total"))
    prefix_totals = totals.select(
        join_key, aggregate(col("_total")).over(preceding_window).alias("_carried")
    )
    # Only a partition's first key can start in an earlier partition, so at most one row per partition is broadcast.
    prefix_totals = broadcast(prefix_totals.filter("_carried IS NOT NULL"))

    running_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        materialized.repartitionById(metrics["n_slices"], "_slice")
        .select("*", join_key, aggregate(value).over(running_window).alias("_local"))
        .join(prefix_totals, "_part", "left")
        .select(*rows.columns, combine(col("_local"), col("_carried")).alias(name))
    )


def running_sum(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the running sum of ``value`` per key, including the current row."""
    return _with_running_aggregate(
        rows, keys, order, value, name, F.sum, lambda a, b: coalesce(a + b, a, b)
    )


def running_max(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the running maximum of non-null ``value`` per key, including the current row."""
    return _with_running_aggregate(rows, keys, order, value, name, F.max, greatest)


def with_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each key."""
    return running_sum(rows, keys, order, lit(1), name)


def assign_consecutive_ids(
    rows: DataFrame, order: SortOrder, name: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Assign consecutive ids in ``order``, starting at ``after + 1``. Return the rows and the last id used.

    The ids are deterministic if ``order`` has no ties. The rows are shuffled once.
    """
    # The lower 33 bits of a monotonically increasing id hold the row's index within its partition.
    row_index = monotonically_increasing_id() % (1 << 33)
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    materialized = materialize(
        ordered.withColumns({"_slice": spark_partition_id(), "_place": row_index})
    )

    sizes = dict(materialized.groupBy("_slice").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=after + 1,
        )
    )
    row_id = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice] + _place"
    )
    return materialized.select(*rows.columns, row_id.alias(name)), offsets[-1] - 1


def top_k(rows: DataFrame, keys: Sequence[str], order: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows per key in ``order``, with a 1-based ``rank``."""
    # Up to this threshold, Spark limits each task to k rows per key before the shuffle.
    if k <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rows.withColumn(
            "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = with_row_numbers(rows, keys, order, "rank")
    return ranked.filter(col("rank") <= k).withColumn("rank", col("rank").cast("int"))
