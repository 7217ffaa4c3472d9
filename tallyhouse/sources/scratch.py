"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import overriding
from tallyhouse.sources import folders

# Maps each DataFrame returned by ``materialize`` to its directory. Only these DataFrames can be released.
_materialized: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# The DataFrames materialized in the innermost ``temporary_tables`` block.
_temporary: ContextVar[list[DataFrame]] = ContextVar("temporary")


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``<spark.checkpoint.dir>/tallyhouse-<application id>``."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/tallyhouse-{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, using ``session`` if provided.

    This truncates the lineage and gives downstream steps column pruning and accurate sizes for join planning.
    """
    spark = session or rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized[materialized_df] = path
    _temporary.get([]).append(materialized_df)
    return materialized_df


def materialize_measured(
    rows: DataFrame, session: SparkSession | None = None, **metrics: Column | str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregates (Columns or SQL expressions) in the same pass."""
    observation = Observation()
    agg_exprs = (
        (F.expr(expr) if isinstance(expr, str) else expr).alias(name)
        for name, expr in metrics.items()
    )
    observed_df = rows.observe(observation, *agg_exprs)
    return materialize(observed_df, session), observation.get


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized.pop(df, None):
            folders.remove_folder(df.sparkSession, path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Release everything materialized in the block on exit. Use when the block writes its results to stored tables."""
    token = _temporary.set(materialized_dfs := [])
    try:
        yield
    finally:
        _temporary.reset(token)
        release(*materialized_dfs)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each query. Use when every step in the block writes its result to storage."""
    return overriding(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )
