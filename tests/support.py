"""Helpers for building input directories and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.store import Snapshot, TableStore
from tallyhouse.sources.tables import SCHEMAS, table_path

# Makes a few thousand rows behave like a large table: no broadcast joins, no partition coalescing.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


class Stopped(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_at_commit(number: int, published: bool = False) -> Iterator[None]:
    """Simulate a crash at commit ``number``, with all files written. If ``published``, publish that commit first."""
    original_publish = TableStore.publish
    commit_counter = count(1)

    def publish_or_crash(store: TableStore, snapshot: Snapshot) -> None:
        current_commit = next(commit_counter)
        if current_commit < number or (published and current_commit == number):
            original_publish(store, snapshot)
        # Fail all later commits too, since a killed process cannot retry.
        if current_commit >= number:
            raise Stopped("Stopped")

    with patch.object(TableStore, "publish", publish_or_crash), pytest.raises(
        (Stopped, StreamingQueryException), match="Stopped"
    ):
        yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def get_latest_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    baseline_id, plans = get_latest_execution_id(), []
    yield plans
    executions = map(
        status_store.execution, range(baseline_id + 1, get_latest_execution_id() + 1)
    )
    plans += (
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    )


def collect_scan_metrics(df: DataFrame, table: str) -> Counter:
    """Run the query and return the number of 'files' and 'rows' scanned from a stored table."""
    df.collect()
    totals = Counter()
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node_type = (node := nodes.pop()).getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif (
            node_type == "FileSourceScanExec"
            and f"/{table}/" in node.relation().location().rootPaths().toString()
        ):
            metrics = node.metrics()
            totals.update(
                files=metrics.apply("numFiles").value(),
                rows=metrics.apply("numOutputRows").value(),
            )
        nodes += (
            node.children().apply(index) for index in range(node.children().size())
        )
    return totals


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    """Return the paths of the intermediate tables currently in the checkpoint directory."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rows-*"))


def _to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame, padding short rows with nulls. ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def write_tables(input_dir: Path | str, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Append one Parquet file to each named input table in ``input_dir``."""
    for name, rows in tables.items():
        table_dir = Path(table_path(str(input_dir), name))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(rows, name), table_dir / f"{uuid4().hex}.parquet"
        )
    return str(input_dir)


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(input_dir, name))
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples sorted by value, with nulls last and timestamps in UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    utc_type = pa.timestamp("us", "UTC")
    columns = [
        (column.cast(utc_type) if pa.types.is_timestamp(column.type) else column)
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_matches_sql(result_df: DataFrame, input_dir: str, sql: str) -> None:
    """Assert that column names and rows match the SQL result, ignoring row order. Floats use 11 significant digits."""

    def to_multiset(data: DataFrame | pa.Table) -> Counter:
        return Counter(
            tuple(float(f"{v:.11g}") if isinstance(v, float) else v for v in row)
            for row in to_sorted_tuples(data)
        )

    expected = run_sql(input_dir, sql)
    assert result_df.columns == expected.column_names
    actual_rows = to_multiset(result_df)
    expected_rows = to_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])
