from __future__ import annotations

from pathlib import Path
from unittest.mock import MagicMock
from urllib.parse import urlparse

import pytest

from tallyhouse.sources.scratch import materialize, release, new_scratch_path
from tallyhouse.sources.store import TableStore
from tests.support import create_dataframe, to_sorted_tuples


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    store = TableStore(spark, str(tmp_path / "with space" / "day=1"))
    with store.transaction() as txn:
        txn.replace(
            "parts",
            create_dataframe(
                spark, [(1, "1"), (2, "01"), (3, "11")], "n int, part string"
            ),
            "part",
        )
        txn.mark(step=1)
    return store


def test_failed_write_aborts_transaction(spark, store):
    with pytest.raises(Exception, match="no good"), store.transaction() as txn:
        txn.replace("fine", spark.range(3))
        txn.replace("broken", spark.range(3).filter("raise_error('no good') IS NULL"))
        txn.mark(step=2)
    snapshot = store.snapshot()
    assert (snapshot.version, snapshot.marks, list(snapshot.tables)) == (
        1,
        {"step": 1},
        ["parts"],
    )


def test_replace_partitions_preserves_other_partitions_and_old_snapshots(spark, store):
    old_snapshot = store.snapshot()
    with store.transaction() as txn:
        txn.replace_partitions(
            "parts",
            create_dataframe(spark, [(9, "2")], "n int, part string"),
            "part",
            ["1", "2"],
        )
    assert to_sorted_tuples(store.read("parts")) == [(2, "01"), (3, "11"), (9, "2")]
    assert to_sorted_tuples(old_snapshot.read("parts")) == [
        (1, "1"),
        (2, "01"),
        (3, "11"),
    ]


def test_empty_table_preserves_schema(store):
    with store.transaction() as txn:
        txn.replace("parts", store.read("parts").limit(0), "part")
    assert (store.read("parts").dtypes, to_sorted_tuples(store.read("parts"))) == (
        [("n", "int"), ("part", "string")],
        [],
    )


def test_second_concurrent_commit_fails(store):
    with pytest.raises(FileExistsError), store.transaction() as slow_txn:
        slow_txn.mark(step="slower")
        with store.transaction() as fast_txn:
            fast_txn.mark(step="faster")
    assert store.snapshot().marks == {"step": "faster"}


def test_append_rejects_schema_mismatch(spark, store):
    with pytest.raises(ValueError, match="columns"), store.transaction() as txn:
        txn.append(
            "parts",
            create_dataframe(spark, [("x", "1")], "n string, part string"),
            "part",
        )


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "rows")


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    materialized_df = materialize(input_df)
    files = [Path(urlparse(file).path) for file in materialized_df.inputFiles()]

    release(input_df, materialized_df.select("id"))
    assert input_df.count() == materialized_df.count() == 3
    release(materialized_df)
    assert files and not any(map(Path.exists, files))
