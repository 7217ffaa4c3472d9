"""An idempotent ``foreachBatch`` sink that applies each micro-batch to stored tables exactly once."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources import folders
from tallyhouse.sources.scratch import materialize_measured, temporary_tables
from tallyhouse.sources.store import TableStore, Transaction


def process_available_batches(
    stream_df: DataFrame,
    store: TableStore,
    stream_name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    output_mode: str = "append",
    after_commit: Callable[[], None] | None = None,
) -> None:
    """Call ``process_batch`` on each available micro-batch, then stop.

    The stream resumes from its checkpoint in the store's directory. The batch ID is committed with the
    batch's writes, so a batch that Spark replays after a failure is detected and skipped.
    ``after_commit`` runs after every batch, including replays. Scratch tables are deleted when their batch ends.
    """
    mark_key = f"stream_{stream_name}"
    checkpoint_dir = f"{store.root}/_progress/{stream_name}"

    @temporary_tables()
    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful operators must run once per batch, even on a replay. Reading their output back in the
        # caller's session also restores adaptive query execution, which is disabled in stateful streams.
        materialized_df, metrics = materialize_measured(
            batch_df, store.spark, n_rows="count(*)"
        )
        query_id = json.loads(
            folders.read_text(store.spark, f"{checkpoint_dir}/metadata")
        )["id"]
        with store.transaction() as txn:
            last_commit = txn.before.marks.get(mark_key)
            if last_commit is not None and last_commit["id"] != query_id:
                raise RuntimeError(
                    f"The checkpoint {checkpoint_dir} was replaced; going on would count old rows again."
                )
            # Process the first batch even if it is empty, so that the output tables are created.
            if last_commit is None or (
                batch_id > last_commit["batch"] and metrics["n_rows"]
            ):
                process_batch(txn, materialized_df)
                txn.mark(**{mark_key: {"id": query_id, "batch": batch_id}})
        if after_commit is not None:
            after_commit()

    writer = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    writer.option("checkpointLocation", checkpoint_dir).start().awaitTermination()


def add_counts(
    txn: Transaction, table: str, counts_df: DataFrame, group_keys: Sequence[str]
) -> None:
    """Add a batch's counts to the running totals in a stored table with the same schema."""
    sum_exprs = (
        F.sum(column).alias(column)
        for column in counts_df.columns
        if column not in group_keys
    )
    txn.replace(
        table,
        counts_df.unionByName(txn.before.read(table, like=counts_df))
        .groupBy(*group_keys)
        .agg(*sum_exprs),
    )
