"""Distributed vector sums over fixed training batches, re-evaluated as an optimizer updates its parameters.

The batches are materialized once in the shared scratch directory, so failed tasks can simply be retried. Each
evaluation broadcasts the parameters, computes a partial sum per task, and reduces the partial sums slice by slice in a
shuffle. Only one vector is collected to the driver. The summation order is fixed, so the result does not depend on
cluster size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.scratch import materialize, shuffle_cleanup, temporary_tables

BATCHES_PER_TASK, SLICE_LENGTH = 5, 1 << 16
MAX_PARAMETER_BYTES = 32 << 20

# A Batch maps names to 1-D arrays. A Term computes one batch's contribution to the sum for the given parameters.
Batch = Mapping[str, np.ndarray]
Term = Callable[[Batch, np.ndarray], np.ndarray]


@contextmanager
def summing(
    batches: Sequence[Batch], term: Term, spark: SparkSession | None = None
) -> Iterator[Callable[[np.ndarray], np.ndarray]]:
    """Yield a function that sums ``term`` over all ``batches`` for the given parameters; 0 if there are no batches.

    The sum is computed locally if ``spark`` is None or the batches fit in a single task.
    """
    if spark is None or len(batches) <= BATCHES_PER_TASK:
        yield lambda parameters: sum(term(batch, parameters) for batch in batches)
        return
    shards = list(map(list, batched(batches, BATCHES_PER_TASK)))
    with temporary_tables(), shuffle_cleanup(spark):
        df = spark.createDataFrame(
            pa.table(
                {"share": np.arange(len(shards), dtype=np.int32), "batches": shards}
            )
        )
        stored = materialize(df.repartitionById(len(shards), "share"))
        yield lambda parameters: _sum_on_executors(stored, term, parameters)


def _sum_on_executors(
    stored: DataFrame, term: Term, parameters: np.ndarray
) -> np.ndarray:
    if parameters.nbytes > MAX_PARAMETER_BYTES:
        raise ValueError(
            f"The parameters may take at most {MAX_PARAMETER_BYTES} bytes."
        )
    broadcast_params = stored.sparkSession.sparkContext.broadcast(parameters)

    def compute_partial_sums(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            for shard_id, batches in zip(*record_batch.columns):
                total = sum(
                    term(_as_arrays(batch), broadcast_params.value)
                    for batch in batches.values
                )
                for start in range(0, len(total), SLICE_LENGTH):
                    values = (
                        total[start : start + SLICE_LENGTH].astype(np.float64).tobytes()
                    )
                    yield pa.record_batch(
                        {
                            "start": [start],
                            "share": [shard_id.as_py()],
                            "values": [values],
                        }
                    )

    def merge_partial_sums(slices: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(values.as_buffer())
            for values in slices.sort_by("share")["values"]
        )
        return pa.table({"start": slices["start"][:1], "values": [total.tobytes()]})

    try:
        slices = stored.mapInArrow(
            compute_partial_sums, "start bigint, share bigint, values binary"
        )
        summed = (
            slices.groupBy("start")
            .applyInArrow(merge_partial_sums, "start bigint, values binary")
            .toArrow()
        )
    finally:
        broadcast_params.destroy()
    return np.frombuffer(b"".join(summed.sort_by("start")["values"].to_pylist()))


def _as_arrays(batch: pa.StructScalar) -> Batch:
    return {
        name: list_scalar.values.to_numpy(zero_copy_only=False)
        for name, list_scalar in batch.items()
    }
