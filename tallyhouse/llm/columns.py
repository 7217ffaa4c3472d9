"""Helpers for building column expressions over full document texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Bytes of text a Python worker processes at a time, regardless of Spark's Arrow batch size.
CHUNK_BYTES = 1 << 20
# Spark's default batches hold 10,000 full texts, and each is buffered several times off-heap on the executor.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * CHUNK_BYTES


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def sanitize_text(text: Column | str) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def chunk_slices(values: pa.Array, n_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that divide a string or binary array into chunks of about ``n_bytes``, never splitting a value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    chunk_starts = np.flatnonzero(
        np.diff(np.cumsum(sizes) // n_bytes, prepend=-1)
    ).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(values)])


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless already configured. Call this before processing full texts."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def map_values(
    values: Column, batch_fn: Callable[[list], list], result_type: str
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF. It takes a list of complete ``values`` and returns one result per value."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in chunk_slices(batch):
                yield pa.array(batch_fn(batch[row_slice].to_pylist()), arrow_type)

    # The UDF is deterministic; the flag only stops the optimizer from re-evaluating it for each reference.
    return arrow_udf(apply_in_chunks, spark_type).asNondeterministic()(values)
