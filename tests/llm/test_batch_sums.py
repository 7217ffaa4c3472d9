from __future__ import annotations

import numpy as np
import pytest

from tallyhouse.llm import batch_sums
from tallyhouse.llm.batch_sums import summing
from tests.support import list_scratch_tables, settings

BATCHES = [
    {
        "x": np.random.default_rng(size).normal(size=size),
        "is_used": np.arange(size) != 1,
    }
    for size in range(17)
]


def scaled(batch, parameters):
    return batch["x"][batch["is_used"]].sum() * parameters


def test_multi_slice_sum_is_bitwise_identical_across_partitionings(spark):
    parameters = np.linspace(-1, 1, 2 * batch_sums.SLICE_LENGTH + 3)
    tables_before = list_scratch_tables(spark)
    with summing(BATCHES, scaled, spark) as compute_sum:
        baseline = compute_sum(parameters)
        with settings(
            spark,
            {
                "spark.sql.files.minPartitionNum": "1",
                "spark.sql.shuffle.partitions": "1",
            },
        ):
            assert np.array_equal(compute_sum(parameters), baseline)
    assert np.allclose(
        baseline,
        sum(scaled(batch, parameters) for batch in BATCHES),
        rtol=1e-12,
        atol=0,
    )
    assert list_scratch_tables(spark) == tables_before


def test_rejects_parameters_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(batch_sums, "MAX_PARAMETER_BYTES", 8)
    with pytest.raises(ValueError, match="at most 8 bytes"), summing(
        BATCHES, scaled, spark
    ) as compute_sum:
        compute_sum(np.ones(2))


def test_empty_input_sums_to_zero(spark):
    with summing([], scaled, spark) as compute_sum:
        assert compute_sum(np.ones(2)) == 0
