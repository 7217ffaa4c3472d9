"""Test that operators stay correct and parallel on skewed data, where one key holds a third of the rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id

from tallyhouse.operators import skew
from tallyhouse.operators.components import connected_components
from tests.support import (
    LARGE_INPUT_CONF,
    get_executed_plan,
    create_dataframe,
    settings,
    to_sorted_tuples,
)


@pytest.fixture
def rows(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield spark.range(0, 9000, 1, 8).selectExpr(
            "id",
            "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 100 END AS key",
            "hash(id) % 5 AS moment",
            "nullif(pmod(hash(id, 1), 1000), 3) AS value",
        )


@pytest.mark.parametrize(
    ("operator", "aggregate"), [(skew.running_sum, F.sum), (skew.running_max, F.max)]
)
def test_running_aggregates_match_window_function_and_split_hot_key(
    rows, operator, aggregate
):
    result_df = operator(rows, ["key"], ["moment", "id"], col("value"), "total")
    expected_df = rows.withColumn(
        "total",
        aggregate("value").over(Window.partitionBy("key").orderBy("moment", "id")),
    )
    partitioned_rows = to_sorted_tuples(
        result_df.withColumn("task", spark_partition_id())
    )
    assert [row[:-1] for row in partitioned_rows] == to_sorted_tuples(expected_df)
    assert (
        len({partition_id for _, key, *_, partition_id in partitioned_rows if key == 7})
        >= 3
    )


def test_consecutive_ids_follow_sort_order_without_gaps(rows):
    numbered_df, last_id = skew.assign_consecutive_ids(
        rows, [desc("id")], "number", after=2**40
    )
    assert last_id == 2**40 + 9000
    assert to_sorted_tuples(numbered_df.select("id", "number")) == [
        (n, last_id - n) for n in range(9000)
    ]


@pytest.mark.parametrize("k", [3, 2000])
def test_top_k_matches_window_function_for_small_and_large_k(rows, k):
    ranked_df = rows.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    )
    assert to_sorted_tuples(
        skew.top_k(rows, ["key"], ["value", "id"], k)
    ) == to_sorted_tuples(ranked_df.filter(col("rank") <= k))


def test_attach_enables_skew_join_optimization(rows):
    counts_df = rows.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(rows.join(counts_df, "key"))
    assert "skew=true" in get_executed_plan(skew.attach(rows, counts_df, "key"))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(400, 700))]
    edges += [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(200)]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        create_dataframe(spark, edges + [(5000, 5000)], "a bigint, b bigint")
    )
    assert to_sorted_tuples(result_df) == sorted(
        (node, min(component)) for node, component in components.items()
    )


@pytest.mark.parametrize(
    "ids", [[], [7], [-(2**63), 0, 2**63 - 1], [5, *range(9000, 9100), None]]
)
def test_id_range_filter_keeps_batch_ids_and_excludes_gaps(spark, ids):
    stored_df = create_dataframe(spark, zip([*ids, 4000]), "id bigint")
    filtered_df = stored_df.filter(
        skew.build_id_range_filter(create_dataframe(spark, zip(ids), "id bigint"), "id")
    )
    assert to_sorted_tuples(filtered_df) == [
        (row_id,) for row_id in ids if row_id is not None
    ]
