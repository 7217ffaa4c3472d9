"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The edge count never
grows, and the iteration count is logarithmic in practice, even for long chains. Neighbours are only
aggregated to their minimum, so a high-degree node's edges are not collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.operators.skew import attach
from tallyhouse.sources.scratch import materialize, materialize_measured, release

# Target edges per file in each iteration. Avoids writing one small file per shuffle partition for small graphs.
_EDGES_PER_FILE = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated node in ``edges`` (a, b) with its component's minimum node id, as (node, component)."""
    canonical_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges, metrics = materialize_measured(
        canonical_edges.distinct(), n_files=f"count(*) div {_EDGES_PER_FILE} + 1"
    )
    n_files = max(
        metrics["n_files"], edges.sparkSession.sparkContext.defaultParallelism
    )
    while True:
        adjacency = edges.selectExpr(
            "inline(array(struct(high AS node, low AS other), struct(low AS node, high AS other)))"
        )
        nodes, metrics = materialize_measured(
            adjacency.groupBy("node")
            .agg(
                expr("least(node, min(other)) AS component"),
                expr("count(*) AS n_links"),
            )
            .coalesce(n_files),
            # At convergence every component is a star, so only its centre can have more than one edge.
            unsettled="count_if(component < node AND n_links > 1)",
        )
        if not metrics["unsettled"]:
            return nodes.select("node", "component")

        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        large_star = (
            edges.join(nodes, expr("low = node"))
            .selectExpr("high", "component AS low")
            .distinct()
        )
        # Small-star: connect each node and its smaller neighbours to their minimum.
        centres = large_star.groupBy("high").agg(F.min("low").alias("centre"))
        small_star = attach(large_star, centres, "high").selectExpr(
            "if(low = centre, high, low) AS high", "centre AS low"
        )
        previous_edges = edges
        edges = materialize(small_star.distinct().coalesce(n_files))
        release(previous_edges, nodes)
