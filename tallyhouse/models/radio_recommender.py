"""Recommend unheard tracks for each session, ranked by popularity within its cluster of similar sessions.

Clusters (the ``taste`` column) come from label propagation on the bipartite session-track graph (Barber and Clark,
"Detecting network communities by propagating labels under constraints", 2009). Each iteration uses every listen
and is linear in the number of listens: no track-to-track pairs are generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tallyhouse.operators.skew import attach, with_row_numbers, top_k
from tallyhouse.sources.scratch import materialize, materialize_measured

N_ITERATIONS = 6


def _assign_clusters(edges: DataFrame, node_col: str, total: int) -> DataFrame:
    """Assign each node to the cluster where its edge weight most exceeds that expected from the cluster's overall share."""
    cluster_shares = edges.groupBy("taste").agg(expr(f"sum(weight) / {total} AS share"))
    return materialize(
        attach(edges, cluster_shares, "taste")
        .groupBy(node_col, "taste")
        .agg(expr(f"sum(weight) - max({node_col}_weight * share) AS excess"))
        .groupBy(node_col)
        .agg(expr("max(struct(excess, taste)).taste AS taste"))
    )


def cluster_sessions(
    interactions: DataFrame, n_iterations: int = N_ITERATIONS
) -> DataFrame:
    """Return (session_id, taste) from distinct (session_id, media_id, n_sessions) rows; ``n_sessions`` is per track."""
    # Down-weight popular tracks, which say little about taste. Integer weights make the sums order-independent.
    edges = interactions.selectExpr(
        "session_id", "media_id", "bigint(1e6 / sqrt(n_sessions)) + 1 AS weight"
    )
    weighted = edges
    for node_col in ("session_id", "media_id"):
        weighted = attach(
            weighted,
            edges.groupBy(node_col).agg(F.sum("weight").alias(f"{node_col}_weight")),
            node_col,
        )
    edges, metrics = materialize_measured(weighted, total="coalesce(sum(weight), 1)")

    session_clusters = _assign_clusters(
        edges.withColumn("taste", col("media_id")), "session_id", **metrics
    )
    for _ in range(n_iterations - 1):
        track_clusters = _assign_clusters(
            edges.join(session_clusters, "session_id"), "media_id", **metrics
        )
        session_clusters = _assign_clusters(
            edges.join(track_clusters, "media_id"), "session_id", **metrics
        )
    return session_clusters


def recommend_tracks(listens: DataFrame, n: int = 5) -> DataFrame:
    """Return (session_id, rank, media_id) for ``n`` unheard tracks per session in ``listens`` (session_id, media_id).

    Tracks are ranked by session count within the session's cluster, then backfilled by global popularity.
    """
    interactions = materialize(listens.select("session_id", "media_id").distinct())
    interactions = attach(
        interactions,
        interactions.groupBy("media_id").agg(expr("count(*) AS n_sessions")),
        "media_id",
    )
    interactions = materialize(
        with_row_numbers(interactions, ["session_id"], ["media_id"], "number")
    )
    # Each listen counts towards two rankings: its cluster's and the global one.
    clustered = interactions.join(
        cluster_sessions(interactions), "session_id"
    ).selectExpr(
        *interactions.columns,
        "inline(array((false AS is_general, taste), (true AS is_general, 0L AS taste)))",
    )
    ranking_key = ["is_general", "taste"]
    track_counts = materialize(
        clustered.groupBy(*ranking_key, "media_id", "n_sessions").count()
    )
    rankings = with_row_numbers(
        track_counts,
        ranking_key,
        [desc("count"), desc("n_sessions"), "media_id"],
        "place",
    )

    # For a session that has heard k tracks, the top k + n of a ranking contain at least n unheard tracks.
    candidate_ranks = (
        f"explode(sequence(if(number = 1, 1, number + {n}), number + {n})) AS place"
    )
    candidates = (
        attach(
            clustered.selectExpr("session_id", *ranking_key, candidate_ranks),
            rankings,
            [*ranking_key, "place"],
        )
        .groupBy("session_id", "media_id")
        .agg(expr("min(struct(is_general, place)) AS standing"))
        .join(interactions, ["session_id", "media_id"], "left_anti")
    )
    return top_k(candidates, ["session_id"], ["standing"], n).select(
        "session_id", "rank", "media_id"
    )
