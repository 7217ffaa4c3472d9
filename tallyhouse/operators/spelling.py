"""Spelling suggestions for out-of-vocabulary terms.

If a word is split into three segments, two edits leave at least one segment intact and shifted by at
most two positions (Li et al., "Pass-Join", 2011). Joining on segments finds every word within edit
distance two without comparing each unknown term with the whole vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, levenshtein

from tallyhouse.operators.skew import attach
from tallyhouse.sources.scratch import materialize

MAX_EDITS = 2


def _explode_segment_bounds(rows: DataFrame, max_edits: int) -> DataFrame:
    """Explode to one row per segment of a word of ``size`` characters, adding its ``start`` and ``width``."""
    n_segments = max_edits + 1
    return (
        rows.selectExpr("*", f"explode(sequence(0, {max_edits})) AS piece")
        .selectExpr("*", f"size * piece DIV {n_segments} AS start")
        .selectExpr("*", f"size * (piece + 1) DIV {n_segments} - start AS width")
    )


def suggest_terms(
    query_terms: DataFrame, vocabulary: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Return ``query_terms`` rows whose ``term`` is not in ``vocabulary`` (term, df), plus (suggestion, distance, df).

    Candidates are ranked by lowest edit distance, then highest document frequency, then code point order.
    All three added columns are null if no candidate is within ``max_edits``.
    """
    vocabulary = materialize(vocabulary)
    unknown = materialize(query_terms.join(vocabulary, "term", "left_anti"))

    known = _explode_segment_bounds(
        vocabulary.selectExpr("term AS suggestion", "df", "length(term) AS size"),
        max_edits,
    )
    known = known.selectExpr(
        "suggestion",
        "df",
        "size",
        "piece",
        "substring(suggestion, start + 1, width) AS letters",
    )

    sizes_expr = f"explode(sequence(greatest(length(term) - {max_edits}, 1), length(term) + {max_edits})) AS size"
    probes = (
        _explode_segment_bounds(unknown.selectExpr("term", sizes_expr), max_edits)
        .selectExpr(
            "*", f"explode(sequence(start - {max_edits}, start + {max_edits})) AS moved"
        )
        .filter("moved >= 0 AND moved + width <= length(term)")
        .selectExpr(
            "term", "size", "piece", "substring(term, moved + 1, width) AS letters"
        )
        .distinct()
    )
    best_matches = (
        probes.join(known, ["size", "piece", "letters"])
        .withColumn("distance", levenshtein("term", "suggestion", max_edits))
        .filter("distance >= 0")
        .groupBy("term")
        .agg(
            expr(
                "min_by(struct(suggestion, distance, df), struct(distance, -df, suggestion)) AS best"
            )
        )
    )
    return attach(unknown, best_matches, "term", "left").select(
        *query_terms.columns, "best.*"
    )
