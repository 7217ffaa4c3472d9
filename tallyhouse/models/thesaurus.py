"""Learn synonym mappings from customer terms to official terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_distinct,
    explode,
    expr,
    log,
    struct,
)

from tallyhouse.functions import text
from tallyhouse.operators.skew import attach
from tallyhouse.sources.scratch import materialize


def learn_synonyms(
    history: DataFrame,
    master: DataFrame,
    min_codes: int = 2,
    min_confidence: float = 0.5,
    min_evidence: float = 9.0,
) -> DataFrame:
    """Find terms that customers use in place of official ones, as (term, synonym, n_codes, confidence, lift).

    A description *substitutes* ``term`` for ``synonym`` if it contains ``term`` but not ``synonym``, and
    the reverse holds for its code's official description. Terms that only co-occur with an official term,
    such as brand names, do not count. Support is counted in distinct codes rather than rows, so a single
    high-volume code cannot create a rule. ``confidence`` is the fraction of codes with the customer term
    that show the substitution, ``lift`` is its ratio to the base rate, and ``n_codes * ln(lift)`` must reach
    ``min_evidence``. A term at edit distance 1 from a long official term needs only one code, since such a
    match is unlikely to be coincidental. Numbers and codes without an official description are ignored.
    """
    terms = F.filter(
        array_distinct(text.terms(col("description"))),
        lambda term: ~term.rlike(r"\p{N}"),
    )
    term_diffs = materialize(
        history.select("code_id", terms.alias("said"))
        .join(
            master.filter("description IS NOT NULL").select(
                "code_id", terms.alias("official")
            ),
            "code_id",
        )
        .selectExpr(
            "code_id",
            "array_except(said, official) AS added",
            "array_except(official, said) AS omitted",
        )
    )
    total_codes = term_diffs.agg(count_distinct("code_id")).first()[0]

    def count_codes_per_term(
        array_col: str, term_col: str, count_col: str
    ) -> DataFrame:
        exploded = term_diffs.select("code_id", explode(array_col).alias(term_col))
        return exploded.groupBy(term_col).agg(
            count_distinct("code_id").alias(count_col)
        )

    is_misspelling = expr("length(synonym) > 4 AND levenshtein(term, synonym, 1) = 1")
    added_terms = term_diffs.selectExpr("code_id", "omitted", "explode(added) AS term")
    substitutions = (
        attach(added_terms, count_codes_per_term("added", "term", "n_adding"), "term")
        .select("code_id", "term", "n_adding", explode("omitted").alias("synonym"))
        .filter((col("n_adding") >= min_codes) | is_misspelling)
        # Grouping directly by term would reuse the join's partitioning and prevent splitting a skewed term.
        .groupBy(struct("term", "synonym").alias("pair"), "n_adding")
        .agg(count_distinct("code_id").alias("n_codes"))
        .selectExpr("pair.*", "n_codes", "n_codes / n_adding AS confidence")
        .filter(col("confidence") >= min_confidence)
    )
    has_enough_evidence = (col("n_codes") >= min_codes) & (
        col("n_codes") * log("lift") >= min_evidence
    )
    return (
        attach(
            substitutions,
            count_codes_per_term("omitted", "synonym", "n_omitting"),
            "synonym",
        )
        .selectExpr(
            "term",
            "synonym",
            "n_codes",
            "confidence",
            f"confidence * {total_codes} / n_omitting AS lift",
        )
        .filter(has_enough_evidence | is_misspelling)
    )
