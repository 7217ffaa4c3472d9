"""Audit how well the search documents cover codes and customer descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, count, expr, lit

from tallyhouse.functions import text
from tallyhouse.operators.constraints import explode_findings
from tallyhouse.operators.skew import attach
from tallyhouse.operators.text_index import explode_distinct_terms


def conflicting_descriptions(history: DataFrame, paths: DataFrame) -> DataFrame:
    """Find normalized descriptions with multiple codes, along with the most frequent code and lowest common ancestor.

    ``paths`` comes from ``code_paths``. The common prefix of a set of paths equals that of the first
    and last in sort order, so only two paths per description are needed.
    """
    wording_counts = (
        history.groupBy(text.wording(col("description")).alias("wording"), "code_id")
        .agg(count("*").alias("n_filed"))
        .filter("wording != ''")
    )
    conflicts = (
        wording_counts.join(paths, "code_id")
        .groupBy("wording")
        .agg(
            expr("sum(n_filed) AS n_rows"),
            expr("count(*) AS n_codes"),
            expr("min_by(code_id, struct(-n_filed, code_id)) AS top_code_id"),
            expr("min(path) AS first_path"),
            expr("max(path) AS last_path"),
        )
        .filter("n_codes > 1")
    )
    common_ancestor = (
        "try_element_at(array_intersect(first_path, last_path), -1) AS common_code_id"
    )
    return conflicts.selectExpr(
        "wording", "n_rows", "n_codes", "top_code_id", common_ancestor
    )


def document_coverage(
    master: DataFrame, documents: DataFrame, valid_rows: DataFrame
) -> DataFrame:
    """Report missing, stale and blank documents, and queued text with no document, as (code_id, finding, n_queued)."""
    has_terms = array_size(text.words(col("description"))) > 0
    stored = documents.select(
        "code_id", coalesce(has_terms, lit(False)).alias("searchable")
    )
    queue_counts = valid_rows.groupBy("code_id").agg(
        count("description").alias("n_queued")
    )
    codes = (
        master.select("code_id", "is_taxable")
        .join(queue_counts, "code_id", "left")
        .join(stored, "code_id", "full")
    )
    return explode_findings(
        codes,
        missing_document="is_taxable AND searchable IS NULL",
        stale_document="searchable IS NOT NULL AND is_taxable IS NOT TRUE",
        blank_document="NOT searchable",
        lost_text="searchable IS NULL AND n_queued > 0",
    ).selectExpr("code_id", "finding", "coalesce(n_queued, 0) AS n_queued")


def description_match_stats(documents: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """For each code, count the queued rows its document matches or fully covers, and the new terms they add."""
    queued_terms = explode_distinct_terms(
        valid_rows.join(documents, "code_id", "left_semi"),
        ["id", "code_id"],
        "description",
    )
    document_terms = explode_distinct_terms(
        documents, ["code_id"], "description"
    ).withColumn("held", lit(True))
    # The description length limit bounds the size of each collected new_terms array.
    row_matches = (
        attach(queued_terms, document_terms, ["code_id", "term"], "left")
        .groupBy("code_id", "id")
        .agg(
            expr("count(held) > 0 AS found"),
            expr("collect_list(if(held, NULL, term)) AS new_terms"),
        )
    )
    return (
        row_matches.selectExpr(
            "code_id", "found", "posexplode_outer(new_terms) AS (place, term)"
        )
        .withColumn("first_of_row", expr("coalesce(place, 0) = 0"))
        .groupBy("code_id")
        .agg(
            expr("count_if(first_of_row) AS n_rows"),
            expr("count_if(first_of_row AND found) AS n_found"),
            expr("count_if(term IS NULL) AS n_covered"),
            expr("count(DISTINCT term) AS n_new_terms"),
        )
    )
