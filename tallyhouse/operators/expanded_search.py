"""Search with query expansion: each query term also matches its inflected forms and synonyms."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyhouse.functions import text
from tallyhouse.functions.inflection import inflection_key
from tallyhouse.operators import search
from tallyhouse.operators.skew import attach
from tallyhouse.operators.text_index import TextIndex, explode_terms
from tallyhouse.sources.scratch import materialize

# British and American spellings that are common in descriptions of goods.
SPELLING_VARIANTS = (
    ("aluminium", "aluminum"),
    ("colour", "color"),
    ("fibre", "fiber"),
    ("flavour", "flavor"),
    ("galvanise", "galvanize"),
    ("grey", "gray"),
    ("jewellery", "jewelry"),
    ("litre", "liter"),
    ("metre", "meter"),
    ("mould", "mold"),
    ("plough", "plow"),
    ("sulphur", "sulfur"),
    ("theatre", "theater"),
    ("tyre", "tire"),
)
# Okapi BM25 saturation parameter for query term frequency.
K3 = 8.0
MAX_RANK_VALUE = 1000


def spelling_thesaurus(spark: SparkSession) -> DataFrame:
    """Return ``SPELLING_VARIANTS`` as a (term, synonym) thesaurus with one row per direction."""
    values_sql = ", ".join(f"{pair}, {pair[::-1]}" for pair in SPELLING_VARIANTS)
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS thesaurus(term, synonym)")


def expand_words(
    words: DataFrame, vocabulary: DataFrame, thesaurus: DataFrame
) -> DataFrame:
    """Expand each inflection key ``word`` to its matching indexed terms, returning (word, term).

    Thesaurus entries (term, synonym) are one-way: any form of the term matches any form of the synonym.
    Matching is case- and accent-insensitive. Entries that are not single words are skipped.
    """
    tokenized_entries = thesaurus.select(
        *(text.terms(col(name)).alias(name) for name in ("term", "synonym"))
    )
    single_word_entries = materialize(
        tokenized_entries.filter("size(term) = 1 AND size(synonym) = 1").selectExpr(
            "term[0] AS word", "synonym[0] AS key"
        )
    )
    synonyms = single_word_entries.select(
        *(inflection_key(col(name)).alias(name) for name in single_word_entries.columns)
    )
    expanded_keys = (
        words.selectExpr("word", "word AS key")
        .union(synonyms.join(words, "word", "left_semi"))
        .distinct()
    )
    return expanded_keys.join(
        vocabulary.withColumn("key", inflection_key(col("term"))), "key"
    ).select("word", "term")


def search_inflected_forms(
    index: TextIndex, searches: DataFrame, master: DataFrame, thesaurus: DataFrame
) -> DataFrame:
    """Run saved searches, expanding each query word to its inflected forms and synonyms.

    All expansions of a query word count as one term with one document frequency, so rare and common forms have
    the same weight. ``score`` is Okapi BM25 with the IDF weight ``log10((N + 0.5) / (df + 0.5))``.
    ``rank_value`` normalizes it to 0-1000, where 1000 is the query's maximum possible score. As in
    ``search_codes``, the ``top_n`` limit is applied before the system filter.
    """
    query_terms = (
        explode_terms(searches, ["query_id"], "query_text")
        .groupBy("query_id", "term")
        .count()
    )
    query_terms = query_terms.groupBy(
        "query_id", inflection_key(col("term")).alias("word")
    ).agg(F.sum("count").alias("query_tf"))
    query_terms = materialize(query_terms)
    expansions = materialize(
        expand_words(query_terms, index.postings.select("term").distinct(), thesaurus)
    )
    merged_postings = index.postings.join(expansions, "term").groupBy(
        col("word").alias("term"), index.key, "doc_len"
    )
    merged_postings = materialize(merged_postings.agg(F.sum("tf").alias("tf")))

    weight_sql = f"log10(({index.n_docs} + 0.5D) / (count + 0.5D)) * {K3 + 1}D * query_tf / ({K3}D + query_tf) AS weight"
    term_weights = attach(
        query_terms.withColumnRenamed("word", "term"),
        merged_postings.groupBy("term").count(),
        "term",
    )
    term_weights = materialize(term_weights.selectExpr("query_id", "term", weight_sql))
    matches = search.match_points(
        replace(index, postings=merged_postings), term_weights
    )
    max_points = F.sum(search.as_points(col("weight") * (search.K1 + 1))).alias("most")
    max_points_by_query = term_weights.groupBy("query_id").agg(max_points)
    rank_value = expr(
        f"int({MAX_RANK_VALUE} * points DIV greatest(most, 1)) AS rank_value"
    )
    hits = search.keep_wanted_system(
        search.cut_to_top_n(matches, searches), master
    ).join(max_points_by_query, "query_id")
    return hits.select(
        "query_id", "code_id", "rank", rank_value, search.as_score(), "system_id"
    )
