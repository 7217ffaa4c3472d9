"""Inverted index, stored as a table of postings (term, <key>, tf, doc_len).

Postings may include a *document length row* for each non-empty document, with an empty term and the length as ``tf``.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_distinct,
    explode_outer,
    expr,
    lit,
    xxhash64,
)

from tallyhouse.functions.text import singular, terms, words
from tallyhouse.operators.skew import attach
from tallyhouse.sources.scratch import materialize

IS_DOC_LENGTH_ROW = "(term = '')"
# Number of postings sampled to compute range boundaries: per range, overall minimum and overall maximum.
_DRAWN_PER_RANGE = 100
_MIN_DRAWN = 10_000
_MAX_DRAWN = 1_000_000


@dataclass(frozen=True)
class TextIndex:
    """Materialized postings, with the number of non-empty documents and their total length."""

    postings: DataFrame
    key: str
    n_docs: int
    total_len: int

    @classmethod
    def measure(cls, postings: DataFrame, key: str) -> TextIndex:
        """Create an index from materialized postings, computing the document count and total length."""
        n_docs, total_len = postings.agg(count_distinct(key), F.sum("tf")).first()
        return cls(postings, key, n_docs, total_len or 0)

    @classmethod
    def of_documents(
        cls,
        documents: DataFrame,
        key: str,
        column: str,
        term_filter: DataFrame | None = None,
    ) -> TextIndex:
        """Materialize ``build_text_index`` in scratch space, for searches that need no persistent index."""
        rows, totals = observe_index_totals(
            build_text_index(documents, key, column, term_filter)
        )
        return cls(
            materialize(rows.filter(f"NOT {IS_DOC_LENGTH_ROW}")),
            key,
            totals.get["n_docs"],
            totals.get["total_len"],
        )

    @property
    def avg_len(self) -> float:
        """The mean document length in terms; 1 for an empty index."""
        return self.total_len / self.n_docs if self.n_docs else 1.0

    def idf(self, doc_freq: str) -> str:
        """Return SQL for the non-negative BM25 IDF, given the SQL expression ``doc_freq``."""
        return f"ln(1 + ({self.n_docs} - {doc_freq} + 0.5D) / ({doc_freq} + 0.5D))"


def _explode_non_null(
    rows: DataFrame, keys: Sequence[Column | str], array: Column | str, name: str
) -> DataFrame:
    # A plain explode makes Spark filter on the array's size first, which would tokenize each text twice.
    return rows.select(*keys, explode_outer(array).alias(name)).filter(
        col(name).isNotNull()
    )


def explode_terms(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return (*keys, term) for every occurrence of a term in ``column``."""
    tokens = _explode_non_null(rows, keys, words(col(column)), "word")
    return tokens.select(*keys, singular(col("word")).alias("term"))


def explode_distinct_terms(
    rows: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return (*keys, term) for each distinct term in a row, without a shuffle."""
    return _explode_non_null(
        rows.withColumn("_terms", array_distinct(terms(col(column)))),
        keys,
        "_terms",
        "term",
    )


def build_text_index(
    documents: DataFrame, key: str, column: str, term_filter: DataFrame | None = None
) -> DataFrame:
    """Build postings, including document length rows, from one row per document.

    ``term_filter`` is an optional materialized table of the terms to index. Documents are repartitioned
    by key before tokenization, so the aggregation needs no further shuffle.
    """
    tokenized = documents.repartition(key).select(
        key, words(col(column)).alias("words")
    )
    with_doc_len = tokenized.selectExpr("*", "bigint(size(words)) AS doc_len")
    tokens = _explode_non_null(
        with_doc_len,
        [key, "doc_len"],
        expr("if(doc_len > 0, words || array(''), NULL)"),
        "word",
    )
    tokens = tokens.withColumn("term", singular(col("word")))
    if term_filter is not None:
        tokens = tokens.join(
            term_filter.selectExpr("explode(array(term, '')) AS term").distinct(),
            "term",
            "left_semi",
        )
    counts = tokens.groupBy(key, "doc_len", "term").agg(F.count("*").alias("tf"))
    return counts.selectExpr(
        "term", key, f"if({IS_DOC_LENGTH_ROW}, doc_len, tf) AS tf", "doc_len"
    )


def index_document_parts(
    parts: DataFrame,
    key: str,
    column: str,
    counted: DataFrame | None = None,
    with_lengths: bool = False,
) -> DataFrame:
    """Build postings for documents split into any number of parts at word boundaries.

    ``counted`` holds postings from earlier parts to merge in. Parts are pre-aggregated in their input
    partitions, so even a document that makes up most of the corpus is spread over many tasks.
    """
    counts = explode_terms(parts, [key], column).withColumn("tf", lit(1).cast("bigint"))
    if counted is not None:
        counts = counts.unionByName(counted.select(key, "term", "tf"))
    counts = counts.groupBy(key, "term").agg(F.sum("tf").alias("tf"))
    lengths = counts.groupBy(key).agg(F.sum("tf").alias("doc_len"))
    postings = attach(counts, lengths, key).select("term", key, "tf", "doc_len")
    if with_lengths:
        # Match the join's implicit not-null filter so both branches reuse the same shuffle.
        return postings.union(
            lengths.filter(col(key).isNotNull()).selectExpr(
                "''", key, "doc_len", "doc_len"
            )
        )
    return postings


def observe_index_totals(postings: DataFrame) -> tuple[DataFrame, Observation]:
    """Observe ``n_rows``, ``n_docs`` and ``total_len`` on write. ``postings`` must include document length rows."""
    observation = Observation()
    metrics = (
        f"count_if({IS_DOC_LENGTH_ROW}) AS n_docs",
        f"coalesce(sum(if({IS_DOC_LENGTH_ROW}, tf, 0)), 0) AS total_len",
    )
    return (
        postings.observe(observation, expr("count(*) AS n_rows"), *map(expr, metrics)),
        observation,
    )


def compute_term_bounds(sample: DataFrame, key: str, n_ranges: int) -> list[str]:
    """Estimate from ``sample`` the boundary terms that split postings into equal ranges. Frequent terms may repeat."""
    sample_size = min(max(_DRAWN_PER_RANGE * n_ranges, _MIN_DRAWN), _MAX_DRAWN)
    counts = sorted(
        sample.orderBy(xxhash64("term", key))
        .limit(sample_size)
        .groupBy("term")
        .count()
        .collect()
    )
    cum_counts = list(accumulate(count for _, count in counts))
    return [
        counts[bisect(cum_counts, cum_counts[-1] * i // n_ranges)].term
        for i in range(1, n_ranges)
        if counts
    ]


def repartition_by_term_range(
    postings: DataFrame, key: str, bounds: Sequence[str]
) -> DataFrame:
    """Range-partition postings by ``bounds``, hashing a boundary term's rows across its adjacent ranges.

    Spark's built-in range partitioning would compute the postings twice, because it samples them first.
    """
    # Terms are alphanumeric, so they are safe to inline. Two binary searches count the bounds < and <= each term.
    bounds_sql = f"split('{' '.join(bounds)}', ' ')"
    rows = postings.selectExpr("*", "0 AS _first", "0 AS _last")
    for stride in (1 << bit for bit in reversed(range(len(bounds).bit_length()))):
        step_exprs = (
            f"{name} + if(get({bounds_sql}, {name} + {stride - 1}) {op} term, {stride}, 0) AS {name}"
            for name, op in (("_first", "<"), ("_last", "<="))
        )
        rows = rows.selectExpr(*postings.columns, *step_exprs)
    rows = rows.selectExpr(
        *postings.columns, f"_first + pmod(hash({key}), _last - _first + 1) AS _range"
    )
    return rows.repartitionById(len(bounds) + 1, "_range").drop("_range")


def posting_changes(parts: DataFrame, key: str, column: str) -> DataFrame:
    """Compute term frequency deltas (term, <key>, tf) from added (``sign`` 1) and removed (``sign`` -1) texts.

    ``is_one_way`` is true if the term occurs only in added texts or only in removed ones.
    """
    grouped = explode_terms(parts, [key, "sign"], column).groupBy("term", key)
    return grouped.agg(
        expr("sum(sign) AS tf"), expr("abs(sum(sign)) = count(*) AS is_one_way")
    ).filter("tf != 0")


def compute_net_counts(
    deltas: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Sum a signed ``column`` per key, dropping keys that net to zero."""
    return (
        deltas.groupBy(*keys).agg(F.sum(column).alias(column)).filter(col(column) != 0)
    )


def compute_term_statistics(index: TextIndex) -> DataFrame:
    """Return the vocabulary as (term, df, total_tf, max_tf, idf)."""
    vocabulary = index.postings.groupBy("term").agg(
        F.count("*").alias("df"),
        F.sum("tf").alias("total_tf"),
        F.max("tf").alias("max_tf"),
    )
    return vocabulary.withColumn("idf", expr(index.idf("df")))
