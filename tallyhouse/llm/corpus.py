"""Utilities for reading, sampling and filtering document tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, substring, when, xxhash64

from tallyhouse.llm.columns import sanitize_text
from tallyhouse.operators.skew import top_k
from tallyhouse.sources.scratch import materialize_measured
from tallyhouse.sources.tables import table_path

# Key sets up to this size are broadcast. Larger ones use a shuffle join.
MAX_BROADCAST_KEYS = 2_000_000
MAX_LABELS = 250


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table with all columns present in its Parquet files."""
    return spark.read.parquet(table_path(folder, name))


def materialize_distinct_keys(keys: DataFrame) -> DataFrame:
    """Deduplicate and materialize one or two fixed-width key columns, adding a broadcast hint if small enough."""
    keys_df, metrics = materialize_measured(keys.distinct(), n_keys="count(*)")
    return broadcast(keys_df) if metrics["n_keys"] <= MAX_BROADCAST_KEYS else keys_df


def exclude_doc_ids(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``doc_id``, preserving the schema and rows with a null id."""
    return docs.join(
        materialize_distinct_keys(rejected.select("doc_id")), "doc_id", "left_anti"
    ).select(docs["*"])


def downsample_by_label(rows: DataFrame, n_rows: int) -> DataFrame:
    """Sample about ``n_rows`` rows per non-null ``label`` without shuffling the rows.

    Keeps the rows with the lowest values of the 64-bit hash column ``draw``.
    """
    label_counts = (
        rows.filter("label IS NOT NULL")
        .groupBy("label")
        .count()
        .orderBy("label")
        .take(MAX_LABELS + 1)
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"A model can tell at most {MAX_LABELS} labels apart.")
    fraction = when(lit(False), 0.0)
    for label, count in label_counts:
        fraction = fraction.when(col("label") == label, n_rows / count)
    return rows.filter(col("draw") / 2.0**64 + 0.5 <= fraction)


def _sample_texts(df: DataFrame, max_texts: int) -> DataFrame:
    # Downsample before ranking to avoid sorting the whole corpus. Oversample 5x to allow for duplicates.
    sampled = downsample_by_label(
        df.select("label", "text", xxhash64("text").alias("draw")), 5 * max_texts + 50
    )
    return sampled.filter("text != ''").withColumn("text", sanitize_text("text"))


def sample_truncated_texts(
    df: DataFrame, max_texts: int, max_length: int, max_total: int | None = None
) -> DataFrame:
    """Sample up to ``max_texts`` distinct non-empty texts per ``label``, truncated to ``max_length`` characters.

    Use this when a label applies to every part of a text. The ``max_total`` limit is split evenly across labels.
    Sampling is by text hash, so it is independent of ids, row order and partitioning, and duplicates count once.
    """
    truncated = (
        _sample_texts(df, max_texts)
        .withColumn("text", substring("text", 1, max_length))
        .distinct()
    )
    ranked = top_k(truncated, ["label"], ["draw"], max_texts)
    return (
        ranked
        if max_total is None
        else ranked.orderBy("rank", "label").limit(max_total)
    ).select("label", "text")


def sample_full_texts(df: DataFrame, max_texts: int, max_chars: int) -> DataFrame:
    """Sample like ``sample_truncated_texts``, but without truncation.

    Use this when a label may depend on any single passage. ``apply_char_budget`` limits the total size.
    """
    sampled = top_k(
        _sample_texts(df, max_texts).distinct(), ["label"], ["draw"], max_texts
    )
    return apply_char_budget(sampled, max_chars).select("label", "text")


def apply_char_budget(sample: DataFrame, max_chars: int) -> DataFrame:
    """Drop the longest texts from a bounded ``sample`` until each ``label`` has at most ``max_chars`` characters."""
    shortest_first = Window.partitionBy("label").orderBy(
        length("text"), xxhash64("text")
    )
    with_running_total = sample.withColumn(
        "n_chars", F.sum(length("text")).over(shortest_first)
    )
    return with_running_total.filter(col("n_chars") <= max_chars).drop("n_chars")
