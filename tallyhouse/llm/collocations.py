"""Collocation extraction: find frequent phrases whose parts rarely occur separately.

All statistics come from one table of merged ``stripes``. A stripe's entries are the phrases that extend its prefix, its
total is the prefix's frequency, and its largest entry determines whether a longer phrase subsumes the prefix.

Stripes are counted in one pass per phrase length, with Apriori pruning. A phrase can be frequent only if its prefix and
suffix are, so each pass selects the candidate prefixes for the next, and the long tail of singletons is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.columns import chunk_slices, sanitize_text
from tallyhouse.llm.stripes import (
    MERGED_STRIPES,
    PARTIAL_STRIPES,
    PrefixFilter,
    build_stripes,
    merge_stripes,
)
from tallyhouse.operators.skew import attach, top_k
from tallyhouse.sources.scratch import (
    materialize,
    materialize_measured,
    shuffle_cleanup,
)

UNKNOWN_LANGUAGE = "und"
# The score of a phrase whose parts only occur together.
MAX_SCORE = 1_000_000

_COUNT_CHUNK_BYTES = 8 << 20
_MIN_SHARES, _SHARES_PER_PARTITION = 1024, 8


def count_stripes(
    docs: DataFrame, max_words: int = 4, min_count: int = 30
) -> DataFrame:
    """Count the next words for each prefix of fewer than ``max_words`` words that occurs at least ``min_count`` times.

    Returns (lang, prefix, total, next). ``next`` maps words that follow the prefix at least ``min_count`` times to
    their counts. A hot prefix is split across several rows with different words, and its frequency is the sum of their
    ``total``. The empty prefix precedes every word. A few less frequent prefixes are also included, with exact totals.
    """
    spark = docs.sparkSession
    lang = make_valid_utf8(coalesce("lang", lit(UNKNOWN_LANGUAGE)))
    texts = docs.select(lang.alias("lang"), sanitize_text("text").alias("text"))
    n_shards = max(
        _MIN_SHARES,
        _SHARES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    levels = []
    prefixes = PrefixFilter.of_empty_prefix(n_shards)
    total_words = None
    with shuffle_cleanup(spark):
        while True:
            stripes, metrics = materialize_measured(
                texts.mapInArrow(
                    partial(_build_partial_stripes, prefixes=prefixes),
                    from_arrow_schema(PARTIAL_STRIPES),
                )
                .repartition("lang", "prefix", "part")
                .withColumn("key", xxhash64("lang", "prefix", "part"))
                .sortWithinPartitions("key")
                .mapInArrow(
                    partial(merge_stripes, min_count=min_count),
                    from_arrow_schema(MERGED_STRIPES),
                ),
                n_phrases="sum(size(next))",
                n_occurrences="sum(total)",
            )
            levels.append(stripes)
            if len(levels) >= max_words or not metrics["n_phrases"]:
                return reduce(DataFrame.union, levels)
            total_words = total_words or metrics["n_occurrences"]
            phrases = _explode_stripes(stripes)
            prefixes = PrefixFilter.of_phrases(
                phrases, len(levels), metrics["n_phrases"], total_words, n_shards
            )


def _build_partial_stripes(
    batches: Iterator[pa.RecordBatch], prefixes: PrefixFilter
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], _COUNT_CHUNK_BYTES):
            yield build_stripes(
                batch["text"][row_slice], batch["lang"][row_slice], prefixes
            )
    pa.default_memory_pool().release_unused()


def _explode_stripes(stripes: DataFrame) -> DataFrame:
    entries = stripes.selectExpr("lang", "prefix", "explode(next) AS (word, frequency)")
    return entries.selectExpr(
        "lang", "concat_ws(' ', nullif(prefix, ''), word) AS phrase", "frequency"
    )


def find_collocations(
    docs: DataFrame, max_words: int = 4, min_count: int = 30, subsumed_percent: int = 80
) -> DataFrame:
    """Find and score each language's phrases of 2 to ``max_words`` words that occur at least ``min_count`` times.

    The columns are lang, phrase, frequency, cut, left_frequency, right_frequency, lang_words and score. Splitting a
    phrase after ``cut`` words gives the Dice coefficient of its two parts, in millionths and rounded down. The score is
    the minimum over all splits, with ties going to the first. A phrase is excluded if it is contained in a longer one
    that meets ``min_count`` and accounts for at least ``subsumed_percent`` of its occurrences. All counts and scores
    are exact.

    Words are delimited by spaces and tabs, and A-Z is lowercased. A phrase never spans a line break or any of
    ``.,;:!?``, and occurrences may overlap. Every row's full text is counted, including duplicate rows. Null and empty
    texts have no words, a null ``lang`` becomes 'und', and other columns are ignored. Empty input returns no rows.
    """
    stripes = count_stripes(docs, max_words, min_count)
    prefixes = stripes.groupBy("lang", "prefix").agg(
        expr("sum(total) AS total"),
        expr("max(array_max(map_values(next))) AS most_after"),
    )
    prefixes = materialize(prefixes.where(col("total") >= min_count))
    phrases = _explode_stripes(stripes.where("prefix != ''"))

    # Only one-word extensions need checking: any longer phrase contains one that is at least as frequent.
    suffix = expr("substr(phrase, instr(phrase, ' ') + 1) AS phrase")
    left_extensions = phrases.groupBy("lang", suffix).agg(
        F.max("frequency").alias("most_before")
    )
    unsubsumed = (
        phrases.join(
            prefixes.selectExpr("lang", "prefix AS phrase", "most_after"),
            ["lang", "phrase"],
            "left",
        )
        .join(left_extensions, ["lang", "phrase"], "left")
        .where(
            f"(100BD * greatest(most_after, most_before) >= {subsumed_percent}BD * frequency) IS NOT TRUE"
        )
    )

    splits = (
        unsubsumed.withColumn("n_words", expr("size(split(phrase, ' '))"))
        .withColumn("cut", expr("explode(sequence(1, n_words - 1))"))
        .withColumn("left", expr("substring_index(phrase, ' ', cut)"))
        .withColumn("right", expr("substring_index(phrase, ' ', cut - n_words)"))
    )
    for side in ("left", "right"):
        totals = prefixes.select(
            "lang", col("prefix").alias(side), col("total").alias(f"{side}_frequency")
        )
        splits = splits.join(totals, ["lang", side])
    score = f"{2 * MAX_SCORE}BD * frequency DIV (0BD + left_frequency + right_frequency) AS score"
    scored = splits.groupBy("lang", "phrase", "frequency").agg(
        expr(f"min(struct({score}, cut, left_frequency, right_frequency)) AS weakest")
    )
    sizes = prefixes.where("prefix = ''").selectExpr("lang", "total AS lang_words")
    cut_cols = (
        f"weakest.{name}" for name in ("cut", "left_frequency", "right_frequency")
    )
    return attach(scored, sizes, "lang").select(
        "lang", "phrase", "frequency", *cut_cols, "lang_words", "weakest.score"
    )


def rank_collocations(collocations: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` collocations per language with their ``rank``, ordered by score, frequency and phrase."""
    return top_k(
        materialize(collocations),
        ["lang"],
        [desc("score"), desc("frequency"), "phrase"],
        n,
    )
