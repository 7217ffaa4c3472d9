"""Training corpus pipeline: language filtering, deduplication, decontamination, redaction and tokenization.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. All stages except the last
preserve the columns of ``docs``. Each stage's output is materialized as Parquet in the shared scratch directory and
read back by the next stage, so losing an executor only requires recomputing the current stage.

All stages process texts without truncation and return an empty output for an empty input. Columns that a stage does
not use are passed through unchanged, regardless of their names or null values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm.bpe import BytePairCodec
from tallyhouse.llm.columns import limit_arrow_batch_size
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.language_id import filter_by_language, train_language_model
from tallyhouse.llm.reports import BYTE_TOKENIZER, encode_and_decode, tokenizer_path
from tallyhouse.llm.secret_scan import build_training_samples, train_scanner
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.sources.scratch import materialize, release, shuffle_cleanup


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the corpus's labelled languages; a document's own ``lang`` may be null.

    Texts that are null, empty, contain no letters or use an unknown script are dropped. If no row is labelled,
    a warning is issued and all texts containing a letter are kept.
    """
    limit_arrow_batch_size(spark)
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, and one copy of each duplicate row.

    Texts are near-duplicates if their SimHashes differ in at most two bits. This finds all exact duplicates but only
    very similar edited copies. Null and blank texts form one group. Rows with a null id are kept.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Each row is checked independently, even if its id is null or duplicated. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and recompute ``n_chars`` if present.

    All rows are kept, including duplicates. Texts without secrets, including null and empty ones, are unchanged.
    """
    limit_arrow_batch_size(spark)
    redacted = docs.withColumn(
        "text", train_scanner(build_training_samples(docs)).redact("text")
    )
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as BPE token ``ids``, with digests of the ids and decoded text. Null text yields no tokens."""
    limit_arrow_batch_size(spark)
    return encode_and_decode(
        docs, BytePairCodec.from_file(tokenizer_path(BYTE_TOKENIZER))
    )


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the tokens of the remaining documents."""
    docs = read_table(spark, sf_dir, "documents")
    with shuffle_cleanup(spark):
        for _, stage in STAGES:
            previous, docs = docs, materialize(stage(spark, docs, sf_dir))
            release(previous)
    return docs
