from __future__ import annotations

from pyspark.sql.functions import col

from tallyhouse.llm import reports
from tallyhouse.llm.columns import (
    BATCH_BYTES,
    BATCH_SETTING,
    limit_arrow_batch_size,
    map_values,
)
from tests.llm.corpora import per_text
from tests.support import settings


def text_lengths():
    return map_values(col("text"), lambda texts: list(map(len, texts)), "bigint")


def test_texts_exceeding_arrow_batch_size_are_not_truncated(spark):
    limit_arrow_batch_size(spark)
    sizes = [0, 2 * BATCH_BYTES, 3, BATCH_BYTES, BATCH_BYTES - 1, 1]
    assert per_text(spark, ["x" * size for size in sizes], text_lengths()) == sizes
    assert spark.conf.get(BATCH_SETTING) == str(BATCH_BYTES)


def test_explicit_session_batch_size_is_preserved(spark):
    with settings(spark, {BATCH_SETTING: "32m"}):
        limit_arrow_batch_size(spark)
        assert per_text(spark, ["abc"], text_lengths()) == [3]
        assert spark.conf.get(BATCH_SETTING) == "32m"


def test_batch_size_is_set_by_jobs_but_not_by_column_expressions(spark, small_dir):
    spark.conf.unset(BATCH_SETTING)
    assert per_text(spark, ["abc"], text_lengths()) == [3]
    assert spark.conf.get(BATCH_SETTING, None) is None
    reports.secret_spans(spark, small_dir)
    assert spark.conf.get(BATCH_SETTING) == str(BATCH_BYTES)
