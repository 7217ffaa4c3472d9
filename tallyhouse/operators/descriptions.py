"""Transformations that merge queued customer descriptions into the search documents and history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    shiftright,
)

from tallyhouse.functions import text
from tallyhouse.operators.skew import assign_consecutive_ids
from tallyhouse.sources.scratch import materialize_measured

MAX_DESCRIPTION_LENGTH = 8000

# Skew threshold: codes with more rows are concatenated in buckets of 2 ** 12 ids to bound the sort size per group.
BUSY_ROWS, _STRETCH_BITS = 4096, 12


def merge_taxable(documents: DataFrame, paths: DataFrame) -> DataFrame:
    """Upsert the taxable codes' inherited descriptions, as (code_id, description, action). Nothing is deleted."""
    source = paths.filter("is_taxable").selectExpr(
        "code_id", "description AS path", "true AS seeded"
    )
    target = documents.selectExpr("code_id", "description", "true AS stored")
    return target.join(source, "code_id", "full").selectExpr(
        "code_id",
        "if(seeded, path, description) AS description",
        "CASE WHEN seeded AND stored THEN 'updated' WHEN seeded THEN 'inserted' ELSE 'kept' END AS action",
    )


def document_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the documents that were 'inserted', 'updated' or 'deleted', as (code_id, description, action)."""
    joined = old.selectExpr(
        "code_id", "description AS old_text", "true AS was_there"
    ).join(
        new.selectExpr("code_id", "description", "true AS is_there"), "code_id", "full"
    )
    action = """CASE WHEN was_there IS NULL THEN 'inserted' WHEN is_there IS NULL THEN 'deleted'
                     WHEN NOT old_text <=> description THEN 'updated' END AS action"""
    return joined.selectExpr("code_id", "description", action).filter(
        "action IS NOT NULL"
    )


def get_max_id(rows: DataFrame) -> int | None:
    """Return the maximum ``id``, or None if there are no rows."""
    return rows.agg(F.max("id")).first()[0]


def pending_batch(queue: DataFrame, cutoff: int | None = None) -> DataFrame:
    """Return queue rows with ``id <= cutoff`` (all rows if ``cutoff`` is None), deduplicated by id."""
    pending = queue if cutoff is None else queue.filter(col("id") <= cutoff)
    return pending.dropDuplicates(["id"])


def purge_batch(queue: DataFrame, cutoff: int) -> DataFrame:
    """Return the rows with ``id > cutoff``, which remain queued for a later run."""
    return queue.filter(col("id") > cutoff)


def with_validation_status(rows: DataFrame, master: DataFrame) -> DataFrame:
    """Add ``status``: the first of 'null_code', 'unknown_code' and 'too_long' that applies, else 'valid'."""
    status = f"""CASE WHEN code_id IS NULL THEN 'null_code'
                      WHEN known IS NULL THEN 'unknown_code'
                      WHEN length(description) > {MAX_DESCRIPTION_LENGTH} THEN 'too_long'
                      ELSE 'valid' END AS status"""
    return rows.join(
        master.selectExpr("code_id", "true AS known"), "code_id", "left"
    ).selectExpr(*rows.columns, status)


def filter_valid_rows(queue: DataFrame, master: DataFrame) -> DataFrame:
    """Return the queue rows that pass refresh validation, deduplicated by id."""
    return pending_batch(
        with_validation_status(queue, master).filter("status = 'valid'").drop("status")
    )


def _text_to_append(xml_escape: bool) -> Column:
    """Return the description prefixed with a space, or an empty string if it is null."""
    description = (
        text.xml_escape(col("description")) if xml_escape else col("description")
    )
    return coalesce(concat(lit(" "), description), lit(""))


def _concat_in_order(order_col: str) -> Column:
    return expr(
        f"concat_ws('', sort_array(collect_list(struct({order_col}, batch_text))).batch_text) AS batch_text"
    )


def _concat_by_id_bucket(
    rows: DataFrame, keys: list[str], xml_escape: bool
) -> DataFrame:
    return (
        rows.withColumn("batch_text", _text_to_append(xml_escape))
        .groupBy(*keys, shiftright("id", _STRETCH_BITS).alias("stretch"))
        .agg(count("*").alias("n_rows"), _concat_in_order("id"))
    )


def concat_descriptions(rows: DataFrame, xml_escape: bool = False) -> DataFrame:
    """Concatenate each code's space-prefixed descriptions in ascending id order, as (code_id, n_rows, batch_text).

    Most text is shuffled once. Only skewed codes are first sorted and concatenated by id bucket across tasks, so
    the final aggregation just merges their partial results. The output row still holds the code's full text, and
    stored jobs never build it.
    """
    counts = rows.groupBy("code_id").count()
    skewed_codes, metrics = materialize_measured(
        counts.filter(col("count") > BUSY_ROWS), n_codes="count(*)"
    )
    fragments = rows.select(
        "code_id",
        "id",
        expr("1L AS n_rows"),
        _text_to_append(xml_escape).alias("batch_text"),
    )
    if metrics["n_codes"]:
        buckets = _concat_by_id_bucket(
            rows.join(skewed_codes, "code_id", "left_semi"), ["code_id"], xml_escape
        )
        fragments = fragments.join(skewed_codes, "code_id", "left_anti").union(buckets)
    return fragments.groupBy("code_id").agg(
        F.sum("n_rows").alias("n_rows"), _concat_in_order("id")
    )


def shared_text(rows: DataFrame, xml_escape: bool = False) -> DataFrame:
    """Concatenate all codes' descriptions by id bucket, as (stretch, n_rows, batch_text). Read in ``stretch`` order."""
    return _concat_by_id_bucket(rows, [], xml_escape)


def append_descriptions(documents: DataFrame, batch_texts: DataFrame) -> DataFrame:
    """Append the result of ``concat_descriptions`` to the documents, as (code_id, description, n_rows).

    A null description is treated as empty when there are rows to append. Codes without a document are skipped.
    """
    return documents.join(batch_texts, "code_id", "left").selectExpr(
        "code_id",
        "if(n_rows IS NULL, description, concat_ws('', description, batch_text)) AS description",
        "coalesce(n_rows, 0) AS n_rows",
    )


def shared_text_growth(
    documents: DataFrame, rows: DataFrame, xml_escape: bool = False
) -> DataFrame:
    """Return each queued code's document length: current, with its own rows appended, and with all rows appended."""
    added_lengths = rows.groupBy("code_id").agg(
        F.sum(length(_text_to_append(xml_escape))).alias("own")
    )
    current_lengths = documents.selectExpr(
        "code_id", "bigint(coalesce(length(description), 0)) AS old_length"
    )
    return (
        current_lengths.join(added_lengths, "code_id")
        .withColumn("shared", added_lengths.agg(F.sum("own")).scalar())
        .selectExpr(
            "code_id",
            "old_length",
            "old_length + own AS own_length",
            "old_length + shared AS global_length",
        )
    )


def assign_history_ids(rows: DataFrame, last_id: int) -> tuple[DataFrame, int]:
    """Assign history ids to queue rows, starting after ``last_id``, as (id, code_id, description, queue_id).

    Also returns the last id assigned. Ids are consecutive and follow queue order, so retries produce the same ids.
    """
    numbered, last_id = assign_consecutive_ids(
        rows.withColumnRenamed("id", "queue_id"), ["queue_id"], "id", last_id
    )
    return numbered.select("id", "code_id", "description", "queue_id"), last_id
