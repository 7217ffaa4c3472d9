"""Compare a text's Order MinHash fingerprint with those of an edited version and an unrelated text.

The first comparison measures the effect of an edit. The second gives a baseline for chance similarity in the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, lag, spark_partition_id

from tallyhouse.llm.order_minhash import (
    signature_to_hex,
    signature_similarity,
    signature,
)


def _partition_by_id_range(docs: DataFrame) -> DataFrame:
    """Range-partition documents by id, copying each range's last document into the next, flagged as ``is_guest``."""
    n_ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids_df = (
        docs.select("doc_id")
        .repartitionByRange(n_ranges, "doc_id")
        .withColumn("slice", spark_partition_id())
    )
    upper_bounds = sorted(
        bound for _, bound in ids_df.groupBy("slice").max("doc_id").dropna().collect()
    ) or [0]
    bounds_sql = f"array({', '.join(f'{bound}L' for bound in upper_bounds)})"
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(len(upper_bounds).bit_length()))
    )
    partition_sql = f"aggregate(array({strides}), 0, (n, stride) -> if(get({bounds_sql}, n + stride - 1) < doc_id, n + stride, n))"
    return (
        docs.withColumn("home", expr(partition_sql))
        .withColumn(
            "is_guest",
            expr(
                f"explode(if(doc_id = {bounds_sql}[home], array(false, true), array(false)))"
            ),
        )
        .selectExpr(
            "doc_id",
            "text",
            "is_guest",
            f"(home + int(is_guest)) % {len(upper_bounds)} AS id_range",
        )
        .repartitionById(len(upper_bounds), "id_range")
    )


def with_next_document(docs: DataFrame) -> DataFrame:
    """Pair each document with the next one in descending id order.

    Returns (doc_id, text, signature, next_text, next_signature). The lowest id wraps around to the highest.
    Null texts are treated as empty, rows with the same id are ordered by text descending, and null ids sort last.
    If all ids are null, the last row has no next document. Each full text is shuffled once and fingerprinted once.
    Other columns are ignored, and empty input produces empty output.
    """
    window_spec = Window.partitionBy("id_range").orderBy(
        desc("is_guest"), "doc_id", "text"
    )
    return (
        _partition_by_id_range(docs.selectExpr("doc_id", "coalesce(text, '') AS text"))
        .withColumn("signature", signature("text"))
        .withColumns(
            {
                f"next_{name}": lag(name).over(window_spec)
                for name in ("text", "signature")
            }
        )
        .filter("NOT is_guest")
        .drop("is_guest", "id_range")
    )


def compare_fingerprints(pairs_df: DataFrame) -> DataFrame:
    """Add fingerprint comparison columns to ``with_next_document`` output that also has an ``edited_text`` column.

    ``fingerprint`` and ``edited_fingerprint`` are hex strings. ``near_edited`` and ``near_next`` are the text's
    similarity to its edited version and to the next document.
    """
    comparison_cols = {
        "fingerprint": signature_to_hex("signature"),
        "edited_fingerprint": signature_to_hex("edited_signature"),
        "near_edited": signature_similarity("signature", "edited_signature"),
        "near_next": signature_similarity("signature", "next_signature"),
    }
    return pairs_df.withColumn(
        "edited_signature", signature("edited_text")
    ).withColumns(comparison_cols)
