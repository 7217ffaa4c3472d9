"""Persisted full-text index of the code documents, with cheap incremental updates.

``postings``
    (term, code_id, tf, doc_len) as of the last full write. Files are range-partitioned by term, so a search reads rows
    from only a few of them. Rows with an empty term store the document lengths.
``posting_changes``
    (term, code_id, tf): signed term frequency deltas to apply to the base postings.
``length_changes``
    (code_id, doc_len): signed values that sum to the current document length, for changed documents only.

Delta batches use size-tiered compaction: a new batch is merged with earlier ones that are not much larger. Both the
number of files a search opens and the number of times a delta is rewritten are therefore logarithmic in the number of
deltas. Once the deltas reach a large enough fraction of the index, they are compacted into ``postings`` without
re-tokenizing any text.

Commit metadata (``marks``): ``index_totals`` is the number of non-empty documents and their total length,
``index_rows`` is the row count of ``postings``, and ``index_batches`` lists the delta batch sizes, oldest first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.operators import text_index
from tallyhouse.operators.skew import attach, build_id_range_filter
from tallyhouse.operators.text_index import (
    IS_DOC_LENGTH_ROW,
    TextIndex,
    compute_net_counts,
)
from tallyhouse.sources.scratch import materialize_measured
from tallyhouse.sources.store import Snapshot, Transaction
from tallyhouse.sources.tables import stored_bytes

# Bytes of stored text per term range, and the approximate bytes sampled per range to estimate its bounds.
RANGE_BYTES, _SAMPLED_BYTES = 8 << 20, 128 << 10
# A new batch is merged with an earlier batch of up to this many times its size.
MERGE_RATIO = 2
# Deltas are compacted into the base postings once they exceed both this fraction of them and this row count.
FOLD_SHARE, FOLD_ROWS = 0.25, 1_000_000


def read_index(snapshot: Snapshot) -> TextIndex:
    """Read the current index. Filters on ``term`` are pushed down to the file scan."""
    postings = snapshot.read("postings").filter(f"NOT {IS_DOC_LENGTH_ROW}")
    if snapshot.marks["index_batches"]:
        postings = _apply_index_deltas(
            postings, snapshot.read("posting_changes"), snapshot.read("length_changes")
        )
    return TextIndex(postings, "code_id", *snapshot.marks["index_totals"])


def _apply_index_deltas(
    postings: DataFrame, posting_deltas: DataFrame, length_deltas: DataFrame
) -> DataFrame:
    term_counts = (
        postings.unionByName(posting_deltas, allowMissingColumns=True)
        .groupBy("term", "code_id")
        .agg(F.sum("tf").alias("tf"), F.max("doc_len").alias("written_len"))
        .filter("tf != 0")
    )
    merged_postings = attach(
        term_counts, _sum_length_changes(length_deltas), "code_id", "left"
    )
    return merged_postings.selectExpr(
        "term", "code_id", "tf", "coalesce(doc_len, written_len) AS doc_len"
    )


def _sum_length_changes(length_deltas: DataFrame) -> DataFrame:
    return length_deltas.groupBy("code_id").agg(F.sum("doc_len").alias("doc_len"))


def with_doc_lengths(
    snapshot: Snapshot, codes: DataFrame, are_few: bool = True
) -> DataFrame:
    """Add the indexed ``doc_len`` (0 if there are no terms) and an ``is_amended`` flag to materialized ``codes``.

    ``is_amended`` is true if the length comes from the deltas. If ``are_few`` is set, an ID range filter limits the
    scan to the lengths near those codes.
    """
    id_filter = build_id_range_filter(codes, "code_id") if are_few else lit(True)
    base_lengths = (
        snapshot.read("postings")
        .filter(IS_DOC_LENGTH_ROW)
        .filter(id_filter)
        .selectExpr("code_id", "doc_len AS written_len")
    )
    joined = codes.join(base_lengths, "code_id", "left")
    if snapshot.marks["index_batches"]:
        joined = joined.join(
            _sum_length_changes(snapshot.read("length_changes").filter(id_filter)),
            "code_id",
            "left",
        )
    else:
        joined = joined.withColumn("doc_len", lit(None))
    length_exprs = [
        "coalesce(doc_len, written_len, 0) AS doc_len",
        "doc_len IS NOT NULL AS is_amended",
    ]
    return joined.selectExpr(*codes.columns, *length_exprs)


def rebuild_index(txn: Transaction, parts: DataFrame, is_one_part_each: bool) -> None:
    """Rebuild the index from the stored document ``parts`` (code_id, description)."""

    def build_index_rows(texts: DataFrame) -> DataFrame:
        if is_one_part_each:
            return text_index.build_text_index(texts, "code_id", "description")
        return text_index.index_document_parts(
            texts, "code_id", "description", with_lengths=True
        )

    _write_full_index(
        txn,
        build_index_rows(parts),
        lambda fraction: build_index_rows(parts.sample(fraction, 0)),
        stored_bytes(parts),
    )


def _write_full_index(
    txn: Transaction,
    rows: DataFrame,
    sample_fn: Callable[[float], DataFrame],
    n_bytes: int,
) -> None:
    """Write postings and document lengths, range-partitioned by term.

    ``sample_fn`` takes a fraction and returns a cheap, approximate sample of ``rows``.
    """
    conf = rows.sparkSession.conf
    n_ranges = int(conf.get("spark.sql.shuffle.partitions"))
    if conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true":
        n_ranges = min(n_ranges, n_bytes // RANGE_BYTES + 1)
    if n_ranges > 1:
        sample = sample_fn(min(n_ranges * _SAMPLED_BYTES / max(n_bytes, 1), 1.0))
        rows = text_index.repartition_by_term_range(
            rows, "code_id", text_index.compute_term_bounds(sample, "code_id", n_ranges)
        )
    else:
        rows = rows.repartition(1)
    observed_rows, observation = text_index.observe_index_totals(
        rows.sortWithinPartitions("term", "code_id")
    )
    txn.replace("postings", observed_rows)
    txn.staged()
    n_rows, *index_totals = map(observation.get.get, ("n_rows", "n_docs", "total_len"))
    txn.mark(index_totals=index_totals, index_rows=n_rows, index_batches=[])


def update_index(txn: Transaction, signed_parts: DataFrame) -> DataFrame:
    """Add texts (code_id, description, sign) to the index, or remove them where ``sign`` is -1.

    Returns the term frequency deltas (term, code_id, tf, is_one_way).
    """
    snapshot = txn.before
    signed_counts = text_index.posting_changes(signed_parts, "code_id", "description")
    deltas, metrics = materialize_measured(signed_counts, n_rows="count(*)")
    if not (batch_size := metrics["n_rows"]):
        return deltas

    posting_deltas = deltas.drop("is_one_way")
    if sum(snapshot.marks["index_batches"]) + batch_size > max(
        FOLD_SHARE * snapshot.marks["index_rows"], FOLD_ROWS
    ):
        _compact_index(txn, posting_deltas)
        return deltas

    doc_growth = posting_deltas.groupBy("code_id").agg(F.sum("tf").alias("growth"))
    changed_docs = with_doc_lengths(
        snapshot, doc_growth, are_few=batch_size < snapshot.marks["index_totals"][0]
    )
    length_deltas = changed_docs.selectExpr(
        "code_id", "growth + if(is_amended, 0, doc_len) AS doc_len"
    )
    _append_delta_batch(txn, posting_deltas, length_deltas, batch_size)
    total_deltas = changed_docs.selectExpr(
        "sum(int(doc_len + growth > 0) - int(doc_len > 0))", "sum(growth)"
    ).first()
    txn.mark(
        index_totals=[
            total + delta
            for total, delta in zip(snapshot.marks["index_totals"], total_deltas)
        ]
    )
    return deltas


def _union_delta_batches(
    snapshot: Snapshot, table: str, rows: DataFrame, n_kept: int
) -> DataFrame:
    """Union ``rows`` with the table's delta batches, skipping the first ``n_kept``."""
    batch_folders = snapshot.folders(table)[
        n_kept : len(snapshot.marks["index_batches"])
    ]
    return (
        rows.unionByName(snapshot.read_folders(table, batch_folders))
        if batch_folders
        else rows
    )


def _append_delta_batch(
    txn: Transaction, posting_deltas: DataFrame, length_deltas: DataFrame, size: int
) -> None:
    snapshot = txn.before
    retained_sizes = list(txn.before.marks["index_batches"])
    while retained_sizes and retained_sizes[-1] <= MERGE_RATIO * size:
        size += retained_sizes.pop()
    if retained_sizes != snapshot.marks["index_batches"]:
        posting_deltas = compute_net_counts(
            _union_delta_batches(
                snapshot, "posting_changes", posting_deltas, len(retained_sizes)
            ),
            ["term", "code_id"],
            "tf",
        )
        length_deltas = _sum_length_changes(
            _union_delta_batches(
                snapshot, "length_changes", length_deltas, len(retained_sizes)
            )
        )
    for table, rows, sort_col in (
        ("posting_changes", posting_deltas, "term"),
        ("length_changes", length_deltas, "code_id"),
    ):
        txn.replace_folders(
            table,
            rows.sortWithinPartitions(sort_col),
            snapshot.folders(table)[len(retained_sizes) :],
        )
    txn.mark(index_batches=[*retained_sizes, size])


def _compact_index(txn: Transaction, posting_deltas: DataFrame) -> None:
    snapshot = txn.before
    base_postings = txn.before.read("postings")
    term_counts = base_postings.filter(f"NOT {IS_DOC_LENGTH_ROW}").drop("doc_len")
    term_counts = term_counts.unionByName(
        _union_delta_batches(snapshot, "posting_changes", posting_deltas, 0)
    )
    # A single shuffle by document serves both the term counts and the document length window.
    # The first posting of each document also emits its length row.
    doc_window = "OVER (PARTITION BY code_id)"
    rows = (
        compute_net_counts(
            term_counts.repartition("code_id"), ["code_id", "term"], "tf"
        )
        .selectExpr(
            "*",
            f"sum(tf) {doc_window} AS doc_len",
            f"first(term) {doc_window} AS opener",
        )
        .selectExpr(
            "code_id",
            "tf",
            "doc_len",
            "explode(if(term = opener, array(term, ''), array(term))) AS term",
        )
        .selectExpr(
            "term", "code_id", f"if({IS_DOC_LENGTH_ROW}, doc_len, tf) AS tf", "doc_len"
        )
    )
    _write_full_index(
        txn,
        rows,
        lambda fraction: base_postings.sample(fraction, 0),
        stored_bytes(base_postings),
    )
