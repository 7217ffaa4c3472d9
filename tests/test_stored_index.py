"""Test that the stored index reflects every source change, at a cost proportional to the size of the change."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tallyhouse.operators import text_index
from tallyhouse.plans import search, search_sql, stored_index
from tallyhouse.plans.catalog import CodeCatalog
from tallyhouse.sources.store import TableStore
from tests.support import (
    assert_matches_sql,
    create_dataframe,
    recorded_plans,
    collect_scan_metrics,
    settings,
    stop_at_commit,
    to_sorted_tuples,
    write_tables,
)
from tests.test_catalog import assert_index_is_current

DOCUMENTS = {
    code_id: f"steel kind{code_id % 7} item{code_id}" for code_id in range(1, 201)
}
SIGNED_TEXTS_SCHEMA = "code_id bigint, description string, sign int"


@pytest.fixture
def catalog(spark, tmp_path) -> CodeCatalog:
    return CodeCatalog(TableStore(spark, str(tmp_path / "out")))


def test_refresh_applies_insert_update_delete_and_rewrites_only_affected_buckets(
    spark, tmp_path, catalog
):
    def run_refresh(name: str, documents: dict):
        master = [(code_id, 0, "x", False) for code_id in range(300)]
        queue = [(1, 7, "ribs"), (2, 9, "chops")]
        tables = {
            "code_master": master,
            "description_queue": queue,
            "description_history": [],
        }
        input_dir = write_tables(
            tmp_path / name, {**tables, "code_documents": documents.items()}
        )
        return search.refresh_text_index(spark, input_dir, catalog.store.root)

    def list_table_files() -> dict[str, set[str]]:
        tables = ("document_parts", "source_digests", "postings")
        return {
            name: {
                file
                for file in catalog.store.read(name).inputFiles()
                if "=-1/" not in file
            }
            for name in tables
        }

    run_refresh("first", DOCUMENTS)
    files_before = list_table_files()
    edited_documents = {**DOCUMENTS, 7: "zebrawood", 250: "steel"}
    del edited_documents[9]
    postings_df = run_refresh("second", edited_documents)
    assert to_sorted_tuples(
        postings_df.filter("reindexed OR code_id = 9").select(
            "code_id", "term", "doc_len"
        )
    ) == [
        (7, "rib", 2),
        (7, "zebrawood", 2),
        (250, "steel", 1),
    ]
    assert_index_is_current(catalog)
    n_rewritten = {
        name: len(files_before[name] - files_after)
        for name, files_after in list_table_files().items()
    }
    assert n_rewritten["postings"] == 0 and max(n_rewritten.values()) <= 3 < len(
        files_before["document_parts"]
    )


def test_tracking_reports_each_change_once_and_noop_run_leaves_tables_unchanged(
    spark, odd_rows, tmp_path, catalog
):
    original = odd_rows["code_documents"]
    texts = [text for _, text in original]
    modified = [
        (code_id + 1, random.Random(code_id).choice([text, text, None, "", *texts[:3]]))
        for code_id, text in original
    ]
    uppercased = [(code_id, text and text.upper() + " ") for code_id, text in modified]
    input_dirs = [
        write_tables(tmp_path / str(n), {"code_documents": rows})
        for n, rows in enumerate([original, modified])
    ]
    input_dirs += [
        input_dirs[-1],
        write_tables(tmp_path / "shouted", {"code_documents": uppercased}),
    ]

    table_states = []
    for run, input_dir in enumerate(input_dirs, 1):
        if run == 2:
            with stop_at_commit(1):
                search.track_document_changes(spark, input_dir, catalog.store.root)
            assert catalog.store.snapshot().tables == table_states[-1]
        changes_df = search.track_document_changes(spark, input_dir, catalog.store.root)
        table_states.append(catalog.store.snapshot().tables)
    assert table_states[1] == table_states[2] != table_states[3]
    source_globs = [
        f"'{input_dir}/code_documents.parquet/*.parquet'" for input_dir in input_dirs
    ]
    assert_matches_sql(
        changes_df, input_dirs[0], search_sql.document_changes_sql(source_globs)
    )
    assert_index_is_current(catalog)


def test_search_cost_stays_bounded_over_fifty_batches(spark, catalog):
    catalog.load(create_dataframe(spark, DOCUMENTS.items(), "code_documents"))
    catalog.refresh_index()
    n_written, previous_dirs = 0, []
    for batch in range(1, 51):
        with catalog.store.transaction() as txn:
            stored_index.update_index(
                txn,
                create_dataframe(
                    spark,
                    [(batch % 10 + 1, f"kind1 new{batch}", 1)],
                    SIGNED_TEXTS_SCHEMA,
                ),
            )
        snapshot = catalog.store.snapshot()
        batch_sizes = snapshot.marks["index_batches"]
        assert (
            len(snapshot.folders("posting_changes"))
            == len(batch_sizes)
            <= math.log2(batch) + 1
        )
        assert (
            snapshot.folders("posting_changes")[:-1]
            == previous_dirs[: len(batch_sizes) - 1]
        )
        n_written = n_written + batch_sizes[-1]
        previous_dirs = snapshot.folders("posting_changes")
    assert n_written < 100 * math.log2(50)

    matches_df = catalog.index().postings.filter("term = 'new49'")
    assert to_sorted_tuples(matches_df) == [("new49", 10, 1, 13)]
    assert collect_scan_metrics(matches_df, "posting_changes")["files"] <= 6
    # Lengths are read only for the 10 changed documents out of 200, at most once per stored batch.
    assert collect_scan_metrics(matches_df, "length_changes")["rows"] <= 10 * len(
        batch_sizes
    )
    assert (catalog.index().n_docs, catalog.index().total_len) == (200, 700)


def test_large_change_set_is_compacted_into_range_partitioned_postings(
    spark, catalog, monkeypatch
):
    monkeypatch.setattr(stored_index, "FOLD_ROWS", 0)
    catalog.load(create_dataframe(spark, DOCUMENTS.items(), "code_documents"))
    catalog.refresh_index()
    lightly_edited = {**DOCUMENTS, 1: None, 2: "brass", 300: "tin"}
    heavily_edited = {
        code_id: text for code_id, text in lightly_edited.items() if code_id % 3 != 1
    } | {3: "of the"}
    for documents, n_batches in (
        (lightly_edited, 1),
        (heavily_edited, 0),
        ({**heavily_edited, 2: "brass tacks"}, 1),
    ):
        catalog.follow_source(
            create_dataframe(spark, documents.items(), "code_documents")
        )
        with settings(
            spark,
            {
                "spark.sql.adaptive.coalescePartitions.enabled": str(
                    n_batches == 1
                ).lower()
            },
        ):
            catalog.refresh_index()
        assert len(catalog.store.snapshot().marks["index_batches"]) == n_batches
        assert_index_is_current(catalog)


def test_sampled_term_bounds_produce_balanced_ordered_partitions(spark):
    postings_df = spark.range(40_000).selectExpr(
        "if(id % 3 = 0, 'mid', chr(97 + id % 26) || id % 500) AS term", "id"
    )
    partitioned_df = text_index.repartition_by_term_range(
        postings_df,
        "id",
        text_index.compute_term_bounds(postings_df.sample(0.1, 1), "id", 13),
    )
    by_partition = partitioned_df.withColumn("part", spark_partition_id()).groupBy(
        "part"
    )
    _, sizes, min_terms, max_terms = zip(
        *to_sorted_tuples(by_partition.agg(count("*"), F.min("term"), F.max("term")))
    )
    assert len(sizes) == 13 and max(sizes) < 2 * 40_000 / 13
    assert all(
        max_term <= next_min_term
        for max_term, next_min_term in zip(max_terms, min_terms[1:])
    )
    assert text_index.compute_term_bounds(postings_df.limit(0), "id", 13) == []


def test_tracking_tokenizes_edits_once_and_accounts_for_terms_in_appended_text(
    spark, catalog
):
    def track_text(text: str) -> None:
        catalog.track_source(
            create_dataframe(spark, [(1, text), (2, "tin")], "code_documents")
        )

    track_text("steel steel pipe")
    with recorded_plans(spark) as plans:
        track_text("steel brass valve")
    assert sum("regexp_extract_all" in plan for plan in plans) == 1

    queue_df = create_dataframe(spark, [(1, 1, "brass tap")], "description_queue")
    catalog.load(
        history=create_dataframe(spark, [], "description_history"), queue=queue_df
    )
    catalog.fold_queue(create_dataframe(spark, [(1,)], "code_master"), 1)
    track_text("steel tap hose")
    changes = to_sorted_tuples(catalog.store.read("tracked_changes").filter("run > 1"))
    assert changes == [(2, 1, "changed", 2, 1, 3), (3, 1, "changed", 1, 1, 5)]
