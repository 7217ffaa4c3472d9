"""Tests for the stored documents, queue, history and index across reruns, failures and late-arriving rows."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from tallyhouse.operators import descriptions, hierarchy
from tallyhouse.operators.text_index import TextIndex
from tallyhouse.plans import documents, documents_sql, search
from tallyhouse.plans.catalog import CodeCatalog
from tallyhouse.plans.catalog_inputs import open_catalog
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import scan_table
from tests.support import (
    assert_matches_sql,
    create_dataframe,
    settings,
    stop_at_commit,
    to_sorted_tuples,
    write_tables,
)

TABLES = {
    "code_master": [
        (1, 0, "Animals"),
        (2, 1, "Cows", False),
        (3, 2, "Beef", True, 1),
        (4, 2, "Beef cuts", True, 2),
        (7, 2, "Milk", True, 1),
    ],
    "code_documents": [(3, "x"), (4, None), (7, "z")],
    "description_history": [(40, 3, "old")],
    "description_queue": [
        (1, 3, "ribs"),
        (2, 4, "b&c"),
        (3, 3, None),
        (4, 2, "herd"),
        (4, 2, "herd"),
        (6, 99, "stray"),
        (9, 7, "late"),
    ],
    "search_queries": [(1, "cows beef", 1, 2), (2, "rib", None, None)],
}
REFRESHED_ROWS = [(3, "x ribs", 2), (4, " b&c", 1), (7, "z late", 1)]
ARCHIVED_ROWS = [
    (40, 3, "old"),
    (41, 3, "ribs"),
    (42, 4, "b&c"),
    (43, 3, None),
    (44, 2, "herd"),
    (45, 7, "late"),
]


@pytest.fixture
def source(spark, tmp_path) -> str:
    return write_tables(tmp_path / "in", TABLES)


@pytest.fixture
def master(spark, source):
    return scan_table(spark, source, "code_master")


@pytest.fixture
def catalog(spark, source, tmp_path) -> CodeCatalog:
    return open_catalog(
        spark, source, str(tmp_path / "out"), "documents", "history", "queue"
    )


def assert_index_is_current(catalog: CodeCatalog) -> None:
    stored_index = catalog.index()
    expected_index = TextIndex.of_documents(
        catalog.documents(), "code_id", "description"
    )
    assert to_sorted_tuples(stored_index.postings) == to_sorted_tuples(
        expected_index.postings
    )
    assert (stored_index.n_docs, stored_index.total_len) == (
        expected_index.n_docs,
        expected_index.total_len,
    )


def test_refresh_processes_each_row_once_and_is_idempotent(spark, source, catalog):
    assert (
        to_sorted_tuples(
            documents.weekly_description_refresh(spark, source, catalog.store.root)
        )
        == REFRESHED_ROWS
    )
    snapshot = catalog.store.snapshot()
    assert to_sorted_tuples(snapshot.read("history")) == ARCHIVED_ROWS
    assert to_sorted_tuples(snapshot.read("quarantine")) == [
        (6, 99, "stray", "unknown_code")
    ]
    assert to_sorted_tuples(snapshot.read("queue")) == []

    documents.weekly_description_refresh(spark, source, catalog.store.root)
    assert catalog.store.snapshot() == snapshot


def test_refresh_defers_rows_above_cutoff_and_processes_late_lower_ids(
    spark, source, catalog
):
    documents.weekly_description_refresh(spark, source, catalog.store.root, cutoff=6)
    assert to_sorted_tuples(catalog.store.read("queue")) == [(9, 7, "late")]

    write_tables(source, {"description_queue": [(5, 3, "more ribs"), (1, 3, "ribs")]})
    result_df = documents.weekly_description_refresh(spark, source, catalog.store.root)
    assert to_sorted_tuples(result_df) == [
        (3, "x ribs more ribs", 1),
        (4, " b&c", 0),
        (7, "z late", 1),
    ]
    assert_index_is_current(catalog)


def test_crash_before_commit_leaves_snapshot_unchanged(catalog, master):
    initial_snapshot = catalog.store.snapshot()
    with stop_at_commit(1):
        catalog.refresh_cycle(master)
    assert catalog.store.snapshot() == initial_snapshot

    catalog.refresh_cycle(master)
    assert (
        to_sorted_tuples(catalog.documents()),
        to_sorted_tuples(catalog.store.read("history")),
    ) == (REFRESHED_ROWS, ARCHIVED_ROWS)


def test_restart_after_commit_only_refreshes_index(catalog, master):
    catalog.refresh_index()
    with stop_at_commit(1, published=True):
        catalog.refresh_cycle(master)
    tables_at_crash = catalog.store.snapshot().tables

    catalog.refresh_cycle(master)
    changed_tables = {
        name
        for name, table in catalog.store.snapshot().tables.items()
        if table != tables_at_crash.get(name)
    }
    assert changed_tables == {"posting_changes", "length_changes"}
    assert_index_is_current(catalog)


def test_queue_merge_retries_once_with_same_cutoff_and_must_succeed_before_indexing(
    catalog, master
):
    with patch.object(
        CodeCatalog, "fold_queue", side_effect=OSError
    ) as mock_fold_queue, pytest.raises(OSError):
        catalog.refresh_cycle(master)
    assert [call.args[1] for call in mock_fold_queue.call_args_list] == [9, 9]
    assert "postings" not in catalog.store.snapshot()

    with patch.object(CodeCatalog, "fold_queue", side_effect=[OSError, None]):
        catalog.refresh_cycle(master)
    assert "postings" in catalog.store.snapshot()


def test_index_refresh_applies_mixed_changes(spark, catalog, master):
    catalog.refresh_index()
    catalog.fold_queue(master, 2)
    catalog.seed(hierarchy.path_descriptions(master))
    catalog.fold_queue(master, 9)
    catalog.refresh_index()
    assert to_sorted_tuples(catalog.documents()) == [
        (3, " Cows Beef", 1),
        (4, " Cows Beef cuts", 0),
        (7, " Cows Milk late", 1),
    ]
    assert_index_is_current(catalog)

    replacement_df = create_dataframe(
        spark, [(3, None), (7, " Cows Milk late"), (8, "Goats")], "code_documents"
    )
    changes_df = catalog.replace_documents(replacement_df)
    assert to_sorted_tuples(changes_df) == [
        (3, "updated"),
        (4, "deleted"),
        (8, "inserted"),
    ]
    catalog.refresh_index()
    assert_index_is_current(catalog)

    catalog.rebuild(hierarchy.path_descriptions(master))
    catalog.refresh_index()
    assert to_sorted_tuples(catalog.documents())[0] == (3, " Cows Beef old ribs", 3)
    assert_index_is_current(catalog)


def test_single_row_batch_does_not_rewrite_postings(catalog, master):
    catalog.refresh_index()
    original_files = catalog.store.read("postings").inputFiles()
    catalog.refresh_cycle(master, cutoff=1)
    assert catalog.store.read("postings").inputFiles() == original_files
    assert to_sorted_tuples(catalog.store.read("posting_changes")) == [("rib", 3, 1)]
    assert to_sorted_tuples(catalog.index().postings) == [
        ("rib", 3, 1, 2),
        ("x", 3, 1, 2),
        ("z", 7, 1, 1),
    ]

    catalog.refresh_index(from_scratch=True)
    catalog.refresh_cycle(master)
    assert_index_is_current(catalog)


def test_index_refresh_does_not_concatenate_descriptions(spark, source):
    write_tables(
        source,
        {
            "code_master": [(8, 2, "Goats", True)],
            "code_documents": [(99, "retired"), (1, "same")],
        },
    )
    with patch.object(descriptions, "concat_descriptions", side_effect=AssertionError):
        postings = to_sorted_tuples(
            search.refresh_text_index(spark, source).select(
                "code_id", "term", "reindexed"
            )
        )
    assert postings[0] == (1, "same", False) and all(row[2] for row in postings[1:])
    assert [row[1] for row in postings[1:]] == [
        "rib",
        "x",
        "b",
        "c",
        "late",
        "z",
        "goat",
    ]


def test_rerun_indexes_changed_input_and_preserves_customer_text(
    spark, source, catalog, tmp_path
):
    documents.weekly_description_refresh(spark, source, catalog.store.root)
    updated_dir = write_tables(
        tmp_path / "edition", {**TABLES, "code_documents": [(3, "copper"), (8, "wool")]}
    )
    rebuilt_df = search.build_text_index(spark, updated_dir, catalog.store.root)
    assert to_sorted_tuples(rebuilt_df) == [
        ("copper", 3, 1, 2),
        ("rib", 3, 1, 2),
        ("wool", 8, 1, 1),
    ]

    hits_df = search.search_codes(spark, source, catalog.store.root)
    assert to_sorted_tuples(hits_df.select("code_id", "description")) == [(3, "x ribs")]
    assert_index_is_current(catalog)


def test_full_build_clusters_files_by_term_and_splits_hot_terms(spark, tmp_path):
    source = write_tables(
        tmp_path / "in",
        {"code_documents": [(n, f"steel kind{n % 20}") for n in range(400)]},
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        postings_df = search.build_text_index(spark, source)
    file_counts = dict(
        to_sorted_tuples(
            postings_df.selectExpr("term", "input_file_name()")
            .distinct()
            .groupBy("term")
            .count()
        )
    )
    assert file_counts.pop("steel") >= 3
    assert len(file_counts) == 20 and max(file_counts.values()) <= 2


def test_end_to_end_job_seeds_only_once(spark, source, catalog):
    hits = to_sorted_tuples(
        search.taxonomy_search_end_to_end(spark, source, catalog.store.root)
    )
    # Codes 3 and 4 are the top two for the first query; the system filter drops code 4 only after top-k selection.
    assert [hit[:2] for hit in hits] == [(1, 3), (2, 3)]
    assert (
        to_sorted_tuples(
            search.taxonomy_search_end_to_end(spark, source, catalog.store.root)
        )
        == hits
    )
    assert to_sorted_tuples(catalog.documents())[0] == (3, " Cows Beef ribs", 2)


def test_archive_rerun_after_crash_assigns_same_ids(spark, source, tmp_path):
    output_dir = str(tmp_path / "archive")
    with stop_at_commit(2):
        documents.archive_batch(spark, source, output_dir)
    for _ in range(2):
        assert to_sorted_tuples(documents.archive_batch(spark, source, output_dir)) == [
            (*row, row[0] > 40) for row in ARCHIVED_ROWS
        ]


def test_global_concat_is_ordered_by_id(spark, source, tmp_path):
    write_tables(
        source, {"description_queue": [(10**9, 3, "<end>"), (-(10**6), 7, "first")]}
    )
    store = TableStore(spark, str(tmp_path / "shared"))
    documents.concat_descriptions_global(spark, source, store.root)
    chunks = to_sorted_tuples(store.read("shared_text").select("stretch", "batch_text"))
    assert (
        "".join(chunk for _, chunk in chunks)
        == " first ribs b&amp;c herd late &lt;end&gt;"
    )


def test_chunked_concat_of_hot_key_matches_sql(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(descriptions, "BUSY_ROWS", 10)
    assert_matches_sql(
        documents.concat_descriptions(spark, odd_dir),
        odd_dir,
        documents_sql.CONCAT_DESCRIPTIONS,
    )
