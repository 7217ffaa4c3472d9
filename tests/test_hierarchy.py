from __future__ import annotations

import random
from unittest.mock import patch

import pytest

from tallyhouse.operators import hierarchy
from tallyhouse.plans import documents, trees, trees_sql
from tallyhouse.sources import keyed
from tallyhouse.sources.store import Snapshot, TableStore
from tests.support import (
    assert_matches_sql,
    create_dataframe,
    collect_scan_metrics,
    to_sorted_tuples,
    write_tables,
)


def make_chain_rows(length: int) -> list[tuple]:
    return [(code, code - 1, "x", True) for code in range(1, length + 1)]


def reference_closure(parents: dict[int, int | None]) -> set[tuple]:
    pairs = set()
    for code, parent in parents.items():
        ancestors = [parent]
        while ancestors[-1] in parents and parents[ancestors[-1]] not in ancestors:
            ancestors.append(parents[ancestors[-1]])
        pairs |= {(ancestor, code, depth) for depth, ancestor in enumerate(ancestors)}
    return pairs


def test_path_descriptions_exclude_root_and_propagate_nulls(spark):
    codes = [
        (1, 0, "Animals"),
        (2, 1, "Cows"),
        (3, 2, "Beef"),
        (5, 1, None),
        (6, 5, "Wool"),
        (8, 0),
        (9, 8, "Oak"),
    ]
    paths = hierarchy.path_descriptions(
        create_dataframe(spark, codes, "code_master")
    ).select("code_id", "description")
    assert dict(to_sorted_tuples(paths)) == {
        1: "",
        2: " Cows",
        3: " Cows Beef",
        5: None,
        6: None,
        8: "",
        9: " Oak",
    }


@pytest.mark.parametrize(
    "job", [trees.hierarchy_closure, documents.seed_code_documents]
)
def test_jobs_accept_max_depth_and_write_nothing_when_exceeded(spark, tmp_path, job):
    max_depth_dir, too_deep_dir = (
        write_tables(
            tmp_path / str(n), {"code_master": make_chain_rows(n), "code_documents": []}
        )
        for n in (101, 102)
    )
    assert job(spark, max_depth_dir).count() in (101, 101 * 102 // 2)
    with pytest.raises(hierarchy.MaxDepthExceededError):
        job(spark, too_deep_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_long_cycles_and_orphaned_chains_are_reported_without_blocking_seeding(spark):
    cycle = [(1000 + n, 1000 + (n + 1) % 150, "x") for n in range(150)]
    orphans = [(2000 + n, 1999 + n, "x") for n in range(150)]
    master_df = create_dataframe(
        spark, [*make_chain_rows(3), *cycle, *orphans, (7, 1020, "x")], "code_master"
    )
    assert hierarchy.path_descriptions(master_df, hierarchy.MAX_DEPTH).count() == 3
    problems_df = (
        hierarchy.hierarchy_integrity(master_df)
        .groupBy("problem", "culprit_id")
        .count()
    )
    assert to_sorted_tuples(problems_df) == [
        ("on_cycle", 1000, 150),
        ("under_cycle", 1000, 1),
        ("unknown_parent", 2000, 150),
    ]


def test_root_sentinel_can_also_be_a_descendant_code(spark, tmp_path):
    codes = [
        (2, 1, "root"),
        (3, 2, "child"),
        (1, 3, "marker"),
        (4, 1, "second root"),
        (5, None, "adrift"),
    ]
    input_dir = write_tables(tmp_path, {"code_master": codes})
    for name in ("path_descriptions", "hierarchy_integrity", "tree_display_order"):
        assert_matches_sql(
            getattr(trees, name)(spark, input_dir),
            input_dir,
            getattr(trees_sql, name.upper()),
        )


@pytest.mark.parametrize(
    "max_listed", [keyed.MAX_LISTED_KEYS, 1], ids=["keys listed", "keys joined"]
)
def test_incremental_closure_update_matches_full_rebuild(
    spark, odd_dir, odd_rows, tmp_path, monkeypatch, max_listed
):
    monkeypatch.setattr(keyed, "MAX_LISTED_KEYS", max_listed)
    parents = {code: parent for code, parent, *_ in odd_rows["code_master"]}
    store = TableStore(spark, str(tmp_path))
    rng = random.Random(5)
    trees.hierarchy_closure(spark, odd_dir, store.root)
    for _ in range(2):
        before, codes = reference_closure(parents), [*parents, 9999, 5000]
        edited_codes = rng.sample(codes, 12)
        edits = {
            code: (rng.choice([*codes, None, code]), rng.random() < 0.3)
            for code in edited_codes
        }
        edits[9999] = (codes[0], False)
        parents |= {code: parent for code, (parent, _) in edits.items()}
        parents = {
            code: parent
            for code, parent in parents.items()
            if not (code in edits and edits[code][1])
        }

        rows = [(code, *edit) for code, edit in edits.items()]
        changes = trees.edit_closure(
            store,
            create_dataframe(
                spark, rows, "code_id bigint, parent_id bigint, deleted boolean"
            ),
        )
        after = reference_closure(parents)
        for table in (trees.BRANCHES, trees.TRAILS):
            stored_rows = to_sorted_tuples(table.read(store.snapshot()))
            assert (len(stored_rows), set(stored_rows)) == (len(after), after)
        expected = {
            ("inserted" if pair in after else "deleted", *pair)
            for pair in before ^ after
        }
        assert set(to_sorted_tuples(changes)) == expected


def test_subtree_closure_handles_nested_roots_and_cycles(spark):
    cycle = [(20, 22), (21, 20), (22, 21), (23, 21)]
    master_df = create_dataframe(spark, [*make_chain_rows(8), *cycle], "code_master")
    roots_df = master_df.filter("code_id IN (2, 6, 8, 20)")
    assert to_sorted_tuples(hierarchy.subtree_closure(master_df, roots_df)) == [
        *((2, code, code - 3) for code in range(3, 9)),
        *[(6, 7, 0), (6, 8, 1)],
        *[(20, 20, 2), (20, 21, 0), (20, 22, 1), (20, 23, 1)],
    ]


def test_browse_branch_returns_only_existing_codes_and_reuses_stored_closure(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path / "in", {"code_master": [*make_chain_rows(4), (9, 9)]}
    )
    store = TableStore(spark, str(tmp_path / "out"))
    trees.hierarchy_closure(spark, input_dir, store.root)

    def browse(code_id: int | None) -> list[tuple]:
        return [
            row[:3]
            for row in to_sorted_tuples(
                trees.browse_branch(spark, input_dir, store.root, code_id)
            )
        ]

    assert browse(2) == [
        ("above", 1, 1),
        ("below", 3, 1),
        ("below", 4, 2),
        ("self", 2, 0),
    ]
    assert browse(9) == [("above", 9, 1), ("below", 9, 1), ("self", 9, 0)]
    assert browse(0) == browse(77) == browse(None) == []
    assert store.snapshot().version == 1


def test_browse_reads_one_file_per_table_and_edit_rewrites_only_affected_bucket(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path / "in", {"code_master": [(code, code // 4) for code in range(1, 2000)]}
    )
    store = TableStore(spark, str(tmp_path / "out"))
    closure_df = trees.hierarchy_closure(spark, input_dir, store.root)
    branch_df = trees.browse_branch(spark, input_dir, store.root, 100)
    assert branch_df.count() == 1 + 3 + 4 + 16
    for table in ("closure", "closure_by_descendant"):
        assert len(store.read(table).inputFiles()) >= 8
        assert sum(f"/{table}/" in file for file in branch_df.inputFiles()) == 1
    assert collect_scan_metrics(branch_df, "closure")["rows"] < closure_df.count() / 3

    files_before = set(store.read("closure_by_descendant").inputFiles())
    trees.edit_closure(
        store,
        create_dataframe(
            spark,
            [(1999, 7, False)],
            "code_id bigint, parent_id bigint, deleted boolean",
        ),
    )
    assert (
        len(files_before - set(store.read("closure_by_descendant").inputFiles())) == 1
    )


def test_reparenting_leaf_reads_only_buckets_on_old_and_new_ancestor_paths(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MIN_BUCKETS", 32)
    parents = {code: code // 10 for code in range(1, 1000)}
    store = TableStore(spark, str(tmp_path / "out"))
    trees.hierarchy_closure(
        spark,
        write_tables(tmp_path / "in", {"code_master": parents.items()}),
        store.root,
    )

    edits = create_dataframe(
        spark, [(999, 7, False)], "code_id bigint, parent_id bigint, deleted boolean"
    )
    with patch.object(
        Snapshot, "read_folders", autospec=True, side_effect=Snapshot.read_folders
    ) as read_spy:
        trees.edit_closure(store, edits)
    buckets_read = {
        (table, folder)
        for (_, table, folders), _ in read_spy.call_args_list
        for folder in folders
    }
    assert sum(table == trees.TRAILS.name for table, _ in buckets_read) <= len({999, 7})
    assert (
        0
        < sum(table == trees.BRANCHES.name for table, _ in buckets_read)
        <= len({999, 99, 9, 7, 0})
    )
    assert set(
        to_sorted_tuples(trees.BRANCHES.read(store.snapshot()))
    ) == reference_closure(parents | {999: 7})
