"""Lookups and updates must access only the relevant part of a table. All tokens are synthetic."""

from __future__ import annotations

import hashlib

import pytest

from tallyhouse.plans.stored_rules import TARGETS
from tallyhouse.sources import keyed
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import SCHEMAS, table_path
from tallyhouse.streaming import media
from tests.odd_tables import START
from tests.support import (
    get_executed_plan,
    create_dataframe,
    collect_scan_metrics,
    to_sorted_tuples,
    write_tables,
)

NAMES_TABLE = keyed.KeyedTable("names", "name")


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "out"))


def test_small_batch_scans_small_fraction_of_grants(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(keyed, "ROWS_PER_FILTER", 200)
    input_dir = write_tables(
        tmp_path / "in", {"media_tokens": [], "media_objects": [(1,)]}
    )
    grants = spark.range(100_000).selectExpr(
        "md5(string(id)) AS token", "1L AS media_id", "'lib' AS mode"
    )
    grants.to(
        create_dataframe(spark, [], SCHEMAS["media_grants"]).schema
    ).write.parquet(table_path(input_dir, "media_grants"))

    def authorize_tokens(tokens: list[str]):
        schema = "request_id bigint, requested_at timestamp, route string, token string, track_ref string"
        batch = create_dataframe(
            spark,
            [(n, START, "sample", token) for n, token in enumerate(tokens)],
            schema,
        )
        with store.transaction() as txn:
            return media._authorize_batch(txn, input_dir, batch).select(
                "request_id", "outcome"
            )

    valid_tokens = [hashlib.md5(str(n * 3000).encode()).hexdigest() for n in range(30)]
    outcomes = authorize_tokens([*valid_tokens, "unknown"])
    assert [row[1] for row in to_sorted_tuples(outcomes)] == ["accepted"] * 30 + [
        "bad_token"
    ]
    assert collect_scan_metrics(outcomes, TARGETS.name)["rows"] <= 31 * 200
    assert collect_scan_metrics(authorize_tokens(valid_tokens[:1]), TARGETS.name) == {
        "files": 1,
        "rows": 200,
    }


def test_lookup_handles_edge_case_keys_via_key_list_or_join(spark, store, monkeypatch):
    names = ["", "it's", "back\\slash", "部品", "${x}", "nul\0", "plain", None]
    with store.transaction() as txn:
        NAMES_TABLE.replace(txn, create_dataframe(spark, zip(names), "name string"), 0)
    keys_df = create_dataframe(
        spark, zip([*names[:6], *names[:2], "absent", None]), "name string"
    )
    assert to_sorted_tuples(NAMES_TABLE.look_up(store.snapshot(), keys_df)) == sorted(
        zip(names[:6])
    )
    assert (
        to_sorted_tuples(NAMES_TABLE.look_up(store.snapshot(), keys_df.limit(0))) == []
    )
    monkeypatch.setattr(keyed, "MAX_LISTED_KEYS", 2)
    assert to_sorted_tuples(NAMES_TABLE.look_up(store.snapshot(), keys_df)) == sorted(
        zip(names[:6])
    )


def test_lookup_finds_appended_rows_before_and_after_bucket_rewrite(spark, store):
    names_df = create_dataframe(spark, zip("abcdefghijkl"), "name string")
    with store.transaction() as txn:
        NAMES_TABLE.replace(txn, names_df.filter("name < 'g'"), 0)
    with store.transaction() as txn:
        NAMES_TABLE.append(txn, names_df.filter("name >= 'g'"))
    assert to_sorted_tuples(
        NAMES_TABLE.look_up(store.snapshot(), names_df.filter("name = 'k'"))
    ) == [("k",)]

    with store.transaction() as txn:
        buckets = NAMES_TABLE.buckets_of(txn.before, names_df.filter("name = 'a'"))
        NAMES_TABLE.rewrite(
            txn, NAMES_TABLE.read(txn.before, buckets).filter("name != 'a'"), buckets
        )
    assert to_sorted_tuples(NAMES_TABLE.look_up(store.snapshot(), names_df)) == list(
        zip("bcdefghijkl")
    )
    assert NAMES_TABLE.read(store.snapshot(), set()).isEmpty()


def test_add_compacts_small_appends_and_buckets_them_above_size_threshold(
    spark, store, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_LOOSE_WRITES", 2)

    def add_names(names: str) -> tuple[set[str], set[str]]:
        with store.transaction() as txn:
            NAMES_TABLE.add(txn, create_dataframe(spark, zip(names), "name string"))
        unbucketed = set(NAMES_TABLE.read(store.snapshot(), set()).inputFiles())
        return (
            set(NAMES_TABLE.read(store.snapshot()).inputFiles()) - unbucketed,
            unbucketed,
        )

    initial_files, _ = add_names("abcdef")
    assert [
        (bucketed, len(unbucketed)) for bucketed, unbucketed in map(add_names, "ghij")
    ] == [(initial_files, 1), (initial_files, 2)] * 2
    monkeypatch.setattr(keyed, "BUCKET_BYTES", 200)
    bucketed, unbucketed = add_names("k")
    assert not unbucketed and not bucketed & initial_files
    keys_df = create_dataframe(spark, zip("abcdefghijkl"), "name string")
    assert to_sorted_tuples(NAMES_TABLE.look_up(store.snapshot(), keys_df)) == list(
        zip("abcdefghijk")
    )


def test_candidates_for_many_keys_include_all_matches_and_few_false_positives_without_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_LISTED_KEYS", 3)
    store = TableStore(spark, str(tmp_path))
    names_df = spark.range(5000).selectExpr("string(nullif(id, 7)) AS name")
    with store.transaction() as txn:
        NAMES_TABLE.replace(txn, names_df, 0)
    keys_df = names_df.filter("name LIKE '%0' OR name IS NULL")
    candidates_df = NAMES_TABLE.candidates(store.snapshot(), keys_df.union(keys_df))
    assert "Exchange hashpartitioning" not in get_executed_plan(candidates_df)
    assert (
        to_sorted_tuples(candidates_df.filter("name LIKE '%0'"))
        == to_sorted_tuples(keys_df.dropna())
        and candidates_df.count() < 1000
    )
