from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import reports, simhash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    canonicalize_rows,
    documents,
    random_words,
    read_sample_rows,
)
from tests.support import create_dataframe, to_sorted_tuples, write_tables


def vote_bit_by_bit(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_close_pairs(fingerprints: np.ndarray, radius: int) -> list[list[int]]:
    return np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius, 1)
    ).tolist()


def reference_connected_components(n_nodes: int, edges: list) -> list[int]:
    labels = np.arange(n_nodes)
    for a, b in edges:
        labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    return labels.tolist()


def make_clustered_fingerprints(n: int) -> np.ndarray:
    """Simulate near-duplicate fingerprints with random bit-flip walks, half of the steps limited to a few bits."""
    rng = random.Random(n)
    fingerprints = [0, 2**64 - 1, 0x0123456789ABCDEF]
    while len(fingerprints) < n:
        bits = rng.sample(rng.choice([range(64), range(3, 64, 8)]), rng.randint(1, 4))
        fingerprints = list(
            dict.fromkeys(
                [
                    *fingerprints,
                    rng.choice(fingerprints[:60]) ^ sum(1 << bit for bit in bits),
                ]
            )
        )
    return np.array(fingerprints, np.uint64)


@pytest.mark.parametrize("radius", range(simhash.MAX_RADIUS + 1))
def test_bit_plane_search_matches_brute_force_hamming_search(radius):
    fingerprints = np.tile(make_clustered_fingerprints(1200), 2)
    bucket_sizes = [1, 62, 1, 64, 65, 2207]
    bucket_end = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    actual = [
        pair
        for indices in simhash.find_pairs_within_radius(
            fingerprints, bucket_end, radius
        )
        for pair in np.c_[indices].tolist()
    ]
    assert sorted(actual) == [
        pair
        for pair in brute_force_close_pairs(fingerprints, radius)
        if pair[1] < bucket_end[pair[0]]
    ]


@pytest.mark.parametrize(("radius", "max_bucket"), [(2, 24), (3, 4096)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, radius, max_bucket
):
    fingerprints = make_clustered_fingerprints(600)
    nodes_df = create_dataframe(
        spark,
        enumerate(fingerprints.view(np.int64).tolist()),
        "node bigint, fingerprint bigint",
    )
    edges = to_sorted_tuples(
        simhash.find_near_duplicate_edges(nodes_df, radius, max_bucket)
    )
    assert reference_connected_components(600, edges) == reference_connected_components(
        600, brute_force_close_pairs(fingerprints, radius)
    )


def test_report_matches_all_pairs_comparison(spark, small_dir, tmp_path):
    rng = random.Random(8)
    words, texts = random_words(rng, 400), [
        *EDGE_CASE_TEXTS,
        "TWO  words",
        "very long " * 20_000,
    ]
    for _ in range(60):
        words[rng.randrange(400)] = "edit"
        texts.append(" ".join(words))
    texts += [row["text"] for row in read_sample_rows(small_dir)]
    rng.shuffle(texts)

    fingerprints = np.array(list(map(vote_bit_by_bit, texts)), np.uint64)
    component_ids = reference_connected_components(
        len(texts), brute_force_close_pairs(fingerprints, 2)
    )
    actual_df = reports.near_duplicates(
        spark, write_tables(tmp_path, {"documents": enumerate(texts)})
    )
    assert to_sorted_tuples(actual_df) == [
        (n, f"{fingerprints[n]:016x}", component_ids[n]) for n in range(len(texts))
    ]


def test_keeps_one_row_per_near_duplicate_cluster(spark):
    expected = [
        (1, "some shared text"),
        (3, None),
        (5, "another text"),
        (None, "another text"),
    ]
    docs_df = documents(
        spark,
        [
            *expected,
            expected[0],
            (2, "Some  SHARED text"),
            (2, "Some  SHARED text"),
            (4, ""),
        ],
    )
    assert canonicalize_rows(
        simhash.drop_near_duplicates(docs_df)
    ) == canonicalize_rows(documents(spark, expected))
    assert simhash.drop_near_duplicates(docs_df.limit(0)).collect() == []


def test_keeps_original_and_drops_duplicate_when_rows_share_doc_id(spark):
    expected = [(n, " ".join(random_words(random.Random(n), 30))) for n in range(12)]
    docs_df = documents(
        spark, expected + [(n, expected[n % 2][1]) for n in range(2, 12)]
    )
    assert canonicalize_rows(
        simhash.drop_near_duplicates(docs_df)
    ) == canonicalize_rows(documents(spark, expected))
