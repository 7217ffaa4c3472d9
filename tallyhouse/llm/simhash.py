"""Near-duplicate detection with SimHash (Charikar, 2002), comparing 64 fingerprints at a time using bit planes.

Identical fingerprints are deduplicated first. Fingerprints within the Hamming radius match on some blocks of bits
(Manku, Jain and Das Sarma, 2007), so only those that share a bucket are compared. Oversized buckets are split
recursively on their remaining bits in the same way, which bounds the bucket size without missing any match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, min_by, struct, xxhash64

from tallyhouse.llm.columns import map_values, sanitize_text
from tallyhouse.llm.corpus import materialize_distinct_keys, exclude_doc_ids
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import attach
from tallyhouse.sources.scratch import materialize, materialize_measured

MAX_BUCKET_SIZE = 4096
MAX_RADIUS = 8

_ALL_LANES = ~np.uint64(0)
_PROBE_BATCH_SIZE = 2048


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash as a long. A bit is set if more than half of the shingles' XXH64 hashes set it.

    Words are split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than ``shingle_words``
    words is treated as a single shingle. Null and blank texts have the fingerprint 0.
    """

    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

    return map_values(
        sanitize_text(text).cast("binary"),
        lambda texts: list(map(compute_simhash, texts)),
        "bigint",
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, bucket_end: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs (i, j) with i < j < ``bucket_end[i]`` and a Hamming distance of at most ``radius``.

    Each block of 64 fingerprints is bit-sliced: word b holds bit b of every fingerprint, one per lane. A probe's
    64 distances accumulate in parallel in bit-sliced counters. The counters are initialized to overflow as soon as
    the distance exceeds the radius, and a block is pruned once all its lanes have overflowed.
    """
    bits = (
        np.unpackbits(np.pad(fingerprints, (0, -len(fingerprints) % 64)).view(np.uint8))
        .reshape(-1, 64)
        .T.copy()
    )
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    n_digits = max(radius.bit_length(), 1)
    counter_bias = (1 << n_digits) - 1 - radius

    for offset in range(0, len(fingerprints), _PROBE_BATCH_SIZE):
        probes = np.arange(offset, min(offset + _PROBE_BATCH_SIZE, len(fingerprints)))
        n_blocks = (bucket_end[probes] - 1) // 64 - probes // 64 + 1
        probe = np.repeat(probes, n_blocks)
        block = (
            probe // 64
            + np.arange(len(probe))
            - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks)
        )
        active_lanes = _lane_mask_from(probe + 1 - block * 64) & ~_lane_mask_from(
            bucket_end[probe] - block * 64
        )
        digits = [
            np.full(len(probe), _ALL_LANES * (counter_bias >> digit & 1))
            for digit in range(n_digits)
        ]

        for bit in range(0, 64, 2):
            diff_a, diff_b = (
                planes[b][block] ^ (bits[b][probe] * _ALL_LANES) for b in (bit, bit + 1)
            )
            # Add both difference planes with a carry-save adder, so only its carry propagates to the higher digits.
            half_sum = diff_a ^ diff_b
            carry, digits[0] = (diff_a & diff_b) | (
                half_sum & digits[0]
            ), half_sum ^ digits[0]
            for digit in range(1, n_digits):
                carry, digits[digit] = carry & digits[digit], carry ^ digits[digit]
            active_lanes &= ~carry
            if bit % 8 == 6:
                active_idx = np.flatnonzero(active_lanes)
                probe, block, active_lanes, *digits = (
                    arr[active_idx] for arr in (probe, block, active_lanes, *digits)
                )

        pair, lane = np.divmod(
            np.flatnonzero(
                np.unpackbits(active_lanes.view(np.uint8), bitorder="little")
            ),
            64,
        )
        yield probe[pair], block[pair] * 64 + lane


def _lane_mask_from(lane: np.ndarray) -> np.ndarray:
    return np.where(
        lane < 64, _ALL_LANES << lane.clip(0, 63).astype(np.uint64), np.uint64(0)
    )


def _link_buckets(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Run union-find within these buckets and emit at most one edge per node, to the smallest node in its component."""
    sizes = buckets.value_lengths().to_numpy()
    members = buckets.flatten()
    nodes, node_idx = np.unique(members.field("node").to_numpy(), return_inverse=True)
    root = np.arange(len(nodes))
    for left, right in find_pairs_within_radius(
        members.field("fingerprint").to_numpy(),
        np.repeat(np.cumsum(sizes), sizes),
        radius,
    ):
        while ((a := root[node_idx[left]]) != (b := root[node_idx[right]])).any():
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    has_parent = root != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[root[has_parent]]})


def _extend_mask(mask: int, radius: int, n_kept: int) -> list[int]:
    """Return extensions of ``mask`` such that, for any ``radius`` bits outside it, at least one excludes them all."""
    free_bits = [1 << bit for bit in range(63) if not mask >> bit & 1] + [-1 << 63] * (
        mask >= 0
    )
    blocks = [
        sum(free_bits[offset :: radius + n_kept]) for offset in range(radius + n_kept)
    ]
    return [
        mask + sum(selected_blocks) for selected_blocks in combinations(blocks, n_kept)
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (a, b) that give the same connected components as linking every pair within ``radius``.

    ``fingerprints`` has the columns (node, fingerprint) and must be unique on ``fingerprint``. No task processes a
    bucket with more than ``max_bucket_size`` members.
    """
    if not 0 <= radius <= MAX_RADIUS or max_bucket_size < 1 << radius:
        raise ValueError(
            f"The radius must be from 0 to {MAX_RADIUS}, and a bucket must hold 2 ** radius members."
        )
    pending, masks, bucketed_dfs = (
        fingerprints.withColumn("mask", lit(0).cast("long")),
        {0},
        [],
    )
    while True:
        extended = {
            mask: _extend_mask(mask, radius, n_kept=1 if mask else 2) for mask in masks
        }
        map_args = ", ".join(
            f"{mask}L, array({', '.join(f'{m}L' for m in children)})"
            for mask, children in extended.items()
        )
        entries = pending.selectExpr(
            "node", "fingerprint", f"explode(map({map_args})[mask]) AS mask"
        )
        entries = entries.distinct() if bucketed_dfs else entries
        entries = entries.withColumn(
            "bucket", expr("xxhash64(mask, fingerprint & mask)")
        )
        candidates, metrics = materialize_measured(
            attach(
                entries, entries.groupBy("bucket").count().filter("count > 1"), "bucket"
            ),
            largest="coalesce(max(count), 0)",
        )
        bucketed_dfs.append(candidates.filter(col("count") <= max_bucket_size))
        if metrics["largest"] <= max_bucket_size:
            break
        pending, masks = candidates.filter(col("count") > max_bucket_size), set().union(
            *extended.values()
        )

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _link_buckets(batch["members"], radius)

    members = collect_list(struct("node", "fingerprint")).alias("members")
    return (
        reduce(DataFrame.union, bucketed_dfs)
        .groupBy("bucket")
        .agg(members)
        .mapInArrow(link_partition, "a bigint, b bigint")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Null and blank texts have the fingerprint 0 and are linked like
    any other. Duplicate rows get the same result. A row with a null id adds no edges; it takes the component of its
    exact fingerprint, or null if no row with an id has that fingerprint. Texts are never truncated, SimHash bit ties
    resolve to 0, other columns are ignored, and empty input returns no rows.
    """
    simhash = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(col("doc_id").cast("long"), simhash))
    nodes = materialize(
        fingerprints.filter("doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    groups = nodes.join(
        connected_components(find_near_duplicate_edges(nodes, radius)), "node", "left"
    )
    return attach(fingerprints, groups, "fingerprint", "left").selectExpr(
        "doc_id", "fingerprint", "coalesce(component, node) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` in each near-duplicate group unchanged.

    Among rows that share an id, at most one is kept, and never a near-duplicate of a document with a smaller id.
    All rows with a null id are kept.
    """
    duplicates, metrics = materialize_measured(
        near_duplicate_groups(docs, shingle_words, radius)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            expr("min(if(doc_id = component_id, fingerprint, NULL)) AS to_keep"),
            expr("count(*) AS n_rows"),
        )
        .filter("to_keep IS NULL OR n_rows > 1"),
        n_repeated="count(to_keep)",
    )
    unique_docs = exclude_doc_ids(docs, duplicates)
    if not metrics["n_repeated"]:
        return unique_docs
    canonical_rows = (
        docs.select("doc_id", struct(docs["*"]).alias("row"))
        .join(
            materialize_distinct_keys(duplicates.select("doc_id", "to_keep").dropna()),
            "doc_id",
        )
        .filter(fingerprint("row.text", shingle_words) == col("to_keep"))
        .groupBy("doc_id")
        .agg(min_by("row", xxhash64("row.text")).alias("row"))
    )
    return unique_docs.unionByName(canonical_rows.select("row.*"))
