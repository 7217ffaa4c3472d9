from __future__ import annotations

import random
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform

from tallyhouse import cli
from tallyhouse.llm import reports
from tallyhouse.llm.order_minhash import (
    signature_to_hex,
    signature_similarity,
    signature,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, per_text, random_words
from tests.support import (
    get_executed_plan,
    create_dataframe,
    to_sorted_tuples,
    write_tables,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_order_minhash(
    text: str, n_tuples: int, tuple_size: int
) -> list[list[int]]:
    """Return the k-mer hashes of each signature tuple, chaining XXH64 the same way as Spark."""
    words = text.split()
    kmer_hashes = []
    ranks = []
    occurrences = Counter()
    for start in range(max(len(words) - 2, 1)):
        kmer_hash = 42
        for word in words[start : start + 3]:
            kmer_hash = xxhash.xxh64_intdigest(word.encode(), kmer_hash)
        kmer_hashes.append(to_signed_int64(kmer_hash))
        key = rank = to_signed_int64(kmer_hash) >> 32
        if occurrences[key]:
            seed = xxhash.xxh64_intdigest(struct.pack("<q", key), 42)
            rank = (
                to_signed_int64(
                    xxhash.xxh64_intdigest(struct.pack("<i", occurrences[key]), seed)
                )
                >> 32
            )
        ranks.append(rank + 2**31)
        occurrences[key] += 1
    signature_tuples = []
    for offset in range(0, 2**32, 2**32 // n_tuples):
        min_positions = sorted(
            range(len(kmer_hashes)), key=lambda pos: (ranks[pos] - offset) % 2**32
        )[:tuple_size]
        signature_tuples.append([kmer_hashes[pos] for pos in sorted(min_positions)])
    return signature_tuples


def test_signatures_match_reference_implementation(spark):
    rng = random.Random(5)
    texts = [
        " ".join(random_words(rng, n, vocab_size))
        for n in (0, 1, 3, 4, 5, 40, 700)
        for vocab_size in (1, 2, 900)
    ]
    rows = [(text, reference_order_minhash(text, 16, 3)) for text in texts]
    comparison_df = create_dataframe(
        spark, rows, "text string, chosen array<array<bigint>>"
    ).select(
        signature("text", n_tuples=16, tuple_size=3),
        transform("chosen", lambda kmer_hashes: F.hash(kmer_hashes)),
    )
    assert all(actual == expected for actual, expected in comparison_df.collect())


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    words = random_words(random.Random(6), 4000, 10**9)
    variants = [
        words,
        ["edit" if pos % 100 == 0 else word for pos, word in enumerate(words)],
        words[2000:] + words[:2000],
        words * 2,
        [word + "x" for word in words],
    ]
    rows = [
        (n, " ".join(words), " ".join(variant)) for n, variant in enumerate(variants)
    ]
    pairs = create_dataframe(spark, rows, "n int, a string, b string")
    results = to_sorted_tuples(
        pairs.select(
            "n",
            signature_similarity(
                signature("a", n_tuples=512), signature("b", n_tuples=512)
            ),
        )
    )
    # Swapping the halves preserves the k-mers but reverses the relative order of half of the k-mer pairs.
    assert [similarity for _, similarity in results] == pytest.approx(
        [1, 0.89, 0.5, 0.25, 0], abs=0.07
    )


def test_edge_case_and_long_texts_have_full_length_signatures(spark):
    long_text = "again " * 200_000
    signatures = per_text(
        spark,
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_text, long_text + "other " * 200_000],
        signature_to_hex(signature("text")),
    )
    assert all(
        len(bytes.fromhex(hex_signature)) == 4 * 64 for hex_signature in signatures
    )
    assert signatures[: len(EDGE_CASE_TEXTS)] == signatures[len(EDGE_CASE_TEXTS) : -2]
    assert len(set(signatures[:3])) == 1 and len(set(signatures)) == len(
        EDGE_CASE_TEXTS
    )
    assert documents(spark, []).select(signature("text")).collect() == []


def test_signature_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_executed_plan(spark.range(3).select(signature(col("id").cast("string"))))
    assert "Python" not in plan and "Exchange" not in plan


def test_report_runs_from_cli(spark, tmp_path):
    input_dir = write_tables(tmp_path, {"documents": enumerate(["a b", "b a", "a  b"])})
    output_dir = str(tmp_path / "saved")
    cli.main(
        ["document_fingerprints", "--input-dir", input_dir, "--save", output_dir],
        modules=[reports],
    )
    original, swapped, extra_space = (
        hex_signature
        for _, hex_signature in to_sorted_tuples(spark.read.parquet(output_dir))
    )
    assert original == extra_space != swapped
