from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import reports
from tallyhouse.llm.best_fit import plan_allocations
from tallyhouse.llm.packing import assemble_sequences, pack_documents, place_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    canonicalize_rows,
    documents,
    random_words,
    read_sample_rows,
)
from tests.support import LARGE_INPUT_CONF, create_dataframe, settings, to_sorted_tuples

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint"


def reference_window_loads(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted window loads from naive best-fit-decreasing bin packing."""
    loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


def validated_window_loads(placements: list[tuple]) -> list[int]:
    """Assert that (sequence_id, offset, length) rows have no gaps or overlaps and return the sorted window loads."""
    loads: dict[int, int] = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


def reference_pieces(
    rows: list[tuple], tokenizer_name: str, end_id: int, window_size: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(reports.tokenizer_path(tokenizer_name))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
        )
        chunks = {
            start: ids[start : start + window_size]
            for start in range(0, len(ids), window_size)
        }
        pieces += [
            (doc_id, start, len(chunk), len(ids), chunk.tobytes())
            for start, chunk in chunks.items()
        ]
    return pieces


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n), max_size=80))
    )
)
def test_allocation_plan_matches_naive_best_fit(case):
    capacity, lengths = case
    allocations = list(plan_allocations(Counter(lengths * 3), capacity))
    pieces = [(alloc, i) for alloc in allocations for i in range(alloc.n_pieces)]
    assert [(alloc.first_piece + i, alloc.length) for alloc, i in pieces] == [
        *enumerate(sorted(lengths * 3)[::-1])
    ]
    placements = [
        (
            a.first_window + i // a.per_window,
            a.first_offset + i % a.per_window * a.length,
            a.length,
        )
        for a, i in pieces
    ]
    assert validated_window_loads(placements) == reference_window_loads(
        lengths * 3, capacity
    )


def test_plan_size_is_bounded_regardless_of_piece_count():
    rng = random.Random(1)
    counts = {length: rng.randrange(10**12) for length in range(1, 2049)}
    allocations = list(plan_allocations(counts, 2048))
    assert sum(alloc.n_pieces for alloc in allocations) == sum(counts.values())
    assert len(allocations) < 2 * 2048 * (math.log2(2048) + 2)


@pytest.mark.parametrize(
    ("name", "end_id"), [(reports.WORD_TOKENIZER, 1), (reports.BYTE_TOKENIZER, 70_000)]
)
def test_edge_case_documents_round_trip_through_packing(spark, name, end_id):
    rng, window_size, pad_id = random.Random(2), 24, 7
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(rng, rng.randrange(12))) for _ in range(60)),
    ]
    exact_fit_rows = [(100 + n, " ".join("a" * (n * window_size - 1))) for n in (1, 2)]
    rows = [
        *enumerate(texts),
        *exact_fit_rows,
        (None, "no id"),
        (5, "a"),
        (5, "other"),
        (-1, "very long " * 3000),
    ]
    packed_df = pack_documents(
        documents(spark, rows), reports.tokenizer_path(name), end_id, window_size
    )

    expected = reference_pieces(rows, name, end_id, window_size)
    assert canonicalize_rows(
        packed_df.drop("sequence_id", "offset")
    ) == canonicalize_rows(expected)
    loads = validated_window_loads(
        to_sorted_tuples(packed_df.select("sequence_id", "offset", "length"))
    )
    assert loads == reference_window_loads(
        [piece[2] for piece in expected], window_size
    )

    unpacked = []
    for sequence in (
        assemble_sequences(packed_df, pad_id, window_size).toArrow().to_pylist()
    ):
        ids, n_tokens = np.frombuffer(sequence["ids"], "<u4"), sequence["n_tokens"]
        assert len(ids) == (
            n_tokens if n_tokens.bit_count() == 1 else window_size
        ) and set(ids[n_tokens:]) <= {pad_id}
        for offset, length, doc_id, start in map(dict.values, sequence["pieces"]):
            unpacked.append((doc_id, start, ids[offset : offset + length].tobytes()))
    assert canonicalize_rows(unpacked) == canonicalize_rows(
        (doc_id, start, ids) for doc_id, start, _, _, ids in expected
    )


@pytest.mark.parametrize(("text", "n_ids"), [("a b c", 4), ("a b c d", 16)])
def test_pads_sequences_unless_length_is_power_of_two(spark, text, n_ids):
    packed_df = pack_documents(
        documents(spark, [(1, text)]),
        reports.tokenizer_path(reports.WORD_TOKENIZER),
        1,
        16,
    )
    assert len(assemble_sequences(packed_df, 0, 16).first().ids) == 4 * n_ids


def test_placement_ignores_row_order_and_partitioning_and_preserves_extra_columns(
    spark,
):
    rng = random.Random(3)
    rows = [
        (n % 150, 0, rng.choice([5, rng.randint(1, 20)]), f"r{n}", -1, "x")
        for n in range(400)
    ]
    schema = f"{PIECE_SCHEMA}, row string, offset int, piece string"
    placed_df = place_pieces(create_dataframe(spark, rows, schema), 20)
    assert placed_df.columns == [
        "doc_id",
        "start",
        "length",
        "row",
        "piece",
        "sequence_id",
        "offset",
    ]
    with settings(spark, LARGE_INPUT_CONF):
        assert to_sorted_tuples(
            place_pieces(create_dataframe(spark, rows[::-1], schema).repartition(5), 20)
        ) == to_sorted_tuples(placed_df)


@pytest.mark.parametrize("length", [None, 0, 21])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="does not fit"):
        place_pieces(
            create_dataframe(spark, [(1, 0, 20), (2, 0, length)], PIECE_SCHEMA), 20
        )


def test_empty_input_produces_no_sequences(spark):
    packed_df = pack_documents(
        documents(spark, []), reports.tokenizer_path(reports.WORD_TOKENIZER), 1
    )
    assert (
        to_sorted_tuples(packed_df)
        == to_sorted_tuples(assemble_sequences(packed_df, 0))
        == []
    )


def test_report_covers_all_tokens_with_low_padding_overhead(spark, medium_dir):
    actual = to_sorted_tuples(reports.packed_pieces(spark, medium_dir))
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(medium_dir)]
    pieces = reference_pieces(rows, reports.WORD_TOKENIZER, 1, 2048)
    assert [row[:5] for row in actual] == sorted(
        (*piece[:3], zlib.crc32(piece[4]), piece[3]) for piece in pieces
    )
    loads = validated_window_loads([(*row[5:], row[2]) for row in actual])
    assert loads == reference_window_loads([piece[2] for piece in pieces], 2048)
    assert sum(loads) > 0.995 * 2048 * len(loads)
