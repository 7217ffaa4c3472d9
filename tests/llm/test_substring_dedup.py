from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import reports, reports_sql, substring_dedup
from tallyhouse.llm.substring_dedup import remove_repeated_spans
from tallyhouse.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    canonicalize_rows,
    documents,
    random_words,
    runs,
)
from tests.support import assert_matches_sql, to_sorted_tuples

PASSAGE = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=25)
# Force many shards and several tasks per shard, and disable broadcasting, even on a small corpus.
LARGE_INPUT_OVERRIDES = {
    "MAX_COPIES": 3,
    "SHARD_BYTES": 2000,
    "LANE_BYTES": 3000,
    "MAX_BROADCAST_BYTES": 0,
}


@given(st.lists(PASSAGE, max_size=4), PASSAGE, st.integers(0, 400), st.integers(1, 5))
def test_automaton_tracks_first_occurrence_of_each_window(
    passages, query, offset, width
):
    automaton, first_offsets = SuffixAutomaton(), {}
    for i, words in enumerate(passages):
        automaton.add(words, 100 * i)
        for start in range(len(words) - width + 1):
            first_offsets.setdefault(
                tuple(words[start : start + width]), 100 * i + start
            )
    starts = range(len(query) - width + 1)
    expected = [
        first_offsets.get(tuple(query[start : start + width]), 999) < offset + start
        for start in starts
    ]
    assert (
        list(
            SuffixAutomaton.from_bytes(automaton.to_bytes()).seen_earlier(
                query, offset, width
            )
        )
        == expected
    )


def reference_substring_dedup(rows: list[tuple], width: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - width + 1):
            if (window := b" ".join(words[start : start + width])) in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        retained_words = [word for pos, word in enumerate(words) if pos not in removed]
        results[doc_id] = (
            doc_id,
            retained_words,
            len(words),
            len(removed),
            runs(removed),
        )
    return results


@pytest.mark.parametrize(
    ("width", "limits"),
    [(20, {}), (20, LARGE_INPUT_OVERRIDES), (4, LARGE_INPUT_OVERRIDES)],
)
def test_removes_exactly_the_words_in_repeated_windows(
    spark, monkeypatch, width, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(substring_dedup, name, value)
    rng = random.Random(width)
    original = random_words(rng, 300)
    boilerplate = random_words(rng, 14)
    texts = (
        [random_words(rng, 400, 2) for _ in range(10)]
        + [["la"] * n for n in (19, 20, 21, 90)]
        + [original] * 40
    )
    for _ in range(60):
        start = rng.randrange(250)
        length = rng.choice([19, 20, 21, 50])
        texts.append(
            random_words(rng, 5)
            + original[start : start + length]
            + random_words(rng, 25)
        )
        texts.append([word if rng.random() < 0.97 else "edit" for word in original])
        texts.append(random_words(rng, 8, 2) + boilerplate + random_words(rng, 8, 2))
    long_doc = random_words(rng, 30_000)
    texts += [long_doc + long_doc[4000:4200], long_doc[-25:], random_words(rng, 30) * 3]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS
    rows = list(zip(rng.sample(range(-(10**15), 10**15), len(texts)), texts))
    rows += rows[5:20]

    expected = reference_substring_dedup(rows, width)
    actual = remove_repeated_spans(documents(spark, rows), width).toArrow().to_pylist()
    tokenized_rows = [
        tuple((row | {"text": row["text"].encode().split()}).values()) for row in actual
    ]
    assert canonicalize_rows(tokenized_rows) == canonicalize_rows(
        expected[doc_id] for doc_id, _ in rows
    )


def test_preserves_whitespace_and_passes_through_null_id_rows(spark):
    rows = [(1, "a b c"), (2, " x\n\ta  b\nc y\n\nz "), (None, "a b c")]
    deduplicated_df = remove_repeated_spans(documents(spark, rows), 3).select(
        "doc_id", "text"
    )
    assert to_sorted_tuples(deduplicated_df) == [rows[0], (2, " x\n\ty\n\nz "), rows[2]]


def test_empty_input_produces_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        reports.repeated_substrings(spark, medium_dir),
        medium_dir,
        reports_sql.REPEATED_SUBSTRINGS,
    )
