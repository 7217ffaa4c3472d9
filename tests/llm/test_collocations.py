from __future__ import annotations

import random
import re
from array import array
from collections import Counter

import pyarrow as pa
import pytest

from tallyhouse.llm import reports, reports_sql, stripes
from tallyhouse.llm.collocations import (
    rank_collocations,
    count_stripes,
    find_collocations,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import (
    LARGE_INPUT_CONF,
    assert_matches_sql,
    settings,
    to_sorted_tuples,
)


def count_phrases(rows: list[tuple], max_words: int) -> Counter:
    """Count n-grams keyed by (lang, *words). The key (lang,) holds the language's total word count."""
    counts = Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                ends = range(start, min(start + max_words, len(words)) + 1)
                counts.update((lang, *words[start:end]) for end in ends)
    return counts


def reference_collocations(
    rows: list[tuple], max_words: int, min_count: int
) -> list[tuple]:
    counts = count_phrases(rows, max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key) > 2 and count >= min_count
    }
    subsumed = {
        subphrase
        for (lang, *words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + 1)
        if end - start < len(words)
        and 100 * count >= 80 * counts[subphrase := (lang, *words[start:end])]
    }
    collocations = []
    for lang, *words in candidates.keys() - subsumed:
        count = counts[lang, *words]
        splits = [
            (pos, counts[lang, *words[:pos]], counts[lang, *words[pos:]])
            for pos in range(1, len(words))
        ]
        score, weakest_split = min(
            (2_000_000 * count // (split[1] + split[2]), split) for split in splits
        )
        collocations.append(
            (lang, " ".join(words), count, *weakest_split, counts[lang,], score)
        )
    return sorted(collocations)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(4)
    words = [
        "the",
        "The",
        "a",
        "of",
        "É",
        "é",
        "部品",
        "x\x1cy",
        "n\0l",
        "a\xa0b",
        "New York City",
        "ad hoc",
        "ad",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\v", "\f", "\r", " ?!;: "]

    def generate_text() -> str:
        sampled_words = rng.choices(
            [*words, f"w{rng.randrange(99)}"], k=rng.randrange(60)
        )
        return "".join(word + rng.choice(separators) for word in sampled_words)

    random_rows = [
        (n, generate_text(), rng.choice(["en", "de", None, "und", ""]))
        for n in range(300)
    ]
    edge_case_rows = [(None, text, "xx") for text in EDGE_CASE_TEXTS] * 4
    return [
        *random_rows,
        *random_rows[:20],
        *edge_case_rows,
        (7, "ha " * 50, "en"),
        (8, "one " * 2, "tiny"),
    ]


@pytest.mark.parametrize(("max_words", "min_count"), [(4, 3), (2, 1), (6, 5)])
def test_collocations_match_brute_force(spark, rows, max_words, min_count):
    actual = find_collocations(documents(spark, rows), max_words, min_count)
    assert (
        to_sorted_tuples(actual)
        == reference_collocations(rows, max_words, min_count)
        != []
    )


def test_saturated_filter_and_shuffle_joins_do_not_change_results(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(stripes, "MAX_FILTER_BITS", 64)
    monkeypatch.setattr(stripes, "_MERGED_AT_ONCE", 10)
    with settings(
        spark, {**LARGE_INPUT_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        assert to_sorted_tuples(
            find_collocations(documents(spark, rows), min_count=3)
        ) == reference_collocations(rows, 4, 3)


def test_stripe_totals_match_prefix_counts_and_frequent_prefixes_are_split(spark, rows):
    counts = count_phrases(rows, 3)
    totals = Counter()
    n_parts = Counter()
    for lang, prefix, total, next_word_counts in to_sorted_tuples(
        count_stripes(documents(spark, rows), 3, 4)
    ):
        key = (lang, *filter(None, prefix.split(" ")))
        totals[key] += total
        n_parts[key] += 1
        assert all(counts[*key, word] == count >= 4 for word, count in next_word_counts)
    frequent_keys = {
        key for key, count in counts.items() if len(key) <= 3 and count >= 4
    }
    assert all(counts[key] == total for key, total in totals.items())
    assert frequent_keys <= totals.keys() and len(totals) < 1.2 * len(frequent_keys)
    assert n_parts["en", "the"] > 3


def test_scores_splits_and_subsumption_match_hand_computed_values(spark):
    texts = ["a b c"] * 4 + ["a b", "b c", "b c", "x y", "x y", "z w", "z w", "k k k"]
    ranked = rank_collocations(
        find_collocations(documents(spark, [(1, text, "en") for text in texts]), 4, 2),
        4,
    )
    # "a b c" subsumes "a b" (4 of 5 occurrences) but not "b c" (4 of 6). Both of its splits score 8 / 11.
    assert to_sorted_tuples(ranked.select("rank", "phrase", "cut", "score")) == [
        (1, "x y", 1, 1_000_000),
        (2, "z w", 1, 1_000_000),
        (3, "b c", 1, 923_076),
        (4, "a b c", 1, 727_272),
    ]


def test_long_unpunctuated_text_is_counted_in_full(spark):
    actual = find_collocations(documents(spark, [(1, "Tick tock " * 1_000_000, None)]))
    assert to_sorted_tuples(
        actual.select("lang", "phrase", "frequency", "lang_words")
    ) == [
        ("und", "tick tock tick tock", 999_999, 2_000_000),
        ("und", "tock tick tock tick", 999_998, 2_000_000),
    ]


@pytest.mark.parametrize("texts", [[], [None, "", "."], ["word"] * 40])
def test_corpus_without_phrases_returns_no_rows(spark, texts):
    assert (
        to_sorted_tuples(
            rank_collocations(
                find_collocations(documents(spark, enumerate(texts))), 2000
            )
        )
        == []
    )


def test_prefixes_with_colliding_keys_are_not_merged():
    counters = [("a", {"x": 2, "": 1}), ("b", {"x": 1}), ("a", {"y": 1, "x": 3})]
    partials = [
        ("en", prefix, 0, " ".join(counts), bytes(array("I", counts.values())))
        for prefix, counts in counters
    ]
    batch = pa.record_batch(
        list(map(list, zip(*partials))), stripes.PARTIAL_STRIPES
    ).append_column("key", [1, 1, 1])
    merged = pa.Table.from_batches(stripes.merge_stripes([batch], 2))
    assert to_sorted_tuples(merged) == [("en", "a", 7, [("x", 5)]), ("en", "b", 1, [])]


def test_report_matches_sql(spark, medium_dir):
    assert_matches_sql(
        reports.top_collocations(spark, medium_dir),
        medium_dir,
        reports_sql.TOP_COLLOCATIONS,
    )
