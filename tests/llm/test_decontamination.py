from __future__ import annotations

import random
import re
from unittest.mock import patch

import pytest

from tallyhouse.llm import corpus, decontamination, reports, reports_sql
from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    canonicalize_rows,
    documents,
    random_words,
    runs,
)
from tests.support import assert_matches_sql, create_dataframe, to_sorted_tuples


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode())
    )


def reference_contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + 10], set()).add(item_id)
    expected = []
    for doc_id, text in docs:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for width in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - width + 1):
                if words[start : start + width] in item_ids_by_ngram:
                    matched_positions |= set(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[words[start : start + width]]
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_ids - {None}),
                runs(matched_positions),
            )
        )
    return expected


@pytest.mark.parametrize(
    "max_broadcast_keys", [10**6, 0], ids=["broadcast", "shuffled"]
)
def test_winnowing_finds_exactly_the_shared_ngrams(
    spark, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    rng = random.Random(1)
    # Two-word vocabularies produce many duplicate k-grams and matches that barely reach the window length.
    passages = [
        random_words(rng, 40, vocab_size) for vocab_size in (2, 2, 3, 5000, 5000)
    ]
    passages += [
        ["la"] * 14,
        random_words(rng, 9),
        random_words(rng, 5),
        ["two", "words"],
        ["部品"],
    ]
    items = [(n, " ".join(words)) for n, words in enumerate(passages)]
    items += [
        items[3],
        (20, items[4][1].upper()),
        (21, None),
        (22, "..."),
        (None, "12, 34"),
    ]

    texts = [" ".join(random_words(rng, 120, 2)) for _ in range(15)] + [
        "la " * n for n in (9, 10, 50)
    ]
    for words in passages * 6:
        start = rng.choice([0, rng.randrange(len(words))])
        excerpt = words[start : start + rng.choice([9, 10, 11, 40])]
        padding = [random_words(rng, rng.choice([0, 1, 7])) for _ in range(2)]
        texts.append(
            rng.choice([" ", ",\n", "_"])
            .join([*padding[0], *excerpt, *padding[1]])
            .title()
        )
    texts += [*EDGE_CASE_TEXTS, " ".join(random_words(rng, 100_000) + passages[3][:10])]
    docs = [
        *enumerate(texts),
        (0, texts[0]),
        (0, items[3][1]),
        (None, items[4][1]),
        (None, None),
    ]

    actual = find_contamination(
        documents(spark, docs), create_dataframe(spark, items, "benchmark")
    )
    assert canonicalize_rows(actual) == canonicalize_rows(
        reference_contamination(docs, items)
    )


def test_finds_short_items_of_all_lengths_in_single_pass(spark):
    rng = random.Random(2)
    items = [
        (n, " ".join(random_words(rng, n % 9 + 1, 2 if n % 9 > 3 else 9)))
        for n in range(27)
    ]
    docs = [
        *items,
        *(
            (100 + n, " ".join(random_words(rng, n, rng.choice([2, 9]))))
            for n in range(60)
        ),
    ]
    with patch.object(
        decontamination, "materialize", wraps=decontamination.materialize
    ) as materialize_spy:
        actual = find_contamination(
            documents(spark, docs), create_dataframe(spark, items, "benchmark")
        )
    assert canonicalize_rows(actual) == canonicalize_rows(
        reference_contamination(docs, items)
    )
    corpus_plan = (
        materialize_spy.call_args_list[1]
        .args[0]
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert corpus_plan.count("Generate") == 1


def test_shared_prefix_does_not_cause_join_explosion(spark):
    prefix = " ".join(random_words(random.Random(3), 11))
    docs, items = (
        [(n, f"{prefix} {side}{n}") for n in range(200)] for side in ("doc", "item")
    )
    with patch.object(
        decontamination, "attach", wraps=decontamination.attach
    ) as attach_spy:
        actual = find_contamination(
            documents(spark, docs), create_dataframe(spark, items, "benchmark")
        )
    assert canonicalize_rows(actual) == canonicalize_rows(
        reference_contamination(docs, items)
    )
    [(matches, item_lookup, join_key)] = (
        call.args
        for call in attach_spy.call_args_list
        if "item_id" in call.args[1].columns
    )
    assert matches.join(item_lookup, join_key).count() == 2 * len(items)


def test_drops_document_with_ten_word_overlap_but_not_nine(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = documents(spark, [(1, f"So: {item[4:].upper()}!"), (2, item[8:]), (3, None)])
    clean_docs = drop_contaminated(
        docs, create_dataframe(spark, [(7, item)], "benchmark")
    )
    assert canonicalize_rows(clean_docs) == canonicalize_rows(docs.filter("doc_id > 1"))


def test_rows_with_null_or_duplicate_ids_are_filtered_independently(spark):
    clean_rows = [
        (1, "harmless"),
        (1, None),
        (None, "harmless"),
        (None, "harmless"),
        (None, None),
    ]
    docs = documents(
        spark,
        [
            *clean_rows,
            (1, "a leaked answer"),
            (None, "the leaked answer"),
            (None, "the leaked answer"),
        ],
    )
    clean_docs = drop_contaminated(
        docs,
        create_dataframe(
            spark, [(7, "leaked answer"), (8, "Leaked answer")], "benchmark"
        ),
    )
    assert canonicalize_rows(clean_docs) == canonicalize_rows(
        documents(spark, clean_rows)
    )


def test_empty_tables(spark):
    docs = documents(spark, [(1, "some words")])
    items = create_dataframe(spark, [(1, "some words")], "benchmark")
    assert to_sorted_tuples(find_contamination(docs, items.limit(0))) == [
        (1, 2, 0, [], [])
    ]
    assert to_sorted_tuples(find_contamination(docs.limit(0), items)) == []


def test_report_matches_sql(spark, medium_dir):
    assert_matches_sql(
        reports.benchmark_overlap(spark, medium_dir),
        medium_dir,
        reports_sql.BENCHMARK_OVERLAP,
    )
