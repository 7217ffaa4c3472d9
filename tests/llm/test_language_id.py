from __future__ import annotations

from functools import partial
from itertools import groupby

import numpy as np
import pytest

from tallyhouse.llm import crf, language_id, reports
from tallyhouse.llm.corpus import read_table, sample_truncated_texts
from tallyhouse.llm.language_id import filter_by_language, train_language_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    canonicalize_rows,
    documents,
    brute_force_marginals,
    per_text,
    read_sample_rows,
)
from tests.support import create_dataframe, to_sorted_tuples


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return train_language_model(
        read_table(spark, medium_dir, "documents").filter("doc_id % 2 = 0")
    )


@pytest.fixture(scope="module")
def unseen(medium_dir) -> dict[str, str]:
    rows = [
        row
        for row in read_sample_rows(medium_dir)
        if row["doc_id"] % 2 and row["n_chars"] > 1000
    ]
    return {row["lang"]: " ".join(row["text"].split()[20:60]) for row in rows}


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    true_langs = {row["doc_id"]: row["lang"] for row in read_sample_rows(medium_dir)}
    predictions = to_sorted_tuples(reports.document_languages(spark, medium_dir))
    assert [row[0] for row in predictions] == sorted(true_langs)
    assert (
        np.mean(
            [
                true_langs[doc_id] == lang
                for doc_id, held_out, lang, *_ in predictions
                if held_out
            ]
        )
        > 0.98
    )
    assert all(0 <= row[3] <= 1 for row in predictions)


def test_splits_multilingual_text_at_language_boundaries(spark, model, unseen):
    parts = [unseen["de"], unseen["fr"], unseen["de"]]
    [prediction] = per_text(spark, [" ".join(parts)], model.identify("text"))
    assert (prediction["lang"], prediction["score"]) == (
        "de",
        pytest.approx(2 / 3, abs=0.1),
    )
    assert [span["lang"] for span in prediction["spans"]] == ["de", "fr", "de"]
    assert prediction["spans"][1]["start"] == pytest.approx(len(parts[0]), abs=12)


def test_long_text_is_scored_without_truncation(spark, model, unseen):
    text = f"{unseen['en']} " * 1000 + f"{unseen['es']} " * 5000
    assert per_text(spark, [text], model.identify("text").lang) == ["es"]


@pytest.mark.parametrize(
    "at_once", [crf.TAGGED_AT_ONCE, 20], ids=["whole", "in pieces"]
)
def test_scores_and_spans_match_brute_force(spark, model, unseen, monkeypatch, at_once):
    monkeypatch.setattr(crf, "TAGGED_AT_ONCE", at_once)
    texts = [
        " ".join(left.split()[:2] + right.split()[2:5])
        for left in unseen.values()
        for right in unseen.values()
    ]
    featurize = partial(language_id._word_features, lexicons=model.lexicons)
    for text, prediction in zip(texts, per_text(spark, texts, model.identify("text"))):
        words, marginals = brute_force_marginals(model.crf, text, featurize)
        lang_scores = marginals.mean(axis=1)
        assert prediction["lang"] == model.languages[lang_scores.argmax()]
        assert prediction["score"] == pytest.approx(lang_scores.max(), abs=1e-6)
        label_runs = [
            list(run)
            for _, run in groupby(
                zip(marginals.argmax(axis=0), words.start), lambda word: word[0]
            )
        ]
        expected = [(model.languages[run[0][0]], run[0][1]) for run in label_runs]
        assert [
            (span["lang"], span["start"]) for span in prediction["spans"]
        ] == expected


def test_language_ties_are_broken_alphabetically(spark, model):
    [prediction] = per_text(spark, ["только кириллица"], model.identify("text"))
    assert (prediction["lang"], prediction["score"]) == (min(model.languages), 0)


def test_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = documents(
        spark, [(1, "some words"), (2, "только кириллица"), (3, "42"), (4, None)]
    )
    with pytest.warns(UserWarning, match="No language"):
        assert canonicalize_rows(
            filter_by_language(docs, train_language_model(docs))
        ) == canonicalize_rows(docs.filter("doc_id < 3"))


def test_total_sample_limit_is_split_evenly_across_languages(spark):
    labelled_df = create_dataframe(
        spark,
        [(f"l{n % 30}", f"text {n}") for n in range(600)],
        "label string, text string",
    )
    counts = to_sorted_tuples(
        sample_truncated_texts(labelled_df, 10, 9, max_total=90)
        .groupBy("label")
        .count()
    )
    assert [count for _, count in counts] == [3] * 30


def test_texts_without_letters_are_undetermined(spark, model):
    for text, prediction in zip(
        EDGE_CASE_TEXTS, per_text(spark, EDGE_CASE_TEXTS, model.identify("text"))
    ):
        if any(map(str.isalpha, text or "")):
            assert prediction["lang"] in model.languages
        else:
            assert prediction == {"lang": "und", "score": 0, "spans": []}


def test_filter_keeps_rows_unchanged_and_drops_unknown_scripts(spark, model, unseen):
    rows = [
        (1, unseen["en"]),
        (1, unseen["en"]),
        (None, unseen["fr"]),
        (3, "только кириллица"),
        (4, None),
        (5, "42"),
    ]
    docs = documents(spark, rows)
    assert canonicalize_rows(filter_by_language(docs, model)) == canonicalize_rows(
        documents(spark, rows[:3])
    )
    assert canonicalize_rows(
        filter_by_language(docs, model, languages=["fr"])
    ) == canonicalize_rows(documents(spark, rows[2:3]))
    assert filter_by_language(docs.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("rows", "lang"),
    [
        ([], "und"),
        ([(1, "text", None), (2, None, "en")], "und"),
        ([(1, "one language", "en")], "en"),
    ],
)
def test_trains_on_empty_or_minimal_corpus(spark, rows, lang):
    assert per_text(
        spark,
        ["one"],
        train_language_model(documents(spark, rows)).identify("text").lang,
    ) == [lang]


def test_training_sample_is_capped_per_label_deduplicated_and_order_independent(spark):
    rows = (
        [("a", "a copy")] * 500
        + [("a", f"text {n:04}!") for n in range(500)]
        + [("b", "rare"), (None, "x")]
    )
    labelled_df = create_dataframe(spark, rows, "label string, text string")
    sample = to_sorted_tuples(
        sample_truncated_texts(labelled_df, max_texts=10, max_length=9)
    )
    assert (
        len(set(sample)) == 11
        and sample[-1] == ("b", "rare")
        and max(len(text) for _, text in sample) == 9
    )
    assert (
        to_sorted_tuples(sample_truncated_texts(labelled_df.repartition(7), 10, 9))
        == sample
    )
