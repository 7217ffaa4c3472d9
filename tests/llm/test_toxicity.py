"""All insults in this module are synthetic test data."""

from __future__ import annotations

import math
import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import crf, reports, toxicity
from tallyhouse.llm.corpus import sample_full_texts
from tallyhouse.llm.toxicity import (
    sample_labelled_texts,
    train_on_documents,
    train_on_spans,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    brute_force_marginals,
    per_text,
    runs,
    read_sample_rows,
)
from tests.support import create_dataframe, to_sorted_tuples

INSULTS = ["grumbleworm", "snotgoblin", "mudbrain"]


def harmless(rng: random.Random, n_words: int) -> str:
    return " ".join("".join(rng.choices("aeiklnprst", k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def annotated() -> list[tuple]:
    rng, rows = random.Random(3), []
    for n in range(300):
        prefix = harmless(rng, 20)
        insult = " ".join(rng.sample(INSULTS, 2)) if n % 4 == 0 else ""
        span = {"start": len(prefix) + 1, "end": len(prefix) + 1 + len(insult)}
        rows.append(
            (f"{prefix} {insult} {harmless(rng, 20)}", [span] if insult else [])
        )
    return [*rows, rows[0], (None, None), ("", [None])]


@pytest.fixture(scope="module", params=["spans", "documents"])
def model(request, spark, annotated):
    if request.param == "spans":
        return train_on_spans(
            create_dataframe(
                spark,
                annotated,
                "text string, spans array<struct<start: int, end: int>>",
            )
        )
    labelled_rows = [
        (text, None if spans is None else len(spans)) for text, spans in annotated
    ]
    return train_on_documents(
        create_dataframe(spark, labelled_rows, "text string, toxic int")
    )


def test_spans_cover_toxic_words(spark, model):
    text = "\N{GRINNING FACE} tea lip MUDBRAIN, snotgoblin! pan sat Grumbleworm"
    toxic, clean = per_text(spark, [text, "tea lip pan sat"], model.assess("text"))
    assert [text[span["start"] : span["end"]] for span in toxic["spans"]] == [
        "MUDBRAIN, snotgoblin",
        "Grumbleworm",
    ]
    assert toxic["score"] > 0.9 and clean["score"] < 0.1 and clean["spans"] == []


def test_scores_edge_case_and_very_long_texts(spark, model):
    long_text = harmless(random.Random(4), 300_000)
    *clean, toxic = per_text(
        spark,
        [*EDGE_CASE_TEXTS, long_text, long_text + " mudbrain snotgoblin" * 20],
        model.assess("text"),
    )
    assert all(0 <= result["score"] < 0.3 and result["spans"] == [] for result in clean)
    assert toxic["score"] > 0.7 and toxic["spans"][0]["start"] == len(long_text) + 1
    assert documents(spark, []).select(model.assess("text")).collect() == []


@pytest.mark.parametrize(
    "at_once", [crf.TAGGED_AT_ONCE, 14], ids=["whole", "in pieces"]
)
def test_scores_and_spans_match_brute_force_marginals(
    spark, model, monkeypatch, at_once
):
    monkeypatch.setattr(crf, "TAGGED_AT_ONCE", at_once)
    rng = random.Random(5)
    texts = [
        " ".join(rng.choices([*INSULTS, "tea", "pan", "!" * 20], k=n % 9))
        for n in range(40)
    ]
    for text, result in zip(texts, per_text(spark, texts, model.assess("text"))):
        words, (_, toxic_probs) = brute_force_marginals(
            model.crf, text, toxicity._word_features
        )
        spans = [
            (words.start[run["start"]], words.end[run["end"] - 1])
            for run in runs(np.flatnonzero(toxic_probs > 0.5))
        ]
        assert [(span["start"], span["end"]) for span in result["spans"]] == spans
        surprisal = sum(-math.log(max(1 - prob**2, 1e-6)) for prob in toxic_probs)
        logit = model.pooling @ [
            1,
            math.log1p(surprisal),
            math.log1p(100 * surprisal / (len(toxic_probs) + 100)),
        ]
        assert result["score"] == pytest.approx(1 / (1 + math.exp(-logit)), abs=1e-6)


def test_learns_insults_at_end_of_long_training_texts(spark):
    rng = random.Random(6)
    rows = [
        (f"{harmless(rng, 1600)} {'mudbrain snotgoblin' * (n % 4 == 0)}", n % 4 == 0)
        for n in range(122)
    ]
    model = train_on_documents(
        create_dataframe(spark, rows[:120], "text string, toxic boolean")
    )
    toxic_score, clean_score = per_text(
        spark, [text for text, _ in rows[120:]], model.assess("text").score
    )
    assert toxic_score > 0.9 and clean_score < 0.1


def test_sample_over_char_limit_drops_longest_texts_without_truncating(spark):
    rows = [
        (label, "x" * size)
        for label, sizes in ((True, (3, 4, 50)), (False, (9,)))
        for size in sizes * 2
    ]
    sample_df = sample_full_texts(
        create_dataframe(spark, rows, "label boolean, text string"),
        max_texts=10,
        max_chars=10,
    )
    assert to_sorted_tuples(sample_df) == [
        (False, "x" * 9),
        (True, "xxx"),
        (True, "xxxx"),
    ]


@pytest.mark.parametrize("rows", [[], [("fine words", 0), ("unlabelled", None)]])
def test_predicts_non_toxic_without_positive_training_examples(spark, rows):
    model = train_on_documents(create_dataframe(spark, rows, "text string, toxic int"))
    [result] = per_text(spark, ["any mudbrain"], model.assess("text"))
    assert result["score"] <= 0.5 and result["spans"] == []


def test_held_out_precision_and_recall_meet_thresholds(spark, large_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(large_dir, "labels")
    }
    scored_rows = to_sorted_tuples(reports.toxicity_scores(spark, large_dir))
    eval_pairs = np.array(
        [
            (labels[n], predicted)
            for n, held_out, _, predicted, _ in scored_rows
            if held_out and n in labels
        ]
    )
    recall, precision = eval_pairs.all(axis=1).sum() / eval_pairs.sum(axis=0)
    # Label noise limits recall: about 1 in 16 sample texts labelled toxic contains no toxic word.
    assert recall > 0.92 and precision > 0.97


def test_stratified_label_sample_is_joined_to_texts(spark):
    labels_df = create_dataframe(
        spark,
        [*((n, 0) for n in range(900)), (-1, 1), (-2, None), (None, 1)],
        "doc_id bigint, toxic int",
    )
    docs_df = documents(spark, [(n, f"text {n}") for n in range(-2, 900)]).withColumn(
        "toxic", lit(1)
    )
    label_counts = to_sorted_tuples(
        sample_labelled_texts(docs_df, labels_df, n_texts=100).groupBy("toxic").count()
    )
    assert label_counts == [(False, pytest.approx(100, abs=30)), (True, 1)]


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    shutil.copyfile(f"{small_dir}/documents.parquet", tmp_path / "documents.parquet")
    labels = read_sample_rows(small_dir, "labels")
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    assert to_sorted_tuples(
        reports.toxicity_scores(spark, str(tmp_path))
    ) == to_sorted_tuples(reports.toxicity_scores(spark, small_dir))
