from __future__ import annotations

from itertools import pairwise, product
from unittest.mock import patch

import numpy as np
import pytest

from tallyhouse.llm import batch_sums
from tallyhouse.llm import crf as fields
from tallyhouse.llm.crf import fit_crf, forward_backward
from tallyhouse.llm.words import Words, hash_features


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 6, 90)
    scores = rng.normal(0, 2, (3, lengths.sum()))
    transitions = rng.normal(0, 2, (3, 3))
    starts = np.cumsum(lengths) - lengths
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    log_partition = 0.0
    for start, length in zip(starts, lengths):
        indices, paths = np.arange(start, start + length), list(
            product(range(3), repeat=length)
        )
        weights = np.exp(
            [
                scores[path, indices].sum()
                + sum(transitions[p] for p in pairwise(path))
                for path in paths
            ]
        )
        log_partition += np.log(weights.sum())
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[path, indices] += probability
            for pair in pairwise(path):
                transition_counts[pair] += probability

    results = forward_backward(
        scores, np.isin(np.arange(lengths.sum()), starts), transitions
    )
    for actual, expected in zip(results, (marginals, transition_counts, log_partition)):
        assert actual == pytest.approx(expected)


def test_strong_self_transitions_propagate_evidence_across_long_chain():
    scores = np.zeros((2, 1000))
    scores[1, 0] = np.log(9)
    marginals = forward_backward(scores, np.arange(1000) == 0, np.eye(2) * 30)[0]
    assert marginals[1] == pytest.approx(0.9)


def test_learned_transitions_label_ambiguous_word():
    form_ids = np.tile([0, 2, 1, 2], 50)
    labels = np.tile([0, 0, 1, 1], 50)
    features = hash_features("form", np.arange(3), np.arange(3, dtype=np.uint64))
    crf = fit_crf(features, form_ids, form_ids < 2, labels, n_labels=2, penalty=0.1)
    assert crf.marginals(crf.form_scores(features, 3), form_ids, form_ids < 2)[
        1
    ] == pytest.approx(labels, abs=0.05)


def test_batched_fit_matches_unbatched_and_weight_limit_keeps_most_frequent_features(
    monkeypatch,
):
    rng = np.random.default_rng(1)
    form_ids = np.minimum(rng.geometric(0.3, 600), 9) - 1
    features = hash_features("form", np.arange(9), np.arange(9, dtype=np.uint64))
    is_start = np.arange(600) % 7 == 0
    labels = (form_ids + (rng.random(600) < 0.2)) % 3
    unbatched_crf = fit_crf(features, form_ids, is_start, labels, 3)
    monkeypatch.setattr(fields, "FITTED_AT_ONCE", 200)
    batched_crf = fit_crf(features, form_ids, is_start, labels, 3)
    assert batched_crf.weights == pytest.approx(unbatched_crf.weights, abs=1e-4)
    assert batched_crf.transitions == pytest.approx(unbatched_crf.transitions, abs=1e-4)
    monkeypatch.setattr(fields, "MAX_WEIGHTS", 6)
    assert set(fit_crf(features, form_ids, is_start, labels, 3).keys) == set(
        features.key[:2]
    )


def test_distributed_fit_matches_local_fit(spark, monkeypatch):
    rng = np.random.default_rng(2)
    form_ids = rng.integers(0, 40, 700)
    is_start = np.arange(700) % 7 == 0
    features = hash_features("form", np.arange(40), np.arange(40, dtype=np.uint64))
    labels = (form_ids + (rng.random(700) < 0.2)) % 12
    local_crf = fit_crf(features, form_ids, is_start, labels, 12, iterations=4)
    monkeypatch.setattr(fields, "FITTED_AT_ONCE", 700)
    with patch.object(
        batch_sums, "_sum_on_executors", wraps=batch_sums._sum_on_executors
    ) as executor_sum_spy:
        distributed_crf = fit_crf(
            features, form_ids, is_start, labels, 12, iterations=4, spark=spark
        )
    assert executor_sum_spy.call_count >= 5
    assert distributed_crf.weights == pytest.approx(local_crf.weights, abs=1e-9)
    assert distributed_crf.transitions == pytest.approx(local_crf.transitions, abs=1e-9)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    form_ids, labels, feature_form_ids, feature_columns = rng.integers(
        0, [[6], [3], [6], [4]], (4, 30)
    )
    batch = fields._build_batch(
        form_ids, np.arange(30) % 4 == 0, labels, feature_form_ids, feature_columns
    )
    params = rng.normal(size=(3, 4 + 3))
    steps = 1e-6 * np.eye(21).reshape(21, 3, 7)
    expected = [
        (
            fields._batch_loss(batch, params + s)[0]
            - fields._batch_loss(batch, params - s)[0]
        )
        / 2e-6
        for s in steps
    ]
    assert fields._batch_loss(batch, params)[1:] == pytest.approx(expected, abs=1e-5)


def test_words_have_code_point_offsets_and_case_insensitive_forms():
    texts = [
        "\N{GRINNING FACE} Été, été2x",
        "",
        "\N{COMBINING ACUTE ACCENT} 42",
        "e\N{COMBINING ACUTE ACCENT}",
    ]
    words = Words(texts)
    tokens = [
        texts[text_index][start:end]
        for text_index, start, end in zip(words.text, words.start, words.end)
    ]
    assert tokens == ["Été", "été", "x", texts[3]]
    assert words.first.tolist() == [True, False, False, True]
    assert words.form[0] == words.form[1] != words.form[2]
