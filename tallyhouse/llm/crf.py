"""A linear-chain conditional random field (CRF) over words (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into flat arrays: ``form`` holds each word's form index, ``first`` marks the start of
each sequence, and ``Features`` are defined per form. Probability arrays have one row per label.

Training and tagging run in batches of bounded size (labels times words). Batching does not affect the results.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from tallyhouse.llm.batch_sums import Batch, summing
from tallyhouse.llm.words import Features, Words

_LANE_LENGTH = 128
# Batch sizes: labels times characters for tagging, and labels times words for training.
TAGGED_AT_ONCE, FITTED_AT_ONCE = 1 << 23, 1 << 20
# Maximum number of weights in a CRF. With many labels, only the most frequent features are kept.
MAX_WEIGHTS = 1 << 21

_BETWEEN_WORDS = regex.compile(r"[^\p{L}\p{M}]")


class TaggedWords(NamedTuple):
    """A batch of ``words`` with label ``scores`` per form and marginal label probabilities per word."""

    words: Words
    scores: np.ndarray
    marginals: np.ndarray


@dataclass(frozen=True)
class ChainCrf:
    """A fitted CRF.

    ``weights[label, i]`` scores feature ``keys[i]``, and ``transitions[a, b]`` scores the transition from label a to b.
    """

    keys: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def form_scores(self, features: Features, n_forms: int) -> np.ndarray:
        """Compute each label's score for each form, ignoring features not seen in training."""
        column = pc.index_in(features.key, pa.array(self.keys)).fill_null(-1).to_numpy()
        is_known = column >= 0
        return _scatter_add(
            self.weights,
            column[is_known].astype(np.int64),
            features.form[is_known],
            n_forms,
        )

    def marginals(
        self, scores: np.ndarray, form: np.ndarray, first: np.ndarray
    ) -> np.ndarray:
        """Return the marginal probability of each label at each word, given the word's whole sequence."""
        return forward_backward(scores.take(form, axis=1), first, self.transitions)[0]

    def tag(
        self, texts: Sequence[str], featurize: Callable[[Words], Features]
    ) -> Iterator[TaggedWords]:
        """Tag all words of ``texts`` in order, batching short texts and splitting long ones into chunks."""
        size = TAGGED_AT_ONCE // len(self.transitions)
        lengths = np.array([len(text) for text in texts])
        long_idx = np.flatnonzero(lengths > size)
        bounds = np.r_[
            np.flatnonzero(np.diff(np.cumsum(lengths) // size, prepend=-1)),
            long_idx,
            long_idx + 1,
            len(texts),
        ]
        for start, end in pairwise(np.unique(bounds)):
            if lengths[start] > size:
                batches = self._tag_in_pieces(texts[start], featurize, size)
            else:
                batches = [self._tag(Words(texts[start:end]), featurize)]
            for batch in batches:
                batch.words.renumber(start, len(texts))
                yield batch

    def _tag(
        self,
        words: Words,
        featurize: Callable[[Words], Features],
        before: ArrayLike = 1,
        after: ArrayLike = 1,
    ) -> TaggedWords:
        """Tag one batch. ``before`` and ``after`` are the messages from adjacent chunks to its first and last word."""
        scores = self.form_scores(featurize(words), words.n_forms)
        word_scores = scores.take(words.form, axis=1)
        word_scores[:, :1] += np.log(before).reshape(-1, 1)
        word_scores[:, -1:] += np.log(after).reshape(-1, 1)
        return TaggedWords(
            words,
            scores,
            forward_backward(word_scores, words.first, self.transitions)[0],
        )

    def _tag_in_pieces(
        self, text: str, featurize: Callable[[Words], Features], size: int
    ) -> Iterator[TaggedWords]:
        """Tag a long text in chunks. A backward pass stores only the boundary messages that the forward pass needs."""
        bounds, step = [0], np.exp(self.transitions)
        while separator := _BETWEEN_WORDS.search(text, bounds[-1] + size):
            bounds.append(separator.start())
        chunks, after = [], 1
        for start, end in reversed(list(pairwise([*bounds, len(text)]))):
            if len((words := Words([text[start:end]])).form):
                chunks.append((start, end, after))
                after = step @ self._tag(words, featurize, after=after).marginals[:, 0]
        before = 1
        for start, end, after in reversed(chunks):
            tagged = self._tag(Words([text[start:end]]), featurize, before, after)
            before = tagged.marginals[:, -1] / after @ step
            tagged.words.shift(start, opens_text=start == chunks[-1][0])
            yield tagged


def fit_crf(
    features: Features,
    form: np.ndarray,
    first: np.ndarray,
    labels: np.ndarray,
    n_labels: int,
    penalty: float = 1.0,
    iterations: int = 30,
    spark: SparkSession | None = None,
) -> ChainCrf:
    """Fit a CRF to one label per word by maximizing the conditional likelihood with an L2 ``penalty``.

    If ``spark`` is given, the batches of a large training set are distributed across executors.
    """
    keys, frequency, column = _select_top_features(
        features, np.bincount(form), MAX_WEIGHTS // n_labels
    )
    starts = np.flatnonzero(first)
    batch_starts = starts[np.diff(starts * n_labels // FITTED_AT_ONCE, prepend=-1) > 0]
    spans = (slice(*bounds) for bounds in pairwise([*batch_starts, len(form)]))
    batches = [
        _build_batch(form[span], first[span], labels[span], features.form, column)
        for span in spans
    ]
    # Precondition by frequency so that common and rare features converge at a similar rate.
    scale = (
        np.c_[
            np.tile(frequency, (n_labels, 1)),
            _count_transitions(labels, first, n_labels),
        ]
        + 10 * penalty
    ) ** -0.5

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        parameters = x.reshape(scale.shape) * scale
        total = np.r_[
            penalty / 2 * (parameters**2).sum(), penalty * parameters.ravel()
        ] + sum_over_batches(parameters)
        return total[0], total[1:] * scale.ravel()

    with summing(batches, _batch_loss, spark) as sum_over_batches:
        fitted_params = (
            minimize(loss, np.zeros(scale.size), iterations).reshape(scale.shape)
            * scale
        )
    return ChainCrf(
        keys, *map(np.ascontiguousarray, np.split(fitted_params, [len(keys)], axis=1))
    )


def _select_top_features(
    features: Features, form_counts: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select up to ``limit`` of the most frequent features.

    Returns their keys, their frequencies, and each (form, feature) pair's index into those keys, or -1 if dropped.
    """
    keys, column = np.unique(features.key, return_inverse=True)
    frequency = np.bincount(
        column, np.r_[form_counts, 0].take(features.form, mode="clip"), len(keys)
    )
    selected = np.sort(np.argsort(-frequency, kind="stable")[:limit])
    index_map = np.full(len(keys), -1)
    index_map[selected] = np.arange(len(selected))
    return keys[selected], frequency[selected], index_map[column]


def _count_transitions(
    labels: np.ndarray, first: np.ndarray, n_labels: int
) -> np.ndarray:
    """Count the transitions between each pair of labels within sequences."""
    next_idx = np.flatnonzero(~first)
    return np.bincount(
        labels[next_idx - 1] * n_labels + labels[next_idx], minlength=n_labels**2
    ).reshape(n_labels, -1)


def _build_batch(
    form: np.ndarray,
    first: np.ndarray,
    labels: np.ndarray,
    owner: np.ndarray,
    column: np.ndarray,
) -> Batch:
    """Build a batch of complete sequences with reindexed forms. Form ``owner[i]`` has feature ``column[i]``."""
    forms, form = np.unique(form, return_inverse=True)
    is_used = np.isin(owner, forms) & (column >= 0)
    owner = np.searchsorted(forms, owner[is_used]).astype(np.int32)
    column = column[is_used].astype(np.int32)
    return {
        "form": form,
        "first": first,
        "labels": labels,
        "owner": owner,
        "column": column,
    }


def _batch_loss(batch: Batch, parameters: np.ndarray) -> np.ndarray:
    """Return a batch's negative log-likelihood followed by its flattened gradient.

    Each row of ``parameters`` holds one label's feature weights followed by its transition scores.
    """
    weights, transitions = np.split(parameters, [-len(parameters)], axis=1)
    form = batch["form"]
    first = batch["first"]
    labels = batch["labels"]
    owner = batch["owner"].astype(np.intp)
    column = batch["column"].astype(np.intp)
    n_forms = form.max() + 1
    scores = _scatter_add(weights, column, owner, n_forms).take(form, axis=1)
    residuals, expected_counts, log_partition = forward_backward(
        scores, first, transitions
    )

    gold_idx = (labels, np.arange(len(form)))
    observed_counts = _count_transitions(labels, first, len(transitions))
    loss = (
        log_partition - scores[gold_idx].sum() - (transitions * observed_counts).sum()
    )
    residuals[gold_idx] -= 1
    form_grad = np.array([np.bincount(form, row, n_forms) for row in residuals])
    return np.r_[
        loss,
        np.c_[
            _scatter_add(form_grad, owner, column, weights.shape[1]),
            expected_counts - observed_counts,
        ].ravel(),
    ]


def forward_backward(
    scores: np.ndarray, first: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return per-word label marginals, expected transition counts, and the summed log partition function."""
    max_scores = scores.max(axis=0)
    potential = np.exp(scores - max_scores)
    step = np.exp(transitions)
    forward = _forward_messages(potential, first, step.T) * potential
    backward = _forward_messages(potential[:, ::-1], np.roll(first, -1)[::-1], step)[
        :, ::-1
    ]
    joint = forward * backward
    forward_total = forward.sum(axis=0)
    joint_total = joint.sum(axis=0)
    weighted_backward = potential * backward * (~first / joint_total)
    expected_counts = step * (
        (forward / forward_total)[:, :-1] @ weighted_backward[:, 1:].T
    )
    return (
        joint / joint_total,
        expected_counts,
        np.log(forward_total).sum() + max_scores.sum(),
    )


def _forward_messages(
    potential: np.ndarray, first: np.ndarray, step: np.ndarray
) -> np.ndarray:
    """Compute the incoming forward message for each word.

    The chain is split into fixed-length lanes that are processed in parallel. Each lane is then rerun from the
    previous lane's final message until convergence. The influence of the initial message decays quickly, so this
    usually takes only a few extra steps, and one long text is as fast as many short ones.
    """
    n_labels, n_words = potential.shape
    padding = -n_words % _LANE_LENGTH
    lanes = np.pad(potential, ((0, 0), (0, padding)), constant_values=1).reshape(
        n_labels, -1, _LANE_LENGTH
    )
    lanes = np.ascontiguousarray(lanes.transpose(2, 0, 1))
    is_start = (
        np.pad(first, (0, padding), constant_values=True).reshape(-1, _LANE_LENGTH).T
    )
    incoming = np.zeros_like(lanes)
    message = np.ones_like(lanes[0])
    while True:
        for position in range(_LANE_LENGTH):
            message[:, is_start[position]] = 1
            if not (abs(message - incoming[position]) > 1e-11 * message).any():
                return incoming.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_words]
            incoming[position] = message
            message *= lanes[position]
            message = step @ (message / message.sum(axis=0))
        message = np.roll(message, 1, axis=1)


def _scatter_add(
    values: np.ndarray, source: np.ndarray, target: np.ndarray, size: int
) -> np.ndarray:
    """For each row of ``values``, sum the entries at ``source`` into ``size`` bins indexed by ``target``."""
    return np.array([np.bincount(target, row[source], size) for row in values], float)


def minimize(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Run L-BFGS to minimize a strictly convex ``loss`` that returns its value and gradient."""
    value, grad = loss(x)
    history: deque = deque(maxlen=6)
    for _ in range(iterations):
        if abs(grad).max(initial=0) < 1e-6:
            break
        direction, alphas = -grad, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction = direction - alphas[-1] * delta_grad
        delta_x, delta_grad = (
            history[-1] if history else (grad / np.linalg.norm(grad), grad)
        )
        direction = direction * (delta_x @ delta_grad / (delta_grad @ delta_grad))
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            direction = direction + delta_x * (
                alpha - delta_grad @ direction / (delta_x @ delta_grad)
            )

        for _ in range(20):
            new_value, new_grad = loss(x + direction)
            if new_value < value + 1e-4 * (grad @ direction):
                break
            direction = direction / 2
        else:
            break
        history.append((direction, new_grad - grad))
        x = x + direction
        value = new_value
        grad = new_grad
    return x
