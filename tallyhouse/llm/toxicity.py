"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF tags each word as toxic or non-toxic. Its forward-backward marginals give the toxic span offsets, and a
logistic regression on their total and density gives the document score. It is trained on word-level labels, taken
either from annotated spans or from comparing word frequencies in toxic and clean documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from tallyhouse.llm.columns import map_values, sanitize_text
from tallyhouse.llm.corpus import (
    materialize_distinct_keys,
    downsample_by_label,
    sample_full_texts,
    apply_char_budget,
)
from tallyhouse.llm.crf import ChainCrf, fit_crf, minimize
from tallyhouse.llm.words import Features, Words, concat_features, hash_features
from tallyhouse.sources.scratch import materialize

# To indicate toxicity, a word or stem must be at least this many times as frequent in toxic documents as in clean ones.
_MIN_RATE_RATIO = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level CRF tagger and the logistic regression weights that pool its marginals into a document score."""

    crf: ChainCrf
    pooling: np.ndarray

    def assess(self, text: Column | str) -> Column:
        """Return a struct of ``score`` (0 to 1) and ``spans`` for each text, without truncating it.

        A span (start, end, probability) is a run of words that each have a toxic probability above 0.5. Offsets are
        in code points, end exclusive, and the probability is the span's maximum marginal. Texts that are null, empty
        or have no letters get no spans and the baseline score for a text with no evidence of toxicity.
        The result depends only on the text, not on its row or table. Empty tables are supported.
        """
        spans_type = "array<struct<start: int, end: int, probability: double>>"
        return map_values(
            sanitize_text(text),
            self._assess,
            f"struct<score: double, spans: {spans_type}>",
        )

    def _assess(self, texts: list[str]) -> list[tuple]:
        spans: list[list] = [[] for _ in texts]
        totals = np.zeros((2, len(texts)))
        prev_chunk_ends_toxic = False
        for words, _, (_, toxic_probs) in self.crf.tag(texts, _word_features):
            totals += _aggregate_word_scores(words, toxic_probs)
            toxic_indices = np.flatnonzero(toxic_probs > 0.5)
            is_span_start = words.first[toxic_indices] | (
                np.diff(toxic_indices, prepend=-2) > 1
            )
            first_words = toxic_indices[is_span_start]
            last_words = toxic_indices[np.roll(is_span_start, -1)]
            max_probs = np.maximum.reduceat(
                toxic_probs[toxic_indices], np.flatnonzero(is_span_start)
            ).round(6)
            for first_word, start, end, prob in zip(
                first_words, words.start[first_words], words.end[last_words], max_probs
            ):
                text_spans = spans[words.text[first_word]]
                if first_word == 0 and prev_chunk_ends_toxic and not words.first[0]:
                    text_spans[-1] = (
                        text_spans[-1][0],
                        end,
                        max(text_spans[-1][2], prob),
                    )
                else:
                    text_spans.append((start, end, prob))
            prev_chunk_ends_toxic = len(toxic_probs) - 1 in last_words
        return list(
            zip(
                _sigmoid(_document_features(*totals) @ self.pooling).round(6).tolist(),
                spans,
            )
        )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, n_texts: int = 1200
) -> DataFrame:
    """Sample about ``n_texts`` (text, toxic) rows per class in ``labels`` (doc_id, toxic), without shuffling text."""
    candidates = labels.selectExpr(
        "doc_id", "boolean(toxic) AS label", "xxhash64(doc_id) AS draw"
    )
    sampled = materialize_distinct_keys(
        downsample_by_label(candidates, n_texts).selectExpr("doc_id", "label AS toxic")
    )
    return materialize(
        docs.select("doc_id", "text").join(sampled, "doc_id").select("text", "toxic")
    )


def train_on_documents(
    labelled: DataFrame, max_texts: int = 1000, max_chars: int = 3_000_000
) -> ToxicityModel:
    """Train on ``text`` and ``toxic`` (0 or 1), ignoring rows where either is null or the text is empty.

    A word in a toxic text is labelled toxic if it, or its stem, is strongly and significantly overrepresented in toxic
    texts. The model is fitted on at most ``max_texts`` full texts per label. If their total length exceeds
    ``max_chars``, the longest are dropped. Without toxic examples the model tags nothing and no score exceeds 0.5.
    """
    examples = labelled.select(col("toxic").cast("boolean").alias("label"), "text")
    sample = sorted(sample_full_texts(examples, max_texts, max_chars).collect())
    words = Words([row.text for row in sample])
    is_toxic = np.array([row.label for row in sample], bool)
    return _fit(
        words,
        _find_toxic_forms(words, is_toxic)[words.form] & is_toxic[words.text],
        is_toxic,
    )


def train_on_spans(
    annotated: DataFrame, max_texts: int = 2000, max_chars: int = 3_000_000
) -> ToxicityModel:
    """Train on ``text`` and ``spans``, an array of (start, end) code point offsets; null or empty means clean.

    Words that overlap a span are labelled toxic. The model is fitted on at most ``max_texts`` distinct rows,
    sampled by hash. Texts are not truncated, and ``max_chars`` is the character budget for the toxic and clean texts.
    """
    examples = annotated.select(sanitize_text("text").alias("text"), "spans").distinct()
    candidates = examples.orderBy(xxhash64("text", "spans")).limit(max_texts)
    sample = apply_char_budget(
        candidates.selectExpr("*", "(array_size(spans) > 0) IS TRUE AS label"),
        max_chars,
    ).collect()
    words = Words([row.text for row in sample])
    labels = np.zeros(len(words.form), bool)
    for text_index, row in enumerate(sample):
        word_slice = slice(*np.searchsorted(words.text, [text_index, text_index + 1]))
        for span in row.spans or ():
            if span and None not in (span.start, span.end):
                labels[word_slice] |= (words.start[word_slice] < span.end) & (
                    words.end[word_slice] > span.start
                )
    return _fit(words, labels, words.per_text(labels) > 0)


def _find_toxic_forms(words: Words, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of word forms that indicate toxicity, using a likelihood-ratio test corrected for multiple testing."""
    text_ids, form_ids = np.divmod(
        np.unique(words.text * words.n_forms + words.form), max(words.n_forms, 1)
    )
    is_toxic_form = np.zeros(words.n_forms, bool)
    if is_toxic[text_ids].all() or not is_toxic[text_ids].any():
        return is_toxic_form
    base_rate = is_toxic[text_ids].mean()
    doc_freqs = [
        np.bincount(form_ids, mask, words.n_forms)
        for mask in (is_toxic[text_ids], ~is_toxic[text_ids])
    ]
    for features in (words.spellings(), *map(words.prefixes, (6, 5, 4))):
        _, feature_ids = np.unique(features.key, return_inverse=True)
        n_toxic, n_clean = (
            np.bincount(feature_ids, counts[features.form]) for counts in doc_freqs
        )
        llr = sum(
            observed
            * np.log(
                np.maximum(observed, 1)
                / (np.maximum(n_toxic + n_clean, 1) * expected_rate)
            )
            for observed, expected_rate in (
                (n_toxic, base_rate),
                (n_clean, 1 - base_rate),
            )
        )
        is_indicator = (
            n_toxic / base_rate >= _MIN_RATE_RATIO * n_clean / (1 - base_rate)
        ) & (llr >= np.log(words.n_forms))
        is_toxic_form[features.form[is_indicator[feature_ids]]] = True
    return is_toxic_form


def _fit(words: Words, labels: np.ndarray, is_toxic: np.ndarray) -> ToxicityModel:
    word_features = _word_features(words)
    crf = fit_crf(
        word_features,
        words.form,
        words.first,
        labels.astype(int),
        n_labels=2,
        penalty=0.3,
    )
    toxic_probs = crf.marginals(
        crf.form_scores(word_features, words.n_forms), words.form, words.first
    )[1]
    doc_features = _document_features(*_aggregate_word_scores(words, toxic_probs))

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = doc_features @ weights
        loss = (
            np.logaddexp(0, logits) - logits * is_toxic
        ).sum() + 0.05 * weights @ weights
        return loss, (_sigmoid(logits) - is_toxic) @ doc_features + 0.1 * weights

    return ToxicityModel(
        crf,
        minimize(loss_and_gradient, np.zeros(doc_features.shape[1]), iterations=100),
    )


def _word_features(words: Words) -> Features:
    bias = hash_features("bias", np.arange(words.n_forms))
    return concat_features(
        [bias, words.spellings(), *map(words.prefixes, (4, 5, 6)), words.suffixes(4)]
    )


def _aggregate_word_scores(words: Words, toxic_probs: np.ndarray) -> np.ndarray:
    """Return each text's word count and the surprisal (negative log-probability) of all its words being non-toxic."""
    # Squaring keeps the small probabilities of thousands of non-toxic words from accumulating.
    return np.array(
        [
            words.per_text(),
            words.per_text(-np.log1p(-np.minimum(toxic_probs**2, 1 - 1e-6))),
        ]
    )


def _document_features(n_words: np.ndarray, surprisal: np.ndarray) -> np.ndarray:
    """Build each text's features: an intercept, and log-scaled ``surprisal`` in total and per hundred words."""
    return np.c_[
        np.ones(len(n_words)),
        np.log1p(surprisal),
        np.log1p(100 * surprisal / (n_words + 100)),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
