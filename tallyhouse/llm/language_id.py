"""Word-level language identification with a conditional random field (CRF).

Word features are affixes, character n-grams and membership in each language's lexicon. Labelled documents
are monolingual, so training splices runs of their words into mixed-language sequences, from which the CRF
learns how often a text switches language. Each text is assigned the majority language of its words.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists

from tallyhouse.llm.columns import map_values, sanitize_text
from tallyhouse.llm.corpus import sample_truncated_texts
from tallyhouse.llm.crf import ChainCrf, fit_crf
from tallyhouse.llm.words import Features, Words, concat_features, hash_features

UNDETERMINED = "und"

# Minimum document frequency in a language's sample for a word to be included in its lexicon.
_LEXICON_MIN_TEXTS = 3
# Mean lengths, in words, of a spliced run and of a training sequence.
_RUN_WORDS, _SEQUENCE_WORDS = 12, 8


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identifier: its languages, a hashed lexicon for each, and the CRF that classifies words."""

    languages: tuple[str, ...]
    lexicons: tuple[np.ndarray, ...]
    crf: ChainCrf

    def identify(self, text: Column | str) -> Column:
        """Identify the language of each text, returning a struct of ``lang``, ``score`` and ``spans``.

        ``score`` is the expected fraction of the text's words that are in ``lang``; words in a script not seen
        in training count toward no language. ``spans`` lists the monolingual spans (start, end, lang) as code
        point offsets. Null texts and texts without letters return ``und`` with score 0 and no spans.
        Ties go to the language that sorts first.
        Texts are never truncated, and equal texts give the same result in any row or table. Empty input is supported.
        """
        spans_type = "array<struct<start: int, end: int, lang: string>>"
        return map_values(
            sanitize_text(text),
            self._identify,
            f"struct<lang: string, score: double, spans: {spans_type}>",
        )

    def _identify(self, texts: list[str]) -> list[tuple]:
        names = (*self.languages, UNDETERMINED)
        spans = [[] for _ in texts]
        n_words = np.zeros(len(texts))
        expected_counts = np.zeros((len(self.languages), len(texts)))
        for words, scores, marginals in self.crf.tag(
            texts, partial(_word_features, lexicons=self.lexicons)
        ):
            is_known = scores.any(axis=0)[words.form]
            n_words += words.per_text()
            expected_counts += [words.per_text(row * is_known) for row in marginals]

            label = np.where(is_known, marginals.argmax(axis=0), len(self.languages))
            is_start = words.first | (np.diff(label, prepend=-1) != 0)
            batch_spans = np.c_[
                words.text[is_start],
                words.start[is_start],
                words.end[np.roll(is_start, -1)],
                label[is_start],
            ]
            for text, start, end, language in batch_spans.tolist():
                continues_span = spans[text] and spans[text][-1][2] == names[language]
                spans[text].append(
                    (
                        spans[text].pop()[0] if continues_span else start,
                        end,
                        names[language],
                    )
                )

        fractions = (expected_counts / np.maximum(n_words, 1)).round(6)
        predictions = np.where(
            n_words > 0, fractions.argmax(axis=0), len(self.languages)
        )
        return list(
            zip(
                [names[language] for language in predictions],
                fractions.max(axis=0).tolist(),
                spans,
            )
        )


def _word_features(words: Words, lexicons: Sequence[np.ndarray]) -> Features:
    spellings = words.spellings()
    lexicon_matches = (
        np.flatnonzero(np.isin(spellings.key, lexicon, assume_unique=True))
        for lexicon in lexicons
    )
    return concat_features(
        [
            spellings,
            *(
                affixes(size)
                for affixes in (words.prefixes, words.suffixes)
                for size in (1, 2, 3)
            ),
            *(words.ngrams(size) for size in (1, 2, 3)),
            *(
                hash_features(f"lexicon {i}", forms)
                for i, forms in enumerate(lexicon_matches)
            ),
        ]
    )


def train_language_model(
    docs: DataFrame, max_texts: int = 200, max_length: int = 1500, max_total: int = 1600
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows where either is null or the text is empty.

    Training uses at most ``max_texts`` texts per language, each truncated to ``max_length`` characters. With many
    languages, the ``max_total`` limit is split evenly among them and fitting is distributed across executors.
    If there are no labelled rows, the model always predicts ``und``.
    """
    labelled = docs.select(col("lang").cast("string").alias("label"), "text")
    return _fit(
        sorted(
            sample_truncated_texts(labelled, max_texts, max_length, max_total).collect()
        ),
        docs.sparkSession,
    )


def _fit(sample: Sequence[tuple[str, str]], spark: SparkSession) -> LanguageModel:
    languages = tuple(sorted({label for label, _ in sample})) or (UNDETERMINED,)
    words = Words([text for _, text in sample])
    labels = np.array([languages.index(label) for label, _ in sample], int)[words.text]

    spellings = words.spellings().key
    _, first_occurrences = np.unique(
        words.text * words.n_forms + words.form, return_index=True
    )
    form_lang_keys, doc_freq = np.unique(
        (words.form * len(languages) + labels)[first_occurrences], return_counts=True
    )
    lexicon_forms, language = np.divmod(
        form_lang_keys[doc_freq >= _LEXICON_MIN_TEXTS], len(languages)
    )
    lexicons = tuple(
        spellings[lexicon_forms[language == i]] for i in range(len(languages))
    )

    rng = np.random.default_rng(0)
    run_ids = np.cumsum(words.first | (rng.random(len(labels)) < 1 / _RUN_WORDS))
    shuffled_idx = np.argsort(rng.permutation(len(labels) + 1)[run_ids], kind="stable")
    first = rng.random(len(labels)) < 1 / _SEQUENCE_WORDS
    first[:1] = True
    features = _word_features(words, lexicons)
    crf = fit_crf(
        features,
        words.form[shuffled_idx],
        first,
        labels[shuffled_idx],
        len(languages),
        spark=spark,
    )
    return LanguageModel(languages, lexicons, crf)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows, unchanged, whose detected language scores at least ``min_score`` and is in ``languages``, if given.

    The default threshold keeps texts that are evenly split between two languages. Null texts and texts without
    letters are dropped. The filter depends only on the text, so duplicate rows are treated identically. If the
    model has no trained languages, a warning is issued and all texts containing a letter are kept.
    """
    predictions = array(model.identify("text"))
    if model.languages == (UNDETERMINED,):
        warnings.warn(
            "No language has been learned, so only texts without a letter are rejected.",
            stacklevel=2,
        )
        return docs.filter(exists(predictions, lambda result: F.size(result.spans) > 0))
    allowed = [
        name
        for name in (model.languages if languages is None else languages)
        if name != UNDETERMINED
    ]
    return docs.filter(
        exists(
            predictions,
            lambda result: result.lang.isin(allowed) & (result.score >= min_score),
        )
    )
