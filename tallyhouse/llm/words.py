"""Vectorized word tokenization and hashed spelling features, backed by NumPy arrays."""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Features(NamedTuple):
    """Parallel arrays of word form ids and feature hashes, with one entry per (form, feature) pair."""

    form: np.ndarray
    key: np.ndarray


def hash_features(
    namespace: str, form_ids: np.ndarray, values: np.ndarray | None = None
) -> Features:
    """Hash one feature in ``namespace`` per form id, optionally distinguished by unsigned 64-bit ``values``."""
    values = np.zeros(len(form_ids), np.uint64) if values is None else values
    return Features(
        form_ids, values * _HASH_MULTIPLIER + np.uint64(zlib.crc32(namespace.encode()))
    )


def concat_features(feature_sets: Iterable[Features]) -> Features:
    """Concatenate several feature sets into one."""
    return Features(*map(np.concatenate, zip(*feature_sets)))


class Words:
    """The words of a list of texts, in order. A word is a run of letters and their combining marks.

    Per-word arrays: ``text`` (index of its text), ``start`` and ``end`` (code point offsets, end exclusive),
    ``first`` (whether it is the first word of its text) and ``form`` (id of its lowercase spelling).
    Features are computed once per form.
    """

    def __init__(self, texts: Sequence[str]):
        code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        counts = np.bincount(code_points)
        lowercase = np.zeros(len(counts), np.uint32)
        is_letter = np.zeros(len(counts), bool)
        for code_point in np.flatnonzero(counts):
            if unicodedata.category(character := chr(code_point))[0] in "LM":
                lowercase[code_point], is_letter[code_point] = (
                    ord(character.lower()[0]),
                    character.isalpha(),
                )

        letters = lowercase[code_points]
        start, end = (
            np.flatnonzero(np.diff(letters > 0, prepend=False)).reshape(-1, 2).T
        )
        buffers = [
            None,
            pa.py_buffer(np.r_[0, np.cumsum(end - start)] * 4),
            pa.py_buffer(letters[letters > 0]),
        ]
        spellings = pa.Array.from_buffers(
            pa.large_binary(), len(start), buffers
        ).dictionary_encode()
        _, offsets, data = spellings.dictionary.buffers()
        self.n_texts = len(texts)
        self.n_forms = len(spellings.dictionary)
        self._offsets = np.frombuffer(offsets, np.int64, self.n_forms + 1) // 4
        self._letters = np.frombuffer(data, np.uint32, self._offsets[-1]).astype(
            np.uint64
        )
        self._owner = np.repeat(np.arange(self.n_forms), np.diff(self._offsets))

        has_letter = np.logical_or.reduceat(is_letter[code_points], start)
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.text = np.searchsorted(text_starts, start[has_letter], "right") - 1
        self.start, self.end = (
            start[has_letter] - text_starts[self.text],
            end[has_letter] - text_starts[self.text],
        )
        self.first = np.diff(self.text, prepend=-1) > 0
        self.form = spellings.indices.to_numpy()[has_letter].astype(np.int64)

    def renumber(self, start_index: int, n_texts: int) -> None:
        """Reindex the texts to start at ``start_index`` within a list of ``n_texts`` texts."""
        self.text, self.n_texts = self.text + start_index, n_texts

    def shift(self, offset: int, opens_text: bool) -> None:
        """Shift word offsets, treating the single text as a chunk that starts at ``offset`` in a longer text."""
        self.start, self.end, self.first = (
            self.start + offset,
            self.end + offset,
            self.first & opens_text,
        )

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-word ``values`` by text, or count each text's words if no values are given."""
        return np.bincount(self.text, values, self.n_texts)

    def spellings(self) -> Features:
        """Return a whole-word feature for each form."""
        positions = (np.arange(len(self._letters)) - self._offsets[self._owner]).astype(
            np.uint64
        )
        hashes = (self._letters + (positions << np.uint64(21))) * _HASH_MULTIPLIER
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
        return hash_features(
            "spelling",
            np.arange(self.n_forms),
            np.add.reduceat(hashes, self._offsets[:-1]),
        )

    def ngrams(self, size: int) -> Features:
        """Return a feature for every character n-gram of length ``size`` in each form."""
        in_bounds = (
            np.arange(len(self._letters)) + size <= self._offsets[self._owner + 1]
        )
        return self._runs("gram", np.flatnonzero(in_bounds), size)

    def prefixes(self, size: int) -> Features:
        """Return a feature for the first ``size`` letters of each form, skipping shorter forms."""
        return self._runs(
            "prefix", self._offsets[:-1][np.diff(self._offsets) >= size], size
        )

    def suffixes(self, size: int) -> Features:
        """Return a feature for the last ``size`` letters of each form, skipping shorter forms."""
        return self._runs(
            "suffix", self._offsets[1:][np.diff(self._offsets) >= size] - size, size
        )

    def _runs(self, namespace: str, starts: np.ndarray, size: int) -> Features:
        hashes = self._letters[starts]
        for offset in range(1, size):
            hashes = hashes * _HASH_MULTIPLIER + self._letters[starts + offset]
        return hash_features(f"{namespace} {size}", self._owner[starts], hashes)
