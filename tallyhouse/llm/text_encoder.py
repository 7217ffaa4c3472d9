"""Encode text with any ``tokenizers`` tokenizer file, using a per-word fast path when it gives identical ids."""

from __future__ import annotations

import string
from array import array
from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
# Punctuation that can end a word but cannot start a contraction or a special token.
_PUNCTUATION = string.punctuation.replace("'", "").replace("<", "")


def _map_distinct(values: pa.Array, encode: Callable[[str], bytes]) -> pa.Array:
    dict_array = values.dictionary_encode()
    return pa.array(
        map(encode, dict_array.dictionary.to_numpy(zero_copy_only=False)), pa.binary()
    ).take(dict_array.indices)


class TextEncoder:
    """Encodes texts as little-endian token ids of ``id_bytes`` bytes each, without adding special tokens.

    Tokenizers that drop whitespace encode words independently, so each distinct word in a batch is encoded once.
    The normalizer and pre-tokenizer handle Latin letters one at a time, so runs of them are passed directly to the
    tokenizer's model. A probe text validates these fast paths; on a mismatch, the library encodes full texts instead.
    """

    def __init__(self, tokenizer_json: str, max_token_id: int = 0):
        tokenizer = self._tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.id_bytes = (
            2 if max(max_token_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4
        )
        self._model, self._id_type = tokenizer.model, "H" if self.id_bytes == 2 else "I"
        # Disable the model's word cache: it would outlive the model, so a worker would leak one cache per task.
        if hasattr(self._model, "_resize_cache"):
            self._model._resize_cache(0)
        self._pieces = {
            ord(letter): "".join(self._split(letter)) for letter in _LETTERS
        }

        added_tokens = " x".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = f"  {_LETTERS}{_PUNCTUATION} It's\t12 \r\n\v\f\u0301étÉ, ΟΔΟΣ a.b {added_tokens} {' a'.join(_PUNCTUATION)} "
        self._by_word = self._encode_by_word(pa.array([probe]))[
            0
        ].as_py() == self._encode_whole(probe)

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Return the packed token ids of each text. Texts must be non-null. Larger batches cost less per word."""
        return (
            self._encode_by_word(texts)
            if self._by_word
            else _map_distinct(texts, self._encode_whole)
        )

    def pack(self, ids: Iterable[int]) -> bytes:
        """Pack token ids into the binary format returned by ``encode``."""
        return array(self._id_type, ids).tobytes()

    def _encode_by_word(self, texts: pa.StringArray) -> pa.BinaryArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        forms = words.dictionary
        is_latin = pc.match_substring_regex(
            stripped := pc.ascii_rtrim(forms, _PUNCTUATION), f"^[{_LETTERS}]+$"
        )
        letter_ids = _map_distinct(
            pc.if_else(is_latin, stripped, ""), self._encode_letters
        )
        remainder_ids = _map_distinct(
            pc.if_else(is_latin, pc.utf8_ltrim(forms, _LETTERS), forms),
            self._encode_whole,
        )
        ids = pc.binary_join_element_wise(letter_ids, remainder_ids, b"").take(
            words.indices
        )
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    def _split(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer is not None else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer is not None
            else [text]
        )

    def _encode_whole(self, text: str) -> bytes:
        return self.pack(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_letters(self, letters: str) -> bytes:
        return self.pack(
            [
                token.id
                for token in self._model.tokenize(letters.translate(self._pieces))
            ]
        )
