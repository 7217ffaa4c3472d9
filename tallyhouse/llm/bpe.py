"""Byte-pair encoding and decoding with a tokenization automaton.

Based on Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024. The automaton's arcs
are labelled with tokens, and it accepts exactly the token sequences that the merges produce. It starts as a single
state with a self-loop for every byte. Each merge (left, right) then adds:

* an arc for the merged token wherever ``left right`` could be read, with the same target state as ``right``;
* a new target state for all ``left`` arcs: a copy of their old target without its ``right`` arc.

Every word corresponds to exactly one path, so encoding follows the transition table without ranking merges. Decoding
concatenates the arc labels. Token ids are serialized as *packed ids*: little-endian unsigned 32-bit integers in one
binary value, the format that training code reads.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

import numpy as np
import regex
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit
from tokenizers import pre_tokenizers

from tallyhouse.llm.columns import map_values, sanitize_text
from tallyhouse.llm.word_cache import WordCache

# The pre-tokenization pattern that byte-level tokenizers use to split text into words.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Tokenizer files map these bytes to the same code points, and all other bytes to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NON_LATIN1_PATTERN = regex.compile(r"[^\x00-\xFF]")


class TokenAutomaton:
    """A tokenization DFA built from a list of BPE merges. Tokens are byte strings, and 0 is the start state.

    All arcs with the same label lead to the same state. Token columns are ordered so that each merge removes one
    contiguous column range from a state, so each row of the transition table is a short list of ranges.
    """

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        column, column_end = _assign_token_columns(merges)
        target_state = {bytes([byte]): 0 for byte in range(256)}
        # For each state, the bounds of the column ranges that have no arc: start, exclusive end, start, ...
        blocked_ranges = [array("i")]
        for left, right in merges:
            row = (
                blocked_ranges[target_state[left]]
                if left in target_state and right in target_state
                else None
            )
            if row is None or bisect_right(row, column[right]) % 2:
                # Skip this merge: earlier merges never leave these two tokens adjacent.
                column_end[left] = column[left + right]
                continue
            target_state[left + right] = target_state[right]
            # Tokens that later merges build on ``right`` inherit its arcs, so block them too.
            blocked_ranges.append(_merge_range(row, column[right], column_end[right]))
            column_end[left] = column[left + right]
            target_state[left] = len(blocked_ranges) - 1

        rows = {state: blocked_ranges[state] for state in target_state.values()}
        # Token trie: every token prefix is a key, and complete tokens map to their column and target state's row.
        self._arcs: dict = {
            token[:size]: None
            for token in target_state
            for size in range(1, len(token))
        }
        self._arcs.update(
            {
                token: (column[token], rows[state])
                for token, state in target_state.items()
            }
        )

    def path(self, word: bytes) -> list[bytes]:
        """Return the tokens on the unique path for ``word``, trying the longest match first and backtracking.

        Each prefix of the word also has a unique path, so no position is reached twice and the time is linear.
        """
        arcs, size = self._arcs, len(word)
        tokens: list[bytes] = []
        rows: list[Sequence[int]] = [()]
        start = 0
        while start < size:
            end = start + 1
            while end < size and word[start : end + 1] in arcs:
                end += 1
            while (
                not (arc := arcs[token := word[start:end]])
                or bisect_right(rows[-1], arc[0]) % 2
            ):
                end -= 1
                while end == start:
                    rows.pop()
                    start, end = start - len(tokens.pop()), start - 1
            tokens.append(token)
            rows.append(arc[1])
            start = end
        return tokens


def _assign_token_columns(
    merges: Sequence[tuple[bytes, bytes]],
) -> tuple[dict[bytes, int], dict[bytes, int]]:
    """Assign columns in depth-first preorder. Each merged token is a child of its left part, latest merge first.

    Returns each token's column index and the exclusive end of its subtree's column range.
    """
    children: dict[bytes, list[bytes]] = {bytes([byte]): [] for byte in range(256)}
    stack = list(children)
    for left, right in merges:
        if left not in children or right not in children or left + right in children:
            raise ValueError(
                f"The merge of {left!r} and {right!r} does not make a new token from earlier ones."
            )
        children[left].append(left + right)
        children[left + right] = []
    column: dict[bytes, int] = {}
    while stack:
        token = stack.pop()
        column[token] = len(column)
        stack += children[token]
    column_end: dict[bytes, int] = {}
    for token, child_tokens in reversed(children.items()):
        column_end[token] = (
            column_end[child_tokens[0]] if child_tokens else column[token] + 1
        )
    return column, column_end


def _merge_range(bounds: array, start: int, end: int) -> array:
    """Return the sorted range ``bounds`` with ``[start, end)`` merged in."""
    lo = bisect_left(bounds, start)
    hi = bisect_right(bounds, end)
    return bounds[:lo] + array("i", [start][lo % 2 :] + [end][hi % 2 :]) + bounds[hi:]


class BytePairCodec:
    """BPE encoder and decoder for text columns. Its size depends only on the vocabulary, and Spark broadcasts it."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        added_ids: Mapping[str, int],
    ):
        self._automaton = TokenAutomaton(merges)
        self._packed = {
            token: struct.pack("<I", token_id) for token, token_id in ids.items()
        }
        self._added = {
            content: struct.pack("<I", token_id)
            for content, token_id in added_ids.items()
        }
        self._labels = {token_id: token for token, token_id in ids.items()}
        self._labels.update(
            {token_id: content.encode() for content, token_id in added_ids.items()}
        )

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Build a codec from a byte-level BPE ``tokenizers`` file. Raises ``ValueError`` for other tokenizer types."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported = (
            (
                model["type"],
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex", True),
            )
            != ("BPE", "ByteLevel", True),
            spec["normalizer"] or pre_tokenizer.get("add_prefix_space"),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        )
        if any(unsupported):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        byte_decoder = dict(enumerate(non_printable, start=0x100))
        added_ids = {token["content"]: token["id"] for token in added_tokens}
        raw = {
            name: name.translate(byte_decoder).encode("latin-1")
            for name in model["vocab"]
            if name not in added_ids
        }
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        ids = {token: model["vocab"][name] for name, token in raw.items()}
        return cls(
            ids, [(raw[left], raw[right]) for left, right in merge_pairs], added_ids
        )

    def encode(self, text: Column | str) -> Column:
        """Encode each text as packed ids. Null and empty texts produce no ids.

        No special tokens are inserted, and there is no truncation or padding. Added tokens in the text map to their
        ids. The result depends only on the text, at any length: equal texts get the same ids in any row or table.
        Empty tables are supported.
        """
        encode = self._encoder()
        return map_values(
            sanitize_text(text), lambda texts: list(map(encode, texts)), "binary"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode packed ids to text; empty for null. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        decode = self._decoder()
        return map_values(
            coalesce(ids, lit(b"")), lambda values: list(map(decode, values)), "string"
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one Python worker, returning a struct of the packed ``ids`` and ``decoded`` text."""
        encode, decode = self._encoder(), self._decoder()

        def round_trip_batch(texts: list[str]) -> list[tuple]:
            return [(ids, decode(ids)) for ids in map(encode, texts)]

        return map_values(
            sanitize_text(text),
            round_trip_batch,
            "struct<ids: binary, decoded: string>",
        )

    def _encoder(self) -> Callable[[str], bytes]:
        automaton = self._automaton
        packed = self._packed
        added = self._added
        added_re = regex.compile(
            f"({'|'.join(map(regex.escape, sorted(added, key=len, reverse=True))) or '(?!)'})"
        )
        word_cache = WordCache(
            lambda word: b"".join(
                [packed[token] for token in automaton.path(word.encode())]
            )
        )

        def encode(text: str) -> bytes:
            return b"".join(
                [
                    added.get(part) or word_cache.joined(_split_words(part))
                    for part in added_re.split(text)
                ]
            )

        return encode

    def _decoder(self) -> Callable[[bytes], str]:
        vocab = np.array(
            [
                self._labels.get(token_id, b"")
                for token_id in range(max(self._labels) + 2)
            ],
            object,
        )

        def decode(ids: bytes) -> str:
            return b"".join(
                vocab.take(np.frombuffer(ids, "<u4"), mode="clip").tolist()
            ).decode(errors="replace")

        return decode


def _split_words(text: str) -> list[str]:
    non_latin1_chars = () if text.isascii() else set(_NON_LATIN1_PATTERN.findall(text))
    if all(unicodedata.category(character) != "Cn" for character in non_latin1_chars):
        return _PRETOKENIZE_PATTERN.findall(text)
    # Whether a recently assigned character is a letter depends on the Unicode version, so defer to ``tokenizers``.
    pre_tokens = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in pre_tokens]
