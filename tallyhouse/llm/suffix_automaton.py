"""A word-level suffix automaton (Blumer et al., 1985) that tracks the first occurrence of each substring."""

from __future__ import annotations

import pickle
from collections.abc import Sequence

import zstandard


class SuffixAutomaton:
    """Accepts the substrings of all added passages. For n words it has fewer than 2n states and 3n transitions.

    A *position* is an integer that orders the words of the corpus and increases by one from word to word.
    Passages must be added in position order.
    """

    def __init__(self) -> None:
        # Per state: transitions, suffix link, longest substring length, and end position of the first occurrence.
        self._arcs: list[dict] = [{}]
        self._link = [-1]
        self._depth = [0]
        self._first_end = [0]
        self._last = 0
        self._spellings: dict[bytes, bytes] = {}

    def add(self, words: Sequence[bytes], position: int) -> None:
        """Add a passage whose first word is at ``position``. Substrings never cross passage boundaries."""
        arcs = self._arcs
        link = self._link
        depth = self._depth
        first_end = self._first_end
        last = self._last
        for end, word in enumerate(
            [*map(self._spellings.setdefault, words, words), None], position
        ):
            state, last = last, len(arcs)
            arcs.append({})
            link.append(0)
            depth.append(depth[state] + 1)
            first_end.append(end)
            while state >= 0 and (target := arcs[state].setdefault(word, last)) == last:
                state = link[state]
            if state < 0:
                continue
            if depth[target] == depth[state] + 1:
                link[last] = target
                continue
            clone = len(arcs)
            arcs.append(arcs[target].copy())
            link.append(link[target])
            depth.append(depth[state] + 1)
            first_end.append(first_end[target])
            link[target] = link[last] = clone
            while state >= 0 and arcs[state][word] == target:
                arcs[state][word] = clone
                state = link[state]
        self._last = last

    def seen_earlier(
        self, words: Sequence[bytes], position: int, width: int
    ) -> bytearray:
        """Flag each ``width``-word window of the passage at ``position``: 1 if it also occurs earlier, else 0.

        Computes matching statistics, i.e. the longest indexed substring ending at each word. Matches longer than
        the window are truncated to it, because the shorter match may occur earlier than the longer one.
        """
        arcs = self._arcs
        link = self._link
        depth = self._depth
        first_end = self._first_end
        seen = bytearray(len(words))
        state = 0
        match_length = 0
        for end, word in enumerate(words):
            while (target := arcs[state].get(word)) is None and state:
                state = link[state]
                match_length = depth[state]
            if target:
                state, match_length = target, match_length + 1
                if match_length >= width:
                    while depth[link[state]] >= width:
                        state = link[state]
                    seen[end] = first_end[state] < position + end
        return seen[width - 1 :]

    def to_bytes(self) -> bytes:
        """Serialize and compress the automaton so it can be sent to tasks."""
        return zstandard.compress(
            pickle.dumps(
                (self._arcs, self._link, self._depth, self._first_end, self._last)
            ),
            1,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> SuffixAutomaton:
        """Deserialize the output of ``to_bytes``. This uses pickle, so only pass data produced by the same job."""
        automaton = cls()
        tables = pickle.loads(zstandard.decompress(data))
        (
            automaton._arcs,
            automaton._link,
            automaton._depth,
            automaton._first_end,
            automaton._last,
        ) = tables
        return automaton
