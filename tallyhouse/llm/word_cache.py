"""A bounded cache of encoded words. A few words make up most of any text, so most are encoded only once per task."""

from __future__ import annotations

from collections.abc import Callable, Iterable

# Approximate memory overhead of a dict entry and its key and value objects, excluding their contents.
_ENTRY_BYTES = 140


class WordCache(dict):
    """Memoizes ``encode(word)``. The cache is cleared whenever its estimated size exceeds ``max_bytes``."""

    def __init__(self, encode: Callable[..., bytes], max_bytes: int = 96 << 20):
        super().__init__()
        self._encode = encode
        self._max_bytes = max_bytes
        self._n_bytes = 0

    def __missing__(self, word: str | bytes) -> bytes:
        if self._n_bytes > self._max_bytes:
            self.clear()
            self._n_bytes = 0
        encoded = self[word] = self._encode(word)
        self._n_bytes += _ENTRY_BYTES + len(word) + len(encoded)
        return encoded

    def joined(self, words: Iterable[str | bytes]) -> bytes:
        """Return the concatenated encodings of ``words``."""
        return b"".join(map(self.__getitem__, words))
