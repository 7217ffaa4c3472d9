"""Best-fit decreasing bin packing, computed from a histogram of piece lengths.

Pieces are placed longest first, each into the open window with the least free space that fits it (Ding et al.,
"Fewer truncations improve language modeling", 2024). Windows with equal free space are interchangeable, as are pieces
of equal length, so each step fills a whole range of windows. The result is the same as placing every piece
individually, but the running time and plan size depend only on the window size.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple


class WindowAllocation(NamedTuple):
    """An assignment of ``n_pieces`` pieces of equal ``length``, numbered from ``first_piece``, to consecutive windows.

    Starting at ``first_window``, each window receives ``per_window`` pieces, packed contiguously from ``first_offset``.
    """

    length: int
    first_piece: int
    n_pieces: int
    first_window: int
    per_window: int
    first_offset: int


class OpenWindows:
    """Ranges of window ids, indexed by free space in a segment tree.

    Each node stores the maximum free space in its subtree, so one root-to-leaf traversal finds the best fit.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._with_room: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, windows: range) -> None:
        """Make windows available for later pieces, unless they are full."""
        if free_space and windows:
            self._with_room[free_space].append(windows)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fitting window range for ``length`` as (free_space, windows), or return None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._first_leaf
        windows = self._with_room[free_space].pop()
        self._update(free_space)
        return free_space, windows

    def _update(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        self._most_room[node] = free_space if self._with_room[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def plan_allocations(
    counts: Mapping[int, int], capacity: int
) -> Iterator[WindowAllocation]:
    """Allocate ``counts[length]`` pieces of each length from 1 to ``capacity``. Pieces are numbered longest first.

    Each length creates at most two new window ranges, and filling a range at least halves its free space. There are
    therefore fewer than ``2 * capacity * (log2(capacity) + 2)`` allocations, regardless of the number of pieces.
    """
    open_windows = OpenWindows(capacity)
    n_windows = 0
    n_placed = 0
    for length, n_remaining in sorted(counts.items(), reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of length {length} does not fit a window of {capacity}."
            )
        while n_remaining:
            if best_fit := open_windows.take_tightest(length):
                free_space, windows = best_fit
            else:
                n_new = -(-n_remaining // (capacity // length))
                free_space = capacity
                windows = range(n_windows, n_windows + n_new)
                n_windows += n_new
            # A window remains the best fit until it cannot hold another piece of this length.
            per_window = min(free_space // length, n_remaining)
            filled = windows[: n_remaining // per_window]
            n_pieces = len(filled) * per_window
            yield WindowAllocation(
                length,
                n_placed,
                n_pieces,
                filled.start,
                per_window,
                capacity - free_space,
            )
            open_windows.add(free_space, windows[len(filled) :])
            open_windows.add(free_space - per_window * length, filled)
            n_placed = n_placed + n_pieces
            n_remaining = n_remaining - n_pieces
