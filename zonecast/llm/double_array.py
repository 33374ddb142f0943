"""A trie of word sequences in two flat arrays, in which NumPy moves many positions forward at once."""

from __future__ import annotations

import numpy as np

_WINDOW = 4096
#: A word is two labels, so that no slot has more children than this and rows of children stay short.
_DIGITS = 1024


class DoubleArrayTrie:
    """Paths of equal length over 64-bit words.

    The child of slot ``s`` under label ``x`` is slot ``base[s] + x`` if
    ``check`` there says ``s``.  Slot 0 is the root; the last slot is where
    positions go that left the trie.
    """

    def __init__(self, paths: np.ndarray):
        self.paths = paths
        self.words = np.unique(paths)
        codes = np.searchsorted(self.words, paths)
        labels = np.stack([codes // _DIGITS, codes % _DIGITS], 2).reshape(len(paths), -1)
        self.base, self.check = np.zeros(1, np.int64), np.full(1, -1, np.int64)
        self._taken = np.ones(1, bool)
        slots = np.zeros(len(paths), np.int64)
        for depth in range(labels.shape[1]):
            edges, member = np.unique(slots * (len(self.words) + _DIGITS) + labels[:, depth], return_inverse=True)
            slots = self._place(*np.divmod(edges, len(self.words) + _DIGITS))[member]
        size = int(np.flatnonzero(self._taken)[-1]) + 2
        self._grow(size)
        self.dead = size - 1
        self.base, self.check = self.base[:size].copy(), self.check[:size].copy()
        self.path_of = np.full(size, -1, np.int64)
        self.path_of[slots] = np.arange(len(paths))
        del self._taken

    def _grow(self, size: int) -> None:
        if size > len(self._taken):
            self.base = np.r_[self.base, np.zeros(size, np.int64)]
            self.check = np.r_[self.check, np.full(size, -1, np.int64)]
            self._taken = np.r_[self._taken, np.zeros(size, bool)]

    def _place(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Gives every edge a slot, parents with most children first; edges are sorted by parent and label."""
        slots = np.zeros(len(labels), np.int64)
        start = np.flatnonzero(np.r_[True, np.diff(parents) != 0][: len(parents)])
        count = np.diff(np.r_[start, len(parents)])
        low, width = 0, 0
        for one in np.argsort(-count, kind="stable")[: np.count_nonzero(count > 1)].tolist():
            # Rows of about the same width go behind each other; narrower ones start anew and fill the holes.
            if count[one].item().bit_length() != width:
                low, width = 0, count[one].item().bit_length()
            own = slice(start[one], start[one] + count[one])
            low, slots[own] = self._first_fit(low, labels[own] - labels[own.start])
            self._taken[slots[own]] = True
        single = start[count == 1]
        self._grow(np.count_nonzero(self._taken) + len(single))
        slots[single] = np.flatnonzero(~self._taken)[: len(single)]
        self._taken[slots[single]] = True
        self.base[parents] = slots - labels
        self.check[slots] = parents
        return slots

    def _first_fit(self, low: int, steps: np.ndarray) -> tuple[int, np.ndarray]:
        """The first free slots from ``low`` on that lie ``steps`` apart, and the window they begin in."""
        while True:
            self._grow(low + _WINDOW + _DIGITS + len(self.words) // _DIGITS)
            free = low + np.flatnonzero(~self._taken[low : low + _WINDOW])
            for few in (free[:64], free[64:]):
                fits = np.flatnonzero(~self._taken[few[:, None] + steps].any(1))
                if len(fits):
                    return low, few[fits[0]] + steps
            low += _WINDOW

    def codes_of(self, words: np.ndarray) -> np.ndarray:
        """Numbers of words; -1 for words that no path has."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1)

    def _child(self, slots: np.ndarray, labels: np.ndarray) -> np.ndarray:
        to = np.clip(self.base[slots] + labels, 0, self.dead)
        return np.where(self.check[to] == slots, to, self.dead)

    def step(self, slots: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Moves every slot on by its word, or to ``dead``."""
        return np.where(codes < 0, self.dead, self._child(self._child(slots, codes // _DIGITS), codes % _DIGITS))
