"""An FM-index over sequences of word numbers, for finding many phrases at once.

The index holds the Burrows-Wheeler transform of the sequences in a wavelet
structure: one bit vector per bit of the word numbers, with running counts, so
the number of times a word occurs before a position takes one lookup per bit.
A phrase is searched from its last word to its first, narrowing the range of
suffixes that begin with it; all phrases take each step together in numpy.
Where an occurrence lies is known for sampled suffixes, and every other one
walks back word by word to the nearest sample.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling. Zeros end a sequence and sort by position, so no comparison crosses one."""
    n = len(text)
    ends = text == 0
    rank = text + int(ends.sum())
    rank[ends] = np.arange(int(ends.sum()))
    rank = np.unique(rank, return_inverse=True)[1].astype(np.int64)
    reach = 1
    while True:
        following = np.zeros(n, dtype=np.int64)
        following[: n - reach] = rank[reach:] + 1
        keys = rank * (n + 1) + following
        order = np.argsort(keys, kind="stable")
        new = np.ones(n, dtype=np.int64)
        new[0] = 0
        new[1:] = keys[order[1:]] != keys[order[:-1]]
        rank[order] = np.cumsum(new)
        if rank[order[-1]] == n - 1:
            return order
        reach *= 2


class PhraseIndex:
    """Index over ``text``: word numbers from 1 to ``n_words``, with a 0 after each sequence."""

    def __init__(self, text: np.ndarray, n_words: int):
        text = text.astype(np.int64)
        n = len(text)
        suffixes = sort_suffixes(text)
        column = text[suffixes - 1]  # the word before each suffix; a 0 before the first word of a sequence
        first_words = (column == 0)
        self._sampled = (suffixes % SAMPLE_EVERY == 0) | first_words
        self._sample_rank = np.concatenate(([0], np.cumsum(self._sampled)))
        self._samples = suffixes[self._sampled]
        self._column = column
        self._first = np.searchsorted(np.sort(text), np.arange(n_words + 2))
        self._levels = []
        for bit in range(int(n_words).bit_length() - 1, -1, -1):
            ones = (column >> bit) & 1
            before = np.concatenate(([0], np.cumsum(ones)))
            zeros = n - int(before[-1])
            self._levels.append((bit, before, zeros))
            column = np.concatenate((column[ones == 0], column[ones == 1]))
        self._origin = self._descend(np.arange(n_words + 1), np.zeros(n_words + 1, dtype=np.int64))
        self.size = n

    def _descend(self, words: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, before, zeros in self._levels:
            ones = before[positions]
            positions = np.where((words >> bit) & 1 == 1, zeros + ones, positions - ones)
        return positions

    def _step(self, words: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Where the suffixes that begin with the word start, plus how often it precedes a suffix before the position."""
        return self._first[words] + self._descend(words, positions) - self._origin[words]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of the phrases (rows of word numbers, all of one length): (phrase, position in the text)."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), self.size, dtype=np.int64)
        for k in range(phrases.shape[1] - 1, -1, -1):
            words = phrases[which, k]
            low, high = self._step(words, low), self._step(words, high)
            found = low < high
            which, low, high = which[found], low[found], high[found]
        counts = high - low
        rows = np.repeat(low - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(int(counts.sum()))
        return np.repeat(which, counts), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        places = np.zeros(len(rows), dtype=np.int64)
        todo = np.arange(len(rows))
        steps = 0
        while len(todo):
            known = self._sampled[rows]
            places[todo[known]] = self._samples[self._sample_rank[rows[known]]] + steps
            todo, rows = todo[~known], rows[~known]
            rows = self._step(self._column[rows], rows)
            steps += 1
        return places
