"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Operators that compare word sequences (repeats, shingles, n-grams, phrases) do
not need the words themselves, only whether two are equal. ``split_words``
reads the UTF-8 bytes of an Arrow string column in place and returns one hash
per word, so a text of a million words costs a few array operations instead of
a million Python strings. Two different words share a hash with a chance of
about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are handled in chunks of about this many bytes, which bounds the memory of the arrays.
CHUNK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20190501).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is True for each byte value in one of the inclusive ``ranges``."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low: high + 1] = True
    return table


BLANKS = byte_class((0x20, 0x20), (0x09, 0x0D))
NON_ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
LINE_BREAKS = byte_class((0x0A, 0x0A))


@dataclass
class Words:
    """The words of texts ``first`` to ``first + n_texts - 1`` of a column, in order.

    ``hashes``, ``starts`` and ``ends`` have one entry per word (byte offsets
    into ``data``); ``text_of`` is its text, counted from 0; the words of text
    ``i`` are those from ``offsets[i]`` to ``offsets[i + 1]``.
    """

    first: int
    n_texts: int
    data: np.ndarray
    text_starts: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_of: np.ndarray
    offsets: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums ``values``, one per word, over each text."""
        total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def _powers(base: int, n: int, cache: dict[int, np.ndarray] = {}) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64, kept for the next call up to the usual chunk size."""
    known = cache.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 2 * CHUNK_BYTES), base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if len(known) <= 2 * CHUNK_BYTES:
            cache[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, UTF-8 bytes, offsets) for runs of texts of about CHUNK_BYTES; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset: column.offset + n + 1]
    data = np.frombuffer(data_buffer or b"", dtype=np.uint8)
    row = 0
    while row < n:
        stop = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        stop = min(n, max(row + 1, stop))
        yield row, data[offsets[row]: offsets[stop]], offsets[row: stop + 1] - offsets[row]
        row = stop


def hash_words(data: np.ndarray, text_starts: np.ndarray, separators: np.ndarray, lower: bool, first: int = 0) -> Words:
    """Splits the texts in ``data`` at the separator bytes and hashes each word; ``lower`` lower-cases A-Z before."""
    n_texts, size = len(text_starts) - 1, len(data)
    inside = np.zeros(size + 2, dtype=bool)
    inside[1:-1] = ~(separators[_LOWER] if lower else separators)[data]
    # A word begins where one of its bytes follows a separator or the text's start, and ends likewise.
    opens = inside[1:] & ~inside[:-1]
    closes = ~inside[1:] & inside[:-1]
    cuts = text_starts[1:-1]
    cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]])
    opens[cuts] = closes[cuts] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    codes = _BYTE_CODES[_LOWER] if lower else _BYTE_CODES
    total = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(codes[data] * _powers(_BASE, size) if size else [], out=total[1:], dtype=np.uint64)
    hashes = mix((total[ends] - total[starts]) * _powers(_INVERSE, size + 1)[starts])
    offsets = np.searchsorted(starts, text_starts)
    text_of = np.repeat(np.arange(n_texts), np.diff(offsets))
    return Words(first, n_texts, data, text_starts, hashes, starts, ends, text_of, offsets)


def split_words(column: pa.Array, separators: np.ndarray = BLANKS, lower: bool = True) -> Iterator[Words]:
    """The words of every text of an Arrow string column, some texts at a time."""
    for first, data, text_starts in text_chunks(column):
        yield hash_words(data, text_starts, separators, lower, first)


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within one text, and the index of each run's first word."""
    n = len(words.hashes) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    at = np.flatnonzero(words.text_of[:n] == words.text_of[length - 1:])
    h = np.zeros(len(at), dtype=np.uint64)
    for k in range(length):
        h = h * np.uint64(_BASE) + words.hashes[at + k]
    return mix(h), at


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``length``-word shingles of every text: (hashes, text of each), sorted by text and hash.

    A text with fewer words, but at least one, has its whole word sequence as its only shingle.
    """
    counts = np.diff(words.offsets)
    found = [windows(words, length)]
    for shorter in range(1, length):
        if (counts == shorter).any():
            h, at = windows(words, shorter)
            whole = counts[words.text_of[at]] == shorter
            found.append((mix(h[whole] + np.uint64(shorter)), at[whole]))
    hashes = np.concatenate([h for h, _ in found])
    text_of = words.text_of[np.concatenate([at for _, at in found])]
    order = np.lexsort((hashes, text_of))
    hashes, text_of = hashes[order], text_of[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text_of[1:] != text_of[:-1])
    return hashes[new], text_of[new]
