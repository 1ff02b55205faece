"""Encodes many texts by encoding each distinct word once.

Byte-level BPE first cuts a text into pieces and merges only inside a piece.
No piece reaches over the border between white space and a following word
(apart from one leading blank), so a text can be cut there into words that
encode the same everywhere. Texts repeat their words a lot: each worker
process keeps the ids of the words it has met and encodes only new ones.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

# Characters with the Unicode property White_Space, which \s means in the tokenizers' patterns.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")

# Words and pieces kept per worker process; beyond it the collection starts anew, so memory stays bounded.
KEPT_WORDS = 1_000_000
KEPT_PIECES = 600_000


class TextEncoder:
    """Turns texts into token ids with ``encode_words``, which gets distinct words and returns ids as uint32 bytes."""

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]], kept_words: int = KEPT_WORDS):
        self._encode_words = encode_words
        self._kept_words = kept_words
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin (one more entry than texts)."""
        words = [_WORDS.findall(text) for text in texts]
        new = set().union(*words).difference(self._known)
        if len(self._known) + len(new) > self._kept_words:
            self._known = {}
            new = set().union(*words)
        new = list(new)
        self._known.update(zip(new, self._encode_words(new), strict=True))
        parts = [b"".join(map(self._known.__getitem__, w)) for w in words]
        offsets = np.zeros(len(texts) + 1, dtype=np.int64)
        np.cumsum([len(p) // 4 for p in parts], out=offsets[1:])
        return np.frombuffer(b"".join(parts), dtype=np.uint32), offsets


class PieceTable:
    """The ids of the pieces that words consist of; like words, each distinct piece is encoded once."""

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]], kept_pieces: int = KEPT_PIECES):
        self._encode_pieces = encode_pieces
        self._kept_pieces = kept_pieces
        self._known: dict[str, bytes] = {}

    def join(self, words: list[list[str]]) -> list[bytes]:
        """The ids of words that are given as lists of pieces."""
        new = set().union(*words).difference(self._known)
        if len(self._known) + len(new) > self._kept_pieces:
            self._known = {}
            new = set().union(*words)
        new = list(new)
        self._known.update(zip(new, self._encode_pieces(new), strict=True))
        return [b"".join(map(self._known.__getitem__, pieces)) for pieces in words]
