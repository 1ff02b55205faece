"""Token ids of whole texts, put together from the ids of their distinct words.

Texts are cut before a blank wherever no token can reach over the cut, which
gives words that encode the same everywhere. Arrow numbers the distinct words
of a chunk of texts; each worker process encodes a word when it first meets it
and from then on copies its ids. So a text costs a few array operations, and
the tokenizer library only sees new words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from shoplens.llm.byte_bpe import SPLIT_PATTERN
from shoplens.llm.words import byte_class, text_chunks

# Words kept per worker process; beyond it the collection starts anew, so memory stays bounded.
KEPT_WORDS = 1_000_000
# New words are handed to the tokenizer in texts of this many words.
WORDS_AT_ONCE = 256

_BLANK = 0x20
_VISIBLE = byte_class((0x21, 0x7E))
# First bytes of characters that are not white space; C2 and E1 to E3 also begin some that are.
_SOLID = _VISIBLE | byte_class((0xC3, 0xE0), (0xE4, 0xFF))
_FOLLOWER = re.compile(rb" [\x21-\x7e\xc3-\xe0\xe4-\xff]")
_VISIBLE_BLANK = "▁"

EncodeWords = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


@dataclass
class CutTexts:
    """Texts ``first`` to ``first + len(offsets) - 2`` of a column; the words of text i begin at ``offsets[i]``."""

    first: int
    words: pa.DictionaryArray
    offsets: np.ndarray


def cut_texts(column: pa.Array) -> Iterator[CutTexts]:
    """Cuts the texts of a string column into words, some texts at a time; null counts as empty."""
    for first, data, text_starts in text_chunks(column):
        before, after = data[:-2], data[2:].copy()
        # A blank at a text's end has nothing after it.
        ends = text_starts[1:-1] - 2
        after[ends[(ends >= 0) & (ends < len(after))]] = _BLANK
        cut = (data[1:-1] == _BLANK) & (before != _BLANK) & (_VISIBLE[before] | _SOLID[after])
        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[1: len(cut) + 1] = cut
        begins[text_starts] = True
        places = np.flatnonzero(begins)
        words = pa.Array.from_buffers(pa.large_binary(), len(places) - 1,
                                      [None, pa.py_buffer(places), pa.py_buffer(np.ascontiguousarray(data))])
        yield CutTexts(first, words.dictionary_encode(), np.searchsorted(places, text_starts))


class WordIds:
    """The ids of words; ``encode_words`` gets distinct words and returns all ids in a row and each word's number of them."""

    def __init__(self, encode_words: EncodeWords, kept_words: int = KEPT_WORDS):
        self._encode_words = encode_words
        self._kept_words = kept_words
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[bytes, int] = {}
        self._ids, self._ends = np.empty(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def ids(self, words: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in a row, and where each word's ids begin (one more entry than words)."""
        distinct = words.dictionary.to_pylist()
        if len(self._numbers) + len(distinct) > self._kept_words:
            self._forget()
        numbers = np.fromiter(map(self._numbers.get, distinct, repeat(-1)), np.int64, len(distinct))
        unknown = np.flatnonzero(numbers < 0)
        if len(unknown):
            new = [distinct[k] for k in unknown.tolist()]
            ids, sizes = self._encode_words(new)
            numbers[unknown] = np.arange(len(self._numbers), len(self._numbers) + len(new))
            self._numbers.update(zip(new, numbers[unknown].tolist(), strict=True))
            self._ids = np.concatenate((self._ids, ids.astype(np.uint32)))
            self._ends = np.concatenate((self._ends, self._ends[-1] + np.cumsum(sizes)))
        numbers = numbers[words.indices.to_numpy()]
        begins = self._ends[numbers]
        sizes = self._ends[numbers + 1] - begins
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        return self._ids[np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], sizes)], offsets


def byte_level_tokens(definition: str) -> dict[bytes, int]:
    """The vocabulary of a byte-level BPE definition, which writes every byte as one letter, without added tokens.

    A printable byte's letter is itself, the others have the next ones after 255.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {byte: byte for byte in printable} | {256 + k: byte for k, byte in enumerate(others)}
    vocabulary = Tokenizer.from_str(definition).get_vocab(with_added_tokens=False)
    return {bytes(byte_of[ord(letter)] for letter in entry): i for entry, i in vocabulary.items()
            if all(ord(letter) in byte_of for letter in entry)}


def byte_level_words(definition: str) -> EncodeWords:
    """Encodes words by a byte-level BPE definition; strings of special tokens are ordinary text.

    Its tokens must be numbered in the order of their merges. They are merged
    by tiktoken, which gives the same ids in a sixth of the time.
    """
    tokens = byte_level_tokens(definition)
    sizes = np.zeros(max(tokens.values()) + 1, dtype=np.int64)
    sizes[list(tokens.values())] = list(map(len, tokens))
    merger = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # A call costs more than a word, so words that can follow any other are encoded as one text.
        starts = [k for k, word in enumerate(words) if not _FOLLOWER.match(word)]
        starts = sorted({0, *starts, *range(0, len(words), WORDS_AT_ONCE)})
        texts = [b"".join(words[a:b]).decode() for a, b in zip(starts, [*starts[1:], len(words)], strict=True)]
        ids = np.fromiter(chain.from_iterable(map(merger.encode_ordinary, texts)), np.uint32)
        word_ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        last = np.searchsorted(np.cumsum(sizes[ids]), word_ends)
        return ids, np.diff(last + 1, prepend=0)

    return encode


class ByteLevelTexts:
    """Encodes whole texts as the library does by default, where strings of special tokens become these tokens."""

    def __init__(self, definition: str):
        self._words = WordIds(byte_level_words(definition))
        self._library = Tokenizer.from_str(definition)
        self._special = [token.content for token in self._library.get_added_tokens_decoder().values()]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text of a string column as 32-bit numbers; none for null and empty texts."""
        texts = pc.fill_null(texts, "")
        special = np.zeros(len(texts), dtype=bool)
        for token in self._special:
            special |= np.asarray(pc.match_substring(texts, token))
        for cut in cut_texts(texts):
            ids, begins = self._words.ids(cut.words)
            places = begins[cut.offsets].tolist()
            for k, (start, stop) in enumerate(zip(places[:-1], places[1:], strict=True), cut.first):
                if special[k]:
                    # Such a string also cuts the white space around it, so the library gets the whole text.
                    whole = self._library.encode(texts[k].as_py(), add_special_tokens=False)
                    yield np.array(whole.ids, dtype=np.uint32).tobytes()
                else:
                    yield ids[start:stop].tobytes()


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each token of a sentencepiece model with byte fallback stands for."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(_VISIBLE_BLANK, " ").encode()
            for i, piece in enumerate(pieces)]


def piece_words(model_proto: bytes) -> EncodeWords:
    """Encodes words that begin with a blank by a sentencepiece BPE model.

    A word whose tokens do not give back its bytes, because the model
    normalises it, has no ids.
    """
    model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    for i in range(model.get_piece_size()):
        if _VISIBLE_BLANK in model.id_to_piece(i).lstrip(_VISIBLE_BLANK):
            raise ValueError(f"token {model.id_to_piece(i)!r} reaches over a word border")
    content = piece_bytes(model)
    blank = [model.piece_to_id(_VISIBLE_BLANK)]

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # The model puts a blank before every text itself, except before an empty one.
        found = model.encode([word[1:].decode() for word in words], num_threads=1)
        found = [ids or blank if b"".join(map(content.__getitem__, ids or blank)) == word else []
                 for ids, word in zip(found, words, strict=True)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum())), sizes

    return encode
