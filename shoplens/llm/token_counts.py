"""Token counts of whole texts under a subword BPE model, by a finite-state transducer.

Read character by character, the tokens of a BPE encoding follow a simple
rule: after each character, the encoding of the text so far ends in exactly
one token that stays intact next to the token before it. What later characters
can still change lies within the longest token of the vocabulary. So the
counting is a deterministic transducer: a state holds the last few positions
that a longer token could still reach back to, and a transition is annotated
with the number of tokens that its character adds (it can be negative, when a
character completes a longer token). States and transitions are compiled when
they are first met and reused from then on.

No token reaches back over the border from a word to a following blank, so
every word starts in the same state. The state map of a chunk of words is then
constant, and chunks compose by adding their counts: a prefix sum over the
words of many texts gives the count of each text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLANK = "▁"  # the models' visible stand-in for a blank
_WORDS = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")

# Compiled transitions and counted words kept per worker process; beyond them the tables start anew.
KEPT_STATES = 400_000
KEPT_WORDS = 1_000_000
ROWS_AT_ONCE = 512


class CountingTransducer:
    """Counts the tokens of words; ``scores`` has the vocabulary's pieces, of which higher scores merge first."""

    def __init__(self, scores: dict[str, float]):
        for piece in scores:
            if BLANK in piece.lstrip(BLANK):
                raise ValueError(f"token {piece!r} reaches over a word border")
        self._scores = scores
        self._pairs: dict[tuple[str, str], bool] = {}
        self._tokens = {piece for piece in scores if len(self._merged(list(piece))) == 1}
        self._beginnings = {piece[:k] for piece in self._tokens for k in range(1, len(piece))}
        self._counts: dict[str, int] = {}
        self._reset()

    def _reset(self) -> None:
        # A state is its reachable text and, for each position in it from the end backwards, the last token there
        # and how many tokens fewer the text had there. State 0 is the beginning of a word.
        self._states = [("", (("", 0),))]
        self._numbers = {self._states[0]: 0}
        self._steps: list[dict[str, tuple[int, int]]] = [{}]
        self._pairs.clear()

    def _merged(self, parts: list[str]) -> list[str]:
        """The encoding of a short string: the leftmost of the best-scored pairs merges first."""
        score, none = self._scores.get, float("-inf")
        pairs = [score(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
        while pairs and (best := max(pairs)) > none:
            k = pairs.index(best)
            parts[k: k + 2] = [parts[k] + parts[k + 1]]
            del pairs[k]
            if k < len(pairs):
                pairs[k] = score(parts[k] + parts[k + 1], none)
            if k:
                pairs[k - 1] = score(parts[k - 1] + parts[k], none)
        return parts

    def _stays(self, before: str, token: str) -> bool:
        """Whether ``token`` follows ``before`` in the encoding of the two together."""
        if not before:
            return True
        pair = (before, token)
        if pair not in self._pairs:
            self._pairs[pair] = self._merged(list(before + token)) == [before, token]
        return self._pairs[pair]

    def _compile(self, state: int, character: str) -> tuple[int, int]:
        """The transition of a state on a character: the next state and the number of tokens added."""
        text, positions = self._states[state]
        added, last = len(character.encode()), character
        if character in self._tokens:
            longer = text + character
            for start in range(len(text) + 1):
                token = longer[start:]
                if token in self._tokens:
                    before, fewer = positions[len(text) - start]
                    if self._stays(before, token):
                        added, last = 1 - fewer, token
                        break
        text += character
        positions = ((last, 0), *((before, fewer + added) for before, fewer in positions))
        reach = max((k for k in range(1, len(positions)) if text[len(text) - k:] in self._beginnings), default=0)
        following = (text[len(text) - reach:], positions[: reach + 1])
        number = self._numbers.setdefault(following, len(self._states))
        if number == len(self._states):
            self._states.append(following)
            self._steps.append({})
        self._steps[state][character] = number, added
        return number, added

    def count_word(self, word: str) -> int:
        """The number of tokens of one word with its leading blanks."""
        state = total = 0
        steps = self._steps
        for character in word:
            step = steps[state].get(character)
            state, added = step or self._compile(state, character)
            total += added
        return total

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        words = [_WORDS.findall(BLANK + text.replace(" ", BLANK)) if text else [] for text in texts]
        if len(self._states) > KEPT_STATES:
            self._reset()
        if len(self._counts) > KEPT_WORDS:
            self._counts = {}
        for word in set().union(*words).difference(self._counts):
            self._counts[word] = self.count_word(word)
        ends = np.cumsum([0, *map(len, words)])
        each = np.fromiter(map(self._counts.__getitem__, chain.from_iterable(words)), np.int64, int(ends[-1]))
        total = np.concatenate(([0], np.cumsum(each)))
        return total[ends[1:]] - total[ends[:-1]]


_LOADED: dict[int, CountingTransducer] = {}


def load_transducer(model: bytes) -> CountingTransducer:
    """The transducer of a sentencepiece BPE model file's content, made once per worker process."""
    key = hash(model)
    if key not in _LOADED:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        _LOADED[key] = CountingTransducer({
            pieces.id_to_piece(i): pieces.get_score(i) for i in range(pieces.get_piece_size())
            if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i))})
    return _LOADED[key]


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    ``model_path`` is a sentencepiece BPE model with byte fallback on the
    driver; its content is sent to the executors. No begin or end token is
    counted, and strings that look like one are ordinary text. Null and
    empty texts count 0. Rows are independent, so repeated and null ids are
    kept as they are. Other columns of ``docs`` are not read.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = load_transducer(model.value)
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                texts = part.column(1).fill_null("")
                yield pa.RecordBatch.from_arrays([
                    part.column(0),
                    pc.binary_length(texts).cast(pa.int64()),
                    pa.array(transducer.count(texts.to_pylist())),
                ], [id_col, "n_bytes", "n_tokens"])

    return source.mapInArrow(run, T.StructType([
        T.StructField(id_col, source.schema[0].dataType),
        T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]))
