"""Finds benchmark passages in documents and removes them.

The benchmark's texts are cut into phrases (windows of consecutive words). The
documents are taken shard by shard: each shard builds an FM-index and searches
all phrases in it backwards (see ``phrase_index``). Only words of the benchmark
can be part of a phrase, so the index holds just the runs of such words that
are long enough for one. Overlapping occurrences merge into spans.

Spark tasks turn the benchmark into blocks of phrases, each from about
``BLOCK_BYTES`` of text. One block at a time is sent to all tasks and searched
in one pass over the documents, which carries on what the blocks before it
have found. Between two passes the documents are written to the shared folder
and the old block is released, so memory does not grow with the benchmark. No
pair of document and item is ever formed unless the item occurs.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.phrase_index import PhraseIndex
from shoplens.llm.words import NON_ALPHANUMERIC, Words, split_words, windows
from shoplens.plans.storage import ensure_checkpoint_dir

PHRASE_WORDS = 10
BLOCK_BYTES = 32_000_000


@dataclass
class Phrases:
    """The distinct phrases of a block of items.

    ``numbers`` are the words of all items in a row, as places in
    ``vocabulary`` counted from 1. ``by_length`` has, per length, where each
    distinct phrase starts, and the items that hold phrase i:
    ``items[offsets[i]: offsets[i + 1]]``, as places in ``names``.
    """

    names: list[str | None]
    vocabulary: np.ndarray
    numbers: np.ndarray
    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, names: list[str | None], texts: pa.Array, length: int) -> Phrases:
        hashes, found, n_words = [np.empty(0, dtype=np.uint64)], {}, 0
        for words in split_words(texts, NON_ALPHANUMERIC):
            sizes = np.minimum(np.diff(words.offsets), length)
            for size in np.unique(sizes[sizes > 0]).tolist():
                keys, at = windows(words, size)
                own = sizes[words.text_of[at]] == size
                found.setdefault(size, []).append(
                    (keys[own], at[own] + n_words, words.text_of[at[own]] + words.first))
            hashes.append(words.hashes)
            n_words += len(words.hashes)
        vocabulary, numbers = np.unique(np.concatenate(hashes), return_inverse=True)
        by_length = {}
        for size, parts in found.items():
            keys, starts, items = (np.concatenate(column) for column in zip(*parts, strict=True))
            order = np.lexsort((items, keys))
            _, first = np.unique(keys[order], return_index=True)
            by_length[size] = (starts[order][first].astype(np.int32), np.append(first, len(order)).astype(np.int32),
                               items[order].astype(np.int32))
        return cls(names, vocabulary, (numbers + 1).astype(np.int32), by_length)

    def _possible(self, starts: np.ndarray, size: int, present: np.ndarray) -> np.ndarray:
        """The phrases all of whose words are ``present``."""
        absent = np.concatenate(([0], np.cumsum(~present[self.numbers])))
        return np.flatnonzero(absent[starts + size] == absent[starts])

    def search(self, words: Words) -> tuple[np.ndarray, list[set[str]]]:
        """Which words of the shard lie in an occurrence, and the items found in each text."""
        hit, items = np.zeros(len(words.hashes), dtype=bool), [set() for _ in range(words.n_texts)]
        if not self.by_length or not len(words.hashes):
            return hit, items
        number = np.searchsorted(self.vocabulary, words.hashes)
        known = self.vocabulary[np.minimum(number, len(self.vocabulary) - 1)] == words.hashes
        # Runs of benchmark words within one text.
        breaks = np.flatnonzero(~known[1:] | ~known[:-1] | (words.text_of[1:] != words.text_of[:-1])) + 1
        starts = np.concatenate(([0], breaks))
        lengths = np.diff(np.concatenate((starts, [len(known)])))
        long_enough = known[starts] & (lengths >= min(self.by_length))
        starts, lengths = starts[long_enough], lengths[long_enough]
        if not len(starts):
            return hit, items
        sizes = lengths + 1
        begins = np.cumsum(sizes) - sizes
        source = np.repeat(starts - begins, sizes) + np.arange(int(sizes.sum()))
        text = np.zeros(len(source), dtype=np.int64)
        inside = np.ones(len(source), dtype=bool)
        inside[begins + lengths] = False
        text[inside] = number[source[inside]] + 1
        index = PhraseIndex(text, len(self.vocabulary))
        present = np.zeros(len(self.vocabulary) + 1, dtype=bool)
        present[text] = True
        for size, (starts, offsets, holders) in self.by_length.items():
            possible = self._possible(starts, size, present)
            which, places = index.find(self.numbers[starts[possible][:, None] + np.arange(size)])
            at = source[places]
            for k in range(size):
                hit[at + k] = True
            pairs = np.unique(np.stack([words.text_of[at], possible[which]]), axis=1)
            for doc, phrase in pairs.T.tolist():
                names = (self.names[k] for k in holders[offsets[phrase]: offsets[phrase + 1]])
                items[doc].update(name for name in names if name is not None)
        return hit, items


def _spans(words: Words, hit: np.ndarray) -> pa.Array:
    """Per text the runs of hit words as byte offsets into the text: [start, end, start, end, ...]."""
    first = np.zeros(len(hit), dtype=bool)
    first[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
    before = np.concatenate(([False], hit[:-1])) & ~first
    opens = np.flatnonzero(hit & ~before)
    last = np.concatenate((first[1:], [True]))
    closes = np.flatnonzero(hit & (last | ~np.concatenate((hit[1:], [False]))))
    text_of = words.text_of[opens]
    values = np.stack([words.starts[opens], words.ends[closes]], axis=1) - words.text_starts[text_of][:, None]
    offsets = 2 * np.searchsorted(text_of, np.arange(words.n_texts + 1))
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.ravel().astype(np.int32)))


def _mark(words: Words, spans: pa.Array) -> np.ndarray:
    """The words that lie in spans of earlier blocks."""
    hit = np.zeros(len(words.hashes), dtype=bool)
    for k, pairs in enumerate(spans.to_pylist()):
        for start, end in zip(pairs[::2], pairs[1::2], strict=True):
            a, b = np.searchsorted(words.starts, words.text_starts[k] + np.array([start, end]))
            hit[a:b] = True
    return hit


def phrase_blocks(items: DataFrame, phrase_words: int, item_col: str, text_col: str) -> DataFrame:
    """The phrases of the items, one pickled ``Phrases`` per row and partition, each from about BLOCK_BYTES of text."""
    texts = items.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text")).where(
        "text <> ''")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("item", pa.string()), ("text", pa.string())]))
        phrases = Phrases.of(table["item"].to_pylist(), table["text"].cast(pa.large_string()), phrase_words)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(phrases)], pa.binary())], ["phrases"])

    return texts.repartition(1 + size // BLOCK_BYTES).mapInArrow(build, "phrases binary")


def find_passages(docs: DataFrame, items: DataFrame, phrase_words: int = PHRASE_WORDS, text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Adds ``n_words``, ``n_hit``, ``hit_spans`` and ``found_items`` to every document.

    A phrase is ``phrase_words`` consecutive words of an item; an item with
    fewer words, but at least one, is one phrase. Words are runs of ASCII
    letters and digits and all non-ASCII characters, with A-Z lower-cased.
    ``n_hit`` counts the words inside any occurrence, ``hit_spans`` lists
    their runs as UTF-8 byte offsets [start, end, ...], and ``found_items``
    has the ids of the items that occur, sorted. Null and empty texts have no
    words, on either side; an item without id marks words but has no name to
    list. Columns of ``docs`` with the added names are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    added = {"n_words": T.LongType(), "n_hit": T.LongType(), "hit_spans": T.ArrayType(T.IntegerType()),
             "found_items": T.ArrayType(T.StringType())}
    out = docs.drop(*(set(added) - {text_col}))
    position, n_columns = out.columns.index(text_col), len(out.columns)
    schema = T.StructType([*out.schema.fields, *(T.StructField(name, kind) for name, kind in added.items())])
    context = docs.sparkSession.sparkContext

    def searching(block):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            phrases = block.value
            for batch in batches:
                for words in split_words(batch.column(position), NON_ALPHANUMERIC):
                    part = batch.slice(words.first, words.n_texts)
                    hit, found = phrases.search(words)
                    if len(part.columns) > n_columns:
                        hit |= _mark(words, part["hit_spans"])
                        found = [names.union(known) for names, known in
                                 zip(found, part["found_items"].to_pylist(), strict=True)]
                    yield pa.RecordBatch.from_arrays([
                        *part.columns[:n_columns],
                        pa.array(np.diff(words.offsets), pa.int64()),
                        pa.array(words.per_text(hit), pa.int64()),
                        _spans(words, hit),
                        pa.array([sorted(names) for names in found], pa.list_(pa.string())),
                    ], schema.names)

        return run

    block = None
    for row in phrase_blocks(items, phrase_words, item_col, item_text_col).toLocalIterator():
        if block is not None:
            out = out.checkpoint()
            block.unpersist()
        block = context.broadcast(pickle.loads(row.phrases))
        out = out.mapInArrow(searching(block), schema)
    if block is None:
        nothing = Phrases.of([], pa.array([], pa.string()), phrase_words)
        out = out.mapInArrow(searching(context.broadcast(nothing)), schema)
    return out


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the bytes in ``spans``; what stood on either side is parted by a line break."""
    data = text.cast("binary")
    length = F.octet_length(text)
    # The kept stretches lie between the end of one span and the start of the next.
    edges = F.concat(F.array(F.lit(0)), spans, F.array(length))
    stretches = F.transform(F.sequence(F.lit(0), (F.size(edges) / 2 - 1).cast("int")), lambda k: F.substring(
        data, F.get(edges, 2 * k) + 1, F.get(edges, 2 * k + 1) - F.get(edges, 2 * k)).cast("string"))
    return F.when(F.size(spans) > 0, F.array_join(stretches, "\n")).otherwise(text)
