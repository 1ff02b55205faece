"""How the tokens of two vocabularies lie over each other, and which of them usually go together.

Both encodings cut the same bytes, so everything follows from where tokens end.
The ends of a chunk of texts are cumulative sums over flattened token lists; a
hash join on them finds the ends that both encodings share, and between two
neighbouring ends lies exactly one pair of overlapping tokens. Pairs are counted
per chunk, Spark adds the counts of all chunks up, and every chunk then gets the
totals of the pairs it holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.key_sums import pack, unpack
from shoplens.llm.word_ids import (
    KEPT_WORDS,
    WordIds,
    byte_level_tokens,
    byte_level_words,
    cut_texts,
    piece_bytes,
    piece_words,
)
from shoplens.plans.storage import new_run_folder

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_PAIRS = "array<struct<a:int,b:int,n:bigint>>"


class Aligner:
    """Aligns the tokens of byte-level BPE (A) with those of a sentencepiece model (B), both over a blank and the text."""

    def __init__(self, definition: str, model_proto: bytes):
        # Two collections of words share the memory of one.
        self._a = WordIds(byte_level_words(definition), KEPT_WORDS // 2)
        self._b = WordIds(piece_words(model_proto), KEPT_WORDS // 2)
        a_sizes = {i: len(token) for token, i in byte_level_tokens(definition).items()}
        self._a_sizes = pa.array([a_sizes.get(i, 0) for i in range(max(a_sizes) + 1)], pa.int64())
        model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        self._b_sizes = pa.array([len(piece) for piece in piece_bytes(model)], pa.int64())
        # Every way to write a token in a list of groups: followed by its like, by the other side or by the next group.
        n_a, n_b = len(self._a_sizes), len(self._b_sizes)
        self._labels = pa.array([f"{i}{mark}" for n, marks in ((n_a, ",|"), (n_b, (",", ";", ""))) for mark in marks
                                 for i in range(n)])

    def tokens(self, texts: pa.Array) -> Iterator[tuple[int, pa.Array, pa.Array]]:
        """Token lists of both encodings, some texts at a time; empty where a text is, or where B changes its bytes."""
        texts = pc.if_else(pc.equal(pc.fill_null(texts, ""), ""), "", pc.binary_join_element_wise(" ", texts, ""))
        for cut in cut_texts(texts):
            a, a_at = self._a.ids(cut.words)
            b, b_at = self._b.ids(cut.words)
            changed = np.add.reduceat(np.append(np.diff(b_at) == 0, False), cut.offsets[:-1]) > 0
            changed &= np.diff(cut.offsets) > 0
            if changed.any():
                part = texts.slice(cut.first, len(changed))
                for first, *lists in self.tokens_of_kept(part, changed):
                    yield cut.first + first, *lists
            else:
                yield cut.first, self._lists(a, a_at, cut.offsets), self._lists(b, b_at, cut.offsets)

    def tokens_of_kept(self, texts: pa.Array, left_out: np.ndarray) -> Iterator[tuple[int, pa.Array, pa.Array]]:
        for cut in cut_texts(pc.if_else(pa.array(left_out), "", texts)):
            yield cut.first, *(self._lists(*words.ids(cut.words), cut.offsets) for words in (self._a, self._b))

    @staticmethod
    def _lists(ids: np.ndarray, word_begins: np.ndarray, texts: np.ndarray) -> pa.Array:
        return pa.LargeListArray.from_arrays(pa.array(word_begins[texts]), pa.array(ids.astype(np.int32)))

    def align(self, a: pa.Array, b: pa.Array) -> tuple[dict[str, np.ndarray], pa.Table, list[bytes]]:
        """Per text the COUNTS and the digest of its groups; the counted pairs; and per text the numbers of its pairs."""
        a_ids, b_ids = pc.list_flatten(a), pc.list_flatten(b)
        # Both sides cover the same bytes, so an end, counted on from text to text, names the text as well.
        left = pa.table({"end": pc.cumulative_sum(self._a_sizes.take(a_ids)), "a": a_ids, "text": pc.list_parent_indices(a)})
        right = pa.table({"end": pc.cumulative_sum(self._b_sizes.take(b_ids)), "b": b_ids})
        links = left.join(right, "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
        ends_a, ends_b = (np.asarray(pc.is_valid(links[side])) for side in "ab")
        shared = ends_a & ends_b
        group = np.cumsum(shared) - shared
        # A token without an end here reaches on to its next one.
        text = np.asarray(pc.fill_null_backward(links["text"]))
        links = pa.table({side: pc.fill_null_backward(links[side]) for side in "ab"})
        links = links.append_column("pair", pc.add(pc.shift_left(links["a"].cast(pa.int64()), 32), links["b"]))
        pairs = links.group_by(["a", "b", "pair"], use_threads=False).aggregate([([], "count_all")])
        numbers = np.asarray(pc.index_in(links["pair"], pairs["pair"].combine_chunks())).astype(np.uint32)

        n = len(a)
        per_text = np.bincount(text, minlength=n)
        counts = {"n_a": np.asarray(pc.list_value_length(a)), "n_b": np.asarray(pc.list_value_length(b)),
                  "n_groups": np.bincount(text[shared], minlength=n), "n_links": per_text,
                  "groups_sha256": self._digests(a, b, np.asarray(a_ids), np.asarray(b_ids), group[ends_a], group[ends_b])}
        packed = [pack(part) if len(part) else b"" for part in np.split(numbers, np.cumsum(per_text)[:-1])]
        return counts, pairs, packed

    def _digests(self, a: pa.Array, b: pa.Array, a_ids: np.ndarray, b_ids: np.ndarray, a_group: np.ndarray,
                 b_group: np.ndarray) -> np.ndarray:
        """Per text the SHA-256 of its groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        n_groups = int(a_group[-1]) + 1 if len(a_group) else 0
        a_until, b_until = (np.cumsum(np.bincount(g, minlength=n_groups)) for g in (a_group, b_group))
        a_last, b_last = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (a_group, b_group))
        text_ends = np.asarray(b.offsets)[1:][np.asarray(pc.list_value_length(b)) > 0] - 1
        b_mark = b_last.astype(np.int64)
        b_mark[text_ends] = 2
        # A group's A tokens come first, after the B tokens of all groups before it.
        labels = np.empty(len(a_ids) + len(b_ids), dtype=np.int64)
        n_a, n_b = len(self._a_sizes), len(self._b_sizes)
        b_before = np.concatenate(([0], b_until))
        labels[np.arange(len(a_ids)) + b_before[a_group]] = a_ids + n_a * a_last
        labels[np.arange(len(b_ids)) + a_until[b_group]] = b_ids + 2 * n_a + n_b * b_mark
        written = self._labels.take(pa.array(labels))
        _, offsets, content = written.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int32)[: len(written) + 1]
        places = offsets[np.asarray(a.offsets) + np.asarray(b.offsets)].tolist() if len(written) else [0] * (len(a) + 1)
        view = memoryview(content or b"")
        return np.array([hashlib.sha256(view[i:j]).hexdigest() if i < j else ""
                         for i, j in zip(places[:-1], places[1:], strict=True)], dtype=object)


_LOADED: dict[int, Aligner] = {}


def _aligner(definition: str, model_proto: bytes) -> Aligner:
    """The aligner of two tokenizers, made once per worker process."""
    key = hash((definition, model_proto))
    if key not in _LOADED:
        _LOADED[key] = Aligner(definition, model_proto)
    return _LOADED[key]


def _score_chunk(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Looks up the totals of every pair of each text of one chunk."""
    pairs = pairs.sort_by("number")
    totals, best = np.asarray(pairs["total"]), np.asarray(pairs["best"]).astype(np.int64)
    found = [unpack(links, np.uint32) if links else np.empty(0, dtype=np.uint32) for links in texts["links"].to_pylist()]
    kept = texts.drop_columns(["chunk", "links"])
    return kept.append_column("n_best", pa.array([int(best[k].sum()) for k in found], pa.int64())).append_column(
        "count_sum", pa.array([int(totals[k].sum()) for k in found], pa.int64()))


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Compares the tokens of every text under two vocabularies; one row per row of ``docs``.

    A is the byte-level BPE definition at ``byte_level_path``, which encodes a
    blank and the text; B is the sentencepiece BPE model at ``piece_path``,
    which puts that blank there itself. Both files lie on the driver. Special
    tokens in a text are ordinary text. Texts that are null, empty or changed by
    B have no tokens. Repeated and null ids are kept as they are; other columns
    of ``docs`` are not read.

    Columns: the id, ``n_a`` and ``n_b`` (tokens), ``n_groups`` (pieces between
    ends that both sides share), ``n_links`` (overlapping pairs of tokens),
    ``groups_sha256`` (digest of the groups' ids), ``n_best`` (links whose pair is
    the most frequent of all texts for its B token, ties included) and
    ``count_sum`` (how often each link's pair occurs in all texts, added up).
    """
    spark = docs.sparkSession
    with open(byte_level_path, encoding="utf-8") as a_file, open(piece_path, "rb") as b_file:
        files = spark.sparkContext.broadcast((a_file.read(), b_file.read()))
    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([
        T.StructField(id_col, source.schema[0].dataType), *(T.StructField(name, T.LongType()) for name in COUNTS),
        T.StructField("groups_sha256", T.StringType()), T.StructField("chunk", T.LongType()),
        T.StructField("links", T.BinaryType()), T.StructField("pairs", T.DataType.fromDDL(_PAIRS))])
    pair_type = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, a, b in aligner.tokens(batch.column(1)):
                counts, pairs, links = aligner.align(a, b)
                n = len(links)
                counted = [dict(zip("abn", row, strict=True)) for row in zip(
                    *(pairs[name].to_pylist() for name in ("a", "b", "count_all")), strict=True)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, n), *(pa.array(counts[name], pa.int64()) for name in COUNTS),
                    pa.array(counts["groups_sha256"], pa.string()), pa.array([chunk] * n), pa.array(links, pa.binary()),
                    pa.array([counted] + [None] * (n - 1), pair_type)], schema.names)
                chunk += 1

    folder = f"{new_run_folder(spark, 'token-alignment')}/texts"
    source.mapInArrow(run, schema).write.parquet(folder)
    texts = spark.read.schema(schema).parquet(folder)

    counted = texts.select("chunk", F.posexplode("pairs").alias("number", "pair")).select("chunk", "number", "pair.*")
    totals = counted.groupBy("a", "b").agg(F.sum("n").alias("total"))
    # At most one row per token of B.
    most = F.broadcast(totals.groupBy("b").agg(F.max("total").alias("most")))
    known = counted.join(totals, ["a", "b"]).join(most, "b").select(
        F.col("chunk").alias("asked_by"), "number", "total", (F.col("total") == F.col("most")).alias("best"))
    out = T.StructType([*schema.fields[:6], T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    return texts.drop("pairs").groupBy("chunk").cogroup(known.groupBy("asked_by")).applyInArrow(_score_chunk, out)
