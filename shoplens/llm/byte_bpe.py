"""Byte-level BPE encoding and decoding of text columns.

A piece of text is merged with a segment tree over its byte positions. A leaf
holds the rank of the pair that begins at its byte (the token there and its
right neighbour), inner nodes hold the smallest rank below, so the leftmost
pair with the lowest rank is found by one walk down. A merge changes three
leaves (the merged pair, its right part and the pair of its left neighbour),
each one walk up. A piece of n bytes costs O(n log n), also when it is one
unbroken string of a million characters.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.text_encoder import WHITE_SPACE, PieceTable, TextEncoder
from shoplens.llm.words import CHUNK_BYTES

# The published split pattern of the vocabularies in rank-file format; only pieces it matches are merged.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                 rf"| ?[^{WHITE_SPACE}\p{{L}}\p{{N}}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")
NO_PAIR = 1 << 40

# Pieces of up to this many bytes are merged together, as many at a time as given; longer ones each alone.
LONG_PIECE = 64
PIECES_IN_STEP = 8192

# Encoding, decoding and digests run in Python processes side by side, so the encoder keeps fewer words than it could.
KEPT_WORDS = 400_000
KEPT_PIECES = 300_000


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The token ranks of a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece: the leftmost pair of lowest rank is merged until no known pair is left."""
    n = len(piece)
    if piece in ranks:
        return [ranks[piece]]
    leaves = 1 << (n - 1).bit_length()
    tree = [NO_PAIR] * (2 * leaves)
    tree[leaves: leaves + n - 1] = [ranks.get(piece[i: i + 2], NO_PAIR) for i in range(n - 1)]
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left <= right else right
    end = list(range(1, n + 1))
    before = list(range(-1, n - 1))

    def put(position: int, rank: int) -> None:
        node = leaves + position
        tree[node] = rank
        while node > 1:
            other = tree[node ^ 1]
            if other < rank:
                rank = other
            node >>= 1
            if tree[node] == rank:
                return
            tree[node] = rank

    while (lowest := tree[1]) != NO_PAIR:
        node = 1
        while node < leaves:
            node *= 2
            if tree[node] != lowest:
                node += 1
        at = node - leaves
        right = end[at]
        stop = end[at] = end[right]
        put(right, NO_PAIR)
        if stop < n:
            before[stop] = at
            put(at, ranks.get(piece[at: end[stop]], NO_PAIR))
        else:
            put(at, NO_PAIR)
        if before[at] >= 0:
            put(before[at], ranks.get(piece[before[at]: stop], NO_PAIR))

    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at: end[at]]])
        at = end[at]
    return ids


class PairRanks:
    """Ranks of merged tokens by the ids of their two parts, for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self._keys = np.array(sorted(pairs), dtype=np.int64)
        self._ranks = np.array([pairs[k] for k in self._keys.tolist()] + [NO_PAIR], dtype=np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.searchsorted(self._keys, keys)
        known = self._keys[np.minimum(at, len(self._keys) - 1)] == keys if len(self._keys) else at < 0
        return self._ranks[np.where(known, at, len(self._keys))]


def merge_pieces(pieces: list[bytes], bytes_to_ids: np.ndarray, pair_ranks: PairRanks) -> list[bytes]:
    """Token ids (as uint32 bytes) of many short pieces: ``merge_piece`` on all their trees in step, a merge each per round."""
    m, leaves = len(pieces), 1 << (max(map(len, pieces)) - 1).bit_length()
    data = np.frombuffer(b"".join(p.ljust(leaves, b"\0") for p in pieces), dtype=np.uint8).reshape(m, leaves)
    size = np.array([len(p) for p in pieces])
    ids = bytes_to_ids[data]
    tree = np.full((m, 2 * leaves), NO_PAIR, dtype=np.int64)
    if leaves > 1:
        ranks = pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(m, leaves - 1)
        tree[:, leaves: -1] = np.where(np.arange(1, leaves) < size[:, None], ranks, NO_PAIR)
    level = leaves // 2
    while level:
        tree[:, level: 2 * level] = np.minimum(tree[:, 2 * level: 4 * level: 2], tree[:, 2 * level + 1: 4 * level: 2])
        level //= 2
    end = np.tile(np.arange(1, leaves + 1), (m, 1))
    before = np.tile(np.arange(-1, leaves), (m, 1))
    alive = np.arange(leaves) < size[:, None]
    rows = np.flatnonzero(tree[:, 1] < NO_PAIR)
    while len(rows):
        lowest = tree[rows, 1]
        node = np.ones(len(rows), dtype=np.int64)
        while node[0] < leaves:
            node *= 2
            node += tree[rows, node] != lowest
        at = node - leaves
        right = end[rows, at]
        stop = end[rows, right]
        ids[rows, at] = lowest
        alive[rows, right] = False
        end[rows, at] = stop
        before[rows, stop] = at
        tree[rows, leaves + right] = NO_PAIR
        inner = stop < size[rows]
        following = pair_ranks(lowest, ids[rows, np.where(inner, stop, 0)])
        tree[rows, leaves + at] = np.where(inner, following, NO_PAIR)
        previous = before[rows, at]
        has = previous >= 0
        tree[rows[has], leaves + previous[has]] = pair_ranks(ids[rows[has], previous[has]], lowest[has])
        nodes = leaves + np.stack([right, at, np.where(has, previous, at)])
        while nodes[0, 0] > 1:
            nodes >>= 1
            tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
        rows = rows[tree[rows, 1] < NO_PAIR]
    out = ids[alive].astype(np.uint32).tobytes()
    ends = (4 * np.cumsum(alive.sum(axis=1))).tolist()
    return [out[a:b] for a, b in zip([0, *ends], ends, strict=False)]


class ByteBpe:
    """Encoder for one vocabulary, kept by each worker process."""

    _loaded: dict[int, ByteBpe] = {}

    def __init__(self, content: bytes, pattern: str):
        self.ranks = read_ranks(content)
        self._byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self._pair_ranks = PairRanks(self.ranks)
        self._split = regex.compile(pattern).findall
        self._pieces = PieceTable(self._encode_new, KEPT_PIECES)
        self.texts = TextEncoder(self._encode_words, KEPT_WORDS)

    @classmethod
    def load(cls, content: bytes, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        key = hash((content, pattern))
        if key not in cls._loaded:
            cls._loaded[key] = cls(content, pattern)
        return cls._loaded[key]

    def encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """The ids of distinct pieces as uint32 bytes: a known token as such, others merged, in step if short."""
        out = {p: np.uint32(self.ranks[p]).tobytes() for p in pieces if p in self.ranks}
        by_width: dict[int, list[bytes]] = {}
        for piece in pieces:
            if piece in out:
                continue
            if len(piece) > LONG_PIECE:
                out[piece] = np.array(merge_piece(piece, self.ranks), dtype=np.uint32).tobytes()
            else:
                by_width.setdefault((len(piece) - 1).bit_length(), []).append(piece)
        for group in by_width.values():
            for low in range(0, len(group), PIECES_IN_STEP):
                part = group[low: low + PIECES_IN_STEP]
                out.update(zip(part, merge_pieces(part, self._byte_ids, self._pair_ranks), strict=True))
        return out

    def _encode_words(self, words: list[str]) -> list[bytes]:
        return self._pieces.join([self._split(word) for word in words])

    def _encode_new(self, pieces: list[str]) -> list[bytes]:
        data = [piece.encode() for piece in pieces]
        known = self.encode_pieces(data)
        return [known[piece] for piece in data]


def _text_runs(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts of a column in runs of bounded size, each with its first row; null counts as empty."""
    run, first, size = [], 0, 0
    for row, text in enumerate(column):
        value = text.as_py() or ""
        run.append(value)
        size += len(value)
        if size >= CHUNK_BYTES:
            yield first, run
            run, first, size = [], row + 1, 0
    if run:
        yield first, run


def _id_lists(column: pa.ListArray) -> Iterator[list[int] | None]:
    """The ids of each row as a list, by way of one numpy array."""
    ids = column.flatten().to_numpy(zero_copy_only=False).tolist()
    at = 0
    for size in pc.list_value_length(column).to_pylist():
        yield None if size is None else ids[at: at + size]
        at += size or 0


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``token_ids``, an array of int.

    ``ranks_path`` is a rank file on the driver; its content is sent to the
    executors. The text is encoded whole, and strings that look like special
    tokens are ordinary text. Null and empty texts have an empty array. Rows
    are independent, so repeated and null ids are kept as they are. Other
    columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    with open(ranks_path, "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteBpe.load(vocabulary.value, pattern).texts
        for batch in batches:
            for first, texts in _text_runs(batch["text"]):
                ids, offsets = encoder.encode(texts)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(texts)),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.view(np.int32))),
                ], [id_col, "token_ids"])

    return source.mapInArrow(run, T.StructType([
        T.StructField(id_col, source.schema[0].dataType), T.StructField("token_ids", T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id") -> DataFrame:
    """Adds ``decoded``, the bytes that ``token_ids`` stand for, to the rows ``encode`` made (null ids: null)."""
    spark = encoded.sparkSession
    with open(ranks_path, "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(vocabulary.value).items()}
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                texts = [b"".join(map(tokens.__getitem__, ids)) if ids is not None else None
                         for ids in _id_lists(part["token_ids"])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 [*part.schema.names, "decoded"])

    source = encoded.select(id_col, "token_ids")
    return source.mapInArrow(run, T.StructType([*source.schema.fields, T.StructField("decoded", T.BinaryType())]))


class _Decimals(dict):
    """The decimal form of each id, made when first asked for."""

    def __missing__(self, number: int) -> str:
        self[number] = text = str(number)
        return text


def with_digests(decoded: DataFrame) -> DataFrame:
    """Replaces the ids and bytes of ``decode`` by ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    ``ids_sha256`` is the digest of the decimal ids joined by commas, so two
    encoders can be compared without moving their ids.
    """
    source = decoded.select(*[c for c in decoded.columns if c not in ("token_ids", "decoded")], "token_ids", "decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decimal = _Decimals()
        for batch in batches:
            joined = []
            for first in range(0, len(batch), 256):
                for ids in _id_lists(batch["token_ids"].slice(first, 256)):
                    joined.append(sha256(",".join(map(decimal.__getitem__, ids or ())).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:-2],
                pc.coalesce(pc.list_value_length(batch["token_ids"]), 0).cast(pa.int64()),
                pa.array(joined),
                pa.array([sha256(text.as_buffer() or b"").hexdigest() for text in batch["decoded"]]),
            ], [*batch.schema.names[:-2], "n_tokens", "ids_sha256", "decoded_sha256"])

    return source.mapInArrow(run, T.StructType([
        *source.schema.fields[:-2], T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())]))
