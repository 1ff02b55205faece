"""Binary files of token ids that can be read document by document.

A file is a sequence of independent zstandard frames of little-endian uint32
ids, followed by a seek table: a skippable frame that lists each frame's
compressed size, size and checksum, in the published seekable format, so any
zstandard tool can still decompress the whole file. A reader looks up the
frames that hold a document, fetches only those and verifies their checksums.

Documents are range-partitioned by id, and each task writes one file. A task
that is run again writes a file under a new name; the index, a DataFrame with
one row per document, names only the files of the attempts that succeeded.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.word_ids import ByteLevelTexts

FRAME_BYTES = 1 << 18
ROWS_AT_ONCE = 512
# Numbers of the seekable format: the table's frame, the file's last four bytes, and the flag for checksums.
TABLE_MAGIC, FOOTER_MAGIC, WITH_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80


class TokenFileWriter:
    """Appends ids to an open stream and ends it with the seek table."""

    def __init__(self, stream):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=3)
        self._open = bytearray()
        self._entries: list[tuple[int, int, int]] = []

    def append(self, ids: bytes) -> None:
        self._open += ids
        while len(self._open) >= FRAME_BYTES:
            self._end_frame(FRAME_BYTES)

    def _end_frame(self, size: int) -> None:
        content = bytes(self._open[:size])
        del self._open[:size]
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append((len(frame), size, xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    def close(self) -> None:
        if self._open:
            self._end_frame(len(self._open))
        table = b"".join(struct.pack("<III", *entry) for entry in self._entries)
        self._stream.write(struct.pack("<II", TABLE_MAGIC, len(table) + 9) + table)
        self._stream.write(struct.pack("<IBI", len(self._entries), WITH_CHECKSUMS, FOOTER_MAGIC))


class TokenFileReader:
    """Reads ranges of ids from a file, decompressing only the frames they lie in."""

    def __init__(self, file):
        self._file = file
        size = file.size()
        n_frames, flags, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != FOOTER_MAGIC or flags != WITH_CHECKSUMS:
            raise ValueError("not a token file, or an unfinished one")
        table = np.frombuffer(file.read_at(12 * n_frames, size - 9 - 12 * n_frames), dtype="<u4").reshape(-1, 3)
        self._checksums = table[:, 2]
        self._places = np.concatenate(([0], np.cumsum(table[:, 0], dtype=np.int64)))
        self._ends = np.cumsum(table[:, 1], dtype=np.int64)
        self._frame, self._content = -1, b""

    def _read_frame(self, frame: int) -> bytes:
        if frame != self._frame:
            start = int(self._places[frame])
            packed = self._file.read_at(int(self._places[frame + 1]) - start, start)
            content = zstandard.ZstdDecompressor().decompress(packed)
            if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self._checksums[frame]:
                raise ValueError(f"frame {frame} is damaged")
            self._frame, self._content = frame, content
        return self._content

    def read(self, position: int, n_ids: int) -> bytes:
        """The bytes of ``n_ids`` ids from the file's id number ``position`` on."""
        at, stop, parts = 4 * position, 4 * (position + n_ids), []
        while at < stop:
            frame = int(np.searchsorted(self._ends, at, side="right"))
            content = self._read_frame(frame)
            begin = int(self._ends[frame]) - len(content)
            parts.append(content[at - begin: stop - begin])
            at = int(self._ends[frame])
        return b"".join(parts)


_ENCODERS: dict[int, ByteLevelTexts] = {}


def _encoder(definition: str) -> ByteLevelTexts:
    """The tokenizer of a definition file's content, made once per worker process."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = ByteLevelTexts(definition)
    return _ENCODERS[key]


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encodes every document into files in ``folder``, in ascending order of ids, and returns their index.

    The index has one row per document: its id, ``file``, ``position`` (of
    its first id in the file), ``start`` (ids of all documents before it) and
    ``n_tokens``. ``tokenizer_path`` is a byte-level BPE definition on the
    driver. Each document ends with ``end_id``, so null and empty texts have
    one id. Rows without id come first; rows that repeat an id are all
    written, in any order. Other columns of ``docs`` are not read. ``folder``
    must be reachable from every executor; the files stay there.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.uint32(end_id).tobytes()
    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    ordered = source.repartitionByRange(F.col(id_col)).sortWithinPartitions(id_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, position = None, 0
        encoder = _encoder(definition.value)
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                if writer is None:
                    system, path = fs.FileSystem.from_uri(folder)
                    system.create_dir(path, recursive=True)
                    name = f"{uuid.uuid4().hex}.ids.zst"
                    stream = system.open_output_stream(f"{path}/{name}", compression=None)
                    writer = TokenFileWriter(stream)
                encoded = [ids + end for ids in encoder.encode(part.column(1))]
                for ids in encoded:
                    writer.append(ids)
                sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([f"{folder}/{name}"] * len(part)),
                    pa.array(position + np.cumsum(sizes) - sizes), pa.array(sizes)],
                    [id_col, "file", "position", "n_tokens"])
                position += int(sizes.sum())
        if writer is not None:
            writer.close()
            stream.close()

    index = ordered.mapInArrow(run, T.StructType([
        T.StructField(id_col, source.schema[0].dataType), T.StructField("file", T.StringType()),
        T.StructField("position", T.LongType()), T.StructField("n_tokens", T.LongType())])).checkpoint()
    # One row per file: the files' order is that of their first ids.
    files = index.groupBy("file").agg(F.min(F.struct(F.col(id_col).isNotNull(), F.col(id_col))).alias("first"),
                                      F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1))
    begins = files.select("file", F.coalesce(before, F.lit(0)).alias("begin"))
    return index.join(F.broadcast(begins), "file").select(
        id_col, "file", "position", (F.col("begin") + F.col("position")).alias("start"), "n_tokens")


def read_token_files(index: DataFrame) -> DataFrame:
    """Adds ``ids``, the little-endian uint32 ids as bytes, to the rows of an index, or of a selection of it."""
    file_at, position_at, size_at = (index.columns.index(c) for c in ("file", "position", "n_tokens"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                found = []
                for file, position, size in zip(*(part.column(c).to_pylist() for c in (file_at, position_at, size_at)),
                                                strict=True):
                    if file != name:
                        system, path = fs.FileSystem.from_uri(file)
                        name, reader = file, TokenFileReader(system.open_input_file(path))
                    found.append(reader.read(position, size))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.binary())],
                                                 [*part.schema.names, "ids"])

    return index.mapInArrow(run, T.StructType([*index.schema.fields, T.StructField("ids", T.BinaryType())]))

