"""Sums of values by 64-bit key over many blocks of data, with each block told the totals of its own keys.

A table of n-gram counts has nearly as many rows as the corpus has words, and
joining it to the texts moves every one of them again with a document id. Here
a block of texts asks once for each distinct key it holds: its sorted keys are
cut into ranges and travel as one compressed row a range, each range is summed
on its own, and the totals come back in the order of the request, without keys.
Frequent keys need no special care, as a block sends each key once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

REQUEST = "range long, block long, keys binary, amounts binary"
TOTALS = "range long, block long, totals binary, owned binary, spread array<long>"
SPREAD = 8  # totals from 0 to SPREAD - 2 are counted one by one, larger ones together


def pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor().compress(np.ascontiguousarray(values).tobytes())


def unpack(data: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=dtype)


def requests(block: int, keys: np.ndarray, amounts: np.ndarray, n_ranges: int, first_range: int = 0) -> Iterator[dict]:
    """Rows of REQUEST for ascending distinct ``keys`` and their ``amounts``, one row of numbers a key.

    Ranges are numbered from ``first_range``, which keeps several kinds of keys apart.
    """
    ranges = ((keys >> np.uint64(32)) * np.uint64(n_ranges)) >> np.uint64(32)
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(ranges)) + 1, [len(keys)]))
    for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
        if start < stop:
            # Steps between sorted keys have fewer bits than the keys.
            yield {"range": first_range + int(ranges[start]), "block": block,
                   "keys": pack(np.diff(keys[start:stop], prepend=np.uint64(0))), "amounts": pack(amounts[start:stop])}


def sum_range(asked: pa.Table) -> pa.Table:
    """Rows of TOTALS for all requests of one range.

    ``owned`` marks, for every key, one of the blocks that hold it, so that
    sums over distinct keys can be taken block by block. ``spread``, in one row
    a range, tells how many keys have the first total 0, 1, 2 and so on.
    """
    keys = [np.cumsum(unpack(k.as_py(), np.uint64), dtype=np.uint64) for k in asked["keys"]]
    sizes = [len(k) for k in keys]
    amounts = np.concatenate([unpack(a.as_py(), np.float64) for a in asked["amounts"]]).reshape(sum(sizes), -1)
    _, first, key_of = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.stack([np.bincount(key_of, column) for column in amounts.T], axis=1)
    owned = np.zeros(len(key_of), dtype=bool)
    owned[first] = True
    cuts = np.cumsum(sizes)[:-1]
    spread = np.bincount(np.minimum(totals[:, 0], SPREAD - 1).astype(np.int64), minlength=SPREAD)
    return pa.table({
        "range": asked["range"], "block": asked["block"],
        "totals": pa.array([pack(t) for t in np.split(totals[key_of], cuts)], pa.binary()),
        "owned": pa.array([pack(o) for o in np.split(owned, cuts)], pa.binary()),
        "spread": pa.array([spread.tolist()] + [None] * (len(sizes) - 1), pa.list_(pa.int64()))})


def answers(totals: pa.Table, first_range: int, n_ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """What a block was told about its keys of one kind, in the order of the keys: (totals, owned)."""
    rows = sorted((r for r in totals.select(["range", "totals", "owned"]).to_pylist()
                   if first_range <= r["range"] < first_range + n_ranges), key=lambda r: r["range"])
    owned = np.concatenate([unpack(r["owned"], np.bool_) for r in rows])
    return np.concatenate([unpack(r["totals"], np.float64) for r in rows]).reshape(len(owned), -1), owned
