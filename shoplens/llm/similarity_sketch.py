"""Fast similarity sketches of hashed sets, and the band keys made from them.

A sketch has one coordinate per bin. In round i every element is thrown into
one bin, where the smallest value stays; values of later rounds are larger, so
a round only fills bins that are still empty. In the first ``bins`` rounds an
element's bin is random; in the next ``bins`` rounds round i throws everything
into bin i - bins, so every bin is filled in the end, even for a set of one
element. Two sets agree in a coordinate with a chance equal to their Jaccard
similarity, and the share of agreeing coordinates is as concentrated around it
as for independent hashes, at a cost near the set's size instead of size times
bins.
"""

from __future__ import annotations

import numpy as np

from shoplens.llm.words import mix

EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_ROUND_BITS = np.uint64(48)


def sketch_sets(elements: np.ndarray, set_of: np.ndarray, n_sets: int, bins: int) -> np.ndarray:
    """Sketches ``n_sets`` sets at once: an (n_sets, bins) array of uint64.

    ``elements`` are 64-bit hashes and ``set_of`` the set of each. A set
    without elements keeps the value EMPTY in every coordinate.
    """
    sketch = np.full(n_sets * bins, EMPTY, dtype=np.uint64)
    for i in range(2 * bins):
        if not len(elements):
            break
        h = mix(elements + np.uint64((i + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        value = (np.uint64(i) << _ROUND_BITS) | (h >> np.uint64(16))
        bin_of = ((h & np.uint64(0xFFFF)) * np.uint64(bins) >> np.uint64(16)).astype(np.int64) if i < bins else i - bins
        np.minimum.at(sketch, set_of * bins + bin_of, value)
        open_sets = (sketch.reshape(n_sets, bins) == EMPTY).any(axis=1)
        keep = open_sets[set_of]
        elements, set_of = elements[keep], set_of[keep]
    return sketch.reshape(n_sets, bins)


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` coordinates; equal bands of two sketches have equal keys."""
    n_sets, bins = sketch.shape
    bands = bins // rows
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (n_sets, 1))
    for r in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + sketch[:, r: bands * rows: rows])
    return keys
