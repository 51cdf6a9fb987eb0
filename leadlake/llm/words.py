"""Words and word shingles of Arrow text columns as 64-bit hashes.

A word is a run of characters other than the space and the ASCII controls
9 to 13, with A-Z lower-cased. All steps work on whole Arrow batches with
numpy, in slices of a megabyte so that memory does not grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space that separates words, as a regular-expression class body.
SPACE_CLASS = r"\x20\x09-\x0D"
# Texts hashed together, in bytes. Larger slices take more memory and no less time.
SLICE_BYTES = 1 << 20
# Bits of a map of hashes: 8 MB, whatever it is made of.
MAP_BITS = 1 << 26
# Bits of one of Spark's bitmaps.
BLOCK_BITS = 1 << 15

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


class Words(NamedTuple):
    """Word hashes of several texts in a row; text i owns ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of ``texts`` with their first index, each of about ``max_bytes``."""
    if not len(texts):
        return
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
    start = 0
    while start < len(texts):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
        yield start, texts[start:stop]
        start = stop


def _powers(n: int, base: np.uint64) -> np.ndarray:
    return np.cumprod(np.full(n, base, dtype=np.uint64), dtype=np.uint64)


def stretch_hashes(values: np.ndarray, start: np.ndarray, stop: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of every ``values[start:stop]`` as seen from place ``at``; zeros count as nothing."""
    n = len(values)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(n, _BASE), dtype=np.uint64)])
    return mix((sums[stop] - sums[start]) * _powers(n, _BASE_INVERSE)[at])


class WordHasher:
    """Hashes the words of text slices; keeps its tables of powers between slices."""

    def __init__(self) -> None:
        self._up = self._down = np.empty(0, dtype=np.uint64)

    def __call__(self, texts: pa.Array) -> Words:
        """Word hashes of ``texts``; a null text has no words."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if at[-1] == at[0]:
            return Words(np.empty(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64))
        raw = _LOWER[np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]]]
        at = at - at[0]
        if len(self._up) < len(raw):
            self._up, self._down = _powers(len(raw), _BASE), _powers(len(raw), _BASE_INVERSE)
        inside = ~_IS_SPACE[raw]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edge = at[:-1][at[:-1] < len(raw)]
        begins[edge] = inside[edge]
        starts = np.flatnonzero(begins)
        first = np.searchsorted(starts, at).astype(np.int64)
        if not len(starts):
            return Words(np.empty(0, dtype=np.uint64), first)
        # A polynomial in the word's bytes: sums of byte * base^position,
        # shifted back by the position of the word's first byte.
        terms = (raw.astype(np.uint64) + np.uint64(1)) * self._up[:len(raw)]
        terms[~inside] = 0
        return Words(mix(np.add.reduceat(terms, starts) * self._down[starts]), first)


def shingles(words: Words, size: int) -> Words:
    """Hashes of every run of ``size`` words, in text order.

    A text with fewer words gives its whole sequence as one shingle, a text
    without words none.
    """
    counts = np.diff(words.first)
    made = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(made)])
    if not first[-1]:
        return Words(np.empty(0, dtype=np.uint64), first)
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], made)
    stop = np.repeat(words.first[1:], made)
    padded = np.concatenate([words.hashes, np.zeros(size, dtype=np.uint64)])
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        word = np.where(at + k < stop, padded[at + k], np.uint64(0))
        out = mix(out + word + np.uint64(k + 1))
    return Words(out, first)


def distinct_sets(hashes: Words) -> Words:
    """The sorted distinct values of each text."""
    texts = np.repeat(np.arange(len(hashes.first) - 1), np.diff(hashes.first))
    order = np.lexsort((hashes.hashes, texts))
    value, text = hashes.hashes[order], texts[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    kept = np.bincount(text[new], minlength=len(hashes.first) - 1)
    return Words(value[new], np.concatenate([[0], np.cumsum(kept)]).astype(np.int64))


def bit_map(hashes: DataFrame, column: str) -> np.ndarray:
    """A set of hashes as a bit map of fixed size; a few others may seem to be in it."""
    place = f"shiftrightunsigned({column}, {65 - MAP_BITS.bit_length()})"
    blocks = hashes.where(F.col(column).isNotNull()).groupBy(F.expr(f"cast({place} div {BLOCK_BITS} as int)").alias("block")).agg(
        F.bitmap_construct_agg(F.expr(f"{place} % {BLOCK_BITS}")).alias("bits")).collect()
    out = np.zeros((MAP_BITS // BLOCK_BITS, BLOCK_BITS // 8), dtype=np.uint8)
    for row in blocks:
        out[row["block"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return out.reshape(-1)


def in_map(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each hash seems to be in a map that ``bit_map`` made."""
    place = (hashes >> np.uint64(65 - MAP_BITS.bit_length())).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
