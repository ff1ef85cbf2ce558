"""Words of many texts at once, as numpy arrays.

A word is a run of characters other than the space and the control characters 9 to 13.
None of these bytes occurs inside a multi-byte UTF-8 character, so texts are handled as
bytes. Equal words get equal 64-bit hashes in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = rb"\x20\x09-\x0D"
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20).integers(1, 1 << 63, size=256, dtype=np.uint64)
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Texts are taken together until they hold so many bytes.
_SLICE_BYTES = 1 << 20


def text_bytes(text: str | Column) -> Column:
    """The text in UTF-8, empty for null: what the functions here take from a batch."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def word_borders(data: np.ndarray) -> np.ndarray:
    """Where words and the white space between them begin."""
    inside = _IS_WORD[data]
    out = np.ones(len(data), dtype=bool)
    out[1:] = inside[1:] != inside[:-1]
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd number modulo 2**64, kept and extended on demand."""

    def __init__(self, base: int):
        self.base = np.uint64(base)
        self.values = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, 2 * len(self.values)), self.base, dtype=np.uint64)
            steps[0] = 1
            self.values = np.multiply.accumulate(steps)
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


def _range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial (Rabin-Karp) hash of ``codes[start:end]`` for every start and end."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _UP.upto(len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _DOWN.upto(len(codes) + 1)[starts])


@dataclass
class Words:
    """Words of the texts ``first`` to ``last - 1`` of a batch."""

    first: int
    last: int
    data: np.ndarray      # bytes of the texts, one after the other
    bounds: np.ndarray    # where each text begins in data, and the end
    starts: np.ndarray    # where each word begins in data
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray   # number of words before each text, and of all

    def texts(self) -> Iterator[tuple[int, int, int]]:
        """(row in the batch, first word, end of words) of every text."""
        for i in range(self.last - self.first):
            yield self.first + i, int(self.offsets[i]), int(self.offsets[i + 1])

    def run(self, first: int, end: int) -> np.ndarray:
        """Hash of the words ``first`` to ``end - 1``, as ``windows`` gives for this length."""
        return _range_hashes(self.hashes[first:end], np.array([0]), np.array([end - first]))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, and how many begin before each text.

        The windows of text ``i`` are those from ``before[i]`` to ``before[i + 1]``.
        """
        counts = np.maximum(np.diff(self.offsets) - size + 1, 0)
        before = np.concatenate([[0], np.cumsum(counts)])
        first = np.arange(before[-1]) + np.repeat(self.offsets[:-1] - before[:-1], counts)
        return _range_hashes(self.hashes, first, first + size), before


def words(texts: pa.Array, fold: bool = False) -> Iterator[Words]:
    """The words of a binary column without nulls, in slices of bounded size.

    ``fold`` lower-cases A to Z for the hashes. A slice ends after about one megabyte;
    a longer text makes a slice of its own.
    """
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    everything = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + _SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        data = everything[bounds[first]:bounds[last]]
        cuts = bounds[first:last + 1] - bounds[first]
        inside = np.zeros(len(data) + 1, dtype=bool)
        inside[:-1] = _IS_WORD[data]
        begins, ends = inside[:-1].copy(), inside[:-1].copy()
        begins[1:] &= ~inside[:-2]
        ends &= ~inside[1:]
        inner = cuts[(cuts > 0) & (cuts < len(data))]
        begins[inner] = inside[inner]           # a text's end also ends its last word
        ends[inner - 1] = inside[inner - 1]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        codes = _CODES[_LOWER[data] if fold else data]
        yield Words(first, last, data, cuts, starts, stops, _range_hashes(codes, starts, stops),
                    np.searchsorted(starts, cuts))
        first = last


def long_lists(lists: list[np.ndarray]) -> pa.Array:
    """A column of 64-bit integer lists."""
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)])
    values = np.concatenate(lists) if lists else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64), pa.int64()))
