"""Vectors compressed to short codes: every part of a vector becomes the number of the nearest
entry in that part's codebook.

Entries are sorted by the sum of their components. The squared difference of two sums, divided
by the number of components, never exceeds the squared distance. So the search for a part
starts at the entries with the nearest sums and goes outward on both sides until that bound is
above the best distance found; no entry beyond can be as near. Parts with similar sums are
searched together.

All arithmetic is on whole numbers, so the result doesn't depend on how rows are distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import staged

SCALE = 1024
#: Components must be smaller than this after scaling, so that sums of squares stay exact.
LARGEST = 1 << 27
TOGETHER = 256    # parts searched together
STRIDE = 32       # entries added at a time on each side


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every entry, exactly."""
    reach = int(max(np.abs(points).max(), np.abs(entries).max()))
    exact = 4 * reach * reach * points.shape[1] < 1 << 53      # in floating point, which is faster
    p, e = (points.astype(float), entries.astype(float)) if exact else (points, entries)
    return ((p * p).sum(1)[:, None] - 2 * (p @ e.T) + (e * e).sum(1)).astype(np.int64)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry for each row of ``points``, the lowest of equally near
    ones, and its squared distance."""
    size = points.shape[1]
    sums = points.sum(1)
    by_sum = np.argsort(entries.sum(1), kind="stable")
    entry_sums = entries.sum(1)[by_sum]
    found, distance = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    order = np.argsort(sums, kind="stable")
    for at in range(0, len(points), TOGETHER):
        rows = order[at:at + TOGETHER]
        part, own = points[rows], sums[rows]
        best = np.full(len(rows), np.iinfo(np.int64).max)
        which = np.full(len(rows), len(entries))

        def look(first: int, end: int) -> None:
            ahead = _distances(part, entries[by_sum[first:end]])
            least = ahead.min(1)
            number = np.where(ahead == least[:, None], by_sum[first:end], len(entries)).min(1)
            better = (least < best) | ((least == best) & (number < which))
            best[better], which[better] = least[better], number[better]

        def within(at: int) -> bool:
            """Whether the entry at this place may be as near as the best one of some point."""
            gap = (entry_sums[at] - own).astype(float)
            return bool((gap * gap <= size * best.astype(float) * (1 + 1e-12)).any())

        middle = int(np.searchsorted(entry_sums, own[len(own) // 2]))
        low, high = max(middle - STRIDE // 2, 0), min(middle + STRIDE // 2, len(entries))
        look(low, high)
        # Points of the group whose own sum lies outside are nearer to what is still ahead.
        while low > 0 and (within(low - 1) or own[0] < entry_sums[low]):
            low, before = max(low - STRIDE, 0), low
            look(low, before)
        while high < len(entries) and (within(high) or own[-1] > entry_sums[high - 1]):
            high, before = min(high + STRIDE, len(entries)), high
            look(before, high)
        found[rows], distance[rows] = which, best
    return found, distance


def _whole_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scaled vectors as 64-bit integers in bytes, without those that lack a number."""
    for batch in batches:
        vectors = batch.column("vector")
        ends = vectors.offsets.to_numpy()
        values = vectors.values.to_numpy(zero_copy_only=False).astype(float)     # null becomes NaN
        bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
        keep = (bad[ends[1:]] == bad[ends[:-1]]) & (ends[1:] > ends[:-1]) & np.asarray(vectors.is_valid())
        with np.errstate(invalid="ignore"):
            scaled = np.floor(values * SCALE)
        rows = np.flatnonzero(keep)
        points = [scaled[ends[i]:ends[i + 1]] for i in rows]
        if any(np.abs(p).max() >= LARGEST for p in points):
            raise ValueError(f"a vector has a component of {LARGEST // SCALE} or more")
        yield pa.RecordBatch.from_arrays(
            [batch.column("row").take(pa.array(rows)), pa.array([p.astype(np.int64).tobytes() for p in points], pa.binary())],
            ["row", "point"])


@dataclass
class Codebooks:
    """``entries[part, number]`` are the components of an entry."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components in decimal, joined by commas."""
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def search(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(points, entry numbers, squared distances) of a batch, each by row and part."""
        parts, _, size = self.entries.shape
        points = np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(len(column), parts, size)
        found = [nearest(points[:, k], self.entries[k]) for k in range(parts)]
        return points, np.stack([n for n, _ in found], 1), np.stack([d for _, d in found], 1)


def _sums(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[pa.RecordBatch]:
    """For every entry, how many parts of this task are nearest to it, and their sum."""
    parts, n, size = books.entries.shape
    counts, sums = np.zeros(parts * n, np.int64), np.zeros((parts * n, size), np.int64)
    for batch in batches:
        if len(batch):
            points, numbers, _ = books.search(batch.column("point"))
            cells = (numbers + np.arange(parts) * n).ravel()
            counts += np.bincount(cells, minlength=len(counts))
            np.add.at(sums, cells, points.reshape(-1, size))
    used = np.flatnonzero(counts)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1) * size, pa.int32()), pa.array(sums[used].ravel()))
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used]), lists], ["cell", "n", "sums"])


def _coded(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            _, numbers, distances = books.search(batch.column("point"))
            codes = pa.array(numbers.astype(np.uint8).tobytes()[i:i + numbers.shape[1]].hex() for i in range(0, numbers.size, numbers.shape[1]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), codes, pa.array(distances.sum(1))], ["row", "code", "error"])


def whole_vectors(vectors: DataFrame, vector: str, id: str, parts: int) -> DataFrame:
    """``(row, point)`` of the usable vectors, written once for all passes; ``row`` holds the
    other columns. Usable are those of the length that the one with the smallest id has, among
    vectors that are finite and can be cut into ``parts``."""
    others = F.struct(*(F.col(f"`{c}`") for c in vectors.columns if c != vector))
    rows = vectors.select(others.alias("row"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    kind = rows.schema["row"].dataType.simpleString()
    points = staged(rows.mapInArrow(_whole_numbers, f"row {kind}, point binary")
                    .where(F.octet_length("point") % (8 * parts) == 0), "whole-vectors")
    first = points.orderBy(F.col(f"row.`{id}`").asc_nulls_last(), "point").select(F.octet_length("point")).first()
    return points.where(F.octet_length("point") == first[0]) if first else points


def learn(points: DataFrame, id: str, parts: int = 4, entries: int = 256, rounds: int = 4) -> Codebooks | None:
    """Codebooks of up to 256 ``entries``, from ``whole_vectors``; None if there are none.

    They start as the parts of the vectors with the smallest ids. Each round moves every entry
    to the mean of the parts nearest to it, rounded down; unused ones stay.
    """
    first = points.orderBy(F.col(f"row.`{id}`").asc_nulls_last(), "point").limit(entries).select("point").collect()
    if not first:
        return None
    start = np.array([np.frombuffer(r.point, np.int64) for r in first])
    books = Codebooks(start.reshape(len(first), parts, -1).transpose(1, 0, 2).copy())
    size = books.entries.shape[2]
    for _ in range(rounds):
        found = (points.select("point").mapInArrow(lambda x, b=books: _sums(x, b), "cell bigint, n bigint, sums array<bigint>")
                 .groupBy("cell").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(size))).alias("sums")))
        moved = books.entries.reshape(-1, size).copy()
        for row in found.collect():          # one row for each entry
            moved[row.cell] = np.array(row.sums) // row.n
        books = Codebooks(moved.reshape(books.entries.shape))
    return books


def compress(vectors: DataFrame, vector: str = "embedding", id: str = "vec_id", parts: int = 4, entries: int = 256,
             rounds: int = 4) -> DataFrame:
    """The other columns of ``vectors`` with ``code``, ``error`` and ``codebooks_sha256``.

    ``code`` is the number of the nearest entry for each part, in two hex digits each; ``error``
    the squared distance to these entries, in units of 1 / 1024. Vectors that are null or empty,
    hold null or non-finite components, or differ in length from the first one are left out.
    Rows with the same id are vectors of their own. Columns that have the new names are replaced.
    """
    vectors = vectors.drop("code", "error", "codebooks_sha256")
    points = whole_vectors(vectors, vector, id, parts)
    books = learn(points, id, parts, entries, rounds)
    kind = points.schema["row"].dataType.simpleString()
    books = books or Codebooks(np.zeros((parts, 1, 1), np.int64))      # never searched
    coded = points.mapInArrow(lambda x: _coded(x, books), f"row {kind}, code string, error bigint")
    return coded.select("row.*", "code", "error", F.lit(books.digest()).alias("codebooks_sha256"))
