"""Removal of passages that occur more than once in a corpus.

A window is a run of ``size`` consecutive words of one document. Every word in a window
that also starts elsewhere, in the same document or another, is removed; all copies of a
passage go, the first one too. Windows are compared by 64-bit Rabin-Karp hashes, which
Spark counts; adjacent and overlapping windows merge into maximal intervals.

Most windows of a large corpus occur once, and need no place in a shuffle of their own to
show it: each window is first represented by the phrase of ``PHRASE`` words in it with the
smallest hash. Equal windows hold equal phrases, so a window whose phrase occurs once in
the corpus is unique. Only the others are counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.rows import packed, unpacked
from tessera.llm.words import Words, long_lists, words

PHRASE = 8


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[:max(len(values) - (width - reach), 0)], values[width - reach:])


def _with_repeats(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """The distinct values, those twice that occur more than once in ``among``."""
    values, among = np.unique(values), np.sort(among)
    again = np.unique(among[1:][among[1:] == among[:-1]])
    return np.concatenate([values, np.intersect1d(values, again, assume_unique=True)])


def _hits(batch: pa.RecordBatch, i: int) -> np.ndarray:
    found = batch.column("hits")[i]
    return found.values.to_numpy().view(np.uint64) if found.is_valid else np.zeros(0, np.uint64)


def _phrases(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Of each document the phrases that stand for its windows."""
    phrase = min(PHRASE, size)
    for batch in batches:
        out: list[np.ndarray] = []
        for w in words(batch.column("text")):
            phrases, at = w.windows(phrase)
            least = _least(phrases, size - phrase + 1)
            for k, (_, a, b) in enumerate(w.texts()):
                n = max(b - a - size + 1, 0)
                out.append(_with_repeats(least[at[k]:at[k] + n], phrases[at[k]:at[k + 1] if n else at[k]]))
        yield pa.RecordBatch.from_arrays([batch.column("key"), long_lists(out)], ["key", "values"])


def _open_windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Of each document the windows whose phrase is among its ``hits``."""
    phrase = min(PHRASE, size)
    for batch in batches:
        out: list[np.ndarray] = []
        for w in words(batch.column("text")):
            phrases, at = w.windows(phrase)
            least = _least(phrases, size - phrase + 1)
            windows, before = w.windows(size)
            for k, (i, _, _) in enumerate(w.texts()):
                own = windows[before[k]:before[k + 1]]
                own = own[np.isin(least[at[k]:at[k] + len(own)], _hits(batch, i))]
                out.append(_with_repeats(own, own))
        yield pa.RecordBatch.from_arrays([batch.column("key"), long_lists(out)], ["key", "values"])


def _repeated(marks: DataFrame) -> DataFrame:
    """``(key, hits)``: of each document's values those that occur more than once overall."""
    each = marks.select("key", F.explode("values").alias("value"))
    often = each.groupBy("value").count().where("count > 1").select("value")
    return (each.join(often.hint("shuffle_hash"), "value", "left_semi")
            .groupBy("key").agg(F.collect_set("value").alias("hits")))


def _removed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Texts without the words of the windows in ``hits``."""
    for batch in batches:
        texts, counts, spans = [], [], []
        for w in words(batch.column("text")):
            windows, before = w.windows(size)
            for k, (i, a, b) in enumerate(w.texts()):
                text = w.data[w.bounds[k]:w.bounds[k + 1]]
                first = np.flatnonzero(np.isin(windows[before[k]:before[k + 1]], _hits(batch, i)))
                cuts = np.flatnonzero(np.diff(first) > size)      # a gap of at least one word
                begin = first[np.concatenate([[0], cuts + 1])] if len(first) else first
                end = first[np.concatenate([cuts, [-1]])] + size if len(first) else first
                keep = np.ones(len(text), dtype=bool)
                for s, e in zip(begin, end):                      # with the white space after it
                    stop = w.starts[a + e] - w.bounds[k] if a + e < b else len(text)
                    keep[w.starts[a + s] - w.bounds[k]:stop] = False
                texts.append(text[keep].tobytes() if len(first) else text.tobytes())
                counts.append((b - a, int((end - begin).sum())))
                spans.append([{"first": int(s), "last": int(e) - 1} for s, e in zip(begin, end)])
        n_words, n_removed = zip(*counts) if counts else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(texts, pa.binary()), pa.array(n_words, pa.int64()),
             pa.array(n_removed, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))],
            ["row", "text", "n_words", "n_removed", "removed_spans"])


def remove_repeated_passages(docs: DataFrame, size: int = 35, text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus ``n_words`` (before),
    ``n_removed`` and ``removed_spans`` (first and last word of each interval).

    The white space after a removed interval goes with it; a text without repeats stays as
    it is. Null counts as an empty text and comes back empty; a text of fewer than ``size``
    words keeps all of them. Rows that are equal in every column are copies like any other.
    Columns named like the new ones are replaced.
    """
    rows = packed(docs, text)
    marks = "key struct<a: bigint, b: int>, values array<bigint>"
    phrases = _repeated(rows.select("key", "text").mapInArrow(lambda x: _phrases(x, size), marks))
    left = rows.join(phrases.hint("shuffle_hash"), "key", "left")
    windows = _repeated(left.mapInArrow(lambda x: _open_windows(x, size), marks))
    kind = rows.schema["row"].dataType.simpleString()
    out = rows.join(windows.hint("shuffle_hash"), "key", "left").mapInArrow(
        lambda x: _removed(x, size),
        f"row {kind}, text binary, n_words bigint, n_removed bigint, "
        "removed_spans array<struct<first: bigint, last: bigint>>")
    return unpacked(out, docs, text, ["n_words", "n_removed", "removed_spans"])
