"""A text quality classifier made of two compression dictionaries.

One zstandard dictionary is built from good texts, one from bad texts. A text like the good
ones gets smaller with the first. The difference of the two compressed sizes, divided by
the length, is turned into a probability by logistic regression on texts that neither
dictionary has seen. Texts are compressed in short blocks, so that the dictionaries matter
as much at the end of a long text as at its beginning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.rows import packed, unpacked
from tessera.llm.words import text_bytes

BLOCK_BYTES = 1000
DICTIONARY_BYTES = 32 << 10
#: Labelled texts that training takes for each label at most, and blocks for a dictionary.
SAMPLE_TEXTS = 4000
SAMPLE_BLOCKS = 6000


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    intercept: float


def _advantage(batches: Iterator[pa.RecordBatch], good: bytes, bad: bytes) -> Iterator[pa.RecordBatch]:
    """Bytes that the good dictionary saves more than the bad one, for each byte of text."""
    by_good, by_bad = (zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(d)) if d
                       else zstandard.ZstdCompressor(level=1) for d in (good, bad))
    for batch in batches:
        out = []
        for text in batch.column("text"):
            text = text.as_buffer()
            blocks = [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
            saved = sum(len(by_bad.compress(b)) - len(by_good.compress(b)) for b in blocks)
            out.append(saved / max(len(text), 1))
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("text"), pa.array(out, pa.float64())],
                                         ["row", "text", "advantage"])


def _compared(docs: DataFrame, text: str, good: bytes, bad: bytes) -> DataFrame:
    rows = packed(docs, text).select("row", "text")
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(lambda x: _advantage(x, good, bad), f"row {kind}, text binary, advantage double")


def _dictionary(blocks: list[bytes]) -> bytes:
    """A trained dictionary; none if there is too little text for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:DICTIONARY_BYTES] if sum(map(len, blocks)) >= 8 else b""


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with a weak pull towards 0."""
    scale = x.std() or 1.0
    design, beta = np.stack([x / scale, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (p - y)) + 1e-2 * beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        step = np.linalg.solve(curve, gradient)
        beta -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


def learn(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """A model from labelled texts (1 good, 0 bad; others are ignored).

    Takes the ``SAMPLE_TEXTS`` labelled ids of each label with the smallest hashes: half of
    them for the dictionaries, half for the calibration, which weighs both labels as often
    as they occur. If a label is missing, every text gets the share of good labels.
    """
    labels = labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("label")).where("label in (0, 1) and id is not null")
    totals = dict(labels.groupBy("label").count().collect())
    if len(totals) < 2:
        return QualityModel(b"", b"", 0.0, 30.0 if 1 in totals else -30.0 if 0 in totals else 0.0)
    order = [F.xxhash64("id"), F.col("id")]
    sample = labels.where("label = 0").orderBy(*order).limit(SAMPLE_TEXTS).union(
        labels.where("label = 1").orderBy(*order).limit(SAMPLE_TEXTS))
    known = (docs.select(F.col(id).alias("id"), text_bytes(text).alias("text")).join(F.broadcast(sample), "id")
             .withColumn("calibrates", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(2)) == 1))
    cut = F.expr(f"transform(sequence(0, cast((octet_length(text) - 1) div {BLOCK_BYTES} as int)), "
                 f"i -> substring(text, i * {BLOCK_BYTES} + 1, {BLOCK_BYTES}))")
    blocks = known.where("not calibrates and octet_length(text) > 0").select("id", "label", F.posexplode(cut).alias("at", "block"))
    chosen = {q: [bytes(r[0]) for r in blocks.where(F.col("label") == q).orderBy(F.xxhash64("id", "at"), "id", "at")
                  .limit(SAMPLE_BLOCKS).select("block").collect()] for q in (0, 1)}
    good, bad = _dictionary(chosen[1]), _dictionary(chosen[0])
    seen = _compared(known.where("calibrates").select("label", "text"), "text", good, bad).select("row.label", "advantage").collect()
    y, x = np.array([r[0] for r in seen], float), np.array([r[1] for r in seen], float)
    if len(set(y)) < 2:
        share = totals[1] / (totals[0] + totals[1])
        return QualityModel(b"", b"", 0.0, float(np.log(share / (1 - share))))
    weight = np.where(y == 1, totals[1] / (y == 1).sum(), totals[0] / (y == 0).sum())
    return QualityModel(good, bad, *_logistic(x, y, weight * len(y) / weight.sum()))


def score(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is good.

    Null and empty texts get the score of a text that neither dictionary suits better; a
    null text comes back empty. A column named ``score`` is replaced.
    """
    out = _compared(docs, text, model.good, model.bad)
    logit = model.slope * F.col("advantage") + model.intercept
    return unpacked(out.withColumn("score", 1 / (1 + F.exp(-logit))), docs, text, ["score"])
