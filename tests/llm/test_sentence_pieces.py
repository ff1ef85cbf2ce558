"""SentencePiece ids and texts against the public library."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece

from tessera.llm import chunks, sentence_pieces

LETTERS = " " * 8 + "▁aetheionr.,'0\n\té中文あ😀\x00ßſ́ﬁ　​"


@pytest.fixture(scope="module")
def content():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def library(content):
    return sentencepiece.SentencePieceProcessor(model_proto=content)


def texts():
    """Made-up texts: runs of spaces, rare characters, a long word, repeated and empty ones."""
    rng = random.Random(5)
    odd = [" " * n + w for n in range(40) for w in ("", "x", "the", "\n")]
    return [*odd, "", "", "the house", "the house", "ab" * 20_000, "<s></s><0x41>",
            *("".join(rng.choices(LETTERS, k=rng.randint(0, 60))) for _ in range(2000))]


def test_ids_and_texts_equal_the_library(spark, content, library):
    rows = [(i, t, i % 3) for i, t in enumerate(texts())] + [(-1, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, decoded int").repartition(3)
    encoded = sentence_pieces.encode_texts(docs, content)
    assert encoded.columns == ["doc_id", "decoded", "token_ids"]
    got = {r.doc_id: (r.token_ids, r.decoded) for r in sentence_pieces.decode_ids(encoded, content).collect()}
    want = {i: (ids := library.encode(t or ""), library.decode(ids)) for i, t, _ in rows}
    assert got == want
    both = sentence_pieces.encode_texts(docs, content, decode=True)
    assert {r.doc_id: (r.token_ids, r.decoded) for r in both.collect()} == want
    assert sentence_pieces.encode_texts(docs.limit(0), content).count() == 0
    assert sentence_pieces.encode_texts(docs.where("doc_id = -1").select("text"), content).collect() == [([],)]


def test_any_ids_decode_like_the_library(spark, content, library):
    rng = random.Random(6)
    ids = [[rng.randrange(rng.choice((262, 32_000))) for _ in range(rng.randint(0, 9))] for _ in range(3000)]
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(ids)] + [(-1, None)], "n int, token_ids array<int>")
    got = {r.n: r.decoded for r in sentence_pieces.decode_ids(docs, content).collect()}
    assert got == {-1: ""} | {i: library.decode(x) for i, x in enumerate(ids)}


def test_forgotten_stretches_are_encoded_again(monkeypatch, content, library):
    monkeypatch.setattr(chunks, "MEMORY_BYTES", 2000)
    monkeypatch.setattr(chunks, "SLICE_BYTES", 100)
    model, rows = sentence_pieces.Model(content), [t for t in texts()[160:400] if "▁" not in t]
    ids = chunks.encode(pa.array([(" " + t).encode() if t else b"" for t in rows], pa.binary()), model.begins, model.memory)
    assert ids.to_pylist() == library.encode(rows)
