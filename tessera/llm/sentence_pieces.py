"""SentencePiece BPE models: texts to token ids and back.

Every prefix of a text has exactly one last token in its encoding. A table of these is
filled from left to right: an automaton lists the tokens that end at a position, and the one
is right that goes with the last token of the prefix before it. Two tokens go together when
merging their joined characters gives the two again; the answers are remembered. The ids of
the whole text are read from the table backwards. The time is linear in the length.

A merge only ever makes a piece of the vocabulary, so texts are cut between bytes that are
neighbours in no piece, which for these vocabularies includes all beginnings of words.
"""

from __future__ import annotations

import codecs
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm import chunks
from tessera.llm.merges import Merges

SPACE = "▁"  # stands for a space in pieces
PAIRS = 200_000   # so many pairs of tokens are remembered by each Python process


class Model:
    """The pieces of a model with their merge scores. A space stands for itself here."""

    def __init__(self, content: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=content)
        size = library.vocab_size()
        special = [i for i in range(size) if library.is_control(i) or library.is_unknown(i)]
        self.unknown = library.unk_id()
        self.of_byte = {int(library.id_to_piece(i)[1:-1], 16): i for i in range(size) if library.is_byte(i)}
        others = set(range(size)) - set(special) - set(self.of_byte.values())
        self.ids = {library.id_to_piece(i).replace(SPACE, " "): i for i in sorted(others)}
        self.merges = Merges({piece: library.get_score(i) for piece, i in self.ids.items()})
        self.automaton = ahocorasick.Automaton()
        self.neighbours = np.zeros((256, 256), dtype=bool)
        for piece in self.ids:
            if piece in self.merges.halves:
                # Last comes what is known of the pieces before it: whether the two go together.
                self.automaton.add_word(piece, (len(piece), piece, self.ids[piece], {}))
            codes = np.frombuffer(piece.encode(), np.uint8)
            self.neighbours[codes[:-1], codes[1:]] = True
        self.automaton.make_automaton()
        self.remembered = 0
        self.memory = chunks.Memory(lambda new: [self.encode(s.decode()) for s in new])

    def encode(self, text: str) -> bytes:
        """Ids of a stretch of text as 32-bit integers."""
        last: list[tuple | None] = [None] * len(text)     # None: a character that no piece holds
        done = -1
        for end, token in self.automaton.iter(text):
            if end == done:
                continue
            size, piece, _, after = token
            if end >= size and (before := last[end - size]) is not None:
                fits = after.get(before[1])
                if fits is None:
                    fits = self.merges.go_together(before[1], piece)
                    if self.remembered < PAIRS:
                        after[before[1]] = fits
                        self.remembered += 1
                if not fits:
                    continue
            last[end] = token
            done = end
        ids, at = [], len(text) - 1
        while at >= 0:
            token = last[at]
            if token is None:
                ids.extend(self._bytes(text[at])[::-1])
                at -= 1
            else:
                ids.append(token[2])
                at -= token[0]
        return array("i", ids[::-1]).tobytes()

    def _bytes(self, character: str) -> list[int]:
        return [self.of_byte[b] for b in character.encode()] if self.of_byte else [self.unknown]

    def begins(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where no piece reaches across from the byte before."""
        out = np.ones(len(data), dtype=bool)
        out[1:] = ~self.neighbours[data[:-1], data[1:]] & ((data[1:] & 0xC0) != 0x80)
        return out


def _token_texts(content: bytes) -> pa.Array:
    """The bytes of every id, then of every id at the beginning of a text, where a space is left out."""
    library = sentencepiece.SentencePieceProcessor(model_proto=content)
    texts = []
    for i in range(library.vocab_size()):
        piece = library.id_to_piece(i)
        if library.is_byte(i):
            texts.append(bytes([int(piece[1:-1], 16)]))
        elif library.is_unknown(i):
            texts.append(library.decode([i]).encode())
        else:
            texts.append(b"" if library.is_control(i) else piece.replace(SPACE, " ").encode())
    special = [library.is_byte(i) or library.is_unknown(i) for i in range(len(texts))]
    return pa.array(texts + [t if s else t.removeprefix(b" ") for t, s in zip(texts, special)], pa.large_binary())


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "\ufffd", error.start + 1


codecs.register_error("each-byte", _each_byte)
_made: dict[tuple, object] = {}


def _once(make, content):
    """What ``make`` builds from a broadcast model, built once in each Python process."""
    key = make.__name__, hash(content.value)
    if key not in _made:
        _made[key] = make(content.value)
    return _made[key]


def _texts(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    texts = chunks.join(ids, tokens)
    try:
        return texts.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:      # bytes that are not UTF-8
        return pa.array([t.decode(errors="each-byte") for t in texts.to_pylist()], pa.string())


def _encoded(batches: Iterator[pa.RecordBatch], content, decode: bool) -> Iterator[pa.RecordBatch]:
    model, tokens = _once(Model, content), _once(_token_texts, content) if decode else None
    for batch in batches:
        ids = chunks.encode(batch.column("text"), model.begins, model.memory)
        more = {"decoded": _texts(ids, tokens)} if decode else {}
        yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "token_ids": ids} | more)
        chunks.free()


def _decoded(batches: Iterator[pa.RecordBatch], content) -> Iterator[pa.RecordBatch]:
    tokens = _once(_token_texts, content)
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "decoded": _texts(batch.column("ids"), tokens)})
        chunks.free()


def _spaced(text: str) -> Column:
    """Text as the models take it: a space in front, and the sign for a space is a space."""
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return F.when(value != "", F.concat(F.lit(" "), F.replace(value, F.lit(SPACE), F.lit(" ")))).otherwise("")


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", decode: bool = False) -> DataFrame:
    """``docs`` with ``token_ids`` in place of ``text``: its ids, without begin or end ids.

    ``model`` is the content of a BPE model file that leaves texts as they are but for a space
    put in front. Characters that no piece holds become bytes, or the unknown id in models
    without bytes. Null and empty texts have no tokens. ``decode`` adds ``decoded``, the text that
    the ids give back, without sending them to a second task. Columns with the new names are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    new = {"token_ids": "array<int>"} | ({"decoded": "string"} if decode else {})
    others = [f"`{c}`" for c in docs.columns if c not in (text, *new)]
    rows = docs.select(F.struct(*others or [F.lit(0).alias("none")]).alias("row"), _spaced(text).cast("binary").alias("text"))
    kinds = ", ".join(f"{c} {k}" for c, k in ({"row": rows.schema["row"].dataType.simpleString()} | new).items())
    return rows.mapInArrow(lambda x: _encoded(x, shared, decode), kinds).select("row.*", *new).select(*others, *new)


def decode_ids(docs: DataFrame, model: bytes, ids: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded``, the text that the token ids stand for; null has none.

    Bytes that are not UTF-8 become U+FFFD each. A column that is already named ``decoded``
    is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "decoded")).alias("row"),
                       F.coalesce(F.col(ids).cast("array<int>"), F.array().cast("array<int>")).alias("ids"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(lambda x: _decoded(x, shared), f"row {kind}, decoded string").select("row.*", "decoded")
