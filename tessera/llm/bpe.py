"""Byte-level BPE from a rank file: texts to token ids and back.

The bytes of a piece of text become the characters 0 to 255 (Latin-1), so that an
automaton over the vocabulary finds the longest tokens. A sequence of tokens
is what merging by rank would give exactly when each two neighbours are what merging gives
for their joined bytes. That answer is remembered per pair; where the longest token does
not go with the one before it, the search steps back to a shorter one. No position is tried
again after it has led nowhere, so the time is linear in the length of the piece.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import chunks
from tessera.llm.merges import Merges
from tessera.llm.words import text_bytes

# White space as Unicode defines it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Pieces that are encoded separately; the split pattern that goes with the rank files.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + SPACE + r"\p{L}\p{N}]+|["
          + SPACE + r"]+(?![^" + SPACE + r"])|[" + SPACE + r"]+")
#: So many pieces and pairs are remembered by each Python process; later ones are worked out
#: anew each time.
MEMORY = 200_000
# First bytes of the white space that isn't ASCII.
_MAYBE_SPACE = np.zeros(256, dtype=bool)
_MAYBE_SPACE[[9, 10, 11, 12, 13, 32, 0xC2, 0xE1, 0xE2, 0xE3]] = True


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Vocabulary from lines of a base64 token and its rank."""
    pairs = (line.split() for line in lines.split(b"\n"))
    return {base64.b64decode(p[0]): int(p[1]) for p in pairs if p}


class Encoder:
    """Encodes one text after the other, remembering frequent words."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.pairs: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.find_pieces = regex.compile(PIECES).findall
        self.memory = chunks.Memory(lambda new: [self.encode(s.decode()) for s in new])
        self.automaton = ahocorasick.Automaton()
        # The others only stand for a whole piece.
        self.merges = Merges({token.decode("latin-1"): -rank for token, rank in ranks.items()})
        for token in self.merges.halves:
            self.automaton.add_word(token, ranks[token.encode("latin-1")])
        # The longest token that each beginning of a token begins with, and the next shorter
        # token that each token begins with.
        self.within: dict[str, int] = {}
        self.shorter: dict[int, int | None] = {}
        for text in sorted(self.automaton.keys()):
            best = None
            for end in range(1, len(text) + 1):
                if end == len(text):
                    self.shorter[self.automaton.get(text)] = best
                best = self.automaton.get(text[:end], best)
                self.within[text[:end]] = best

    def _go_together(self, a: int, b: int) -> bool:
        found = self.merges.go_together(self.tokens[a].decode("latin-1"), self.tokens[b].decode("latin-1"))
        if len(self.pairs) < MEMORY:
            self.pairs[a, b] = found
        return found

    def encode_piece(self, piece: str) -> list[int]:
        data = piece.encode()
        if data in self.ranks:
            return [self.ranks[data]]
        text = data.decode("latin-1")
        prefix, within, shorter, pairs = self.automaton.longest_prefix, self.within, self.shorter, self.pairs
        ids: list[int] = []
        dead: set[int] = set()
        at, last = 0, None
        token = within[text[:prefix(text)]]
        while True:
            size = len(self.tokens[token]) if token is not None else 0
            if token is None:              # nothing goes on from here: take back the last token
                dead.add(at)
                back = ids.pop()
                at -= len(self.tokens[back])
                last, token = ids[-1] if ids else None, shorter[back]
            elif at + size in dead or (last is not None and not (
                    pairs[last, token] if (last, token) in pairs else self._go_together(last, token))):
                token = shorter[token]
            else:
                ids.append(token)
                at, last = at + size, token
                if at == len(text):
                    return ids
                rest = text[at:at + self.longest]
                token = within[rest[:prefix(rest)]]

    def encode(self, text: str) -> bytes:
        """Token ids of a stretch of text as 32-bit integers."""
        out = []
        for piece in self.find_pieces(text):
            ids = self.pieces.get(piece)
            if ids is None:
                ids = array("i", self.encode_piece(piece)).tobytes()
                if len(self.pieces) < MEMORY:
                    self.pieces[piece] = ids
            out.append(ids)
        return b"".join(out)


def _begins(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Spaces before other text, which always begin a piece of their own."""
    out = data == 32
    out[:-1] &= ~_MAYBE_SPACE[data[1:]]
    out[bounds[1:][bounds[1:] > 0] - 1] = False      # nothing follows
    return out


_encoders: dict[int, Encoder] = {}


def _encoder(ranks) -> Encoder:
    """The encoder for a broadcast rank file, built once in each Python process."""
    key = hash(ranks.value)
    if key not in _encoders:
        _encoders[key] = Encoder(parse_ranks(ranks.value))
    return _encoders[key]


_tokens: dict[int, pa.Array] = {}


def _token_bytes(ranks) -> pa.Array:
    """The bytes of every id, twice: the first token of a text is like any other."""
    key = hash(ranks.value)
    if key not in _tokens:
        of = {rank: token for token, rank in parse_ranks(ranks.value).items()}
        _tokens[key] = pa.array([of.get(i, b"") for i in range(max(of) + 1)] * 2, pa.large_binary())
    return _tokens[key]


def _encoded(batches: Iterator[pa.RecordBatch], ranks, decode: bool) -> Iterator[pa.RecordBatch]:
    encoder, tokens = _encoder(ranks), _token_bytes(ranks) if decode else None
    for batch in batches:
        ids = chunks.encode(batch.column("text"), _begins, encoder.memory)
        more = {"decoded": chunks.join(ids, tokens).cast(pa.binary())} if decode else {}
        yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "token_ids": ids} | more)
        chunks.free()


def _decoded(batches: Iterator[pa.RecordBatch], ranks) -> Iterator[pa.RecordBatch]:
    tokens = _token_bytes(ranks)
    for batch in batches:
        texts = chunks.join(batch.column("ids"), tokens).cast(pa.binary())
        yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "decoded": texts})
        chunks.free()


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", decode: bool = False) -> DataFrame:
    """``docs`` with ``token_ids`` in place of ``text``: the byte-level BPE of the whole text.

    ``ranks`` is the content of a rank file. No special tokens are recognised or added.
    Null and empty texts have no tokens. ``decode`` adds ``decoded``, the bytes that the ids
    give back, without sending them to a second task. Columns with the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    new = {"token_ids": "array<int>"} | ({"decoded": "binary"} if decode else {})
    others = [f"`{c}`" for c in docs.columns if c not in (text, *new)]
    rows = docs.select(F.struct(*others or [F.lit(0).alias("none")]).alias("row"), text_bytes(text).alias("text"))
    kinds = ", ".join(f"{c} {k}" for c, k in ({"row": rows.schema["row"].dataType.simpleString()} | new).items())
    return rows.mapInArrow(lambda x: _encoded(x, shared, decode), kinds).select("row.*", *new).select(*others, *new)


def decode_ids(docs: DataFrame, ranks: bytes, ids: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded``, the bytes that the token ids stand for; null has none."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = docs.select(F.struct(*(c for c in docs.columns if c != "decoded")).alias("row"),
                       F.coalesce(F.col(ids).cast("array<int>"), F.array().cast("array<int>")).alias("ids"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(lambda x: _decoded(x, shared), f"row {kind}, decoded binary").select("row.*", "decoded")
