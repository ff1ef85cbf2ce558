"""Token ids in files from which single documents can be read.

A file is a sequence of independent zstandard frames, one for each document, that hold its
token ids as little-endian unsigned 32-bit integers. Two skippable frames follow: the
document ids, and the seek table of the public zstandard seekable format with the sizes and
a checksum (low half of XXH64) of every frame. Any zstandard tool can decompress a file as a
whole; a reader that wants some documents takes the two tables from its end and decompresses
only their frames.

Spark's own writers put the files in place, so they can lie on any storage and a task that
is repeated leaves nothing behind.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import chunks
from tessera.llm.words import text_bytes, word_borders

# Numbers that the zstandard formats fix.
_IDS_MAGIC, _TABLE_MAGIC, _END_MAGIC, _CHECKSUMS = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80
_END = struct.pack("<I", _END_MAGIC)
#: A file is closed once its frames hold so many bytes.
FILE_BYTES = 64 << 20
NO_ID = -(1 << 63)


# Latin letters that stay letters, and single ones, in lower case and in any normal form.
_LETTERS = "^[a-z\u00df-\u00f6\u00f8-\u012f\u0131-\u024f]+$"
_LETTER, _STOP = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP[list(b".,;:!?")] = True


def _lower(data: np.ndarray) -> np.ndarray:
    """A to Z in lower case, except before characters that may join the letter."""
    if b"<|" in memoryview(data).tobytes():      # might become a special token
        return data
    capital = (data >= 65) & (data <= 90)
    capital[:-1] &= data[1:] < 128
    capital[-1:] = False
    return data + (capital * np.uint8(32))


def _word_cuts(data: np.ndarray, _) -> np.ndarray:
    """Where words, the white space between them and the stops after them begin."""
    out = word_borders(data)
    out[1:-1] |= _LETTER[data[:-2]] & _STOP[data[1:-1]] & out[2:]
    return out


class WordEncoder:
    """Token ids by the tokenizers library, which sees each word of a slice of texts only once.

    For vocabularies that lower-case the text, split it at white space and drop that, so that
    the ids of a text are those of its words. Where tokens at the end of a word are marked, words of
    letters alone are encoded as one text and told apart by these marks.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.memory = chunks.Memory(self._ids)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        if suffix := json.loads(definition)["model"].get("end_of_word_suffix"):
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _ids(self, parts: list[bytes]) -> Iterator[bytes]:
        for found in self.tokenizer.encode_batch_fast([p.decode() for p in parts], add_special_tokens=False):
            yield np.array(found.ids, "<u4").tobytes()

    def lists(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words, stops and stretches of white space."""
        texts = words.cast(pa.large_string())
        plain = pc.match_substring_regex(texts, _LETTERS)
        together = " ".join(texts.filter(plain).to_pylist())
        ids = np.array(self.tokenizer.encode_batch_fast([together], add_special_tokens=False)[0].ids, np.int32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        plain = plain.to_numpy(zero_copy_only=False)
        if len(ends) != plain.sum():             # no such marks
            return self.memory.lists(words)
        first = pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int64)), pa.array(ids))
        rest = self.memory.lists(words.filter(pa.array(~plain)))
        places = np.where(plain, np.cumsum(plain) - 1, len(ends) + np.cumsum(~plain) - 1)
        return pa.concat_arrays([first, rest]).take(pa.array(places))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        ids = chunks.encode(texts, _word_cuts, self, _lower)
        ends, values = ids.offsets.to_numpy(), ids.values.to_numpy()
        for a, b in zip(ends, ends[1:]):
            yield values[a:b].tobytes()


_encoders: dict[int, WordEncoder] = {}


def _encoder(definition) -> WordEncoder:
    """The encoder for a broadcast definition, built once in each Python process."""
    key = hash(definition.value)
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition.value)
    return _encoders[key]


def _file(ids: list[int], frames: list[bytes], entries: list[tuple[int, int, int]]) -> bytes:
    """All of a file but its last four bytes."""
    names = np.array(ids, "<i8").tobytes()
    table = np.array(entries, "<u4").tobytes() + struct.pack("<IB", len(entries), _CHECKSUMS)
    return b"".join([*frames, struct.pack("<II", _IDS_MAGIC, len(names)), names,
                     struct.pack("<II", _TABLE_MAGIC, len(table) + 4), table])


def _packed(batches: Iterator[pa.RecordBatch], definition, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(definition)
    compressor, end = zstandard.ZstdCompressor(level=1), struct.pack("<I", end_id)
    ids: list[int] = []
    frames: list[bytes] = []
    entries: list[tuple[int, int, int]] = []
    size = 0

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([_file(ids, frames, entries)], pa.binary())], ["file"])

    for batch in batches:
        for name, tokens in zip(batch.column("id").to_pylist(), encoder.encode(batch.column("text"))):
            tokens += end
            frame = compressor.compress(tokens)
            ids.append(NO_ID if name is None else name)
            frames.append(frame)
            entries.append((len(frame), len(tokens), xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF))
            size += len(frame)
            if size >= FILE_BYTES:
                yield done()
                ids, frames, entries, size = [], [], [], 0
    if ids:
        yield done()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, id: str = "doc_id", text: str = "text") -> None:
    """Write the token ids of every whole text below ``path``, which must not exist yet.

    Documents are in ascending order of their integer id (null first), over all files in the
    order of their names; rows with the same id stay side by side. ``tokenizer`` is the
    definition (JSON) of a vocabulary that drops white space. ``end_id`` is added to every
    document; a null or empty text has no other id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    rows = docs.select(F.col(id).cast("long").alias("id"), text_bytes(text).alias("text"))
    files = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
        lambda x: _packed(x, shared, end_id), "file binary")
    # One row is one file; the "line separator" after it is the format's last four bytes.
    (files.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1)
     .option("encoding", "ISO-8859-1").option("lineSep", _END.decode("latin-1")).text(path))


def read_documents(file: bytes | memoryview, wanted: Iterable[int] | None = None) -> Iterator[tuple[int | None, np.ndarray]]:
    """(id, token ids) of the ``wanted`` documents of a file, or of all; only their frames
    are decompressed. Raises ValueError if a frame does not match its checksum."""
    file = memoryview(file)
    n, flags, magic = struct.unpack("<IBI", file[-9:])
    if magic != _END_MAGIC or flags != _CHECKSUMS:
        raise ValueError("not a token file")
    table = np.frombuffer(file[-9 - 12 * n:-9], "<u4").reshape(n, 3)
    names = np.frombuffer(file[-17 - 20 * n:-17 - 12 * n], "<i8")
    starts = np.concatenate([[0], np.cumsum(table[:, 0], dtype=np.int64)])
    rows = range(n) if wanted is None else np.flatnonzero(np.isin(names, np.fromiter(wanted, np.int64)))
    reader = zstandard.ZstdDecompressor()
    for i in rows:
        tokens = reader.decompress(file[starts[i]:starts[i + 1]], max_output_size=int(table[i, 1]))
        if xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF != table[i, 2]:
            raise ValueError(f"checksum of document {names[i]} does not match")
        yield None if names[i] == NO_ID else int(names[i]), np.frombuffer(tokens, "<u4")


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            ids, sizes, sums = [], [], []
            for name, tokens in read_documents(content.as_buffer()):
                ids.append(name)
                sizes.append(len(tokens))
                sums.append(zlib.crc32(tokens))
            before = np.cumsum([0, *sizes])[:-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(ids), pa.string()), pa.array(ids, pa.int64()), pa.array(before, pa.int64()),
                 pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())], ["path", "id", "before", "n_tokens", "ids_crc32"])


def list_documents(spark: SparkSession, path: str, id: str = "doc_id") -> DataFrame:
    """``(id, start, n_tokens, ids_crc32)`` of every document below ``path``, from the files.

    ``start`` counts the token ids of all documents before it.
    """
    rows = (spark.read.format("binaryFile").load(path).select("path", "content")
            .mapInArrow(_listed, "path string, id bigint, before bigint, n_tokens bigint, ids_crc32 bigint"))
    # One row for each file. Files that one task wrote have names in the order of their documents.
    files = rows.groupBy("path").agg(F.sum("n_tokens").alias("n"), F.min("id").alias("first"))
    earlier = Window.orderBy("first", "path").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("path", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return rows.join(files, "path").select(F.col("id").alias(id), (F.col("offset") + F.col("before")).alias("start"),
                                           "n_tokens", "ids_crc32")
