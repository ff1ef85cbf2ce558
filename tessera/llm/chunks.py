"""Token ids of many texts at once, each distinct stretch of text being encoded only once.

Texts are cut where no token can reach across. Arrow numbers the distinct stretches of a
slice of texts; an encoder sees the new ones, and array operations put the ids of whole
texts together. Stretches follow each other without gaps, so none of the text is copied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

#: Texts are taken together until they hold so many bytes.
SLICE_BYTES = 4 << 20
#: Remembered stretches and their ids may take so many bytes in each Python process, unless an
#: encoder sets another limit.
MEMORY_BYTES = 64 << 20
_ENTRY_BYTES = 150  # what a remembered stretch takes besides its content


class Memory:
    """Ids of the stretches seen lately, as 32-bit integers in bytes.

    Once half of the allowed bytes are taken, a new generation begins. What is still in use
    moves on to it; the rest goes with the generation before.
    """

    def __init__(self, encode: Callable[[list[bytes]], Iterable[bytes]], limit: int | None = None):
        self.encode = encode
        self.limit = limit or MEMORY_BYTES
        self.young: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}
        self.size = 0

    def ids(self, stretches: list[bytes]) -> list[bytes]:
        """Ids of distinct stretches."""
        young, old = self.young, self.old
        missing = [s for s in stretches if s not in young]
        new = [s for s in missing if s not in old]
        found = dict(zip(new, self.encode(new))) if new else {}
        for s in missing:
            young[s] = ids = found[s] if s in found else old[s]
            self.size += len(s) + len(ids) + _ENTRY_BYTES
        out = [young[s] for s in stretches]
        if 2 * self.size > self.limit:
            self.young, self.old, self.size = {}, young, 0
        return out

    def lists(self, stretches: pa.Array) -> pa.Array:
        """The same as a column of lists."""
        return id_lists(self.ids(stretches.to_pylist()))


def id_lists(ids: list[bytes]) -> pa.Array:
    """A column of lists from 32-bit integers in bytes."""
    offsets = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int64)
    return pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def _slice_ids(data: np.ndarray, bounds: np.ndarray, cut: Callable, memory) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the texts in ``data`` and where each text's ids end."""
    begins = cut(data, bounds)
    begins[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts, len(data)).astype(np.int64)
    stretches = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    numbered = stretches.dictionary_encode()
    taken = memory.lists(numbered.dictionary).take(numbered.indices)
    return taken.flatten().to_numpy(), np.asarray(taken.offsets)[np.searchsorted(starts, bounds[1:])]


def encode(texts: pa.Array, cut: Callable[[np.ndarray, np.ndarray], np.ndarray], memory,
           fold: Callable[[np.ndarray], np.ndarray] = lambda data: data) -> pa.Array:
    """A list of 32-bit token ids for every text of a binary column without nulls.

    ``cut`` takes the bytes of several texts and where each begins (and the last ends), and
    marks where stretches begin; the beginning of each text is added here. ``memory`` is a
    ``Memory``, or anything else whose ``lists`` gives the ids of distinct stretches. ``fold``
    makes texts with the same ids more alike, without changing their length.
    """
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    values, ends, total, first = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], 0, 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        if bounds[last] > bounds[first]:
            ids, stops = _slice_ids(fold(data[bounds[first]:bounds[last]]), bounds[first:last + 1] - bounds[first], cut, memory)
        else:
            ids, stops = values[0], np.zeros(last - first, np.int64)
        values.append(ids)
        ends.append(stops + total)
        total, first = total + len(ids), last
    return pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(values)))


def join(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    """The bytes that every list of ids stands for.

    ``tokens`` holds the bytes of every id, then the bytes of every id that comes first in its
    list; ids without bytes do not count as first.
    """
    size = len(tokens) // 2
    ends = ids.offsets.to_numpy()
    values = ids.values.to_numpy()[ends[0]:ends[-1]]
    full = np.diff(np.frombuffer(tokens.buffers()[1], np.int64))[values] > 0
    ends = np.concatenate([[0], np.cumsum(full)])[ends - ends[0]]
    values = values[full]
    first = ends[:-1][np.diff(ends) > 0]
    values[first] += size
    taken = tokens.take(pa.array(values))
    limits = np.frombuffer(taken.buffers()[1], np.int64)[ends]
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(limits), taken.buffers()[2]])


def free() -> None:
    """Give back what the last batch took, so that the workers of a machine don't add up."""
    pa.default_memory_pool().release_unused()
