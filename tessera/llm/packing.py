"""Documents packed into training sequences of a fixed length.

Best fit, longest first: every document goes into the sequence that it fills best, unless
that one already holds a text from the same source or group of duplicates. Sequences are
kept by the room they have left, and for each room by bitmaps of what they hold, so the
search goes from the tightest room upwards and passes over many unsuitable sequences at
once. It ends at the first suitable one or, after the emptiest, with a new sequence.

Documents are dealt to shards of about ``SHARD`` pieces by a hash; each is packed alone.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD = 20_000


class _Bits:
    """A bit for every value that occurs more than once; others need none."""

    def __init__(self, values: list):
        seen, self.bits = set(), {}
        for v in values:
            if v in seen and v not in self.bits:
                self.bits[v] = len(self.bits)
            seen.add(v)

    def __getitem__(self, value) -> int:
        return 1 << self.bits[value] if value is not None and value in self.bits else 0


def best_fit(lengths: list[int], conflicts: list[int], capacity: int) -> list[tuple[int, int]]:
    """(bin, offset) of each item, in the order given; ``conflicts`` are bitmaps, and no two
    items of a bin share a bit."""
    open_ = 0                                              # bit r: some bin has room r left
    rooms: list[dict[int, list[tuple[int, int]]]] = [{} for _ in range(capacity + 1)]
    out, bins = [], 0
    for length, bits in zip(lengths, conflicts):
        fitting = open_ >> length << length
        chosen = None
        while fitting and chosen is None:
            room = (fitting & -fitting).bit_length() - 1
            chosen = next((held for held in rooms[room] if not held & bits), None)
            fitting &= fitting - 1
        if chosen is None:
            room, chosen, (number, used) = capacity, 0, (bins, 0)
            bins += 1
        else:
            group = rooms[room][chosen]
            number, used = group.pop()
            if not group:
                del rooms[room][chosen]
                if not rooms[room]:
                    open_ ^= 1 << room
        out.append((number, used))
        left = room - length
        if left:
            rooms[left].setdefault(chosen | bits, []).append((number, used + length))
            open_ |= 1 << left
    return out


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """Bins of one shard; whatever order its rows arrive in, the result is the same."""
    shard = shard.sort_by([("length", "descending"), ("key", "ascending"), ("piece", "ascending")])
    sources, groups = (shard.column(c).to_pylist() for c in ("source", "cluster"))
    source_bits, group_bits = _Bits(sources), _Bits(groups)
    wide = len(source_bits.bits)
    conflicts = [source_bits[s] | group_bits[g] << wide for s, g in zip(sources, groups)]
    placed = best_fit(shard.column("length").to_pylist(), conflicts, capacity)
    number = shard.column("shard")[0].as_py() << 32 if len(shard) else 0
    return shard.select(["row", "piece", "first", "length"]).append_column(
        "bin_id", pa.array([number + b for b, _ in placed], pa.int64())).append_column(
        "bin_offset", pa.array([o for _, o in placed], pa.int64()))


def pack(docs: DataFrame, length: Column, capacity: int, source: str = "source", cluster: str | None = None,
         id: str = "doc_id") -> DataFrame:
    """Where each document goes: ``(id, piece, first, length, bin_id, bin_offset)``.

    A document longer than ``capacity`` is cut into pieces; all but the last fill a bin
    each. ``first`` is where the piece begins in the document. Two documents with the same
    ``source`` or ``cluster`` never share a bin; nulls conflict with nothing. Documents with
    a null length or one below 1 have nothing to pack and get no row.
    """
    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(F.col(id).alias("row"), F.xxhash64(id, source).alias("key"), length.cast("long").alias("all"),
                       F.xxhash64(source).alias("s"), F.col(source).isNull().alias("s_null"),
                       *([F.xxhash64(cluster).alias("c"), F.col(cluster).isNull().alias("c_null")] if cluster
                         else [F.lit(0).cast("long").alias("c"), F.lit(True).alias("c_null")])).where("`all` > 0")
    pieces = rows.select(
        "row", "key", F.expr("if(s_null, null, s)").alias("source"), F.expr("if(c_null, null, c)").alias("cluster"), "all",
        F.explode(F.expr(f"sequence(0L, (`all` - 1) div {capacity})")).alias("piece"))
    pieces = pieces.withColumn("first", F.col("piece") * capacity).withColumn(
        "length", F.least(F.lit(capacity).cast("long"), F.col("all") - F.col("first"))).drop("all")
    shards = max(1, -(-docs.count() // SHARD))
    pieces = pieces.withColumn("shard", F.pmod(F.xxhash64("key", "piece"), F.lit(shards)))
    out = pieces.groupBy("shard").applyInArrow(
        lambda t: _pack_shard(t, capacity),
        f"row {kind}, piece bigint, first bigint, length bigint, bin_id bigint, bin_offset bigint")
    return out.withColumnRenamed("row", id)
