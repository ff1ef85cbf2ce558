"""Stable shard numbers that do not depend on Spark's partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_shard(key: Column | str, n: int) -> Column:
    """Shard of a 32-bit integer key: MD5 of its 4 big-endian two's-complement bytes, read
    as an unsigned 128-bit number, modulo ``n``.

    The 128-bit digest is folded 32 bits at a time, keeping the running remainder below
    ``n`` so every intermediate value fits in a 64-bit long.
    """
    col = F.col(key) if isinstance(key, str) else key
    four_bytes = F.unhex(F.substring(F.lpad(F.hex(col.cast("bigint")), 16, "0"), 9, 8))
    digest = F.md5(four_bytes)
    acc = F.lit(0).cast("bigint")
    for i in range(4):
        word = F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint")
        acc = F.pmod(acc * F.lit(1 << 32) + word, F.lit(n).cast("bigint"))
    return F.when(col.isNotNull(), acc.cast("int"))
