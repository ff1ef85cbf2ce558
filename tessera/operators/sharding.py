"""Output layout: stable shard numbers and sorted output per shard.

Shards decide how results are laid out in files, never how Spark distributes work:
computation keeps Spark's own hashing, and the shard column is applied at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import md5_shard
from tessera.functions.tokens import INITIAL_LETTERS, initial
from tessera.sources.files import write_sorted_shards


def shard_by_initial(df: DataFrame, col: str = "word", letters: str = INITIAL_LETTERS,
                     n: int = 5) -> DataFrame:
    """Adds ``shard``: the position of the lower-cased first character in ``letters``,
    modulo ``n``; any other first character goes to shard 0."""
    first = initial(col)
    pos = F.when(first.isin(*letters), F.instr(F.lit(letters), first) - 1).otherwise(F.lit(0))
    return df.withColumn("shard", F.pmod(pos, F.lit(n)).cast("int"))


def shard_by_hash(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """Adds ``shard``: MD5 of the 32-bit key modulo ``n`` (stable across runs and
    partitionings)."""
    return df.withColumn("shard", md5_shard(key, n))


def sort_within_shards(df: DataFrame, keys: list[str], shard_col: str = "shard") -> DataFrame:
    """Rows ordered by shard, then ``keys``: range-partitioned so that every task holds
    one sorted run of one shard, and a large shard spans several tasks."""
    return df.repartitionByRange(shard_col, *keys).sortWithinPartitions(shard_col, *keys)


def write_sharded(df: DataFrame, path: str, keys: list[str], line_col: str,
                  shard_col: str = "shard") -> None:
    """One folder per non-empty shard with its lines sorted by ``keys``."""
    write_sorted_shards(df, path, shard_col, keys, line_col)
