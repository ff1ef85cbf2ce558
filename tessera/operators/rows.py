"""Row multiplicity helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies emitted by one task for one input row before the work is split across tasks.
CHUNK = 1 << 16


def replicate(df: DataFrame, n_col: str, chunk: int = CHUNK) -> DataFrame:
    """Each row repeated ``n_col`` times (zero or less: dropped); ``n_col`` is removed.

    Every row is first cut into chunks of at most ``chunk`` copies and the chunk rows
    are spread round-robin over the cluster before they expand, so a group of copies
    holding a third of a table is emitted by many tasks, not one. The extra shuffle
    moves one small row per chunk, not the copies.
    """
    n = F.col(n_col).cast("bigint")
    n_chunks = F.ceil(n / F.lit(chunk)).cast("int")
    parts = df.sparkSession.sparkContext.defaultParallelism
    return (df.where(n > 0)
            .withColumn("_c", F.explode(F.sequence(F.lit(0), n_chunks - 1)))
            .repartition(parts)
            .withColumn("_len", F.least(F.lit(chunk).cast("bigint"), n - F.col("_c") * F.lit(chunk)).cast("int"))
            .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_len"))))
            .drop("_c", "_len", "_i", n_col))
