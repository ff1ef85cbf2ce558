"""Word counts kept current while text lines arrive.

Each micro-batch counts its own tokens (map-side combined) and stores those partial
counts as folder ``counts/batch_id=<n>``. The count table is the sum over batches;
``compact`` folds the batch folders into one when they become many. No streaming
state is kept, so the vocabulary may grow without bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import text
from tessera.sources.storage import path_exists
from tessera.streaming.common import TEXT_LINE_SCHEMA, read_landing, run


#: After so many batches their counts are folded into the stored table.
FOLD_EVERY = 10


def start(spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = 1,
          continuous: bool = False):
    """Count the tokens of lines arriving in ``landing_dir``."""
    words = text.words(read_landing(spark, landing_dir, TEXT_LINE_SCHEMA, files_per_batch))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (text.count_words(batch).write.mode("overwrite")
         .parquet(f"{state_dir}/counts/batch_id={batch_id}"))
        if (batch_id + 1) % FOLD_EVERY == 0:
            compact(batch.sparkSession, state_dir)

    return run(words, state_dir, write_batch, continuous=continuous)


def _latest_snapshot(spark: SparkSession, state_dir: str) -> int | None:
    root = f"{state_dir}/snapshots"
    if not path_exists(spark, root):
        return None
    ids = [r[0] for r in spark.read.parquet(root).select("upto").distinct().collect()]
    return max(ids) if ids else None


def counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current ``(word, count)`` table: the latest snapshot plus later batches."""
    upto = _latest_snapshot(spark, state_dir)
    batches = spark.read.parquet(f"{state_dir}/counts")
    if upto is None:
        parts = batches.select("word", "count")
    else:
        snap = spark.read.parquet(f"{state_dir}/snapshots").where(F.col("upto") == upto)
        parts = (snap.select("word", "count")
                 .unionByName(batches.where(F.col("batch_id") > upto).select("word", "count")))
    return parts.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))


def compact(spark: SparkSession, state_dir: str) -> int:
    """Fold every batch written so far into a snapshot ``snapshots/upto=<id>``; later
    reads start from it and skip the folded batch folders by partition pruning.
    Returns the last batch id folded in."""
    batches = spark.read.parquet(f"{state_dir}/counts")
    upto = batches.agg(F.max("batch_id")).first()[0]
    folded = counts(spark, state_dir).where(F.lit(True))
    folded.write.mode("overwrite").parquet(f"{state_dir}/snapshots/upto={upto}")
    return int(upto)
