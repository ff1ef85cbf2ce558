"""Copies of a text found by sorting the corpus by content.

Normalised texts are range-partitioned by sampled splitters and sorted on disk, so equal
texts end up next to each other and are recognised by comparing neighbours in full. A text
held by more than one row in ``HOT_SHARE`` would overload the task its range belongs to;
there can be at most ``HOT_SHARE`` such texts, so they are summed up beforehand and their
rows spread over the ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOT_SHARE = 1000
#: Ranges are divided by so many characters of the content, then by its digest.
HEAD_CHARS = 32


def mark_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are equal when they are the same after deleting the space and the control
    characters 9 to 13; null counts as empty. Of equal texts the one with the most code
    points stays, then the one with the smallest id (null last). ``text_sha256`` is the
    digest of the normalised text. If rows share the id that stays, the first of them is
    kept; equal rows are told apart only by their place in the sort.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    content = F.regexp_replace(whole, r"[\x20\x09-\x0D]+", "")
    rows = docs.select(F.col(id).alias("id"), F.length(whole).alias("n_chars"), content.alias("content"))
    rows = rows.withColumn("digest", F.coalesce(F.sha2("content", 256), F.lit("")))

    sums = (rows.groupBy("digest", "n_chars").agg(F.count("*").alias("n"), F.min("id").alias("id"))
            .groupBy("digest").agg(F.sum("n").alias("hot_size"), F.max_by("id", "n_chars").alias("hot_keep")))
    total = docs.agg(F.count("*").alias("rows"))
    hot = (sums.where("hot_size > 1").join(F.broadcast(total), F.col("hot_size") * HOT_SHARE > F.col("rows"))
           .drop("rows"))

    rows = rows.join(F.broadcast(hot), "digest", "left")
    rows = rows.withColumn("spread", F.when(F.col("hot_size").isNotNull(), F.xxhash64("id")).otherwise(F.lit(0)))
    # Splitters are sampled to the driver, so they consist of the beginning and the digest.
    rows = rows.withColumn("head", F.substring("content", 1, HEAD_CHARS))
    equal = Window.partitionBy("head", "digest", "content", "spread")
    best = equal.orderBy(F.desc("n_chars"), F.asc_nulls_last("id"))
    rows = (rows.repartitionByRange("head", "digest", "spread")
            .withColumn("place", F.row_number().over(best))
            .withColumn("first_id", F.first("id").over(best))
            .withColumn("equals", F.count("*").over(equal)))
    is_hot = F.col("hot_size").isNotNull()
    keep = F.when(is_hot, F.col("hot_keep")).otherwise(F.col("first_id"))
    return rows.select(
        F.col("id").alias(id), keep.alias("keep_id"),
        F.when(is_hot, F.col("hot_size")).otherwise(F.col("equals")).alias("group_size"),
        ((F.col("place") == 1) & F.col("id").eqNullSafe(keep)).alias("kept"),
        F.col("digest").alias("text_sha256"))
