"""Positions in a global order, without bringing the rows together in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import fresh_dir


def in_order(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` sorted by ``keys`` across all partitions; written as files, their names keep the order."""
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)


def with_position(rows: DataFrame, *keys: str) -> DataFrame:
    """Adds ``position``, the 1-based place of each row in the order of ``keys``.

    Tasks sort and number one range each. The sizes of the ranges, one row for each, then tell
    how many rows come before it. The sorted rows are written first, so that both steps see
    the same ranges even if a task is repeated.
    """
    path = fresh_dir(rows.sparkSession, "sorted-ranges")
    in_order(rows, *keys).withColumn("_number", F.monotonically_increasing_id()).write.parquet(path)
    ranges = rows.sparkSession.read.parquet(path).withColumn("_range", F.shiftright("_number", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranges.groupBy("_range").agg(F.count("*").alias("_n"), F.min("_number").alias("_first")).select(
        "_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return (ranges.join(shifts, "_range").withColumn("position", F.col("_number") + F.col("_shift"))
            .drop("_range", "_number", "_shift"))
