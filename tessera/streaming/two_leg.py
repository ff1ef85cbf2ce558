"""ORD -> X -> JFK trip delay totals kept current while flight reports arrive.

A late report must pair with legs that arrived before or after it, so the job keeps
every leg seen so far, reduced to minute buckets per (flight_date, hub, side): the
state is bounded by days x airports x clock minutes, not by the number of reports.
Each micro-batch

1. turns its reports into buckets (the delta),
2. reads the stored buckets of earlier batches for the hub-days the delta touches
   (the state is partitioned by flight month, so only those months are read),
3. runs the minute sweep over old and new buckets together and keeps only the trips
   that involve at least one new leg, and
4. stores the delta buckets and the batch's trip totals under its batch id.

Replaying a batch reads only buckets of earlier batches and overwrites its own
output, so the totals stay exact across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.connections import buckets, side_conditions
from tessera.operators.legs import flight_legs, in_period
from tessera.sources.storage import path_exists
from tessera.streaming.common import REPORT_SCHEMA, read_landing, run

_A, _B = 1, 0


def _delta_buckets(reports: DataFrame, origin: str, dest: str) -> DataFrame:
    legs = flight_legs(reports).transform(in_period)
    first, second = side_conditions(origin, dest)
    return buckets(legs, first, second)


def _new_trips(old: DataFrame, new: DataFrame) -> DataFrame:
    rows = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    w = (Window.partitionBy("flight_date", "hub").orderBy("t", "side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = F.col("side") == _A

    def running(cond, col):
        return F.sum(F.when(first & cond, F.col(col)).otherwise(F.lit(0))).over(w)

    rows = (rows.withColumn("ao", running(~F.col("is_new"), "cnt"))
            .withColumn("an", running(F.col("is_new"), "cnt"))
            .withColumn("so", running(~F.col("is_new"), "dsum").cast("double"))
            .withColumn("sn", running(F.col("is_new"), "dsum").cast("double")))
    seconds = rows.where(~first)
    cnt_a = F.when(F.col("is_new"), F.col("ao") + F.col("an")).otherwise(F.col("an"))
    sum_a = F.when(F.col("is_new"), F.col("so") + F.col("sn")).otherwise(F.col("sn"))
    return seconds.agg(F.sum(F.col("cnt") * cnt_a).alias("n_trips"),
                       F.sum(F.col("cnt") * sum_a + F.col("dsum") * cnt_a).alias("sum_delay"))


def start(spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = 1,
          origin: str = "ORD", dest: str = "JFK", continuous: bool = False):
    """Maintain the trip totals from reports arriving in ``landing_dir``."""
    reports = read_landing(spark, landing_dir, REPORT_SCHEMA, files_per_batch)
    buckets_dir = f"{state_dir}/buckets"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        delta = (_delta_buckets(batch, origin, dest)
                 .withColumn("flight_month", F.date_format("flight_date", "yyyy-MM"))
                 .withColumn("batch_id", F.lit(batch_id))
                 .cache())
        try:
            # Months this batch touches: at most the calendar months of its reports.
            months = [r[0] for r in delta.select("flight_month").distinct().collect()]
            if not months:      # no matching leg, so no state to compare with or to add to
                return
            if path_exists(spark, buckets_dir):
                touched = delta.select("flight_date", "hub").distinct()
                old = (spark.read.parquet(buckets_dir)
                       .where(F.col("flight_month").isin(months) & (F.col("batch_id") < batch_id))
                       .join(touched, ["flight_date", "hub"], "left_semi"))
            else:
                old = delta.where(F.lit(False))
            cols = ["flight_date", "hub", "t", "side", "cnt", "dsum"]
            totals = _new_trips(old.select(*cols), delta.select(*cols))
            totals.write.mode("overwrite").parquet(f"{state_dir}/totals/batch_id={batch_id}")
            # One file per touched month: a month's buckets are bounded by days x
            # airports x clock minutes, so clustering by month never builds a hot task.
            (delta.repartition("flight_month")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("flight_month", "batch_id").parquet(buckets_dir))
        finally:
            delta.unpersist()

    return run(reports, state_dir, write_batch, continuous=continuous)


def totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row: ``sum_delay`` and ``n_trips`` over everything processed so far."""
    path = f"{state_dir}/totals"
    schema = "n_trips bigint, sum_delay double"
    t = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return t.agg(F.coalesce(F.sum("sum_delay"), F.lit(0.0)).alias("sum_delay"),
                 F.coalesce(F.sum("n_trips"), F.lit(0)).cast("bigint").alias("n_trips"))
