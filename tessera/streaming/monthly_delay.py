"""Monthly arrival-delay means per (year, airline, month), kept current while flight
reports arrive, however late.

The per-month count and delay sum live in the streaming state store (checkpointed),
with no watermark: a report may come years after its month and still counts. The
state holds one entry per (year, airline, month), a domain bounded by the calendar
and the airline list, not by the data. In update mode every micro-batch emits the
months it changed; they replace their rows in the stored monthly table, whose new
state is written as version ``v=<batch id>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import monthly
from tessera.sources.storage import path_exists
from tessera.streaming.common import REPORT_SCHEMA, read_landing, run

KEYS = ["year", "airline_id", "month"]


def _versions(spark, root):
    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def start(spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = 1,
          continuous: bool = False):
    """Maintain the monthly table from reports arriving in ``landing_dir``."""
    reports = read_landing(spark, landing_dir, REPORT_SCHEMA, files_per_batch)
    sums = (monthly.delay_rows(reports, None).groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("n_flights"), F.sum("arr_delay_minutes").alias("sum_delay")))
    table = f"{state_dir}/monthly"

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        older = [v for v in _versions(spark, table) if v < batch_id]
        new = changed.select(*KEYS, "n_flights", "sum_delay")
        if older:
            prev = spark.read.parquet(f"{table}/v={older[-1]}")
            new = prev.join(new.select(*KEYS), KEYS, "left_anti").unionByName(new)
        new.write.mode("overwrite").parquet(f"{table}/v={batch_id}")

    return run(sums, state_dir, write_batch, output_mode="update", continuous=continuous)


def current(spark: SparkSession, state_dir: str) -> DataFrame:
    """``(year, airline_id, month, n_flights, avg_delay)`` from the latest version."""
    table = f"{state_dir}/monthly"
    v = _versions(spark, table)[-1]
    df = spark.read.parquet(f"{table}/v={v}")
    return df.select(*KEYS, F.col("n_flights").cast("bigint").alias("n_flights"),
                     F.ceil(F.col("sum_delay") / F.col("n_flights")).cast("int").alias("avg_delay"))
