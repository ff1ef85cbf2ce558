"""Shared plumbing of the incremental jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.sources.schemas import FLIGHT_SCHEMA

TEXT_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("value", T.StringType(), True),
])

REPORT_SCHEMA = T.StructType([*FLIGHT_SCHEMA.fields,
                              T.StructField("received_at", T.TimestampType(), True)])


def read_landing(spark: SparkSession, landing_dir: str, schema: T.StructType,
                 files_per_batch: int = 1) -> DataFrame:
    """New Parquet files of ``landing_dir`` as a stream, oldest first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def run(stream: DataFrame, state_dir: str, write_batch, output_mode: str = "append",
        continuous: bool = False):
    """Start ``foreachBatch(write_batch)`` with its checkpoint under ``state_dir``.

    By default process everything available and return when done; with
    ``continuous`` return the running query (micro-batch every 10 seconds)."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    if continuous:
        return writer.trigger(processingTime="10 seconds").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
