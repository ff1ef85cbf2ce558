"""Tables as a folder of Parquet files, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` stored under ``base_dir``.

    Parquet keeps column statistics, so filters and projections applied later are
    pushed into this scan by the optimizer.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
