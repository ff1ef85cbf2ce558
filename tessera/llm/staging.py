"""Tables written between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import fresh_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared folder and read again.

    Later steps start from the files, so they neither repeat the work before them nor
    depend on the executors that did it. The files stay until the job's folder is cleared, so
    they are packed tightly.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
