"""Session helpers: a tuned local/cluster session and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job in this library assumes. AQE re-plans joins and aggregates at run
# time (broadcasting sides that turn out small, splitting skewed partitions, coalescing
# tiny ones); timestamps are interpreted in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "tessera", extra: dict | None = None) -> SparkSession:
    """Return a SparkSession with the library's defaults.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so that one
    partition holds roughly 128-256 MB of shuffle data (AQE coalesces from there).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Settings for writing or testing rows of many fields, in force within the block.

    Spark makes one method of all work on a row. The JVM never compiles methods of over 8000
    bytes, so with dozens of typed fields every row would be interpreted; below this limit
    Spark cuts the work into small methods instead.
    """
    key = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(key)
    spark.conf.set(key, "8000")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state between runs write below it. It must be on
    storage every executor can reach (HDFS, object store); the library never falls
    back to a machine-local temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by all executors")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/tessera/rdd-checkpoints")
