"""The stored delay table: year, month, airline and arrival delay of every report.

Layout: Parquet partitioned by ``year`` and then ``month``, rows ordered by
``row_key`` inside every file. Reading a range of years prunes whole folders; a
refresh rewrites only the months a batch touches. Each row remembers the load or
batch that wrote it (``load_id``), which makes a repeated refresh harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.storage import PartitionJournal

TABLE_COLUMNS = ["row_key", "year", "month", "airline_id", "arr_delay_minutes"]
BASE_LOAD = "base"
#: The rows of a month are written by up to so many tasks.
SPREAD = 256


def _padded(value: Column, width: int) -> Column:
    """Decimal text left-padded with zeros to ``width``; longer text is kept whole."""
    s = value.cast("string")
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0"))


def row_key(year: str = "year", airline_id: str = "airline_id", month: str = "month") -> Column:
    """Sortable key: 4-digit year, airline id padded to 12, 2-digit month; null without
    an airline."""
    return F.concat(_padded(F.col(year), 4), _padded(F.col(airline_id), 12),
                    _padded(F.col(month), 2))


def with_row_key(df: DataFrame) -> DataFrame:
    """Adds ``row_key`` (see ``row_key``)."""
    return df.withColumn("row_key", row_key())


def keyed_delays(flights: DataFrame) -> DataFrame:
    """Every report as a table row, all years, null delays and repeats included."""
    return (flights.select("year", "month", "airline_id", "arr_delay_minutes")
            .transform(with_row_key).select(*TABLE_COLUMNS))


def _stored(flights: DataFrame, load_id: str) -> DataFrame:
    """Table rows with the load that brought them and a number that spreads them over tasks."""
    # By place in the input: no other column has to be read for it, and copies are spread too.
    spread = (F.monotonically_increasing_id() % SPREAD).cast("int")
    rows = flights.select("year", "month", "airline_id", "arr_delay_minutes", spread.alias("spread"))
    return rows.transform(with_row_key).select(*TABLE_COLUMNS, "spread", F.lit(load_id).alias("load_id"))


def _write(rows: DataFrame, path: str, overwrite: str) -> None:
    """Each task writes sorted runs; a month, and an airline within it, is split by ``spread``."""
    (rows.repartition("year", "month", "spread").sortWithinPartitions("year", "month", "row_key")
     .write.mode("overwrite").option("partitionOverwriteMode", overwrite).partitionBy("year", "month").parquet(path))


def write_delay_table(flights: DataFrame, path: str, load_id: str = BASE_LOAD) -> None:
    """Replace the whole table at ``path`` with the rows of ``flights``."""
    _write(_stored(flights, load_id), path, "static")


def scan_delay_table(spark: SparkSession, path: str, start_year: int = 2008,
                     end_year: int | None = None) -> DataFrame:
    """Stored rows with ``start_year <= year`` (and ``year <= end_year`` when given).
    Only the folders of those years are listed and read."""
    df = spark.read.parquet(path)
    cond = F.col("year") >= start_year
    if end_year is not None:
        cond = cond & (F.col("year") <= end_year)
    return df.where(cond).select(*TABLE_COLUMNS)


def refresh_months(spark: SparkSession, path: str, batch: DataFrame, batch_id: str) -> bool:
    """Fold a batch of new reports into the table, rewriting only the (year, month)
    folders it touches; each becomes that month's stored rows plus the batch's.

    Applied batches are recorded, so running a batch twice changes nothing, and a refresh
    that was interrupted is finished by the next one. Returns False if the batch had been
    applied.
    """
    journal = PartitionJournal(spark, path, lambda rows, root: _write(rows, root, "dynamic"), "_batches")
    journal.recover()
    if journal.ledger.applied(batch_id):
        return False
    new_rows = _stored(batch, batch_id)
    touched = new_rows.select(F.col("year").alias("y"), F.col("month").alias("m")).distinct()
    kept = spark.read.parquet(path).join(touched, F.col("year").eqNullSafe(F.col("y")) & F.col("month").eqNullSafe(F.col("m")), "left_semi")
    journal.replace(batch_id, kept.select(*new_rows.columns).unionByName(new_rows))
    return True
