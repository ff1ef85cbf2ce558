"""The stored delay table, refreshed months and merge tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions.timecols import received_before
from tessera.plans import queries
from tessera.sources import delay_table as DT


def _flights(spark, data_root, d="sf0.01"):
    return spark.read.parquet(f"{data_root}/{d}/flights.parquet")


def _rows(df):
    return sorted(map(str, df.select(*DT.TABLE_COLUMNS).collect()))


def test_row_key(spark):
    # Made-up ids: a normal one, a missing one and one longer than the padding.
    df = spark.createDataFrame([(2008, 30129, 1), (2008, None, 12), (2008, 1234567890123, 3)],
                               "year int, airline_id long, month int")
    keys = [r[0] for r in df.select(DT.row_key()).collect()]
    assert keys == ["200800000003012901", None, "2008123456789012303"]


def test_load_twice_replaces(spark, data_root, scratch):
    flights = _flights(spark, data_root)
    DT.write_delay_table(flights, f"{scratch}/t")
    DT.write_delay_table(flights, f"{scratch}/t")
    t = spark.read.parquet(f"{scratch}/t")
    assert t.count() == flights.count()
    assert _rows(t) == _rows(DT.keyed_delays(flights))


def test_scan_prunes_years(spark, data_root, scratch):
    DT.write_delay_table(_flights(spark, data_root), f"{scratch}/t")
    scan = DT.scan_delay_table(spark, f"{scratch}/t", 2008, 2008)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert {r["year"] for r in scan.select("year").distinct().collect()} == {2008}


def test_files_are_sorted_by_row_key(spark, data_root, scratch):
    DT.write_delay_table(_flights(spark, data_root), f"{scratch}/t")
    part = spark.read.parquet(f"{scratch}/t").where("year = 2008 AND month = 3")
    per_file = part.withColumn("f", F.input_file_name()).groupBy("f").agg(
        F.collect_list("row_key").alias("keys")).collect()
    for r in per_file:
        keys = [k for k in r["keys"] if k is not None]
        assert keys == sorted(keys)


def test_refresh_months_rewrites_only_touched_months(spark, data_root, scratch):
    flights = _flights(spark, data_root)
    cut = received_before("received_at", dt.datetime(2008, 7, 1))
    DT.write_delay_table(flights.where(cut), f"{scratch}/t")
    batch = flights.where(~cut)
    touched = {(r[0], r[1]) for r in batch.select("year", "month").distinct().collect()}
    assert DT.refresh_months(spark, f"{scratch}/t", batch, "b1")
    assert not DT.refresh_months(spark, f"{scratch}/t", batch, "b1")
    t = spark.read.parquet(f"{scratch}/t")
    assert _rows(t) == _rows(DT.keyed_delays(flights))
    writers = {(r["year"], r["month"]) for r in t.where(F.col("load_id") == "b1").select("year", "month").distinct().collect()}
    assert writers == touched


def test_refresh_keeps_stored_rows_of_unknown_month(spark, scratch):
    schema = "year int, month int, airline_id int, arr_delay_minutes double"
    DT.write_delay_table(spark.createDataFrame([(2008, None, 1, 1.0), (2008, None, 2, 2.0), (None, 3, 3, None)], schema), f"{scratch}/t")
    DT.refresh_months(spark, f"{scratch}/t", spark.createDataFrame([(2008, None, 1, 5.0), (None, 3, 4, 1.0)], schema), "b1")
    rows = {tuple(r) for r in spark.read.parquet(f"{scratch}/t").select("year", "month", "airline_id", "arr_delay_minutes").collect()}
    assert rows == {(2008, None, 1, 1.0), (2008, None, 2, 2.0), (None, 3, 3, None), (2008, None, 1, 5.0), (None, 3, 4, 1.0)}


class Stopped(Exception):
    """Stands for a crash."""


def _stop_after_one_month(month):
    """A writer that replaces one month of the batch and then breaks off."""
    def partial(journal, write):
        def stopped(rows, root):
            first = rows.agg({month: "min"}).first()[0]
            write(rows.where(F.col(month) == first), root)
            raise Stopped
        journal.write = stopped
    return partial


def test_one_airline_does_not_fill_one_task(spark, scratch):
    # Made-up reports: a single airline in a single month, with different flight numbers.
    flights = spark.range(20_000).selectExpr("2008 year", "1 month", "7 airline_id", "0D arr_delay_minutes", "id flight_num")
    rows = DT._stored(flights, "x").repartition(16, "year", "month", "spread")
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 0.2 * 20_000
