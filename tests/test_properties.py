"""Laws that tie the questions together, and independence from input partitioning."""

import os

from pyspark.sql import functions as F

from tessera.operators import connections as C
from tessera.operators import monthly, text
from tessera.operators.legs import flight_legs, in_period
from tessera.plans import  queries


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_results_do_not_depend_on_partitioning(spark, data_root):
    flights = spark.read.parquet(f"{data_root}/sf0.01/flights.parquet")
    shuffled = flights.repartition(13, F.rand(7))
    for fn in (lambda f: C.delay_totals(flight_legs(f).transform(in_period)),
               lambda f: C.delay_by_airline_pair(flight_legs(f).transform(in_period)),
               lambda f: monthly.airline_report(f)):
        a, b = _rows(fn(flights)), _rows(fn(shuffled))
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert all((abs(u - v) < 1e-6) if isinstance(u, float) else u == v for u, v in zip(x, y))


def test_word_totals(spark, data_root):
    base = f"{data_root}/sf0.01"
    summary = queries.text_token_summary(spark, base).first()
    counts = queries.word_count(spark, base)
    assert counts.agg(F.sum("count")).first()[0] == summary["n_tokens"]
    assert counts.count() == summary["n_words"]
    per_file = queries.word_count_per_file(spark, base).groupBy("word").agg(F.sum("count").alias("count"))
    assert _rows(per_file.select("word", F.col("count").cast("bigint"))) == _rows(counts)
    initial = queries.word_count_by_initial(spark, base)
    kept = text.with_initials(counts).select("shard", "word", "count")
    assert _rows(initial) == _rows(kept)


def test_mean_equals_totals_without_direct_or_loops(spark, data_root):
    flights = spark.read.parquet(f"{data_root}/sf0.01/flights.parquet")
    no_direct = flights.where(~((F.col("origin") == "ORD") & (F.col("dest") == "JFK"))
                              & ~((F.col("origin") == "JFK") & (F.col("dest") == "JFK"))
                              & ~((F.col("origin") == "ORD") & (F.col("dest") == "ORD")))
    legs = flight_legs(no_direct).transform(in_period)
    tot = C.delay_totals(legs).first()
    mean = C.mean_delay(legs, exclude_direct=False).first()["avg_delay"]
    assert abs(mean - tot["sum_delay"] / tot["n_trips"]) < 1e-9
    by_hub = C.delay_by_hub(legs).agg(F.sum("n_trips"), F.sum("sum_delay")).first()
    assert (by_hub[0], by_hub[1]) == (tot["n_trips"], tot["sum_delay"])
    route = C.all_routes(legs).where("origin = 'ORD' AND dest = 'JFK'").first()
    assert (route["n_trips"], route["sum_delay"]) == (tot["n_trips"], tot["sum_delay"])


def test_empty_input_reports_nothing(spark):
    empty = spark.createDataFrame([], "year int, airline_id int, month int, arr_delay_minutes double")
    assert monthly.airline_report(empty).count() == 0
