"""Delay forecasts from a saved model, and word counts in a global order."""

from pathlib import Path

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tessera.operators import forecast, text
from tessera.plans import queries


def test_forecast_beats_the_departure_delay(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    scored = queries.arrival_delay_forecast(spark, base, f"{scratch}/model").cache()
    flights = spark.read.parquet(f"{base}/flights.parquet").where("year = 2008")
    assert scored.count() == flights.where("dep_delay is not null and taxi_out is not null").count()
    assert scored.where("predicted_delay is null or isnan(predicted_delay)").count() == 0
    error = lambda c: F.sqrt(F.avg((F.col(c) - F.col("arr_delay")) ** 2))
    mine, plain = scored.agg(error("predicted_delay"), error("dep_delay")).first()
    assert mine <= 0.7 * plain
    # The saved model alone gives the same, whatever the later fields say.
    again = forecast.forecast_delays(flights.withColumn("arr_delay", F.lit(None).cast("double")), PipelineModel.load(f"{scratch}/model"))
    total = lambda df: df.agg(F.sum(F.round("predicted_delay", 6).cast("decimal(20,6)"))).first()
    assert total(again) == total(scored)


def test_fewer_than_k_words_and_words_of_every_file(spark):
    lines = spark.createDataFrame([("a", "x x every b"), ("b", "every y x"), ("c", "every")], "file_name string, value string")
    plan = text.distinctive_words(lines, 2)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan      # each task keeps its own best words only
    got = [tuple(r) for r in text.distinctive_words(lines, 2).orderBy("file_name", "rank").collect()]
    assert got == [("a", 1, "b", 1, 1.098612), ("a", 2, "x", 2, 0.81093), ("b", 1, "y", 1, 1.098612), ("b", 2, "x", 1, 0.405465)]
    assert text.distinctive_words(lines.where("file_name = 'c'")).count() == 0
