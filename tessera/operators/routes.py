"""Route and airport summaries over the whole span."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def route_summary(flights: DataFrame) -> DataFrame:
    """Per (origin, dest) as stored: flights, cancelled, diverted and the mean arrival
    delay of flown flights (cancelled = 0 and diverted = 0)."""
    flown = (F.col("cancelled") == 0) & (F.col("diverted") == 0)
    return flights.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count(F.when(F.col("cancelled") == 1, 1)).alias("n_cancelled"),
        F.count(F.when(F.col("diverted") == 1, 1)).alias("n_diverted"),
        F.avg(F.when(flown, F.col("arr_delay_minutes"))).alias("avg_delay"))


def airport_monthly_delay(flights: DataFrame) -> DataFrame:
    """Per origin airport, year and month: flights and mean departure and arrival delay."""
    rows = flights.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    return rows.groupBy("origin", "year", "month").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.avg("dep_delay_minutes").alias("avg_dep_delay"),
        F.avg("arr_delay_minutes").alias("avg_arr_delay"))
