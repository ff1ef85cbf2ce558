"""How connections planned by the timetable turned out, without listing them.

A planned trip needs a first leg that is due before the second leg's scheduled departure; it
is made if the first leg also really landed before the second one really left. Pairs that are
in order in both respects are counted by the binary digits of the scheduled times. For two
times ``a < b`` there is exactly one digit that is 0 in ``a`` and 1 in ``b`` while all higher
ones agree. So each leg goes into one group for each of its digits, and within a group only
the order of the real times is left to count, by a running sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.timecols import clock_minutes

_DIGITS = 12      # HHMM times are below 4096


def _sides(flights: DataFrame, origin: str, dest: str) -> DataFrame:
    """Legs of both sides, equal ones summed up: scheduled time ``due`` at the hub, real time
    ``real`` (null if unknown), and how many legs there are, cancelled or not."""
    first = (F.col("origin") == origin) & (F.col("dest") != dest) & (F.col("crs_dep_time") < F.col("crs_arr_time"))
    second = (F.col("dest") == dest) & (F.col("origin") != origin)
    pick = lambda a, b: F.when(first, a).otherwise(b)
    due = pick(F.col("crs_arr_time"), F.col("crs_dep_time"))
    cancelled = F.coalesce(F.col("cancelled") == 1, F.lit(False)) | F.coalesce(F.col("diverted") == 1, F.lit(False))
    return (flights.where(first | second)
            .groupBy("flight_date", pick(F.col("dest"), F.col("origin")).alias("hub"), pick(F.lit(1), F.lit(0)).alias("first"),
                     due.alias("due"), cancelled.alias("cancelled"),
                     F.when(~cancelled, clock_minutes(due) + pick(F.col("arr_delay"), F.col("dep_delay"))).alias("real"))
            .agg(F.count("*").alias("n")))


def _pairs(legs: DataFrame, keys: list[str], order: str, counts: dict[str, Column]) -> DataFrame:
    """``(hub, ...)``: for each count, the pairs of a first and a later second leg within ``keys``."""
    # Second legs come first among equals, as the first leg must be strictly earlier.
    before = Window.partitionBy(*keys).orderBy(order, "first").rowsBetween(Window.unboundedPreceding, 0)
    legs = legs.select("hub", "first", *(c.alias(k) for k, c in counts.items()),
                       *(F.sum(F.when(F.col("first") == 1, c).otherwise(0)).over(before).alias(f"{k}_before") for k, c in counts.items()))
    return legs.where("first = 0").groupBy("hub").agg(*(F.sum(F.col(k) * F.col(f"{k}_before")).alias(k) for k in counts))


def planned_outcomes(flights: DataFrame, origin: str = "ORD", dest: str = "JFK") -> DataFrame:
    """Per hub, how many trips ``origin`` - hub - ``dest`` were planned, and how they ended.

    Cancelled: a leg was cancelled or diverted. Unknown: a delay is missing. Made or missed: the
    first leg landed before the second one left, or did not. No limits on the layover; repeated
    rows count each time.
    """
    legs = _sides(flights, origin, dest)
    n, real = F.col("n"), F.col("real")
    planned = _pairs(legs, ["flight_date", "hub"], "due", {
        "n_planned": n, "n_flown": F.when(~F.col("cancelled"), n).otherwise(0), "n_known": F.when(real.isNotNull(), n).otherwise(0)})

    digit = F.expr("shiftright(due, digit)")
    by_digit = (legs.where(real.isNotNull()).withColumn("digit", F.explode(F.sequence(F.lit(0), F.lit(_DIGITS - 1))))
                .where(digit % 2 != F.col("first")).withColumn("prefix", F.expr("shiftright(due, digit + 1)")))
    made = _pairs(by_digit, ["flight_date", "hub", "digit", "prefix"], "real", {"n_made": n})
    count = lambda c: c.cast("bigint")
    out = planned.where("n_planned > 0").join(made, "hub", "left").withColumn("n_made", F.coalesce("n_made", F.lit(0)))
    missed = F.col("n_known") - F.col("n_made")
    return out.select(
        "hub", count(F.col("n_planned")).alias("n_planned"), count(F.col("n_planned") - F.col("n_flown")).alias("n_cancelled"),
        count(F.col("n_flown") - F.col("n_known")).alias("n_unknown"), count(F.col("n_made")).alias("n_made"),
        count(missed).alias("n_missed"), F.when(F.col("n_known") > 0, missed / F.col("n_known")).alias("missed_share"))
