"""Journeys of any number of flights within a day, and how aircraft carry delays along."""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LATE_MINUTES = 15
_REACHED = "flight_date date, dest string, arr_time int, n_legs int"


def reachable(legs: Iterable[tuple[str, str, int, int]], start: str) -> dict[str, tuple[int, int]]:
    """Earliest arrival at every airport and the fewest legs with which it can be reached then.

    ``legs`` are (origin, destination, departure, arrival) in the order of departure, each
    landing later than it departs. One pass is enough: whatever can be caught has landed before.
    """
    fewest = {start: 0}                        # legs needed to be at an airport by now
    landing: list[tuple[int, str, int]] = []   # flights in the air
    best: dict[str, tuple[int, int]] = {}
    for origin, dest, departs, arrives in legs:
        while landing and landing[0][0] < departs:
            _, airport, n = heapq.heappop(landing)
            fewest[airport] = min(n, fewest.get(airport, n))
        if origin in fewest:
            n = fewest[origin] + 1
            heapq.heappush(landing, (arrives, dest, n))
            best[dest] = min((arrives, n), best.get(dest, (arrives, n)))
    best.pop(start, None)
    return best


def _day(legs: pa.Table, start: str) -> pa.Table:
    day = legs["flight_date"][0]
    legs = legs.sort_by("dep_time")
    best = reachable(zip(*(legs[c].to_pylist() for c in ("origin", "dest", "dep_time", "arr_time"))), start)
    return pa.table({"flight_date": pa.array([day.as_py()] * len(best), pa.date32()), "dest": pa.array(best, pa.string()),
                     "arr_time": pa.array([t for t, _ in best.values()], pa.int32()),
                     "n_legs": pa.array([n for _, n in best.values()], pa.int32())})


def earliest_arrivals(legs: DataFrame, start: str = "ORD") -> DataFrame:
    """Earliest same-day arrival from ``start`` at every airport, per date, with any number of legs.

    A connection leaves after the flight before it has landed. ``n_legs`` is the fewest legs of
    a journey that arrives at that time; ``direct_arr_time`` the earliest arrival without a change.

    Of flights that leave one airport for another in the same minute only the first to land
    matters, so a date shrinks to a timetable of bounded size before it goes to its task.
    """
    timetable = (legs.where(F.col("dep_time") < F.col("arr_time")).groupBy("flight_date", "origin", "dest", "dep_time")
                 .agg(F.min("arr_time").alias("arr_time")))
    found = timetable.groupBy("flight_date").applyInArrow(lambda day: _day(day, start), _REACHED)
    direct = (legs.where((F.col("origin") == start) & (F.col("dep_time") < F.col("arr_time")))
              .groupBy("flight_date", "dest").agg(F.min("arr_time").alias("direct_arr_time")))
    return found.join(direct, ["flight_date", "dest"], "left")


def turnaround_delays(flights: DataFrame) -> DataFrame:
    """Per airport, how often aircraft arrived late and left late on their next flight.

    The inbound flight of a departure is the one with which the same aircraft landed last before
    it on that day. It counts as a turnaround if it landed at the airport of departure; of several
    that landed in the same minute there, the most delayed one counts.

    Each flight is an event where it leaves and one where it lands. A single shuffle brings the
    events of an aircraft's day together; running maxima then look back from each departure.
    """
    flown = flights.where((F.col("dep_time") < F.col("arr_time")) & F.col("tail_num").isNotNull()
                          & F.col("dep_delay_minutes").isNotNull())
    event = lambda time, lands, airport, delay: F.struct(
        F.col(time).alias("time"), F.lit(lands).alias("lands"), F.col(airport).alias("airport"), F.col(delay).alias("delay"))
    events = flown.select("tail_num", "flight_date", F.explode(F.array(
        event("dep_time", 0, "origin", "dep_delay_minutes"), event("arr_time", 1, "dest", "arr_delay_minutes"))).alias("e")
        ).select("tail_num", "flight_date", "e.*")
    # At the same minute departures come first: a flight lands before the next one leaves.
    day = Window.partitionBy("tail_num", "flight_date").orderBy("time", "lands").rowsBetween(Window.unboundedPreceding, 0)
    here = Window.partitionBy("tail_num", "flight_date", "airport").orderBy("time", "lands").rowsBetween(Window.unboundedPreceding, 0)
    landed = F.col("lands") == 1
    events = (events.withColumn("last_landing", F.max(F.when(landed, F.col("time"))).over(day))
              .withColumn("inbound", F.max(F.when(landed, F.struct("time", "delay"))).over(here)))
    turned = F.coalesce(F.col("inbound.time") == F.col("last_landing"), F.lit(False))
    late_in, late_out = F.col("inbound.delay") >= LATE_MINUTES, F.col("delay") >= LATE_MINUTES
    return events.where(~landed).groupBy("airport").agg(
        F.count("*").alias("n_departures"), F.count_if(turned).alias("n_turnarounds"), F.count_if(turned & late_in).alias("n_late_in"),
        F.count_if(turned & late_out).alias("n_late_out"), F.count_if(turned & late_in & late_out).alias("n_late_both"))
