"""Flight legs: typed, complete, flown flights and the two sides of a connection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEG_COLUMNS = ["flight_date", "airline_id", "origin", "dest", "dep_time", "arr_time",
               "arr_delay_minutes"]

# Fields a flight needs before it can be a leg of a connection.
REQUIRED_FOR_LEGS = ["flight_date", "origin", "dest", "dep_time", "arr_time",
                     "arr_delay_minutes", "cancelled", "diverted"]

# Default study period of the connection reports: June 2007 to May 2008, inclusive.
PERIOD_START = dt.date(2007, 6, 1)
PERIOD_END = dt.date(2008, 5, 31)


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where every column in ``cols`` is present."""
    return df.dropna(how="any", subset=cols)


def completed_flights(df: DataFrame) -> DataFrame:
    """Flown flights: cancelled and diverted flags present and numerically zero."""
    return df.where((F.col("cancelled") == 0) & (F.col("diverted") == 0))


def in_period(df: DataFrame, start: dt.date | None = PERIOD_START,
              end: dt.date | None = PERIOD_END, date_col: str = "flight_date") -> DataFrame:
    """Rows whose date lies in ``[start, end]``; ``None`` leaves that side open.

    Expressed on the date column so Parquet row groups outside the range are skipped.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(date_col) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(date_col) <= F.lit(end))
    return df.where(cond)


def flight_legs(flights: DataFrame) -> DataFrame:
    """Typed, complete, flown legs, codes as stored, repeated rows kept."""
    return (flights.select(*LEG_COLUMNS, "cancelled", "diverted")
            .transform(drop_incomplete, REQUIRED_FOR_LEGS)
            .transform(completed_flights)
            .select(*LEG_COLUMNS))


def first_legs(legs: DataFrame, origin: str = "ORD", dest: str = "JFK",
               exclude_direct: bool = True) -> DataFrame:
    """Legs leaving ``origin``; with ``exclude_direct`` those flying straight to ``dest``
    are left out. The connecting airport (hub) is the leg's destination."""
    cond = F.col("origin") == origin
    if exclude_direct:
        cond = cond & (F.col("dest") != dest)
    return legs.where(cond)


def second_legs(legs: DataFrame, origin: str = "ORD", dest: str = "JFK",
                exclude_direct: bool = True) -> DataFrame:
    """Legs reaching ``dest``; with ``exclude_direct`` those leaving ``origin`` are left
    out. The hub is the leg's origin."""
    cond = F.col("dest") == dest
    if exclude_direct:
        cond = cond & (F.col("origin") != origin)
    return legs.where(cond)


def in_year(df: DataFrame, year: int = 2008) -> DataFrame:
    """Rows of one calendar year (by the ``year`` column)."""
    return df.where(F.col("year") == year)


def tag_legs(legs: DataFrame, origin: str = "ORD", dest: str = "JFK") -> DataFrame:
    """Adds ``leg`` ('first' or 'second') and ``hub``: first legs leave ``origin`` for
    any airport but ``dest``, second legs reach ``dest`` from any airport but
    ``origin``; the hub is the other end. Direct and unrelated flights are dropped."""
    first = (F.col("origin") == origin) & (F.col("dest") != dest)
    second = (F.col("dest") == dest) & (F.col("origin") != origin)
    return (legs.withColumn("leg", F.when(first, "first").when(second, "second"))
            .withColumn("hub", F.when(first, F.col("dest")).when(second, F.col("origin")))
            .where(F.col("leg").isNotNull()))


def with_trip_delay(pairs: DataFrame, first: str = "delay1", second: str = "delay2") -> DataFrame:
    """Adds ``total_delay``, the two legs' arrival delays added."""
    return pairs.withColumn("total_delay", F.col(first) + F.col(second))
