"""Re-sent and repeated flight reports: the current report per flight, revisions and
how late reports arrive.

A flight is identified by ``(flight_date, unique_carrier, flight_num, origin)``. The
current report is the one received last; ties on ``received_at`` go to the largest
``(arr_delay_minutes, dep_time, arr_time, cancelled, diverted, dest)``, nulls lowest.
``max_by`` over a struct expresses that order and aggregates partially inside every
task, so a flight key with many copies is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.timecols import month_start, utc_date

FLIGHT_KEY = ["flight_date", "unique_carrier", "flight_num", "origin"]
REPORT_FIELDS = ["received_at", "dest", "dep_time", "arr_time", "arr_delay_minutes",
                 "cancelled", "diverted"]
# Tie order among reports received at the same instant, most significant first.
TIE_ORDER = ["arr_delay_minutes", "dep_time", "arr_time", "cancelled", "diverted", "dest"]


def _latest_order(extra=()) -> Column:
    return F.struct(F.col("received_at"), *[F.col(c) for c in [*TIE_ORDER, *extra]])


def _earliest_order() -> Column:
    # Earliest instant first; among rows received together the same tie order applies.
    return F.struct((-F.unix_micros("received_at")).alias("neg_received"),
                    *[F.col(c) for c in TIE_ORDER])


def keyed_reports(flights: DataFrame) -> DataFrame:
    """Reports with every flight-key part present."""
    return flights.dropna(how="any", subset=FLIGHT_KEY)


def latest_reports(flights: DataFrame, n_col: str | None = None,
                   extra: list[str] | tuple = ()) -> DataFrame:
    """One row per flight: its key, the fields of its current report and ``n_reports``.

    ``n_col`` names a column holding a multiplicity per input row (used when merging
    a stored current table, whose rows stand for several reports). ``extra`` columns
    are taken from the current report as well; they also break any tie left after
    the standard order, so the choice never depends on the input order.
    """
    rows = keyed_reports(flights)
    fields = [*REPORT_FIELDS, *extra]
    report = F.struct(*[F.col(c) for c in fields])
    n = F.sum(n_col) if n_col else F.count(F.lit(1))
    agg = rows.groupBy(*FLIGHT_KEY).agg(F.max_by(report, _latest_order(extra)).alias("r"),
                                        n.cast("bigint").alias("n_reports"))
    return agg.select(*FLIGHT_KEY, *[F.col("r")[c].alias(c) for c in fields], "n_reports")


def report_revisions(flights: DataFrame) -> DataFrame:
    """Flights reported at two or more different instants: first and current arrival
    delay, and whether it changed (two nulls are equal, null against a number differs)."""
    rows = keyed_reports(flights)
    agg = rows.groupBy(*FLIGHT_KEY).agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.max_by(F.struct("arr_delay_minutes"), _earliest_order()).alias("first"),
        F.max_by(F.struct("arr_delay_minutes"), _latest_order()).alias("last"),
        F.count(F.lit(1)).alias("n_reports"))
    return (agg.where(F.col("first_received_at") != F.col("last_received_at"))
            .select(*FLIGHT_KEY, "first_received_at", "last_received_at",
                    F.col("first.arr_delay_minutes").alias("first_delay"),
                    F.col("last.arr_delay_minutes").alias("last_delay"), "n_reports")
            .withColumn("changed", ~F.col("first_delay").eqNullSafe(F.col("last_delay"))))


def arrival_lag(flights: DataFrame, late_days: int = 30) -> DataFrame:
    """Per flight (year, month): reports, reports more than ``late_days`` late, and the
    longest lag. The lag counts whole days from the first day after the month to the
    UTC date the report arrived (negative when earlier)."""
    next_month = F.add_months(month_start("year", "month"), 1)
    lag = F.datediff(utc_date("received_at"), next_month)
    rows = flights.select("year", "month", lag.alias("lag_days"))
    return rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count(F.when(F.col("lag_days") > late_days, 1)).alias("n_late"),
        F.max("lag_days").cast("int").alias("max_lag_days"))
