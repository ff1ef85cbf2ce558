"""Monthly delay statistics per airline, and the one-line-per-airline report.

All of these group by (airline, month) first: map-side partial aggregation turns even
an airline holding a tenth of the rows into one partial (count, sum) per task. The
report then groups those at most twelve monthly rows per airline and year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import md5_shard
from tessera.functions.report import month_series, report_line
from tessera.operators.legs import in_year

REPORT_YEAR = 2008


def delay_rows(flights: DataFrame, year: int | None = REPORT_YEAR) -> DataFrame:
    """Rows that enter a monthly mean: airline, month and arrival delay present (and the
    year, or the given year). Cancelled and diverted flags are not looked at."""
    cond = (F.col("airline_id").isNotNull() & F.col("month").isNotNull()
            & F.col("arr_delay_minutes").isNotNull())
    if year is None:
        return flights.where(cond & F.col("year").isNotNull())
    return flights.transform(in_year, year).where(cond)


def monthly_delay(rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``(by..., airline_id, month, n_flights, avg_delay)``; ``avg_delay`` is the
    ceiling of the mean arrival delay, an integer."""
    return (rows.groupBy(*(by or []), "airline_id", "month")
            .agg(F.count(F.lit(1)).alias("n_flights"),
                 F.ceil(F.avg("arr_delay_minutes")).cast("int").alias("avg_delay")))


def monthly_report(monthly: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``(by..., airline_id, report)``: one line per airline, months ascending, e.g.
    ``'19393,<TAB>(1, 11), (2, 0)'``. Months without rows are absent."""
    by = by or []
    return (monthly.groupBy(*by, "airline_id")
            .agg(month_series().alias("series"))
            .select(*by, "airline_id", report_line("airline_id", "series").alias("report")))


def airline_report(flights: DataFrame, year: int = REPORT_YEAR, shards: int = 10) -> DataFrame:
    """``(airline_id, shard, report)`` for one year; ``shard`` is the stable MD5 shard."""
    rep = monthly_report(monthly_delay(delay_rows(flights, year)))
    return rep.select("airline_id", md5_shard("airline_id", shards).alias("shard"), "report")


def shard_assignment(flights: DataFrame, shards: int = 10) -> DataFrame:
    """``(airline_id, shard)`` for every distinct airline id."""
    ids = flights.where(F.col("airline_id").isNotNull()).select("airline_id").distinct()
    return ids.select("airline_id", md5_shard("airline_id", shards).alias("shard"))


def named_report(report: DataFrame, airlines: DataFrame) -> DataFrame:
    """Attach carrier code and name from the airline lookup (null when absent).

    Both sides hold one row per airline; adaptive execution broadcasts whichever side
    its measured size allows, otherwise the join shuffles by airline id.
    """
    names = airlines.select("airline_id", "unique_carrier", "airline_name")
    return (report.join(names, "airline_id", "left")
            .select("airline_id", "unique_carrier", "airline_name", "report"))


def delay_rank(flights: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Airlines ranked within each month by exact mean delay, largest first; equal means
    share a rank. The window holds one row per airline in a month."""
    means = (delay_rows(flights, year).groupBy("month", "airline_id")
             .agg(F.avg("arr_delay_minutes").alias("mean_delay")))
    w = Window.partitionBy("month").orderBy(F.col("mean_delay").desc())
    return means.select("month", "airline_id", "mean_delay",
                        F.rank().over(w).cast("int").alias("delay_rank"))


def status_rates(flights: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Cancelled and diverted counts and shares per airline and month; null flags count
    as neither."""
    rows = flights.where((F.col("year") == year) & F.col("airline_id").isNotNull())
    agg = rows.groupBy("airline_id", "month").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count(F.when(F.col("cancelled") == 1, 1)).alias("n_cancelled"),
        F.count(F.when(F.col("diverted") == 1, 1)).alias("n_diverted"))
    return agg.select("airline_id", "month", "n_flights", "n_cancelled", "n_diverted",
                      (F.col("n_cancelled") / F.col("n_flights")).alias("cancelled_share"),
                      (F.col("n_diverted") / F.col("n_flights")).alias("diverted_share"))


def delay_quantiles(flights: DataFrame, year: int = REPORT_YEAR, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per airline and month.

    ``percentile_approx`` keeps a bounded quantile summary per group and task (rank
    error at most n / accuracy) and returns values that occur in the group.
    """
    q = F.percentile_approx("arr_delay_minutes", [0.5, 0.9], accuracy)
    agg = delay_rows(flights, year).groupBy("airline_id", "month").agg(
        F.count(F.lit(1)).alias("n_flights"), q.alias("q"))
    return agg.select("airline_id", "month", "n_flights",
                      F.col("q")[0].alias("p50_delay"), F.col("q")[1].alias("p90_delay"))


# Delay-cause columns of a late arrival (15 minutes or more), in report order.
CAUSE_COLUMNS = ["carrier_delay", "weather_delay", "nas_delay", "security_delay",
                 "late_aircraft_delay"]


def delay_causes(flights: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Per airline and month: late arrivals with a cause breakdown, the minutes charged
    to each cause and each cause's share of all charged minutes (null when none)."""
    rows = flights.transform(in_year, year).where(F.col("airline_id").isNotNull())
    has_cause = F.lit(False)
    for c in CAUSE_COLUMNS:
        has_cause = has_cause | F.col(c).isNotNull()
    with_cause = rows.where(has_cause)
    agg = with_cause.groupBy("airline_id", "month").agg(
        F.count(F.lit(1)).alias("n_late"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(f"{c}_minutes") for c in CAUSE_COLUMNS])
    total = sum(F.col(f"{c}_minutes") for c in CAUSE_COLUMNS)
    return agg.select("airline_id", "month", "n_late",
                      *[F.col(f"{c}_minutes") for c in CAUSE_COLUMNS],
                      *[F.when(total > 0, F.col(f"{c}_minutes") / total).alias(f"{c}_share")
                        for c in CAUSE_COLUMNS])


def on_time_rates(flights: DataFrame) -> DataFrame:
    """Per airline, year and month: flown flights with a known arrival flag, those
    arriving less than 15 minutes late, and the on-time share."""
    flown = (F.col("cancelled") == 0) & (F.col("diverted") == 0)
    rows = flights.where(F.col("airline_id").isNotNull() & F.col("year").isNotNull()
                         & F.col("month").isNotNull() & flown & F.col("arr_del15").isNotNull())
    agg = rows.groupBy("airline_id", "year", "month").agg(
        F.count(F.lit(1)).alias("n_flown"),
        F.count(F.when(F.col("arr_del15") == 0, 1)).alias("n_on_time"))
    return agg.withColumn("on_time_share", F.col("n_on_time") / F.col("n_flown"))
