"""Same-day two-leg connections: leg 2 leaves the hub strictly after leg 1 lands there.

A connection pairs a first leg ``a`` and a second leg ``b`` with ``a.dest = b.origin``,
the same ``flight_date`` and ``a.arr_time < b.dep_time`` (HHMM integers, no day
rollover, no layover limit). Every pair counts, repeated rows included.

Listing the pairs (``connection_pairs``) is quadratic per hub and day. The aggregate
reports never list them. They use an exact *minute sweep* instead:

1. One scan tags every leg with the side(s) it can play, and both sides are
   pre-aggregated together to ``(flight_date, hub, minute, side[, key])`` with a count
   and a delay sum. Spark combines map-side, so a hub-day holding a third of all
   flights shrinks to at most one row per clock minute before it is shuffled.
2. Within each hub-day the two sides are ordered by minute, second legs before first
   legs at equal minutes, and a running sum over the first legs gives, at every second
   leg, the number and delay sum of first legs that landed strictly earlier.
3. A second-leg bucket with ``c`` legs and delay sum ``s`` then contributes
   ``c * n_before`` trips and ``c * sum_before + s * n_before`` minutes of delay.

The window partitions hold at most two rows per clock minute (per first-leg key), so
their size is bounded by the clock, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.timecols import clock_minutes
from tessera.operators.legs import first_legs, second_legs, with_trip_delay

_A = 1  # first-leg bucket
_B = 0  # second-leg bucket; sorts before first legs at the same minute (strict "<")


def buckets(legs: DataFrame, first_cond: Column, second_cond: Column,
            first_keys: dict[str, str] | None = None,
            second_keys: dict[str, str] | None = None) -> DataFrame:
    """Minute buckets of both sides from one scan of ``legs``.

    Each leg is tagged with the sides it can play (a leg may play both) and grouped by
    ``(flight_date, hub, t, side, keys...)``: the hub is the destination of a first leg
    and the origin of a second leg, ``t`` its arrival or departure time. Key columns
    of one side are null on the other side's buckets.
    """
    first_keys = first_keys or {}
    second_keys = second_keys or {}
    side = F.explode(F.array(F.when(first_cond, F.lit(_A)), F.when(second_cond, F.lit(_B))))
    tagged = legs.where(first_cond | second_cond).select("*", side.alias("side")).where(F.col("side").isNotNull())
    is_first = F.col("side") == _A
    keys = ([F.when(is_first, F.col(src)).alias(name) for name, src in first_keys.items()]
            + [F.when(~is_first, F.col(src)).alias(name) for name, src in second_keys.items()])
    return (tagged.groupBy("flight_date",
                           F.when(is_first, F.col("dest")).otherwise(F.col("origin")).alias("hub"),
                           F.when(is_first, F.col("arr_time")).otherwise(F.col("dep_time")).alias("t"),
                           "side", *keys)
            .agg(F.count(F.lit(1)).alias("cnt"), F.sum("arr_delay_minutes").alias("dsum")))


def sweep_buckets(rows: DataFrame, first_keys: list[str] | tuple = ()) -> DataFrame:
    """Running first-leg totals over minute buckets, per hub-day (and first-leg key).

    When trips are broken down by a first-leg key, second-leg buckets are repeated once
    per key value present at their hub-day; the factor is bounded by the number of key
    values (airlines, airports), not by the data.
    """
    part = ["flight_date", "hub", *first_keys]
    if first_keys:
        # The set of first-leg keys present at each hub-day (bounded by the number of
        # key values); first-leg buckets keep their own key, second-leg buckets take
        # one copy per key in the set.
        first = F.col("side") == _A
        own = F.struct(*[F.col(k).alias(k) for k in first_keys])
        present = F.collect_set(F.when(first, own)).over(Window.partitionBy("flight_date", "hub"))
        rows = (rows.withColumn("_present", present)
                .withColumn("_k", F.explode(F.when(first, F.array(own)).otherwise(F.col("_present"))))
                .drop(*first_keys, "_present")
                .select("*", *[F.col("_k")[k].alias(k) for k in first_keys])
                .drop("_k"))
    running = (Window.partitionBy(*part).orderBy("t", "side")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    is_first = F.col("side") == _A
    rows = rows.select(
        "*",
        F.sum(F.when(is_first, F.col("cnt")).otherwise(F.lit(0))).over(running).alias("a_cnt"),
        F.sum(F.when(is_first, F.col("dsum")).otherwise(F.lit(0.0))).over(running).alias("a_sum"))
    return (rows
            .withColumn("n_trips", F.when(is_first, F.lit(0)).otherwise(F.col("cnt") * F.col("a_cnt")))
            .withColumn("sum_delay", F.when(is_first, F.lit(0.0)).otherwise(
                F.col("cnt") * F.col("a_sum") + F.col("dsum") * F.col("a_cnt")))
            .drop("a_cnt", "a_sum"))


def sweep(legs: DataFrame, first_cond: Column, second_cond: Column,
          first_keys: dict[str, str] | None = None,
          second_keys: dict[str, str] | None = None) -> DataFrame:
    """Minute buckets of both sides with the trips each second-leg bucket closes.

    Returns one row per bucket: ``flight_date, hub, t, side, cnt, dsum``, the key
    columns, and ``n_trips`` / ``sum_delay`` (zero on first-leg buckets).
    """
    rows = buckets(legs, first_cond, second_cond, first_keys, second_keys)
    return sweep_buckets(rows, list((first_keys or {}).keys()))


def side_conditions(origin: str = "ORD", dest: str = "JFK", exclude_direct: bool = True):
    """Conditions for first legs (leave ``origin``) and second legs (reach ``dest``);
    with ``exclude_direct`` legs flying ``origin -> dest`` play neither side."""
    first = F.col("origin") == origin
    second = F.col("dest") == dest
    if exclude_direct:
        first = first & (F.col("dest") != dest)
        second = second & (F.col("origin") != origin)
    return first, second


def two_leg_sweep(legs: DataFrame, origin: str = "ORD", dest: str = "JFK",
                  exclude_direct: bool = True, first_keys: dict[str, str] | None = None,
                  second_keys: dict[str, str] | None = None) -> DataFrame:
    """``sweep`` over the ``origin -> hub -> dest`` legs of ``legs``."""
    first, second = side_conditions(origin, dest, exclude_direct)
    return sweep(legs, first, second, first_keys, second_keys)


def _trip_totals(swept: DataFrame, *group_cols) -> DataFrame:
    trips = swept.where(F.col("side") == _B)
    return trips.groupBy(*group_cols).agg(F.sum("n_trips").alias("n_trips"),
                                          F.sum("sum_delay").alias("sum_delay"))


def delay_totals(legs: DataFrame, origin: str = "ORD", dest: str = "JFK",
                 exclude_direct: bool = True) -> DataFrame:
    """One row: ``sum_delay`` (0.0 without trips) and ``n_trips`` over all connections."""
    t = _trip_totals(two_leg_sweep(legs, origin, dest, exclude_direct))
    return t.select(F.coalesce(F.col("sum_delay"), F.lit(0.0)).alias("sum_delay"),
                    F.coalesce(F.col("n_trips"), F.lit(0)).cast("bigint").alias("n_trips"))


def mean_delay(legs: DataFrame, origin: str = "ORD", dest: str = "JFK",
               exclude_direct: bool = False) -> DataFrame:
    """One row: ``avg_delay``, the mean total delay of a trip; null without trips."""
    t = _trip_totals(two_leg_sweep(legs, origin, dest, exclude_direct))
    return t.select(F.when(F.col("n_trips") > 0, F.col("sum_delay") / F.col("n_trips"))
                    .alias("avg_delay"))


def _with_avg(df: DataFrame) -> DataFrame:
    return (df.where(F.col("n_trips") > 0)
            .withColumn("n_trips", F.col("n_trips").cast("bigint"))
            .withColumn("avg_delay", F.col("sum_delay") / F.col("n_trips")))


def delay_by_hub(legs: DataFrame, origin: str = "ORD", dest: str = "JFK") -> DataFrame:
    """Trips, total and mean delay per connecting airport."""
    t = _trip_totals(two_leg_sweep(legs, origin, dest), "hub")
    return _with_avg(t).select("hub", "n_trips", "sum_delay", "avg_delay")


def delay_by_month(legs: DataFrame, origin: str = "ORD", dest: str = "JFK") -> DataFrame:
    """Trips, total and mean delay per calendar month of the flight date."""
    t = _trip_totals(two_leg_sweep(legs, origin, dest),
                     F.year("flight_date").alias("year"), F.month("flight_date").alias("month"))
    return _with_avg(t).select("year", "month", "n_trips", "sum_delay", "avg_delay")


def delay_by_airline_pair(legs: DataFrame, origin: str = "ORD", dest: str = "JFK") -> DataFrame:
    """Trips and delay per (first leg's airline, second leg's airline); a null airline
    is a group of its own. ``same_airline`` separates single-airline from interline trips."""
    swept = two_leg_sweep(legs, origin, dest,
                          first_keys={"first_airline_id": "airline_id"},
                          second_keys={"second_airline_id": "airline_id"})
    t = _trip_totals(swept, "first_airline_id", "second_airline_id")
    return (_with_avg(t)
            .withColumn("same_airline", F.col("first_airline_id") == F.col("second_airline_id"))
            .select("first_airline_id", "second_airline_id", "n_trips", "sum_delay",
                    "avg_delay", "same_airline"))


def pairs_by_hub_day(legs: DataFrame, origin: str = "ORD", dest: str = "JFK") -> DataFrame:
    """Per hub and day: first legs, second legs and trips, to show skewed hub-days."""
    swept = two_leg_sweep(legs, origin, dest)
    return (swept.groupBy("flight_date", "hub")
            .agg(F.sum(F.when(F.col("side") == _A, F.col("cnt")).otherwise(F.lit(0))).cast("bigint").alias("n_first"),
                 F.sum(F.when(F.col("side") == _B, F.col("cnt")).otherwise(F.lit(0))).cast("bigint").alias("n_second"),
                 F.sum("n_trips").cast("bigint").alias("n_trips")))


def _route_trips(batches, table_size: int):
    """Trips and their delay per route, from minute buckets that come hub-day by hub-day.

    For every departure time of a hub-day, one table counts the first legs per origin that
    landed before it, another the second legs per destination that leave at it. The product of
    the two tables counts the trips of all routes through the hub at once. The products are
    added up in one table for the first ``table_size`` airports and handed on singly otherwise.
    """
    import numpy as np
    import pandas as pd

    codes: dict[str, int] = {}
    number = lambda names: [codes.setdefault(name, len(codes)) for name in names]
    total = np.zeros((2, table_size, table_size))

    def routes(origins, dests, trips, delay):
        names, (o, d) = np.array(list(codes), dtype=object), np.nonzero(trips)
        return pd.DataFrame({"origin": names[origins[o]], "dest": names[dests[d]],
                             "n_trips": trips[o, d].astype("int64"), "sum_delay": delay[o, d]})

    def count(rows):
        """``rows``: day, hub, side, time, airport, flights and delay of one hub-day's buckets."""
        side, t, airport, cnt, dsum = rows.T[2:]
        a, b = side == _A, side == _B
        times, leaves = np.unique(t[b], return_inverse=True)
        landed = np.searchsorted(times, t[a], side="right")      # the first departure it can reach
        origins, o = np.unique(airport[a].astype(int), return_inverse=True)
        dests, d = np.unique(airport[b].astype(int), return_inverse=True)
        table = lambda row, col, width, v: np.bincount(
            row * width + col, v, (len(times) + 1) * width).reshape(-1, width)[:-1]
        n1, s1 = (table(landed, o, len(origins), v[a]).cumsum(axis=0).T for v in (cnt, dsum))
        n2, s2 = (table(leaves, d, len(dests), v[b]) for v in (cnt, dsum))
        return origins, dests, n1 @ n2, s1 @ n2 + n1 @ s2

    def hub_days():
        rest = np.empty((0, 7))
        for df in batches:
            rows = np.column_stack([df["day"], number(df["hub"]), df["side"], df["t"], number(df["airport"]),
                                    df["cnt"], df["dsum"]]).astype(float)
            rows = np.concatenate([rest, rows])
            ends = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            *whole, rest = np.split(rows, ends)                  # the last one may go on
            yield from whole
        yield rest

    for rows in hub_days():
        if len(np.unique(rows[:, 2])) < 2:                       # no trips without both sides
            continue
        origins, dests, trips, delay = count(rows)
        if max(origins[-1], dests[-1]) < table_size:
            total[:, origins[:, None], dests] += trips, delay
        else:
            yield routes(origins, dests, trips, delay)
    known = np.arange(min(len(codes), table_size))
    yield routes(known, known, *total[:, :len(known), :len(known)])


def all_routes(legs: DataFrame, table_size: int = 1000) -> DataFrame:
    """Two-leg connections between every origin and final destination through any third
    airport: origin, hub and destination pairwise different.

    All minute buckets of a hub-day go to one task, each of them once; their number is bounded
    by clock minutes x airports. Tasks add up their hub-days in a table of ``table_size``
    airports squared, so what they return grows with the routes, not with the flights.
    """
    not_loop = F.col("origin") != F.col("dest")
    rows = buckets(legs, not_loop, not_loop,
                   first_keys={"route_origin": "origin"}, second_keys={"route_dest": "dest"})
    rows = (rows.select(F.unix_date("flight_date").alias("day"), "hub", "side", "t",
                        F.coalesce("route_origin", "route_dest").alias("airport"), "cnt", "dsum")
            .repartition("day", "hub").sortWithinPartitions("day", "hub"))
    trips = rows.mapInPandas(lambda batches: _route_trips(batches, table_size),
                             "origin string, dest string, n_trips bigint, sum_delay double")
    t = trips.where(F.col("origin") != F.col("dest")).groupBy("origin", "dest").agg(
        F.sum("n_trips").alias("n_trips"), F.sum("sum_delay").alias("sum_delay"))
    return _with_avg(t).select("origin", "dest", "n_trips", "sum_delay", "avg_delay")


#: A task lists about so many connections.
PAIRS_PER_TASK = 1_000_000


def connection_pairs(legs: DataFrame, origin: str = "ORD", dest: str = "JFK",
                     exclude_direct: bool = True, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Every connection as a row. The output is as large as the number of pairs.

    A hub-day of modest size can still give very many pairs, which no join planner sees from
    its bytes. So the pairs are counted first, without listing them; the first legs of a large
    hub-day are then dealt to several tasks, and each of these gets all its second legs.
    """
    swept = two_leg_sweep(legs, origin, dest, exclude_direct)
    large = (swept.groupBy("flight_date", "hub").agg(F.ceil(F.sum("n_trips") / pairs_per_task).cast("int").alias("shares"))
             .where("shares > 1"))
    shares = F.coalesce("shares", F.lit(1))
    a = first_legs(legs, origin, dest, exclude_direct).select(
        "flight_date", F.col("dest").alias("hub"), "arr_time",
        F.col("arr_delay_minutes").alias("delay1"), F.monotonically_increasing_id().alias("number"))
    b = second_legs(legs, origin, dest, exclude_direct).select(
        "flight_date", F.col("origin").alias("hub"), "dep_time",
        F.col("arr_delay_minutes").alias("delay2"))
    # One row for each large hub-day: at most days x airports.
    a = a.join(F.broadcast(large), ["flight_date", "hub"], "left").withColumn("share", F.col("number") % shares).drop("shares")
    b = b.join(F.broadcast(large), ["flight_date", "hub"], "left").withColumn(
        "share", F.explode(F.sequence(F.lit(0).cast("bigint"), (shares - 1).cast("bigint")))).drop("shares")
    return (a.join(b, ["flight_date", "hub", "share"])
            .where(F.col("arr_time") < F.col("dep_time"))
            .transform(with_trip_delay)
            .select("flight_date", "hub", "arr_time", "dep_time", "delay1", "delay2", "total_delay"))


def layover_histogram(legs: DataFrame, width: int = 30, origin: str = "ORD", dest: str = "JFK") -> DataFrame:
    """Trips and their delay per band of ``width`` minutes between landing and departure.

    Works on the minute buckets of both sides. The trips of a band are the first legs landed by
    the band's near end less those landed by its far end. So every second-leg bucket asks once
    for each border how many first legs had landed by then, and a running sum answers. Clock
    times must be valid (minutes below 60).
    """
    first, second = side_conditions(origin, dest)
    rows = buckets(legs, first, second).withColumn("t", clock_minutes("t"))
    # Border 0 is the last minute before departure; border k lies k bands before it.
    border = F.when(F.col("side") == _A, F.array(F.lit(None).cast("bigint"))).otherwise(
        F.sequence(F.lit(0).cast("bigint"), F.greatest(F.floor(F.col("t") / width), F.lit(0))))
    rows = rows.select("*", F.explode(border).alias("k")).withColumn(
        "t", F.when(F.col("k") == 0, F.col("t") - 1).when(F.col("k") > 0, F.col("t") - F.col("k") * width).otherwise(F.col("t")))
    # A border includes the flights that land in its minute, so these come first.
    running = (Window.partitionBy("flight_date", "hub").orderBy("t", F.desc("side"))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    landed = lambda c: F.sum(F.when(F.col("side") == _A, F.col(c)).otherwise(0)).over(running)
    rows = rows.withColumn("a_cnt", landed("cnt")).withColumn("a_sum", landed("dsum")).where(F.col("side") == _B)
    n, delay = F.col("cnt") * F.col("a_cnt"), F.col("cnt") * F.col("a_sum") + F.col("dsum") * F.col("a_cnt")
    # What has landed by a border belongs to its band, but no longer to the nearer one.
    part = lambda k, sign: F.struct(k.alias("band"), (sign * n).alias("n_trips"), (sign * delay).alias("sum_delay"))
    parts = rows.select(F.explode(F.array(part(F.col("k"), 1), part(F.col("k") - 1, -1))).alias("p")).select("p.*").where("band >= 0")
    totals = parts.groupBy((F.col("band") * width).cast("int").alias("band_start")).agg(
        F.sum("n_trips").alias("n_trips"), F.sum("sum_delay").alias("sum_delay"))
    return _with_avg(totals).select("band_start", "n_trips", "sum_delay", "avg_delay")
