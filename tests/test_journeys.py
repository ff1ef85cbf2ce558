"""Journeys, turnarounds, planned connections and layovers on small made-up timetables."""

import datetime as dt
import random
from collections import Counter

import pytest

from tessera.operators import connections, journeys, planned

DAY = dt.date(2007, 7, 1)


def clock(rng):
    return rng.randrange(24) * 100 + rng.choice([0, 5, 30, 59])


def minutes(t):
    return t // 100 * 60 + t % 100


@pytest.fixture(scope="module", params=[1, 2])
def flights(spark, request):
    """Random flights, most of them on one day through one hub, with repeated rows and gaps."""
    rng = random.Random(request.param)
    rows = []
    for i in range(300):
        origin, dest = rng.choice([("ORD", "AAA"), ("AAA", "JFK"), ("AAA", "BBB"), ("BBB", "AAA"), ("BBB", "JFK"), ("ORD", "BBB"), ("JFK", "ORD")])
        maybe = lambda x: None if rng.random() < 0.1 else x
        rows.append((DAY if rng.random() < 0.8 else DAY + dt.timedelta(1), rng.choice(["N1", "N2", "N3"]), origin, dest, clock(rng), clock(rng),
                     clock(rng), clock(rng), float(rng.randrange(40)), float(rng.randrange(40)), maybe(float(rng.randrange(-20, 300))),
                     maybe(float(rng.randrange(-20, 300))), maybe(float(rng.random() < 0.1)), 0.0))
    rows += rows[:40]
    df = spark.createDataFrame(rows, "flight_date date, tail_num string, origin string, dest string, dep_time int, arr_time int, crs_dep_time int, "
                               "crs_arr_time int, dep_delay_minutes double, arr_delay_minutes double, dep_delay double, arr_delay double, "
                               "cancelled double, diverted double").repartition(3).cache()
    return df, df.collect()


def test_earliest_arrivals_try_every_journey(flights):
    df, rows = flights
    want = {}
    for day in {r.flight_date for r in rows}:
        legs = {(r.origin, r.dest, r.dep_time, r.arr_time) for r in rows if r.flight_date == day and r.dep_time < r.arr_time}
        states, n = {(leg[1], leg[3]) for leg in legs if leg[0] == "ORD"}, 1
        seen = {}
        while states - set(seen):
            seen |= {s: n for s in states if s not in seen}
            states, n = {(l[1], l[3]) for l in legs for s in states if s[0] == l[0] and s[1] < l[2]}, n + 1
        for airport in {a for a, _ in seen} - {"ORD"}:
            first = min(t for a, t in seen if a == airport)
            direct = [l[3] for l in legs if l[:2] == ("ORD", airport)]
            want[day, airport] = first, seen[airport, first], min(direct, default=None)
    got = {(r.flight_date, r.dest): (r.arr_time, r.n_legs, r.direct_arr_time) for r in journeys.earliest_arrivals(df).collect()}
    assert got == want
    assert journeys.earliest_arrivals(df.limit(0)).count() == 0


def test_turnarounds_look_at_the_last_landing(flights):
    df, rows = flights
    flown = [r for r in rows if r.dep_time < r.arr_time]
    want = {}
    for b in flown:
        before = [a for a in flown if (a.tail_num, a.flight_date) == (b.tail_num, b.flight_date) and a.arr_time < b.dep_time]
        last = max((a.arr_time for a in before), default=None)
        here = [a.arr_delay_minutes for a in before if a.arr_time == last and a.dest == b.origin]
        late_in, late_out = bool(here) and max(here) >= 15, b.dep_delay_minutes >= 15
        want.setdefault(b.origin, Counter()).update(n=1, turned=bool(here), late_in=late_in, late_out=bool(here) and late_out,
                                                    both=late_in and late_out)
    result = journeys.turnaround_delays(df)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("hashpartitioning(tail_num") == 1
    assert {r[0]: tuple(r)[1:] for r in result.collect()} == {k: tuple(c[x] for x in ("n", "turned", "late_in", "late_out", "both")) for k, c in want.items()}


def test_planned_outcomes_equal_all_pairs(flights):
    df, rows = flights
    want = {}
    off = lambda r: r.cancelled == 1 or r.diverted == 1
    for a in rows:
        for b in rows:
            if (a.origin == "ORD" and a.dest != "JFK" and a.crs_dep_time < a.crs_arr_time and b.dest == "JFK" and b.origin == a.dest
                    and a.flight_date == b.flight_date and a.crs_arr_time < b.crs_dep_time):
                if off(a) or off(b):
                    end = "cancelled"
                elif a.arr_delay is None or b.dep_delay is None:
                    end = "unknown"
                else:
                    end = "made" if minutes(a.crs_arr_time) + a.arr_delay < minutes(b.crs_dep_time) + b.dep_delay else "missed"
                want.setdefault(a.dest, Counter()).update([end, "all"])
    result = planned.planned_outcomes(df)
    got = {r.hub: (r.n_planned, r.n_cancelled, r.n_unknown, r.n_made, r.n_missed) for r in result.collect()}
    assert got == {h: tuple(c[x] for x in ("all", "cancelled", "unknown", "made", "missed")) for h, c in want.items()}


@pytest.mark.parametrize("width", [7, 30, 2000])
def test_layover_bands_equal_all_pairs(flights, width):
    df, rows = flights
    want = Counter()
    for a in rows:
        for b in rows:
            if (a.origin, b.dest) == ("ORD", "JFK") and a.dest == b.origin and a.flight_date == b.flight_date and a.arr_time < b.dep_time:
                want[(minutes(b.dep_time) - minutes(a.arr_time)) // width * width] += 1
    got = connections.layover_histogram(df, width).collect()
    assert {r.band_start: r.n_trips for r in got} == want
    assert sum(r.sum_delay for r in got) == connections.delay_totals(df).first().sum_delay
