"""Generated flight legs: the minute sweep equals brute-force pairing."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import connections as C
from tessera.operators.legs import flight_legs

SCHEMA = ("flight_date date, airline_id int, origin string, dest string, dep_time int, arr_time int, "
          "arr_delay_minutes double, cancelled double, diverted double")
AIRPORTS = ["ORD", "JFK", "ATL", "ord", "JFK "]
TIMES = st.sampled_from([0, 1, 59, 100, 959, 1000, 1200, 1201, 2359, 2400])

# Made-up legs drawn from a few airports, days, clock times and airlines.
leg = st.tuples(
    st.sampled_from([dt.date(2007, 6, 1), dt.date(2007, 6, 2)]),
    st.sampled_from([1, 2, None]),
    st.sampled_from(AIRPORTS), st.sampled_from(AIRPORTS),
    TIMES, TIMES, st.sampled_from([0.0, 5.0, 17.0, 60.0]),
)


def _brute(rows, first, second):
    out = []
    for a in rows:
        for b in rows:
            if first(a) and second(b) and a[3] == b[2] and a[0] == b[0] and a[5] < b[4]:
                out.append((a, b))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(leg, min_size=1, max_size=40), st.integers(0, 3))
def test_sweep_matches_pairs(spark, legs, n_repeats):
    rows = [(*r, 0.0, 0.0) for r in legs] + [(*r, 0.0, 0.0) for r in legs[:n_repeats]]
    df = flight_legs(spark.createDataFrame(rows, SCHEMA))
    pairs = _brute(rows, lambda a: a[2] == "ORD" and a[3] != "JFK", lambda b: b[3] == "JFK" and b[2] != "ORD")
    tot = C.delay_totals(df).first()
    assert (tot["n_trips"], tot["sum_delay"]) == (len(pairs), sum(a[6] + b[6] for a, b in pairs))
    by_pair = {}
    for a, b in pairs:
        n, s = by_pair.get((a[1], b[1]), (0, 0.0))
        by_pair[(a[1], b[1])] = (n + 1, s + a[6] + b[6])
    got = {(r["first_airline_id"], r["second_airline_id"]): (r["n_trips"], r["sum_delay"])
           for r in C.delay_by_airline_pair(df).collect()}
    assert got == by_pair
    routes = {}
    for a, b in _brute(rows, lambda a: a[2] != a[3], lambda b: b[2] != b[3]):
        if a[2] != b[3]:
            n, s = routes.get((a[2], b[3]), (0, 0.0))
            routes[(a[2], b[3])] = (n + 1, s + a[6] + b[6])
    got_routes = {(r["origin"], r["dest"]): (r["n_trips"], r["sum_delay"]) for r in C.all_routes(df).collect()}
    assert got_routes == routes
