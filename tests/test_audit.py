"""Current reports, revisions, arrival lag and record checks on hand-made rows."""

import datetime as dt

from tessera.operators import audit, validate

UTC = dt.timezone.utc
D = dt.date(2008, 3, 2)


def _flights(spark, rows):
    return spark.createDataFrame(rows, "flight_date date, unique_carrier string, flight_num int, "
                                       "origin string, dest string, received_at timestamp, dep_time int, "
                                       "arr_time int, arr_delay_minutes double, cancelled double, "
                                       "diverted double, year int, month int")


def _t(day, hour=0):
    return dt.datetime(2008, 4, day, hour, tzinfo=UTC)


def test_latest_report_and_tie_rule(spark):
    # Made-up reports of one flight: a first report, a re-send and a tied re-send.
    rows = [
        (D, "AA", 1, "ORD", "JFK", _t(1), 800, 900, 5.0, 0.0, 0.0, 2008, 3),
        (D, "AA", 1, "ORD", "JFK", _t(9), 800, 900, 9.0, 0.0, 0.0, 2008, 3),     # re-sent later
        (D, "AA", 1, "ORD", "JFK", _t(9), 800, 900, None, 0.0, 0.0, 2008, 3),    # tie, null is lowest
        (None, "AA", 1, "ORD", "JFK", _t(9), 800, 900, 1.0, 0.0, 0.0, 2008, 3),  # no key: left out
    ]
    latest = audit.latest_reports(_flights(spark, rows)).collect()
    assert len(latest) == 1 and latest[0]["arr_delay_minutes"] == 9.0 and latest[0]["n_reports"] == 3
    rev = audit.report_revisions(_flights(spark, rows)).collect()
    assert len(rev) == 1
    assert (rev[0]["first_delay"], rev[0]["last_delay"], rev[0]["changed"]) == (5.0, 9.0, True)


def test_arrival_lag(spark):
    # Made-up reports arriving on time, 44 days late and before the month ended.
    rows = [(D, "AA", 1, "ORD", "JFK", dt.datetime(2008, 4, 1, 0, 30, tzinfo=UTC), 1, 2, 0.0, 0.0, 0.0, 2008, 3),
            (D, "AA", 2, "ORD", "JFK", dt.datetime(2008, 5, 15, tzinfo=UTC), 1, 2, 0.0, 0.0, 0.0, 2008, 3),
            (D, "AA", 3, "ORD", "JFK", dt.datetime(2008, 3, 30, tzinfo=UTC), 1, 2, 0.0, 0.0, 0.0, 2008, 3)]
    r = audit.arrival_lag(_flights(spark, rows)).first()
    assert (r["n_reports"], r["n_late"], r["max_lag_days"]) == (3, 1, 44)


def test_song_checks_count_copies(spark):
    # Made-up song rows: three identical copies, a bad track id and a missing duration.
    rows = [("TR" + "A" * 16, "AR1", 10.0)] * 3 + [("TRX", "AR2", 5.0), ("TR" + "B" * 16, "AR3", float("nan")),
                                                   ("TR" + "C" * 16, "AR4", -1.0)]
    df = spark.createDataFrame(rows, "track_id string, artist_id string, duration double")
    clean, failures = validate.validate_songs(df)
    reasons = sorted(r["reason"] for r in failures.collect())
    assert reasons == ["bad_track_id", "missing_duration", "negative_duration", "repeat", "repeat"]
    assert clean.count() == 1


def test_large_copy_groups_are_spread(spark):
    from tessera.operators.rows import replicate
    df = spark.createDataFrame([("a", 5), ("b", 0), ("c", 200_001)], "k string, n long")
    out = replicate(df, "n", chunk=1000)
    counts = {r["k"]: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"a": 5, "c": 200_001}
