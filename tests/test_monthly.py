"""Monthly delay means, report lines and MD5 shards."""

from pyspark.sql import functions as F

from tessera.functions.hashing import md5_shard
from tessera.operators import monthly

# Made-up delay rows: a missing delay, a fractional mean and other years.
ROWS = [
    (2008, 19393, 1, 10.0), (2008, 19393, 1, 11.0), (2008, 19393, 1, None),
    (2008, 19393, 10, 4.0), (2008, 19393, 2, 0.0), (2008, 20355, 1, 7.1),
    (2007, 19393, 1, 500.0), (2009, 19393, 1, 30.0),
]


def _df(spark):
    return spark.createDataFrame(ROWS, "year int, airline_id int, month int, arr_delay_minutes double")


def test_report_lines(spark):
    rep = {r["airline_id"]: r["report"] for r in monthly.airline_report(_df(spark)).collect()}
    assert rep == {19393: "19393,\t(1, 11), (2, 0), (10, 4)", 20355: "20355,\t(1, 8)"}


def test_open_end_pools_years(spark):
    rows = _df(spark).where(F.col("year") >= 2008).where(F.col("arr_delay_minutes").isNotNull())
    rep = {r["airline_id"]: r["report"] for r in monthly.monthly_report(monthly.monthly_delay(rows)).collect()}
    assert rep[19393] == "19393,\t(1, 17), (2, 0), (10, 4)"


def test_md5_shards_known_values(spark):
    df = spark.createDataFrame([(0,), (1,), (-1,), (19393,), (20355,), (None,)], "id int")
    got = {r["id"]: r["s"] for r in df.select("id", md5_shard("id", 10).alias("s")).collect()}
    assert got == {0: 8, 1: 7, -1: 5, 19393: 3, 20355: 8, None: None}


def test_md5_shards_match_python(spark):
    import hashlib
    import random
    ids = [-2**31, 2**31 - 1] + [random.Random(i).randint(-2**31, 2**31 - 1) for i in range(200)]
    df = spark.createDataFrame([(i,) for i in ids], "id int")
    for n in (7, 10, 1000):
        got = {r["id"]: r["s"] for r in df.select("id", md5_shard("id", n).alias("s")).collect()}
        for i in ids:
            digest = hashlib.md5((i & 0xFFFFFFFF).to_bytes(4, "big")).digest()
            assert got[i] == int.from_bytes(digest, "big") % n


def test_rank_shares_ties(spark):
    # Made-up means with a tie for the largest.
    rows = [(2008, a, 1, d) for a, d in [(1, 5.0), (2, 9.0), (3, 9.0), (4, 1.0)]]
    df = spark.createDataFrame(rows, "year int, airline_id int, month int, arr_delay_minutes double")
    ranks = {r["airline_id"]: r["delay_rank"] for r in monthly.delay_rank(df).collect()}
    assert ranks == {2: 1, 3: 1, 1: 3, 4: 4}


def test_quantiles_within_rank_error(spark, data_root):
    import math
    base = f"{data_root}/sf0.01"
    flights = spark.read.parquet(f"{base}/flights.parquet")
    got = {(r["airline_id"], r["month"]): r for r in monthly.delay_quantiles(flights).collect()}
    groups = {}
    for r in monthly.delay_rows(flights).select("airline_id", "month", "arr_delay_minutes").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        row = got[key]
        assert row["n_flights"] == n
        for q, col in ((0.5, "p50_delay"), (0.9, "p90_delay")):
            v = row[col]
            assert v in vals
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            exact = math.ceil(q * n)
            assert lo - 0.01 * n - 1 <= exact <= hi + 0.01 * n + 1
