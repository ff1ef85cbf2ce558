"""Incremental jobs: results after a stop and restart equal the batch answers."""

from pyspark.sql import functions as F

from tessera.plans import queries
from tessera.streaming import monthly_delay, two_leg, word_count


def _land(df, order_col, path, parts, upto):
    """Write ``df`` cut by ``order_col`` into ``parts`` files, the first ``upto`` only."""
    o = F.unix_micros(order_col) if order_col == "received_at" else F.col(order_col)
    ranked = df.withColumn("_o", o)
    qs = ranked.approxQuantile("_o", [i / parts for i in range(1, parts)], 0.0) if parts > 1 else []
    bounds = [None, *qs, None]
    for i in range(upto):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("_o") > bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (F.col("_o") <= bounds[i + 1])
        ranked.where(cond).drop("_o").coalesce(1).write.mode("append").parquet(path)


def test_word_count_stream_restart(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.001/text_lines.parquet")
    land = f"{scratch}/land"
    mid = lines.approxQuantile("line_id", [0.5], 0.0)[0]
    _land(lines.where(F.col("line_id") <= mid), "line_id", land, 2, 2)
    word_count.start(spark, land, f"{scratch}/state")
    half = word_count.counts(spark, f"{scratch}/state").agg(F.sum("count")).first()[0]
    _land(lines.where(F.col("line_id") > mid), "line_id", land, 1, 1)
    word_count.start(spark, land, f"{scratch}/state")
    word_count.start(spark, land, f"{scratch}/state")            # nothing new: no change
    got = {tuple(r) for r in word_count.counts(spark, f"{scratch}/state").collect()}
    want = {tuple(r) for r in queries.word_count(spark, f"{data_root}/sf0.001").collect()}
    assert got == want
    assert 0 < half < sum(c for _, c in want)


def test_monthly_and_two_leg_streams(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    flights = spark.read.parquet(f"{base}/flights.parquet")
    land = f"{scratch}/land"
    _land(flights, "received_at", land, 4, 4)
    monthly_delay.start(spark, land, f"{scratch}/m", files_per_batch=1)
    two_leg.start(spark, land, f"{scratch}/t", files_per_batch=1)
    got = {tuple(r) for r in monthly_delay.current(spark, f"{scratch}/m").collect()}
    want = {tuple(r) for r in queries.airline_monthly_delay_all_years(spark, base).collect()}
    assert got == want
    assert tuple(two_leg.totals(spark, f"{scratch}/t").first()) == tuple(
        queries.two_leg_delay_totals(spark, base).first())


def test_word_count_compaction(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.001/text_lines.parquet")
    land = f"{scratch}/land"
    _land(lines, "line_id", land, 3, 2)
    word_count.start(spark, land, f"{scratch}/state")
    upto = word_count.compact(spark, f"{scratch}/state")
    _land(lines, "line_id", f"{scratch}/rest", 3, 3)
    third = spark.read.parquet(f"{scratch}/rest").subtract(spark.read.parquet(land))
    third.write.mode("append").parquet(land)
    word_count.start(spark, land, f"{scratch}/state")
    assert upto >= 0
    got = {tuple(r) for r in word_count.counts(spark, f"{scratch}/state").collect()}
    want = {tuple(r) for r in queries.word_count(spark, f"{data_root}/sf0.001").collect()}
    assert got == want


def test_two_leg_stream_starts_without_matching_legs(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    flights = spark.read.parquet(f"{base}/flights.parquet")
    matching = F.coalesce((F.col("origin") == "ORD") | (F.col("dest") == "JFK"), F.lit(False))
    flights.where(~matching).coalesce(1).write.mode("append").parquet(f"{scratch}/land")
    two_leg.start(spark, f"{scratch}/land", f"{scratch}/t")
    assert tuple(two_leg.totals(spark, f"{scratch}/t").first()) == (0.0, 0)
    for part in (F.col("dest") == "JFK", F.coalesce(F.col("dest") != "JFK", F.lit(True))):
        flights.where(matching & part).coalesce(1).write.mode("append").parquet(f"{scratch}/land")
        two_leg.start(spark, f"{scratch}/land", f"{scratch}/t")      # a restart each time
    assert tuple(two_leg.totals(spark, f"{scratch}/t").first()) == tuple(queries.two_leg_delay_totals(spark, base).first())


def test_counts_are_folded_while_the_stream_runs(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(word_count, "FOLD_EVERY", 2)
    lines = spark.read.parquet(f"{data_root}/sf0.001/text_lines.parquet")
    _land(lines, "line_id", f"{scratch}/land", 5, 5)
    word_count.start(spark, f"{scratch}/land", f"{scratch}/state")
    assert {r.upto for r in spark.read.parquet(f"{scratch}/state/snapshots").select("upto").distinct().collect()} == {1, 3}
    got = {tuple(r) for r in word_count.counts(spark, f"{scratch}/state").collect()}
    assert got == {tuple(r) for r in queries.word_count(spark, f"{data_root}/sf0.001").collect()}
