"""Record checks with quarantine: every failing row is listed once per broken rule.

Exact copies are found by grouping on all columns. Rules are then evaluated once per
distinct row and the findings multiplied back out by the number of copies (``k`` copies
fail a row rule ``k`` times and the copy rule ``k - 1`` times), spreading large copy
groups across tasks. The clean table keeps one copy of each row that breaks no rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.rows import replicate

REPEAT = "repeat"
# A three-letter airport code: exactly three ASCII capitals, nothing around them.
AIRPORT_CODE = r"^[A-Z]{3}\z"
# A track code: TR followed by sixteen ASCII capitals or digits.
TRACK_ID = r"^TR[A-Z0-9]{16}\z"


def _reasons(rules: list[tuple[str, Column]]) -> Column:
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return F.filter(arr, lambda r: r.isNotNull())


def check_rows(df: DataFrame, rules_for) -> DataFrame:
    """Distinct rows of ``df`` with their number of copies (``_n``) and the row rules
    they break (``_reasons``).

    ``rules_for(distinct_rows)`` returns ``(rows_with_extra_columns, rules)``, where
    ``rules`` is a list of ``(reason, condition)`` over those columns.
    """
    cols = df.columns
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    enriched, rules = rules_for(distinct)
    return enriched.withColumn("_reasons", _reasons(rules)).select(*cols, "_n", "_reasons")


def clean_rows(checked: DataFrame) -> DataFrame:
    """One copy of every row that breaks no rule."""
    return checked.where(F.size("_reasons") == 0).drop("_n", "_reasons")


def failure_rows(checked: DataFrame, out_cols: list[str]) -> DataFrame:
    """``(reason, out_cols...)`` once per failing row and reason: ``k`` copies fail each
    row rule ``k`` times and the copy rule ``k - 1`` times."""
    per_reason = F.transform(F.col("_reasons"), lambda r: F.struct(r.alias("reason"), F.col("_n").alias("times")))
    repeat = F.array(F.struct(F.lit(REPEAT).alias("reason"), (F.col("_n") - 1).alias("times")))
    pairs = F.when(F.col("_n") > 1, F.concat(per_reason, repeat)).otherwise(per_reason)
    exploded = checked.select(*out_cols, F.explode(pairs).alias("_f"))
    return (exploded.select(F.col("_f.reason").alias("reason"), *out_cols, F.col("_f.times").alias("_times"))
            .transform(replicate, "_times"))


def split_checked(checked: DataFrame, out_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    return clean_rows(checked), failure_rows(checked, out_cols)


def flight_rules(airlines: DataFrame, airports: DataFrame):
    """Rules for flight reports, looking airlines and airports up in their tables."""

    def build(rows: DataFrame):
        known_airline = airlines.select("airline_id", F.lit(True).alias("_known_airline"))
        codes = airports.select("airport_code").distinct()
        rows = (rows.join(known_airline, "airline_id", "left")
                .join(codes.select(F.col("airport_code").alias("origin"),
                                   F.lit(True).alias("_known_origin")), "origin", "left")
                .join(codes.select(F.col("airport_code").alias("dest"),
                                   F.lit(True).alias("_known_dest")), "dest", "left"))
        flown = (F.col("cancelled") == 0) & (F.col("diverted") == 0)
        rules = [
            ("missing_date", F.col("flight_date").isNull()),
            ("date_mismatch", F.col("flight_date").isNotNull()
             & ((F.col("year") != F.year("flight_date")) | (F.col("month") != F.month("flight_date")))),
            ("missing_airline", F.col("airline_id").isNull()),
            ("bad_airport", ~F.coalesce(F.col("origin").rlike(AIRPORT_CODE), F.lit(False))
             | ~F.coalesce(F.col("dest").rlike(AIRPORT_CODE), F.lit(False))),
            ("missing_flag", F.col("cancelled").isNull() | F.col("diverted").isNull()),
            ("unknown_airline", F.col("airline_id").isNotNull() & F.col("_known_airline").isNull()),
            ("unknown_airport", F.col("_known_origin").isNull() | F.col("_known_dest").isNull()),
            ("incomplete", F.coalesce(flown, F.lit(False)) & (
                F.col("dep_time").isNull() | F.col("arr_time").isNull()
                | F.col("arr_delay_minutes").isNull())),
        ]
        return rows, rules

    return build


FLIGHT_OUT = ["flight_date", "unique_carrier", "flight_num", "origin", "dest", "received_at"]


def check_flights(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    return check_rows(flights, flight_rules(airlines, airports))


def validate_flights(flights: DataFrame, airlines: DataFrame, airports: DataFrame):
    """``(clean, failures)`` for flight reports."""
    return split_checked(check_flights(flights, airlines, airports), FLIGHT_OUT)


def song_rules(rows: DataFrame):
    rules = [
        ("missing_duration", F.col("duration").isNull() | F.isnan("duration")),
        ("negative_duration", F.col("duration") < 0),
        ("bad_track_id", ~F.coalesce(F.col("track_id").rlike(TRACK_ID), F.lit(False))),
    ]
    return rows, rules


SONG_OUT = ["track_id", "artist_id", "duration"]


def check_songs(songs: DataFrame) -> DataFrame:
    return check_rows(songs, song_rules)


def validate_songs(songs: DataFrame):
    """``(clean, failures)`` for song records."""
    return split_checked(check_songs(songs), SONG_OUT)


def reason_counts(failures: DataFrame) -> DataFrame:
    """Failing rows per reason."""
    return failures.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
