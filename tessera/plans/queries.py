"""Questions answered directly from a folder of Parquet tables.

Each function takes a SparkSession and the folder holding ``flights.parquet``,
``airlines.parquet``, ``airports.parquet``, ``text_lines.parquet`` and
``songs.parquet``, and returns a lazy DataFrame (k-means functions run their passes
first and return the small result).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog import read_table
from tessera.operators import audit, connections, forecast, journeys, monthly, ordering, planned, routes, text, validate
from tessera.operators.legs import REQUIRED_FOR_LEGS, completed_flights, drop_incomplete, flight_legs, in_period, in_year
from tessera.session import fresh_dir


def _flights(spark, base):
    return read_table(spark, base, "flights")


def _lines(spark, base):
    return read_table(spark, base, "text_lines")


def _songs(spark, base):
    return read_table(spark, base, "songs")


def _period_legs(spark, base):
    return flight_legs(_flights(spark, base)).transform(in_period)


# ------------------------------------------------------------------------------ text


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every token over all lines."""
    return text.word_count(_lines(spark, base))


def word_count_by_initial(spark: SparkSession, base: str) -> DataFrame:
    """Counts of tokens starting with m, n, o, p or q (either case), with their shard."""
    return text.word_count_by_initial(_lines(spark, base))


def word_count_by_initial_shard_totals(spark: SparkSession, base: str) -> DataFrame:
    """Distinct words and tokens per letter shard."""
    return text.shard_totals(text.word_count_by_initial(_lines(spark, base)))


def word_count_top_k(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens with rank."""
    return text.top_k(text.word_count(_lines(spark, base)), k)


def word_count_sorted_export(spark: SparkSession, base: str) -> DataFrame:
    """Every word with its count and its place in the order of the words' UTF-8 bytes."""
    return ordering.with_position(text.word_count(_lines(spark, base)), "word").select("position", "word", "count")


def distinctive_words_per_file(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` words that are frequent in each file and rare in the others."""
    return text.distinctive_words(_lines(spark, base), k)


def word_count_per_file(spark: SparkSession, base: str) -> DataFrame:
    """Token counts per source file."""
    w = text.words(_lines(spark, base), keep=["file_name"])
    return text.count_words(w, by=["file_name"])


def word_count_case_folded(spark: SparkSession, base: str) -> DataFrame:
    """Token counts ignoring case."""
    return text.case_folded_count(_lines(spark, base))


def text_token_summary(spark: SparkSession, base: str) -> DataFrame:
    """Corpus totals: lines, blank lines, tokens, distinct tokens, files."""
    return text.token_summary(_lines(spark, base))


def distinct_words_approx(spark: SparkSession, base: str) -> DataFrame:
    """Sketch estimate of the number of distinct tokens."""
    return text.distinct_words_estimate(_lines(spark, base))


def frequent_words_approx(spark: SparkSession, base: str, share: float = 0.001) -> DataFrame:
    """Tokens making up at least ``share`` of all tokens."""
    return text.frequent_words(_lines(spark, base), share)


# --------------------------------------------------------------------------- connections


def two_leg_delay_totals(spark: SparkSession, base: str) -> DataFrame:
    """Sum and count of ORD -> X -> JFK trip delays, June 2007 to May 2008, no direct legs."""
    return connections.delay_totals(_period_legs(spark, base))


def two_leg_mean_delay(spark: SparkSession, base: str) -> DataFrame:
    """Mean ORD -> X -> JFK trip delay over the period, direct legs allowed on both sides."""
    return connections.mean_delay(_period_legs(spark, base), exclude_direct=False)


def two_leg_connection_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every ORD -> X -> JFK connection of the period."""
    return connections.connection_pairs(_period_legs(spark, base))


def two_leg_delay_by_hub(spark: SparkSession, base: str) -> DataFrame:
    """Trips and delay per connecting airport."""
    return connections.delay_by_hub(_period_legs(spark, base))


def two_leg_delay_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Trips and delay per month of the period."""
    return connections.delay_by_month(_period_legs(spark, base))


def two_leg_delay_by_airline_pair(spark: SparkSession, base: str) -> DataFrame:
    """Trips and delay per pair of operating airlines."""
    return connections.delay_by_airline_pair(_period_legs(spark, base))


def two_leg_pairs_by_hub_day(spark: SparkSession, base: str) -> DataFrame:
    """First legs, second legs and trips per hub and day."""
    return connections.pairs_by_hub_day(_period_legs(spark, base))


def connections_all_routes(spark: SparkSession, base: str) -> DataFrame:
    """Two-leg connections between every origin and destination over the whole span."""
    return connections.all_routes(flight_legs(_flights(spark, base)))


def flight_legs_clean(spark: SparkSession, base: str) -> DataFrame:
    """Complete, flown legs over the whole span."""
    return flight_legs(_flights(spark, base))


def route_delay_summary(spark: SparkSession, base: str) -> DataFrame:
    """Flights, cancellations, diversions and mean delay per route."""
    return routes.route_summary(_flights(spark, base))


def airport_monthly_delay(spark: SparkSession, base: str) -> DataFrame:
    """Mean departure and arrival delay per origin airport and month."""
    return routes.airport_monthly_delay(_flights(spark, base))


# ------------------------------------------------------------------------------ monthly


def airline_monthly_delay(spark: SparkSession, base: str) -> DataFrame:
    """Ceiling of the mean arrival delay per airline and month of 2008."""
    m = monthly.monthly_delay(monthly.delay_rows(_flights(spark, base), 2008))
    return m.select("airline_id", "month", "n_flights", "avg_delay")


def airline_monthly_delay_all_years(spark: SparkSession, base: str) -> DataFrame:
    """Ceiling of the mean arrival delay per airline, year and month."""
    m = monthly.monthly_delay(monthly.delay_rows(_flights(spark, base), None), by=["year"])
    return m.select("year", "airline_id", "month", "n_flights", "avg_delay")


def airline_monthly_report(spark: SparkSession, base: str) -> DataFrame:
    """One 2008 report line per airline with its MD5 output shard."""
    return monthly.airline_report(_flights(spark, base))


def airline_shard_assignment(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The MD5 shard of every airline id."""
    return monthly.shard_assignment(_flights(spark, base), n)


def airline_monthly_report_named(spark: SparkSession, base: str) -> DataFrame:
    """The 2008 report with carrier code and airline name."""
    rep = monthly.airline_report(_flights(spark, base)).select("airline_id", "report")
    return monthly.named_report(rep, read_table(spark, base, "airlines"))


def airline_yearly_reports(spark: SparkSession, base: str) -> DataFrame:
    """Report lines per airline for every year."""
    m = monthly.monthly_delay(monthly.delay_rows(_flights(spark, base), None), by=["year"])
    return monthly.monthly_report(m, by=["year"]).select("year", "airline_id", "report")


def airline_delay_rank(spark: SparkSession, base: str) -> DataFrame:
    """Airlines ranked by mean delay within each month of 2008."""
    return monthly.delay_rank(_flights(spark, base))


def airline_status_rates(spark: SparkSession, base: str) -> DataFrame:
    """Cancelled and diverted shares per airline and month of 2008."""
    return monthly.status_rates(_flights(spark, base))


def airline_delay_causes(spark: SparkSession, base: str) -> DataFrame:
    """Minutes of late arrival charged to each cause per airline and month of 2008."""
    return monthly.delay_causes(_flights(spark, base))


def airline_on_time_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of flown flights arriving less than 15 minutes late, per airline and month."""
    return monthly.on_time_rates(_flights(spark, base))


def monthly_delay_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of delay per airline and month of 2008."""
    return monthly.delay_quantiles(_flights(spark, base))


def airline_monthly_delay_current(spark: SparkSession, base: str) -> DataFrame:
    """2008 monthly means over each flight's current report only."""
    flights = _flights(spark, base)
    latest = audit.latest_reports(flights, extra=["airline_id", "year", "month"])
    rows = monthly.delay_rows(latest, 2008)
    return monthly.monthly_delay(rows).select("airline_id", "month", "n_flights", "avg_delay")


# ------------------------------------------------------------------------------ audit


def flights_latest_reports(spark: SparkSession, base: str) -> DataFrame:
    """The current report of every flight."""
    return audit.latest_reports(_flights(spark, base))


def flight_report_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Flights reported more than once, first and current delay."""
    return audit.report_revisions(_flights(spark, base))


def report_arrival_lag(spark: SparkSession, base: str) -> DataFrame:
    """How late reports arrive per flight month."""
    return audit.arrival_lag(_flights(spark, base))


def flight_records_validate(spark: SparkSession, base: str) -> DataFrame:
    """Failing flight rows with the rule they break."""
    _, failures = validate.validate_flights(_flights(spark, base), read_table(spark, base, "airlines"),
                                            read_table(spark, base, "airports"))
    return failures


def song_records_validate(spark: SparkSession, base: str) -> DataFrame:
    """Failing song rows with the rule they break."""
    _, failures = validate.validate_songs(_songs(spark, base))
    return failures


def earliest_arrivals_same_day(spark: SparkSession, base: str, start: str = "ORD") -> DataFrame:
    """Earliest arrival at every airport that can be reached from ``start`` within each date."""
    return journeys.earliest_arrivals(flight_legs(_flights(spark, base)), start).select(
        "flight_date", "dest", "arr_time", "n_legs", "direct_arr_time")


def aircraft_turnaround_delays(spark: SparkSession, base: str) -> DataFrame:
    """Per airport, how often aircraft passed a late arrival on to their next departure."""
    flown = completed_flights(drop_incomplete(_flights(spark, base), REQUIRED_FOR_LEGS))
    return journeys.turnaround_delays(flown)


def planned_connection_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """How planned ORD -> X -> JFK trips of the study period turned out, per hub."""
    return planned.planned_outcomes(in_period(_flights(spark, base)))


def arrival_delay_forecast(spark: SparkSession, base: str, model_dir: str | None = None) -> DataFrame:
    """The arrival delay of every 2008 flight, forecast at take-off from the flights of 2007.

    The fitted model is saved in ``model_dir`` (a new folder by default) and scored from there.
    """
    flights = _flights(spark, base)
    path = model_dir or fresh_dir(spark, "delay-model")
    forecast.learn_delays(in_year(flights, 2007)).write().save(path)
    return forecast.forecast_delays(in_year(flights, 2008), PipelineModel.load(path)).select(
        "flight_date", "unique_carrier", "flight_num", "origin", "dep_delay", "taxi_out", "arr_delay", "predicted_delay")


def connection_layover_histogram(spark: SparkSession, base: str, width: int = 30) -> DataFrame:
    """ORD -> X -> JFK trips and their delay per band of layover length."""
    return connections.layover_histogram(_period_legs(spark, base), width)


# ------------------------------------------------------------------------------ songs


# Quantiles that guide the choice of starting centroids.
DURATION_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
