"""Physical plans keep the properties the library relies on at scale."""

import pytest

from tessera.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


AGGREGATING = ["word_count", "word_count_per_file", "word_count_by_initial", "two_leg_delay_totals",
               "two_leg_delay_by_airline_pair", "connections_all_routes", "airline_monthly_report",
               "airline_monthly_delay", "airline_on_time_rate", "flights_latest_reports", "flight_report_revisions",
               "route_delay_summary", "flight_records_validate", "airline_delay_causes"]


@pytest.mark.parametrize("name", AGGREGATING)
def test_partial_aggregation_and_no_pair_products(spark, data_root, name):
    plan = _plan(getattr(queries, name)(spark, f"{data_root}/sf0.01"))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "partial_" in plan          # map-side combine before the shuffle
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


FLIGHT_COLUMNS_USED = {
    "two_leg_delay_totals": 8, "airline_monthly_report": 4, "route_delay_summary": 5,
    "report_arrival_lag": 3, "airline_monthly_delay": 4,
}


@pytest.mark.parametrize("name,n_cols", sorted(FLIGHT_COLUMNS_USED.items()))
def test_scans_read_only_needed_columns(spark, data_root, name, n_cols):
    plan = _plan(getattr(queries, name)(spark, f"{data_root}/sf0.01"))
    schemas = [line for line in plan.splitlines() if "ReadSchema: struct<" in line]
    assert schemas
    for line in schemas:
        fields = line.split("ReadSchema: struct<", 1)[1]
        assert fields.count(":") <= n_cols


@pytest.mark.parametrize("name", ["two_leg_delay_totals", "airline_monthly_delay", "airline_status_rates"])
def test_filters_reach_the_scan(spark, data_root, name):
    plan = _plan(getattr(queries, name)(spark, f"{data_root}/sf0.01"))
    pushed = [line for line in plan.splitlines() if "PushedFilters: [" in line]
    assert pushed and all("PushedFilters: []" not in line for line in pushed)


def test_connection_sweep_scans_flights_once(spark, data_root):
    plan = _plan(queries.two_leg_delay_by_airline_pair(spark, f"{data_root}/sf0.01"))
    assert plan.count("FileScan parquet") == 1


def test_hot_word_and_hot_airline(spark):
    # Made-up corpus where one word is a third of all tokens.
    from tessera.operators import monthly, text
    lines = spark.createDataFrame([("the the the cat sat on a mat",)] * 3000, "value string")
    counts = {r["word"]: r["count"] for r in text.word_count(lines.repartition(16)).collect()}
    assert counts["the"] == 9000 and sum(counts.values()) == 24000
    # Made-up delays where one airline holds most rows.
    rows = [(2008, 1, 1, float(i % 7)) for i in range(5000)] + [(2008, 2, 1, 3.0)] * 10
    df = spark.createDataFrame(rows, "year int, airline_id int, month int, arr_delay_minutes double")
    got = {r["airline_id"]: r["n_flights"] for r in monthly.monthly_delay(monthly.delay_rows(df.repartition(8))).collect()}
    assert got == {1: 5000, 2: 10}
