"""Arrival delays forecast at take-off, by a linear model that is fitted in one distributed pass."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Known once the wheels are off the ground. Airline, airports and season add nothing to these.
TAKE_OFF_FIELDS = ["dep_delay", "taxi_out"]


def known_at_take_off(flights: DataFrame) -> DataFrame:
    """Flights that have taken off, with all that a forecast needs."""
    return flights.dropna(subset=TAKE_OFF_FIELDS)


def learn_delays(flights: DataFrame) -> PipelineModel:
    """The least-squares model of ``arr_delay``; flights without one are left out.

    Save it with ``model.write().save(path)``; ``PipelineModel.load(path)`` brings it back in
    any later session.
    """
    landed = known_at_take_off(flights).where(F.col("arr_delay").isNotNull()).select(*TAKE_OFF_FIELDS, "arr_delay")
    features = VectorAssembler(inputCols=TAKE_OFF_FIELDS, outputCol="take_off_fields")
    line = LinearRegression(featuresCol="take_off_fields", labelCol="arr_delay", predictionCol="predicted_delay", solver="normal")
    return Pipeline(stages=[features, line]).fit(landed)


def forecast_delays(flights: DataFrame, model: PipelineModel) -> DataFrame:
    """Flights that have taken off, with ``predicted_delay`` in minutes, negative for early."""
    return model.transform(known_at_take_off(flights)).drop("take_off_fields")
