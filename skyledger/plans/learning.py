"""Jobs for models pooled across cities: train on data before a split date, persist, and score with the stored model."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, lit

from skyledger.functions.dates import LOOKBACK_DAYS
from skyledger.operators import clusters, pooled
from skyledger.operators.observations import days_by_city, trailing_window
from skyledger.schemas import DAY_KEY, MEASURES
from skyledger.sources.scratch import materialize
from skyledger.sources.warehouse import Warehouse

TEMPERATURE_MODEL = "next_day_temperature_model"
RAIN_MODEL = "rain_chance_model"
TEMP_MIN_MODEL = "temp_min_model"
TEMP_MIN_ESTIMATES = "temp_min_estimates"
WEATHER_TYPES = "weather_types"


def _train_and_store(
    warehouse: Warehouse,
    table_name: str,
    model: pooled.LinearModel,
    examples: DataFrame,
    split_date: date,
) -> Column:
    """Fit and persist a model, and return a prediction expression that uses the stored coefficients."""
    warehouse.materialize_table(
        table_name, model.fit(examples.where(col("obs_date") < split_date))
    )
    return model.predict(warehouse.read(table_name))


def predict_next_day_temperatures(
    warehouse: Warehouse,
    observations: DataFrame,
    locations: DataFrame,
    split_date: date,
) -> DataFrame:
    """Train a next-day maximum temperature model on days before ``split_date``, and forecast each day from then on."""
    examples = materialize(
        pooled.build_temperature_examples(
            days_by_city(observations, ["temp_max"]), locations
        )
    )
    predicted_change = _train_and_store(
        warehouse,
        TEMPERATURE_MODEL,
        pooled.TEMPERATURE_CHANGE_GLM,
        examples,
        split_date,
    )
    return examples.where(col("obs_date") >= split_date).select(
        *DAY_KEY,
        "actual",
        "previous_temp",
        (col("previous_temp") + predicted_change).alias("forecast")
    )


def predict_rain_probabilities(
    warehouse: Warehouse, observations: DataFrame, split_date: date
) -> DataFrame:
    """Train a wet-day probability model on days before ``split_date``, and score each day from then on."""
    examples = materialize(
        pooled.build_rain_examples(days_by_city(observations, ["precipitation"]))
    )
    probability = _train_and_store(
        warehouse, RAIN_MODEL, pooled.RAIN_PROBABILITY_GLM, examples, split_date
    )
    return examples.where(col("obs_date") >= split_date).select(
        *DAY_KEY, expr("label = 1 AS rained"), probability.alias("probability")
    )


def estimate_minimums(
    warehouse: Warehouse, minmax: DataFrame, observations: DataFrame, split_date: date
) -> DataFrame:
    """Train on ``minmax`` rows before ``split_date``, and estimate daily minimum temperatures for ``observations``.

    The estimates are written to a separate table so that they are not mistaken for measurements.
    """
    examples = materialize(
        pooled.build_temp_min_examples(days_by_city(minmax, [*MEASURES, "temp_min"]))
    )
    predicted_offset = _train_and_store(
        warehouse, TEMP_MIN_MODEL, pooled.TEMP_MIN_OFFSET_GLM, examples, split_date
    )
    estimate = col("temp_mean") - greatest(predicted_offset, lit(0.0))
    features = pooled.build_temp_min_features(days_by_city(observations))
    warehouse.materialize_table(
        TEMP_MIN_ESTIMATES,
        features.select(
            *DAY_KEY, "temp_max", "temp_mean", estimate.alias("temp_min_estimate")
        ),
    )
    return warehouse.read(TEMP_MIN_ESTIMATES)


def cluster_by_weather(
    warehouse: Warehouse,
    observations: DataFrame,
    as_of: date,
    days: int = LOOKBACK_DAYS,
    k: int = 6,
) -> DataFrame:
    """Cluster cities into ``k`` weather types over the lookback window, and write the cluster means."""
    features = clusters.climate_features(
        days_by_city(trailing_window(observations, as_of, days))
    )
    clustered = clusters.weather_types(features, k)
    warehouse.materialize_table(WEATHER_TYPES, clusters.cluster_means(clustered))
    return clustered
