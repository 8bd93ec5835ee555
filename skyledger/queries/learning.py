"""Queries for ML models trained across all cities. They are tested on holdout accuracy instead of against SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.similarity import find_similar_cities, weekly_profiles
from skyledger.operators.suspects import score_suspect_readings
from skyledger.plans import learning
from skyledger.queries.common import AS_OF, read_city_days
from skyledger.sources.inputs import read_input, read_inputs
from skyledger.sources.warehouse import Warehouse

# Train/test split: models train on data before this date.
SPLIT_DATE = date(2025, 8, 1)


def pooled_temperature_model(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Predict next-day maximum temperatures with one pooled model, so that short series benefit from long ones."""
    observations, locations = read_inputs(spark, data_dir, "observations", "locations")
    return learning.predict_next_day_temperatures(
        Warehouse.scratch(spark), observations, locations, split_date
    )


def rain_tomorrow_probability(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Return the predicted next-day rain probability alongside the observed outcome."""
    return learning.predict_rain_probabilities(
        Warehouse.scratch(spark),
        read_input(spark, data_dir, "observations"),
        split_date,
    )


def estimate_temp_min(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Estimate daily minimum temperatures for the raw table with a model trained on ``minmax_observations``."""
    minmax, observations = read_inputs(
        spark, data_dir, "minmax_observations", "observations"
    )
    return learning.estimate_minimums(
        Warehouse.scratch(spark), minmax, observations, split_date
    )


def climate_clusters(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Group cities into six clusters by temperature, daily range and rain frequency over the lookback window."""
    return learning.cluster_by_weather(
        Warehouse.scratch(spark), read_input(spark, data_dir, "observations"), as_of
    )


def similar_weather_cities(
    spark: SparkSession, data_dir: str, start_date: date = date(2025, 6, 2)
) -> DataFrame:
    """Find each city's five approximate nearest neighbours by weekly temperature profile, regardless of location."""
    return find_similar_cities(
        weekly_profiles(read_city_days(spark, data_dir), start_date)
    )


def suspect_reading_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct, plausible temperature or rain reading against its city, season and neighbourhood."""
    return score_suspect_readings(
        *read_inputs(spark, data_dir, "observations", "locations")
    )
