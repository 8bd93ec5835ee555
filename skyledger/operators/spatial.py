"""Spatial operators: nearest-neighbour comparison, imputation and grid aggregation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from skyledger.functions.dates import LOOKBACK_DAYS
from skyledger.functions.geo import grid_cell, has_valid_coordinates
from skyledger.operators.coverage import find_missing_days
from skyledger.operators.joins import hint_sort_merge
from skyledger.operators.nearest import nearest_neighbours
from skyledger.operators.observations import trailing_window
from skyledger.schemas import DAY_KEY
from skyledger.sources.scratch import materialize


def city_cells(locations: DataFrame, degrees: int = 1) -> DataFrame:
    """Return the grid cell of each city with valid coordinates."""
    return locations.where(has_valid_coordinates()).select("city", *grid_cell(degrees))


def grid_map(days: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate temperature and precipitation per one-degree cell and day, weighting cities equally."""
    return (
        days.join(city_cells(locations), "city")
        .groupBy("cell_lat", "cell_lon", "obs_date")
        .agg(
            count("*").alias("n_cities"),
            avg("temp_mean").alias("avg_temp"),
            F.max("temp_max").alias("highest_temp"),
            avg("precipitation").alias("avg_precipitation"),
        )
    )


def compare_with_nearest(days: DataFrame, locations: DataFrame) -> DataFrame:
    """Compare each geolocated city's ``temp_max`` with its nearest neighbour's, on days when both are non-null."""
    observed = days.where("temp_max IS NOT NULL")
    city_temps = observed.selectExpr(*DAY_KEY, "temp_max AS own")
    neighbour_temps = observed.selectExpr(
        "city AS neighbour", "obs_date", "temp_max AS theirs"
    )
    pairs = materialize(nearest_neighbours(locations, 1).select("city", "neighbour"))
    # The second join key includes the date, which avoids skew when one city is the nearest neighbour of many.
    joined = pairs.join(hint_sort_merge(city_temps), "city").join(
        hint_sort_merge(neighbour_temps), ["neighbour", "obs_date"]
    )
    stats = joined.groupBy("city").agg(
        count("*").alias("n_days"),
        expr("avg(own - theirs) AS mean_difference"),
        expr("avg(abs(own - theirs)) AS mean_abs_difference"),
        expr(
            "IF(count(*) < 3, NULL, try_divide(covar_pop(own, theirs), stddev_pop(own) * stddev_pop(theirs)))"
        ).alias("correlation"),
    )
    return pairs.join(stats, "city", "left").fillna({"n_days": 0})


def impute_from_neighbours(
    days: DataFrame,
    locations: DataFrame,
    as_of: date,
    lookback: int = LOOKBACK_DAYS,
    k: int = 5,
) -> DataFrame:
    """Impute missing ``temp_mean`` in the lookback window from the ``k`` nearest neighbours' non-null values.

    Donors are weighted by inverse squared distance, with a minimum distance of one kilometre.
    """
    observed = trailing_window(days, as_of, lookback).where("temp_mean IS NOT NULL")
    missing = find_missing_days(
        observed,
        locations.where(has_valid_coordinates()).select("city"),
        as_of,
        lookback,
    )
    weights = nearest_neighbours(locations, k).selectExpr(
        "city", "neighbour", "pow(greatest(distance_km, 1), -2) AS weight"
    )
    donors = observed.selectExpr("city AS neighbour", "obs_date", "temp_mean")
    return (
        missing.join(weights, "city", "left")
        .join(hint_sort_merge(donors), ["neighbour", "obs_date"], "left")
        .groupBy(*DAY_KEY)
        .agg(
            expr("int(count(temp_mean)) AS n_donors"),
            expr(
                "sum(weight * temp_mean) / sum(weight) FILTER (WHERE temp_mean IS NOT NULL) AS temp_estimate"
            ),
        )
    )
