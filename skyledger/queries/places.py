"""Spatial queries: nearest cities, neighbour comparison and imputation, the grid map and storm systems."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import spatial, storms
from skyledger.operators.nearest import nearest_neighbours
from skyledger.queries.common import AS_OF, DAYS_CTE, read_city_days, read_days_by_city
from skyledger.sources.inputs import read_input, read_inputs

_VALID_LOCATIONS_CTE = "placed AS (SELECT * FROM locations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)"

_NEAREST_CTE = f"""{_VALID_LOCATIONS_CTE},
distances AS (
    SELECT a.city, b.city AS neighbour,
           2 * 6371 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS distance_km
    FROM placed a JOIN placed b ON a.city != b.city
),
nearest AS (
    SELECT city, row_number() OVER (PARTITION BY city ORDER BY round(distance_km, 6), neighbour)::INT AS near_rank,
           neighbour, distance_km
    FROM distances
)"""


def nearest_cities(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find each city's ``k`` nearest neighbours by great-circle distance, with no distance limit."""
    return nearest_neighbours(read_input(spark, data_dir, "locations"), k)


NEAREST_CITIES_SQL = f"WITH {_NEAREST_CTE} SELECT * FROM nearest WHERE near_rank <= 3"


def neighbour_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's ``temp_max`` with its nearest neighbour's: bias, mean absolute difference and correlation."""
    return spatial.compare_with_nearest(
        read_days_by_city(spark, data_dir), read_input(spark, data_dir, "locations")
    )


NEIGHBOUR_COMPARISON_SQL = f"""
WITH {DAYS_CTE}, {_NEAREST_CTE},
pairs AS (SELECT city, neighbour FROM nearest WHERE near_rank = 1),
shared AS (
    SELECT p.city, a.temp_max AS x, b.temp_max AS y
    FROM pairs p JOIN days a ON a.city = p.city JOIN days b ON b.city = p.neighbour AND b.obs_date = a.obs_date
    WHERE x + y IS NOT NULL
)
SELECT city, neighbour, count(x) AS n_days, avg(x - y) AS mean_difference, avg(abs(x - y)) AS mean_abs_difference,
       CASE WHEN count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs LEFT JOIN shared USING (city) GROUP BY city, neighbour
"""


def neighbour_gap_fill(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Impute each city's missing mean temperatures in the lookback window from its five nearest neighbours."""
    locations = read_input(spark, data_dir, "locations")
    return spatial.impute_from_neighbours(
        read_city_days(spark, data_dir), locations, as_of
    )


NEIGHBOUR_GAP_FILL_SQL = f"""
WITH {DAYS_CTE}, {_NEAREST_CTE},
known AS (SELECT * FROM days WHERE temp_mean IS NOT NULL),
wanted AS (SELECT city, DATE '2025-06-02' + unnest(range(91))::INT AS obs_date FROM placed),
missing AS (SELECT * FROM wanted ANTI JOIN known USING (city, obs_date)),
donors AS (
    SELECT n.city, obs_date, temp_mean, 1 / greatest(distance_km, 1) ** 2 AS weight
    FROM nearest n JOIN known k ON k.city = n.neighbour WHERE near_rank <= 5
)
SELECT city, obs_date, count(weight)::INT AS n_donors, sum(weight * temp_mean) / sum(weight) AS temp_estimate
FROM missing LEFT JOIN donors USING (city, obs_date) GROUP BY city, obs_date
"""


def grid_cell_daily_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily temperature and precipitation by one-degree grid cell for the dashboard's map layer."""
    return spatial.grid_map(
        read_days_by_city(spark, data_dir), read_input(spark, data_dir, "locations")
    )


GRID_CELL_DAILY_MAP_SQL = f"""
WITH {DAYS_CTE}, {_VALID_LOCATIONS_CTE}
SELECT floor(latitude)::INT AS cell_lat, (floor(longitude)::INT + 180) % 360 - 180 AS cell_lon, obs_date,
       count(*) AS n_cities, avg(temp_mean) AS avg_temp, max(temp_max) AS highest_temp,
       avg(precipitation) AS avg_precipitation
FROM days JOIN placed USING (city) GROUP BY ALL
"""


def storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group heavy rain in adjacent grid cells and days into storm systems, with their duration, extent and peak."""
    return storms.storm_systems(
        *read_inputs(spark, data_dir, "observations", "locations")
    )
