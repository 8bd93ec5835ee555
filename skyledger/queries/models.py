"""Queries for the summary and rolling models, their data tests, and their incremental and calendar variants."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.rolling import calendar_rolling
from skyledger.operators.summary import weather_summary
from skyledger.plans import transform, upsert
from skyledger.plans.raw import RAW, RAW_MINMAX
from skyledger.queries.common import (
    DAYS_CTE,
    LATEST_CTE,
    RAW_CTE,
    cleaned_sql,
    read_days_by_city,
    create_scratch_warehouse,
)
from skyledger.schemas import DAY_KEY
from skyledger.sources.inputs import read_input
from skyledger.sources.warehouse import Warehouse


def city_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary view: record count, average temperatures and total precipitation per city."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW_MINMAX)
    transform.rebuild_summary_view(warehouse)
    return warehouse.table_scan(transform.SUMMARY_VIEW)


CITY_SUMMARY_VIEW_SQL = f"""
SELECT city, count(*) AS total_records, avg(temp_max) AS avg_max_temp, avg(temp_min) AS avg_min_temp,
       avg((temp_max + temp_min) / 2) AS avg_mean_temp, sum(precipitation) AS total_precipitation
FROM {cleaned_sql("minmax_observations", "temp_max temp_min precipitation")}
GROUP BY city
"""


def raw_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw table by city. It has no ``temp_min``, so the two averages that depend on it are null."""
    return weather_summary(read_input(spark, data_dir, "observations"))


RAW_TABLE_SUMMARY_SQL = f"""
WITH {RAW_CTE}
SELECT city, count(*) AS total_records, avg(temp_max) AS avg_max_temp, NULL::DOUBLE AS avg_min_temp,
       NULL::DOUBLE AS avg_mean_temp, sum(precipitation) AS total_precipitation
FROM raw GROUP BY city
"""


def rolling_metrics_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling view: each raw row with its 7-row moving average temperature and precipitation total."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW)
    transform.rebuild_rolling_view(warehouse)
    return warehouse.table_scan(transform.ROLLING_VIEW)


ROLLING_METRICS_VIEW_SQL = f"""
WITH {RAW_CTE}
SELECT city, obs_date, temp_mean, avg(temp_mean) OVER w AS moving_avg_temp,
       sum(precipitation) OVER w AS rolling_precipitation
FROM raw WINDOW w AS (PARTITION BY city ORDER BY obs_date, temp_mean, precipitation ROWS 6 PRECEDING)
"""


def rebuild_models_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform job and return the not-null and unique key test results for each rebuilt view."""
    return transform.run_transform(
        create_scratch_warehouse(spark, data_dir, RAW, RAW_MINMAX)
    ).results


REBUILD_MODELS_AND_TEST_SQL = """
WITH results(model_name, check_name, n_failures) AS (
    SELECT 'rolling', 'city_not_null', count(*) FROM observations WHERE city IS NULL
    UNION ALL SELECT 'rolling', 'date_not_null', count(*) FROM observations WHERE obs_date IS NULL
    UNION ALL SELECT 'rolling', 'key_unique', count(*) FROM (
        SELECT city, obs_date FROM observations WHERE city IS NOT NULL AND obs_date IS NOT NULL
        GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'summary', 'city_not_null', least(count(*), 1) FROM minmax_observations WHERE city IS NULL
    UNION ALL SELECT 'summary', 'key_unique', 0
)
SELECT *, n_failures = 0 AS passed FROM results
"""


def incremental_rolling_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the rolling metrics and return the rows whose window includes a new or revised day."""
    warehouse = Warehouse.scratch(spark)
    upsert.seed_metrics(warehouse, read_input(spark, data_dir, "observations"))
    updated = upsert.refresh_metrics(
        warehouse, read_input(spark, data_dir, "observation_loads")
    )
    return updated.select(*DAY_KEY, "moving_avg_temp", "rolling_precipitation")


INCREMENTAL_ROLLING_REFRESH_SQL = f"""
WITH {DAYS_CTE}, {LATEST_CTE},
updated AS (
    SELECT city, obs_date, temp_mean, precipitation, false AS touched
    FROM days ANTI JOIN latest USING (city, obs_date)
    UNION ALL
    SELECT city, obs_date, l.temp_mean, l.precipitation,
           d.city IS NULL OR [l.temp_mean, l.precipitation] IS DISTINCT FROM [d.temp_mean, d.precipitation]
    FROM latest l LEFT JOIN days d USING (city, obs_date)
)
SELECT city, obs_date, avg(temp_mean) OVER w AS moving_avg_temp, sum(precipitation) OVER w AS rolling_precipitation
FROM updated WINDOW w AS (PARTITION BY city ORDER BY obs_date ROWS 6 PRECEDING)
QUALIFY bool_or(touched) OVER w
"""


def calendar_rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling metrics over 7 and 30 calendar days, so that missing dates do not widen the windows."""
    return calendar_rolling(read_days_by_city(spark, data_dir))


CALENDAR_ROLLING_METRICS_SQL = f"""
WITH {DAYS_CTE},
calendar AS (
    SELECT city, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM days GROUP BY city
)
SELECT city, obs_date, count(days.city) OVER w7 AS n_days_7,
       avg(temp_mean) OVER w7 AS avg_temp_7, avg(temp_mean) OVER w30 AS avg_temp_30,
       sum(precipitation) OVER w7 AS precipitation_7, sum(precipitation) OVER w30 AS precipitation_30
FROM calendar LEFT JOIN days USING (city, obs_date)
WINDOW w7 AS (PARTITION BY city ORDER BY obs_date RANGE 6 PRECEDING),
       w30 AS (PARTITION BY city ORDER BY obs_date RANGE 29 PRECEDING)
"""
