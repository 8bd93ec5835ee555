"""Shared helpers for the built-in queries: default dates, warehouse setup and CTEs for the equivalent SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.observations import city_days, days_by_city
from skyledger.schemas import INPUTS
from skyledger.sources.inputs import get_input_path, read_input
from skyledger.sources.warehouse import Warehouse

# The latest date in the raw table, and the latest nightly run with recorded archive responses.
AS_OF = date(2025, 8, 31)
LAST_NIGHT = date(2025, 9, 17)


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a scratch warehouse and register the given input tables in it without copying their data."""
    warehouse = Warehouse.scratch(spark)
    for table_name in table_names:
        warehouse.adopt_table(
            table_name, get_input_path(data_dir, table_name), INPUTS[table_name]
        )
    return warehouse


def read_city_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table as one row per city and date."""
    return city_days(read_input(spark, data_dir, "observations"))


def read_days_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table as one row per city and date, partitioned by city for time series operations."""
    return days_by_city(read_input(spark, data_dir, "observations"))


def cleaned_sql(table: str, columns: str = "temp_max temp_mean precipitation") -> str:
    """Build a DuckDB subquery that reads ``table`` and replaces non-finite values in ``columns`` with null."""
    replacements = ", ".join(
        f"IF(isfinite({name}), {name}, NULL) AS {name}" for name in columns.split()
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


RAW_CTE = f"raw AS {cleaned_sql('observations')}"
LOADS_CTE = f"loads AS {cleaned_sql('observation_loads')}"
HISTORY_CTE = f"history AS {cleaned_sql('observation_history')}"
ISSUED_CTE = f"issued AS (SELECT DISTINCT * FROM {cleaned_sql('issued_forecasts', 'forecast lower_bound upper_bound')})"

DAYS_CTE = f"""{RAW_CTE},
days AS (
    SELECT city, obs_date, max(temp_max) AS temp_max, max(temp_mean) AS temp_mean,
           max(precipitation) AS precipitation
    FROM raw WHERE city IS NOT NULL AND obs_date IS NOT NULL GROUP BY ALL
)"""

SERIES_CTE = f"""{DAYS_CTE},
slots AS (
    SELECT city, 'temp_max' AS target_name, obs_date AS ds, temp_max AS y FROM days
    UNION ALL SELECT city, 'precipitation', obs_date, precipitation FROM days
),
series AS (SELECT * FROM slots WHERE y IS NOT NULL)"""

LATEST_CTE = f"""{LOADS_CTE},
latest AS (
    SELECT * FROM loads
    QUALIFY row_number() OVER (PARTITION BY city, obs_date ORDER BY fetched_at DESC, load_id DESC) = 1
)"""

RESPONSES_CTE = r"""
documents AS (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc FROM archive_responses),
arrays AS (
    SELECT *, json_extract(doc, '$.daily.time[*]') AS times,
           json_extract(doc, '$.daily.temperature_2m_max[*]') AS highs,
           json_extract(doc, '$.daily.temperature_2m_mean[*]') AS means,
           json_extract(doc, '$.daily.precipitation_sum[*]') AS rains
    FROM documents
),
answers AS (
    SELECT *, CASE
        WHEN body IS NULL OR body = '' THEN 'no_answer'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN json_type(doc, '$.daily') IS DISTINCT FROM 'OBJECT' THEN 'no_daily'
        WHEN json_type(doc, ['$.daily.time', '$.daily.temperature_2m_max', '$.daily.temperature_2m_mean',
                             '$.daily.precipitation_sum']) IS DISTINCT FROM ['ARRAY', 'ARRAY', 'ARRAY', 'ARRAY']
            THEN 'missing_array'
        WHEN len(times) != len(highs) OR len(times) != len(means) OR len(times) != len(rains)
            THEN 'uneven_arrays'
        WHEN len(list_filter(times, lambda t: (regexp_full_match(t ->> '$', '\d{4}-\d\d-\d\d')
                                               AND try_cast(t ->> '$' AS DATE) IS NOT NULL) IS NOT TRUE)) > 0
            THEN 'bad_date'
        WHEN len(list_filter(highs || means || rains,
                             lambda v: json_type(v) NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'))) > 0
            THEN 'bad_value'
    END AS defect
    FROM arrays
),
entries AS (
    SELECT response_id, unnest(range(len(times)))::INT AS day_index, city,
           (unnest(times) ->> '$')::DATE AS obs_date, unnest(highs)::DOUBLE AS temp_max,
           unnest(means)::DOUBLE AS temp_mean, unnest(rains)::DOUBLE AS precipitation, fetched_at
    FROM answers WHERE defect IS NULL
)"""
