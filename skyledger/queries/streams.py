"""Streaming queries. Each replays an input table in several batches, restarting the stream between them."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.upsert import stored_metrics
from skyledger.queries.common import RESPONSES_CTE, ISSUED_CTE, LATEST_CTE, LOADS_CTE
from skyledger.schemas import DAY_KEY, MEASURES
from skyledger.sources.inputs import read_input
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import (
    alerts,
    history,
    ingest,
    landing,
    metrics,
    monitor,
    outages,
    summary,
)
from skyledger.streaming.runner import StreamJob, replay


def _run_stream_replay(
    spark: SparkSession, data_dir: str, job: StreamJob, table: str
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    replay(job, warehouse, read_input(spark, data_dir, table))
    return warehouse


def stream_ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert archive responses as they arrive and return the latest record for each city and date."""
    warehouse = _run_stream_replay(spark, data_dir, ingest.JOB, "archive_responses")
    return (
        ingest.answered_days(warehouse)
        .read()
        .select(*DAY_KEY, *MEASURES, "response_id")
    )


STREAM_INGEST_RESPONSES_SQL = f"""
WITH {RESPONSES_CTE}
SELECT city, obs_date, temp_max, temp_mean, precipitation, response_id FROM entries
QUALIFY row_number() OVER (
    PARTITION BY city, obs_date ORDER BY fetched_at DESC, response_id DESC, day_index DESC) = 1
"""


def stream_fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize failed archive requests into outages per city, each with its recovery time."""
    return outages.read_episodes(
        _run_stream_replay(spark, data_dir, outages.JOB, "archive_responses")
    )


STREAM_FETCH_OUTAGES_SQL = """
WITH failures AS (
    SELECT city, fetched_at,
           fetched_at >= lag(fetched_at) OVER (PARTITION BY city ORDER BY fetched_at) + INTERVAL 10 MINUTE AS apart
    FROM archive_responses WHERE http_status IS DISTINCT FROM 200
),
numbered AS (
    SELECT *, count(*) FILTER (apart) OVER (PARTITION BY city ORDER BY fetched_at) AS episode FROM failures
),
episodes AS (
    SELECT city, min(fetched_at) AS first_failure_at, max(fetched_at) AS last_failure_at, count(*) AS n_failures
    FROM numbered GROUP BY city, episode
)
SELECT *, (SELECT min(fetched_at) FROM archive_responses r
           WHERE r.city = e.city AND http_status = 200 AND fetched_at > last_failure_at) AS recovered_at
FROM episodes e
"""


def stream_land_loads_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each row to an append-only table exactly once, even if it is redelivered or arrives days late."""
    return landing.landed_loads(
        _run_stream_replay(spark, data_dir, landing.JOB, "observation_loads")
    )


STREAM_LAND_LOADS_ONCE_SQL = f"WITH {LOADS_CTE} SELECT DISTINCT * FROM loads"


def stream_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history by fetch time, inserting late-arriving batches in the correct order."""
    return history.live_history(
        _run_stream_replay(spark, data_dir, history.JOB, "observation_loads")
    ).read()


STREAM_SNAPSHOT_HISTORY_SQL = f"""
WITH {LOADS_CTE},
kept AS (
    SELECT *, [temp_mean, precipitation] AS checked FROM loads
    QUALIFY row_number() OVER (PARTITION BY city, obs_date, fetched_at ORDER BY load_id DESC) = 1
),
starts AS (
    SELECT * FROM kept
    QUALIFY checked IS DISTINCT FROM lag(checked) OVER (PARTITION BY city, obs_date ORDER BY fetched_at)
)
SELECT city, obs_date, temp_max, temp_mean, precipitation, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY city, obs_date ORDER BY fetched_at) AS valid_to
FROM starts
"""


def stream_rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain seven-row rolling metrics, recomputing subsequent rows when a day is revised or arrives late."""
    metrics_df = stored_metrics(
        _run_stream_replay(spark, data_dir, metrics.JOB, "observation_loads")
    ).read()
    return metrics_df.select(
        *DAY_KEY, "temp_mean", "moving_avg_temp", "rolling_precipitation"
    )


STREAM_ROLLING_METRICS_SQL = f"""
WITH {LATEST_CTE}
SELECT city, obs_date, temp_mean, avg(temp_mean) OVER w AS moving_avg_temp,
       sum(precipitation) OVER w AS rolling_precipitation
FROM latest WINDOW w AS (PARTITION BY city ORDER BY obs_date ROWS 6 PRECEDING)
"""


def stream_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running aggregates per city, replacing a day's earlier values when it is revised."""
    return summary.live_summary(
        _run_stream_replay(spark, data_dir, summary.JOB, "observation_loads")
    )


STREAM_CITY_SUMMARY_SQL = f"""
WITH {LATEST_CTE}
SELECT city, count(*) AS total_records, max(obs_date) AS last_date, avg(temp_max) AS avg_max_temp,
       max(temp_max) AS highest_temp, sum(precipitation) AS total_precipitation
FROM latest GROUP BY city
"""


def stream_forecast_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts active after all loads: actuals whose latest value is outside the forecast interval."""
    job = alerts.build_alert_job(read_input(spark, data_dir, "issued_forecasts"))
    return alerts.forecast_alerts(
        _run_stream_replay(spark, data_dir, job, "observation_loads")
    ).read()


STREAM_FORECAST_BREACHES_SQL = f"""
WITH {LATEST_CTE}, {ISSUED_CTE},
intervals AS (
    SELECT *, ts AS obs_date FROM issued WHERE lower_bound <= upper_bound
    QUALIFY issued_on = max(issued_on) OVER (PARTITION BY city, target_name, ts)
)
SELECT city, obs_date, target_name,
       CASE target_name WHEN 'temp_max' THEN temp_max WHEN 'precipitation' THEN precipitation END AS actual,
       issued_on, lower_bound, upper_bound, IF(actual < lower_bound, 'below', 'above') AS side
FROM latest JOIN intervals USING (city, obs_date) WHERE actual < lower_bound OR actual > upper_bound
"""


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly feed metrics: row volume, duplicates, missing values and late arrivals."""
    return monitor.feed_hours(
        _run_stream_replay(spark, data_dir, monitor.JOB, "observation_loads")
    ).read()


STREAM_LOAD_MONITOR_SQL = f"""
WITH {LOADS_CTE}
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_rows,
       count(*) - count(DISTINCT (load_id, obs_date)) AS n_repeats, count(DISTINCT city) AS n_cities,
       count(*) FILTER (temp_max + temp_mean + precipitation IS NULL) AS n_incomplete,
       count(*) FILTER (loaded_at > fetched_at + INTERVAL 1 HOUR) AS n_late
FROM loads GROUP BY hour_start
"""
