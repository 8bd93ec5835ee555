"""Ingestion queries: archive requests and responses, staging CSV files and the nightly run."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.observations import (
    city_counts,
    count_batch_rows,
    preview,
    reconcile,
)
from skyledger.operators.requests import audit_calls, plan_requests
from skyledger.plans import fetch, ingest, nightly, staging
from skyledger.plans.raw import RAW, create_raw_table, refresh_raw_table
from skyledger.queries.common import RESPONSES_CTE, DAYS_CTE, LAST_NIGHT
from skyledger.sources import staging_csv
from skyledger.sources.archive import (
    FetchPolicy,
    replay_recording,
    with_recorded_responses,
)
from skyledger.sources.inputs import read_input, read_inputs
from skyledger.sources.warehouse import Warehouse

_BATCHES_CTE = f"""{RESPONSES_CTE},
chosen AS (
    SELECT response_id, end_date AS as_of FROM answers SEMI JOIN locations USING (city)
    WHERE defect IS NULL AND end_date - start_date = 90
    QUALIFY row_number() OVER (PARTITION BY city, end_date ORDER BY fetched_at DESC, response_id DESC) = 1
),
batches AS (SELECT * FROM entries JOIN chosen USING (response_id))"""

_VALID_LINES_CTE = r"""
split AS (
    SELECT list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda f: nullif(IF(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) AS f
    FROM staging_lines WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){5}')
),
good_lines AS (
    SELECT f[5] AS city, try_cast(f[1] AS DATE) AS obs_date,
           try_cast(nullif(f[2], 'NaN') AS DOUBLE) AS temp_max,
           try_cast(nullif(f[3], 'NaN') AS DOUBLE) AS temp_mean,
           try_cast(nullif(f[4], 'NaN') AS DOUBLE) AS precipitation
    FROM split
    WHERE (f[1] IS NULL OR regexp_full_match(f[1], '\d{4}-\d\d-\d\d') AND try_cast(f[1] AS DATE) IS NOT NULL)
      AND len(list_filter(f[2:4], lambda v: NOT regexp_full_match(v, 'NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                            OR isinf(try_cast(v AS DOUBLE)))) = 0
)"""


def plan_archive_requests(
    spark: SparkSession, data_dir: str, as_of: date = LAST_NIGHT
) -> DataFrame:
    """Build each location's request for the lookback window: coordinates, date range, variables and time zone."""
    return plan_requests(read_input(spark, data_dir, "locations"), as_of)


PLAN_ARCHIVE_REQUESTS_SQL = """
SELECT city, latitude, longitude, '2025-06-19' AS start_date, '2025-09-17' AS end_date,
       'temperature_2m_max,temperature_2m_mean,precipitation_sum' AS daily, 'auto' AS timezone,
       coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS sendable
FROM locations
"""


def fetch_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fetch outcome per run date and location: first-try success, retried, failed or not called."""
    return audit_calls(*read_inputs(spark, data_dir, "archive_responses", "locations"))


FETCH_RUN_AUDIT_SQL = """
WITH calls AS (
    SELECT *, end_date AS as_of, coalesce(http_status = 200, false) AS ok
    FROM archive_responses WHERE end_date - start_date = 90
),
expected AS (SELECT unnest((SELECT list(DISTINCT as_of) FROM calls)) AS as_of, city FROM locations)
SELECT as_of, city, count(response_id) AS n_calls, count(*) FILTER (NOT ok) AS n_failed,
       min(fetched_at) FILTER (ok) AS first_success_at,
       CASE WHEN n_calls = 0 THEN 'not_called' WHEN n_calls = n_failed THEN 'failed'
            WHEN first(ok ORDER BY fetched_at, response_id) THEN 'first_try' ELSE 'retried' END AS outcome
FROM expected LEFT JOIN calls USING (as_of, city)
GROUP BY as_of, city
"""


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each recorded response. Invalid ones are quarantined with their body."""
    results, _ = ingest.validate_and_quarantine_responses(
        Warehouse.scratch(spark), read_input(spark, data_dir, "archive_responses")
    )
    return results


VALIDATE_RESPONSES_SQL = f"""
WITH {RESPONSES_CTE}
SELECT response_id, city,
       CASE WHEN defect = 'no_answer' THEN defect WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            ELSE coalesce(defect, 'ok') END AS verdict,
       IF(verdict = 'ok', len(times), NULL)::INT AS n_days
FROM answers
"""


def flatten_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all valid responses, including backfills, into typed daily rows tagged with their response ID."""
    warehouse = Warehouse.scratch(spark)
    ingest.store_response_days(
        warehouse, read_input(spark, data_dir, "archive_responses")
    )
    return warehouse.read(ingest.RESPONSE_DAYS)


FLATTEN_RESPONSES_SQL = f"WITH {RESPONSES_CTE} SELECT * FROM entries"


def daily_ingest_refresh(
    spark: SparkSession, data_dir: str, as_of: date = LAST_NIGHT
) -> DataFrame:
    """Ingest each location's latest valid response for ``as_of`` and return the refreshed raw table."""
    warehouse = Warehouse.scratch(spark)
    ingest.run_ingest(
        warehouse,
        *read_inputs(spark, data_dir, "locations", "archive_responses"),
        as_of,
    )
    return warehouse.read(RAW)


DAILY_INGEST_REFRESH_SQL = f"""
WITH {_BATCHES_CTE}
SELECT city, obs_date, temp_max, temp_mean, precipitation FROM batches WHERE as_of = DATE '2025-09-17'
"""


def fetch_to_csv_export(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 9, 16)
) -> DataFrame:
    """Export a nightly batch to staging CSV files and read it back."""
    warehouse = Warehouse.scratch(spark)
    staging_dir = warehouse.path("staging_csv")
    staging.export_csv(
        warehouse,
        *read_inputs(spark, data_dir, "locations", "archive_responses"),
        as_of,
        staging_dir,
    )
    return staging_csv.read_csv(spark, staging_dir)


FETCH_TO_CSV_EXPORT_SQL = f"""
WITH {_BATCHES_CTE}
SELECT obs_date, temp_max, temp_mean, precipitation, city FROM batches WHERE as_of = DATE '2025-09-16'
"""


def csv_load_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged lines as CSV files and return the raw table. Invalid lines are quarantined with a reason."""
    warehouse = Warehouse.scratch(spark)
    staging_dir = warehouse.path("staging_csv")
    staging_csv.write_lines(read_input(spark, data_dir, "staging_lines"), staging_dir)
    staging.load_csv(warehouse, staging_dir)
    return warehouse.read(RAW)


CSV_LOAD_REFRESH_SQL = f"WITH {_VALID_LINES_CTE} SELECT * FROM good_lines"


def reconcile_csv_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days per city that loading the staged lines would add, remove, change or leave unchanged."""
    lines, observations = read_inputs(spark, data_dir, "staging_lines", "observations")
    return reconcile(staging_csv.parse_valid_records(lines), observations)


RECONCILE_CSV_WITH_TABLE_SQL = f"""
WITH {DAYS_CTE}, {_VALID_LINES_CTE},
staged AS (
    SELECT city, obs_date, [max(temp_max), max(temp_mean), max(precipitation)] AS in_files
    FROM good_lines WHERE city IS NOT NULL AND obs_date IS NOT NULL GROUP BY ALL
),
stored AS (SELECT city, obs_date, [temp_max, temp_mean, precipitation] AS in_table FROM days)
SELECT city, count(*) FILTER (in_table IS NULL) AS n_added, count(*) FILTER (in_files IS NULL) AS n_lost,
       count(*) FILTER (in_files IS DISTINCT FROM in_table) - n_added - n_lost AS n_changed,
       count(*) FILTER (in_files IS NOT DISTINCT FROM in_table) AS n_same
FROM staged FULL JOIN stored USING (city, obs_date)
GROUP BY city
"""


def raw_table_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw table rows per city after loading it and rerunning the idempotent table setup."""
    warehouse = Warehouse.scratch(spark)
    create_raw_table(warehouse)
    refresh_raw_table(warehouse, read_input(spark, data_dir, "observations"))
    create_raw_table(warehouse)
    return city_counts(warehouse.table_scan(RAW))


RAW_TABLE_CITY_COUNTS_SQL = (
    "SELECT city, count(*) AS n_rows FROM observations GROUP BY city"
)


def raw_table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the raw table, ordered by city and date, to spot-check a load."""
    return preview(read_input(spark, data_dir, "observations"))


RAW_TABLE_PREVIEW_SQL = "SELECT * FROM observations ORDER BY ALL NULLS LAST LIMIT 5"


def raw_table_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the raw table, for reconciliation with the count reported by a load."""
    return count_batch_rows(read_input(spark, data_dir, "observations"))


RAW_TABLE_ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM observations"


def nightly_run_with_restart(
    spark: SparkSession, data_dir: str, end_date: date = LAST_NIGHT
) -> DataFrame:
    """Return the counts for three nightly runs, stopping after the second run's refresh step and then resuming."""
    warehouse = Warehouse.scratch(spark)
    inputs = read_inputs(spark, data_dir, "locations", "archive_responses")
    start_date = end_date - timedelta(days=2)
    interrupt_date = end_date - timedelta(days=1)
    nightly.run_nights(
        warehouse, *inputs, start_date, interrupt_date, stop_after="refresh"
    )
    nightly.run_nights(warehouse, *inputs, start_date, end_date)
    return warehouse.read(nightly.NIGHTLY_COUNTS)


NIGHTLY_RUN_WITH_RESTART_SQL = f"""
WITH {_BATCHES_CTE},
loaded AS (
    SELECT as_of, city, obs_date, max(temp_max) AS temp_max, max(precipitation) AS rain,
           [max(temp_mean), max(precipitation)] AS checked
    FROM batches WHERE as_of BETWEEN DATE '2025-09-15' AND DATE '2025-09-17' GROUP BY ALL
),
compared AS (SELECT *, lag(checked) OVER (PARTITION BY city, obs_date ORDER BY as_of) AS previous FROM loaded),
cities AS (
    SELECT as_of, city, count(*) AS n_days, count(*) FILTER (checked IS DISTINCT FROM previous) AS n_new,
           7 * ((count(temp_max) >= 3)::INT + (count(rain) >= 3)::INT) AS n_forecasts
    FROM compared GROUP BY ALL
)
SELECT as_of, count(city) AS n_cities, coalesce(sum(n_days), 0)::BIGINT AS n_days,
       coalesce(sum(n_new), 0)::BIGINT AS n_new_versions, coalesce(sum(n_forecasts), 0)::BIGINT AS n_forecasts
FROM (SELECT DATE '2025-09-15' + unnest([0, 1, 2]) AS as_of) LEFT JOIN cities USING (as_of)
GROUP BY as_of
"""


def live_archive_fetch(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 9, 16)
) -> DataFrame:
    """Run a fetch for all locations against recorded responses and return every attempt with its outcome."""
    warehouse = Warehouse.scratch(spark)
    policy = FetchPolicy.for_replay(spark.sparkContext.defaultParallelism)
    locations, responses = read_inputs(
        spark, data_dir, "locations", "archive_responses"
    )
    requests = with_recorded_responses(
        plan_requests(locations, as_of), responses, policy
    )
    fetch.run_fetch(warehouse, requests, replay_recording, policy)
    attempts = fetch.recorded_responses(warehouse).read()
    return attempts.select(
        "city", "attempt_no", "start_date", "end_date", "http_status", "body", "outcome"
    )


LIVE_ARCHIVE_FETCH_SQL = """
WITH attempts AS (
    SELECT city, unnest([1, 2, 3, 4]) AS attempt_no, DATE '2025-06-18' AS start_date, DATE '2025-09-16' AS end_date
    FROM locations
),
recorded AS (
    SELECT *, row_number() OVER (PARTITION BY city, start_date, end_date ORDER BY fetched_at, response_id) AS attempt_no
    FROM archive_responses
),
answered AS (
    SELECT attempts.*, http_status, body,
           coalesce(http_status IN (408, 429) OR http_status BETWEEN 500 AND 599, true) AS worth_retrying
    FROM attempts LEFT JOIN recorded USING (city, attempt_no, start_date, end_date)
)
SELECT * EXCLUDE (worth_retrying),
       CASE WHEN http_status = 200 THEN 'ok' WHEN NOT worth_retrying THEN 'refused'
            WHEN attempt_no < 4 THEN 'retried' ELSE 'gave_up' END AS outcome
FROM answered QUALIFY attempt_no <= coalesce(min(attempt_no) FILTER (NOT worth_retrying) OVER (PARTITION BY city), 4)
"""
