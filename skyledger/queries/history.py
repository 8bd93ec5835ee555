"""SCD Type 2 history queries: snapshot runs, replays, point-in-time reads, audits and revision statistics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import history
from skyledger.operators.loads import revisions_by_age
from skyledger.plans import snapshot
from skyledger.plans.raw import RAW
from skyledger.queries.common import (
    DAYS_CTE,
    HISTORY_CTE,
    LOADS_CTE,
    read_city_days,
    create_scratch_warehouse,
)
from skyledger.sources.inputs import read_input
from skyledger.sources.warehouse import Warehouse


def snapshot_merge_run(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = datetime(2025, 8, 31, 3, 30),
) -> DataFrame:
    """Merge the raw table into the history in one snapshot run and return the full history."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW)
    snapshot.import_history(
        warehouse, read_input(spark, data_dir, "observation_history"), last_run=run_time
    )
    snapshot.run_snapshot(warehouse, run_time)
    return history.with_snapshot_key(snapshot.stored_history(warehouse).read())


SNAPSHOT_MERGE_RUN_SQL = f"""
WITH {DAYS_CTE}, {HISTORY_CTE},
kept AS (
    SELECT h.* REPLACE (
        IF(valid_to IS NULL AND d.city IS NOT NULL
           AND [h.temp_mean, h.precipitation] IS DISTINCT FROM [d.temp_mean, d.precipitation],
           TIMESTAMP '2025-08-31 03:30:00', valid_to) AS valid_to)
    FROM history h LEFT JOIN days d ON h.city = d.city AND h.obs_date = d.obs_date
),
merged AS (
    SELECT * FROM kept
    UNION ALL
    SELECT *, TIMESTAMP '2025-08-31 03:30:00', NULL
    FROM days ANTI JOIN (SELECT * FROM kept WHERE valid_to IS NULL) USING (city, obs_date)
)
SELECT city || strftime(obs_date, '%Y-%m-%d') AS snapshot_key, * FROM merged
"""


def snapshot_replay_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history from all retained loads, as if a snapshot had run every night."""
    warehouse = Warehouse.scratch(spark)
    snapshot.rebuild_history(
        warehouse, read_input(spark, data_dir, "observation_loads")
    )
    return snapshot.stored_history(warehouse).read()


SNAPSHOT_REPLAY_LOADS_SQL = f"""
WITH {LOADS_CTE},
arrived AS (
    SELECT *, loaded_at::DATE + IF(loaded_at::TIME <= TIME '03:30:00', 0, 1) + TIME '03:30:00' AS valid_from
    FROM loads
),
seen AS (
    SELECT DISTINCT city, obs_date, valid_from,
           arg_max([temp_max, temp_mean, precipitation], (fetched_at, load_id))
               OVER (PARTITION BY city, obs_date ORDER BY valid_from) AS v
    FROM arrived
),
starts AS (
    SELECT * FROM seen
    QUALIFY v[2:3] IS DISTINCT FROM lag(v[2:3]) OVER (PARTITION BY city, obs_date ORDER BY valid_from)
)
SELECT city, obs_date, v[1] AS temp_max, v[2] AS temp_mean, v[3] AS precipitation, valid_from,
       lead(valid_from) OVER (PARTITION BY city, obs_date ORDER BY valid_from) AS valid_to
FROM starts
"""


def snapshot_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 8, 17, 3, 30)
) -> DataFrame:
    """Return the observations as they were known at ``as_of``, to reproduce a report or a training run."""
    return history.get_days_as_of(
        read_input(spark, data_dir, "observation_history"), as_of
    )


SNAPSHOT_AS_OF_SQL = f"""
WITH {HISTORY_CTE},
marked AS (
    SELECT *, TIMESTAMP '2025-08-17 03:30:00' AS moment,
           max(valid_from) OVER (PARTITION BY city, obs_date) > moment AS revised_later
    FROM history WHERE city IS NOT NULL AND obs_date IS NOT NULL
),
in_force AS (
    SELECT * FROM marked WHERE valid_from <= moment AND (valid_to IS NULL OR valid_to > moment)
    QUALIFY valid_from = max(valid_from) OVER (PARTITION BY city, obs_date)
)
SELECT city, obs_date, max(temp_max) AS temp_max, max(temp_mean) AS temp_mean, max(precipitation) AS precipitation,
       valid_from, revised_later
FROM in_force GROUP BY ALL
"""


def snapshot_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys whose history fails the integrity checks, with a count of each violation type."""
    return history.find_invalid_histories(
        read_input(spark, data_dir, "observation_history")
    )


SNAPSHOT_INTEGRITY_AUDIT_SQL = """
WITH ordered AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY city, obs_date ORDER BY valid_from, valid_to) AS next_from
    FROM observation_history
)
SELECT city, obs_date, count(*) AS n_versions, count(*) FILTER (valid_to IS NULL) AS n_open,
       count(*) FILTER (valid_to <= valid_from) AS n_empty,
       count(next_from) FILTER (valid_to IS NULL OR valid_to > next_from) AS n_overlaps,
       count(*) FILTER (valid_to < next_from) AS n_gaps
FROM ordered GROUP BY city, obs_date
HAVING city IS NULL OR obs_date IS NULL OR n_open != 1 OR n_empty > 0 OR n_overlaps > 0 OR n_gaps > 0
"""


def snapshot_repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair overlaps, gaps and duplicates in the history so that it passes the integrity audit."""
    warehouse = Warehouse.scratch(spark)
    snapshot.import_history(
        warehouse, read_input(spark, data_dir, "observation_history")
    )
    snapshot.repair_history(warehouse)
    return snapshot.stored_history(warehouse).read()


SNAPSHOT_REPAIR_HISTORY_SQL = f"""
WITH {HISTORY_CTE},
merged AS (
    SELECT city, obs_date, max(temp_max) AS temp_max, max(temp_mean) AS temp_mean,
           max(precipitation) AS precipitation, valid_from
    FROM history WHERE city IS NOT NULL AND obs_date IS NOT NULL AND (valid_to <= valid_from) IS NOT TRUE
    GROUP BY ALL
),
starts AS (
    SELECT * FROM merged QUALIFY [temp_mean, precipitation] IS DISTINCT FROM
        lag([temp_mean, precipitation]) OVER (PARTITION BY city, obs_date ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY city, obs_date ORDER BY valid_from) AS valid_to FROM starts
"""


def snapshot_stale_temp_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revisions that the snapshot misses because only the untracked ``temp_max`` column changed."""
    return history.find_stale_temp_max(
        read_input(spark, data_dir, "observation_history"),
        read_city_days(spark, data_dir),
    )


SNAPSHOT_STALE_TEMP_MAX_SQL = f"""
WITH {DAYS_CTE}, {HISTORY_CTE}
SELECT DISTINCT city, obs_date, valid_from, h.temp_max AS stored_temp_max, d.temp_max AS current_temp_max
FROM history h JOIN days d USING (city, obs_date)
WHERE valid_to IS NULL AND h.temp_max IS DISTINCT FROM d.temp_max
  AND h.temp_mean IS NOT DISTINCT FROM d.temp_mean AND h.precipitation IS NOT DISTINCT FROM d.precipitation
"""


def revision_size_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revision frequency and size by observation age, to help choose the refresh lookback window."""
    return revisions_by_age(read_input(spark, data_dir, "observation_loads"))


REVISION_SIZE_BY_AGE_SQL = f"""
WITH {LOADS_CTE},
daily AS (
    SELECT * FROM loads QUALIFY row_number() OVER (
        PARTITION BY city, obs_date, fetched_at::DATE ORDER BY fetched_at DESC, load_id DESC) = 1
),
long AS (SELECT * FROM daily UNPIVOT INCLUDE NULLS (v FOR measure_name IN (temp_max, temp_mean, precipitation))),
compared AS (
    SELECT measure_name, (fetched_at::DATE - obs_date)::INT AS age_days, v, first_value(v) OVER w AS settled
    FROM long WINDOW w AS (PARTITION BY city, obs_date, measure_name ORDER BY fetched_at DESC)
    QUALIFY row_number() OVER w > 1
)
SELECT measure_name, age_days, count(*) AS n_readings, count(settled) FILTER (v IS NULL) AS n_filled,
       count(v) FILTER (settled IS NULL) AS n_withdrawn, count(*) FILTER (v != settled) AS n_revised,
       avg(nullif(abs(v - settled), 0)) AS mean_abs_revision
FROM compared GROUP BY ALL
"""
