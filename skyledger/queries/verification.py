"""Queries that evaluate stored forecasts against actuals and correct them using historical errors."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import corrections, verification
from skyledger.plans.forecast import CORRECTED, store_corrected_forecasts
from skyledger.queries.common import HISTORY_CTE, ISSUED_CTE, SERIES_CTE
from skyledger.sources.inputs import read_input, read_inputs
from skyledger.sources.warehouse import Warehouse

_PAIRS_CTE = f"""{SERIES_CTE}, {ISSUED_CTE},
usable AS (
    SELECT *, (ts - issued_on)::INT AS lead_days FROM issued
    WHERE forecast IS NOT NULL AND target_name IN ('temp_max', 'precipitation')
),
pairs AS (
    SELECT *, forecast - actual AS miss
    FROM usable JOIN (SELECT city, target_name, ds AS ts, y AS actual FROM series) USING (city, target_name, ts)
)"""


def _read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return verification.with_actuals(
        *read_inputs(spark, data_dir, "issued_forecasts", "observations")
    )


def forecast_output_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each forecast run before publishing: horizon, missing values, bounds and negative precipitation."""
    return verification.check_forecast_outputs(
        read_input(spark, data_dir, "issued_forecasts")
    )


FORECAST_OUTPUT_CHECKS_SQL = f"""
WITH {ISSUED_CTE},
marked AS (SELECT *, forecast + lower_bound + upper_bound IS NULL AS missing FROM issued)
SELECT city, target_name, issued_on, count(*) AS n_days, n_days = 7 AND max(ts) - min(ts) = 6 AS full_horizon,
       count(*) FILTER (missing) AS n_missing,
       count(*) FILTER (NOT missing AND (lower_bound > forecast OR forecast > upper_bound)) AS n_disordered,
       count(*) FILTER (target_name = 'precipitation' AND forecast < 0) AS n_negative,
       full_horizon AND n_missing = 0 AND n_disordered = 0 AND n_negative = 0 AS passed
FROM marked GROUP BY city, target_name, issued_on
"""


def forecast_accuracy_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias, MAE and RMSE of the stored forecasts by target and lead time in days."""
    return verification.accuracy_by_lead(_read_pairs(spark, data_dir))


FORECAST_ACCURACY_BY_LEAD_SQL = f"""
WITH {_PAIRS_CTE}
SELECT target_name, lead_days, count(*) AS n_pairs, avg(miss) AS bias, avg(abs(miss)) AS mae,
       sqrt(avg(miss ** 2)) AS rmse
FROM pairs GROUP BY ALL
"""


def interval_coverage_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical coverage and width of the stored 95% prediction intervals per city and target."""
    return verification.interval_coverage(_read_pairs(spark, data_dir))


INTERVAL_COVERAGE_BY_CITY_SQL = f"""
WITH {_PAIRS_CTE}
SELECT city, target_name, count(*) AS n_pairs, count(*) FILTER (actual < lower_bound) AS n_below,
       count(*) FILTER (actual > upper_bound) AS n_above, 1 - (n_below + n_above) / n_pairs AS coverage,
       avg(upper_bound - lower_bound) AS avg_width,
       avg_width + 40 * avg(greatest(lower_bound - actual, 0) + greatest(actual - upper_bound, 0)) AS interval_score
FROM pairs WHERE lower_bound <= upper_bound GROUP BY city, target_name
"""


def rain_forecast_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score precipitation forecasts as binary rain predictions: hits, misses and false alarms by lead time."""
    return verification.score_rain_forecasts(_read_pairs(spark, data_dir))


RAIN_FORECAST_HITS_SQL = f"""
WITH {_PAIRS_CTE}
SELECT lead_days, count(*) FILTER (forecast >= 1 AND actual >= 1) AS hits,
       count(*) FILTER (forecast < 1 AND actual >= 1) AS misses,
       count(*) FILTER (forecast >= 1 AND actual < 1) AS false_alarms,
       count(*) FILTER (forecast < 1 AND actual < 1) AS correct_dry,
       hits / nullif(hits + misses, 0) AS detection_rate,
       false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio
FROM pairs WHERE target_name = 'precipitation' GROUP BY lead_days
"""


def forecast_skill_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each forecast run against a persistence baseline: the latest value known at issue time."""
    inputs = read_inputs(
        spark, data_dir, "issued_forecasts", "observations", "observation_history"
    )
    return verification.skill_against_persistence(*inputs)


FORECAST_SKILL_POINT_IN_TIME_SQL = f"""
WITH {_PAIRS_CTE}, {HISTORY_CTE},
issues AS (SELECT DISTINCT city, target_name, issued_on, issued_on + TIME '12:00:00' AS noon FROM pairs),
baselines AS (
    SELECT city, target_name, issued_on, IF(target_name = 'temp_max', temp_max, precipitation) AS baseline
    FROM issues JOIN history USING (city)
    WHERE valid_from <= noon AND (valid_to IS NULL OR valid_to > noon) AND obs_date <= issued_on
      AND baseline IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, target_name, issued_on ORDER BY obs_date DESC, baseline DESC) = 1
)
SELECT target_name, issued_on, count(*) AS n_pairs, avg(abs(miss)) AS forecast_mae,
       avg(abs(baseline - actual)) AS baseline_mae, 1 - forecast_mae / nullif(baseline_mae, 0) AS skill
FROM pairs JOIN baselines USING (city, target_name, issued_on) GROUP BY target_name, issued_on
"""


def forecast_run_to_run_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each date's forecast changed between consecutive runs, to detect unstable models."""
    return verification.run_to_run_change(
        read_input(spark, data_dir, "issued_forecasts")
    )


FORECAST_RUN_TO_RUN_CHANGE_SQL = f"""
WITH {ISSUED_CTE},
sequences AS (
    SELECT city, target_name, ts, list(forecast ORDER BY issued_on) AS f
    FROM issued WHERE forecast IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
),
moves AS (SELECT *, [f[i + 1] - f[i] FOR i IN range(1, len(f))] AS m FROM sequences)
SELECT city, target_name, ts, len(f) AS n_issues, f[1] AS first_forecast, f[-1] AS last_forecast,
       list_max([abs(x) FOR x IN m]) AS largest_move,
       len([i FOR i IN range(1, len(m)) IF m[i] * m[i + 1] < 0]) AS n_reversals
FROM moves
"""


def forecast_bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-correct each stored forecast using the mean error of its series before the issue date."""
    warehouse = Warehouse.scratch(spark)
    store_corrected_forecasts(
        warehouse, *read_inputs(spark, data_dir, "issued_forecasts", "observations")
    )
    return warehouse.read(CORRECTED)


FORECAST_BIAS_CORRECTION_SQL = f"""
WITH {_PAIRS_CTE}
SELECT u.city, u.target_name, u.issued_on, u.ts, u.forecast, count(miss) AS n_evidence,
       coalesce(avg(miss), 0) AS bias, u.forecast - bias AS corrected
FROM usable u LEFT JOIN pairs p
  ON p.city = u.city AND p.target_name = u.target_name AND p.issued_on < u.issued_on AND p.ts < u.issued_on
GROUP BY u.city, u.target_name, u.issued_on, u.ts, u.forecast
"""


def recalibrate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate the latest forecast run's 95% intervals using earlier runs' errors at the same lead time."""
    return corrections.recalibrate(
        *read_inputs(spark, data_dir, "issued_forecasts", "observations")
    )


RECALIBRATE_INTERVALS_SQL = f"""
WITH {_PAIRS_CTE},
radii AS (
    SELECT target_name, lead_days, count(*) AS n,
           list(abs(miss) ORDER BY abs(miss))[(19 * (count(*) + 1) + 19) // 20] AS radius
    FROM pairs WHERE greatest(issued_on, ts) < (SELECT max(issued_on) FROM issued) GROUP BY ALL
)
SELECT city, target_name, ts, forecast, coalesce(n, 0) AS n_calibration,
       forecast - radius AS lower_bound, forecast + radius AS upper_bound
FROM usable LEFT JOIN radii USING (target_name, lead_days) WHERE issued_on = (SELECT max(issued_on) FROM issued)
"""
