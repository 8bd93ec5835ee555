"""Queries that forecast each series and merge forecasts with actuals for reports and the dashboard."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import baselines, timeline
from skyledger.operators.forecast import forecast_fit, forecast_interval
from skyledger.operators.series import training_series
from skyledger.plans import forecast, retrain, shadow, worksheet
from skyledger.plans.raw import RAW
from skyledger.queries.common import (
    DAYS_CTE,
    ISSUED_CTE,
    RAW_CTE,
    SERIES_CTE,
    read_days_by_city,
    create_scratch_warehouse,
)
from skyledger.sources.inputs import read_input, read_inputs
from skyledger.sources.scratch import materialize
from skyledger.sources.warehouse import Warehouse

_LATEST_FORECASTS_CTE = f"""{ISSUED_CTE},
newest AS (
    SELECT ts AS da, IF(target_name = 'temp_max', forecast, NULL) AS temp_max_forecast,
           IF(target_name = 'precipitation', forecast, NULL) AS precipitation_forecast,
           lower_bound, upper_bound, city
    FROM issued WHERE target_name IN ('temp_max', 'precipitation')
    QUALIFY issued_on = max(issued_on) OVER (PARTITION BY city, target_name)
)"""

_TIMELINE_CTE = f"""{RAW_CTE}, {_LATEST_FORECASTS_CTE},
stacked AS (SELECT obs_date AS da, temp_max, precipitation, city FROM raw UNION ALL BY NAME FROM newest)"""


def _read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_series(read_input(spark, data_dir, "observations"))


def training_series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-format training view: one independent daily series per city and target."""
    return forecast.publish_series_view(create_scratch_warehouse(spark, data_dir, RAW))


TRAINING_SERIES_LONG_SQL = f"WITH {SERIES_CTE} SELECT * FROM slots"


def train_series_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model per city and target and return the model registry, including skipped series."""
    warehouse = Warehouse.scratch(spark)
    forecast.train_models(warehouse, read_input(spark, data_dir, "observations"))
    return warehouse.read(forecast.MODELS)


def predict_from_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 7-day forecast with 95% intervals for each series, using only its stored model."""
    warehouse = Warehouse.scratch(spark)
    forecast.train_models(warehouse, read_input(spark, data_dir, "observations"))
    forecast.predict(warehouse)
    return warehouse.read(forecast.FORECASTS)


def forecast_final_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job and return its final table of actuals and 7-day forecasts, one row per city and date."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW)
    forecast.run_forecast(warehouse)
    return warehouse.read(forecast.FINAL)


def forecast_worksheet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyst report: actuals and new forecasts with bounds for each location, newest first."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW)
    return worksheet.run_worksheet(
        warehouse, read_input(spark, data_dir, "locations")
    ).stacked


def named_city_forecast_run(
    spark: SparkSession, data_dir: str, cities: Sequence[str] = ("Quenmarrow",)
) -> DataFrame:
    """Return daily actuals and an on-demand 7-day forecast for ``cities``, newest first."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW)
    reports = worksheet.run_worksheet(warehouse, cities)
    if cities:
        worksheet.publish_city_series(warehouse, cities[0], "temp_max")
    return reports.collapsed


def forecast_shadow_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each past external forecast with a shadow forecast built from the data known on its issue date."""
    warehouse = Warehouse.scratch(spark)
    inputs = read_inputs(
        spark, data_dir, "observation_history", "issued_forecasts", "observations"
    )
    shadow.run_shadow(warehouse, *inputs)
    return warehouse.read(shadow.SHADOW_FORECASTS)


def retrain_changed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain only the series whose values the loads changed, and report the effect on each series' model."""
    warehouse = Warehouse.scratch(spark)
    observations, loads = read_inputs(
        spark, data_dir, "observations", "observation_loads"
    )
    forecast.train_models(warehouse, observations)
    return retrain.retrain_changed(warehouse, observations, loads)


def forecast_holdout_evaluation(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 8, 21)
) -> DataFrame:
    """Return forecasts and actuals for a one-week holdout period."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW)
    forecast.evaluate_holdout(warehouse, cutoff)
    return warehouse.read(forecast.HOLDOUT).drop("baseline")


def merge_stored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the final table from each series' latest stored forecasts instead of generating new ones."""
    warehouse = Warehouse.scratch(spark)
    observations, issued_forecasts = read_inputs(
        spark, data_dir, "observations", "issued_forecasts"
    )
    # Materialize because the merge reads its input up to three times and would rescan all issued forecasts each time.
    forecast.build_final_table(
        warehouse,
        observations,
        materialize(timeline.get_latest_forecasts(issued_forecasts)),
    )
    return warehouse.read(forecast.FINAL)


MERGE_STORED_FORECASTS_SQL = f"""
WITH {_TIMELINE_CTE} SELECT da, city, max(COLUMNS('^temp_max|^precipitation')) FROM stacked GROUP BY ALL
"""


def stacked_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all raw rows with the latest stored forecasts, without deduplicating or aggregating the result."""
    observations, issued_forecasts = read_inputs(
        spark, data_dir, "observations", "issued_forecasts"
    )
    return timeline.timeline_union_all(
        observations, timeline.get_latest_forecasts(issued_forecasts)
    )


STACKED_TIMELINE_SQL = f"WITH {_TIMELINE_CTE} SELECT * EXCLUDE (lower_bound, upper_bound, city), city FROM stacked"


def timeline_with_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data: distinct actuals and stored forecasts with bounds for each location, newest first."""
    observations, issued_forecasts, locations = read_inputs(
        spark, data_dir, "observations", "issued_forecasts", "locations"
    )
    combined = timeline.timeline_union_distinct(
        observations, timeline.get_latest_forecasts(issued_forecasts), locations
    )
    return timeline.sort_by_date_desc(combined)


TIMELINE_WITH_BOUNDS_SQL = f"""
WITH {_TIMELINE_CTE}
SELECT DISTINCT * EXCLUDE (city), city FROM stacked SEMI JOIN locations USING (city) ORDER BY da DESC
"""


def dashboard_city_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard overview: latest conditions, rolling metrics and outlook for each location."""
    warehouse = Warehouse.scratch(spark)
    inputs = read_inputs(
        spark, data_dir, "locations", "observations", "issued_forecasts"
    )
    forecast.refresh_city_cards(warehouse, *inputs)
    return warehouse.read(forecast.CITY_CARDS)


DASHBOARD_CITY_CARDS_SQL = f"""
WITH {DAYS_CTE}, {_LATEST_FORECASTS_CTE},
rolling AS (
    SELECT city, obs_date AS last_date, temp_mean, avg(temp_mean) OVER w AS moving_avg_temp,
           sum(precipitation) OVER w AS rolling_precipitation
    FROM days WINDOW w AS (PARTITION BY city ORDER BY obs_date ROWS 6 PRECEDING)
    QUALIFY obs_date = max(obs_date) FILTER (temp_mean IS NOT NULL) OVER (PARTITION BY city)
),
outlook AS (
    SELECT city, max(temp_max_forecast) AS outlook_high, sum(precipitation_forecast) AS outlook_precipitation
    FROM newest LEFT JOIN rolling USING (city) WHERE last_date IS NULL OR da > last_date GROUP BY city
)
SELECT * EXCLUDE (latitude, longitude) FROM locations LEFT JOIN rolling USING (city) LEFT JOIN outlook USING (city)
"""


def trend_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend baseline to each series' lookback window and forecast 7 days with 95% intervals."""
    return forecast_interval(forecast_fit(_read_series(spark, data_dir), "trend")).drop(
        "step_no"
    )


TREND_FORECAST_INTERVALS_SQL = f"""
WITH {SERIES_CTE},
recent AS (
    SELECT *, ds - max(ds) OVER (PARTITION BY city, target_name) AS t FROM series QUALIFY t >= -90
),
lines AS (
    SELECT city, target_name, count(*) AS n, max(ds) AS last_date, avg(t) AS m, regr_sxx(y, t) AS sxx,
           regr_intercept(y, t) AS a, regr_slope(y, t) AS b
    FROM recent GROUP BY ALL HAVING n >= 3
),
spreads AS (
    SELECT city, target_name, sqrt(sum((y - a - b * t) ** 2 / (n - 2))) AS s, unnest(range(1, 8))::INT AS h
    FROM recent JOIN lines USING (city, target_name) GROUP BY city, target_name
)
SELECT city, target_name, last_date + h AS ts, a + b * h AS forecast,
       forecast - 1.959963985 * s * sqrt(1 + 1 / n + (h - m) ** 2 / sxx) AS lower_bound,
       2 * forecast - lower_bound AS upper_bound
FROM lines JOIN spreads USING (city, target_name)
"""


def seasonal_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 7 days of maximum temperatures from annual seasonality and trend, for cities with long histories."""
    return baselines.seasonal_forecast(read_days_by_city(spark, data_dir))


def tuned_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series by exponential smoothing, using the smoothing factor that best fits its history."""
    return baselines.fit_exponential_smoothing(_read_series(spark, data_dir))


def backtest_and_select_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a weekly rolling-origin backtest of three baseline methods and flag the best one for each series."""
    return baselines.backtest_methods(_read_series(spark, data_dir))


BACKTEST_AND_SELECT_METHOD_SQL = f"""
WITH {SERIES_CTE},
training AS (SELECT *, ds + (7 - isodow(ds) + 7 * unnest(range(13)))::INT AS origin FROM series),
fits AS (
    SELECT city, target_name, origin, arg_max(y, ds) AS latest, avg(y) AS mean,
           regr_intercept(y, ds - origin) AS a, regr_slope(y, ds - origin) AS b
    FROM training GROUP BY ALL HAVING count(*) >= 14
),
errors AS (
    SELECT city, target_name, unnest(['last', 'mean', 'trend']) AS method_name,
           unnest([latest, mean, a + b * (ds - origin)]) - y AS miss
    FROM (SELECT *, ds - isodow(ds)::INT AS origin FROM series) JOIN fits USING (city, target_name, origin)
),
scores AS (
    SELECT city, target_name, method_name, count(*) AS n_scored, avg(abs(miss)) AS mae, avg(miss) AS bias,
           mae <= min(mae) OVER (PARTITION BY city, target_name) + 1e-9 AS good
    FROM errors GROUP BY city, target_name, method_name
)
SELECT * EXCLUDE (good),
       method_name = min(method_name) FILTER (good) OVER (PARTITION BY city, target_name) AS chosen
FROM scores
"""
