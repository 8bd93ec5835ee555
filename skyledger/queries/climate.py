"""Per-city climate reports: rollups, normals, anomalies, streaks and distributions."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import climate, runs
from skyledger.operators.sketches import monthly_quantiles
from skyledger.queries.common import DAYS_CTE, read_days_by_city


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's drill-down table by city, year and month, with subtotals and a grand total."""
    return climate.period_rollup(read_days_by_city(spark, data_dir))


PERIOD_ROLLUP_SQL = f"""
WITH {DAYS_CTE},
dated AS (SELECT *, year(obs_date)::INT AS obs_year, month(obs_date)::INT AS obs_month FROM days)
SELECT CASE grouping(city, obs_year, obs_month)
           WHEN 0 THEN 'city_month' WHEN 1 THEN 'city_year' WHEN 3 THEN 'city' WHEN 4 THEN 'month' ELSE 'total'
       END AS grain,
       city, obs_year, obs_month, count(*) AS n_days, avg(temp_mean) AS avg_temp, max(temp_max) AS highest_temp,
       fsum(precipitation) AS total_precipitation
FROM dated GROUP BY GROUPING SETS ((city, obs_year, obs_month), (city, obs_year), (city), (obs_year, obs_month), ())
HAVING count(*) > 0
"""


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's month with the same month a year earlier, using only days present in both."""
    return climate.year_over_year(read_days_by_city(spark, data_dir))


YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH {DAYS_CTE},
kept AS (SELECT *, strftime(obs_date, '%m-%d') AS month_day FROM days WHERE temp_mean + precipitation IS NOT NULL)
SELECT city, date_trunc('month', a.obs_date)::DATE AS month_start, count(*) AS n_pairs,
       avg(a.temp_mean - b.temp_mean) AS temp_change, sum(a.precipitation) AS precipitation_now,
       sum(b.precipitation) AS precipitation_before
FROM kept a JOIN kept b USING (city, month_day) WHERE year(a.obs_date) = year(b.obs_date) + 1 GROUP BY ALL
"""


def day_of_year_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature mean and standard deviation per city and day of year, over a 15-day window."""
    return climate.day_of_year_normals(read_days_by_city(spark, data_dir))


DAY_OF_YEAR_NORMALS_SQL = f"""
WITH {DAYS_CTE},
slotted AS (
    SELECT *, dayofyear(replace(strftime(obs_date, '2001-%m-%d'), '-02-29', '-02-28')::DATE) AS own FROM days
),
pools AS (
    SELECT own, day_slot FROM range(1, 366) a(own)
    JOIN range(1, 366) b(day_slot) ON least(abs(own - day_slot), 365 - abs(own - day_slot)) <= 7
)
SELECT city, day_slot::INT AS day_slot, count(temp_mean) AS n_values, avg(temp_mean) AS normal_temp,
       stddev_samp(temp_mean) AS temp_spread
FROM slotted JOIN pools USING (own) GROUP BY ALL HAVING n_values >= 20
"""


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily temperature anomalies against the city's mean for the same calendar month in prior years."""
    return climate.temperature_anomalies(read_days_by_city(spark, data_dir))


TEMPERATURE_ANOMALIES_SQL = f"""
WITH {DAYS_CTE},
kept AS (SELECT *, year(obs_date) AS y, month(obs_date) AS m FROM days WHERE temp_mean IS NOT NULL),
baselines AS (
    SELECT city, a.y, m, avg(temp_mean) AS baseline_temp,
           IF(min(temp_mean) < max(temp_mean), stddev_samp(temp_mean), NULL) AS spread
    FROM (SELECT DISTINCT city, y, m FROM kept) a JOIN kept b USING (city, m)
    WHERE b.y < a.y GROUP BY ALL HAVING count(*) >= 20
)
SELECT city, obs_date, temp_mean, baseline_temp, temp_mean - baseline_temp AS anomaly, anomaly / spread AS z_score
FROM kept JOIN baselines USING (city, y, m)
"""


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive days with ``temp_max`` above the city's 90th percentile."""
    return runs.heat_waves(read_days_by_city(spark, data_dir))


HEAT_WAVES_SQL = f"""
WITH {DAYS_CTE},
thresholds AS (
    SELECT city, list(temp_max ORDER BY temp_max)[(9 * count(*) + 9) // 10] AS threshold
    FROM days WHERE temp_max IS NOT NULL GROUP BY city
),
hot AS (
    SELECT *, obs_date - row_number() OVER (PARTITION BY city ORDER BY obs_date)::INT AS run
    FROM days JOIN thresholds USING (city) WHERE temp_max > threshold
)
SELECT city, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*)::INT AS n_days, threshold,
       max(temp_max) AS peak_temp, first(obs_date ORDER BY temp_max DESC, obs_date) AS peak_date
FROM hot GROUP BY city, run, threshold HAVING n_days >= 3
"""


def dry_and_wet_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each city's precipitation series into dry and wet spells, and flag the latest one."""
    return runs.find_dry_and_wet_spells(read_days_by_city(spark, data_dir))


DRY_AND_WET_SPELLS_SQL = f"""
WITH {DAYS_CTE},
kinds AS (
    SELECT *, IF(precipitation >= 1, 'wet', 'dry') AS spell_kind,
           obs_date - row_number() OVER (PARTITION BY city, precipitation >= 1 ORDER BY obs_date)::INT AS run
    FROM days WHERE precipitation IS NOT NULL
)
SELECT city, min(obs_date) AS start_date, max(obs_date) AS end_date, spell_kind, count(*)::INT AS n_days,
       sum(precipitation) AS total_precipitation,
       row_number() OVER (PARTITION BY city ORDER BY min(obs_date) DESC) = 1 AS is_latest
FROM kinds GROUP BY city, spell_kind, run
"""


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and year-to-date heating and cooling degree days per city, for energy planning."""
    return climate.degree_days(read_days_by_city(spark, data_dir))


DEGREE_DAYS_SQL = f"""
WITH {DAYS_CTE},
months AS (
    SELECT city, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS n_days,
           sum(greatest(18 - temp_mean, 0)) AS heating, sum(greatest(temp_mean - 18, 0)) AS cooling
    FROM days WHERE temp_mean IS NOT NULL GROUP BY ALL
)
SELECT *, sum(heating) OVER w AS heating_ytd, sum(cooling) OVER w AS cooling_ytd
FROM months WINDOW w AS (PARTITION BY city, year(month_start) ORDER BY month_start)
"""


def approx_monthly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each measure across all cities, per month and overall."""
    return monthly_quantiles(read_days_by_city(spark, data_dir))
