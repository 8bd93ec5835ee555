"""Raw data maintenance queries: upserts, retention, cleaning, label resolution, coverage and archiving."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, when

from skyledger.operators import coverage
from skyledger.operators.quality import resolve_labels
from skyledger.operators.sketches import load_coverage
from skyledger.plans import (
    backfill,
    curate,
    housekeeping,
    load_summary,
    migrate,
    upsert,
)
from skyledger.plans.raw import RAW
from skyledger.queries.common import (
    RESPONSES_CTE,
    AS_OF,
    DAYS_CTE,
    LATEST_CTE,
    RAW_CTE,
    cleaned_sql,
    read_city_days,
    read_days_by_city,
    create_scratch_warehouse,
)
from skyledger.schemas import DAY_KEY, MEASURES
from skyledger.sources.inputs import read_input, read_inputs
from skyledger.sources.warehouse import Warehouse


def upsert_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all loads and return the stored city-days, each marked inserted, updated or unchanged."""
    warehouse = Warehouse.scratch(spark)
    upsert.seed_days(warehouse, read_input(spark, data_dir, "observations"))
    merge_result = upsert.merge_loads(
        warehouse, read_input(spark, data_dir, "observation_loads")
    )
    outcome = when(
        col("changed_in") == merge_result.version, col("last_change")
    ).otherwise("unchanged")
    return (
        upsert.stored_days(warehouse)
        .read()
        .select(*DAY_KEY, *MEASURES, outcome.alias("outcome"))
    )


UPSERT_LOADS_SQL = f"""
WITH {DAYS_CTE}, {LATEST_CTE}
SELECT *, 'unchanged' AS outcome FROM days ANTI JOIN latest USING (city, obs_date)
UNION ALL
SELECT city, obs_date, l.temp_max, l.temp_mean, l.precipitation,
       CASE WHEN d.city IS NULL THEN 'inserted'
            WHEN [l.temp_max, l.temp_mean, l.precipitation]
                 IS DISTINCT FROM [d.temp_max, d.temp_mean, d.precipitation] THEN 'updated'
            ELSE 'unchanged' END
FROM latest l LEFT JOIN days d USING (city, obs_date)
"""


def trailing_window_retention(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Trim the raw table to the lookback window and return the retained rows. All other rows are archived."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW)
    housekeeping.apply_retention(warehouse, as_of)
    return warehouse.read(RAW)


TRAILING_WINDOW_RETENTION_SQL = f"""
WITH {RAW_CTE} SELECT * FROM raw WHERE obs_date BETWEEN DATE '2025-06-02' AND DATE '2025-08-31'
"""


def deduplicate_city_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw table by city and date, with counts that identify duplicate and conflicting rows."""
    warehouse = Warehouse.scratch(spark)
    housekeeping.deduplicate_observations(
        warehouse, read_input(spark, data_dir, "observations")
    )
    return warehouse.read(housekeeping.DEDUPLICATED)


DEDUPLICATE_CITY_DAYS_SQL = f"""
WITH {RAW_CTE}
SELECT city, obs_date, max(temp_max) AS temp_max, max(temp_mean) AS temp_mean, max(precipitation) AS precipitation,
       count(*) AS n_rows, count(DISTINCT [temp_max, temp_mean, precipitation]) AS n_variants
FROM raw WHERE city IS NOT NULL AND obs_date IS NOT NULL GROUP BY city, obs_date
"""


def quarantine_implausible_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows with a missing key or physically implausible values, listing every failed check."""
    warehouse = Warehouse.scratch(spark)
    housekeeping.quarantine_rows(warehouse, read_input(spark, data_dir, "observations"))
    return warehouse.read(housekeeping.QUARANTINED)


QUARANTINE_IMPLAUSIBLE_ROWS_SQL = f"""
WITH {RAW_CTE}
SELECT *, concat_ws(',',
    CASE WHEN coalesce(replace(city, ' ', ''), '') = '' THEN 'no_city' END,
    CASE WHEN obs_date IS NULL THEN 'no_date' END,
    CASE WHEN least(temp_max, temp_mean) < -90 OR greatest(temp_max, temp_mean) > 60 THEN 'temp_range' END,
    CASE WHEN temp_mean > temp_max THEN 'mean_above_max' END,
    CASE WHEN precipitation < 0 OR precipitation > 900 THEN 'rain_range' END) AS reasons
FROM raw WHERE reasons != ''
"""


def resolve_city_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match raw city labels to the locations table to identify spelling variants and unlisted cities."""
    return resolve_labels(*read_inputs(spark, data_dir, "observations", "locations"))


def city_freshness_coverage(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute data freshness and completeness per city, including listed cities with no data."""
    return coverage.compute_freshness(
        *read_inputs(spark, data_dir, "observations", "locations"), as_of
    )


CITY_FRESHNESS_COVERAGE_SQL = f"""
WITH {DAYS_CTE},
cities AS (SELECT city FROM observations WHERE city IS NOT NULL UNION SELECT city FROM locations),
reported AS (
    SELECT city, obs_date, coalesce(obs_date - lag(obs_date) OVER (PARTITION BY city ORDER BY obs_date) - 1, 0) AS gap
    FROM days WHERE obs_date <= DATE '2025-08-31' AND coalesce(temp_max, temp_mean, precipitation) IS NOT NULL
)
SELECT city, city IN (SELECT city FROM locations) AS listed, count(obs_date) AS n_days,
       min(obs_date) AS first_date, max(obs_date) AS last_date,
       (DATE '2025-08-31' - max(obs_date))::INT AS days_behind, max(gap)::INT AS longest_gap,
       count(*) FILTER (obs_date >= DATE '2025-06-02') / 91 AS window_coverage
FROM cities LEFT JOIN reported USING (city) GROUP BY city
"""


def backfill_request_plan(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the date ranges to refetch to fill the gaps in each listed city's lookback window."""
    return coverage.find_backfill_ranges(
        read_city_days(spark, data_dir), read_input(spark, data_dir, "locations"), as_of
    )


BACKFILL_REQUEST_PLAN_SQL = f"""
WITH {DAYS_CTE},
wanted AS (SELECT *, DATE '2025-06-02' + unnest(range(91))::INT AS obs_date FROM locations),
whole AS (SELECT * FROM days WHERE temp_max + temp_mean + precipitation IS NOT NULL),
missing AS (
    SELECT *, obs_date - row_number() OVER (PARTITION BY city ORDER BY obs_date)::INT AS run
    FROM wanted ANTI JOIN whole USING (city, obs_date)
)
SELECT city, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*)::INT AS n_days, latitude, longitude
FROM missing GROUP BY city, run, latitude, longitude
"""


def fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a continuous daily maximum temperature series per city, interpolating interior gaps."""
    return coverage.interpolate(read_days_by_city(spark, data_dir))


FILL_MISSING_DAYS_SQL = f"""
WITH {DAYS_CTE},
known AS (SELECT * FROM days WHERE temp_max IS NOT NULL),
calendar AS (
    SELECT city, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM known GROUP BY city
)
SELECT c.city, c.obs_date,
       a.temp_max + (b.temp_max - a.temp_max) * (c.obs_date - a.obs_date) / greatest(b.obs_date - a.obs_date, 1)
           AS temp_max,
       greatest(b.obs_date - a.obs_date - 1, 0)::INT AS gap_days
FROM calendar c
ASOF JOIN known a ON c.city = a.city AND c.obs_date >= a.obs_date
ASOF JOIN known b ON c.city = b.city AND c.obs_date <= b.obs_date
"""


def monthly_archive_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all months to the archive, rewrite the latest month and return the manifest."""
    warehouse = Warehouse.scratch(spark)
    observations = read_input(spark, data_dir, "observations")
    manifest = housekeeping.archive_months(warehouse, observations)
    latest_month = manifest.agg(max_by("obs_month", "last_date")).first()[0]
    return (
        housekeeping.archive_months(warehouse, observations, [latest_month])
        if latest_month
        else manifest
    )


MONTHLY_ARCHIVE_EXPORT_SQL = """
SELECT coalesce(strftime(obs_date, '%Y-%m'), 'undated') AS obs_month, count(*) AS n_rows,
       count(DISTINCT city) AS n_cities, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM observations GROUP BY obs_month
"""


def approx_load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cities and city-days, per fetch date and cumulatively, to show how much is refetched."""
    loads = read_input(spark, data_dir, "observation_loads")
    return load_coverage(
        load_summary.store_load_sketches(Warehouse.scratch(spark), loads, batch_id=0)
    )


def backfill_holes_run(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backfill missing days and values from archive responses and return the stored city-days."""
    warehouse = Warehouse.scratch(spark)
    backfill.seed_backfill(warehouse, read_input(spark, data_dir, "observations"))
    backfill.run_backfill(
        warehouse, read_input(spark, data_dir, "archive_responses"), as_of
    )
    backfilled_df = backfill.backfilled_days(warehouse).read()
    return backfilled_df.select(
        *DAY_KEY, *MEASURES, backfill.count_filled().alias("n_filled")
    )


BACKFILL_HOLES_RUN_SQL = f"""
WITH {DAYS_CTE}, {RESPONSES_CTE},
dated AS (
    SELECT *, (fetched_at, response_id, day_index) AS arrival FROM {cleaned_sql("entries")}
    WHERE obs_date <= DATE '2025-08-31' AND coalesce(temp_max, temp_mean, precipitation) IS NOT NULL
),
offers AS (
    SELECT city, obs_date, arg_max(temp_max, arrival) AS high, arg_max(temp_mean, arrival) AS mean,
           arg_max(precipitation, arrival) AS rain
    FROM dated GROUP BY ALL
)
SELECT city, obs_date, coalesce(days.temp_max, high) AS temp_max, coalesce(days.temp_mean, mean) AS temp_mean,
       coalesce(days.precipitation, rain) AS precipitation,
       (days.temp_max IS NULL AND high IS NOT NULL)::INT + (days.temp_mean IS NULL AND mean IS NOT NULL)::INT
           + (days.precipitation IS NULL AND rain IS NOT NULL)::INT AS n_filled
FROM days FULL JOIN offers USING (city, obs_date)
"""


def publish_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per listed city and date, merging valid raw rows across all spellings of the city name."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW)
    curate.publish_curated(warehouse, read_input(spark, data_dir, "locations"))
    return warehouse.read(curate.CURATED)


def migrate_table_add_temp_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``temp_min`` to the daily table, upsert loads that lack the column and return the stored city-days."""
    warehouse = Warehouse.scratch(spark)
    inputs = read_inputs(
        spark, data_dir, "observations", "minmax_observations", "observation_loads"
    )
    migrate.run_migration(warehouse, *inputs)
    return warehouse.read(migrate.DAILY).select(
        *DAY_KEY, "temp_max", "temp_min", "temp_mean", "precipitation"
    )


MIGRATE_TABLE_ADD_TEMP_MIN_SQL = f"""
WITH {DAYS_CTE}, {LATEST_CTE},
second AS (
    SELECT city, obs_date, max(COLUMNS('^temp|^precipitation'))
    FROM {cleaned_sql("minmax_observations", "temp_max temp_min temp_mean precipitation")}
    WHERE city IS NOT NULL AND obs_date IS NOT NULL GROUP BY ALL
)
SELECT city, obs_date, IF(load_id IS NULL, coalesce(d.temp_max, s.temp_max), l.temp_max) AS temp_max, temp_min,
       IF(load_id IS NULL, coalesce(d.temp_mean, s.temp_mean), l.temp_mean) AS temp_mean,
       IF(load_id IS NULL, coalesce(d.precipitation, s.precipitation), l.precipitation) AS precipitation
FROM days d FULL JOIN second s USING (city, obs_date) FULL JOIN latest l USING (city, obs_date)
"""
