"""Moving average temperature and rolling precipitation, over rows or over calendar days."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    lead,
    lit,
    row_number,
)

from skyledger.functions.measures import finite_or_null_sql
from skyledger.schemas import DAY_KEY

FRAME_ROWS = 7
ROLLING_INPUTS = ("temp_mean", "precipitation")

# Skew threshold: a city with more raw rows is too large for one task and is partitioned by date and value.
CROWDED_ABOVE = 250_000
# Caps the broadcast list of skewed cities. Any city beyond the cap holds less than 1/4096 of the table.
_MAX_CROWDED = 4096
_COPIES_PER_CHUNK = 100_000
# A band is a contiguous bucket in a day's sort order. Each exact tenth of a degree, and null, is split by
# millimetres of precipitation; the temperatures just above and just below each tenth form one band each.
_BAND = """struct(
    rint(temp_mean * 10) AS tenth,
    signum(temp_mean - rint(temp_mean * 10) / 10) AS side,
    IF(temp_mean != rint(temp_mean * 10) / 10, NULL, rint(precipitation)) AS rain
)"""


def build_rolling_query(
    spark: SparkSession, source: str, crowded_above: int = CROWDED_ABOVE
) -> str:
    """Build the rolling metrics SQL over the table named ``source``, so that it can be published as a view.

    Each raw row gets the average ``temp_mean`` and total precipitation over itself and the six preceding
    rows of its city. Non-skewed cities use a single window. Skewed cities get the same result with the
    work distributed across tasks:

    1. Count duplicate rows and keep at most seven copies, since later copies have the same frame as the seventh.
    2. Window over each band (a narrow bucket of a day's values) to compute rows with six predecessors in the band.
    3. Window per day over only each band's first and last six rows to compute rows with six predecessors that day.
    4. Window per city over only each day's first and last six rows to compute the remaining rows.
    5. Restore the duplicates in chunks that are repartitioned across the cluster.
    """
    n_preceding = FRAME_ROWS - 1
    order_by = (
        "ORDER BY obs_date NULLS LAST, temp_mean NULLS LAST, precipitation NULLS LAST"
    )
    band_window = f"PARTITION BY city, obs_date, band {order_by}, copy_no"
    frame = f"ROWS {n_preceding} PRECEDING"
    metrics = "avg(temp_mean) OVER w AS moving_avg_temp, sum(precipitation) OVER w AS rolling_precipitation"
    output_columns = "city, obs_date, temp_mean, moving_avg_temp, rolling_precipitation"
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return f"""
        WITH readings AS (
            SELECT city, obs_date,
                   {finite_or_null_sql("temp_mean")} AS temp_mean,
                   {finite_or_null_sql("precipitation")} AS precipitation
            FROM {source}
        ),
        crowded AS (
            SELECT city FROM (SELECT city, count(*) AS n_rows FROM readings GROUP BY city)
            WHERE n_rows > {crowded_above:d} ORDER BY n_rows DESC, city LIMIT {_MAX_CROWDED}
        ),
        ordinary AS (
            SELECT /*+ BROADCAST(crowded) */ *, {metrics}
            FROM readings ANTI JOIN crowded ON readings.city <=> crowded.city
            WINDOW w AS (PARTITION BY city {order_by} {frame})
        ),
        counted AS (
            SELECT /*+ BROADCAST(crowded) */ city, obs_date, temp_mean, precipitation, count(*) AS copies
            FROM readings SEMI JOIN crowded ON readings.city <=> crowded.city
            GROUP BY ALL
        ),
        stand_ins AS (
            SELECT *, {_BAND} AS band, explode(sequence(1, least(copies, {FRAME_ROWS}))) AS copy_no FROM counted
        ),
        within_band AS (
            SELECT *, avg(temp_mean) OVER w AS band_avg, sum(precipitation) OVER w AS band_sum,
                   row_number() OVER in_order > {n_preceding} AS settled,
                   lead(false, {n_preceding}, true) OVER in_order AS closing
            FROM stand_ins
            WINDOW in_order AS ({band_window}), w AS ({band_window} {frame})
        ),
        within_day AS (
            SELECT city, obs_date, temp_mean, precipitation,
                   IF(settled, band_avg, avg(temp_mean) OVER w) AS moving_avg_temp,
                   IF(settled, band_sum, sum(precipitation) OVER w) AS rolling_precipitation,
                   IF(copy_no = {FRAME_ROWS}, copies - {n_preceding}, 1) AS weight,
                   IF(band IS NULL, row_number() OVER in_order, {FRAME_ROWS}) AS place,
                   band IS NULL AND lead(false, {n_preceding}, true) OVER in_order AS closing
            FROM (SELECT * EXCEPT (band), IF(settled AND NOT closing, band, NULL) AS band FROM within_band)
            WINDOW in_order AS ({band_window}), w AS ({band_window} {frame})
        ),
        across_days AS (
            SELECT city, obs_date, temp_mean, place, {metrics}
            FROM within_day WHERE place <= {n_preceding} OR closing
            WINDOW w AS (PARTITION BY city ORDER BY obs_date NULLS LAST, place {frame})
        ),
        chunks AS (
            SELECT /*+ REPARTITION({n_partitions}, obs_date, temp_mean, restored) */ {output_columns}, weight,
                   explode(sequence(0, weight - 1, {_COPIES_PER_CHUNK})) AS restored
            FROM within_day WHERE place > {n_preceding}
        )
        SELECT {output_columns} FROM ordinary
        UNION ALL
        SELECT {output_columns} FROM across_days WHERE place <= {n_preceding}
        UNION ALL
        SELECT {output_columns} FROM chunks
        LATERAL VIEW explode(sequence(1, least(weight - restored, {_COPIES_PER_CHUNK}))) AS copy_no
    """


def weather_analytics(
    observations: DataFrame, crowded_above: int = CROWDED_ABOVE
) -> DataFrame:
    """Compute rolling metrics with one output row per raw input row, including duplicates and null keys."""
    spark = observations.sparkSession
    return spark.sql(
        build_rolling_query(spark, "{source}", crowded_above), source=observations
    )


def trailing_row_window(n: int = FRAME_ROWS) -> WindowSpec:
    """Return a per-city window over the current row and the ``n - 1`` preceding rows, regardless of date gaps."""
    return (
        Window.partitionBy("city")
        .orderBy("obs_date")
        .rowsBetween(1 - n, Window.currentRow)
    )


def moving_avg(
    days: DataFrame, column: str = "temp_mean", n: int = FRAME_ROWS
) -> DataFrame:
    """Add ``moving_avg_temp``, the average of the non-null values in each row's frame."""
    return days.withColumn("moving_avg_temp", avg(column).over(trailing_row_window(n)))


def rolling_sum(
    days: DataFrame, column: str = "precipitation", n: int = FRAME_ROWS
) -> DataFrame:
    """Add ``rolling_precipitation``, the sum of the non-null values in each row's frame."""
    return days.withColumn(
        "rolling_precipitation", F.sum(column).over(trailing_row_window(n))
    )


def rolling_metrics(days: DataFrame) -> DataFrame:
    """Add both seven-row metrics. They share one shuffle, sort and window."""
    return rolling_sum(moving_avg(days))


def get_latest_rows(days: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` daily rows for each city."""
    recency_window = Window.partitionBy("city").orderBy(desc("obs_date"))
    return (
        days.withColumn("_rank", row_number().over(recency_window))
        .where(col("_rank") <= n)
        .drop("_rank")
    )


def calendar_rolling(days: DataFrame) -> DataFrame:
    """Compute 7-day and 30-day metrics for every day in each city's date range, including missing days."""
    next_date = lead("obs_date").over(Window.partitionBy("city").orderBy("obs_date"))
    # Fill date gaps with null-valued rows so that an n-row frame covers n calendar days.
    gap_filled = (
        days.withColumn("span", coalesce(datediff(next_date, "obs_date"), lit(1)))
        .selectExpr("*", "explode(sequence(0, span - 1)) AS days_after")
        .selectExpr(
            "city",
            "date_add(obs_date, days_after) AS obs_date",
            "days_after = 0 AS observed",
            *(f"IF(days_after = 0, {name}, NULL) AS {name}" for name in ROLLING_INPUTS),
        )
    )
    window_7d = trailing_row_window(7)
    window_30d = trailing_row_window(30)
    return gap_filled.select(
        *DAY_KEY,
        count_if("observed").over(window_7d).alias("n_days_7"),
        avg("temp_mean").over(window_7d).alias("avg_temp_7"),
        avg("temp_mean").over(window_30d).alias("avg_temp_30"),
        F.sum("precipitation").over(window_7d).alias("precipitation_7"),
        F.sum("precipitation").over(window_30d).alias("precipitation_30"),
    )
