"""Time series coverage: freshness, gap detection, backfill ranges and interpolation."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    lag,
    lead,
    lit,
    sequence,
    transform,
    when,
)

from skyledger.functions.dates import LOOKBACK_DAYS, lookback_start
from skyledger.operators.observations import days_by_city, trailing_window
from skyledger.operators.runs import find_consecutive_runs
from skyledger.schemas import DAY_KEY, MEASURES


def compute_freshness(
    observations_df: DataFrame,
    locations_df: DataFrame,
    as_of: date,
    lookback: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute freshness and completeness metrics on ``as_of`` for each observed or listed city.

    A day counts as reported if any of its rows has a finite measure.
    """
    is_reported = coalesce(*MEASURES).isNotNull() & (col("obs_date") <= as_of)
    previous_date = lag("day").over(Window.partitionBy("city").orderBy("day"))
    in_lookback = col("day") >= lookback_start(as_of, lookback)
    observed_df = (
        days_by_city(observations_df, keep_undated=True)
        .select("city", when(is_reported, col("obs_date")).alias("day"))
        .withColumn("gap", datediff("day", coalesce(date_add(previous_date, 1), "day")))
        .groupBy("city")
        .agg(
            count("day").alias("n_days"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            datediff(lit(as_of), F.max("day")).alias("days_behind"),
            F.max("gap").alias("longest_gap"),
            (count_if(in_lookback) / (lookback + 1)).alias("window_coverage"),
        )
    )
    listed_df = locations_df.selectExpr("city", "true AS listed")
    return listed_df.join(observed_df, "city", "full").fillna(
        {"listed": False, "n_days": 0, "window_coverage": 0}
    )


def find_missing_days(
    daily_df: DataFrame,
    cities_df: DataFrame,
    as_of: date,
    lookback: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return each row of ``cities_df`` once per ``obs_date`` it is missing in the lookback window."""
    observed_dates_df = (
        trailing_window(daily_df, as_of, lookback)
        .groupBy("city")
        .agg(collect_list("obs_date").alias("dates"))
    )
    expected_dates = transform(
        sequence(lit(0), lit(lookback)),
        lambda offset: date_add(lookback_start(as_of, lookback), offset),
    )
    missing_dates = array_except(expected_dates, coalesce("dates", array()))
    return cities_df.join(observed_dates_df, "city", "left").select(
        *cities_df.columns, explode(missing_dates).alias("obs_date")
    )


def find_backfill_ranges(
    daily_df: DataFrame,
    locations_df: DataFrame,
    as_of: date,
    lookback: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the date ranges to backfill per listed city: consecutive lookback days missing at least one measure."""
    missing_df = find_missing_days(
        daily_df.dropna(subset=list(MEASURES)), locations_df, as_of, lookback
    )
    coordinate_aggs = (first(name).alias(name) for name in ("latitude", "longitude"))
    return find_consecutive_runs(missing_df, *coordinate_aggs)


def interpolate(daily_df: DataFrame, measure: str = "temp_max") -> DataFrame:
    """Fill gaps in each daily series by linear interpolation, recording the gap length in ``gap_days``."""
    date_window = Window.partitionBy("city").orderBy("obs_date")
    segments_df = daily_df.where(col(measure).isNotNull()).select(
        *DAY_KEY,
        col(measure).alias("here"),
        lead(measure).over(date_window).alias("there"),
        coalesce(
            datediff(lead("obs_date").over(date_window), "obs_date"), lit(1)
        ).alias("span"),
    )
    return segments_df.selectExpr(
        "*", "explode(sequence(0, span - 1)) AS step"
    ).selectExpr(
        "city",
        "date_add(obs_date, step) AS obs_date",
        f"IF(step = 0, here, here + (there - here) * step / span) AS {measure}",
        "IF(step = 0, 0, span - 1) AS gap_days",
    )
