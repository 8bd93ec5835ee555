"""Runs of consecutive calendar days: heat waves, dry spells and wet spells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, unix_date, when

from skyledger.functions.measures import WET_DAY_MM


def find_consecutive_runs(
    days: DataFrame, *aggregates: Column, alike: Sequence[str] = ()
) -> DataFrame:
    """Return one row per maximal run of a city's consecutive days with equal values in the ``alike`` columns.

    Each row has ``start_date``, ``end_date``, ``n_days`` and the ``aggregates`` computed over the run.
    """
    # Gaps and islands: date minus row number is constant within a run, so it serves as the run ID.
    row_number = F.row_number().over(
        Window.partitionBy("city").orderBy(*alike, "obs_date")
    )
    return (
        days.withColumn("run", unix_date("obs_date") - row_number)
        .groupBy("city", *alike, "run")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            count("*").cast("int").alias("n_days"),
            *aggregates,
        )
        .drop("run")
    )


def heat_waves(days: DataFrame, percentile: int = 90, min_days: int = 3) -> DataFrame:
    """Find runs of at least ``min_days`` days with ``temp_max`` above the city's ``percentile`` threshold."""
    rank_window = Window.partitionBy("city").orderBy("temp_max")
    city_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Use integer arithmetic, because floating-point error in 0.9 * n can select the wrong rank.
    meets_percentile = (
        F.row_number().over(rank_window).cast("long") * 100
        >= count("*").over(city_window) * percentile
    )
    hot_days = (
        days.where("temp_max IS NOT NULL")
        .withColumn("reaches", meets_percentile)
        .withColumn(
            "threshold", expr("min(IF(reaches, temp_max, NULL))").over(city_window)
        )
        .where("temp_max > threshold")
    )
    runs = find_consecutive_runs(
        hot_days,
        F.max("threshold").alias("threshold"),
        F.max("temp_max").alias("peak_temp"),
        expr("min_by(obs_date, (-temp_max, obs_date)) AS peak_date"),
    )
    return runs.where(col("n_days") >= min_days)


def find_dry_and_wet_spells(days: DataFrame) -> DataFrame:
    """Group each city's days with non-null precipitation into dry and wet spells."""
    spell_kind = when(col("precipitation") >= WET_DAY_MM, "wet").otherwise("dry")
    classified_days = days.where("precipitation IS NOT NULL").withColumn(
        "spell_kind", spell_kind
    )
    runs = find_consecutive_runs(
        classified_days,
        F.sum("precipitation").alias("total_precipitation"),
        alike=["spell_kind"],
    )
    is_latest = col("end_date") == F.max("end_date").over(Window.partitionBy("city"))
    return runs.select(
        "city", "start_date", "end_date", "spell_kind", "n_days", "total_precipitation"
    ).withColumn("is_latest", is_latest)
