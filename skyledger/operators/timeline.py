"""Combine actuals and forecasts into one timeline (``da`` is the date), and build the per-city dashboard cards."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    expr,
    first,
    max_by,
    rank,
    shiftleft,
    unix_date,
    when,
)

from skyledger.functions.measures import finite_or_null, finite_or_null_columns
from skyledger.operators.observations import filter_cities
from skyledger.operators.rolling import FRAME_ROWS, get_latest_rows
from skyledger.operators.sizing import apply_per_city
from skyledger.schemas import SERIES_KEY, TARGETS

BOUNDS = ("lower_bound", "upper_bound")


def value_columns(targets: Sequence[str] = TARGETS) -> list[str]:
    """Return the timeline's value column names: actuals first, then forecasts."""
    return [*targets, *(f"{target}_forecast" for target in targets)]


def get_latest_forecasts(
    forecasts: DataFrame, targets: Sequence[str] = TARGETS
) -> DataFrame:
    """Return the distinct rows with the latest ``issued_on`` for each series."""
    issue_rank = rank().over(Window.partitionBy(*SERIES_KEY).orderBy(desc("issued_on")))
    filtered = forecasts.where(col("target_name").isin(*targets))
    return apply_per_city(
        filtered,
        lambda rows: rows.distinct()
        .withColumn("_rank", issue_rank)
        .where("_rank = 1")
        .drop("_rank"),
    )


def align_forecast(forecasts: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
    """Map each forecast to its ``<target>_forecast`` column, keeping the bounds if present."""
    return forecasts.select(
        col("ts").alias("da"),
        *(
            when(col("target_name") == name, finite_or_null("forecast")).alias(
                f"{name}_forecast"
            )
            for name in targets
        ),
        *(
            finite_or_null(name).alias(name)
            for name in BOUNDS
            if name in forecasts.columns
        ),
        "city",
    )


def _union_actuals_and_forecasts(
    observations: DataFrame, forecasts: DataFrame, targets: Sequence[str]
) -> DataFrame:
    actuals = observations.select(
        col("obs_date").alias("da"), *targets, "city"
    ).withColumns(finite_or_null_columns(targets))
    return actuals.unionByName(
        align_forecast(forecasts, targets), allowMissingColumns=True
    )


def timeline_union_all(
    observations: DataFrame, forecasts: DataFrame, targets: Sequence[str] = TARGETS
) -> DataFrame:
    """Union all actual and forecast rows, without forecast bounds."""
    return _union_actuals_and_forecasts(observations, forecasts, targets).select(
        "da", *value_columns(targets), "city"
    )


def timeline_union_all_with_bounds(
    observations: DataFrame, forecasts: DataFrame, targets: Sequence[str] = TARGETS
) -> DataFrame:
    """Union all actual and forecast rows, with forecast bounds."""
    return _union_actuals_and_forecasts(observations, forecasts, targets).select(
        "da", *value_columns(targets), *BOUNDS, "city"
    )


def timeline_union_distinct(
    observations: DataFrame,
    forecasts: DataFrame,
    cities: DataFrame | Collection[str],
    targets: Sequence[str] = TARGETS,
) -> DataFrame:
    """Return the distinct actual and forecast rows for ``cities``, with forecast bounds."""
    return filter_cities(
        timeline_union_all_with_bounds(observations, forecasts, targets).distinct(),
        cities,
    )


def merge_sparse_rows(
    rows: DataFrame, key: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Merge null-padded rows into one row per ``key``, taking the maximum of each measure."""
    return rows.groupBy(*key).agg(*(F.max(name).alias(name) for name in measures))


def merge_with_actuals(
    observations: DataFrame, forecasts: DataFrame, targets: Sequence[str] = TARGETS
) -> DataFrame:
    """Build the final table: one row per day and city, with each target's actual and forecast."""
    timeline = timeline_union_all(observations, forecasts, targets)
    return apply_per_city(
        timeline,
        lambda rows: merge_sparse_rows(rows, ["da", "city"], value_columns(targets)),
    )


def sort_by_date_desc(rows: DataFrame, date_col: str = "da") -> DataFrame:
    """Sort by ``date_col`` descending, with nulls last.

    A row hash breaks ties, so one day's rows can span many partitions. The date and hash are packed into a
    single long, which Spark can radix-sort.
    """
    epoch_day = unix_date(date_col).cast("long")
    return rows.orderBy(desc(shiftleft(epoch_day, 32) + F.hash(*rows.columns)))


def city_cards(
    locations: DataFrame, days: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Return each listed city's latest mean temperature, rolling metrics as of that date, and subsequent outlook."""
    last_date = expr("max(IF(temp_mean IS NULL, NULL, obs_date))").over(
        Window.partitionBy("city")
    )
    latest_metrics = (
        get_latest_rows(
            days.withColumn("last_date", last_date).where("obs_date <= last_date"),
            FRAME_ROWS,
        )
        .groupBy("city")
        .agg(
            F.max("obs_date").alias("last_date"),
            max_by("temp_mean", "obs_date").alias("temp_mean"),
            avg("temp_mean").alias("moving_avg_temp"),
            F.sum("precipitation").alias("rolling_precipitation"),
        )
    )
    current_conditions = locations.select("city").join(latest_metrics, "city", "left")
    outlook_filter = "FILTER (WHERE last_date IS NULL OR da > last_date)"
    return (
        current_conditions.join(
            align_forecast(get_latest_forecasts(forecasts)), "city", "left"
        )
        .groupBy("city")
        .agg(
            *(first(name).alias(name) for name in latest_metrics.columns[1:]),
            expr(f"max(temp_max_forecast) {outlook_filter} AS outlook_high"),
            expr(
                f"sum(precipitation_forecast) {outlook_filter} AS outlook_precipitation"
            ),
        )
    )
