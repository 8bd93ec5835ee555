"""Calendar statistics of city-days: rollups, normals, anomalies and degree days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dayofmonth,
    explode,
    expr,
    greatest,
    lag,
    lit,
    month,
    sequence,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    year,
)

from skyledger.functions.dates import day_slot
from skyledger.schemas import DAY_KEY

# Minimum sample size for a mean and standard deviation to be a reliable baseline.
MIN_BASELINE_VALUES = 20


def period_rollup(days: DataFrame) -> DataFrame:
    """Aggregate temperature and precipitation by city, year and month, with subtotals and a grand total."""
    # Pre-aggregate by month so that the grouping sets expand about a thirtieth as many rows.
    monthly_stats = days.groupBy(
        "city", year("obs_date").alias("obs_year"), month("obs_date").alias("obs_month")
    ).agg(
        count("*").alias("n_days"),
        count("temp_mean").alias("n_temps"),
        F.sum("temp_mean").alias("temp_sum"),
        F.max("temp_max").alias("highest_temp"),
        F.sum("precipitation").alias("total_precipitation"),
    )
    group_cols = ["city", "obs_year", "obs_month"]
    grouping_sets = [
        group_cols,
        ["city", "obs_year"],
        ["city"],
        ["obs_year", "obs_month"],
        [],
    ]
    totals = monthly_stats.groupingSets(grouping_sets, *group_cols).agg(
        F.sum("n_days").alias("n_days"),
        try_divide(F.sum("temp_sum"), F.sum("n_temps")).alias("avg_temp"),
        F.max("highest_temp").alias("highest_temp"),
        F.sum("total_precipitation").alias("total_precipitation"),
    )
    return totals.selectExpr(
        """CASE WHEN city IS NULL THEN IF(obs_month IS NULL, 'total', 'month')
                WHEN obs_year IS NULL THEN 'city'
                WHEN obs_month IS NULL THEN 'city_year'
                ELSE 'city_month' END AS grain""",
        "*",
    )


def year_over_year(days: DataFrame) -> DataFrame:
    """Compare each city's month with the same month a year earlier, using only days with complete data in both."""
    same_day_window = Window.partitionBy("city", "month").orderBy(
        dayofmonth("obs_date"), "obs_date"
    )
    paired_days = (
        days.dropna(subset=["temp_mean", "precipitation"])
        .withColumn("month", month("obs_date"))
        .withColumn(
            "before",
            lag(struct("obs_date", "temp_mean", "precipitation")).over(same_day_window),
        )
        .where(
            "day(before.obs_date) = day(obs_date) AND year(before.obs_date) = year(obs_date) - 1"
        )
    )
    return (
        paired_days.groupBy(
            "city", "month", trunc("obs_date", "month").alias("month_start")
        )
        .agg(
            count("*").alias("n_pairs"),
            expr("avg(temp_mean - before.temp_mean) AS temp_change"),
            F.sum("precipitation").alias("precipitation_now"),
            F.sum("before.precipitation").alias("precipitation_before"),
        )
        .drop("month")
    )


def day_of_year_normals(days: DataFrame, radius_days: int = 7) -> DataFrame:
    """Compute the mean and standard deviation of ``temp_mean`` per city and day of the year.

    Values are pooled over ``radius_days`` days on each side.
    """
    # Aggregate across years first, so that only one year's worth of rows is exploded to the neighbouring slots.
    slot_stats = (
        days.where("temp_mean IS NOT NULL")
        .groupBy("city", day_slot("obs_date").alias("own_slot"))
        .agg(
            count("*").alias("n"),
            avg("temp_mean").alias("mean"),
            expr("var_pop(temp_mean) * count(*) AS squares"),
        )
    )
    # Between-slot sum of squares. Equal means are special-cased, as the subtraction would leave rounding error.
    between_ss_sql = "IF(min(mean) = max(mean), 0, sum(n * mean * mean) - pow(sum(n * mean), 2) / sum(n))"
    return (
        slot_stats.withColumn(
            "shift", explode(sequence(lit(-radius_days), lit(radius_days)))
        )
        .groupBy("city", expr("pmod(own_slot + shift - 1, 365) + 1 AS day_slot"))
        .agg(
            F.sum("n").alias("n_values"),
            expr("sum(n * mean) / sum(n) AS normal_temp"),
            expr(f"sum(squares) + greatest({between_ss_sql}, 0) AS squares"),
        )
        .where(col("n_values") >= MIN_BASELINE_VALUES)
        .withColumn("temp_spread", expr("sqrt(squares / (n_values - 1))"))
        .drop("squares")
    )


def temperature_anomalies(days: DataFrame) -> DataFrame:
    """Compute each day's ``temp_mean`` anomaly against its city's mean for the same month in all earlier years."""
    prior_years_window = (
        Window.partitionBy("city", "month")
        .orderBy("year")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        days.where("temp_mean IS NOT NULL")
        .withColumns({"month": month("obs_date"), "year": year("obs_date")})
        .withColumns(
            {
                "n_values": count("*").over(prior_years_window),
                "baseline_temp": avg("temp_mean").over(prior_years_window),
                "spread": stddev_samp("temp_mean").over(prior_years_window),
            }
        )
        .where(col("n_values") >= MIN_BASELINE_VALUES)
        .selectExpr(
            *DAY_KEY,
            "temp_mean",
            "baseline_temp",
            "temp_mean - baseline_temp AS anomaly",
            "try_divide(temp_mean - baseline_temp, spread) AS z_score",
        )
    )


def degree_days(days: DataFrame, base_temp: float = 18.0) -> DataFrame:
    """Compute heating and cooling degree days per city and month, with year-to-date totals."""
    monthly_totals = (
        days.where("temp_mean IS NOT NULL")
        .groupBy("city", trunc("obs_date", "month").alias("month_start"))
        .agg(
            count("*").alias("n_days"),
            F.sum(greatest(base_temp - col("temp_mean"), lit(0.0))).alias("heating"),
            F.sum(greatest(col("temp_mean") - base_temp, lit(0.0))).alias("cooling"),
        )
    )
    ytd_window = Window.partitionBy("city", "year").orderBy("month_start")
    ytd_totals = {
        f"{name}_ytd": F.sum(name).over(ytd_window) for name in ("heating", "cooling")
    }
    return (
        monthly_totals.withColumn("year", year("month_start"))
        .withColumns(ytd_totals)
        .drop("year")
    )
