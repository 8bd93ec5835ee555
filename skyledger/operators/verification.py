"""Validation checks and accuracy metrics for issued forecasts.

A forecast run may be stored more than once, so the input is deduplicated first. Each series then has
at most one row per issue date and forecast date, which bounds the size of every per-series window.
"""

from datetime import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    from_json,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    signum,
    size,
    unix_date,
    when,
)

from skyledger.functions.dates import next_occurrence_date
from skyledger.functions.measures import WET_DAY_MM, finite_or_null_columns
from skyledger.operators.forecast import HORIZON_DAYS, INTERVAL_LEVEL
from skyledger.operators.joins import hint_sort_merge
from skyledger.operators.loads import latest_per_key
from skyledger.operators.observations import in_dates_of, filter_complete_keys
from skyledger.operators.series import training_series
from skyledger.schemas import DAY_KEY, SERIES_KEY, TARGETS

_ISSUE_TIME = time(12)


def _deduplicate_forecasts(forecasts: DataFrame) -> DataFrame:
    return forecasts.withColumns(
        finite_or_null_columns(["forecast", "lower_bound", "upper_bound"])
    ).distinct()


def get_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return distinct, finite forecasts for known targets, adding ``lead_days`` from issue date to forecast date."""
    valid = _deduplicate_forecasts(forecasts).where(
        col("target_name").isin(*TARGETS) & col("forecast").isNotNull()
    )
    return valid.withColumn("lead_days", datediff("ts", "issued_on"))


def get_actuals(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the ``actual`` value per series and date (``ts``) within the forecasts' date range."""
    series = training_series(observations.where(in_dates_of(forecasts, "ts"))).where(
        "y IS NOT NULL"
    )
    return series.withColumnsRenamed({"ds": "ts", "y": "actual"})


def with_actuals(
    forecasts: DataFrame, observations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join valid forecasts to the ``actual`` for the same series and date, and add an ``error`` column."""
    joined = get_valid_forecasts(forecasts).join(
        hint_sort_merge(get_actuals(forecasts, observations)), [*SERIES_KEY, "ts"], how
    )
    return joined.withColumn("error", expr("forecast - actual"))


def check_forecast_outputs(
    forecasts: DataFrame, periods: int = HORIZON_DAYS
) -> DataFrame:
    """Check each series and issue date for a full horizon, non-null values within bounds and non-negative rainfall."""
    is_complete = (
        "forecast IS NOT NULL AND lower_bound IS NOT NULL AND upper_bound IS NOT NULL"
    )
    counts = (
        _deduplicate_forecasts(forecasts)
        .groupBy(*SERIES_KEY, "issued_on")
        .agg(
            count("*").alias("n_days"),
            expr(
                f"count(*) = {periods:d} AND datediff(max(ts), min(ts)) + 1 = count(*) AS full_horizon"
            ),
            expr(f"count_if(NOT ({is_complete})) AS n_missing"),
            expr(
                f"count_if({is_complete} AND forecast NOT BETWEEN lower_bound AND upper_bound) AS n_disordered"
            ),
            expr(
                "count_if(target_name = 'precipitation' AND forecast < 0) AS n_negative"
            ),
        )
    )
    return counts.withColumn(
        "passed", expr("full_horizon AND n_missing + n_disordered + n_negative = 0")
    )


def run_to_run_change(forecasts: DataFrame) -> DataFrame:
    """Summarize revisions between consecutive runs for each series and date that was forecast at least twice."""
    revision_window = Window.partitionBy(*SERIES_KEY, "ts").orderBy("issued_on")
    return (
        _deduplicate_forecasts(forecasts)
        .where("forecast IS NOT NULL")
        .withColumn("move", col("forecast") - lag("forecast").over(revision_window))
        .withColumn(
            "reverses", signum("move") * signum(lag("move").over(revision_window)) < 0
        )
        .groupBy(*SERIES_KEY, "ts")
        .agg(
            count("*").alias("n_issues"),
            min_by("forecast", "issued_on").alias("first_forecast"),
            max_by("forecast", "issued_on").alias("last_forecast"),
            F.max(F.abs("move")).alias("largest_move"),
            count_if("reverses").alias("n_reversals"),
        )
        .where("n_issues >= 2")
    )


def accuracy_by_lead(pairs: DataFrame) -> DataFrame:
    """Compute bias, mean absolute error and root mean squared error per target and lead time."""
    return pairs.groupBy("target_name", "lead_days").agg(
        count("*").alias("n_pairs"),
        expr("avg(error) AS bias"),
        expr("avg(abs(error)) AS mae"),
        expr("sqrt(avg(error * error)) AS rmse"),
    )


def interval_coverage(pairs: DataFrame, level: float = INTERVAL_LEVEL) -> DataFrame:
    """Compute the coverage, mean width and Winkler score of valid prediction intervals per series."""
    width = expr("upper_bound - lower_bound")
    breach_distance = expr("greatest(lower_bound - actual, actual - upper_bound, 0)")
    return (
        pairs.where("lower_bound <= upper_bound")
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_pairs"),
            expr("count_if(actual < lower_bound) AS n_below"),
            expr("count_if(actual > upper_bound) AS n_above"),
            expr("avg(int(actual BETWEEN lower_bound AND upper_bound)) AS coverage"),
            avg(width).alias("avg_width"),
            avg(width + 2 / (1 - level) * breach_distance).alias("interval_score"),
        )
    )


def score_rain_forecasts(pairs: DataFrame) -> DataFrame:
    """Score precipitation forecasts as a binary wet-day classification, per lead time."""
    predicted_wet = col("forecast") >= WET_DAY_MM
    actual_wet = col("actual") >= WET_DAY_MM
    counts = (
        pairs.where("target_name = 'precipitation'")
        .groupBy("lead_days")
        .agg(
            count_if(predicted_wet & actual_wet).alias("hits"),
            count_if(~predicted_wet & actual_wet).alias("misses"),
            count_if(predicted_wet & ~actual_wet).alias("false_alarms"),
            count_if(~predicted_wet & ~actual_wet).alias("correct_dry"),
        )
    )
    return counts.selectExpr(
        "*",
        "try_divide(hits, hits + misses) AS detection_rate",
        "try_divide(false_alarms, hits + false_alarms) AS false_alarm_ratio",
    )


def _with_issue_index_range(
    history: DataFrame, forecasts: DataFrame
) -> tuple[DataFrame, Column]:
    """Return the record versions valid at noon on any issue date, and the ascending array of all issue dates.

    Each version gets an index range into that array, from ``first_issue`` to ``end_issue`` (exclusive, or open-ended
    if null). The array has at most one entry per calendar day, and caps the range however long a version is valid.
    """
    epoch_days = sorted(
        day for (day,) in forecasts.select(unix_date("issued_on")).distinct().collect()
    )
    issue_days = from_json(lit(str(epoch_days)), "array<int>")

    def count_issues_before(day_col: str) -> Column:
        return size(F.filter(issue_days, lambda issue_day: issue_day < col(day_col)))

    versions = (
        filter_complete_keys(history)
        .withColumns(finite_or_null_columns(TARGETS))
        .withColumn(
            "first_noon",
            unix_date(
                greatest(
                    "obs_date", next_occurrence_date(col("valid_from"), _ISSUE_TIME)
                )
            ),
        )
        .withColumn(
            "end_noon", unix_date(next_occurrence_date(col("valid_to"), _ISSUE_TIME))
        )
        .withColumn("first_issue", count_issues_before("first_noon"))
        .withColumn(
            "end_issue",
            when(
                col("end_noon") <= array_max(issue_days),
                count_issues_before("end_noon"),
            ),
        )
    )
    return (
        versions.where(col("first_issue") < coalesce("end_issue", size(issue_days))),
        issue_days,
    )


def series_as_of_issue(history: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return point-in-time training series as of noon on each ``issued_on`` date in ``forecasts``."""
    versions, issue_days = _with_issue_index_range(history, forecasts)
    valid_issue_days = F.slice(
        issue_days,
        col("first_issue") + 1,
        coalesce("end_issue", size(issue_days)) - col("first_issue"),
    )
    return (
        versions.withColumn("issue", explode(valid_issue_days))
        .groupBy(
            "city",
            date_from_unix_date("issue").alias("issued_on"),
            col("obs_date").alias("ds"),
        )
        .agg(*(F.max(name).alias(name) for name in TARGETS))
        .unpivot(["city", "issued_on", "ds"], list(TARGETS), "target_name", "y")
    )


def values_by_issue_range(history: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the latest observation per series among the versions valid for the same range of issue dates.

    An observation still valid on the last issue date yields one ``lasting`` row, on its first issue date. One that was
    superseded earlier yields a ``passing`` row per issue date in its range. Ties on date go to the highest value.
    """
    versions, issue_days = _with_issue_index_range(history, forecasts)
    values = versions.unpivot(
        [*DAY_KEY, "first_issue", "end_issue"], list(TARGETS), "target_name", "value"
    ).dropna(subset="value")
    return (
        latest_per_key(
            values, [*SERIES_KEY, "first_issue", "end_issue"], ["obs_date", "value"]
        )
        .selectExpr(
            "*",
            "explode(sequence(first_issue, coalesce(end_issue - 1, first_issue))) AS issue",
        )
        .withColumn("issued_on", date_from_unix_date(issue_days[col("issue")]))
        .selectExpr(
            *SERIES_KEY,
            "issued_on",
            "IF(end_issue IS NULL, (obs_date, value), NULL) AS lasting",
            "IF(end_issue IS NULL, NULL, (obs_date, value)) AS passing",
        )
    )


def skill_against_persistence(
    forecasts: DataFrame, observations: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute MAE skill per target and issue date against a persistence baseline (the last value known at noon).

    The as-of lookup uses a union and a running maximum to avoid joining every version to every issue date.
    """
    running_window = Window.partitionBy(*SERIES_KEY).orderBy("issued_on")
    same_day_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    last_known = greatest(
        F.max("lasting").over(running_window), F.max("passing").over(same_day_window)
    )
    return (
        with_actuals(forecasts, observations)
        .select(*SERIES_KEY, "issued_on", "actual", "error")
        .unionByName(
            values_by_issue_range(history, forecasts), allowMissingColumns=True
        )
        .withColumn("baseline", last_known["value"])
        .where("actual IS NOT NULL AND baseline IS NOT NULL")
        .groupBy("target_name", "issued_on")
        .agg(
            count("*").alias("n_pairs"),
            expr("avg(abs(error)) AS forecast_mae"),
            expr("avg(abs(baseline - actual)) AS baseline_mae"),
        )
        .withColumn("skill", expr("1 - try_divide(forecast_mae, baseline_mae)"))
    )


def latest_intervals(forecasts: DataFrame) -> DataFrame:
    """Return the most recently issued valid prediction interval for each series and date (``obs_date``)."""
    valid_intervals = (
        forecasts.withColumns(finite_or_null_columns(["lower_bound", "upper_bound"]))
        .where("lower_bound <= upper_bound")
        .selectExpr(
            *SERIES_KEY, "ts AS obs_date", "issued_on", "lower_bound", "upper_bound"
        )
    )
    return latest_per_key(valid_intervals, [*SERIES_KEY, "obs_date"], ["issued_on"])


def interval_breaches(daily_observations: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return actuals strictly outside their prediction interval, with ``side`` set to below or above."""
    actuals = daily_observations.unpivot(
        list(DAY_KEY), list(TARGETS), "target_name", "actual"
    )
    return (
        actuals.join(hint_sort_merge(intervals), [*DAY_KEY, "target_name"])
        .where("actual NOT BETWEEN lower_bound AND upper_bound")
        .withColumn("side", expr("IF(actual < lower_bound, 'below', 'above')"))
    )
