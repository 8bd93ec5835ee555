"""Classical baseline forecasts to compare with the main model, plus backtesting and holdout evaluation."""

import math
from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    cos,
    count,
    covar_pop,
    desc,
    explode,
    inline,
    last,
    max_by,
    pandas_udf,
    row_number,
    sequence,
    sin,
    size,
    sort_array,
    struct,
)

from skyledger.operators.forecast import (
    DEFAULT_METHOD,
    HORIZON_DAYS,
    MIN_VALUES,
    forecast_fit,
    forecast_interval,
)
from skyledger.operators.joins import repartitioned_join
from skyledger.operators.observations import trailing_window
from skyledger.operators.series import training_series
from skyledger.operators.sizing import estimate_task_count
from skyledger.schemas import SERIES_KEY, TARGETS

YEAR_DAYS = 365.25
SMOOTHING_WEIGHTS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)

# Scores within this tolerance count as tied, so floating-point error never decides between two candidates.
_TIE_TOLERANCE = 1e-9


def _determinant_sql(columns: Sequence[Sequence[str]]) -> str:
    (a, b, c), (d, e, f), (g, h, i) = columns
    return f"({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g}))"


def seasonal_forecast(
    days: DataFrame, periods: int = HORIZON_DAYS, min_values: int = 365
) -> DataFrame:
    """Forecast ``temp_max`` by least-squares regression on a linear trend and one annual harmonic.

    Covariances are aggregated per city, and the three normal equations are solved by Cramer's rule.
    """
    terms = ("t", "sine", "cosine")
    angle = col("t") * (2 * math.pi / YEAR_DAYS)
    fourier_terms = {"sine": sin(angle), "cosine": cos(angle)}

    def get_covariance_name(left: str, right: str) -> str:
        return "_".join(sorted((left, right)))

    covariances = {
        get_covariance_name(left, right): covar_pop(left, right)
        for left in terms
        for right in (*terms, "y")
    }
    moments = (
        days.where("temp_max IS NOT NULL")
        .selectExpr("city", "unix_date(obs_date) AS t", "temp_max AS y")
        .withColumns(fourier_terms)
        .groupBy("city")
        .agg(
            count("*").alias("n_values"),
            F.max("t").alias("last_t"),
            *(avg(name).alias(f"mean_{name}") for name in (*terms, "y")),
            *(expr.alias(name) for name, expr in covariances.items()),
        )
        .where(col("n_values") >= min_values)
    )

    def build_determinant(solve_for: str | None = None) -> str:
        return _determinant_sql(
            [
                [
                    get_covariance_name(row, "y" if term == solve_for else term)
                    for row in terms
                ]
                for term in terms
            ]
        )

    coefficients = {
        f"by_{term}": F.expr(
            f"try_divide({build_determinant(term)}, {build_determinant()})"
        )
        for term in terms
    }
    return (
        moments.withColumns(coefficients)
        .withColumn("t", explode(sequence(col("last_t") + 1, col("last_t") + periods)))
        .withColumns(fourier_terms)
        .selectExpr(
            "city",
            "date_from_unix_date(t) AS ts",
            f"mean_y + {' + '.join(f'by_{term} * ({term} - mean_{term})' for term in terms)} AS forecast",
            "hypot(by_sine, by_cosine) AS amplitude",
            f"by_t * {YEAR_DAYS} AS trend_per_year",
        )
    )


def _fit_smoothing_batch(values: pd.Series, alphas: np.ndarray) -> pd.DataFrame:
    """Return the best ``alpha``, its ``rmse`` and the final level for each series, vectorised across the batch."""
    lengths = values.map(len).to_numpy()
    flat_values = np.concatenate(values.to_list())
    starts = np.cumsum(lengths) - lengths
    level = np.repeat(flat_values[starts, None], len(alphas), axis=1)
    sse = np.zeros_like(level)
    for step in range(1, lengths.max()):
        active = np.flatnonzero(lengths > step)
        error = flat_values[starts[active] + step, None] - level[active]
        sse[active] += error**2
        level[active] += alphas * error
    rmse = np.sqrt(sse / (lengths[:, None] - 1))
    best_idx = (rmse <= rmse.min(axis=1, keepdims=True) + _TIE_TOLERANCE).argmax(axis=1)
    row_idx = np.arange(len(lengths))
    return pd.DataFrame(
        {
            "alpha": alphas[best_idx],
            "rmse": rmse[row_idx, best_idx],
            "level": level[row_idx, best_idx],
        }
    )


def fit_exponential_smoothing(
    series: DataFrame, alphas: Sequence[float] = SMOOTHING_WEIGHTS
) -> DataFrame:
    """Fit simple exponential smoothing, choosing the smallest of the ``alphas`` that minimise one-step error.

    Window functions cannot express the recursion, so each series is collected into an array, which holds
    at most one value per calendar day.
    """

    @pandas_udf("alpha DOUBLE, rmse DOUBLE, level DOUBLE")
    def find_best_fit(values: pd.Series) -> pd.DataFrame:
        return _fit_smoothing_batch(values, np.sort(alphas))

    return (
        series.where("y IS NOT NULL")
        .groupBy(*SERIES_KEY)
        .agg(
            sort_array(collect_list(struct("ds", "y"))).alias("points"),
            F.max("ds").alias("last_date"),
        )
        .where(size("points") >= MIN_VALUES)
        .withColumn("best", find_best_fit("points.y"))
        .selectExpr(
            *SERIES_KEY,
            "best.alpha",
            "best.rmse",
            "last_date",
            "best.level AS forecast",
        )
    )


def backtest_methods(
    series: DataFrame, training_weeks: int = 13, min_values: int = 14
) -> DataFrame:
    """Backtest the last, mean and trend methods with a rolling-origin, week-ahead forecast from every Sunday.

    Training windows are whole weeks, so they are computed from weekly aggregates without replicating each
    value for every origin that uses it. ``chosen`` marks the first method with the lowest mean absolute error.
    """
    # The Unix epoch was a Thursday, so the offset makes weeks run from Monday to Sunday.
    points = series.where("y IS NOT NULL").selectExpr(
        *SERIES_KEY, "bigint(unix_date(ds)) AS t", "y"
    )
    sum_terms = {"n": "1", "st": "t", "stt": "t * t", "sy": "y", "sty": "t * y"}
    weekly_stats = points.groupBy(
        *SERIES_KEY, F.expr("floor((t + 3) / 7) AS week")
    ).agg(
        *(F.expr(f"sum({term}) AS {name}") for name, term in sum_terms.items()),
        max_by("y", "t").alias("latest"),
        array(
            *(F.expr(f"max(IF(pmod(t + 3, 7) = {day}, y, NULL))") for day in range(7))
        ).alias("actuals"),
    )
    training_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("week")
        .rangeBetween(-training_weeks, -1)
    )
    origins = (
        weekly_stats.withColumns(
            {name: F.sum(name).over(training_window) for name in sum_terms}
        )
        .withColumn("latest", last("latest").over(training_window))
        .where(col("n") >= min_values)
        .withColumn("slope", F.expr("(n * sty - st * sy) / (n * stt - st * st)"))
    )
    forecast_exprs = {
        "last": "latest",
        "mean": "sy / n",
        "trend": "sy / n + slope * (week * 7 - 3 + weekday - st / n)",
    }
    scores_sql = ", ".join(
        f"named_struct('method_name', '{name}', 'mae', avg(abs({expr} - y)), 'bias', avg({expr} - y))"
        for name, expr in forecast_exprs.items()
    )
    return (
        origins.selectExpr("*", "posexplode(actuals) AS (weekday, y)")
        .where("y IS NOT NULL")
        .groupBy(*SERIES_KEY)
        .agg(count("*").alias("n_scored"), F.expr(f"array({scores_sql}) AS scores"))
        .withColumn(
            "best",
            F.expr(
                f"filter(scores, score -> score.mae <= array_min(scores.mae) + {_TIE_TOLERANCE})[0]"
            ),
        )
        .select("*", inline("scores"))
        .selectExpr(
            *SERIES_KEY,
            "method_name",
            "n_scored",
            "mae",
            "bias",
            "method_name = best.method_name AS chosen",
        )
    )


def holdout_forecasts(
    observations: DataFrame,
    cutoff: date,
    periods: int = HORIZON_DAYS,
    method: str = DEFAULT_METHOD,
    min_values: int = 28,
) -> DataFrame:
    """Train on the values up to ``cutoff`` and return forecasts for the following days with each day's ``actual``.

    Only includes series with a value on ``cutoff`` and at least ``min_values`` training values. ``baseline``
    is the mean of the last ``min_values`` of them.
    """
    training_data = training_series(
        observations.where(col("obs_date") <= cutoff)
    ).where("y IS NOT NULL")
    models = forecast_fit(training_data, method).where(
        (col("last_date") == cutoff) & (col("n_values") >= min_values)
    )
    recency_rank = row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy(desc("ds"))
    )
    baselines = (
        training_data.withColumn("recency", recency_rank)
        .where(col("recency") <= min_values)
        .groupBy(*SERIES_KEY)
        .agg(avg("y").alias("baseline"), F.max("ds").alias("last_date"))
        .where(col("last_date") == cutoff)
        .drop("last_date")
    )
    end_date = cutoff + timedelta(days=periods)
    holdout_data = trailing_window(observations, end_date, periods - 1)
    actuals = training_series(holdout_data).withColumnsRenamed(
        {"ds": "ts", "y": "actual"}
    )
    # The joins process about one row per target for each observation from the cutoff on, regardless of series length.
    n_tasks = len(TARGETS) * estimate_task_count(
        trailing_window(observations, end_date, periods)
    )
    with_baselines = repartitioned_join(models, baselines, SERIES_KEY, "inner", n_tasks)
    forecasts = forecast_interval(
        with_baselines, periods, carried=[*SERIES_KEY, "baseline"]
    )
    with_actuals = repartitioned_join(
        forecasts, actuals, [*SERIES_KEY, "ts"], "left", n_tasks
    )
    return with_actuals.select(
        *SERIES_KEY,
        "ts",
        "actual",
        "forecast",
        "lower_bound",
        "upper_bound",
        "baseline",
    )


def holdout_scores(holdout: DataFrame) -> DataFrame:
    """Compute the model and baseline mean absolute errors and the prediction interval coverage per target."""
    return holdout.groupBy("target_name").agg(
        count("actual").alias("n_actuals"),
        F.expr("avg(abs(forecast - actual)) AS mae"),
        F.expr("avg(abs(baseline - actual)) AS baseline_mae"),
        F.expr("avg(int(actual BETWEEN lower_bound AND upper_bound)) AS coverage"),
    )
