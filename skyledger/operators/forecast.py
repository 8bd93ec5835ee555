"""Fit one forecast model per series in a single aggregation, and predict from the stored parameters.

Both methods follow Hyndman and Athanasopoulos, *Forecasting: Principles and Practice*, 3rd edition.

``reverting`` (the default)
    A mean-reverting AR(1) model. The level is an exponentially weighted mean, and the latest value's
    deviation from it decays according to the series' day-to-day persistence.
    The fit uses the entire series. Spread and persistence are estimated from lag-1 and lag-7 differences,
    which are too short to be inflated by seasonality, with weights that decay far more slowly than the
    level's. Outliers are clipped first to limit the impact of a single sensor fault.

``trend``
    A least-squares line over the lookback window. It is an interpretable baseline, but a poor fit for rain.

Prediction intervals assume normally distributed errors, which makes them too narrow for very short series.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    last,
    lead,
    lit,
    percentile,
    regr_intercept,
    regr_slope,
    sequence,
    when,
)

from skyledger.functions.dates import LOOKBACK_DAYS
from skyledger.functions.measures import clamp
from skyledger.schemas import SERIES_KEY

HORIZON_DAYS = 7
INTERVAL_LEVEL = 0.95
MIN_VALUES = 3

_HALF_LIFE_DAYS = 14
# A difference this many days old gets a quarter of the weight of the latest one.
_CHANGE_MEMORY_DAYS = 91
# The lag, in observations, at which the autocorrelation of weather is negligible.
_FAR_LAG = 7


@dataclass(frozen=True)
class ForecastMethod:
    """A forecasting method.

    ``prepare`` adds per-row features, given each value's ``age`` in days and a window that orders each series
    newest first. ``parameters`` holds the per-series SQL aggregates. ``mean`` and ``error`` are SQL expressions
    for the forecast and its standard error in terms of the fitted parameters ``p`` and ``step_no``.
    """

    prepare: Callable[[DataFrame, WindowSpec], DataFrame]
    parameters: Mapping[str, str]
    mean: str
    error: str


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _prepare_reverting(points: DataFrame, newest_first: WindowSpec) -> DataFrame:
    low, high = col("usual")[0], col("usual")[1]
    # A near-constant series, such as desert rainfall, has no percentile range to detect outliers against.
    margin = when(high > low, high - low)
    lagged_df = points.withColumns(
        {
            "usual": percentile("y", [0.05, 0.95]).over(
                _unbounded_window(newest_first)
            ),
            "near": lead("y").over(newest_first),
            "far": coalesce(
                lead("y", _FAR_LAG).over(newest_first),
                last("y", True).over(_unbounded_window(newest_first)),
            ),
        }
    )
    return lagged_df.withColumns(
        {
            **{
                name: clamp(col(name), low - margin, high + margin)
                for name in ("y", "near", "far")
            },
            "weight": F.pow(0.5, col("age") / _HALF_LIFE_DAYS),
            "memory": when(
                col("near").isNotNull(), 1 / (1 + col("age") / _CHANGE_MEMORY_DAYS) ** 2
            ),
        }
    )


def _prepare_trend(points: DataFrame, newest_first: WindowSpec) -> DataFrame:
    # Compute residuals per row: the sums-of-squares formula suffers catastrophic cancellation on near-linear data.
    return (
        points.where(f"age IS NULL OR age <= {LOOKBACK_DAYS}")
        .withColumn("t", -col("age"))
        .withColumns(
            {
                "slope": regr_slope("y", "t").over(_unbounded_window(newest_first)),
                "level": regr_intercept("y", "t").over(_unbounded_window(newest_first)),
            }
        )
    )


_NEAR_CHANGE, _FAR_CHANGE = (
    f"sum(memory * (y - {lag_col}) * (y - {lag_col}))" for lag_col in ("near", "far")
)

METHODS = {
    "reverting": ForecastMethod(
        prepare=_prepare_reverting,
        parameters={
            "n": "count(y)",
            "n_effective": "sum(weight) * sum(weight) / sum(weight * weight)",
            "level": "least(greatest(sum(weight * y) / sum(weight), min(y)), max(y))",
            "latest": "min_by(y, age)",
            "persistence": f"least(greatest(1 - try_divide({_NEAR_CHANGE}, {_FAR_CHANGE}), 0), 0.9)",
            # The cap only applies when extreme values overflow, and keeps their interval bounds finite.
            "spread": f"least(sqrt(greatest({_NEAR_CHANGE}, {_FAR_CHANGE}) / sum(memory) / 2), 1e150)",
        },
        mean="pow(p.persistence, step_no) * p.latest + (1 - pow(p.persistence, step_no)) * p.level",
        # The AR(1) forecast error, plus the error of estimating the level from autocorrelated values.
        error="""p.spread * sqrt(1 - pow(p.persistence, 2 * step_no)
                                 + (1 + p.persistence) / (1 - p.persistence) / p.n_effective)""",
    ),
    "trend": ForecastMethod(
        prepare=_prepare_trend,
        parameters={
            "n": "count(y)",
            "level": "max(level)",
            "slope": "max(slope)",
            "t_mean": "avg(t)",
            "t_squares": "regr_sxx(y, t)",
            "spread": "sqrt(try_divide(sum(pow(y - level - slope * t, 2)), count(y) - 2))",
        },
        mean="p.level + p.slope * step_no",
        error="p.spread * sqrt(1 + 1 / p.n + pow(step_no - p.t_mean, 2) / p.t_squares)",
    ),
}
DEFAULT_METHOD = "reverting"


def forecast_fit(
    series_df: DataFrame,
    method: str = DEFAULT_METHOD,
    key_cols: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Build the model registry: one row per series with its ``status``, date range and fitted ``model`` as JSON.

    Each series is fitted independently. A series with too few values gets the status
    ``insufficient_data`` and a null model, without failing the others.
    """
    method_spec = METHODS[method]
    newest_first = Window.partitionBy(*key_cols).orderBy(desc("ds"))
    series_window = _unbounded_window(newest_first)
    points = series_df.withColumn("ds", expr("IF(y IS NULL, NULL, ds)")).withColumns(
        {
            "age": datediff(F.max("ds").over(series_window), "ds"),
            "n_values": count("ds").over(series_window),
            "first_date": F.min("ds").over(series_window),
        }
    )
    parameters_sql = ", ".join(
        f"'{name}', {value}" for name, value in method_spec.parameters.items()
    )
    has_enough_data = f"count(y) >= {MIN_VALUES}"
    return (
        method_spec.prepare(points, newest_first)
        .groupBy(*key_cols)
        .agg(
            expr(f"IF({has_enough_data}, 'ok', 'insufficient_data') AS status"),
            F.max("n_values").alias("n_values"),
            F.min("first_date").alias("first_date"),
            F.max("ds").alias("last_date"),
            expr(
                f"IF({has_enough_data}, to_json(named_struct('method', '{method}', 'p', named_struct({parameters_sql}))), NULL)"
            ).alias("model"),
        )
    )


def filter_usable_models(models_df: DataFrame, on_error: str = "skip") -> DataFrame:
    """Return models with status ``ok``. With ``on_error="abort"``, any other status raises instead of being skipped."""
    if on_error not in ("skip", "abort"):
        raise ValueError(f"on_error must be 'skip' or 'abort', got {on_error!r}")
    if on_error == "skip":
        return models_df.where("status = 'ok'")
    return models_df.where(
        "IF(status = 'ok', true, raise_error(concat(status, ': ', target_name, ' of ', city)))"
    )


def _dispatch_by_method(get_formula: Callable[[ForecastMethod], str]) -> Column:
    cases = " ".join(
        f"WHEN '{name}' THEN {get_formula(method)}" for name, method in METHODS.items()
    )
    return expr(
        f"CASE method {cases} ELSE raise_error(concat('unreadable model: ', model)) END"
    )


def forecast_interval(
    models_df: DataFrame,
    periods: int = HORIZON_DAYS,
    level: float = INTERVAL_LEVEL,
    floors: Mapping[str, float] | None = None,
    carried: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Return forecasts and prediction intervals at ``level`` for the ``periods`` days after each model's last date.

    Values are not clamped unless ``floors`` sets a minimum for the target, such as 0 for precipitation.
    The ``carried`` columns are passed through from each model to its forecasts.
    """
    if periods < 1 or not 0 < level < 1:
        raise ValueError(
            f"need at least one period and a level between 0 and 1, got {periods} and {level}"
        )
    margin = NormalDist().inv_cdf((1 + level) / 2) * col("error")
    forecast_cols = {
        "forecast": col("mean"),
        "lower_bound": col("mean") - margin,
        "upper_bound": col("mean") + margin,
    }
    for target, min_value in (floors or {}).items():
        floor = when(col("target_name") == target, float(min_value))
        forecast_cols = {
            name: greatest(value, floor) for name, value in forecast_cols.items()
        }

    parsed_model = inline(
        array(from_json("model", "method STRING, p MAP<STRING, DOUBLE>"))
    )
    return (
        filter_usable_models(models_df)
        .select(*carried, "last_date", "model", parsed_model)
        .withColumn("step_no", explode(sequence(lit(1), lit(periods))))
        .withColumns(
            {
                "mean": _dispatch_by_method(lambda m: m.mean),
                "error": _dispatch_by_method(lambda m: m.error),
            }
        )
        .withColumns({"ts": date_add("last_date", "step_no"), **forecast_cols})
        .select(*carried, "ts", "step_no", *forecast_cols)
    )


def forecast_predict(models_df: DataFrame, periods: int = HORIZON_DAYS) -> DataFrame:
    """Return point forecasts for the ``periods`` days after each model's last date."""
    return forecast_interval(models_df, periods).drop("lower_bound", "upper_bound")
