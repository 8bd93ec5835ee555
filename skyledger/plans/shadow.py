"""Backtest our model on point-in-time data and compare it with an external provider's past forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from skyledger.operators.forecast import DEFAULT_METHOD, forecast_fit, forecast_interval
from skyledger.operators.joins import hint_sort_merge
from skyledger.operators.verification import (
    get_actuals,
    series_as_of_issue,
    get_valid_forecasts,
)
from skyledger.schemas import SERIES_KEY
from skyledger.sources.scratch import materialize
from skyledger.sources.warehouse import Warehouse

SHADOW_FORECASTS = "shadow_forecasts"
SHADOW_SCORES = "shadow_scores"

_ISSUE_KEY = [*SERIES_KEY, "issued_on"]


def run_shadow(
    warehouse: Warehouse,
    history: DataFrame,
    issued: DataFrame,
    observations: DataFrame,
    method: str = DEFAULT_METHOD,
) -> DataFrame:
    """Write the shadow forecasts joined with the external forecasts and actuals. Returns each forecaster's MAE.

    Models for all issue dates are fitted in one aggregation. Production models and forecasts are not modified.
    """
    models = forecast_fit(series_as_of_issue(history, issued), method, _ISSUE_KEY)
    forecasts = forecast_interval(models, carried=[*_ISSUE_KEY, "n_values"])
    forecasts = materialize(forecasts.select(*_ISSUE_KEY, "ts", "n_values", "forecast"))
    external = get_valid_forecasts(issued).select(
        *_ISSUE_KEY, "ts", col("forecast").alias("outside_forecast")
    )
    comparison = forecasts.join(
        hint_sort_merge(external), [*_ISSUE_KEY, "ts"], "left"
    ).join(
        hint_sort_merge(get_actuals(forecasts, observations)),
        [*SERIES_KEY, "ts"],
        "left",
    )
    warehouse.materialize_table(
        SHADOW_FORECASTS,
        comparison.select(*forecasts.columns, "outside_forecast", "actual"),
    )
    scores = (
        warehouse.read(SHADOW_FORECASTS)
        .dropna(subset=["outside_forecast", "actual"])
        .groupBy("target_name", "issued_on")
        .agg(
            count("*").alias("n_pairs"),
            expr("avg(abs(forecast - actual)) AS mae"),
            expr("avg(abs(outside_forecast - actual)) AS outside_mae"),
        )
    )
    warehouse.materialize_table(SHADOW_SCORES, scores)
    return warehouse.read(SHADOW_SCORES)
