"""Forecast job. Training, prediction and the final merge are separate steps that share data only through tables."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from skyledger.operators import timeline
from skyledger.operators.baselines import holdout_forecasts, holdout_scores
from skyledger.operators.corrections import correct_bias
from skyledger.operators.forecast import (
    DEFAULT_METHOD,
    HORIZON_DAYS,
    INTERVAL_LEVEL,
    forecast_fit,
    forecast_interval,
)
from skyledger.operators.observations import days_by_city
from skyledger.operators.series import build_series_query, training_series
from skyledger.operators.sizing import even_layout
from skyledger.plans.raw import RAW
from skyledger.schemas import TARGETS
from skyledger.sources.warehouse import Warehouse

SERIES_VIEW = "training_series"
MODELS = "forecast_models"
FORECASTS = "forecasts"
FINAL = "final_forecast"
CITY_CARDS = "city_cards"
CORRECTED = "corrected_forecasts"
HOLDOUT = "holdout_forecasts"
HOLDOUT_SCORES = "holdout_scores"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingReport:
    """Counts of trained and skipped series. The model registry lists each skipped series with its status."""

    n_trained: int
    n_skipped: int


def publish_series_view(
    warehouse: Warehouse, targets: Sequence[str] = TARGETS
) -> DataFrame:
    """Publish the raw table's training series as a view, and return it."""
    layout = even_layout(warehouse.read(RAW))
    warehouse.create_view(
        SERIES_VIEW, build_series_query(warehouse.publish(RAW), layout, targets)
    )
    return warehouse.table_scan(SERIES_VIEW)


def train_models(
    warehouse: Warehouse,
    observations: DataFrame,
    targets: Sequence[str] = TARGETS,
    method: str = DEFAULT_METHOD,
) -> TrainingReport:
    """Fit a model per city and target, and overwrite the model registry."""
    registry = forecast_fit(
        training_series(observations, targets, keep_undated=True), method
    )
    metrics = warehouse.materialize_table(
        MODELS, registry, count("model").alias("n_trained")
    )
    report = TrainingReport(
        metrics["n_trained"], metrics["n_rows"] - metrics["n_trained"]
    )
    log.info(
        "trained %d series and skipped %d; see %s",
        report.n_trained,
        report.n_skipped,
        MODELS,
    )
    return report


def predict(
    warehouse: Warehouse,
    periods: int = HORIZON_DAYS,
    level: float = INTERVAL_LEVEL,
    floors: Mapping[str, float] | None = None,
) -> int:
    """Overwrite the forecast table using only the stored models, and return the row count."""
    forecasts = forecast_interval(warehouse.read(MODELS), periods, level, floors)
    return warehouse.materialize_table(FORECASTS, forecasts)["n_rows"]


def build_final_table(
    warehouse: Warehouse,
    observations: DataFrame,
    forecasts: DataFrame,
    targets: Sequence[str] = TARGETS,
) -> int:
    """Overwrite the final table with merged actuals and forecasts, and return the row count."""
    merged = timeline.merge_with_actuals(observations, forecasts, targets)
    return warehouse.materialize_table(FINAL, merged)["n_rows"]


def run_forecast(
    warehouse: Warehouse,
    targets: Sequence[str] = TARGETS,
    periods: int = HORIZON_DAYS,
    method: str = DEFAULT_METHOD,
) -> TrainingReport:
    """Train, predict and overwrite the final table, all from a single snapshot of the raw table."""
    observations = warehouse.read(RAW)
    report = train_models(warehouse, observations, targets, method)
    predict(warehouse, periods)
    build_final_table(warehouse, observations, warehouse.read(FORECASTS), targets)
    return report


def evaluate_holdout(
    warehouse: Warehouse, cutoff: date, method: str = DEFAULT_METHOD
) -> DataFrame:
    """Forecast the held-out week after ``cutoff``, write the forecasts and scores, and return the scores."""
    warehouse.materialize_table(
        HOLDOUT, holdout_forecasts(warehouse.read(RAW), cutoff, method=method)
    )
    warehouse.materialize_table(HOLDOUT_SCORES, holdout_scores(warehouse.read(HOLDOUT)))
    return warehouse.read(HOLDOUT_SCORES)


def store_corrected_forecasts(
    warehouse: Warehouse, forecasts: DataFrame, observations: DataFrame
) -> int:
    """Write each issued forecast with its bias-corrected value, and return the row count."""
    return warehouse.materialize_table(
        CORRECTED, correct_bias(forecasts, observations)
    )["n_rows"]


def refresh_city_cards(
    warehouse: Warehouse,
    locations: DataFrame,
    observations: DataFrame,
    forecasts: DataFrame,
) -> int:
    """Overwrite the dashboard's overview extract, and return the number of cities."""
    cards = timeline.city_cards(locations, days_by_city(observations), forecasts)
    return warehouse.materialize_table(CITY_CARDS, cards)["n_rows"]
