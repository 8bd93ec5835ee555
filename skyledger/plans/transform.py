"""Transform job: publish the rolling and summary models as views, then validate their keys."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from skyledger.operators.observations import union_batches
from skyledger.operators.quality import summarize_key_checks, find_invalid_keys
from skyledger.operators.rolling import build_rolling_query
from skyledger.operators.summary import build_summary_query
from skyledger.plans.raw import RAW, RAW_MINMAX
from skyledger.schemas import DAY_KEY
from skyledger.session import run_in_parallel
from skyledger.sources.warehouse import Warehouse

ROLLING_VIEW = "weather_analytics"
SUMMARY_VIEW = "weather_summary"

# Maps each model to its view name and expected unique key.
MODELS = {"rolling": (ROLLING_VIEW, DAY_KEY), "summary": (SUMMARY_VIEW, ("city",))}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckReport:
    """The overall status of the data quality checks, and one result row per model and check."""

    passed: bool
    results: DataFrame


def rebuild_rolling_view(warehouse: Warehouse) -> None:
    """Publish the view of seven-row rolling metrics over the raw table."""
    warehouse.create_view(
        ROLLING_VIEW, build_rolling_query(warehouse.spark, warehouse.publish(RAW))
    )


def rebuild_summary_view(warehouse: Warehouse) -> None:
    """Publish the per-city summary view over ``RAW_MINMAX`` if it exists, otherwise over ``RAW``."""
    has_temp_min = warehouse.exists(RAW_MINMAX)
    source = warehouse.publish(RAW_MINMAX if has_temp_min else RAW)
    warehouse.create_view(SUMMARY_VIEW, build_summary_query(source, has_temp_min))


def rebuild_views(warehouse: Warehouse) -> None:
    """Create or replace both model views. No data is read until they are queried."""
    rebuild_rolling_view(warehouse)
    rebuild_summary_view(warehouse)


def _check_model(warehouse: Warehouse, model: str) -> CheckReport:
    view, key = MODELS[model]
    failures_table = f"{view}_failing_keys"
    n_invalid = warehouse.materialize_table(
        failures_table, find_invalid_keys(warehouse.table_scan(view), key)
    )["n_rows"]
    if n_invalid:
        log.warning(
            "%d keys of %s are null or repeated; see %s",
            n_invalid,
            view,
            failures_table,
        )
    results = summarize_key_checks(warehouse.read(failures_table), key).select(
        lit(model).alias("model_name"), "*"
    )
    return CheckReport(n_invalid == 0, results)


def run_transform(warehouse: Warehouse) -> CheckReport:
    """Rebuild and validate the views. A failed build raises; invalid keys are stored and reported."""
    rebuild_views(warehouse)
    reports = run_in_parallel(
        warehouse.spark, *(partial(_check_model, warehouse, model) for model in MODELS)
    )
    return CheckReport(
        all(r.passed for r in reports), union_batches(*(r.results for r in reports))
    )
