"""Nightly pipeline: ingest, build and test models, snapshot and forecast. Resumable from any stage.

A marker file records each completed stage. Stages are atomic and idempotent, so a run that fails
between a commit and writing its marker simply reruns that stage.
"""

import logging
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from skyledger.functions.dates import LOOKBACK_DAYS, utc_timestamp_literal
from skyledger.operators.history import DAILY_RUN_TIME
from skyledger.operators.observations import city_counts
from skyledger.operators.sizing import apply_per_city
from skyledger.plans import forecast
from skyledger.plans.ingest import refresh_from_responses
from skyledger.plans.raw import RAW
from skyledger.plans.snapshot import check_run_order, run_snapshot, stored_history
from skyledger.plans.transform import run_transform
from skyledger.schemas import DAY_KEY
from skyledger.session import run_in_parallel
from skyledger.sources.warehouse import Warehouse

NIGHTLY_COUNTS = "nightly_counts"
STAGES = ("refresh", "transform", "snapshot", "train", "predict", "final", "counts")

log = logging.getLogger(__name__)


def _record_counts(warehouse: Warehouse, run_date: date, run_time: datetime) -> None:
    """Upsert the run log row for ``run_date``, with counts read from the committed tables."""
    per_city_counts = apply_per_city(
        warehouse.read(RAW).select(*DAY_KEY), lambda df: city_counts(df.distinct())
    )
    new_versions = (
        stored_history(warehouse)
        .read()
        .where(col("valid_from") == utc_timestamp_literal(run_time))
    )
    counts = per_city_counts.selectExpr(
        "count(*) AS n_cities", "coalesce(sum(n_rows), 0) AS n_days"
    ).select(
        lit(run_date).alias("as_of"),
        "*",
        new_versions.agg(count("*")).scalar().alias("n_new_versions"),
        warehouse.read(forecast.FORECASTS)
        .agg(count("*"))
        .scalar()
        .alias("n_forecasts"),
    )
    if warehouse.exists(NIGHTLY_COUNTS):
        counts = (
            warehouse.read(NIGHTLY_COUNTS)
            .where(col("as_of") != run_date)
            .unionByName(counts)
        )
    warehouse.materialize_table(NIGHTLY_COUNTS, counts)


def _build_stages(
    warehouse: Warehouse,
    locations: DataFrame,
    responses: DataFrame,
    run_date: date,
    days: int,
) -> dict[str, Callable[[], object]]:
    run_time = datetime.combine(run_date, DAILY_RUN_TIME)
    read = warehouse.read

    def refresh() -> None:
        check_run_order(warehouse, run_time)
        refresh_from_responses(warehouse, locations, responses, run_date, days)

    return {
        "refresh": refresh,
        # Invalid keys are stored and logged but do not fail the run, because downstream stages deduplicate.
        "transform": lambda: run_transform(warehouse),
        "snapshot": lambda: run_snapshot(warehouse, run_time),
        "train": lambda: forecast.train_models(warehouse, read(RAW)),
        "predict": lambda: forecast.predict(warehouse),
        "final": lambda: forecast.build_final_table(
            warehouse, read(RAW), read(forecast.FORECASTS)
        ),
        "counts": lambda: _record_counts(warehouse, run_date, run_time),
    }


def _run_night(
    warehouse: Warehouse, run_date: date, stages: dict[str, Callable[[], object]]
) -> list[str]:
    """Run the ``stages`` that have no completion marker, and return their names."""
    markers = {
        stage: f"{warehouse.root}/_nights/{run_date}/{stage}" for stage in stages
    }
    pending = [
        stage for stage, marker in markers.items() if not warehouse.files.exists(marker)
    ]
    log.info("%s: stages to run: %s", run_date, ", ".join(pending) or "none")

    def run_sequentially(*stage_names: str) -> None:
        for stage in stage_names:
            if stage in pending:
                stages[stage]()
                warehouse.files.write_once(
                    markers[stage], datetime.now(UTC).isoformat()
                )

    run_sequentially("refresh")
    run_in_parallel(
        warehouse.spark,
        lambda: run_sequentially("transform"),
        lambda: run_sequentially("snapshot"),
        lambda: run_sequentially("train", "predict", "final"),
    )
    run_sequentially("counts")
    return pending


def run_nights(
    warehouse: Warehouse,
    locations: DataFrame,
    responses: DataFrame,
    start_date: date,
    end_date: date,
    days: int = LOOKBACK_DAYS,
    stop_after: str = STAGES[-1],
) -> dict[date, list[str]]:
    """Run the pending stages for each date in the range, ending with stage ``stop_after`` on ``end_date``.

    Returns the stages that this call executed for each run date.
    """
    if stop_after not in STAGES:
        raise ValueError(f"stop_after must be one of {STAGES}, got {stop_after!r}")
    executed_stages = {}
    for offset in range((end_date - start_date).days + 1):
        run_date = start_date + timedelta(days=offset)
        stages = _build_stages(warehouse, locations, responses, run_date, days)
        stage_names = (
            STAGES if run_date < end_date else STAGES[: STAGES.index(stop_after) + 1]
        )
        executed_stages[run_date] = _run_night(
            warehouse, run_date, {stage: stages[stage] for stage in stage_names}
        )
    return executed_stages
