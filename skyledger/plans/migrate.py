"""Migrate the daily weather table to add ``temp_min``, while still accepting loads in the old schema."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from skyledger.operators.loads import (
    FETCH_ORDER,
    get_latest_readings,
    upsert_readings,
    with_null_fetch_metadata,
)
from skyledger.operators.observations import (
    city_days,
    days_by_city,
    in_dates_of,
    filter_null_keys,
)
from skyledger.operators.rolling import build_rolling_query
from skyledger.operators.sizing import estimate_task_count
from skyledger.operators.summary import build_summary_query
from skyledger.schemas import DAY_KEY, MEASURES
from skyledger.sources.scratch import materialize
from skyledger.sources.warehouse import Warehouse

DAILY = "daily_weather"
UNKEYED = "daily_weather_unkeyed"
DISAGREEMENTS = "daily_weather_disagreements"
ROLLING_VIEW = "daily_weather_rolling"
SUMMARY_VIEW = "daily_weather_summary"

log = logging.getLogger(__name__)


def init_daily_table(warehouse: Warehouse, observations: DataFrame) -> None:
    """Create the daily table from raw observations if it does not exist, and publish its rolling view."""
    if not warehouse.exists(DAILY):
        warehouse.materialize_table(UNKEYED, filter_null_keys(observations))
        warehouse.materialize_table(
            DAILY, with_null_fetch_metadata(days_by_city(observations))
        )
    warehouse.create_view(
        ROLLING_VIEW, build_rolling_query(warehouse.spark, warehouse.publish(DAILY))
    )


def add_temp_min(warehouse: Warehouse, minmax_observations: DataFrame) -> bool:
    """Merge observations with ``temp_min`` into the table in one commit. Returns False if already migrated.

    Existing values take precedence and only nulls are backfilled. Conflicts are written to ``DISAGREEMENTS``.
    """
    existing = warehouse.read(DAILY)
    if "temp_min" in existing.columns:
        return False
    incoming = city_days(minmax_observations, [*MEASURES, "temp_min"])
    incoming = materialize(
        incoming.withColumnsRenamed({name: f"other_{name}" for name in MEASURES})
    )
    in_date_range = in_dates_of(incoming)
    joined = existing.where(in_date_range).join(incoming, list(DAY_KEY), "full")
    conflicts = joined.where(
        " OR ".join(f"{name} != other_{name}" for name in MEASURES)
    ).drop(*FETCH_ORDER)
    n_conflicts = warehouse.materialize_table(DISAGREEMENTS, conflicts)["n_rows"]
    backfilled = joined.withColumns(
        {name: coalesce(name, f"other_{name}") for name in MEASURES}
    )
    migrated = backfilled.select(*existing.columns, "temp_min")
    warehouse.materialize_table(
        DAILY,
        migrated.unionByName(existing.where(~in_date_range), allowMissingColumns=True),
    )
    log.info(
        "added temp_min to %s; the sources disagree on %d days", DAILY, n_conflicts
    )
    return True


def upsert_daily_loads(warehouse: Warehouse, loads: DataFrame) -> None:
    """Upsert loads by column name. Columns missing from the loads are preserved on update and null on insert."""
    existing = warehouse.read(DAILY)
    in_date_range = in_dates_of(loads)
    passthrough_cols = [name for name in existing.columns if name not in loads.columns]
    n_tasks = estimate_task_count(existing.where(in_date_range), loads)
    merged = upsert_readings(
        existing.where(in_date_range),
        get_latest_readings(loads),
        carried=passthrough_cols,
        tasks=n_tasks,
    )
    warehouse.full_refresh(
        DAILY, existing.where(~in_date_range).unionByName(merged.drop("outcome"))
    )


def run_migration(
    warehouse: Warehouse,
    observations: DataFrame,
    minmax_observations: DataFrame,
    loads: DataFrame,
) -> None:
    """Run any pending migration steps and publish the summary view. Idempotent."""
    init_daily_table(warehouse, observations)
    add_temp_min(warehouse, minmax_observations)
    upsert_daily_loads(warehouse, loads)
    warehouse.create_view(SUMMARY_VIEW, build_summary_query(warehouse.publish(DAILY)))
