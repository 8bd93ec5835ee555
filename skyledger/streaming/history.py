"""Maintain the SCD Type 2 history from incoming loads, inserting late arrivals in fetch-time order."""

from pyspark.sql import DataFrame

from skyledger.operators.history import build_history_from_readings
from skyledger.operators.loads import READINGS_SCHEMA, readings
from skyledger.schemas import DAY_KEY, OBSERVATION_HISTORY, OBSERVATION_LOADS
from skyledger.sources.tables import PartitionedTable
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runner import StreamJob
from skyledger.streaming.state import upsert_latest


def live_history(warehouse: Warehouse) -> PartitionedTable:
    """Return the SCD Type 2 history table, versioned by fetch time."""
    return warehouse.partitioned(
        "live_history", OBSERVATION_HISTORY, warehouse.by_city_and_month
    )


def _process_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    # Store unchanged readings too: one may start a new version if an earlier reading arrives late.
    state_table = warehouse.partitioned(
        "live_history_readings", READINGS_SCHEMA, warehouse.by_city_and_month
    )
    scope = upsert_latest(
        state_table, readings(batch), [*DAY_KEY, "fetched_at"], ["load_id"]
    )
    rebuilt_history = build_history_from_readings(
        state_table.read(scope.partitions).where(scope.days)
    )
    live_history(warehouse).revise(
        scope.partitions, scope.days, lambda _: rebuilt_history
    )


JOB = StreamJob("snapshot_history", OBSERVATION_LOADS, "loaded_at", _process_batch)
