"""Incrementally refresh the rolling metrics. A revised or late observation also updates subsequent rows."""

from pyspark.sql import DataFrame

from skyledger.plans.upsert import refresh_metrics
from skyledger.schemas import OBSERVATION_LOADS
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runner import StreamJob


def _process_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    refresh_metrics(warehouse, batch)


JOB = StreamJob("rolling_metrics", OBSERVATION_LOADS, "loaded_at", _process_batch)
