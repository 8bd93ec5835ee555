"""Run a streaming job on a landing directory, or replay historical data through it."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.dates import utc_timestamp_literal
from skyledger.sources.scratch import create_scratch_dir
from skyledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's input schema and micro-batch handler.

    ``arrival`` names the arrival timestamp column. ``apply`` receives the warehouse, the batch and the
    batch ID, and must be idempotent because a batch may be retried.
    """

    name: str
    schema: str
    arrival: str
    apply: Callable[[Warehouse, DataFrame, int], object]


def start(
    job: StreamJob,
    warehouse: Warehouse,
    landing_dir: str,
    interval: str | None = None,
    max_bytes_per_batch: int = 2**36,
) -> StreamingQuery:
    """Start streaming Parquet files from ``landing_dir``, resuming from the checkpoint in the warehouse.

    With a trigger ``interval``, such as "5 minutes", the query runs until it is stopped. Otherwise it
    processes the available files and terminates.
    """
    reader = warehouse.spark.readStream.schema(job.schema).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        reader.parquet(landing_dir)
        .writeStream.foreachBatch(partial(job.apply, warehouse))
        .option("checkpointLocation", f"{warehouse.root}/_streams/{job.name}")
        .trigger(**trigger)
        .start()
    )


def run_available_now(job: StreamJob, warehouse: Warehouse, landing_dir: str) -> None:
    """Process the files that have arrived since the last run, then stop."""
    start(job, warehouse, landing_dir).awaitTermination()


def replay(
    job: StreamJob, warehouse: Warehouse, source_df: DataFrame, n_windows: int = 3
) -> None:
    """Backfill a job's tables in a new warehouse by streaming ``source_df`` in arrival order.

    The arrival time range is split into ``n_windows`` equal windows. The stream stops after each one and
    resumes from its checkpoint for the next, as it would in scheduled runs.
    """
    min_ts, max_ts = source_df.agg(F.min(job.arrival), F.max(job.arrival)).first()
    if min_ts is None:
        return
    span = max_ts - min_ts + timedelta(seconds=1)
    boundaries = [
        utc_timestamp_literal(min_ts + span * i / n_windows)
        for i in range(n_windows + 1)
    ]
    landing_dir = create_scratch_dir(warehouse.spark)
    arrival_ts = col(job.arrival)
    for start_ts, end_ts in pairwise(boundaries):
        source_df.where((arrival_ts >= start_ts) & (arrival_ts < end_ts)).write.mode(
            "append"
        ).parquet(landing_dir)
        run_available_now(job, warehouse, landing_dir)
