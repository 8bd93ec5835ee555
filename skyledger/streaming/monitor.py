"""Monitor hourly feed metrics: volume, redeliveries, missing values and late batches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.functions.dates import format_iso_date
from skyledger.operators import feed
from skyledger.schemas import OBSERVATION_LOADS
from skyledger.sources.tables import BY_FETCH_DATE, PartitionedTable, Partitioning
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runner import StreamJob

_LOAD_COUNTS_SCHEMA = (
    "hour_start TIMESTAMP_NTZ, city STRING, load_id BIGINT, "
    "days ARRAY<DATE>, n_rows BIGINT, n_incomplete BIGINT, n_late BIGINT"
)
_HOURLY_COUNTS_SCHEMA = "hour_start TIMESTAMP_NTZ, n_rows BIGINT, n_repeats BIGINT, n_cities BIGINT, n_incomplete BIGINT, n_late BIGINT"
_BY_HOUR_DATE = Partitioning(
    "fetched_on", lambda: format_iso_date(col("hour_start").cast("date"))
)


def feed_hours(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of feed counts per fetch hour."""
    return warehouse.partitioned("feed_hours", _HOURLY_COUNTS_SCHEMA, _BY_HOUR_DATE)


def _process_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    stats_table = warehouse.partitioned(
        "feed_tallies", _LOAD_COUNTS_SCHEMA, _BY_HOUR_DATE
    )
    fetch_dates = BY_FETCH_DATE.labels_of(batch)
    # Only the additive merge is not idempotent, so its commit records the batch ID to skip it on retry.
    if stats_table.last_batch_id() != batch_id:
        merged_stats = feed.merge_load_stats(
            stats_table.read(fetch_dates), feed.compute_load_stats(batch)
        )
        stats_table.replace(merged_stats, partitions=fetch_dates, batch_id=batch_id)
    feed_hours(warehouse).replace(
        feed.hourly_counts(stats_table.read(fetch_dates)), partitions=fetch_dates
    )


JOB = StreamJob("load_monitor", OBSERVATION_LOADS, "loaded_at", _process_batch)
