"""Maintain a compact summary per fetch date so that feed statistics never need to rescan earlier loads."""

from pyspark.sql import DataFrame

from skyledger.functions.dates import format_year_month
from skyledger.operators.sketches import merge_sketches, load_sketches
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import Partitioning
from skyledger.sources.warehouse import Warehouse

_SKETCHES_SCHEMA = "fetch_date DATE, n_rows BIGINT, cities BINARY, city_days BINARY"
_BY_FETCH_MONTH = Partitioning("fetch_month", lambda: format_year_month("fetch_date"))


def store_load_sketches(
    warehouse: Warehouse, loads: DataFrame, batch_id: int
) -> DataFrame:
    """Merge a batch of loads, including late-arriving data, into the per-fetch-date sketches. Return all sketches.

    Batch IDs must increase monotonically. A ``batch_id`` at or below the last committed one is skipped as a replay.
    """
    table = warehouse.partitioned("load_sketches", _SKETCHES_SCHEMA, _BY_FETCH_MONTH)
    last_batch_id = table.last_batch_id()
    if last_batch_id is None or batch_id > last_batch_id:
        sketches = materialize(load_sketches(loads))
        months = table.partitions_of(sketches)
        table.replace(
            merge_sketches(table.read(months), sketches),
            partitions=months,
            batch_id=batch_id,
        )
    return table.read()
