"""Write incoming loads to an append-only table exactly once, despite duplicate or late deliveries."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame

from skyledger.functions.measures import finite_or_null_columns
from skyledger.operators.joins import hint_sort_merge
from skyledger.schemas import MEASURES, OBSERVATION_LOADS
from skyledger.sources.inputs import small_table
from skyledger.sources.tables import BY_FETCH_DATE
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runner import StreamJob

LANDED_TABLE = "landed_loads"


def landed_loads(
    warehouse: Warehouse, fetch_dates: Iterable[str] = ("*",)
) -> DataFrame:
    """Read deduplicated loads from the append-only table partitioned by fetch date (yyyy-MM-dd)."""
    table_dir = warehouse.path(LANDED_TABLE)
    partition_dirs = [
        path
        for day in fetch_dates
        for path in warehouse.files.matches(f"{table_dir}/fetched_on={day}")
    ]
    if not partition_dirs:
        return small_table(warehouse.spark, [], OBSERVATION_LOADS)
    return warehouse.spark.read.schema(OBSERVATION_LOADS).parquet(
        *partition_dirs, recursiveFileLookup=True
    )


def _process_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Append rows not yet in the table, which also completes a batch left partially published by a crash.

    Each attempt writes to its own staging directory, and its partitions move into the table only once all are
    written. Files left in staging by a failed attempt are therefore never read or published by a retry.
    """
    # Duplicates share a fetch date, so only the batch's partitions need to be checked.
    existing = landed_loads(warehouse, BY_FETCH_DATE.labels_of(batch))
    key_cols = ["load_id", "obs_date"]
    new_rows = (
        batch.dropDuplicates(key_cols)
        .join(hint_sort_merge(existing), key_cols, "left_anti")
        .select(*batch.columns)
    )
    output_df = new_rows.withColumns(
        {**finite_or_null_columns(MEASURES), "fetched_on": BY_FETCH_DATE.label()}
    )
    table_dir = warehouse.path(LANDED_TABLE)
    attempt_id = f"batch-{batch_id}-{uuid4().hex}"
    output_df.write.partitionBy("fetched_on").parquet(
        f"{table_dir}/_attempts/{attempt_id}"
    )
    for staged_dir in warehouse.files.matches(
        f"{table_dir}/_attempts/{attempt_id}/fetched_on=*"
    ):
        warehouse.files.publish_folder(
            staged_dir, f"{table_dir}/{staged_dir.rpartition('/')[2]}/{attempt_id}"
        )


JOB = StreamJob("land_loads", OBSERVATION_LOADS, "loaded_at", _process_batch)
