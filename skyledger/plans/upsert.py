"""Incrementally upsert loads into the city-day and rolling metrics tables.

Both tables are partitioned by month. A nightly load has recent dates for nearly every city, so partition pruning
by date skips most of the table. The metrics table, which a streaming job also maintains, is bucketed by city too.
"""

import logging
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    expr,
    lit,
    row_number,
    struct,
    when,
)

from skyledger.operators import rolling
from skyledger.operators.joins import fits_broadcast, repartitioned_join
from skyledger.operators.loads import (
    FETCH_ORDER,
    get_latest_readings,
    upsert_readings,
    with_null_fetch_metadata,
)
from skyledger.operators.observations import days_by_city
from skyledger.operators.sizing import estimate_task_count
from skyledger.schemas import DAY_KEY, OBSERVATIONS
from skyledger.sources.footprint import BatchScope
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import BY_MONTH, PartitionedTable
from skyledger.sources.warehouse import Warehouse

# ``changed_in`` is the table version in which a row's values last changed.
_LINEAGE = "fetched_at TIMESTAMP_NTZ, load_id BIGINT, changed_in INT"
_DAYS = f"{OBSERVATIONS}, {_LINEAGE}, last_change STRING"
_METRICS = (
    "city STRING, obs_date DATE, temp_mean DOUBLE, precipitation DOUBLE, "
    f"moving_avg_temp DOUBLE, rolling_precipitation DOUBLE, {_LINEAGE}"
)
_COMPUTED = ("moving_avg_temp", "rolling_precipitation", "changed_in")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    """The table version committed by a merge, and its inserted and updated row counts."""

    version: int
    n_inserted: int
    n_updated: int


def stored_days(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of current values per city and date, with their fetch metadata."""
    return warehouse.partitioned("city_days", _DAYS, BY_MONTH)


def seed_days(warehouse: Warehouse, observations: DataFrame) -> None:
    """Initialize the city-day table from raw observations."""
    table = stored_days(warehouse)
    lineage = {"changed_in": lit(table.next_version()), "last_change": lit("inserted")}
    table.replace(
        with_null_fetch_metadata(days_by_city(observations)).withColumns(lineage)
    )


def merge_loads(warehouse: Warehouse, loads: DataFrame) -> MergeReport:
    """Upsert loads into the city-day table in one commit. Idempotent and independent of load order."""
    table = stored_days(warehouse)
    version = table.next_version()
    months = table.partitions_of(loads)
    existing = table.read(months)
    passthrough_cols = ["changed_in", "last_change"]
    merged = upsert_readings(
        existing,
        get_latest_readings(loads),
        carried=passthrough_cols,
        tasks=estimate_task_count(existing, loads),
    )
    is_changed = col("outcome") != "unchanged"
    lineage = {
        "changed_in": when(is_changed, version).otherwise(col("changed_in")),
        "last_change": when(is_changed, col("outcome")).otherwise(col("last_change")),
    }
    counts = [
        count_if(col("outcome") == outcome).alias(outcome)
        for outcome in ("inserted", "updated")
    ]
    write_stats = table.replace(merged.withColumns(lineage), *counts, partitions=months)
    log.info(
        "inserted %d city-days and updated %d",
        write_stats["inserted"],
        write_stats["updated"],
    )
    return MergeReport(version, write_stats["inserted"], write_stats["updated"])


def stored_metrics(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of rolling metrics per city and date. It includes their inputs, so both commit atomically."""
    return warehouse.partitioned(
        "rolling_metrics", _METRICS, warehouse.by_city_and_month
    )


def seed_metrics(warehouse: Warehouse, observations: DataFrame) -> None:
    """Initialize the rolling metrics table from raw observations."""
    table = stored_metrics(warehouse)
    metrics = rolling.rolling_metrics(
        days_by_city(observations, rolling.ROLLING_INPUTS)
    )
    table.replace(
        with_null_fetch_metadata(metrics).withColumn(
            "changed_in", lit(table.next_version())
        )
    )


def _split_near_and_far_partitions(
    table: PartitionedTable, scope: BatchScope
) -> tuple[list[str], list[str]]:
    """Split each loaded bucket's partitions into near (the loaded range plus one on each side) and far (the rest)."""
    near = []
    far = []
    partitions = table.partitions()
    get_bucket = table.partitioning.outer
    for bucket, labels in groupby(scope.partitions, get_bucket):
        labels = list(labels)
        months = [label for label in partitions if get_bucket(label) == bucket]
        start = max(bisect_left(months, labels[0]) - 1, 0)
        end = bisect_right(months, labels[-1]) + 1
        near += months[start:end]
        far += months[:start] + months[end:]
    return near, far


def _get_window_context_rows(
    near: DataFrame, far: DataFrame | None, scope: BatchScope
) -> DataFrame:
    """Return up to six existing rows on each side of each city's loaded date range.

    These are almost always in the ``near`` partitions. ``far`` is a fallback for cities with too few rows there.
    """
    n_context_rows = rolling.FRAME_ROWS - 1

    def filter_outside_range(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("gap", scope.days_outside)
            .where("gap != 0")
            .withColumn("after", col("gap") > 0)
        )

    context = filter_outside_range(near)
    keys = ["city", "after"]
    n_tasks = (
        estimate_task_count(near) if far is None else estimate_task_count(near, far)
    )
    if far is not None:
        complete_groups = (
            context.groupBy(*keys).count().where(col("count") >= n_context_rows)
        )
        if fits_broadcast(complete_groups):
            fallback = filter_outside_range(far).join(
                broadcast(complete_groups), keys, "left_anti"
            )
        else:
            fallback = (
                repartitioned_join(
                    filter_outside_range(far), complete_groups, keys, "left", n_tasks
                )
                .where("count IS NULL")
                .drop("count")
            )
        context = context.unionByName(fallback)
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(F.abs("gap")))
    return (
        context.repartition(n_tasks, "city")
        .withColumn("place", row_num)
        .where(col("place") <= n_context_rows)
    )


def refresh_metrics(warehouse: Warehouse, loads: DataFrame) -> DataFrame:
    """Recompute and upsert the metrics whose window frame includes a row inserted or updated by ``loads``.

    Returns the recomputed rows. The window covers only the loaded cities, from six rows before their loaded
    date range to six rows after it, and only partitions with changed rows are rewritten.
    """
    table = stored_metrics(warehouse)
    version = table.next_version()
    scope = table.footprint_of(loads)

    def read(partitions: list[str]) -> DataFrame:
        return table.read(partitions).withColumn(
            "stored", struct(*_COMPUTED, *FETCH_ORDER)
        )

    near, far = _split_near_and_far_partitions(table, scope)
    overlapping = read(near).where(scope.days)
    n_tasks = estimate_task_count(read(near), loads)
    merged = upsert_readings(
        overlapping,
        get_latest_readings(loads),
        rolling.ROLLING_INPUTS,
        ["stored"],
        n_tasks,
    )
    context = _get_window_context_rows(
        read(near), read(far) if far else None, scope
    ).withColumn("outcome", lit("unchanged"))
    # A newer fetch of the same values changes no metric, but is recorded so a stale fetch cannot overwrite it later.
    is_refetched = " OR ".join(
        f"{name} IS DISTINCT FROM stored.{name}" for name in FETCH_ORDER
    )
    changed = materialize(
        rolling.rolling_metrics(
            merged.unionByName(context.select(*merged.columns)).repartition(
                n_tasks, "city"
            )
        )
        .withColumn(
            "affected",
            bool_or(col("outcome") != "unchanged").over(rolling.trailing_row_window()),
        )
        .where(f"affected OR {is_refetched}")
        .withColumn("changed_in", lit(version))
        .withColumns(
            {name: expr(f"IF(affected, {name}, stored.{name})") for name in _COMPUTED}
        )
        .drop("stored", "outcome", "affected")
    )
    table.upsert(changed, DAY_KEY, n_tasks)
    return changed.where(col("changed_in") == version)
