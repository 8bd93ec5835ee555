"""Snapshot job: track revisions to the archive's values in an SCD Type 2 history table."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from skyledger import schemas
from skyledger.functions.dates import (
    at_time,
    utc_timestamp_literal,
    next_occurrence_date,
)
from skyledger.functions.measures import finite_or_null_columns, max_finite_aggs
from skyledger.operators.history import (
    DAILY_RUN_TIME,
    find_unrepairable_rows,
    find_changed_keys,
    repaired,
    replay_daily_runs,
    weather_snapshot,
)
from skyledger.operators.observations import filter_complete_keys, filter_null_keys
from skyledger.operators.sizing import apply_per_city
from skyledger.plans.raw import RAW
from skyledger.session import run_in_parallel
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import BY_MONTH, PartitionedTable, Partitioning
from skyledger.sources.warehouse import Warehouse

HISTORY = "observation_history"
UNKEYED_ROWS = "snapshot_unkeyed_rows"
REPEATED_KEYS = "snapshot_repeated_keys"

# The batch ID of each history commit is its latest run time, in microseconds since this epoch.
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SnapshotReport:
    """Counts of the versions a run opened and closed, and of null-key rows and duplicate keys in its source."""

    n_opened: int
    n_closed: int
    n_unkeyed_rows: int
    n_repeated_keys: int


@dataclass(frozen=True)
class RepairReport:
    """Counts of the rows retained, merged and quarantined by a history repair."""

    n_versions: int
    n_merged: int
    n_set_aside: int


def stored_history(warehouse: Warehouse) -> PartitionedTable:
    """Return the SCD Type 2 history table, partitioned by observation month."""
    return warehouse.partitioned(HISTORY, schemas.OBSERVATION_HISTORY, BY_MONTH)


def quarantined_versions(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of rows quarantined by repairs, with a ``reason``, partitioned by source ``history_version``."""
    schema = f"{schemas.OBSERVATION_HISTORY}, reason STRING, history_version INT"
    partitioning = Partitioning(
        "taken_from", lambda: col("history_version").cast("string")
    )
    return warehouse.partitioned("history_set_aside", schema, partitioning)


def _to_epoch_micros(ts: datetime) -> int:
    return ((ts if ts.tzinfo else ts.replace(tzinfo=UTC)) - _EPOCH) // timedelta(
        microseconds=1
    )


def check_run_order(warehouse: Warehouse, run_time: datetime) -> None:
    """Raise if ``run_time`` precedes the history's latest run, as it would close versions before their start."""
    last_run_micros = stored_history(warehouse).last_batch_id()
    if last_run_micros is not None and _to_epoch_micros(run_time) < last_run_micros:
        raise ValueError(
            f"the history has reached {_EPOCH + timedelta(microseconds=last_run_micros)}; {run_time} is earlier"
        )


def import_history(
    warehouse: Warehouse, history: DataFrame, last_run: datetime | None = None
) -> int:
    """Overwrite the history table with imported versions, and return the row count.

    Subsequent runs must not precede ``last_run``, which defaults to the latest ``valid_from``.
    """
    last_run = last_run or history.agg(F.max("valid_from")).first()[0]
    versions = history.withColumns(finite_or_null_columns(schemas.MEASURES))
    return stored_history(warehouse).replace(
        versions, batch_id=last_run and _to_epoch_micros(last_run)
    )["n_rows"]


def _merge_days(table: PartitionedTable, days: DataFrame, run_time: datetime) -> dict:
    """Rewrite only the month partitions in which a version opens or closes, and count those versions."""
    months = set(table.partitions_of(days))
    if existing_months := months.intersection(table.partitions()):
        changed = materialize(
            find_changed_keys(
                table.read(existing_months), days.where(BY_MONTH.holds(existing_months))
            )
        )
        months = months.difference(existing_months).union(table.partitions_of(changed))
        # A version stays open whether its key is missing or unchanged, so only changed rows need to be merged.
        days = (
            days.where(~BY_MONTH.holds(existing_months))
            .select(*changed.columns)
            .unionByName(changed)
        )
    merged = weather_snapshot(table.read(months), days, run_time)
    counts = [
        count_if(col(name) == utc_timestamp_literal(run_time)).alias(name)
        for name in ("valid_from", "valid_to")
    ]
    return table.replace(
        merged, *counts, partitions=months, batch_id=_to_epoch_micros(run_time)
    )


def run_snapshot(warehouse: Warehouse, run_time: datetime) -> SnapshotReport:
    """Merge the raw table into the history in one commit. Interrupted or completed runs are safe to rerun."""
    check_run_order(warehouse, run_time)
    raw = warehouse.read(RAW)
    aggs = [*max_finite_aggs(schemas.MEASURES), count("*").alias("n_rows")]
    daily = materialize(
        apply_per_city(
            filter_complete_keys(raw),
            lambda df: df.groupBy(*schemas.DAY_KEY).agg(*aggs),
        )
    )
    merge_stats, null_key_stats, duplicate_stats = run_in_parallel(
        warehouse.spark,
        lambda: _merge_days(stored_history(warehouse), daily, run_time),
        lambda: warehouse.materialize_table(UNKEYED_ROWS, filter_null_keys(raw)),
        lambda: warehouse.materialize_table(
            REPEATED_KEYS, daily.where("n_rows > 1").drop(*schemas.MEASURES)
        ),
    )
    report = SnapshotReport(
        merge_stats["valid_from"],
        merge_stats["valid_to"],
        null_key_stats["n_rows"],
        duplicate_stats["n_rows"],
    )
    log.info("snapshot at %s: %s", run_time, report)
    return report


def rebuild_history(warehouse: Warehouse, loads: DataFrame) -> int:
    """Overwrite the history by replaying daily runs over ``loads``. Returns the number of versions."""
    last_run = loads.agg(
        at_time(
            next_occurrence_date(F.max("loaded_at"), DAILY_RUN_TIME), DAILY_RUN_TIME
        )
    ).first()[0]
    return import_history(warehouse, replay_daily_runs(loads), last_run)


def repair_history(warehouse: Warehouse) -> RepairReport:
    """Repair and overwrite a corrupted history table. Unrepairable rows are quarantined first."""
    table = stored_history(warehouse)
    version = warehouse.version(HISTORY)
    corrupted = table.read()
    unrepairable = find_unrepairable_rows(corrupted).withColumn(
        "history_version", lit(version)
    )
    n_quarantined = quarantined_versions(warehouse).replace(
        unrepairable, partitions=[str(version)]
    )["n_rows"]
    n_versions = table.replace(repaired(corrupted), batch_id=table.last_batch_id())[
        "n_rows"
    ]
    report = RepairReport(
        n_versions, corrupted.count() - n_quarantined - n_versions, n_quarantined
    )
    log.info("repaired the history: %s", report)
    return report
