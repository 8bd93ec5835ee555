"""Maintain a live summary per city, where a revised observation replaces its earlier contribution.

A maximum cannot be retracted incrementally, so the affected months of each affected city are re-aggregated.
Each city's row stores its monthly aggregates alongside the summary rolled up from them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, inline, struct, trunc, try_divide

from skyledger.operators.loads import FETCH_ORDER, READINGS_SCHEMA, readings
from skyledger.schemas import DAY_KEY, OBSERVATION_LOADS
from skyledger.sources.tables import PartitionedTable
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runner import StreamJob
from skyledger.streaming.state import upsert_latest

_MONTHLY_TOTALS_SCHEMA = "obs_date DATE, n_days BIGINT, n_temps BIGINT, temp_sum DOUBLE, highest_temp DOUBLE, precipitation DOUBLE"
_SUMMARY_SCHEMA = (
    "city STRING, total_records BIGINT, last_date DATE, avg_max_temp DOUBLE, highest_temp DOUBLE, "
    f"total_precipitation DOUBLE, months ARRAY<STRUCT<{_MONTHLY_TOTALS_SCHEMA}>>"
)


def _get_summary_table(warehouse: Warehouse) -> PartitionedTable:
    return warehouse.partitioned("live_summary", _SUMMARY_SCHEMA, warehouse.by_city)


def live_summary(warehouse: Warehouse) -> DataFrame:
    """Return per-city aggregates over the latest observation for each date."""
    return _get_summary_table(warehouse).read().drop("months")


def _aggregate_by_month(observations: DataFrame) -> DataFrame:
    """Aggregate to one row per city and month, with the last observed date as ``obs_date``."""
    monthly_totals = observations.groupBy(
        "city", trunc("obs_date", "month").alias("month")
    ).agg(
        F.max("obs_date").alias("obs_date"),
        count("*").alias("n_days"),
        count("temp_max").alias("n_temps"),
        F.sum("temp_max").alias("temp_sum"),
        F.max("temp_max").alias("highest_temp"),
        F.sum("precipitation").alias("precipitation"),
    )
    return monthly_totals.drop("month")


def _summarize_by_city(monthly_totals: DataFrame) -> DataFrame:
    return monthly_totals.groupBy("city").agg(
        F.sum("n_days").alias("total_records"),
        F.max("obs_date").alias("last_date"),
        try_divide(F.sum("temp_sum"), F.sum("n_temps")).alias("avg_max_temp"),
        F.max("highest_temp").alias("highest_temp"),
        F.sum("precipitation").alias("total_precipitation"),
        collect_list(struct(*monthly_totals.drop("city").columns)).alias("months"),
    )


def _process_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    state_table = warehouse.partitioned(
        "live_summary_days", READINGS_SCHEMA, warehouse.by_city_and_month
    )
    scope = upsert_latest(state_table, readings(batch), DAY_KEY, FETCH_ORDER)

    def update_summary(existing: DataFrame) -> DataFrame:
        unchanged_months = existing.select("city", inline("months")).where(
            ~state_table.partitioning.holds(scope.partitions)
        )
        return _summarize_by_city(
            unchanged_months.unionByName(
                _aggregate_by_month(
                    state_table.read(scope.partitions).where(scope.cities)
                )
            )
        )

    city_buckets = {
        state_table.partitioning.outer(partition) for partition in scope.partitions
    }
    _get_summary_table(warehouse).revise(city_buckets, scope.cities, update_summary)


JOB = StreamJob("city_summary", OBSERVATION_LOADS, "loaded_at", _process_batch)
