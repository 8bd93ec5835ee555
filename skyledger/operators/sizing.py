"""Partition per-city workloads into tasks with a bounded row count.

Spark sizes tasks by compressed input bytes. Weather data compresses so well that one task can hold millions
of rows, and every sort, window and aggregation in it keeps a copy. This module sizes tasks by row count instead.

A scan that feeds a very wide shuffle buffers all of its input. For tables that large, computing the layout also
lowers ``spark.sql.files.maxPartitionBytes`` for the rest of the session, unless it is already set.
Byte size is a poor proxy for row count, so it also scales ``spark.sql.files.minPartitionNum`` up with the row count.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, when, xxhash64

ROWS_PER_TASK = 500_000

# Small tables are spread across idle cores, provided each task gets at least this many rows.
_MIN_ROWS_PER_TASK = 10_000
# A city is a skewed key if its rows exceed this fraction of a task.
_CROWDED_SHARE = 0.1
# Spark's default bypass-merge threshold: shuffle writes are streamed up to this many partitions, then buffered.
_MAX_STREAMED_TASKS = 200
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SMALL_SPLIT = "16m"
_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
# A scan keeps only one copy of its rows, so an input split can hold this many tasks' worth.
_TASKS_PER_SPLIT = 4


def _task_count_for_rows(spark: SparkSession, n_rows: int) -> int:
    usable_cores = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK
    )
    return max(math.ceil(n_rows / ROWS_PER_TASK), usable_cores, 2)


def _min_splits(spark: SparkSession) -> int:
    configured = spark.conf.get(_MIN_SPLITS_SETTING, None) or spark.conf.get(
        "spark.sql.leafNodeDefaultParallelism", None
    )
    return int(configured or spark.sparkContext.defaultParallelism)


def _ensure_min_scan_splits(spark: SparkSession, tasks: int) -> None:
    if tasks <= _MAX_STREAMED_TASKS:
        return
    # Queries are evaluated lazily, so the settings cannot be restored here.
    if spark.conf.get(_SPLIT_SETTING, None) is None:
        spark.conf.set(_SPLIT_SETTING, _SMALL_SPLIT)
    splits = math.ceil(tasks / _TASKS_PER_SPLIT)
    if splits > _min_splits(spark):
        spark.conf.set(_MIN_SPLITS_SETTING, splits)


def estimate_task_count(rows: DataFrame, *others: DataFrame) -> int:
    """Return the task count for the largest input, at about ``ROWS_PER_TASK`` per task. Runs a count on each input."""
    return _task_count_for_rows(
        rows.sparkSession, max(df.count() for df in (rows, *others))
    )


@dataclass(frozen=True)
class CityLayout:
    """A table's task count and the hashes of its skewed cities, which are too large to colocate in one task."""

    tasks: int
    crowded_hashes: list[int]

    @property
    def is_crowded(self) -> Column:
        """Predicate matching the rows of skewed cities. Never null."""
        return xxhash64("city").isin(self.crowded_hashes)

    @property
    def is_crowded_sql(self) -> str:
        """``is_crowded`` as SQL text, for models that are published as views."""
        hashes = ", ".join(f"{city_hash:d}L" for city_hash in self.crowded_hashes)
        return f"xxhash64(city) IN ({hashes})" if hashes else "false"

    def ordinary(self, rows: DataFrame) -> DataFrame:
        """Return the rows of non-skewed cities, repartitioned by city."""
        return rows.where(~self.is_crowded).repartition(self.tasks, "city")


def city_layout(rows: DataFrame, weight: Column | int = 1) -> CityLayout:
    """Compute the task count and detect skewed cities in one aggregation. Each row counts ``weight`` times."""
    city_sizes = rows.groupBy("city").agg(F.sum(lit(weight)).alias("n_rows"))
    skewed_hash = when(col("n_rows") > ROWS_PER_TASK * _CROWDED_SHARE, xxhash64("city"))
    n_rows, hashes = city_sizes.agg(F.sum("n_rows"), collect_list(skewed_hash)).first()
    tasks = _task_count_for_rows(rows.sparkSession, n_rows or 0)
    _ensure_min_scan_splits(rows.sparkSession, tasks)
    return CityLayout(tasks, sorted(hashes))


def even_layout(rows: DataFrame) -> CityLayout:
    """Like ``city_layout``, but count the rows first and base the skew threshold on the actual rows per task.

    This keeps tasks balanced for small tables too. There are fewer than ten skewed cities per task.
    """
    n_rows = rows.count()
    tasks = _task_count_for_rows(rows.sparkSession, n_rows)
    _ensure_min_scan_splits(rows.sparkSession, tasks)
    skewed = (
        rows.groupBy("city")
        .count()
        .where(col("count") > n_rows / tasks * _CROWDED_SHARE)
    )
    return CityLayout(
        tasks,
        sorted(city_hash for (city_hash,) in skewed.select(xxhash64("city")).collect()),
    )


def apply_per_city(
    rows: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    weight: Column | int = 1,
) -> DataFrame:
    """Apply ``transform`` to ``rows`` with skew handling. Its groups and windows must not span cities.

    Non-skewed cities are shuffled once, by city, which compresses far better than scattering their days. Skewed
    cities rely on the shuffles in ``transform``, which pre-aggregate them and distribute them by finer-grained keys.
    ``rows`` is scanned up to three times, so it should come from stored tables.
    """
    layout = city_layout(rows, weight)
    result = transform(layout.ordinary(rows))
    return (
        result.unionByName(transform(rows.where(layout.is_crowded)))
        if layout.crowded_hashes
        else result
    )
