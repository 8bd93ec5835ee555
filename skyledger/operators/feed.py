"""Feed health metrics: hourly ingestion counts and archive outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    flatten,
    lag,
    lit,
    max_by,
)

from skyledger.functions.dates import time_bucket_start
from skyledger.functions.measures import finite_or_null_columns
from skyledger.schemas import MEASURES

# Failures less than this far apart belong to one outage.
OUTAGE_GAP_MINUTES = 10
OUTAGE_GAP = timedelta(minutes=OUTAGE_GAP_MINUTES)

_LOAD_STATS_KEY = ("hour_start", "city", "load_id")
_COUNT_COLUMNS = ("n_rows", "n_incomplete", "n_late")


def compute_load_stats(loads_df: DataFrame) -> DataFrame:
    """Compute row counts per fetch hour, city and load, plus the distinct ``days`` used to count duplicates."""
    bucketed_df = loads_df.withColumns(
        {
            **finite_or_null_columns(MEASURES),
            "hour_start": time_bucket_start(col("fetched_at"), 60),
        }
    )
    return bucketed_df.groupBy(*_LOAD_STATS_KEY).agg(
        collect_set("obs_date").alias("days"),
        count("*").alias("n_rows"),
        expr(f"count(*) - count({', '.join(MEASURES)}) AS n_incomplete"),
        expr("count_if(loaded_at > fetched_at + INTERVAL 1 HOUR) AS n_late"),
    )


def merge_load_stats(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Merge two sets of load statistics, as if computed over the union of their source rows."""
    return (
        left_df.unionByName(right_df)
        .groupBy(*_LOAD_STATS_KEY)
        .agg(
            array_distinct(flatten(collect_list("days"))).alias("days"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
    )


def hourly_counts(load_stats_df: DataFrame) -> DataFrame:
    """Count rows, duplicates, cities, incomplete rows and late rows per fetch hour."""
    return load_stats_df.groupBy("hour_start").agg(
        F.sum("n_rows").alias("n_rows"),
        expr("sum(n_rows - size(days)) AS n_repeats"),
        count_distinct("city").alias("n_cities"),
        F.sum("n_incomplete").alias("n_incomplete"),
        F.sum("n_late").alias("n_late"),
    )


def outage_episodes(calls_df: DataFrame, prior_episodes_df: DataFrame) -> DataFrame:
    """Sessionize each city's ``failed`` calls into outage episodes, each with the first success after its end.

    ``prior_episodes_df`` holds episodes that ended before their city's first call in ``calls_df``. The new
    calls may extend these episodes or mark them as recovered.

    The number of calls per city is unbounded, so calls are pre-aggregated into time buckets of ``OUTAGE_GAP``.
    Failures in a bucket always share an episode, and the time range bounds the size of each city's window.
    """
    bucket_window = Window.partitionBy("city", "slot")
    buckets_df = (
        calls_df.withColumn(
            "slot", time_bucket_start(col("fetched_at"), OUTAGE_GAP_MINUTES)
        )
        .withColumn(
            "last_failure_at",
            expr("max(IF(failed, fetched_at, NULL))").over(bucket_window),
        )
        .groupBy("city", "slot", "last_failure_at")
        .agg(
            count_if("failed").alias("n_failures"),
            expr("min(fetched_at) FILTER (WHERE failed) AS first_failure_at"),
            expr("min(fetched_at) FILTER (WHERE NOT failed) AS first_success_at"),
            expr(
                "min(fetched_at) FILTER (WHERE fetched_at > last_failure_at) AS recovered_at"
            ),
        )
    )
    prior_buckets_df = prior_episodes_df.withColumn(
        "slot", col("last_failure_at") - OUTAGE_GAP
    )
    buckets_df = buckets_df.unionByName(prior_buckets_df, allowMissingColumns=True)
    later_buckets_window = (
        Window.partitionBy("city")
        .orderBy(desc("slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    city_window = Window.partitionBy("city").orderBy("slot")
    failure_gap = col("first_failure_at") - lag("last_failure_at").over(city_window)
    return (
        buckets_df.withColumn(
            "recovered_at",
            coalesce(
                "recovered_at", F.min("first_success_at").over(later_buckets_window)
            ),
        )
        .where("n_failures > 0")
        .withColumn("after_gap", failure_gap >= lit(OUTAGE_GAP))
        .withColumn("episode", count_if("after_gap").over(city_window))
        .groupBy("city", "episode")
        .agg(
            F.min("first_failure_at").alias("first_failure_at"),
            F.max("last_failure_at").alias("last_failure_at"),
            F.sum("n_failures").alias("n_failures"),
            max_by("recovered_at", "slot").alias("recovered_at"),
        )
        .drop("episode")
    )
