"""Approximate quantiles and distinct counts using fixed-size, mergeable sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    trunc,
    xxhash64,
)

from skyledger.functions.dates import format_year_month
from skyledger.schemas import MEASURES

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# A KLL sketch of this size has a rank error below 0.15% at 99% confidence.
_KLL_SIZE = 2048
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14


def monthly_quantiles(days: DataFrame) -> DataFrame:
    """Estimate ``QUANTILES`` of each measure across all cities, per month and overall (``obs_month`` 'all')."""
    monthly_sketches = days.groupBy(trunc("obs_date", "month").alias("month")).agg(
        *(kll_sketch_agg_double(name, _KLL_SIZE).alias(name) for name in MEASURES)
    )
    periods = explode(array(format_year_month("month"), lit("all")))
    merged = (
        monthly_sketches.unpivot("month", list(MEASURES), "measure_name", "sketch")
        .withColumn("obs_month", periods)
        .groupBy("measure_name", "obs_month")
        .agg(kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"))
    )
    estimates = {
        name: kll_sketch_get_quantile_double("sketch", lit(q))
        for name, q in QUANTILES.items()
    }
    return (
        merged.withColumn("n_values", kll_sketch_get_n_double("sketch"))
        .where("n_values > 0")
        .withColumns(estimates)
        .drop("sketch")
    )


def load_sketches(loads: DataFrame) -> DataFrame:
    """Compute the row count and HLL sketches of distinct cities and city-days for each fetch date."""
    # Hashing first also counts empty city names, since the sketch ignores empty strings.
    return loads.groupBy(col("fetched_at").cast("date").alias("fetch_date")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64("city"), _HLL_BITS).alias("cities"),
        hll_sketch_agg(xxhash64("city", "obs_date"), _HLL_BITS).alias("city_days"),
    )


def merge_sketches(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two ``load_sketches`` results by fetch date. Equivalent to sketching their combined loads."""
    unions = (hll_union_agg(name).alias(name) for name in ("cities", "city_days"))
    return (
        left.unionByName(right)
        .groupBy("fetch_date")
        .agg(F.sum("n_rows").alias("n_rows"), *unions)
    )


def load_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cities, city-days and cumulative city-days per fetch date from ``load_sketches`` output."""
    # An unpartitioned window is safe: its input is a few kilobytes per calendar day, regardless of load size.
    cumulative_sketch = hll_union_agg("city_days").over(Window.orderBy("fetch_date"))
    return sketches.select(
        "fetch_date",
        "n_rows",
        hll_sketch_estimate("cities").alias("approx_cities"),
        hll_sketch_estimate("city_days").alias("approx_city_days"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_city_days_so_far"),
    )
