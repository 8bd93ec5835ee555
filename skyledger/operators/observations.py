"""Core operations on raw observations: filtering, counting and deduplicating by city and date."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    date_from_unix_date,
    expr,
    lit,
    struct,
    unix_date,
)

from skyledger.functions.dates import LOOKBACK_DAYS, lookback_start
from skyledger.functions.measures import finite_or_null_columns, max_finite_aggs
from skyledger.operators.joins import lookup_join
from skyledger.operators.sizing import even_layout
from skyledger.operators.weeks import build_pack_weeks_query, build_unpack_days_query
from skyledger.schemas import DAY_KEY, MEASURES


def filter_complete_keys(df: DataFrame) -> DataFrame:
    """Return rows where both city and date are non-null."""
    return df.where("city IS NOT NULL AND obs_date IS NOT NULL")


def filter_null_keys(df: DataFrame) -> DataFrame:
    """Return rows with a null city or date."""
    return df.where("city IS NULL OR obs_date IS NULL")


def city_days(observations: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Deduplicate to one row per city and date, taking each measure's maximum finite value.

    Date filters are still pushed down to the scan, and a join on city and date needs no further shuffle.
    """
    return (
        filter_complete_keys(observations)
        .groupBy(*DAY_KEY)
        .agg(*max_finite_aggs(measures))
    )


def days_by_city(
    observations: DataFrame,
    measures: Sequence[str] = MEASURES,
    keep_undated: bool = False,
) -> DataFrame:
    """Return the same rows as ``city_days``, partitioned so that per-city operations need no further shuffle.

    Apply date filters first. With ``keep_undated``, a city's undated rows produce one row with null measures.
    ``observations`` is counted twice and scanned twice, so it should come from a stored table.
    """
    weeks_query = build_pack_weeks_query(
        "{source}", even_layout(observations), measures, keep_undated
    )
    query = build_unpack_days_query(weeks_query, ["city"], measures)
    return observations.sparkSession.sql(query, source=observations)


def deduplicate(observations: DataFrame) -> DataFrame:
    """Deduplicate by city and date, adding the raw (``n_rows``) and distinct (``n_variants``) row counts."""
    variants = (
        filter_complete_keys(observations)
        .withColumns(finite_or_null_columns(MEASURES))
        .groupBy(*DAY_KEY, *MEASURES)
        .count()
    )
    return variants.groupBy(*DAY_KEY).agg(
        *(F.max(name).alias(name) for name in MEASURES),
        F.sum("count").alias("n_rows"),
        count("*").alias("n_variants"),
    )


def reconcile(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the days per city that replacing ``stored`` with ``incoming`` would add, remove, change or keep."""

    def pack_measures(df: DataFrame, alias: str) -> DataFrame:
        return city_days(df).select(*DAY_KEY, struct(*MEASURES).alias(alias))

    joined = pack_measures(incoming, "new").join(
        pack_measures(stored, "old"), list(DAY_KEY), "full"
    )
    return joined.groupBy("city").agg(
        expr("count_if(old IS NULL) AS n_added"),
        expr("count_if(new IS NULL) AS n_lost"),
        expr("count_if(new != old) AS n_changed"),
        expr("count_if(new = old) AS n_same"),
    )


def in_lookback(as_of: date, days: int = LOOKBACK_DAYS) -> Column:
    """Return a predicate that is true within the lookback window and false otherwise, even for null dates."""
    return col("obs_date").isNotNull() & col("obs_date").between(
        lookback_start(as_of, days), as_of
    )


def trailing_window(df: DataFrame, as_of: date, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Return rows dated from ``days`` before ``as_of`` through ``as_of``."""
    return df.where(in_lookback(as_of, days))


def in_dates_of(other: DataFrame, column: str = "obs_date") -> Column:
    """Return a predicate that is true within the date range of ``other[column]`` and false otherwise.

    The bounds are collected eagerly so that they can be pushed down to a scan as literals.
    """
    # Collect epoch days, because sentinel dates such as 0001-01-01 do not round-trip through Python.
    bounds = other.agg(unix_date(F.min(column)), unix_date(F.max(column))).first()
    if bounds[0] is None:
        return lit(False)
    min_date, max_date = (date_from_unix_date(lit(bound)) for bound in bounds)
    return col("obs_date").isNotNull() & col("obs_date").between(min_date, max_date)


def filter_cities(
    df: DataFrame, cities: DataFrame | Collection[str], skewed: bool = True
) -> DataFrame:
    """Filter to ``cities``, either a small collection of labels or a DataFrame of any size with a ``city`` column.

    Pass ``skewed=False`` to skip skew handling when no city can have many rows, as with city-days.
    """
    if not isinstance(cities, DataFrame):
        return df.where(col("city").isin(list(cities)))
    city_keys = cities.select("city")
    filtered = (
        lookup_join(df, city_keys, ["city"], "left_semi")
        if skewed
        else df.join(city_keys, "city", "left_semi")
    )
    return filtered.select(*df.columns)


def with_city(df: DataFrame, city: str) -> DataFrame:
    """Add a constant ``city`` column to a single-city batch."""
    return df.withColumn("city", lit(city))


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates."""
    return reduce(lambda acc, batch: acc.unionByName(batch), batches)


def preview(observations: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows ordered by city and date."""
    return observations.orderBy(
        *(asc_nulls_last(name) for name in (*DAY_KEY, *MEASURES))
    ).limit(n)


def city_counts(observations: DataFrame) -> DataFrame:
    """Count rows per city as ``n_rows``, including duplicates. Null cities form their own group."""
    return observations.groupBy("city").agg(count("*").alias("n_rows"))


def count_batch_rows(batch: DataFrame) -> DataFrame:
    """Return a single row with the batch's row count as ``n_rows``."""
    return batch.agg(count("*").alias("n_rows"))
