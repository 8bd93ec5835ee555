"""Fixed-size batch summaries for filtering a stored table to the rows a batch may affect, without a join.

Cities are hashed into buckets, and each non-empty bucket stores its minimum and maximum date in the batch. The
resulting filters have no false negatives, and very few false positives for a small batch.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    from_json,
    least,
    lit,
    pmod,
    unix_date,
    when,
    xxhash64,
)

_NUM_HASH_BUCKETS = 4096


def _city_hash_bucket() -> Column:
    return pmod(xxhash64("city"), lit(_NUM_HASH_BUCKETS)).cast("int")


def _lookup_by_bucket(values: dict[int, int]) -> Column:
    lookup_json = json.dumps(
        [values.get(bucket) for bucket in range(_NUM_HASH_BUCKETS)], separators=",:"
    )
    return from_json(lit(lookup_json), "array<int>")[_city_hash_bucket()]


@dataclass(frozen=True)
class BatchScope:
    """A batch's target ``partitions`` and a predicate matching the stored rows of its ``cities``.

    ``days_outside`` is a stored row's offset in days from the batch's date range for its city: negative before the
    range, zero within it, positive after it, and null if the city's hash bucket is not in the batch.
    """

    partitions: list[str]
    cities: Column
    days_outside: Column

    @property
    def days(self) -> Column:
        """Predicate matching rows within the batch's date range for their city."""
        return self.days_outside.eqNullSafe(0)


def footprint_of(batch: DataFrame, partition_expr: Column) -> BatchScope:
    """Compute a batch's scope in one aggregation. ``city`` and, if present, ``obs_date`` must be non-null."""
    day = unix_date("obs_date") if "obs_date" in batch.columns else lit(0)
    buckets = (
        batch.groupBy(_city_hash_bucket())
        .agg(F.min(day), F.max(day), collect_set(partition_expr))
        .collect()
    )
    min_day, max_day = (
        _lookup_by_bucket({row[0]: row[col_index] for row in buckets})
        for col_index in (1, 2)
    )
    clamped_day = when(day > min_day, least(day, max_day)).otherwise(min_day)
    return BatchScope(
        sorted({value for row in buckets for value in row[3]}),
        min_day.isNotNull(),
        day - clamped_day,
    )
