"""Pairs each document with the next in id order, without a global window over the corpus."""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    desc,
    explode_outer,
    from_json,
    get,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.rows import key_columns, unwrap_rows, wrap_rows

# Ranges vary in size, so each partition needs many of them to avoid skew.
_RANGES_PER_PARTITION = 256
_MAX_RANGES = 2**18


def search_sorted(value: Column, boundaries: Column, n_boundaries: int) -> Column:
    """Count the elements of the ascending array ``boundaries`` that are less than ``value``, by binary search."""
    steps = lit([2**power for power in reversed(range(n_boundaries.bit_length() or 1))])
    return aggregate(
        steps,
        lit(0),
        lambda rank, step: when(
            get(boundaries, rank + step - 1) < value, rank + step
        ).otherwise(rank),
    )


def _sample_range_boundaries(docs: DataFrame, key: Column) -> list[dict]:
    """Return sorted, hash-sampled keys that split the table about evenly. The maximum key is always included."""
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_interval = (
        docs.count() // min(n_partitions * _RANGES_PER_PARTITION, _MAX_RANGES) + 1
    )
    sampled_key = when(pmod(xxhash64(key), lit(sample_interval)) == 0, key)
    samples, max_key = docs.agg(collect_set(sampled_key), F.max(key)).first()
    return [boundary.asDict() for boundary in sorted({*samples, max_key} - {None})]


def with_next_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Add the struct ``next``, holding ``columns`` of the next row by descending id. The last row gets the first.

    Null and tied ids are ordered by the package's rules, and duplicate rows are adjacent. Rows are shuffled once,
    by key range. The row with each range's maximum key is also replicated into the next higher range, where it
    serves as the successor of the last row.
    """
    boundaries = _sample_range_boundaries(docs, struct(*key_columns()))
    boundary_array = from_json(
        lit(json.dumps(boundaries)), "array<struct<doc: long, variant: long>>"
    )
    is_boundary = get(boundary_array, col("own")) == col("key")
    partitioned = (
        wrap_rows(docs, struct(*key_columns()).alias("key"))
        .withColumn("own", search_sorted(col("key"), boundary_array, len(boundaries)))
        .withColumn(
            "lent",
            explode_outer(
                when(is_boundary, lit([False, True])).otherwise(lit([False]))
            ),
        )
        .withColumn(
            "range",
            when(col("lent"), (col("own") + 1) % len(boundaries)).otherwise(col("own")),
        )
        .repartition("range")
    )
    values = struct(*(col("row")[name].alias(name) for name in columns))
    next_values = lead(values).over(
        Window.partitionBy("range").orderBy("lent", desc("key"))
    )
    return unwrap_rows(
        partitioned.withColumn("next", next_values).where(~col("lent")),
        next=col("next"),
    )
