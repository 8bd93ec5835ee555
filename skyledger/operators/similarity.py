"""Find cities with similar temperature profiles, regardless of location, by approximate nearest-neighbour search.

Profiles are sorted along several Z-order curves, each with its own random rotation and shift, and
compared only within blocks of consecutive profiles. Similar cities separated on one curve are likely to
share a block on another. Block size is independent of profile density, so the cost is linear in the
number of cities, whereas hash buckets or fixed cells would be quadratic where many cities share a climate.
"""

import math
from collections.abc import Iterator
from datetime import date
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    date_add,
    datediff,
    expr,
    floor,
    from_json,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from skyledger.sources.scratch import materialize

# monotonically_increasing_id stores the row number in this many low bits, and the partition ID above them.
_ROW_BITS = 33
# Curve coordinates are quantized to 16 bits in steps of 1/64 degree, which covers any realistic temperature.
_STEPS_PER_DEGREE = 64


def weekly_profiles(days: DataFrame, first_day: date, weeks: int = 13) -> DataFrame:
    """Build each city's ``profile`` of weekly mean ``temp_mean`` from ``first_day``. Drop cities missing a week."""
    in_range = col("obs_date").between(
        first_day, date_add(lit(first_day), 7 * weeks - 1)
    )
    weekly_means = array(
        *(expr(f"avg(temp_mean) FILTER (WHERE week = {week})") for week in range(weeks))
    )
    return (
        days.where(in_range)
        .withColumn("week", floor(datediff("obs_date", lit(first_day)) / 7))
        .groupBy("city")
        .agg(weekly_means.alias("profile"))
        .where("forall(profile, mean -> mean IS NOT NULL)")
    )


def _add_z_order_positions(
    batches: Iterator[pd.DataFrame], curves: int
) -> Iterator[pd.DataFrame]:
    """Yield each profile once per curve with its Z-order ``position`` (the interleaved bits of its coordinates)."""
    for batch in batches:
        profiles = np.stack(batch["profile"])
        n, weeks = profiles.shape
        for curve in range(curves):
            rng = np.random.default_rng(curve)
            rotation = np.linalg.qr(rng.normal(size=(weeks, weeks)))[0]
            coords = (
                profiles @ rotation * _STEPS_PER_DEGREE
                + rng.uniform(0.4, 0.6, weeks) * 2**16
            )
            bits = np.unpackbits(
                coords.clip(0, 2**16 - 1).astype(">u2").view(np.uint8), axis=1
            )
            positions = np.packbits(
                bits.reshape(n, weeks, 16).transpose(0, 2, 1).reshape(n, -1), axis=1
            )
            yield batch.assign(
                curve=curve, position=[row.tobytes() for row in positions]
            )


def _with_global_rank(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Add a zero-based global ``rank`` using a distributed sort and per-partition row offsets."""
    indexed = materialize(
        df.orderBy(*order_by).withColumn("serial", monotonically_increasing_id())
    )
    partition_id = shiftright("serial", _ROW_BITS).cast("int")
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
        )
    )
    rank = (
        from_json(lit(str(offsets)), "array<long>")[partition_id]
        + col("serial") % 2**_ROW_BITS
    )
    return indexed.withColumn("rank", rank)


def _find_nearest_in_block(k: int, block: pd.DataFrame) -> pd.DataFrame:
    """Return the ``k`` nearest neighbours of each profile within one block."""
    block = block.sort_values("rank")
    cities = block["city"].to_numpy()
    profiles = np.stack(block["profile"])
    centred = profiles - np.median(profiles, axis=0)
    distance_scores = (centred**2).sum(axis=1) - 2 * centred @ centred.T
    np.fill_diagonal(distance_scores, np.inf)
    n_neighbours = min(k, len(block) - 1)
    query_idx = np.repeat(np.arange(len(block)), n_neighbours)
    neighbour_idx = np.argpartition(distance_scores, n_neighbours, axis=1)[
        :, :n_neighbours
    ].ravel()
    distance = np.sqrt(
        ((profiles[query_idx] - profiles[neighbour_idx]) ** 2).mean(axis=1)
    )
    return pd.DataFrame(
        {
            "city": cities[query_idx],
            "similar_city": cities[neighbour_idx],
            "distance": distance,
        }
    )


def find_similar_cities(
    profiles: DataFrame, k: int = 5, curves: int = 8, block_size: int = 512
) -> DataFrame:
    """Return each city's ``k`` approximate nearest neighbours, with the exact root mean square ``distance``.

    Increasing ``curves`` or ``block_size`` improves recall at a proportional cost.
    """
    if block_size < 4 * (k + 1):
        raise ValueError(f"blocks of {block_size} are too small to give {k} neighbours")
    profiles = materialize(profiles)
    n_cities = max(profiles.count(), 1)
    with_positions = profiles.mapInPandas(
        partial(_add_z_order_positions, curves=curves),
        "city STRING, profile ARRAY<DOUBLE>, curve INT, position BINARY",
    )
    # Blocks are equal-sized rank ranges of a curve, so they depend only on the profiles, not on partitioning.
    block_id = expr(f"rank * {math.ceil(n_cities / block_size)} DIV {n_cities}")
    candidates = (
        _with_global_rank(
            with_positions, "curve", "position", xxhash64("curve", "city"), "city"
        )
        .select(block_id.alias("block"), "rank", "city", "profile")
        .groupBy("block")
        .applyInPandas(
            lambda pdf: _find_nearest_in_block(k, pdf),
            "city STRING, similar_city STRING, distance DOUBLE",
        )
    )
    # The collected set is bounded: a city has at most k candidates per curve.
    nearest = F.slice(sort_array(collect_set(struct("distance", "similar_city"))), 1, k)
    return (
        candidates.groupBy("city")
        .agg(nearest.alias("nearest"))
        .select("city", posexplode("nearest").alias("index", "near"))
        .selectExpr(
            "city", "index + 1 AS near_rank", "near.similar_city", "near.distance"
        )
    )
