"""Exact k-nearest-neighbour search over cities, without a cross join or a maximum distance.

1. Cities with identical coordinates share one search, and only the first k + 1 by label are candidates.
2. Adjacent candidates along a Z-order curve give an upper bound on each point's search radius.
3. Each point is joined to the grid cells its radius overlaps, at a grid resolution chosen from the radius.

Dense regions therefore use fine grids and sparse regions use coarse ones. Few points in any cell can need
a radius as large as the cell, so the number of comparisons grows linearly with the number of cities.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    get,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from skyledger.functions.geo import (
    EARTH_RADIUS_KM,
    distance_km,
    has_valid_coordinates,
    unit_vector,
    z_order,
)
from skyledger.operators.joins import skew_aware_join, salted_join
from skyledger.sources.scratch import materialize

_COORDINATE_COLUMNS = ["latitude", "longitude"]
_AXES = ("x", "y", "z")
# Distances are rounded to millimetres for comparison, so the search radius needs a small margin.
_DECIMALS = 6
_MARGIN_KM = 3e-6


def _cities_with_valid_coordinates(locations: DataFrame) -> DataFrame:
    """Return cities with valid coordinates, normalizing longitude at the poles and the antimeridian."""
    longitude = "CASE WHEN abs(latitude) = 90 THEN 0 WHEN longitude = 180 THEN -180 ELSE longitude END"
    return locations.where(has_valid_coordinates()).selectExpr(
        "city", "latitude", f"{longitude} AS longitude"
    )


def _with_search_radius(candidates: DataFrame, k: int) -> DataFrame:
    """Add ``reach``, a radius in Earth radii that contains ``k`` other candidates, and its grid ``level``.

    Any ``k`` other candidates give a valid upper bound, so the search result does not depend on the range
    partition boundaries. A candidate with too few others in its partition searches the whole globe.
    """
    z_ordered = candidates.withColumn("curve", z_order()).repartitionByRange(
        "curve", *_COORDINATE_COLUMNS
    )
    adjacent_window = (
        Window.partitionBy("stretch")
        .orderBy("curve", *_COORDINATE_COLUMNS)
        .rowsBetween(-k, k)
    )
    radius_km = get(array_sort(transform("beside", distance_km)), k)
    return (
        z_ordered.withColumn("stretch", spark_partition_id())
        .withColumn(
            "beside", collect_list(struct(*_COORDINATE_COLUMNS)).over(adjacent_window)
        )
        .withColumn(
            "reach", coalesce((radius_km + _MARGIN_KM) / EARTH_RADIUS_KM, lit(math.pi))
        )
        .withColumn("level", expr("int(ceil(log(4, 2 * reach)))"))
        .select(*candidates.columns, "reach", "level")
    )


def _grid_index(coordinate: Column) -> Column:
    """Return the cell index along one axis of the grid at ``level``, whose cell size is 4 ** level."""
    return floor(coordinate / F.pow(4, "level"))


def _find_candidates_in_radius(candidates: DataFrame) -> DataFrame:
    """Join each point to every candidate (``other``) within its radius, searching at most eight grid cells."""
    points = candidates.withColumns(unit_vector())
    query_points = points.where("place = 1").drop("city", "place")
    # At most 18 grid levels cover every radius from one millimetre to the whole globe.
    levels = query_points.agg(collect_set("level")).scalar()
    entries = points.select(
        struct("city", *_COORDINATE_COLUMNS, *_AXES).alias("other"),
        explode(levels).alias("level"),
    )
    for axis in _AXES:
        cell_range = sequence(
            _grid_index(col(axis) - col("reach")), _grid_index(col(axis) + col("reach"))
        )
        query_points = query_points.withColumn(f"cube_{axis}", explode(cell_range))
        entries = entries.withColumn(f"cube_{axis}", _grid_index(col("other")[axis]))
    # The join can be skewed: a coarse cell may contain many entries but only a few query points.
    return skew_aware_join(
        entries, query_points, ["level", *(f"cube_{axis}" for axis in _AXES)]
    ).where(
        "pow(x - other.x, 2) + pow(y - other.y, 2) + pow(z - other.z, 2) <= reach * reach"
    )


def nearest_neighbours(locations: DataFrame, k: int = 3) -> DataFrame:
    """Return each city's ``k`` nearest neighbours as ``near_rank``, ``neighbour`` and ``distance_km``.

    Ties are broken by ascending label. Cities without valid coordinates are excluded on both sides.
    """
    cities = _cities_with_valid_coordinates(locations)
    label_rank = row_number().over(
        Window.partitionBy(*_COORDINATE_COLUMNS).orderBy("city")
    )
    # Keep k + 1 rows throughout, because the results for a city's coordinates can include the city itself.
    candidates = cities.withColumn("place", label_rank).where(col("place") <= k + 1)
    distance_window = Window.partitionBy(*_COORDINATE_COLUMNS).orderBy(
        F.round("distance_km", _DECIMALS), "neighbour"
    )
    neighbours_by_point = (
        _find_candidates_in_radius(materialize(_with_search_radius(candidates, k)))
        .select(
            *_COORDINATE_COLUMNS,
            col("other.city").alias("neighbour"),
            distance_km(col("other")).alias("distance_km"),
        )
        .withColumn("place", row_number().over(distance_window))
        .where(col("place") <= k + 1)
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(
            sort_array(collect_list(struct("place", "neighbour", "distance_km"))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda candidate: candidate["neighbour"] != col("city")),
        1,
        k,
    )
    return (
        salted_join(cities, neighbours_by_point, _COORDINATE_COLUMNS)
        .select("city", posexplode(neighbours).alias("index", "near"))
        .selectExpr(
            "city", "index + 1 AS near_rank", "near.neighbour", "near.distance_km"
        )
    )
