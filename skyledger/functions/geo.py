"""Geospatial expressions over the ``latitude`` and ``longitude`` columns, in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    conv,
    cos,
    expr,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Return true for valid coordinates and false for null, NaN or out-of-range values."""
    return expr(
        "(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) IS TRUE"
    )


def grid_cell(cell_degrees: int = 1) -> list[Column]:
    """Return the grid cell's south-west corner as ``cell_lat`` and ``cell_lon``. 180 E is treated as 180 W."""
    longitude = expr("IF(longitude = 180, -180, longitude)")
    return [
        (floor(coordinate / cell_degrees) * cell_degrees).cast("int").alias(name)
        for name, coordinate in (("cell_lat", col("latitude")), ("cell_lon", longitude))
    ]


def distance_km(other: Column) -> Column:
    """Compute the great-circle (haversine) distance to ``other``, a struct with ``latitude`` and ``longitude``."""
    sin_half_dlat = sin(radians(other["latitude"] - col("latitude")) / 2)
    sin_half_dlon = sin(radians(other["longitude"] - col("longitude")) / 2)
    haversine = (
        sin_half_dlat**2
        + cos(radians("latitude")) * cos(radians(other["latitude"])) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def unit_vector() -> dict[str, Column]:
    """Return ``x``, ``y`` and ``z`` on the unit sphere, which avoids special cases at the poles and antimeridian."""
    return {
        "x": expr("cos(radians(latitude)) * cos(radians(longitude))"),
        "y": expr("cos(radians(latitude)) * sin(radians(longitude))"),
        "z": expr("sin(radians(latitude))"),
    }


def z_order() -> Column:
    """Compute the Z-order (Morton) code. Points with nearby codes are usually geographically close."""

    def spread_bits(fraction: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero between adjacent bits, ready for interleaving.
        return conv(F.bin(floor(fraction * (2**31 - 1))), 4, 10).cast("long")

    return 2 * spread_bits(expr("(latitude + 90) / 180")) + spread_bits(
        expr("(longitude + 180) / 360")
    )
