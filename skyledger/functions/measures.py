"""Expressions over the numeric measures."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

# A day with at least this much precipitation counts as wet.
WET_DAY_MM = 1.0


def is_finite(col_name: str) -> Column:
    """Return true for finite values and false for NaN or infinity (Spark orders NaN above infinity)."""
    return F.abs(col_name) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Replace non-finite values with null, since a single NaN would propagate to any average that includes it."""
    return when(is_finite(col_name), col(col_name))


def finite_or_null_sql(col_name: str) -> str:
    """Return ``finite_or_null`` as a SQL expression, for models that are published as views."""
    return f"IF(abs({col_name}) < double('infinity'), {col_name}, NULL)"


def finite_or_null_columns(col_names: Iterable[str]) -> dict[str, Column]:
    """Map each column name to its ``finite_or_null`` expression, for use with ``withColumns``."""
    return {name: finite_or_null(name) for name in col_names}


def max_finite_aggs(col_names: Iterable[str]) -> list[Column]:
    """Build aggregates that collapse duplicate rows to each column's maximum finite value."""
    return [F.max(finite_or_null(name)).alias(name) for name in col_names]


def midrange_sql(max_col: str, min_col: str) -> str:
    """Return ``midrange`` as a SQL expression, for models that are published as views."""
    return f"({max_col} + {min_col}) / 2"


def midrange(max_col: str, min_col: str) -> Column:
    """Return the midpoint of a maximum and a minimum, or null if either is null."""
    return expr(midrange_sql(max_col, min_col))


def clamp(
    value: Column, lower_bound: Column | float, upper_bound: Column | float
) -> Column:
    """Clamp ``value`` to the given bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return (
        when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )
