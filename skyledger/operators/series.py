"""Training time series per city and target, in long format (``ds`` is the date, ``y`` the value)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.operators.sizing import CityLayout, even_layout
from skyledger.operators.weeks import build_pack_weeks_query, build_unpack_days_query
from skyledger.schemas import SERIES_KEY, TARGETS


def build_series_query(
    source: str,
    layout: CityLayout,
    targets: Sequence[str] = TARGETS,
    keep_undated: bool = False,
) -> str:
    """Build the ``training_series`` SQL over the table named ``source``, so that it can be published as a view."""
    stack_args = ", ".join(f"'{name}', {name}" for name in targets)
    weeks_query = f"""
        SELECT city, week, occupied, stack({len(targets)}, {stack_args}) AS (target_name, y)
        FROM ({build_pack_weeks_query(source, layout, targets, keep_undated)})
    """
    return build_unpack_days_query(weeks_query, SERIES_KEY, ["y"], day="ds")


def training_series(
    observations: DataFrame,
    targets: Sequence[str] = TARGETS,
    keep_undated: bool = False,
) -> DataFrame:
    """Return one row per city, target and day, with the day's maximum finite value or null.

    Per-series operations need no further shuffle. With ``keep_undated``, a city's undated rows produce one
    null-valued row per target, so that a series with no dates can still be reported. ``observations`` is
    counted twice and scanned twice, so it should come from a stored table.
    """
    query = build_series_query(
        "{source}", even_layout(observations), targets, keep_undated
    )
    return observations.sparkSession.sql(query, source=observations)


def select_series(series: DataFrame, city: str, target: str) -> DataFrame:
    """Return one series as ``ds`` and a column named after the target. The city filter is pushed down to the scan."""
    predicate = (col("city") == city) & (col("target_name") == target)
    return series.where(predicate).select("ds", col("y").alias(target))
