"""Anomaly scores for readings that pass the range checks but may still be faulty.

Baselines are computed from city-days, and every distinct reading of a day is scored against its baseline.

The expected temperature has three components, each of which leaves out the reading being scored:

1. *Seasonal mean*: the mean of the city's other days within two weeks.
2. *Regional adjustment*: how far the other cities in its grid cell deviated from their seasonal means that day.
3. *Local adjustment*: the residuals of the previous and next days.

The score is the final residual divided by the city's typical residual, with each day's contribution to that
scale capped. A heat wave that also affects the neighbours scores low, while an isolated spike scores high.

Precipitation is compared with the city's seasonal wet-day mean, or with its neighbours' precipitation if that
is higher. Its score is the z-score with roughly the same tail probability as the ratio of reading to baseline.

Derived values compress poorly, so they are kept out of the large shuffles. Each cell's cities are hashed into groups
of bounded size. A group's readings and its cell's daily totals are colocated in one task for all remaining steps.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode_outer,
    expr,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from skyledger.functions.measures import WET_DAY_MM, clamp
from skyledger.operators.joins import skew_aware_join, hint_sort_merge
from skyledger.operators.observations import city_counts, city_days
from skyledger.operators.quality import filter_plausible_rows
from skyledger.operators.sizing import city_layout, estimate_task_count
from skyledger.operators.spatial import city_cells
from skyledger.schemas import DAY_KEY, MEASURES
from skyledger.sources.scratch import materialize

SUSPECT_ABOVE = 5.0

_TEMPERATURES = ("temp_max", "temp_mean")
_SEASON_DAYS = 14
_CELL_DEGREES = 5
# Deviations are clamped to this many degrees to limit an outlier's effect on its neighbours and its city's scale.
_MAX_DEPARTURE = 12.0
# Prior that stabilizes the scale of short series: this many pseudo-observations with residuals of this size.
_PRIOR_DAYS, _PRIOR_SCALE = 10, 2.5
# The equivalent cap and prior for precipitation, in millimetres.
_MAX_RAIN, _PRIOR_RAIN = 50.0, 8.0
# Converts a mean absolute deviation to a standard deviation, assuming normally distributed data.
_TO_SIGMA = math.sqrt(math.pi / 2)
# Target rows per group: several groups fit in a task, and replicating the cell totals to each stays cheap.
_GROUP_ROWS = 50_000
# group_no modulo this value is the cell ID, or 0 for cities without coordinates.
_CELL_NUMBERS = 2**16


def _clamped_precipitation() -> Column:
    return clamp(col("precipitation"), 0.0, _MAX_RAIN)


def _cell_id() -> Column:
    return col("group_no") % _CELL_NUMBERS


def _city_date_window() -> WindowSpec:
    return Window.partitionBy("city", "group_no").orderBy("day_no")


def _assign_city_groups(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Assign each city a ``group_no``, a hash bucket within its grid cell."""
    cell_id = expr("coalesce(1 + (cell_lat + 90) * 360 + cell_lon + 180, 0)")
    cities = (
        city_counts(rows)
        .join(city_cells(locations, _CELL_DEGREES), "city", "left")
        .withColumn("cell", cell_id)
    )
    group_counts = cities.groupBy("cell").agg(
        ceil(F.sum("n_rows") / _GROUP_ROWS).alias("n_groups")
    )
    group_no = pmod(xxhash64("city"), "n_groups") * _CELL_NUMBERS + col("cell")
    return cities.join(broadcast(group_counts), "cell").select(
        "city", group_no.alias("group_no")
    )


def _aggregate_days_by_group(
    rows: DataFrame, tasks: int, *extra_aggs: Column
) -> DataFrame:
    """Repartition by group and aggregate to city-days, computing each measure's maximum and any ``extra_aggs``."""
    max_aggs = [F.max(name).alias(name) for name in MEASURES]
    return (
        rows.repartition(tasks, "group_no")
        .groupBy(*DAY_KEY, "group_no")
        .agg(*max_aggs, *extra_aggs)
    )


def _with_seasonal_means(days: DataFrame) -> DataFrame:
    """Add ``<measure>_season``, the mean of the surrounding days (wet days only for precipitation)."""
    city_window = _city_date_window()
    through_end = city_window.rangeBetween(Window.unboundedPreceding, _SEASON_DAYS)
    before_start = city_window.rangeBetween(
        Window.unboundedPreceding, -_SEASON_DAYS - 1
    )

    def rolling_total(agg: Column) -> Column:
        # Subtract running totals: Spark recomputes a sliding frame per row but updates an expanding one incrementally.
        return agg.over(through_end) - coalesce(agg.over(before_start), lit(0))

    seasonal_means = {
        f"{name}_season": try_divide(
            rolling_total(F.sum(name)) - col(name), rolling_total(F.count(name)) - 1
        )
        for name in _TEMPERATURES
    }
    wet_mm = when(col("precipitation") >= WET_DAY_MM, _clamped_precipitation())
    full_window = city_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def leave_one_out_mean(
        total: Column, count: Column, prior: Column | float
    ) -> Column:
        other_days_total = coalesce(total, lit(0.0)) - coalesce(wet_mm, lit(0.0))
        return (other_days_total + _PRIOR_DAYS * prior) / (
            count - wet_mm.isNotNull().cast("int") + _PRIOR_DAYS
        )

    city_mean = leave_one_out_mean(
        F.sum(wet_mm).over(full_window), F.count(wet_mm).over(full_window), _PRIOR_RAIN
    )
    seasonal_means["precipitation_season"] = leave_one_out_mean(
        rolling_total(F.sum(wet_mm)), rolling_total(F.count(wet_mm)), city_mean
    )
    return days.withColumn("day_no", unix_date("obs_date")).withColumns(seasonal_means)


def _shared() -> dict[str, Column]:
    """Return a city-day's clamped contribution to its cell's totals, for each measure."""
    deviations = {
        name: clamp(expr(f"{name} - {name}_season"), -_MAX_DEPARTURE, _MAX_DEPARTURE)
        for name in _TEMPERATURES
    }
    return deviations | {"precipitation": _clamped_precipitation()}


def _cell_totals(rows: DataFrame, tasks: int) -> DataFrame:
    """Compute the cell-wide ``<measure>_total`` and ``<measure>_peers`` for each group and day."""
    days = _with_seasonal_means(
        _aggregate_days_by_group(rows.where(_cell_id() != 0), tasks)
    )
    group_totals = days.groupBy("group_no", "obs_date").agg(
        *(F.sum(value).alias(f"{name}_total") for name, value in _shared().items()),
        *(F.count(value).alias(f"{name}_peers") for name, value in _shared().items()),
    )
    cell_day_window = Window.partitionBy("obs_date", "cell")
    return group_totals.withColumn("cell", _cell_id()).select(
        "group_no",
        "obs_date",
        *(
            F.sum(f"{name}_total").over(cell_day_window).alias(f"{name}_total")
            for name in MEASURES
        ),
        *(
            (F.sum(f"{name}_peers").over(cell_day_window) - 1).alias(f"{name}_peers")
            for name in MEASURES
        ),
    )


def _join_cell_totals(rows: DataFrame, totals: DataFrame, tasks: int) -> DataFrame:
    """Aggregate to city-days, collecting their ``readings`` and attaching their cell's totals."""
    # Union the totals as rows with a null city. A join on group and day would reshuffle each city's days.
    total_cols = [name for name in totals.columns if name not in rows.columns]
    packed_totals = totals.select(
        "group_no", "obs_date", struct(*total_cols).alias("totals")
    )
    first_totals = first("totals", ignorenulls=True)
    readings = collect_list(struct(*MEASURES)).alias("readings")
    return (
        _aggregate_days_by_group(
            rows.unionByName(packed_totals, allowMissingColumns=True),
            tasks,
            readings,
            first_totals.alias("totals"),
        )
        .withColumn(
            "totals", first_totals.over(Window.partitionBy("obs_date", "group_no"))
        )
        .where("city IS NOT NULL")
        .select(*DAY_KEY, "group_no", *MEASURES, "readings", "totals.*")
    )


def _with_regional_baseline(days: DataFrame) -> DataFrame:
    """Add ``<measure>_regional``, the seasonal mean adjusted using the cell's other cities (``<measure>_peers``)."""
    contributions = _shared()

    def regional_baseline(name: str) -> Column:
        # Adding 0.5 to the denominator shrinks the mean towards zero when there are only one or two neighbours.
        peer_mean = coalesce(
            (col(f"{name}_total") - contributions[name]) / (col(f"{name}_peers") + 0.5),
            lit(0.0),
        )
        return (
            col(f"{name}_season") + peer_mean
            if name in _TEMPERATURES
            else greatest(f"{name}_season", peer_mean)
        )

    return days.withColumns(
        {f"{name}_regional": regional_baseline(name) for name in MEASURES}
    )


def _compute_baselines(days: DataFrame) -> DataFrame:
    """Build a ``usual_<measure>`` struct per city-day: ``expected``, ``n_neighbours`` and temperature ``scale``."""
    city_window = _city_date_window()
    full_window = city_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    adjacent_residuals = {}
    expected = {"precipitation_expected": col("precipitation_regional")}
    scales = {"precipitation_scale": lit(None).cast("double")}
    for name in _TEMPERATURES:
        residual = col(name) - col(f"{name}_regional")
        adjacent_residuals[f"{name}_before"] = coalesce(
            lag(residual).over(city_window), lit(0.0)
        )
        adjacent_residuals[f"{name}_after"] = coalesce(
            lead(residual).over(city_window), lit(0.0)
        )
        # Use the adjacent residual nearest zero (zero if signs differ), so a spike does not inflate adjacent scores.
        adjacent_cols = f"{name}_before", f"{name}_after"
        expected[f"{name}_expected"] = col(f"{name}_regional") + clamp(
            lit(0.0), least(*adjacent_cols), greatest(*adjacent_cols)
        )

        abs_error = F.abs(col(name) - col(f"{name}_expected"))
        total = (
            _TO_SIGMA * F.sum(clamp(abs_error, 0.0, _MAX_DEPARTURE)).over(full_window)
            + _PRIOR_SCALE * _PRIOR_DAYS
        )
        scales[f"{name}_scale"] = total / (
            F.count(abs_error).over(full_window) + _PRIOR_DAYS
        )

    def baseline_struct(name: str) -> Column:
        fields = struct(
            f"{name}_expected", greatest(f"{name}_peers", lit(0)), f"{name}_scale"
        )
        return fields.cast(
            "STRUCT<expected DOUBLE, n_neighbours BIGINT, scale DOUBLE>"
        ).alias(f"usual_{name}")

    baselines = (
        days.withColumns(adjacent_residuals).withColumns(expected).withColumns(scales)
    )
    return baselines.select(*DAY_KEY, "readings", *map(baseline_struct, MEASURES))


def _baselines_by_measure(rows: DataFrame, totals: DataFrame, tasks: int) -> DataFrame:
    """Return the distinct ``readings`` and the baseline (``usual``) per city-day and ``measure_name``."""
    days = _compute_baselines(
        _with_regional_baseline(
            _with_seasonal_means(_join_cell_totals(rows, totals, tasks))
        )
    )
    stack_args = ", ".join(
        f"'{name}', array_distinct(readings.{name}), usual_{name}" for name in MEASURES
    )
    return days.selectExpr(
        *DAY_KEY,
        f"stack({len(MEASURES)}, {stack_args}) AS (measure_name, readings, usual)",
    )


def _join_skewed_readings(
    rows: DataFrame, days: DataFrame, totals: DataFrame
) -> DataFrame:
    """Join each distinct ``reading`` in ``rows`` to its baseline from ``days``, spreading each city across tasks."""
    group_totals = totals.join(
        broadcast(days.select("group_no").distinct()), "group_no", "left_semi"
    )
    baselines = _baselines_by_measure(
        days, group_totals, estimate_task_count(days)
    ).drop("readings")
    # Deduplicate before the join; days that still have many readings are salted.
    readings = materialize(
        rows.unpivot(
            list(DAY_KEY), list(MEASURES), "measure_name", "reading"
        ).distinct()
    )
    return skew_aware_join(readings, baselines, [*DAY_KEY, "measure_name"])


def score_suspect_readings(
    observations: DataFrame, locations: DataFrame, threshold: float = SUSPECT_ABOVE
) -> DataFrame:
    """Return each distinct plausible reading of a measure with its ``expected`` value, ``score`` and ``suspect`` flag.

    A temperature with no other day within two weeks has a null expected value and score. Cities without coordinates
    or neighbours are scored on their own series alone.
    """
    # Adding zero normalizes -0.0 to 0.0, so they deduplicate to one reading.
    rows = filter_plausible_rows(observations).select(
        *DAY_KEY, *((col(name) + 0.0).alias(name) for name in MEASURES)
    )
    layout = city_layout(rows)
    is_skewed, tasks = layout.is_crowded, layout.tasks
    bounded = rows.where(~is_skewed).unionByName(city_days(rows.where(is_skewed)))
    grouped = materialize(
        bounded.repartition(tasks, "city").join(
            hint_sort_merge(_assign_city_groups(bounded, locations)), "city"
        )
    )
    totals = materialize(_cell_totals(grouped, tasks))

    baselines = _baselines_by_measure(grouped.where(~is_skewed), totals, tasks)
    readings = baselines.withColumn("reading", explode_outer("readings")).drop(
        "readings"
    )
    if layout.crowded_hashes:
        readings = readings.unionByName(
            _join_skewed_readings(
                rows.where(is_skewed), grouped.where(is_skewed), totals
            )
        )
    score_sql = "IF(measure_name = 'precipitation', sqrt(2 * reading / expected), abs(reading - expected) / scale)"
    return (
        readings.where("reading IS NOT NULL")
        .select(*DAY_KEY, "measure_name", "reading", "usual.*")
        .selectExpr("* EXCEPT (scale)", f"{score_sql} AS score")
        .withColumn("suspect", (col("score") > threshold).eqNullSafe(True))
    )
