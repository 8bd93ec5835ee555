"""Ad hoc analyst forecasts for selected cities. Uses separate tables and never overwrites the daily job's output."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.functions.measures import finite_or_null_columns
from skyledger.operators import timeline
from skyledger.operators.forecast import (
    HORIZON_DAYS,
    INTERVAL_LEVEL,
    forecast_fit,
    forecast_interval,
    filter_usable_models,
)
from skyledger.operators.observations import filter_cities, with_city
from skyledger.operators.series import build_series_query, select_series
from skyledger.operators.sizing import city_layout, even_layout
from skyledger.plans.raw import RAW
from skyledger.schemas import DAY_KEY, TARGETS
from skyledger.sources.warehouse import Warehouse

ACTUALS = "worksheet_actuals"
SERIES_VIEW = "worksheet_series"
MODELS = "worksheet_models"
FORECASTS = "worksheet_forecasts"
COLLAPSED = "worksheet_report"

Cities = DataFrame | Collection[str]


@dataclass(frozen=True)
class Worksheet:
    """Two reports, newest first: a union of distinct actuals and forecasts with bounds, and one row per city-day."""

    stacked: DataFrame
    collapsed: DataFrame


def _distinct_by_city(actuals: DataFrame, cities: Cities) -> DataFrame:
    """Deduplicate the rows for ``cities``, sorting each partition by city and date to keep later shuffles small."""
    if not isinstance(cities, DataFrame):
        actuals = filter_cities(actuals, cities)
    layout = city_layout(actuals)
    deduplicated = filter_cities(
        layout.ordinary(actuals).distinct(), cities, skewed=False
    )
    if layout.crowded_hashes:
        deduplicated = deduplicated.unionByName(
            filter_cities(actuals.where(layout.is_crowded).distinct(), cities)
        )
    return deduplicated.sortWithinPartitions(*DAY_KEY)


def _distinct_actuals(observations: DataFrame, cities: Cities) -> DataFrame:
    actuals = observations.select(*DAY_KEY, *TARGETS).withColumns(
        finite_or_null_columns(TARGETS)
    )
    if isinstance(cities, DataFrame) or len(set(cities)) != 1:
        return _distinct_by_city(actuals, cities)
    # The city name can be larger than the readings, so for a single city drop it before the shuffle.
    deduplicated = filter_cities(actuals, cities).drop("city").distinct()
    return with_city(deduplicated, min(cities)).select(*actuals.columns)


def _overwrite_city_rows(
    warehouse: Warehouse, name: str, rows: DataFrame, cities: Cities
) -> DataFrame:
    """Overwrite the table's rows for ``cities`` with ``rows`` and read them back. Other cities are preserved."""
    if not warehouse.exists(name):
        warehouse.materialize_table(name, rows)
        return warehouse.read(name)
    existing = warehouse.read(name)
    replaced_cities = filter_cities(existing, cities, skewed=False).select("city")
    warehouse.materialize_table(
        name, rows.unionByName(existing.join(replaced_cities, "city", "left_anti"))
    )
    return filter_cities(warehouse.read(name), cities, skewed=False)


def run_worksheet(
    warehouse: Warehouse,
    cities: Cities,
    periods: int = HORIZON_DAYS,
    level: float = INTERVAL_LEVEL,
) -> Worksheet:
    """Train on all data for ``cities`` (a collection or DataFrame of names) and return the forecast reports.

    The series and both reports use the same snapshot of the cities' rows, from a single version of the raw table.
    """
    warehouse.materialize_table(ACTUALS, _distinct_actuals(warehouse.read(RAW), cities))
    actuals = warehouse.read(ACTUALS)
    warehouse.create_view(
        SERIES_VIEW,
        build_series_query(warehouse.publish(ACTUALS), even_layout(actuals)),
    )
    models = filter_usable_models(forecast_fit(warehouse.table_scan(SERIES_VIEW)))
    predictions = forecast_interval(
        _overwrite_city_rows(warehouse, MODELS, models, cities), periods, level
    )
    forecasts = _overwrite_city_rows(warehouse, FORECASTS, predictions, cities)
    warehouse.materialize_table(
        COLLAPSED, timeline.merge_with_actuals(actuals, forecasts)
    )
    return Worksheet(
        stacked=timeline.sort_by_date_desc(
            timeline.timeline_union_all_with_bounds(actuals, forecasts)
        ),
        collapsed=timeline.sort_by_date_desc(warehouse.read(COLLAPSED)),
    )


def publish_city_series(warehouse: Warehouse, city: str, target: str) -> str:
    """Register one series from the last run as a temp view of date and value. Returns the view name."""
    view_name = f"{warehouse.namespace}_{target}_series"
    select_series(
        warehouse.table_scan(SERIES_VIEW), city, target
    ).createOrReplaceTempView(view_name)
    return view_name
