"""Incremental retraining: after a load, refit only the changed series and keep the other stored models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, expr, struct

from skyledger.operators.forecast import DEFAULT_METHOD, forecast_fit, forecast_predict
from skyledger.operators.loads import get_latest_readings
from skyledger.operators.observations import city_days, filter_cities, in_dates_of
from skyledger.operators.series import training_series
from skyledger.operators.sizing import apply_per_city, estimate_task_count
from skyledger.operators.timeline import merge_sparse_rows
from skyledger.plans.forecast import MODELS
from skyledger.schemas import DAY_KEY, SERIES_KEY, TARGETS
from skyledger.sources.scratch import materialize
from skyledger.sources.warehouse import Warehouse


def _apply_loads(observations: DataFrame, loads: DataFrame) -> DataFrame:
    """Merge loads into the observations by city and date, adding a ``<target>_changed`` flag per target."""
    daily = apply_per_city(observations, lambda df: city_days(df, TARGETS))
    old = daily.select(*DAY_KEY, struct(*TARGETS).alias("old"))
    new = get_latest_readings(loads).select(*DAY_KEY, struct(*TARGETS).alias("new"))
    # A join would spread each city's rows across partitions, so they would compress far worse when shuffled by city.
    unioned = old.unionByName(new, allowMissingColumns=True).repartition(
        estimate_task_count(observations, loads), "city"
    )
    return merge_sparse_rows(unioned, DAY_KEY, ["old", "new"]).selectExpr(
        *DAY_KEY,
        *(f"coalesce(new, old).{name} AS {name}" for name in TARGETS),
        *(
            f"coalesce(new, old).{name} IS DISTINCT FROM old.{name} AS {name}_changed"
            for name in TARGETS
        ),
    )


def _find_changed_series(registry: DataFrame, merged: DataFrame) -> DataFrame:
    """Return the keys of series that had a value added, updated or removed, or are not in the model registry."""
    flags = merged.groupBy("city").agg(
        *(bool_or(f"{name}_changed").alias(name) for name in TARGETS)
    )
    series = flags.unpivot("city", list(TARGETS), "target_name", "changed")
    return (
        series.join(registry, list(SERIES_KEY), "left")
        .where("changed OR status IS NULL")
        .select(*SERIES_KEY)
    )


def _filter_listed_series(series: DataFrame, listed: DataFrame) -> DataFrame:
    """Filter to the ``listed`` series. City is the only join key, which preserves the existing partitioning."""
    series_keys = listed.selectExpr(
        "city AS wanted_city", "array(target_name) AS wanted_targets"
    )
    join_condition = expr(
        "city = wanted_city AND array_contains(wanted_targets, target_name)"
    )
    return series.join(series_keys, join_condition, "left_semi")


def retrain_changed(
    warehouse: Warehouse,
    observations: DataFrame,
    loads: DataFrame,
    method: str = DEFAULT_METHOD,
) -> DataFrame:
    """Refit only the series that ``loads`` change, given the ``observations`` the models were trained on.

    Returns every series with its ``outcome`` (skipped, created, retrained or kept) and ``next_forecast``.
    A skipped series stays in the model registry with a null model.
    """
    registry = warehouse.read(MODELS)
    # Change detection is limited to the loads' dates; older rows are only training data for the refitted series.
    in_date_range = in_dates_of(loads)
    merged = materialize(_apply_loads(observations.where(in_date_range), loads))
    changed = materialize(_find_changed_series(registry, merged))

    columns = [*DAY_KEY, *TARGETS]
    training_data = (
        observations.where(~in_date_range).select(columns).union(merged.select(columns))
    )
    series = filter_cities(training_series(training_data), changed, skewed=False)
    refitted = forecast_fit(_filter_listed_series(series, changed), method)
    warehouse.materialize_table(
        MODELS,
        registry.join(changed, list(SERIES_KEY), "left_anti").unionByName(refitted),
    )

    models = warehouse.read(MODELS)
    return (
        models.join(
            registry.selectExpr(*SERIES_KEY, "model IS NOT NULL AS had_model"),
            list(SERIES_KEY),
            "left",
        )
        .join(changed.selectExpr("*", "true AS changed"), list(SERIES_KEY), "left")
        .join(forecast_predict(models, periods=1), list(SERIES_KEY), "left")
        .selectExpr(
            *SERIES_KEY,
            """CASE WHEN model IS NULL THEN 'skipped'
                    WHEN had_model IS NOT TRUE THEN 'created'
                    WHEN changed THEN 'retrained'
                    ELSE 'kept' END AS outcome""",
            "n_values",
            "last_date",
            "forecast AS next_forecast",
        )
    )
