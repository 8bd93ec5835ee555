"""Tests for per-series forecast models: known values, invariants and NumPy reference implementations."""

import json
import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from skyledger.operators import timeline
from skyledger.operators.baselines import SMOOTHING_WEIGHTS, holdout_forecasts
from skyledger.operators.forecast import (
    METHODS,
    forecast_fit,
    forecast_interval,
    forecast_predict,
    filter_usable_models,
)
from skyledger.operators.series import training_series, select_series
from skyledger.plans import forecast, worksheet
from skyledger.plans.raw import RAW, refresh_raw_table
from skyledger.queries import forecast as queries
from skyledger.queries.common import SERIES_CTE, create_scratch_warehouse
from skyledger.schemas import OBSERVATIONS
from skyledger.session import settings_applied
from skyledger.sources.warehouse import Warehouse
from tests.support import day, connect_duckdb, collect_sorted_rows, get_sample_dir


def observed(table, **series):
    """Build raw observations from each city's ``temp_max`` values on consecutive days."""
    rows = [
        (city, day(n), y, None, None)
        for city, values in series.items()
        for n, y in enumerate(values, 1)
    ]
    return table(rows, OBSERVATIONS)


def fit_forecast(table, method, **series):
    return forecast_fit(
        training_series(observed(table, **series), ["temp_max"]), method
    )


def collect_series(data_dir):
    """Return the date-ordered (date, value) pairs for each (city, target) series."""
    series = defaultdict(list)
    for city, target, ds, y in (
        connect_duckdb(data_dir)
        .sql(f"WITH {SERIES_CTE} FROM series ORDER BY ds")
        .fetchall()
    ):
        series[city, target].append((ds, y))
    return series


def test_trend_forecasts_match_known_values(table):
    models_df = fit_forecast(
        table,
        "trend",
        noisy=[10, 12, 11, 15, 17],
        gapped=[1, 3, None, 7, None],
        falling=[2, 1, 0],
    )
    actual = {
        (row.city, row.ts): row[-3:] for row in forecast_interval(models_df).collect()
    }
    assert len(actual) == 21
    assert actual["noisy", day(6)] == pytest.approx((18.1, 14.396757, 21.803243))
    assert actual["noisy", day(12)] == pytest.approx((28.3, 20.506832, 36.093168))
    assert actual["gapped", day(5)] == pytest.approx((9, 9, 9))
    assert actual["falling", day(4)] == pytest.approx((-1, -1, -1))
    clipped_df = forecast_interval(
        models_df.where("city = 'falling'"),
        1,
        floors={"temp_max": 0, "precipitation": 5},
    )
    assert clipped_df.first()[-3:] == (0, 0, 0)


@pytest.mark.parametrize("method", METHODS)
def test_forecast_invariants_hold_for_every_method(table, method):
    noisy = [10, 12, 11, 15, 17, 9, 13]
    models_df = fit_forecast(
        table,
        method,
        flat=[20.1] * 70,
        noisy=noisy,
        absurd=[1e308, -1e308, 1e308],
        short=[1, 2],
    )
    narrow, wide = (
        collect_sorted_rows(
            forecast_interval(models_df.where("city = 'noisy'"), 3, level)
        )
        for level in (0.5, 0.99)
    )
    for (*_, point_50, lower_50, upper_50), (*_, point_99, lower_99, upper_99) in zip(
        narrow, wide, strict=True
    ):
        assert lower_99 < lower_50 < point_50 == point_99 < upper_50 < upper_99
    assert narrow == collect_sorted_rows(
        forecast_interval(fit_forecast(table, method, noisy=noisy), 3, 0.5)
    )
    point_forecasts = forecast_predict(models_df).collect()
    assert [row.forecast for row in point_forecasts if row.city == "flat"] == [20.1] * 7
    assert {row.city for row in point_forecasts} == {"flat", "noisy", "absurd"}


def test_default_model_is_robust_to_single_outlier(table):
    values = [20 + math.sin(n) for n in range(60)]
    models_df = fit_forecast(
        table, "reverting", faulty=[*values[:-2], 999.9, values[-1]]
    )
    assert all(
        18 < row.forecast < 22 and row.upper_bound < 25
        for row in forecast_interval(models_df).collect()
    )


@pytest.mark.parametrize("length", [91, 1826])
def test_default_model_trains_on_full_series(table, length):
    values = [20 + math.sin(n) for n in range(length)]
    models = fit_forecast(
        table, "reverting", original=values, oldest_changed=[21, *values[1:]]
    ).collect()
    assert models[0].model != models[1].model
    assert all(
        json.loads(row.model)["p"]["n"] == row.n_values == length for row in models
    )


def test_interval_width_ignores_seasonality_and_is_zero_only_for_constant_series(table):
    noise = np.random.default_rng(0).normal(0, 1, 1500)
    seasonality = 15 * np.sin(np.arange(1500) * 2 * np.pi / 365)
    series = {
        "calm": noise,
        "seasonal": noise + seasonality,
        "desert": [0, 3] + [0] * 400,
        "weekly": [*range(7)] * 20,
    }
    forecasts = forecast_interval(
        fit_forecast(table, "reverting", flat=[7] * 9, **series), periods=1
    ).collect()
    widths = {row.city: row.upper_bound - row.lower_bound for row in forecasts}
    assert widths.pop("flat") == 0 < min(widths.values())
    assert widths["seasonal"] < 1.5 * widths["calm"]


def test_default_model_stays_finite_on_extreme_values(table):
    models_df = fit_forecast(
        table, "reverting", wild=[1e308, 1e308, -1e308] * 5, stuck=[1e308] * 9
    )
    forecasts = forecast_interval(models_df).collect()
    assert all(
        -math.inf < row.lower_bound <= row.forecast <= row.upper_bound < math.inf
        for row in forecasts
    )
    assert [row.forecast for row in forecasts if row.city == "stuck"] == [1e308] * 7


def test_series_with_insufficient_data_are_reported_and_can_abort_run(table):
    null_date_df = table([("undated", None, 1, 1, 1)], OBSERVATIONS)
    observations_df = observed(table, short=[1, None, 2], blank=[None, math.nan]).union(
        null_date_df
    )
    models_df = forecast_fit(
        training_series(observations_df, ["temp_max"], keep_undated=True)
    )
    assert collect_sorted_rows(models_df.drop("target_name")) == [
        ("blank", "insufficient_data", 0, None, None, None),
        ("short", "insufficient_data", 2, day(1), day(3), None),
        ("undated", "insufficient_data", 0, None, None, None),
    ]
    with pytest.raises(Exception, match="insufficient_data: temp_max of"):
        filter_usable_models(models_df, "abort").collect()
    with pytest.raises(ValueError, match="level"):
        forecast_interval(models_df, level=95)


def test_actuals_and_forecasts_merge_into_one_row_per_day(table):
    actuals_df = table([("A", day(1), 20, 15, 0)] * 2, OBSERVATIONS)
    forecasts_df = table(
        [
            ("A", "temp_max", day(2), 21, 20, 22),
            ("A", "precipitation", day(2), 0.5, 0, 1),
        ],
        "city STRING, target_name STRING, ts DATE, forecast DOUBLE, lower_bound DOUBLE, upper_bound DOUBLE",
    )
    assert timeline.timeline_union_all(actuals_df, forecasts_df).count() == 4
    assert (
        timeline.timeline_union_distinct(actuals_df, forecasts_df, ["A"]).count() == 3
    )
    assert collect_sorted_rows(
        timeline.merge_with_actuals(actuals_df, forecasts_df)
    ) == [
        (day(1), "A", 20, 0, None, None),
        (day(2), "A", None, None, 21, 0.5),
    ]


def test_prediction_requires_only_latest_stored_models(spark, warehouse, table):
    forecast.train_models(warehouse, observed(table, gone=[1, 1, 1]))
    assert forecast.train_models(
        warehouse, observed(table, A=[4, 4, 4])
    ) == forecast.TrainingReport(1, 1)
    reopened = Warehouse(spark, warehouse.root, f"{warehouse.namespace}_again")
    assert forecast.predict(reopened, periods=2) == 2
    assert collect_sorted_rows(
        reopened.read(forecast.FORECASTS), "city", "ts", "forecast"
    ) == [("A", day(4), 4), ("A", day(5), 4)]


def test_forecast_job_reads_consistent_snapshot_and_publishes_only_on_success(
    warehouse, table, monkeypatch
):
    refresh_raw_table(warehouse, observed(table, A=[4, 4, 4]))
    assert collect_sorted_rows(
        select_series(forecast.publish_series_view(warehouse), "A", "temp_max")
    )[0] == (day(1), 4)
    original_predict = forecast.predict

    def predict_with_concurrent_load(*args):
        refresh_raw_table(warehouse, observed(table, B=[9, 9, 9]))
        original_predict(*args)

    monkeypatch.setattr(forecast, "predict", predict_with_concurrent_load)
    forecast.run_forecast(warehouse, ["temp_max"], periods=1)
    expected = [(day(n), "A", 4, None) for n in (1, 2, 3)] + [(day(4), "A", None, 4)]
    assert collect_sorted_rows(warehouse.read(forecast.FINAL)) == expected

    with pytest.raises(ValueError, match="period"):
        forecast.run_forecast(warehouse, ["temp_max"], periods=0)
    assert collect_sorted_rows(warehouse.read(forecast.FINAL)) == expected


def test_model_registry_has_metadata_for_every_series(spark, odd_dir):
    series = collect_series(odd_dir)
    registry = queries.train_series_models(spark, odd_dir).collect()
    assert [(len(registry),)] == connect_duckdb(odd_dir).sql(
        "SELECT 2 * count(DISTINCT city) FROM observations"
    ).fetchall()
    for row in registry:
        days = [ds for ds, _ in series[row.city, row.target_name]]
        assert row.n_values == len(days)
        assert (row.first_date, row.last_date) == (
            min(days, default=None),
            max(days, default=None),
        )
        assert (row.status == "ok") == bool(row.model) == (len(days) >= 3)


def test_final_table_has_all_actuals_and_plausible_seven_day_forecast_per_series(spark):
    data_dir = get_sample_dir("sf0.01")
    rows_by_key = {
        (row.city, row.da): row
        for row in queries.forecast_final_table(spark, data_dir).collect()
    }
    expected_keys = set(
        connect_duckdb(data_dir)
        .sql("SELECT DISTINCT city, obs_date FROM observations")
        .fetchall()
    )
    within_tolerance = defaultdict(list)
    for (city, target), points in collect_series(data_dir).items():
        assert all(rows_by_key[city, ds][target] == y for ds, y in points)
        if len(points) >= 3:
            forecast_keys = [
                (city, points[-1][0] + timedelta(days=step)) for step in range(1, 8)
            ]
            recent_median = np.median([y for _, y in points[-14:]])
            within_tolerance[target] += [
                abs(rows_by_key[key][f"{target}_forecast"] - recent_median) <= 7
                for key in forecast_keys
            ]
            expected_keys.update(forecast_keys)
    assert rows_by_key.keys() == expected_keys
    for target, flags in within_tolerance.items():
        assert sum(
            row[f"{target}_forecast"] is not None for row in rows_by_key.values()
        ) == len(flags)
        assert np.mean(flags) >= 0.9


def test_worksheet_returns_both_reports_sorted_by_date_descending(spark, odd_dir):
    warehouse = create_scratch_warehouse(spark, odd_dir, RAW, "locations")
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        reports = worksheet.run_worksheet(warehouse, warehouse.read("locations"))
    assert len(reports.collapsed.inputFiles()) > 1
    for report_df in (reports.stacked, reports.collapsed):
        days = [row.da or date.min for row in report_df.collect()]
        assert days == sorted(days, reverse=True)

    connection = connect_duckdb(
        odd_dir, report=reports.stacked, collapsed=reports.collapsed
    )
    mismatches = connection.sql(f"""
        WITH {SERIES_CTE},
        actuals AS (SELECT DISTINCT obs_date, temp_max, precipitation, city FROM raw SEMI JOIN locations USING (city)),
        shown AS (SELECT da, temp_max, precipitation, city FROM report WHERE lower_bound IS NULL),
        usable AS (SELECT 1 FROM series SEMI JOIN locations USING (city) GROUP BY city, target_name HAVING count(*) > 2)
        SELECT (SELECT count(*) FROM ((FROM actuals EXCEPT ALL FROM shown) UNION (FROM shown EXCEPT ALL FROM actuals))),
               (SELECT count(*) FROM report WHERE isfinite(upper_bound - lower_bound)
                   AND coalesce(temp_max_forecast, precipitation_forecast) BETWEEN lower_bound AND upper_bound)
                   - 7 * (SELECT count(*) FROM usable),
               (SELECT count(DISTINCT (da, city)) FROM report) - (SELECT count(*) FROM collapsed)
    """)
    assert mismatches.fetchall() == [(0, 0, 0)]


def test_worksheet_reads_consistent_snapshot_and_updates_only_selected_cities(
    spark, warehouse, table, monkeypatch
):
    refresh_raw_table(warehouse, observed(table, A=[4, 4, 4], B=[5, 5, 5], C=[6, 6, 6]))
    worksheet.run_worksheet(warehouse, ["A", "B", "unknown"], periods=1)
    refresh_raw_table(warehouse, observed(table, A=[7, 7, 7], B=[8, 8, 8]))

    def fit_with_concurrent_load(series_df):
        refresh_raw_table(warehouse, observed(table, A=[9, 9, 9]))
        return forecast_fit(series_df)

    monkeypatch.setattr(worksheet, "forecast_fit", fit_with_concurrent_load)
    reports = worksheet.run_worksheet(warehouse, ["A", "A"], periods=1)
    expected = [(day(n), "A", 7, None) for n in (1, 2, 3)] + [(day(4), "A", None, 7)]
    for report_df in (reports.stacked, reports.collapsed):
        assert (
            collect_sorted_rows(
                report_df, "da", "city", "temp_max", "temp_max_forecast"
            )
            == expected
        )
    assert collect_sorted_rows(
        warehouse.read(worksheet.MODELS), "city", "n_values"
    ) == [("A", 3), ("B", 3)]
    assert collect_sorted_rows(
        warehouse.read(worksheet.FORECASTS), "city", "forecast"
    ) == [("A", 7), ("B", 5)]
    view = worksheet.publish_city_series(warehouse, "A", "temp_max")
    assert collect_sorted_rows(spark.table(view)) == [(day(n), 7) for n in (1, 2, 3)]


def test_model_beats_recent_mean_baseline_on_holdout_week(spark):
    scores = forecast.evaluate_holdout(
        create_scratch_warehouse(spark, get_sample_dir("sf0.01"), RAW),
        date(2025, 8, 21),
    ).collect()
    assert len(scores) == 2
    for score in scores:
        assert score.n_actuals > 1000
        assert score.mae <= score.baseline_mae
        assert 0.85 <= score.coverage <= 0.99


def test_holdout_values_do_not_leak_into_forecasts(table):
    train_values = [n % 5 for n in range(28)]
    observations_df = observed(
        table,
        calm=[*train_values, 2],
        wild=[*train_values, 80, -40],
        young=[None, *train_values[1:], 2],
    )
    holdout_df = holdout_forecasts(observations_df, day(28))
    stable_rows, volatile_rows = (
        collect_sorted_rows(
            holdout_df.where(col("city") == city).drop("city", "actual")
        )
        for city in ("calm", "wild")
    )
    assert stable_rows == volatile_rows and len(stable_rows) == 7
    assert collect_sorted_rows(
        holdout_df.where("actual IS NOT NULL"), "city", "actual"
    ) == [("calm", 2), ("wild", -40), ("wild", 80)]


def test_seasonal_fit_matches_numpy_least_squares(spark, odd_dir):
    def build_design_matrix(days):
        t = np.array([(ds - date(1970, 1, 1)).days for ds in days], dtype=float)
        return np.column_stack(
            [t**0, t, np.sin(2 * np.pi * t / 365.25), np.cos(2 * np.pi * t / 365.25)]
        )

    expected = {}
    for (city, target), points in collect_series(odd_dir).items():
        if target == "temp_max" and len(points) >= 365:
            days, values = zip(*points)
            coeffs = np.linalg.lstsq(build_design_matrix(days), values)[0]
            for ts in (days[-1] + timedelta(days=step) for step in range(1, 8)):
                expected_values = (
                    build_design_matrix([ts])[0] @ coeffs,
                    math.hypot(*coeffs[2:]),
                    365.25 * coeffs[1],
                )
                expected[city, ts] = pytest.approx(expected_values, abs=1e-6)
    assert expected
    assert {
        row[:2]: row[2:]
        for row in queries.seasonal_temperature_forecast(spark, odd_dir).collect()
    } == expected


def test_exponential_smoothing_matches_reference_recurrence(spark, odd_dir):
    def smooth(values, alpha):
        level, sse = values[0], 0.0
        for value in values[1:]:
            sse += (value - level) ** 2
            level += alpha * (value - level)
        return alpha, math.sqrt(sse / (len(values) - 1)), level

    expected = {}
    for key, points in collect_series(odd_dir).items():
        if len(points) >= 3:
            fits = [
                smooth([y for _, y in points], alpha) for alpha in SMOOTHING_WEIGHTS
            ]
            min_rmse = min(rmse for _, rmse, _ in fits)
            expected[*key, points[-1][0]] = pytest.approx(
                next(fit for fit in fits if fit[1] <= min_rmse + 1e-9)
            )
    actual = queries.tuned_smoothing_forecast(spark, odd_dir).collect()
    assert {
        (r.city, r.target_name, r.last_date): (r.alpha, r.rmse, r.forecast)
        for r in actual
    } == expected
