"""Tests for physical plans: shuffles, predicate pushdown, column pruning and JVM-only execution."""

import re

import pytest

from skyledger.cli import get_builtin_queries
from skyledger.operators.history import build_history_from_readings
from skyledger.operators.series import select_series, training_series
from skyledger.sources.inputs import read_input
from tests.support import get_physical_plan

EXPECTED_SHUFFLE_COUNTS = {
    "city_summary_view": 1,
    "training_series_long": 2,
    "trend_forecast_intervals": 2,
    "backtest_and_select_method": 2,
    "seasonal_temperature_forecast": 2,
    "calendar_rolling_metrics": 2,
    "day_of_year_normals": 2,
    "temperature_anomalies": 2,
    "year_over_year_change": 2,
    "heat_waves": 2,
    "dry_and_wet_spells": 2,
    "degree_days": 2,
    "fill_missing_days": 2,
    "period_rollup": 3,
}


@pytest.mark.parametrize(("name", "shuffles"), EXPECTED_SHUFFLE_COUNTS.items())
def test_series_queries_have_expected_shuffle_count_and_no_python_udfs(
    spark, odd_dir, name, shuffles
):
    plan = get_physical_plan(get_builtin_queries()[name](spark, odd_dir))
    assert plan.count("Exchange") == shuffles
    assert "Python" not in plan and "Pandas" not in plan
    # Partial aggregation precedes the first shuffle, so skewed cities are reduced map-side.
    assert "partial_" in plan.rsplit("Exchange", 1)[1]


@pytest.mark.parametrize(
    "name",
    ["nearest_cities", "neighbour_gap_fill", "fetch_run_audit", "rolling_metrics_view"],
)
def test_queries_avoid_cartesian_and_nested_loop_joins(spark, odd_dir, name):
    plan = get_physical_plan(get_builtin_queries()[name](spark, odd_dir))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_history_shuffle_keys_include_hour(spark, odd_dir):
    plan = get_physical_plan(
        build_history_from_readings(read_input(spark, odd_dir, "observation_loads"))
    )
    shuffle_keys = re.findall(r"hashpartitioning\((.*?)\)", plan)
    assert len(shuffle_keys) == 2 and all("hour" in key for key in shuffle_keys)


def test_unused_measure_columns_are_pruned(spark, odd_dir):
    plan = get_physical_plan(get_builtin_queries()["heat_waves"](spark, odd_dir))
    assert "ReadSchema: struct<city:string,obs_date:date,temp_max:double>" in plan


def test_filters_are_pushed_down_to_scan(spark, odd_dir):
    series_df = select_series(
        training_series(read_input(spark, odd_dir, "observations")), "Plain", "temp_max"
    )
    assert re.search(
        r"PushedFilters: \[[^\]]*EqualTo\(city,Plain\)", get_physical_plan(series_df)
    )
    accuracy_plan = get_physical_plan(
        get_builtin_queries()["forecast_accuracy_by_lead"](spark, odd_dir)
    )
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(obs_date", accuracy_plan
    )
