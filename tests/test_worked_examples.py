"""Hand-computed edge cases that catch misreadings of the rules shared by a query and its reference SQL."""

import math
from datetime import datetime, time, timedelta

import pytest

from skyledger.operators.verification import values_by_issue_range
from skyledger.queries import climate, forecast, history, verification
from skyledger.schemas import ISSUED_FORECASTS, OBSERVATION_HISTORY
from tests.odd_tables import write_tables
from tests.support import day, collect_sorted_rows


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that writes input tables from rows, runs a query and collects the sorted result."""
    return lambda query, **tables: collect_sorted_rows(
        query(spark, write_tables(tmp_path, tables))
    )


def at(day_number: int, hour: int, minute: int = 0, second: int = 0) -> datetime:
    return datetime.combine(day(day_number), time(hour, minute, second))


def make_temp_max_rows(city: str, temps_by_day: dict[int, float]) -> list[tuple]:
    return [(city, day(n), value, None, None) for n, value in temps_by_day.items()]


def issue(city: str, issue_day: int, target_day: int, value: float) -> tuple:
    return city, "temp_max", day(issue_day), day(target_day), value, None, None


def test_baseline_uses_version_valid_at_noon_on_issue_date(result):
    versions = [
        ("A", day(8), 30, None, None, at(9, 0), None),
        (
            "A",
            day(9),
            17,
            None,
            None,
            at(10, 12),
            datetime(9999, 12, 31),
        ),  # Valid from noon; the expected baseline.
        ("A", day(9), 16, None, None, at(9, 0), None),
        ("A", day(10), 50, None, None, at(10, 0), at(10, 12)),  # Expires at noon.
        ("A", day(10), 51, None, None, at(10, 12, 0, 1), None),
        ("A", day(10), math.nan, None, None, at(10, 0), None),
        (
            "A",
            day(11),
            52,
            None,
            None,
            at(9, 0),
            None,
        ),  # Observation date is after the issue date.
    ]
    assert result(
        verification.forecast_skill_point_in_time,
        observation_history=versions,
        issued_forecasts=[issue("A", 10, 11, 21)] * 2
        + [issue("A", 10, 12, 25), issue("B", 10, 11, 0)],
        observations=make_temp_max_rows("A", {11: 20, 12: 22})
        + make_temp_max_rows("B", {11: 20}),
    ) == [("temp_max", day(10), 2, 2, 4, 0.5)]


def test_far_future_valid_to_adds_no_rows_beyond_issue_dates(table):
    end_times = [datetime(9999, 12, 31), at(12, 0)]
    history_df = table(
        [("A", day(1), 5, None, None, at(2, 0), valid_to) for valid_to in end_times],
        OBSERVATION_HISTORY,
    )
    forecasts_df = table(
        [issue("A", n, n, 0) for n in (1, 5, 10, 15)], ISSUED_FORECASTS
    )
    assert collect_sorted_rows(
        values_by_issue_range(history_df, forecasts_df), "issued_on"
    ) == [(day(5),), (day(5),), (day(10),)]


def test_bias_correction_uses_only_days_before_issue_date(result):
    forecasts = [
        issue("A", 1, 2, 12),
        issue("A", 1, 3, 14),
        issue("A", 1, 4, 99),
        issue("A", 4, 5, 20),
    ]
    assert result(
        verification.forecast_bias_correction,
        issued_forecasts=[
            *forecasts,
            forecasts[0],
            issue("A", 4, 6, math.nan),
            issue("B", 4, 5, 7),
        ],
        observations=make_temp_max_rows("A", {2: 10, 3: 10, 4: 10}),
    ) == [
        *((*row[:5], 0, 0, row[4]) for row in forecasts[:3]),
        (*forecasts[3][:5], 2, 3, 17),
        ("B", "temp_max", day(4), day(5), 7, 0, 0, 7),
    ]


def test_interval_recalibration_requires_nineteen_errors_per_lead_time(result):
    counts_by_lead = {1: 39, 2: 19, 3: 18}
    past_forecasts = [
        issue(f"city {n}", 1, 1 + lead, n + 1)
        for lead, count in counts_by_lead.items()
        for n in range(count)
    ]
    assert result(
        verification.recalibrate_intervals,
        issued_forecasts=[
            *past_forecasts,
            issue("city 0", 9, 10, 500),
            *(issue("A", 10, n, 100) for n in (11, 12, 13, 14)),
        ],
        observations=[
            row
            for n in range(39)
            for row in make_temp_max_rows(f"city {n}", {2: 0, 3: 0, 4: 0, 10: 0})
        ],
    ) == [
        ("A", "temp_max", day(11), 100, 39, 62, 138),
        ("A", "temp_max", day(12), 100, 19, 81, 119),
        ("A", "temp_max", day(13), 100, 18, None, None),
        ("A", "temp_max", day(14), 100, 0, None, None),
    ]


def test_snapshot_replay_uses_loads_available_at_run_time(result):
    loads = [
        (
            1,
            20,
            15,
            at(2, 1),
            at(2, 3, 30),
        ),  # Arrives exactly at the first run's cutoff.
        (2, 25, 15, at(3, 1), at(3, 2)),  # Only temp_max changes.
        (
            3,
            26,
            16,
            at(4, 1),
            at(4, 3, 30, 1),
        ),  # Misses the cutoff by one second, so the next run picks it up.
        (4, 99, 99, at(3, 9), at(6, 0)),  # Arrives after a newer fetch.
        (5, 27, 15, at(7, 1), at(7, 2)),  # Reverts to the original temp_mean.
    ]
    rows = [
        (load_id, "A", day(1), temp_max, temp_mean, None, *times)
        for load_id, temp_max, temp_mean, *times in loads
    ]
    assert result(history.snapshot_replay_loads, observation_loads=rows) == [
        ("A", day(1), 20, 15, None, at(2, 3, 30), at(5, 3, 30)),
        ("A", day(1), 26, 16, None, at(5, 3, 30), at(7, 3, 30)),
        ("A", day(1), 27, 15, None, at(7, 3, 30), None),
    ]


def test_heat_wave_requires_three_consecutive_days_strictly_above_threshold(result):
    temps_by_day = dict.fromkeys(range(1, 111), 20) | {9: 25, 10: 30, 11: 32, 12: 32}
    temps_by_day |= {20: 30, 21: 30, 23: 30, 30: 30, 31: None, 32: 30, 33: 30, 40: 30}
    del temps_by_day[22]
    assert result(
        climate.heat_waves, observations=make_temp_max_rows("A", temps_by_day)
    ) == [("A", day(10), day(12), 3, 25, 32, day(11))]


def test_backtest_starts_on_first_sunday_with_fourteen_values(result):
    assert (day(14) + timedelta(days=1)).weekday() == 0
    linear_series = {n: n for n in range(1, 17)}
    flat_series = dict.fromkeys(range(1, 16), 5)
    short_series = dict.fromkeys(range(2, 17), 5)
    rows = (
        make_temp_max_rows("line", linear_series)
        + make_temp_max_rows("flat", flat_series)
        + make_temp_max_rows("short", short_series)
    )
    scores = result(forecast.backtest_and_select_method, observations=rows)
    assert {(row[0], row[2]): row[3:] for row in scores} == {
        ("flat", "last"): (1, 0, 0, True),
        ("flat", "mean"): (1, 0, 0, False),
        ("flat", "trend"): (1, 0, 0, False),
        ("line", "last"): (2, 1.5, -1.5, False),
        ("line", "mean"): (2, 8, -8, False),
        ("line", "trend"): pytest.approx((2, 0, 0, True), abs=1e-9),
    }
