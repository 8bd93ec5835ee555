"""Tests for the output tables, reports and validation of the backfill, curation, migration and shadow forecast jobs."""

import math
from datetime import datetime

import pytest

from skyledger.plans import backfill, curate, migrate, shadow
from skyledger.plans.raw import refresh_raw_table
from skyledger.queries.common import HISTORY_CTE
from skyledger.queries.forecast import forecast_shadow_run
from skyledger.schemas import INPUTS, OBSERVATIONS
from tests.odd_tables import body
from tests.support import day, connect_duckdb, collect_sorted_rows, get_sample_dir


@pytest.fixture
def given(table):
    """Return a factory that builds a named input table from rows."""
    return lambda name, *rows: table(rows, INPUTS[name])


def test_backfill_fills_each_missing_column_with_latest_non_null_value(
    warehouse, given
):
    def make_response(response_id, payload):
        return (
            response_id,
            "A",
            day(1),
            day(9),
            datetime(2024, 2, response_id),
            200,
            payload,
        )

    days = [str(day(n)) for n in (1, 2, 3, 9)]
    responses_df = given(
        "archive_responses",
        make_response(1, body(days, [7, 7, None, 7], [6, 6, None, 6], [None] * 4)),
        make_response(2, body(days[1:2], [8], [None], [None])),
        make_response(3, "{"),
    )
    backfill.seed_backfill(
        warehouse, given("observations", ("A", day(1), 5, math.nan, None))
    )
    reports = [backfill.run_backfill(warehouse, responses_df, day(8)) for _ in range(2)]
    assert reports == [
        backfill.BackfillReport(1, 3, 1),
        backfill.BackfillReport(0, 0, 1),
    ]
    assert collect_sorted_rows(backfill.backfilled_days(warehouse).read()) == [
        ("A", day(1), 5, 6, None, None, 1, None),
        ("A", day(2), 8, 6, None, 2, 1, None),
    ]


def test_curation_reconciles_row_counts_and_preserves_table_on_mismatch(
    warehouse, given, monkeypatch
):
    locations_df = given(
        "locations", *((city, 0, 0) for city in ("New Ash", "twin", "Twin"))
    )
    accepted = [
        ("New Ash", day(1), 5, 4, None),
        (" ＮＥＷ\t ash", day(1), 6, math.nan, 1),
        ("twin", day(1), 1, 1, 1),
    ]
    rejected = [
        ("NEW ASH", day(1), 99, 4, 9),
        ("New Ash", None, 1, 2, 0),
        ("TWIN", day(1), 1, 1, 1),
        (None,) * 5,
    ]
    refresh_raw_table(warehouse, given("observations", *accepted, *rejected))
    assert curate.publish_curated(warehouse, locations_df) == curate.CurationReport(
        2, 4, 2
    )
    reasons = ["temp_range", "no_date,mean_above_max", "no_city", "no_city,no_date"]
    quarantined = collect_sorted_rows(
        warehouse.read(curate.REJECTED), "city", "reasons"
    )
    assert quarantined == [(row[0], reason) for row, reason in zip(rejected, reasons)]

    deduplicate = curate._fold
    monkeypatch.setattr(curate, "_fold", lambda df: deduplicate(df.limit(1)))
    with pytest.raises(curate.CurationError, match="do not make 7"):
        curate.publish_curated(warehouse, locations_df)
    curated = collect_sorted_rows(warehouse.read(curate.CURATED))
    assert curated == [
        ("New Ash", day(1), 6, 4, 1, 2, 1),
        ("twin", day(1), 1, 1, 1, 1, 0),
    ]


def test_migration_is_idempotent_and_preserves_temp_min_views_and_null_updates(
    warehouse, table, given
):
    observations_df = table(
        [("A", day(1), 10, None, 1), ("A", day(2), 10, 8, 1), (None, day(1), 0, 0, 0)],
        OBSERVATIONS,
    )
    minmax_df = given(
        "minmax_observations", ("A", day(1), 12, 2, 6, 1), ("A", day(2), 10, 4, 8, 1)
    )
    timestamps = datetime(2024, 2, 1), datetime(2024, 2, 1)
    loads_df = given(
        "observation_loads",
        *((1, "A", day(n), 20, None, 0, *timestamps) for n in (2, 3)),
    )
    migrate.init_daily_table(warehouse, observations_df)
    assert migrate.add_temp_min(warehouse, minmax_df)
    assert collect_sorted_rows(
        warehouse.table_scan(migrate.ROLLING_VIEW), "moving_avg_temp"
    ) == [(6,), (7,)]
    for _ in range(2):
        migrate.run_migration(warehouse, observations_df, minmax_df, loads_df)
        assert collect_sorted_rows(
            warehouse.read(migrate.DAILY),
            "obs_date",
            "temp_max",
            "temp_min",
            "temp_mean",
        ) == [
            (day(1), 10, 2, 6),
            (day(2), 20, 4, None),
            (day(3), 20, None, None),
        ]
    assert collect_sorted_rows(
        warehouse.read(migrate.DISAGREEMENTS), "temp_max", "other_temp_max"
    ) == [(10, 12)]
    assert collect_sorted_rows(
        warehouse.table_scan(migrate.SUMMARY_VIEW), "avg_min_temp"
    ) == [(3,)]
    assert warehouse.read(migrate.UNKEYED).count() == 1


def test_shadow_forecast_uses_only_data_known_at_issue_time(warehouse, given):
    loaded_at = datetime(2024, 1, 4)
    revised_at = datetime(2024, 1, 4, 12, 0, 1)
    original_rows = [
        ("A", day(n), 5, None, None, loaded_at, revised_at) for n in (1, 2, 3)
    ]
    revised_rows = [
        ("A", day(n), 9, None, None, revised_at, None) for n in (1, 2, 3, 4)
    ]
    forecasts_df = given(
        "issued_forecasts",
        *(("A", "temp_max", day(n), day(6), 7, 0, 0) for n in (4, 5)),
    )
    actuals_df = given("observations", ("A", day(6), 8, None, None))
    scores_df = shadow.run_shadow(
        warehouse,
        given("observation_history", *original_rows, *revised_rows),
        forecasts_df,
        actuals_df,
    )
    assert collect_sorted_rows(scores_df) == [
        ("temp_max", day(4), 1, 3, 1),
        ("temp_max", day(5), 1, 1, 1),
    ]


def test_shadow_forecasts_cover_known_series_and_match_or_beat_mean_baseline(spark):
    data_dir = get_sample_dir("sf0.01")
    checks_by_target = connect_duckdb(
        data_dir, found=forecast_shadow_run(spark, data_dir)
    ).sql(
        f"""
        WITH {HISTORY_CTE},
        known AS (
            SELECT city, issued_on, obs_date, max(temp_max) AS temp_max, max(precipitation) AS precipitation
            FROM history, (SELECT DISTINCT issued_on, issued_on + TIME '12:00:00' AS noon FROM issued_forecasts)
            WHERE valid_from <= noon AND (valid_to <= noon) IS NOT TRUE AND obs_date <= issued_on AND city NOTNULL
            GROUP BY ALL
        ),
        series AS (
            SELECT city, target_name, issued_on, count(*) AS n_values, avg(y) AS mean, max(obs_date) AS last_date
            FROM known UNPIVOT (y FOR target_name IN (temp_max, precipitation)) GROUP BY ALL HAVING count(*) >= 3
        ),
        due AS (SELECT *, last_date + unnest([1, 2, 3, 4, 5, 6, 7]) AS ts FROM series)
        SELECT count(*) = count(forecast + mean), avg(abs(forecast - actual)) <= avg(abs(mean - actual))
        FROM due FULL JOIN found USING (city, target_name, issued_on, ts, n_values) GROUP BY target_name
    """
    )
    assert checks_by_target.fetchall() == [(True, True)] * 2
