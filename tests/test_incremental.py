"""Tests that incremental jobs match a full rebuild regardless of load order."""

from datetime import datetime

import pytest

from skyledger.operators import rolling
from skyledger.operators.forecast import forecast_fit, forecast_predict
from skyledger.operators.rolling import rolling_metrics
from skyledger.operators.series import training_series
from skyledger.operators.sketches import load_coverage, load_sketches
from skyledger.plans import load_summary, retrain, upsert
from skyledger.plans.forecast import MODELS, train_models
from skyledger.queries.forecast import retrain_changed_series
from skyledger.queries.upkeep import UPSERT_LOADS_SQL
from skyledger.schemas import OBSERVATION_LOADS, OBSERVATIONS
from skyledger.sources.inputs import read_inputs
from skyledger.streaming import history, state, summary
from tests.support import assert_tables_equal, day, connect_duckdb, collect_sorted_rows

METRIC_COLUMNS = ("city", "obs_date", "moving_avg_temp", "rolling_precipitation")


def make_load_row(load_id, city, day_number, temperature, rain=0.0):
    """Build a load row for one city and date, fetched on day ``load_id`` of June 2024."""
    fetched_at = datetime(2024, 6, load_id)
    return (
        load_id,
        city,
        day(day_number),
        temperature,
        temperature,
        rain,
        fetched_at,
        fetched_at,
    )


def test_stale_batch_does_not_overwrite_newer_records(warehouse, table):
    upsert.seed_days(
        warehouse, table([("A", day(n), 1, 1, 0) for n in (1, 40, 41)], OBSERVATIONS)
    )
    target = upsert.stored_days(warehouse)
    january_files = target.read(["2024-01"]).inputFiles()
    newer_df = table(
        [
            make_load_row(2, "A", 40, None),
            make_load_row(2, "A", 41, 1),
            make_load_row(2, "A", 42, 5),
        ],
        OBSERVATION_LOADS,
    )
    older_df = table(
        [make_load_row(1, "A", n, 9) for n in (40, 41, 42)], OBSERVATION_LOADS
    )

    reports = [
        upsert.merge_loads(warehouse, batch) for batch in (newer_df, older_df, newer_df)
    ]
    assert [(report.n_inserted, report.n_updated) for report in reports] == [
        (1, 1),
        (0, 0),
        (0, 0),
    ]
    assert collect_sorted_rows(target.read(), "obs_date", "temp_max") == [
        (day(1), 1),
        (day(40), None),
        (day(41), 1),
        (day(42), 5),
    ]
    assert target.read(["2024-01"]).inputFiles() == january_files


def test_incremental_metrics_match_full_rebuild(spark, warehouse, odd_dir):
    observations, loads = read_inputs(
        spark, odd_dir, "observations", "observation_loads"
    )
    upsert.seed_metrics(warehouse, observations)
    for predicate in ("fetched_at >= '2025-09-08'", "fetched_at < '2025-09-08'"):
        upsert.refresh_metrics(warehouse, loads.where(predicate))
    assert upsert.refresh_metrics(warehouse, loads).isEmpty()

    rebuilt_df = rolling_metrics(
        spark.createDataFrame(
            connect_duckdb(odd_dir).sql(UPSERT_LOADS_SQL).to_arrow_table()
        )
    )
    stored_df = upsert.stored_metrics(warehouse).read()
    assert_tables_equal(
        stored_df.select(*METRIC_COLUMNS).toArrow(),
        rebuilt_df.select(*METRIC_COLUMNS).toArrow(),
    )


def test_window_frames_span_empty_months(warehouse, table):
    upsert.seed_metrics(
        warehouse, table([("A", day(50 * n), 0, 0, 1) for n in range(16)], OBSERVATIONS)
    )
    updated_df = upsert.refresh_metrics(
        warehouse, table([make_load_row(1, "A", 400, 7, rain=2)], OBSERVATION_LOADS)
    )
    assert collect_sorted_rows(updated_df, *METRIC_COLUMNS) == [
        ("A", day(50 * n), 1, 8) for n in range(8, 15)
    ]


def spy_on(monkeypatch, module, func_name):
    """Patch a function and return a list that records the first argument of each call."""
    captured = []
    original = getattr(module, func_name)
    monkeypatch.setattr(
        module, func_name, lambda df, *args: captured.append(df) or original(df, *args)
    )
    return captured


def capture_written_rows(action, spark, folder):
    """Run ``action`` and return ``city`` and ``obs_date`` from the Parquet files it adds under ``folder``."""
    existing_files = set(folder.rglob("*.parquet"))
    action()
    return spark.read.schema("city STRING, obs_date DATE").parquet(
        *map(str, set(folder.rglob("*.parquet")) - existing_files)
    )


def test_single_day_revision_windows_thirteen_rows_and_rewrites_one_partition(
    spark, warehouse, table, tmp_path, monkeypatch
):
    rows = [
        (f"city {city_index}", day(n), 0, 0, 0)
        for city_index in range(20)
        for n in range(1, 150)
    ]
    upsert.seed_metrics(warehouse, table(rows, OBSERVATIONS))
    window_inputs = spy_on(monkeypatch, rolling, "rolling_metrics")
    revision = [make_load_row(1, "city 7", 40, 7)]
    written_df = capture_written_rows(
        lambda: upsert.refresh_metrics(warehouse, table(revision, OBSERVATION_LOADS)),
        spark,
        tmp_path,
    )
    assert collect_sorted_rows(window_inputs[0], "city", "obs_date") == [
        ("city 7", day(n)) for n in range(34, 47)
    ]
    target = upsert.stored_metrics(warehouse)
    assert len(target.partitions_of(written_df)) == 1 and target.read().count() == len(
        rows
    )
    updated_df = target.read().where("moving_avg_temp > 0")
    assert collect_sorted_rows(updated_df, *METRIC_COLUMNS) == [
        ("city 7", day(n), 1, 0) for n in range(40, 47)
    ]


@pytest.mark.parametrize("job", [summary.JOB, history.JOB], ids=lambda job: job.name)
def test_single_city_batch_does_not_shuffle_or_rewrite_full_month(
    spark, warehouse, table, tmp_path, monkeypatch, job
):
    month_rows = [
        make_load_row(1, f"city {city_index}", n, 0)
        for city_index in range(40)
        for n in range(1, 32)
    ]
    job.apply(warehouse, table(month_rows, OBSERVATION_LOADS), 0)
    shuffle_inputs = spy_on(monkeypatch, state, "latest_per_key")
    revision = [make_load_row(2, "city 7", 9, 1)]
    written_df = capture_written_rows(
        lambda: job.apply(warehouse, table(revision, OBSERVATION_LOADS), 1),
        spark,
        tmp_path,
    )
    assert collect_sorted_rows(shuffle_inputs[0], "city", "obs_date", "load_id") == [
        ("city 7", day(9), 1),
        ("city 7", day(9), 2),
    ]
    assert written_df.select("city").distinct().count() < 20


def test_only_changed_series_are_retrained(warehouse, table):
    series_lengths = {"same": 3, "revised": 3, "grown": 2, "shrunk": 3, "idle": 3}
    rows = [
        (city, day(n), n, n, None)
        for city, length in series_lengths.items()
        for n in range(1, length + 1)
    ]
    changes = {"same": 3, "revised": 4, "grown": 3, "shrunk": None, "new": None}
    loads = table(
        [
            make_load_row(1, city, 3, value, rain=None)
            for city, value in changes.items()
        ],
        OBSERVATION_LOADS,
    )

    # Use a different method per run to identify which run fitted each model.
    train_models(warehouse, table(rows, OBSERVATIONS), method="trend")
    result_df = retrain.retrain_changed(
        warehouse, table(rows, OBSERVATIONS), loads, method="reverting"
    )
    assert result_df.count() == 12
    assert dict(
        collect_sorted_rows(
            result_df.where("target_name = 'temp_max'"), "city", "outcome"
        )
    ) == {
        "same": "kept",
        "idle": "kept",
        "revised": "retrained",
        "grown": "created",
        "shrunk": "skipped",
        "new": "skipped",
    }
    methods = (
        warehouse.read(MODELS)
        .selectExpr("city", "get_json_object(model, '$.method') AS method")
        .dropna()
    )
    assert dict(collect_sorted_rows(methods)) == {
        "same": "trend",
        "idle": "trend",
        "revised": "reverting",
        "grown": "reverting",
    }


def test_incremental_retraining_matches_training_from_scratch(spark, odd_dir):
    merged_df = spark.createDataFrame(
        connect_duckdb(odd_dir).sql(UPSERT_LOADS_SQL).to_arrow_table()
    )
    expected_df = forecast_predict(forecast_fit(training_series(merged_df)), periods=1)
    retrained_df = retrain_changed_series(spark, odd_dir).where("outcome != 'skipped'")
    key_cols = ("city", "target_name")
    assert collect_sorted_rows(
        retrained_df, *key_cols, "next_forecast"
    ) == collect_sorted_rows(expected_df, *key_cols, "forecast")


def test_incremental_sketches_match_full_rebuild(warehouse, table):
    on_time_batch = [make_load_row(1, "", n, 0) for n in (1, 2, 2)]
    batch_with_late_rows = [
        make_load_row(2, "", 2, 0),
        make_load_row(2, "B", 2, 0),
        make_load_row(1, "C", 1, 0),
        make_load_row(1, "", 1, 0),
    ]
    for batch_id, rows in [
        (0, on_time_batch),
        (1, batch_with_late_rows),
        (1, batch_with_late_rows),
        (0, on_time_batch),
    ]:
        sketches = load_summary.store_load_sketches(
            warehouse, table(rows, OBSERVATION_LOADS), batch_id
        )
    coverage = collect_sorted_rows(load_coverage(sketches))
    assert coverage == collect_sorted_rows(
        load_coverage(
            load_sketches(
                table(on_time_batch + batch_with_late_rows, OBSERVATION_LOADS)
            )
        )
    )
    assert [row[1:] for row in coverage] == [(5, 2, 3, 3), (2, 2, 2, 4)]
