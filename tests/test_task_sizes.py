"""Tests that task counts scale with row counts and shuffles move only the required data, without changing results."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from skyledger.cli import get_builtin_queries
from skyledger.operators import loads, rolling, sizing, suspects, timeline
from skyledger.operators.observations import city_days, days_by_city
from skyledger.plans import backfill, forecast, retrain, snapshot, upsert, worksheet
from skyledger.plans.raw import refresh_raw_table
from skyledger.schemas import (
    ARCHIVE_RESPONSES,
    LOCATIONS,
    OBSERVATION_LOADS,
    OBSERVATIONS,
)
from skyledger.session import settings_applied
from skyledger.sources.inputs import read_input
from skyledger.sources.tables import PartitionedTable
from skyledger.sources.warehouse import Warehouse
from tests.odd_tables import body, write_tables
from tests.support import (
    assert_tables_equal,
    day,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def readings(table):
    """Return synthetic observations for six cities and locations for five. The first city has five readings per day."""
    rows = [
        (f"city {c}", day(n), 20 + n * c % 7, 10 + n % 3, n * c % 4)
        for c in range(6)
        for n in range(20)
    ]
    rows += [
        ("city 0", day(n), 15 + copy, None, -0.0)
        for n in range(20)
        for copy in range(4)
    ]
    return table(rows, OBSERVATIONS), table(
        [(f"city {c}", c * 2, 1) for c in range(5)], LOCATIONS
    )


def test_suspect_scoring_uses_single_exchange(readings):
    assert (
        get_physical_plan(suspects.score_suspect_readings(*readings)).count("Exchange")
        == 1
    )


def test_suspect_scores_are_unchanged_by_cell_splitting_and_skew_handling(
    readings, monkeypatch
):
    expected = suspects.score_suspect_readings(*readings).toArrow()
    monkeypatch.setattr(suspects, "_GROUP_ROWS", 5)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    assert len(sizing.city_layout(readings[0]).crowded_hashes) == 1
    assert_tables_equal(suspects.score_suspect_readings(*readings).toArrow(), expected)


@pytest.fixture(scope="module")
def even_dir(tmp_path_factory):
    """Write synthetic tables with 1,600 observations: 200 cities with eight days each."""
    observations = [
        (f"city {c}", date(2025, 8, 21) - timedelta(n), n, n, n)
        for c in range(200)
        for n in range(8)
    ]
    loaded_at = datetime(2025, 9, 1)
    tables = {
        "observations": observations,
        "locations": [("city 0", 1, 1)],
        "observation_history": [(*row, loaded_at, None) for row in observations],
        "observation_loads": [(1, *observations[0], loaded_at, loaded_at)],
    }
    return write_tables(tmp_path_factory.mktemp("even"), tables)


ROW_SIZED_QUERIES = [
    "day_of_year_normals",
    "calendar_rolling_metrics",
    "dry_and_wet_spells",
    "backtest_and_select_method",
    "dashboard_city_cards",
    "forecast_final_table",
    "predict_from_stored_models",
    "train_series_models",
    "trend_forecast_intervals",
    "forecast_holdout_evaluation",
    "snapshot_integrity_audit",
    "retrain_changed_series",
    "snapshot_repair_history",
    "merge_stored_forecasts",
    "incremental_rolling_refresh",
    "temperature_anomalies",
    "year_over_year_change",
]


@pytest.mark.parametrize("name", ROW_SIZED_QUERIES)
def test_task_count_scales_with_row_count(spark, even_dir, monkeypatch, name):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(sizing, "_CROWDED_SHARE", 1)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", name)
    try:
        get_builtin_queries()[name](spark, even_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(name))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= 16


def test_worksheet_colocates_actuals_by_city(spark, warehouse, readings):
    refresh_raw_table(warehouse, readings[0])
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        worksheet.run_worksheet(warehouse, readings[1])
    city_files_df = (
        warehouse.read(worksheet.ACTUALS).select("city", input_file_name()).distinct()
    )
    assert collect_sorted_rows(city_files_df, "city") == [
        (f"city {c}",) for c in range(5)
    ]


def test_snapshot_merges_only_changed_days(warehouse, table, monkeypatch):
    merge_inputs = []
    original_merge = snapshot.weather_snapshot
    monkeypatch.setattr(
        snapshot,
        "weather_snapshot",
        lambda *args: merge_inputs.append(args[1]) or original_merge(*args),
    )
    for run in (1, 2):
        rows = [("A", day(n), 9, run if n == 5 else 0, 0) for n in range(1, 11)]
        refresh_raw_table(warehouse, table(rows, OBSERVATIONS))
        report = snapshot.run_snapshot(warehouse, datetime(2024, 2, run))
    assert report == snapshot.SnapshotReport(1, 1, 0, 0)
    assert collect_sorted_rows(merge_inputs[1], "obs_date", "temp_mean") == [
        (day(5), 2)
    ]


SKEW_SPLIT_QUERIES = [
    "snapshot_integrity_audit",
    "snapshot_repair_history",
    "merge_stored_forecasts",
]


@pytest.mark.parametrize("name", SKEW_SPLIT_QUERIES)
def test_skew_handling_preserves_results(spark, odd_dir, monkeypatch, name):
    query = get_builtin_queries()[name]
    expected = query(spark, odd_dir).toArrow()
    monkeypatch.setattr(sizing, "_CROWDED_SHARE", 100 / sizing.ROWS_PER_TASK)
    assert_tables_equal(query(spark, odd_dir).toArrow(), expected)


def test_backfill_rewrites_complete_days_without_shuffle(
    spark, warehouse, table, monkeypatch
):
    backfill.seed_backfill(
        warehouse,
        table([("A", day(1), 1, 1, 1), ("A", day(2), 1, None, 1)], OBSERVATIONS),
    )
    shuffled_dfs = []
    original_replace = PartitionedTable.replace
    monkeypatch.setattr(
        PartitionedTable,
        "replace",
        lambda *args, **kwargs: shuffled_dfs.append(args[1])
        or original_replace(*args, **kwargs),
    )
    payload = body([str(day(n)) for n in (1, 2, 3)], [7] * 3, [7] * 3, [7] * 3)
    responses_df = table(
        [(4, "A", day(1), day(3), datetime(2024, 2, 1), 200, payload)],
        ARCHIVE_RESPONSES,
    )
    assert backfill.run_backfill(
        warehouse, responses_df, day(3)
    ) == backfill.BackfillReport(1, 4, 0)
    assert collect_sorted_rows(shuffled_dfs[0], "obs_date") == [(day(2),), (day(3),)]
    stored_rows = collect_sorted_rows(
        backfill.backfilled_days(warehouse).read(),
        "temp_max",
        "temp_mean",
        "temp_mean_response_id",
    )
    assert stored_rows == [(1, 1, None), (1, 7, 4), (7, 7, 4)]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "40"


@pytest.fixture(scope="module")
def revised_dir(tmp_path_factory):
    """Write synthetic tables for 200 cities over eight days, with two forecasts and two revisions per city and day."""
    keys = [(f"city {c}", day(n)) for c in range(200) for n in range(1, 9)]
    revisions = [(key, run, datetime(2024, 2, run)) for key in keys for run in (1, 2)]
    tables = {
        "observations": [(*key, 0, 0, 0) for key in keys],
        "observation_loads": [
            (n, *key, run, run, 0, loaded_at, loaded_at)
            for n, (key, run, loaded_at) in enumerate(revisions)
        ],
        "issued_forecasts": [
            (city, "temp_max", day(run - 2), ts, run, 0, 9)
            for (city, ts), run, _ in revisions
        ],
    }
    return write_tables(tmp_path_factory.mktemp("revised"), tables)


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Target 200 rows per task and disable automatic broadcast joins so small tables are planned like large ones."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 200)
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def assert_balanced_partitions(df, expected_count):
    """Assert that ``df`` has ``expected_count`` rows and no partition exceeds twice ``ROWS_PER_TASK``."""
    partition_sizes = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == expected_count
    assert max(partition_sizes.values()) <= 2 * sizing.ROWS_PER_TASK


def test_latest_forecasts_have_balanced_partitions(spark, revised_dir, small_tasks):
    latest_df = timeline.get_latest_forecasts(
        read_input(spark, revised_dir, "issued_forecasts")
    )
    assert_balanced_partitions(latest_df, 1600)
    assert set(collect_sorted_rows(latest_df, "issued_on", "forecast")) == {(day(0), 2)}


def record_calls(monkeypatch, target, name):
    """Spy on ``target.name`` and return a list that collects each call's positional arguments."""
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target,
        name,
        lambda *args, **kwargs: calls.append(args) or original(*args, **kwargs),
    )
    return calls


@pytest.mark.parametrize("crowded_share", [1, 0.01])
def test_latest_readings_are_sorted_only_after_repartitioning(
    spark, revised_dir, small_tasks, monkeypatch, crowded_share
):
    monkeypatch.setattr(sizing, "_CROWDED_SHARE", crowded_share)
    latest_df = loads.get_latest_readings(
        read_input(spark, revised_dir, "observation_loads")
    )
    assert "Sort" not in get_physical_plan(latest_df).rsplit("Exchange", 1)[1]
    assert collect_sorted_rows(latest_df, "temp_max") == [(2,)] * 1600


def test_change_detection_and_retraining_use_balanced_partitions(
    spark, revised_dir, small_tasks, monkeypatch
):
    materialize_calls, fit_calls = (
        record_calls(monkeypatch, retrain, name)
        for name in ("materialize", "forecast_fit")
    )
    outcomes_df = get_builtin_queries()["retrain_changed_series"](spark, revised_dir)
    assert_balanced_partitions(materialize_calls[0][0], 1600)
    assert_balanced_partitions(fit_calls[0][0], 1600)
    expected = [("precipitation", "kept", 0)] * 200 + [
        ("temp_max", "retrained", 2)
    ] * 200
    assert (
        collect_sorted_rows(outcomes_df, "target_name", "outcome", "next_forecast")
        == expected
    )


def test_merge_does_not_recompute_latest_forecasts(spark, revised_dir, monkeypatch):
    merge_calls = record_calls(monkeypatch, timeline, "merge_with_actuals")
    merged_df = get_builtin_queries()["merge_stored_forecasts"](spark, revised_dir)
    assert "Exchange" not in get_physical_plan(merge_calls[0][1])
    assert (
        collect_sorted_rows(merged_df, "temp_max", "temp_max_forecast")
        == [(0, 2)] * 1600
    )


def test_upsert_uses_balanced_partitions(spark, revised_dir, small_tasks):
    existing_df = loads.with_null_fetch_metadata(
        read_input(spark, revised_dir, "observations")
    )
    merged_df = loads.upsert_readings(
        existing_df,
        loads.get_latest_readings(read_input(spark, revised_dir, "observation_loads")),
    )
    assert_balanced_partitions(merged_df, 1600)
    assert set(collect_sorted_rows(merged_df, "temp_max", "outcome")) == {
        (2, "updated")
    }


def test_metrics_refresh_sizes_partitions_by_row_count(
    spark, revised_dir, small_tasks, monkeypatch
):
    materialize_calls = record_calls(monkeypatch, upsert, "materialize")
    replace_calls = record_calls(monkeypatch, PartitionedTable, "replace")
    updated_df = get_builtin_queries()["incremental_rolling_refresh"](
        spark, revised_dir
    )
    assert_balanced_partitions(materialize_calls[0][0], 1600)
    assert "ENSURE_REQUIREMENTS" not in get_physical_plan(replace_calls[-1][1])
    assert collect_sorted_rows(updated_df, "moving_avg_temp") == [(2,)] * 1600


def test_window_frame_spans_long_gap_when_lookup_is_too_large_to_broadcast(
    warehouse, table, monkeypatch
):
    monkeypatch.setattr(upsert, "fits_broadcast", lambda lookup: False)
    rows = [("gap", day(n), 0, 7, 1) for n in range(1, 10)]
    rows += [(f"city {c}", day(n), 0, 0, 0) for c in range(20) for n in range(1, 110)]
    upsert.seed_metrics(warehouse, table(rows, OBSERVATIONS))
    rolling_calls = record_calls(monkeypatch, rolling, "rolling_metrics")
    loaded_at = datetime(2024, 5, 1)
    batch = [
        (n, city, day(110), 0, 14, 1, loaded_at, loaded_at)
        for n, city in enumerate(["gap", "city 0"])
    ]
    updated_df = upsert.refresh_metrics(warehouse, table(batch, OBSERVATION_LOADS))
    assert rolling_calls[0][0].count() == 14
    assert collect_sorted_rows(
        updated_df, "city", "moving_avg_temp", "rolling_precipitation"
    ) == [("city 0", 2, 1), ("gap", 8, 7)]


def assert_buffers_only_in_row_sized_tasks(df):
    """Assert that no shuffle is sized by bytes and no scan stage aggregates or sorts."""
    plan = get_physical_plan(df)
    assert "ENSURE_REQUIREMENTS" not in plan and "REPARTITION_BY_COL" not in plan
    for plan_above_scan in plan.split("FileScan")[:-1]:
        scan_stage = plan_above_scan.rsplit("Exchange", 1)[-1]
        assert "Aggregate" not in scan_stage and "Sort" not in scan_stage


def test_calendar_windows_buffer_only_in_row_sized_tasks(spark, even_dir, small_tasks):
    metrics_df = get_builtin_queries()["calendar_rolling_metrics"](spark, even_dir)
    assert_buffers_only_in_row_sized_tasks(metrics_df)
    assert_balanced_partitions(metrics_df, 1600)
    assert (
        collect_sorted_rows(
            metrics_df.where("obs_date = '2025-08-21'").drop("city", "obs_date")
        )
        == [(7, 3, 3.5, 21, 28)] * 200
    )


def test_only_skewed_cities_are_preaggregated_before_shuffle(readings, monkeypatch):
    monkeypatch.setattr(sizing, "_CROWDED_SHARE", 0.5)
    observations_df = readings[0]
    skewed_df = observations_df.where(
        sizing.even_layout(observations_df).is_crowded_sql
    )
    assert collect_sorted_rows(skewed_df, "city") == [("city 0",)] * 100
    daily_df = days_by_city(observations_df)
    assert "partial_max" in get_physical_plan(daily_df).rsplit("Exchange", 1)[1]
    assert collect_sorted_rows(daily_df) == collect_sorted_rows(
        city_days(observations_df)
    )


def test_series_view_remains_correct_when_skewed_keys_change(
    warehouse, table, readings
):
    refresh_raw_table(warehouse, readings[0])
    forecast.publish_series_view(warehouse, ["temp_max"])
    rows = [("city 0", day(1), 5, 0, 0), *(("new", day(2), n, 0, 0) for n in range(50))]
    refresh_raw_table(warehouse, table(rows, OBSERVATIONS))
    series_df = warehouse.table_scan(forecast.SERIES_VIEW)
    assert collect_sorted_rows(series_df, "city", "ds", "y") == [
        ("city 0", day(1), 5),
        ("new", day(2), 49),
    ]


@pytest.fixture(scope="module")
def warming_dir(tmp_path_factory):
    """Write five weeks of synthetic data for 100 cities, with no rain and temperatures rising a degree a day to 34."""
    start_date = date(2025, 7, 25)
    rows = [
        (f"city {c}", start_date + timedelta(n), n, n, 0)
        for c in range(100)
        for n in range(35)
    ]
    return write_tables(tmp_path_factory.mktemp("warming"), {"observations": rows})


@pytest.fixture
def on_warming_cities(spark, warming_dir, small_tasks, monkeypatch):
    """Return a function that runs a named query on ``warming_dir`` with small tasks and no city treated as skewed."""
    monkeypatch.setattr(sizing, "_CROWDED_SHARE", 1)
    return lambda name: get_builtin_queries()[name](spark, warming_dir)


def test_backtest_buffers_only_in_row_sized_tasks(on_warming_cities):
    scores_df = on_warming_cities("backtest_and_select_method")
    assert_buffers_only_in_row_sized_tasks(scores_df)
    expected = [("precipitation", "last", 18)] * 100 + [("temp_max", "trend", 18)] * 100
    assert (
        collect_sorted_rows(
            scores_df.where("chosen"), "target_name", "method_name", "n_scored"
        )
        == expected
    )


@pytest.fixture
def stored_tables(monkeypatch):
    """Return a getter for the DataFrames that warehouses have materialized so far, keyed by table name."""
    calls = record_calls(monkeypatch, Warehouse, "materialize_table")
    return lambda: {name: df for _, name, df, *_ in calls}


def test_forecast_job_buffers_only_in_row_sized_tasks(on_warming_cities, stored_tables):
    final_df = on_warming_cities("forecast_final_table")
    for name in (forecast.MODELS, forecast.FORECASTS, forecast.FINAL):
        assert_buffers_only_in_row_sized_tasks(stored_tables()[name])
    assert (
        collect_sorted_rows(final_df, "precipitation", "precipitation_forecast")
        == [(0, None)] * 3500 + [(None, 0)] * 700
    )


def test_prediction_buffers_only_in_row_sized_tasks(on_warming_cities, stored_tables):
    forecasts_df = on_warming_cities("predict_from_stored_models")
    for name in (forecast.MODELS, forecast.FORECASTS):
        assert_buffers_only_in_row_sized_tasks(stored_tables()[name])
    precipitation_df = forecasts_df.where("target_name = 'precipitation'")
    assert collect_sorted_rows(precipitation_df, "step_no", "forecast") == [
        (step, 0) for step in range(1, 8) for _ in range(100)
    ]


def test_training_buffers_only_in_row_sized_tasks(on_warming_cities, stored_tables):
    registry_df = on_warming_cities("train_series_models")
    assert_buffers_only_in_row_sized_tasks(stored_tables()[forecast.MODELS])
    assert (
        collect_sorted_rows(registry_df, "status", "n_values", "last_date")
        == [("ok", 35, date(2025, 8, 28))] * 200
    )


def test_trend_forecast_buffers_only_in_row_sized_tasks(on_warming_cities):
    forecasts_df = on_warming_cities("trend_forecast_intervals")
    assert_buffers_only_in_row_sized_tasks(forecasts_df)
    max_temps = [
        value
        for (value,) in collect_sorted_rows(
            forecasts_df.where("target_name = 'temp_max'"), "forecast"
        )
    ]
    assert max_temps == pytest.approx(
        [value for value in range(35, 42) for _ in range(100)]
    )


def test_holdout_evaluation_trains_and_joins_in_row_sized_tasks(
    on_warming_cities, stored_tables
):
    on_warming_cities("forecast_holdout_evaluation")
    holdout_df = stored_tables()[forecast.HOLDOUT]
    assert_buffers_only_in_row_sized_tasks(holdout_df)
    assert_balanced_partitions(holdout_df, 1400)
    max_temps = collect_sorted_rows(
        holdout_df.where("target_name = 'temp_max'"), "actual", "baseline"
    )
    assert max_temps == [(value, 13.5) for value in range(28, 35) for _ in range(100)]


@pytest.mark.parametrize("measure", [sizing.city_layout, sizing.even_layout])
@pytest.mark.parametrize(
    ("task_rows", "chosen", "split"),
    [(8, None, None), (7, None, "16m"), (7, "64m", "64m")],
)
def test_default_split_size_is_reduced_only_for_high_task_counts(
    spark, even_dir, monkeypatch, measure, task_rows, chosen, split
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", task_rows)
    setting = "spark.sql.files.maxPartitionBytes"
    if chosen:
        spark.conf.set(setting, chosen)
    try:
        measure(read_input(spark, even_dir, "observations"))
        assert spark.conf.get(setting, None) == split
    finally:
        spark.conf.unset(setting)


@pytest.fixture(autouse=True)
def default_number_of_splits(spark):
    """Unset the minimum split count after each test, since sizing a large table leaves it set on the session."""
    yield
    spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.fixture
def in_large_splits(spark, warming_dir, small_tasks, tmp_path, monkeypatch):
    """Copy ``warming_dir`` into 70 files that the session would read as one split feeding a buffered shuffle."""
    monkeypatch.setattr(sizing, "_CROWDED_SHARE", 1)
    monkeypatch.setattr(sizing, "_MAX_STREAMED_TASKS", 10)
    observations_df = read_input(spark, warming_dir, "observations")
    observations_df.write.option("maxRecordsPerFile", 50).parquet(
        str(tmp_path / "observations.parquet")
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.leafNodeDefaultParallelism": "1",
    }
    with settings_applied(spark, settings):
        yield str(tmp_path)


def assert_scanned_in_bounded_tasks(spark, data_dir):
    """Assert that all observations are read and no input partition exceeds four times ``ROWS_PER_TASK``."""
    partition_sizes = Counter(
        read_input(spark, data_dir, "observations")
        .select(spark_partition_id())
        .collect()
    )
    assert partition_sizes.total() == 3500
    assert max(partition_sizes.values()) <= 4 * sizing.ROWS_PER_TASK


def test_backtest_bounds_rows_per_scan_task_with_large_splits(spark, in_large_splits):
    scores_df = get_builtin_queries()["backtest_and_select_method"](
        spark, in_large_splits
    )
    assert_scanned_in_bounded_tasks(spark, in_large_splits)
    expected = [("precipitation", "last", 18)] * 100 + [("temp_max", "trend", 18)] * 100
    assert (
        collect_sorted_rows(
            scores_df.where("chosen"), "target_name", "method_name", "n_scored"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("task_rows", "setting", "chosen", "splits"),
    [
        (8, "spark.sql.leafNodeDefaultParallelism", "2", None),
        (7, "spark.sql.leafNodeDefaultParallelism", "2", "58"),
        (7, "spark.sql.leafNodeDefaultParallelism", "90", None),
        (4, "spark.sql.files.minPartitionNum", "58", "100"),
        (7, "spark.sql.files.minPartitionNum", "90", "90"),
    ],
)
def test_split_count_scales_with_row_count_and_never_decreases(
    spark, even_dir, monkeypatch, task_rows, setting, chosen, splits
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", task_rows)
    with settings_applied(spark, {setting: chosen}):
        sizing.even_layout(read_input(spark, even_dir, "observations"))
        assert spark.conf.get("spark.sql.files.minPartitionNum", None) == splits


def test_final_merge_bounds_rows_per_scan_task_with_large_splits(
    spark, in_large_splits, monkeypatch
):
    # Training needs 18 tasks and the merge needs 25, so only the merge exceeds the limit and buffers its rows.
    monkeypatch.setattr(sizing, "_MAX_STREAMED_TASKS", 20)
    final_df = get_builtin_queries()["forecast_final_table"](spark, in_large_splits)
    assert_scanned_in_bounded_tasks(spark, in_large_splits)
    assert (
        collect_sorted_rows(final_df, "precipitation", "precipitation_forecast")
        == [(0, None)] * 3500 + [(None, 0)] * 700
    )


def test_prediction_bounds_rows_per_scan_task_with_large_splits(spark, in_large_splits):
    forecasts_df = get_builtin_queries()["predict_from_stored_models"](
        spark, in_large_splits
    )
    assert_scanned_in_bounded_tasks(spark, in_large_splits)
    precipitation_df = forecasts_df.where("target_name = 'precipitation'")
    assert collect_sorted_rows(precipitation_df, "step_no", "forecast") == [
        (step, 0) for step in range(1, 8) for _ in range(100)
    ]


def test_training_bounds_rows_per_scan_task_with_large_splits(spark, in_large_splits):
    registry_df = get_builtin_queries()["train_series_models"](spark, in_large_splits)
    assert_scanned_in_bounded_tasks(spark, in_large_splits)
    assert (
        collect_sorted_rows(registry_df, "status", "n_values", "last_date")
        == [("ok", 35, date(2025, 8, 28))] * 200
    )
