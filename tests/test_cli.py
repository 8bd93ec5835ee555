"""End-to-end tests that run CLI jobs in sequence against a warehouse."""

import re

import pytest

from skyledger import cli
from skyledger.cli import main
from skyledger.plans import forecast, housekeeping, upsert
from skyledger.plans.fetch import run_fetch
from skyledger.plans.raw import RAW
from skyledger.plans.snapshot import stored_history
from skyledger.queries.ingest import DAILY_INGEST_REFRESH_SQL, RAW_TABLE_ROW_COUNT_SQL
from skyledger.queries.streams import STREAM_CITY_SUMMARY_SQL
from skyledger.schemas import OBSERVATIONS
from skyledger.sources.inputs import read_input
from skyledger.streaming.summary import live_summary
from tests.odd_tables import body, write_tables
from tests.support import assert_matches_sql, day, collect_sorted_rows, get_sample_dir


@pytest.fixture
def data_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture
def run(spark, warehouse, data_dir):
    global_args = [
        "--data",
        data_dir,
        "--warehouse",
        warehouse.root,
        "--namespace",
        warehouse.namespace,
    ]
    return lambda *args: main([*global_args, *map(str, args)], spark)


def test_batch_pipeline_runs_from_csv_to_forecasts(run, warehouse, data_dir, tmp_path):
    assert run("export-csv", tmp_path / "staged", "--as-of", "2025-09-17") == 0
    assert run("load-csv", tmp_path / "staged") == 0
    assert_matches_sql(warehouse.read(RAW), data_dir, DAILY_INGEST_REFRESH_SQL)

    run("snapshot")
    n_days = warehouse.read(RAW).select("city", "obs_date").distinct().count()
    assert stored_history(warehouse).read().count() == n_days
    run("forecast", "--method", "trend", "--targets", "temp_mean", "precipitation")
    assert "temp_mean_forecast" in warehouse.read(forecast.FINAL).columns
    run("predict", "--periods", 3, "--no-negative-rain")
    precipitation_df = warehouse.read(forecast.FORECASTS).where(
        "target_name = 'precipitation'"
    )
    assert tuple(
        precipitation_df.selectExpr("max(step_no)", "min(lower_bound)").first()
    ) == (3, 0)


def test_failing_data_tests_set_exit_code_and_maintenance_commands_succeed(
    run, warehouse
):
    run("load-tables", "--with-minimums")
    assert run("transform") == 1
    for command in (
        "clean",
        "retain --as-of 2025-08-31",
        "archive --months 2025-08",
        "merge-loads",
        "superseded",
    ):
        assert run(*command.split()) == 0
    assert housekeeping.monthly_archive(warehouse).partitions() == ["2025-08"]
    assert (
        upsert.stored_days(warehouse).read().count()
        == upsert.stored_metrics(warehouse).read().count()
    )


def test_worksheet_writes_both_reports_for_selected_cities(
    spark, run, warehouse, table, tmp_path
):
    rows = [(city, day(n), 5, 4, 0) for city in "ABC" for n in (1, 2, 3)]
    warehouse.materialize_table(RAW, table(rows, OBSERVATIONS))
    run(
        "worksheet",
        "--cities",
        "A",
        "C",
        "--periods",
        1,
        "--output",
        tmp_path / "reports",
    )
    stacked_df, collapsed_df = (
        spark.read.parquet(str(tmp_path / "reports" / name))
        for name in ("stacked", "collapsed")
    )
    assert collect_sorted_rows(stacked_df, "city") == [("A",)] * 5 + [("C",)] * 5
    assert collect_sorted_rows(collapsed_df, "city") == [("A",)] * 4 + [("C",)] * 4


def test_stream_and_query_commands_match_sql(spark, run, warehouse, data_dir, tmp_path):
    read_input(spark, data_dir, "observation_loads").write.parquet(
        str(tmp_path / "landing")
    )
    run("stream", "summary", tmp_path / "landing")
    assert_matches_sql(live_summary(warehouse), data_dir, STREAM_CITY_SUMMARY_SQL)
    run("query", "raw_table_row_count", "--output", tmp_path / "count")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "count")), data_dir, RAW_TABLE_ROW_COUNT_SQL
    )


def test_missing_dates_are_backfilled(spark, warehouse, tmp_path, monkeypatch):
    rows = {
        "locations": [("A", 1, 2)],
        "observations": [("A", day(n), 5, 4, 0) for n in (1, 2, 4)],
    }
    global_args = [
        "--data",
        write_tables(tmp_path, rows),
        "--warehouse",
        warehouse.root,
        "--namespace",
        warehouse.namespace,
    ]
    responses = {
        ("2024-01-03", "2024-01-03"): (200, body(["2024-01-03"], [9], [8], [7]))
    }

    def transport(request, attempt):
        return responses[request["start_date"], request["end_date"]]

    monkeypatch.setattr(
        cli,
        "run_fetch",
        lambda store, requests_df, *_: run_fetch(store, requests_df, transport),
    )
    fetch_command = (
        "fetch --url https://archive.invalid --as-of 2024-01-04 --days 3 --only-holes"
    )
    for command in (
        "load-tables",
        fetch_command,
        "merge-loads --from-answers --since 2024-01-01",
    ):
        main([*global_args, *command.split()], spark)
    merged_df = upsert.stored_days(warehouse).read()
    assert collect_sorted_rows(merged_df, "obs_date", "temp_max") == [
        (day(1), 5),
        (day(2), 5),
        (day(3), 9),
        (day(4), 5),
    ]


def test_sql_command_resolves_tables_and_views_not_registered_in_catalog(
    spark, warehouse, table, capsys
):
    warehouse.materialize_table(
        RAW, table([("Anytown", day(n), 5, 4, 3.25) for n in (0, 1)], OBSERVATIONS)
    )
    housekeeping.archive_months(warehouse, warehouse.read(RAW))
    namespace = f"{warehouse.namespace}_again"
    latest_month_sql = f"SELECT max(obs_month) FROM {namespace}.{housekeeping.MANIFEST} NATURAL JOIN {namespace}.monthly_archive"
    statement = f"SELECT city, ({latest_month_sql}) FROM {namespace}.weather_summary"
    main(
        ["--warehouse", warehouse.root, "--namespace", namespace, "sql", statement],
        spark,
    )
    assert re.search(r"Anytown\| *2024-01", capsys.readouterr().out)


def test_every_listed_query_has_description(capsys):
    main(["queries"])
    assert all(
        re.fullmatch(r"\w+: [A-Z].{20,}\.", line)
        for line in capsys.readouterr().out.splitlines()
    )


def test_error_message_names_missing_option(spark):
    with pytest.raises(SystemExit, match="snapshot needs --warehouse"):
        main(["snapshot"], spark)
