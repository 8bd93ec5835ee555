"""Tests that maintenance jobs preserve all rows and sketches stay within their error bounds."""

from datetime import date

import pytest

from skyledger.plans import housekeeping
from skyledger.plans.raw import RAW
from skyledger.queries.climate import approx_monthly_quantiles
from skyledger.queries.common import DAYS_CTE, RAW_CTE, create_scratch_warehouse
from skyledger.queries.upkeep import approx_load_coverage
from skyledger.schemas import OBSERVATIONS
from skyledger.sources.inputs import read_input
from tests.odd_tables import write_tables
from tests.support import (
    assert_matches_sql,
    day,
    connect_duckdb,
    collect_sorted_rows,
    get_sample_dir,
)

ALL_ROWS_SQL = f"WITH {RAW_CTE} FROM raw"


def test_retention_preserves_rows_across_crash_rerun_and_later_cutoff(
    spark, odd_dir, monkeypatch
):
    warehouse = create_scratch_warehouse(spark, odd_dir, RAW)
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(warehouse, "full_refresh", lambda name, batch: 1 / 0)
        housekeeping.apply_retention(warehouse, date(2025, 8, 31))
    moved_counts = [
        housekeeping.apply_retention(warehouse, date(2025, 8, 31), days)
        for days in (90, 90, 30)
    ]
    assert moved_counts[0] > 0 == moved_counts[1] < moved_counts[2]
    expired_df = housekeeping.expired_rows(warehouse).read().drop("raw_version")
    assert_matches_sql(warehouse.read(RAW).union(expired_df), odd_dir, ALL_ROWS_SQL)


def test_union_of_clean_and_quarantined_rows_matches_input(spark, warehouse, odd_dir):
    counts = housekeeping.quarantine_rows(
        warehouse, read_input(spark, odd_dir, "observations")
    )
    quarantined_df = warehouse.read(housekeeping.QUARANTINED)
    assert_matches_sql(
        warehouse.read(housekeeping.CLEAN).union(quarantined_df.drop("reasons")),
        odd_dir,
        ALL_ROWS_SQL,
    )
    reasons = [
        reason for row in quarantined_df.collect() for reason in row.reasons.split(",")
    ]
    assert counts == {rule: reasons.count(rule) for rule in set(reasons)}


def test_deduplication_quarantines_rows_with_null_keys(warehouse, table):
    rows = [
        ("", day(1), 1, 1, 1),
        ("", day(1), 2, 0, 1),
        (None, day(1), 1, 1, 1),
        ("A", None, 1, 1, 1),
    ]
    row_counts = housekeeping.deduplicate_observations(
        warehouse, table(rows, OBSERVATIONS)
    )
    assert row_counts == {housekeeping.DEDUPLICATED: 1, housekeeping.UNKEYED: 2}


def test_overwriting_one_month_leaves_other_partitions_untouched(warehouse, table):
    archive = housekeeping.monthly_archive(warehouse)
    rows = [("A", d, 1, 1, 1) for d in (day(1), day(32), day(33), None)]
    housekeeping.archive_months(warehouse, table(rows, OBSERVATIONS))
    other_partition_files = archive.read(["2024-01", "undated"]).inputFiles()

    manifest = housekeeping.archive_months(
        warehouse, table([("B", day(40), 2, 2, 2)], OBSERVATIONS), ["2024-02"]
    )
    assert collect_sorted_rows(manifest) == [
        ("2024-01", 1, 1, day(1), day(1)),
        ("2024-02", 1, 1, day(40), day(40)),
        ("undated", 1, 1, None, None),
    ]
    assert archive.read(["2024-01", "undated"]).inputFiles() == other_partition_files
    assert all(
        "obs_month=2024-02" in file for file in archive.read(["2024-02"]).inputFiles()
    )


def test_archiving_after_retention_does_not_lose_rows(warehouse, table):
    rows = [("A", day(n), 1, 1, 1) for n in (1, 20, 40, 41)]
    housekeeping.archive_months(warehouse, table(rows[:3], OBSERVATIONS))
    warehouse.materialize_table(RAW, table(rows, OBSERVATIONS))
    housekeeping.apply_retention(warehouse, day(41), days=30)
    with pytest.raises(ValueError, match="lose rows of 2024-01;"):
        housekeeping.archive_months(warehouse, warehouse.read(RAW))
    assert collect_sorted_rows(housekeeping.monthly_archive(warehouse).read()) == rows


def test_approx_quantile_rank_error_is_within_one_percent(spark):
    data_dir = get_sample_dir("sf0.01")
    group_checks = connect_duckdb(
        data_dir, found=approx_monthly_quantiles(spark, data_dir)
    ).sql(
        f"""
        WITH {DAYS_CTE},
        long AS (
            SELECT measure_name, unnest([strftime(obs_date, '%Y-%m'), 'all']) AS obs_month, v
            FROM days UNPIVOT (v FOR measure_name IN (temp_max, temp_mean, precipitation))
        ),
        estimates AS (SELECT *, unnest([0.05, 0.5, 0.95]) AS q, unnest([p05, p50, p95]) AS estimate FROM found)
        SELECT count(v) = n_values AND avg((v < estimate)::INT) <= q + 0.01 AND avg((v <= estimate)::INT) >= q - 0.01
        FROM long FULL JOIN estimates USING (measure_name, obs_month) GROUP BY measure_name, obs_month, n_values, q
    """
    )
    assert set(group_checks.fetchall()) == {(True,)}


def test_all_null_measure_has_no_quantiles(spark, tmp_path):
    rows = [("A", day(1), 5, None, None), ("A", day(40), None, None, None)]
    data_dir = write_tables(tmp_path, {"observations": rows})
    expected = [("temp_max", month, 1, 5, 5, 5) for month in ("2024-01", "all")]
    assert collect_sorted_rows(approx_monthly_quantiles(spark, data_dir)) == expected


def test_approx_distinct_counts_are_within_five_percent(spark):
    data_dir = get_sample_dir("sf0.01")
    daily_checks = connect_duckdb(
        data_dir, found=approx_load_coverage(spark, data_dir)
    ).sql(
        """
        WITH loads AS (SELECT *, fetched_at::DATE AS fetch_date FROM observation_loads),
        exact AS (
            SELECT fetch_date, count(*) AS n, count(DISTINCT city) AS cities, count(DISTINCT (city, obs_date)) AS days,
                   (SELECT count(DISTINCT (city, obs_date)) FROM loads WHERE fetch_date <= l.fetch_date) AS so_far
            FROM loads l GROUP BY fetch_date
        )
        SELECT n = n_rows AND abs(approx_cities / cities - 1) <= 0.05 AND abs(approx_city_days / days - 1) <= 0.05
               AND abs(approx_city_days_so_far / so_far - 1) <= 0.05
        FROM exact FULL JOIN found USING (fetch_date)
    """
    )
    assert set(daily_checks.fetchall()) == {(True,)}
