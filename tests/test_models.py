"""Tests for the rolling and summary models and the transform job that publishes and validates them."""

import random
import re

import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from skyledger.operators.rolling import rolling_metrics, weather_analytics
from skyledger.operators.summary import weather_summary
from skyledger.plans import transform
from skyledger.plans.raw import refresh_raw_table
from skyledger.queries.models import ROLLING_METRICS_VIEW_SQL
from skyledger.schemas import MINMAX_OBSERVATIONS, OBSERVATIONS
from skyledger.sources.inputs import read_input
from tests.odd_tables import write_tables
from tests.support import (
    assert_matches_sql,
    day,
    get_physical_plan,
    collect_sorted_rows,
)

# Day, maximum, minimum, mean and precipitation, then the expected moving average and rolling sum.
WORKED_EXAMPLE_ROWS = [
    (1, 15, 7, 10, 0, 10, 0),
    (2, 17, 9, 12, 1, 11, 1),
    (3, None, 8, None, None, 11, 1),
    (4, 19, 11, 14, 0, 12, 1),
    (5, 21, 13, 16, 2, 13, 3),
    (6, 23, 15, 18, 0, 14, 3),
    (7, 25, 17, 20, 0, 15, 3),
    (8, 27, 19, 22, 3, 17, 6),
    (12, 35, 27, 30, 4, 20, 9),
]


@pytest.fixture
def worked(table):
    rows = [("A", day(row[0]), *row[1:5]) for row in WORKED_EXAMPLE_ROWS] + [
        ("B", day(1), None, None, None, None)
    ]
    return table(rows, MINMAX_OBSERVATIONS)


@pytest.mark.parametrize(
    "model", [weather_analytics, lambda df: weather_analytics(df, 0), rolling_metrics]
)
def test_window_frames_are_row_based(worked, model):
    expected = [("A", day(row[0]), *row[5:]) for row in WORKED_EXAMPLE_ROWS] + [
        ("B", day(1), None, None)
    ]
    assert (
        collect_sorted_rows(
            model(worked),
            "city",
            "obs_date",
            "moving_avg_temp",
            "rolling_precipitation",
        )
        == expected
    )


@pytest.mark.parametrize("crowded_above", [0, 300])
def test_splitting_skewed_cities_preserves_results(spark, odd_dir, crowded_above):
    result_df = weather_analytics(
        read_input(spark, odd_dir, "observations"), crowded_above
    )
    assert_matches_sql(result_df, odd_dir, ROLLING_METRICS_VIEW_SQL)


def test_high_cardinality_day_is_split_across_window_partitions(spark, tmp_path):
    rng = random.Random(0)

    def generate_reading(stddev):
        return rng.choice(
            [
                None,
                *(
                    round(rng.gauss(0, stddev), digits) + 0.0
                    for digits in (0, 1, 1, 2, 6)
                ),
            ]
        )

    rows = [
        (
            "A",
            rng.choice([day(1), day(2), None]),
            None,
            generate_reading(0.5),
            generate_reading(3),
        )
        for _ in range(6000)
    ]
    data_dir = write_tables(tmp_path, {"observations": rows})
    result_df = weather_analytics(
        read_input(spark, data_dir, "observations"), crowded_above=0
    )
    assert not re.search(
        r"hashpartitioning\(city#\d+, obs_date#\d+, \d+\)", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, data_dir, ROLLING_METRICS_VIEW_SQL)


def test_heavily_duplicated_rows_are_preserved_across_multiple_partitions(spark):
    duplicates_df = spark.range(450_001).selectExpr(
        "'A' AS city",
        "DATE '2024-01-01' AS obs_date",
        "5D AS temp_mean",
        "1D AS precipitation",
    )
    result_df = weather_analytics(duplicates_df).withColumn(
        "task", spark_partition_id()
    )
    counts = collect_sorted_rows(
        result_df.groupBy("rolling_precipitation").agg(
            count("*"), count_distinct("task") > 1
        )
    )
    assert counts == [(n, 1, False) for n in range(1, 7)] + [(7, 449_995, True)]


def test_summary_averages_daily_midrange(worked):
    assert collect_sorted_rows(weather_summary(worked)) == [
        ("A", 9, 22.75, 14, 18.75, 10),
        ("B", 1, None, None, None, None),
    ]
    assert collect_sorted_rows(weather_summary(worked.drop("temp_min")))[0] == (
        "A",
        9,
        22.75,
        None,
        None,
        10,
    )


def test_views_reflect_refresh_and_quality_checks_detect_duplicate_keys(
    warehouse, table
):
    row = ("A", day(1), 3.0, 2.0, 1.0)
    refresh_raw_table(warehouse, table([row], OBSERVATIONS))
    assert transform.run_transform(warehouse).passed

    refresh_raw_table(warehouse, table([row, row], OBSERVATIONS))
    assert collect_sorted_rows(
        warehouse.table_scan(transform.ROLLING_VIEW), "rolling_precipitation"
    ) == [(1.0,), (2.0,)]
    assert collect_sorted_rows(
        warehouse.table_scan(transform.SUMMARY_VIEW), "total_records"
    ) == [(2,)]

    report = transform.run_transform(warehouse)
    assert not report.passed
    assert collect_sorted_rows(report.results.where("NOT passed")) == [
        ("rolling", "key_unique", 1, False)
    ]
    assert collect_sorted_rows(warehouse.read("weather_analytics_failing_keys")) == [
        ("A", day(1), 2)
    ]


def test_quality_checks_are_skipped_after_failed_build(warehouse):
    with pytest.raises(FileNotFoundError):
        transform.run_transform(warehouse)
    assert not warehouse.exists("weather_summary_failing_keys")
