"""Tests for cross-city models using holdout accuracy, brute-force comparisons and injected anomalies."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, pmod, when, xxhash64

from skyledger.operators.clusters import FEATURES, weather_types
from skyledger.operators.similarity import find_similar_cities
from skyledger.operators.suspects import score_suspect_readings
from skyledger.plans import learning
from skyledger.queries import learning as queries
from skyledger.queries.common import DAYS_CTE
from skyledger.schemas import LOCATIONS, MINMAX_OBSERVATIONS, OBSERVATIONS
from skyledger.session import settings_applied
from skyledger.sources.inputs import read_inputs
from tests.support import (
    assert_matches_sql,
    day,
    connect_duckdb,
    collect_sorted_rows,
    get_sample_dir,
)

SUCCESSIVE_DAYS_SQL = f"""
WITH {DAYS_CTE},
pairs AS (
    SELECT a.*, b.temp_max AS temp_before, b.precipitation AS rain_before, a.obs_date >= DATE '2025-08-01' AS scored
    FROM days a JOIN days b ON a.city = b.city AND a.obs_date = b.obs_date + 1
)"""


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_dir("sf0.01")


def test_pooled_temperature_model_beats_persistence_baseline(spark, data_dir):
    result_df = queries.pooled_temperature_model(spark, data_dir)
    expected_sql = f"""{SUCCESSIVE_DAYS_SQL} SELECT city, obs_date, temp_max AS actual, temp_before AS previous_temp
                   FROM pairs WHERE scored AND temp_max + temp_before NOTNULL"""
    assert_matches_sql(result_df.drop("forecast"), data_dir, expected_sql)
    assert (
        result_df.selectExpr(
            "avg(abs(forecast - actual)) / avg(abs(previous_temp - actual))"
        ).first()[0]
        < 0.95
    )


def test_rain_probabilities_beat_base_rate(spark, data_dir):
    result_df = queries.rain_tomorrow_probability(spark, data_dir)
    examples_sql = "(SELECT *, precipitation >= 1 AS rained FROM pairs WHERE precipitation + rain_before NOTNULL)"
    expected_sql = f"{SUCCESSIVE_DAYS_SQL} SELECT city, obs_date, rained FROM {examples_sql} WHERE scored"
    assert_matches_sql(result_df.drop("probability"), data_dir, expected_sql)
    training_stats = connect_duckdb(data_dir).sql(
        f"{SUCCESSIVE_DAYS_SQL} SELECT avg(rained::INT) FROM {examples_sql} WHERE NOT scored"
    )
    [(base_rate,)] = training_stats.fetchall()
    rained, probability = np.array(
        collect_sorted_rows(result_df, "rained", "probability")
    ).T
    assert ((0 < probability) & (probability < 1)).all()
    assert np.mean((probability - rained) ** 2) <= 0.93 * np.mean(
        (base_rate - rained) ** 2
    )


def test_temp_min_estimates_beat_symmetric_range_baseline(spark, data_dir):
    result_df = queries.estimate_temp_min(spark, data_dir)
    expected_sql = f"WITH {DAYS_CTE} SELECT * EXCLUDE (precipitation) FROM days WHERE temp_max + temp_mean NOTNULL"
    assert_matches_sql(
        result_df.where("temp_min_estimate <= temp_mean").drop("temp_min_estimate"),
        data_dir,
        expected_sql,
    )
    error_ratio = connect_duckdb(data_dir, found=result_df).sql("""
        SELECT median(abs(temp_min_estimate - temp_min)) / median(abs(2 * f.temp_mean - f.temp_max - temp_min))
        FROM found f JOIN minmax_observations USING (city, obs_date)
        WHERE obs_date >= DATE '2025-08-01' AND isfinite(temp_min)
    """)
    assert error_ratio.fetchall()[0][0] < 0.8


def test_predictions_do_not_leak_same_day_or_future_data(spark, warehouse, odd_dir):
    observations, locations = read_inputs(spark, odd_dir, "observations", "locations")
    is_perturbed = col("obs_date") >= date(2025, 8, 15)
    perturbed_df = observations.withColumns(
        {
            m: col(m) + is_perturbed.cast("int") * 9
            for m in ("temp_max", "precipitation")
        }
    )

    def collect_predictions(df):
        temperatures = learning.predict_next_day_temperatures(
            warehouse, df, locations, queries.SPLIT_DATE
        ).drop("actual")
        probabilities = learning.predict_rain_probabilities(
            warehouse, df, queries.SPLIT_DATE
        ).drop("rained")
        return [
            collect_sorted_rows(result_df.where("obs_date <= '2025-08-15'"))
            for result_df in (temperatures, probabilities)
        ]

    assert collect_predictions(perturbed_df) == collect_predictions(observations)


@pytest.mark.parametrize("split", [day(1), day(3), day(9)])
def test_models_handle_empty_or_constant_training_data(warehouse, table, split):
    minmax_df = table(
        [("A", day(n), 20, 10, 15, 0) for n in range(1, 11)], MINMAX_OBSERVATIONS
    )
    df = minmax_df.drop("temp_min")
    temperatures = learning.predict_next_day_temperatures(
        warehouse, df, table([], LOCATIONS), split
    )
    assert {row.forecast for row in temperatures.collect()} == {20}
    assert all(
        0 <= row.probability <= 0.5
        for row in learning.predict_rain_probabilities(warehouse, df, split).collect()
    )
    assert {
        row[-1]
        for row in learning.estimate_minimums(warehouse, minmax_df, df, split).collect()
    } == {10}


def test_clusters_are_compact_converged_and_deterministic(spark, data_dir):
    result_df = queries.climate_clusters(spark, data_dir)
    expected_sql = f"""WITH {DAYS_CTE}
        SELECT city, avg(temp_mean) AS avg_temp, avg(temp_max - temp_mean) AS avg_range,
               avg((precipitation >= 1)::INT) AS wet_share
        FROM days WHERE obs_date BETWEEN '2025-06-02' AND '2025-08-31' AND temp_max + temp_mean + precipitation NOTNULL
        GROUP BY city HAVING count(*) >= 30"""
    assert_matches_sql(result_df.drop("cluster_id"), data_dir, expected_sql)

    values = np.array(collect_sorted_rows(result_df, *FEATURES, "cluster_id"))
    points = values[:, :3] / values[:, :3].std(axis=0)
    labels = values[:, 3].astype(int)
    assert set(labels) == set(range(6))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    rerun_df = queries.climate_clusters(spark, data_dir)
    assert collect_sorted_rows(rerun_df, "city", "cluster_id") == collect_sorted_rows(
        result_df, "city", "cluster_id"
    )


@pytest.mark.parametrize("n_distinct", [1, 4, 6])
def test_cluster_count_matches_distinct_points_up_to_k(table, n_distinct):
    rows = [
        (f"city {n}", 20 + 0.001 * n * (n < n_distinct), 5, 0.5) for n in range(300)
    ]
    clustered_df = weather_types(
        table(rows, "city STRING, avg_temp DOUBLE, avg_range DOUBLE, wet_share DOUBLE")
    )
    assert {row.cluster_id for row in clustered_df.collect()} == set(range(n_distinct))


def assert_approx_nearest_neighbours(result_df, profiles, k=5):
    """Assert each city has ``k`` distinct, ranked neighbours with correct distances, near-optimal for at least 97%."""
    city_index = {city: n for n, city in enumerate(profiles)}
    points = np.array(list(profiles.values()))
    k = min(k, len(profiles) - 1)
    rows = collect_sorted_rows(result_df)
    within_tolerance = []
    assert len(rows) == k * len(profiles)
    for start in range(0, len(rows), max(k, 1)):
        cities, ranks, neighbours, distances = zip(*rows[start : start + k])
        exact_distances = np.sqrt(
            ((points - points[city_index[cities[0]]]) ** 2).mean(axis=1)
        )
        assert ranks == tuple(range(1, k + 1)) and len({*cities, *neighbours}) == k + 1
        assert (
            list(distances)
            == sorted(distances)
            == pytest.approx(
                [exact_distances[city_index[neighbour]] for neighbour in neighbours]
            )
        )
        within_tolerance.append(
            distances[-1] <= 1.2 * np.sort(exact_distances)[k] + 1e-9
        )
    assert sum(within_tolerance) >= 0.97 * len(within_tolerance)


def test_similar_cities_approximate_brute_force_on_sample_data(spark, data_dir):
    profiles = connect_duckdb(data_dir).sql(
        f"""WITH {DAYS_CTE},
        weeks AS (
            SELECT city, (obs_date - DATE '2025-06-02') // 7 AS week, avg(temp_mean) AS mean
            FROM days WHERE obs_date BETWEEN '2025-06-02' AND '2025-08-31' GROUP BY ALL
        )
        SELECT city, list(mean ORDER BY week) FROM weeks GROUP BY city HAVING count(mean) = 13"""
    )
    assert_approx_nearest_neighbours(
        queries.similar_weather_cities(spark, data_dir), dict(profiles.fetchall())
    )


@pytest.mark.parametrize("n", [1, 3, 7, 6000])
def test_similarity_search_handles_small_inputs_and_duplicate_profiles(table, n):
    rng = np.random.default_rng(n)
    points = rng.normal(15, 8, (n, 1)) + rng.normal(0, 1.5, (n, 13))
    points[: n // 3] = points[0]
    profiles = {
        f"city {city_index}": point.tolist() for city_index, point in enumerate(points)
    }
    result_df = find_similar_cities(
        table(list(profiles.items()), "city STRING, profile ARRAY<DOUBLE>"),
        block_size=64,
    )
    assert_approx_nearest_neighbours(result_df, profiles)


def test_similar_cities_are_independent_of_shuffle_partition_count(spark, table):
    points = np.random.default_rng(0).normal(15, 3, (400, 13)).tolist()
    profiles = table(
        [(f"city {n}", point) for n, point in enumerate(points)],
        "city STRING, profile ARRAY<DOUBLE>",
    )
    expected = collect_sorted_rows(find_similar_cities(profiles, block_size=24))
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings_applied(spark, shuffle_conf):
        assert (
            collect_sorted_rows(find_similar_cities(profiles, block_size=24))
            == expected
        )


def test_flags_isolated_spike_but_not_regional_spike(table):
    rng = np.random.default_rng(0)
    cities = [f"city {n}" for n in range(8)]
    highs = 20 + rng.normal(0, 0.5, (len(cities), 90))
    highs[:, 30] += 11
    highs[2, 60] += 11
    rows = [
        (city, day(n), high, None, 0)
        for city, series in zip(cities, highs)
        for n, high in enumerate(series)
    ]
    rows += [("alone", day(1), 20, None, 0), ("alone", day(2), 999.9, None, 0)]
    scores = score_suspect_readings(
        table(rows, OBSERVATIONS), table([(city, 1, 1) for city in cities], LOCATIONS)
    )
    assert collect_sorted_rows(
        scores.where("suspect"), "city", "obs_date", "n_neighbours"
    ) == [("city 2", day(60), 7)]
    assert collect_sorted_rows(
        scores.where("city = 'alone'"), "reading", "score", "suspect"
    ) == [(0, 0, False), (20, None, False)]


def test_detects_injected_temperature_spikes(spark, data_dir):
    observations, locations = read_inputs(spark, data_dir, "observations", "locations")
    is_injected = pmod(xxhash64("city", "obs_date"), lit(300)) == 0
    spiked_df = observations.withColumn(
        "temp_max", col("temp_max") + is_injected.cast("int") * 15
    )
    scores = score_suspect_readings(spiked_df, locations).where(
        "measure_name = 'temp_max'"
    )
    flag_rates = dict(
        scores.groupBy(is_injected).agg(avg(col("suspect").cast("int"))).collect()
    )
    assert flag_rates[True] > 0.9 and flag_rates[False] < 0.002


def test_detects_injected_low_value_duplicates_and_rain_spikes(spark, data_dir):
    observations, locations = read_inputs(spark, data_dir, "observations", "locations")
    bucket = pmod(xxhash64("city", "obs_date"), lit(300))
    # Injected values end in digits that never occur in the sample readings.
    duplicates_df = observations.where(bucket == 0).withColumns(
        {"temp_max": lit(-60.123), "temp_mean": lit(None)}
    )
    spiked_df = observations.withColumn(
        "precipitation", when(bucket == 1, 850.123).otherwise(col("precipitation"))
    )
    scores = score_suspect_readings(spiked_df.unionByName(duplicates_df), locations)
    is_injected = col("reading").isin(-60.123, 850.123)
    flag_rates = (
        scores.groupBy("measure_name", is_injected)
        .agg(avg(col("suspect").cast("int")))
        .collect()
    )
    assert len(flag_rates) == 5
    assert all(
        rate > 0.99 if injected else rate < 0.002 for _, injected, rate in flag_rates
    )
