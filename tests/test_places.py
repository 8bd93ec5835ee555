"""Tests comparing nearest cities and storm systems to brute force on synthetic dense and boundary locations."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import product

import pytest

from skyledger.operators.storms import connected_components
from skyledger.queries import places
from tests.odd_tables import write_tables
from tests.support import assert_matches_sql, day, connect_duckdb, collect_sorted_rows


def make_dense_coordinates():
    rng = random.Random(1)
    coords = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)]
    coords += [(12.5, 99.25)] * 300
    coords += [
        (rng.gauss(40, 10.0**-scale), rng.gauss(0, 10.0**-scale))
        for scale in range(10)
        for _ in range(30)
    ]
    coords += [
        (rng.gauss(0, 0.1), rng.choice([-1, 1]) * rng.uniform(179.9, 180))
        for _ in range(40)
    ]
    coords += [(rng.choice([90, 89.9999]), rng.uniform(-180, 180)) for _ in range(30)]
    return coords + list(product(range(-3, 4), range(-3, 4)))


@pytest.mark.parametrize(
    "spots",
    [
        make_dense_coordinates(),
        [(0, 0)],
        [(0, 0), (0, 180)],
        [(5, 180), (5, -180), (-5, 0)],
    ],
)
def test_nearest_cities_match_brute_force(spark, tmp_path, spots):
    data_dir = write_tables(
        tmp_path,
        {"locations": [(f"city {n}", *coord) for n, coord in enumerate(spots)]},
    )
    assert_matches_sql(
        places.nearest_cities(spark, data_dir), data_dir, places.NEAREST_CITIES_SQL
    )


def flood_fill_systems(data_dir):
    """Find storm systems by breadth-first search over the 26 neighbours of each (date, grid cell) node."""
    readings = connect_duckdb(data_dir).sql("""
        SELECT obs_date, latitude, longitude, precipitation FROM observations JOIN locations USING (city)
        WHERE obs_date NOTNULL AND isfinite(precipitation) AND precipitation >= 10
          AND abs(latitude) <= 90 AND abs(longitude) <= 180
    """)
    peak_rain = defaultdict(float)
    for obs_date, latitude, longitude, rain in readings.fetchall():
        node = obs_date, math.floor(latitude), (math.floor(longitude) + 180) % 360 - 180
        peak_rain[node] = max(peak_rain[node], rain)
    systems, unvisited = [], set(peak_rain)
    while unvisited:
        members = [unvisited.pop()]
        for obs_date, lat, lon in members:
            for day_offset, lat_offset, lon_offset in product((-1, 0, 1), repeat=3):
                neighbour = (
                    obs_date + timedelta(days=day_offset),
                    lat + lat_offset,
                    (lon + lon_offset + 180) % 360 - 180,
                )
                if neighbour in unvisited:
                    unvisited.remove(neighbour)
                    members.append(neighbour)
        cells = {member[1:] for member in members}
        systems.append(
            (
                *min(members),
                max(members)[0],
                len(members),
                len(cells),
                max(map(peak_rain.get, members)),
            )
        )
    return sorted(systems)


def test_storm_systems_match_flood_fill(spark, odd_dir):
    assert collect_sorted_rows(
        places.storm_systems(spark, odd_dir)
    ) == flood_fill_systems(odd_dir)


def test_multi_year_storm_crossing_antimeridian_is_one_system(spark, tmp_path):
    locations = [(f"at {lon}", 0.5, lon - 179.5) for lon in range(360)]
    observations = [
        (f"at {n % 360}", day(n - 20_500), None, None, 10 + n) for n in range(1500)
    ]
    data_dir = write_tables(
        tmp_path, {"locations": locations, "observations": observations}
    )
    assert collect_sorted_rows(places.storm_systems(spark, data_dir)) == [
        (day(-20_500), 0, -180, day(-19_001), 1500, 360, 1509)
    ]


def test_connected_components_merges_chains_linked_at_last_node(table):
    ids = random.Random(2).sample(range(900), 900)
    chains = ids[:300], ids[300:600], ids[600:]
    edges = [(chain[n], chain[n + 1], n) for chain in chains for n in range(299)] + [
        (ids[299], ids[599], 299)
    ]
    roots = dict(
        collect_sorted_rows(
            connected_components(table(edges, "a BIGINT, b BIGINT, block BIGINT"))
        )
    )
    assert roots == dict.fromkeys(ids[:600], min(ids[:600])) | dict.fromkeys(
        ids[600:], min(ids[600:])
    )
