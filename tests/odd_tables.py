"""Small input tables of edge-case rows. All labels, values and malformed strings are synthetic test data.

Values are sampled from short lists so that ties, duplicates and exact boundary values are common.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from skyledger.schemas import INPUTS
from tests.support import get_sample_dir

PLACES = [
    ("Plain", 10.0, 20.0),
    ("Twin", 10.0, 20.0),
    ("twin", 10.0, 20.0),
    ('Quote "Q", North', 10.4, 21.0),
    (" Padded\t", 11.0, 21.9),
    ("", -10.5, -20.5),
    ("Line\nBreak", -11.0, -20.0),
    ("Back\\slash 'n' #hash", 0.0, -0.0),
    ("Восток", 5.0, 179.9),
    ("Café", 5.0, -179.9),
    ("Meridian", 5.5, 180.0),
    ("Pole", 90.0, 15.0),
    ("Pole too", 90.0, -120.0),
    ("South", -90.0, 0.0),
    ("L" * 300, 48.0, 11.0),
    ("Nowhere", None, 3.0),
    ("Not a number", math.nan, 3.0),
    ("Off the map", 91.0, 181.0),
]
LISTED_CITIES = [city for city, _, _ in PLACES]
CITIES = [*LISTED_CITIES[:-4], "Nowhere", "PLAIN", "TWIN", "Café ", "   ", "Unlisted"]

_TEMPS = [
    -3.5,
    0.0,
    -0.0,
    12.25,
    18.0,
    21.5,
    30.0,
    60.0,
    60.5,
    -99.9,
    None,
    math.nan,
    math.inf,
    -math.inf,
]
_PRECIPITATION_VALUES = [
    0.0,
    0.0,
    0.5,
    1.0,
    10.0,
    25.5,
    -1.0,
    900.0,
    999.9,
    None,
    math.nan,
    math.inf,
]


def body(days: list, max_temps: list, mean_temps: list, precipitation: list) -> str:
    """Build an archive API JSON response body from the given daily arrays."""
    daily = {
        "time": days,
        "temperature_2m_max": max_temps,
        "temperature_2m_mean": mean_temps,
        "precipitation_sum": precipitation,
    }
    return json.dumps({"daily": daily})


def _date_range(start: date, n_days: int) -> list[date]:
    return [start + timedelta(days=offset) for offset in range(n_days)]


def _sample_measures(rng: random.Random) -> tuple:
    return rng.choice(_TEMPS), rng.choice(_TEMPS), rng.choice(_PRECIPITATION_VALUES)


def _sample_low_cardinality_measures(rng: random.Random) -> tuple:
    return (
        rng.choice([20.0, 25.0, None]),
        rng.choice([15.0, 15.0, math.nan, None]),
        rng.choice([0.0, 0.0, 2.0]),
    )


def _make_observations(rng: random.Random) -> list[tuple]:
    leap_boundary_days = [
        day for year in (2023, 2024, 2025) for day in _date_range(date(year, 2, 1), 35)
    ]
    year_boundary_days = [
        day
        for year in (1969, 2022, 2023)
        for day in _date_range(date(year, 12, 20), 24)
    ]
    summer_days = _date_range(date(2025, 5, 30), 97)
    rows = [
        (city, day, *_sample_measures(rng))
        for city in LISTED_CITIES[:2]
        for day in (leap_boundary_days + year_boundary_days) * 2
    ]
    rows += [
        (
            rng.choice([*CITIES, None]),
            rng.choice([*summer_days, None]),
            *_sample_measures(rng),
        )
        for _ in range(2500)
    ]
    rows += [
        ("South", day, 20.1, 15.0, 0.0) for day in leap_boundary_days + summer_days
    ]
    rows += [("Plain", summer_days[50], 21.5, 18.0, 0.5)] * 30 + [
        (None, None, None, None, None)
    ] * 10
    return [
        *rows,
        ("Undated", None, 1.0, 1.0, 1.0),
        ("Valueless", summer_days[9], math.nan, None, math.inf),
    ]


def _make_responses(rng: random.Random) -> list[tuple]:
    rows = []
    for response_id in rng.sample(range(100_000, 101_000), 400):
        end_date = rng.choice(_date_range(date(2025, 9, 15), 3))
        days = [
            str(rng.choice(_date_range(date(2025, 8, 29), 6)))
            for _ in range(rng.randrange(7))
        ]
        arrays = [
            [rng.choice([1, -2.5, 1e-5, 1e21, 0.1 + 0.2, None]) for _ in days]
            for _ in range(3)
        ]
        valid_body = body(days, *arrays)
        malformed_bodies = [
            *(
                None,
                "",
                " ",
                "null",
                "[]",
                "<html>",
                '{"daily": []}',
                '{"Daily": {}}',
                '{"daily": {"time": []}}',
            ),
            *(
                valid_body[:-1],
                valid_body + " x",
                valid_body + valid_body,
                f"[{valid_body}]",
                valid_body.replace('"', "'"),
            ),
            *(
                body([day], [1], [1], [1])
                for day in ("2025-02-30", "2025-9-1", "2025-09-01 ", 20250901, None)
            ),
            *(
                body(["2025-09-01"], [1], [value], [1])
                for value in ("1.5", "NaN", "", True, [1], {})
            ),
            body(["2025-09-01"], [1, 2], [1], [1]),
        ]
        # These timestamps span the hour skipped by daylight saving time in the test time zone.
        fetched_at = datetime(2025, 3, 9, 1, 30) + timedelta(
            days=rng.randrange(2), minutes=5 * rng.randrange(24)
        )
        start_date = end_date - timedelta(days=rng.choice([90, 90, 90, 7]))
        status = rng.choice([200, 200, 503, None])
        text = rng.choice([valid_body, rng.choice(malformed_bodies)])
        rows.append(
            (
                response_id,
                rng.choice([*LISTED_CITIES[:10], "Unlisted"]),
                start_date,
                end_date,
                fetched_at,
                status,
                text,
            )
        )
    return rows


def _make_staging_lines(rng: random.Random) -> list[tuple]:
    dates = [
        "2025-07-01",
        '"2025-07-02"',
        "2025-09-09",
        "",
        '""',
        "2025-02-30",
        "01/07/2025",
        " 2025-07-01",
    ]
    numbers = ["21.5", "0.0", "-3", '"18.0"', "1.0E-4", "NaN", ""] * 4 + [
        "nan",
        "Infinity",
        " 1",
        "1d",
        "trace",
    ]
    cities = [
        "Plain",
        '"Quote ""Q"", North"',
        " Padded\t",
        "",
        '""',
        '""""',
        '"open',
        'in"side',
        '"a"b',
        "a,b",
        "#",
    ]
    lines = [
        ",".join([rng.choice(dates), *rng.choices(numbers, k=3), rng.choice(cities)])
        for _ in range(600)
    ]
    lines += [
        "",
        " ",
        ",,,,",
        "2025-07-01,1",
        "date,temp_max,temp_mean,precipitation,city",
    ]
    return [
        ("odd: 100% made up.csv", line_number, line)
        for line_number, line in enumerate(lines, 1)
    ]


def _make_loads(rng: random.Random) -> list[tuple]:
    days = [
        *_date_range(date(2025, 8, 26), 10),
        date(2024, 2, 29),
        date(2025, 4, 1),
        date(2025, 6, 15),
        date(2026, 1, 1),
    ]
    rows = []
    for load_id in rng.sample(range(100_000, 101_000), 300):
        fetched_at = datetime(2025, 9, rng.choice([1, 2, 8]), 2, 30) + timedelta(
            minutes=10 * rng.randrange(14)
        )
        delay = timedelta(
            hours=rng.choice([0, 1, 24, 200]), microseconds=rng.choice([0, 1])
        )
        city = rng.choice([*["Plain"] * 6, "", "South", "Newcomer", "Valueless"])
        timestamps = fetched_at, fetched_at + delay
        batch = [
            (load_id, city, day, *_sample_low_cardinality_measures(rng), *timestamps)
            for day in rng.sample(days, 4)
        ]
        rows += batch * rng.choice([1, 1, 2])
    return rows


def _make_history(rng: random.Random) -> list[tuple]:
    timestamps = [
        datetime(2025, 8, day, *hour_minute)
        for day in (15, 17, 20, 21)
        for hour_minute in ((3, 30), (12, 0))
    ]
    days = [*_date_range(date(2025, 8, 8), 14), None]
    cities = ["Plain", "South", "", "Unlisted", None]
    return [
        (
            rng.choice(cities),
            rng.choice(days),
            *_sample_low_cardinality_measures(rng),
            rng.choice(timestamps),
            valid_to,
        )
        for valid_to in rng.choices([*timestamps, None, None, None], k=300)
    ]


def _make_issued_forecasts(rng: random.Random) -> list[tuple]:
    values = [-1.0, 0.0, 1.0, 2.0, 20.0, 21.5, 25.0, None, math.nan, math.inf]
    rows = [
        (city, target, issued_on, ts, *rng.choices(values, k=3))
        for city in ("Plain", "South", "", "Unlisted", "Off the map")
        for target in ("temp_max", "precipitation", "temp_mean")
        for issued_on in rng.sample(
            [date(2025, 8, day) for day in (15, 17, 20, 21, 27, 28)], 5
        )
        for ts in rng.sample(
            _date_range(issued_on - timedelta(days=2), 8), rng.choice([5, 7, 7])
        )
    ]
    return rows + rng.sample(rows, 50)


def make_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate edge-case rows that conform to each input table's schema."""
    rng = random.Random(seed)
    observations = _make_observations(rng)
    return {
        "locations": PLACES,
        "archive_responses": _make_responses(rng),
        "staging_lines": _make_staging_lines(rng),
        "observations": observations,
        "minmax_observations": [
            (*row[:3], rng.choice(_TEMPS), *row[3:]) for row in observations[::7]
        ],
        "observation_loads": _make_loads(rng),
        "observation_history": _make_history(rng),
        "issued_forecasts": _make_issued_forecasts(rng),
    }


def write_tables(
    output_dir: Path, rows_by_table: dict[str, list[tuple]], with_sample: bool = False
) -> str:
    """Write every input table to ``output_dir``, prepending the smallest sample's rows if ``with_sample`` is set."""
    for name in INPUTS:
        sample = pq.read_table(f"{get_sample_dir('sf0.001')}/{name}.parquet")
        records = [
            dict(zip(sample.column_names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        table = pa.Table.from_pylist(records, sample.schema)
        pq.write_table(
            pa.concat_tables([sample, table]) if with_sample else table,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
