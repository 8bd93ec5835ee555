"""Tests for column functions, basic operators on raw observations, and skewed joins."""

import math
import re
import unicodedata
from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from skyledger.functions.dates import (
    day_slot,
    utc_timestamp_literal,
    lookback_start,
    time_bucket_start,
)
from skyledger.functions.labels import snapshot_key
from skyledger.functions.measures import midrange
from skyledger.operators import observations as ops
from skyledger.operators.joins import lookup_join
from skyledger.operators.quality import run_key_checks
from skyledger.queries.upkeep import resolve_city_labels
from skyledger.schemas import OBSERVATIONS
from skyledger.sources.inputs import read_input
from tests.support import (
    assert_tables_equal,
    day,
    connect_duckdb,
    get_physical_plan,
    collect_sorted_rows,
)


def test_calendar_functions(table):
    dates = [
        date(2024, 2, 28),
        date(2024, 2, 29),
        date(2024, 3, 1),
        date(2024, 12, 31),
        date(2100, 3, 1),
    ]
    slots = table([(d,) for d in dates], "d DATE").select(day_slot("d"))
    assert [slot for slot, in slots.collect()] == [59, 59, 60, 365, 60]

    dst_gap_time = datetime(2025, 3, 9, 4, 37, 5, tzinfo=timezone(timedelta(hours=2)))
    row = (
        table([(1,)], "n INT")
        .select(
            time_bucket_start(utc_timestamp_literal(dst_gap_time), 10),
            lookback_start(day(91)),
        )
        .first()
    )
    assert tuple(row) == (datetime(2025, 3, 9, 2, 30), day(1))
    with pytest.raises(ValueError, match="negative"):
        lookback_start(day(1), -1)


def test_midrange_and_snapshot_key_propagate_nulls(table):
    df = table(
        [("A", day(2), 15.0, 7.0, 0.0), (None, day(2), None, 7.0, 0.0)], OBSERVATIONS
    )
    result_df = df.select(
        snapshot_key(col("city"), col("obs_date")), midrange("temp_max", "temp_mean")
    )
    assert collect_sorted_rows(result_df) == [("A2024-01-02", 11.0), (None, None)]


def test_lookback_window_bounds_are_inclusive(table):
    df = table(
        [("A", d, 1.0, 1.0, 0.0) for d in (day(0), day(1), day(91), day(92), None)],
        OBSERVATIONS,
    )
    assert collect_sorted_rows(ops.trailing_window(df, day(91)), "obs_date") == [
        (day(1),),
        (day(91),),
    ]


def test_date_range_filter_handles_min_and_max_sentinel_dates(table):
    df = table([(date.min,), (day(1),), (date.max,), (None,)], "obs_date DATE")
    assert collect_sorted_rows(df.where(~ops.in_dates_of(df))) == [(None,)]
    assert df.where(~ops.in_dates_of(df.limit(0))).count() == 4


def test_tagged_batches_are_unioned_by_name_and_filtered_by_city(table):
    first_df = ops.with_city(
        table([(day(1), 1.0)] * 2, "obs_date DATE, temp_max DOUBLE"), "A"
    )
    second_df = ops.with_city(
        table([(2.0, day(2))], "temp_max DOUBLE, obs_date DATE"), "B"
    )
    union_df = ops.union_batches(first_df, second_df)
    assert collect_sorted_rows(ops.city_counts(union_df)) == [("A", 2), ("B", 1)]
    assert collect_sorted_rows(ops.filter_cities(union_df, ["B", "a"])) == [
        (day(2), 2.0, "B")
    ]


def test_days_by_city_and_city_days_return_same_rows(spark, odd_dir):
    raw_df = read_input(spark, odd_dir, "observations")
    assert_tables_equal(
        ops.days_by_city(raw_df).toArrow(), ops.city_days(raw_df).toArrow(), tolerance=0
    )


def test_deduplicate_keeps_max_finite_value(table):
    rows = [
        ("A", day(1), 1.0, math.nan, None),
        ("A", day(1), math.inf, None, None),
        ("A", day(1), 1.0, None, None),
    ]
    assert collect_sorted_rows(ops.deduplicate(table(rows, OBSERVATIONS))) == [
        ("A", day(1), 1.0, None, None, 3, 2)
    ]


def test_key_checks_count_null_rows_and_duplicate_keys(table):
    keys = [("A", day(1))] * 3 + [("A", day(2)), (None, day(1)), (None, day(1))]
    results = run_key_checks(
        table(keys, "city STRING, obs_date DATE"), ["city", "obs_date"]
    )
    assert collect_sorted_rows(results) == [
        ("city_not_null", 2, False),
        ("date_not_null", 0, True),
        ("key_unique", 1, False),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_and_plain_joins(table, how):
    skewed_df = table(
        [("hot", n) for n in range(500)] + [("rare", 1), ("unknown", 2), (None, 3)],
        "city STRING, n INT",
    )
    lookup_df = table(
        [("hot", 1.5), ("rare", 2.5), ("unused", 3.5)], "city STRING, height DOUBLE"
    )
    salted_df = lookup_join(skewed_df, lookup_df, ["city"], how, limit_bytes=100)
    assert "Broadcast" not in get_physical_plan(salted_df)
    expected = collect_sorted_rows(skewed_df.join(lookup_df, "city", how))
    assert (
        collect_sorted_rows(salted_df)
        == collect_sorted_rows(lookup_join(skewed_df, lookup_df, ["city"], how))
        == expected
    )


def test_city_label_resolution_matches_brute_force(spark, odd_dir):
    def normalize_label(label):
        return re.sub(
            r"[ \t\n\r\f\v]+", " ", unicodedata.normalize("NFKC", label).lower()
        ).strip(" ")

    conn = connect_duckdb(odd_dir)
    known_cities = [city for city, in conn.sql("SELECT city FROM locations").fetchall()]
    label_counts = Counter(
        city
        for city, in conn.sql(
            "SELECT city FROM observations WHERE city NOTNULL"
        ).fetchall()
    )
    expected = []
    for label, n_rows in sorted(label_counts.items()):
        matches = [
            city
            for city in known_cities
            if normalize_label(city) == normalize_label(label)
        ]
        if label in known_cities:
            expected.append((label, n_rows, "exact", label))
        elif len(matches) == 1:
            expected.append((label, n_rows, "normalized", matches[0]))
        else:
            expected.append(
                (label, n_rows, "ambiguous" if matches else "unknown", None)
            )
    assert {match_type for _, _, match_type, _ in expected} == {
        "exact",
        "normalized",
        "ambiguous",
        "unknown",
    }
    assert collect_sorted_rows(resolve_city_labels(spark, odd_dir)) == expected
