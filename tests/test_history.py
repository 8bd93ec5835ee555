"""Tests for snapshot runs and for building SCD Type 2 history from a sequence of readings."""

from datetime import datetime, timedelta
from itertools import groupby, product

import pytest

from skyledger.operators.history import (
    find_invalid_histories,
    get_days_as_of,
    repaired,
    build_history_from_readings,
)
from skyledger.plans import snapshot
from skyledger.plans.raw import refresh_raw_table
from skyledger.plans.snapshot import (
    RepairReport,
    SnapshotReport,
    run_snapshot,
    stored_history,
)
from skyledger.schemas import OBSERVATION_HISTORY, OBSERVATIONS
from skyledger.sources.inputs import read_input
from tests.support import day, collect_sorted_rows

FIRST, SECOND, THIRD = (datetime(2024, 2, n, 3, 30) for n in (1, 2, 3))


def test_only_tracked_columns_create_versions_and_reruns_are_idempotent(
    warehouse, table
):
    def load_raw(*rows):
        refresh_raw_table(
            warehouse,
            table([("A", n and day(n), *values) for n, *values in rows], OBSERVATIONS),
        )

    load_raw(
        (1, 20, 15, 0),
        (2, 21, 16, 0),
        (3, 22, 17, 0),
        (4, 23, 18, 0),
        (5, 24, 19, None),
    )
    assert run_snapshot(warehouse, FIRST) == SnapshotReport(5, 0, 0, 0)
    load_raw(
        (2, 21, 16, 0),
        (3, 25, 17, 0),
        (4, 23, 19, 0),
        (5, 24, 19, 2),
        (6, 25, 20, 0),
        (6, 9, 9, 0),
        (None, 1, 1, 1),
    )
    assert run_snapshot(warehouse, SECOND) == SnapshotReport(3, 2, 1, 1)
    assert collect_sorted_rows(warehouse.read(snapshot.REPEATED_KEYS)) == [
        ("A", day(6), 2)
    ]
    assert collect_sorted_rows(warehouse.read(snapshot.UNKEYED_ROWS)) == [
        ("A", None, 1, 1, 1)
    ]

    run_snapshot(warehouse, SECOND)
    assert run_snapshot(warehouse, THIRD).n_opened == 0
    assert collect_sorted_rows(
        stored_history(warehouse).read(),
        "obs_date",
        "valid_from",
        "valid_to",
        "temp_max",
    ) == [
        (day(1), FIRST, None, 20),
        (day(2), FIRST, None, 21),
        (day(3), FIRST, None, 22),
        (day(4), FIRST, SECOND, 23),
        (day(4), SECOND, None, 23),
        (day(5), FIRST, SECOND, 24),
        (day(5), SECOND, None, 24),
        (day(6), SECOND, None, 25),
    ]
    as_of_df = get_days_as_of(
        stored_history(warehouse).read(), SECOND - timedelta(microseconds=1)
    )
    assert collect_sorted_rows(as_of_df, "temp_mean", "revised_later") == [
        (n, n >= 18) for n in range(15, 20)
    ]


def test_unchanged_partitions_are_not_rewritten_and_out_of_order_run_is_rejected(
    warehouse, table
):
    history = stored_history(warehouse)
    refresh_raw_table(
        warehouse, table([("A", day(n), 5, 4, 0) for n in (-5, 5)], OBSERVATIONS)
    )
    run_snapshot(warehouse, FIRST)
    december_files = history.read(["2023-12"]).inputFiles()
    refresh_raw_table(
        warehouse,
        table([("A", day(-5), 5, 4, 0), ("A", day(5), 5, 3, 0)], OBSERVATIONS),
    )
    assert run_snapshot(warehouse, THIRD) == SnapshotReport(1, 1, 0, 0)
    assert history.read(["2023-12"]).inputFiles() == december_files

    with pytest.raises(ValueError, match="has reached 2024-02-03"):
        run_snapshot(warehouse, SECOND)
    assert (
        warehouse.version(snapshot.HISTORY)
        == warehouse.version(snapshot.UNKEYED_ROWS)
        == 2
    )


def test_run_earlier_than_imported_version_is_rejected(warehouse, table):
    imported_rows = [("A", day(1), 1, 1, 1, THIRD, None)]
    snapshot.import_history(warehouse, table(imported_rows, OBSERVATION_HISTORY))
    refresh_raw_table(warehouse, table([("A", day(1), 2, 2, 2)], OBSERVATIONS))
    with pytest.raises(ValueError, match="has reached 2024-02-03"):
        run_snapshot(warehouse, SECOND)
    assert collect_sorted_rows(stored_history(warehouse).read()) == imported_rows


def test_repair_deduplicates_and_quarantines_invalid_rows(warehouse, table):
    valid_row = ("A", day(1), 1, 1, 1, FIRST, None)
    empty_interval_row = ("A", day(1), 2, 2, 2, THIRD, SECOND)
    null_key_row = (None, day(1), 3, 3, 3, FIRST, None)
    snapshot.import_history(
        warehouse,
        table(
            [valid_row, valid_row, empty_interval_row, null_key_row],
            OBSERVATION_HISTORY,
        ),
    )
    assert [snapshot.repair_history(warehouse) for _ in range(2)] == [
        RepairReport(1, 1, 2),
        RepairReport(1, 0, 0),
    ]
    quarantined_df = snapshot.quarantined_versions(warehouse).read()
    assert collect_sorted_rows(quarantined_df) == [
        (*empty_interval_row, "empty_interval", 1),
        (*null_key_row, "no_key", 1),
    ]


def test_repair_produces_valid_history_and_is_idempotent(spark, odd_dir):
    repaired_df = repaired(read_input(spark, odd_dir, "observation_history"))
    assert find_invalid_histories(repaired_df).isEmpty()
    assert collect_sorted_rows(repaired(repaired_df)) == collect_sorted_rows(
        repaired_df
    )


def test_versions_are_contiguous_across_hours_for_every_value_sequence(table):
    timestamps = [
        FIRST + timedelta(minutes=minutes)
        for minutes in (0, 10, 40, 100, 110, 120, 130, 400)
    ]
    readings, expected = [], []
    for day_number, means in enumerate(product([1.0, None], repeat=len(timestamps))):
        readings += [
            ("A", day(day_number), n, mean, None, timestamps[n])
            for n, mean in enumerate(means)
        ]
        start_indices = [
            next(run)
            for _, run in groupby(range(len(timestamps)), key=means.__getitem__)
        ]
        end_times = [timestamps[n] for n in start_indices[1:]] + [None]
        expected += [
            ("A", day(day_number), n, means[n], None, timestamps[n], end)
            for n, end in zip(start_indices, end_times)
        ]
    assert (
        collect_sorted_rows(
            build_history_from_readings(
                table(readings, f"{OBSERVATIONS}, fetched_at TIMESTAMP_NTZ")
            )
        )
        == expected
    )
