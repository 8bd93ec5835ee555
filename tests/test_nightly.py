"""Tests that a resumed nightly run skips completed stages and retries incomplete ones idempotently."""

from datetime import datetime

import pytest

from skyledger.plans import nightly
from skyledger.plans.raw import RAW
from skyledger.plans.snapshot import run_snapshot, stored_history
from skyledger.schemas import ARCHIVE_RESPONSES, LOCATIONS
from skyledger.sources.warehouse import Warehouse
from tests.odd_tables import body
from tests.support import day, collect_sorted_rows


def test_resumes_idempotently_after_stop_and_crash(
    spark, warehouse, table, monkeypatch
):
    def make_response(run_day, temperatures):
        payload = body(
            [str(day(n)) for n in range(len(temperatures))],
            temperatures,
            temperatures,
            [None] * len(temperatures),
        )
        return (
            run_day,
            "A",
            day(run_day - 90),
            day(run_day),
            datetime(2024, 4, 1),
            200,
            payload,
        )

    responses = table(
        [make_response(91, [1, 2, 3]), make_response(92, [1, 2, 9, 4])],
        ARCHIVE_RESPONSES,
    )
    inputs = table([("A", 1, 1)], LOCATIONS), responses
    assert nightly.run_nights(
        warehouse, *inputs, day(91), day(91), stop_after="refresh"
    ) == {day(91): ["refresh"]}

    def crash_after_commit(warehouse, run_time):
        run_snapshot(warehouse, run_time)
        if run_time.date() == day(92):
            raise RuntimeError("planted crash")

    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="planted crash"
    ):
        patched.setattr(nightly, "run_snapshot", crash_after_commit)
        nightly.run_nights(warehouse, *inputs, day(91), day(92))

    reopened = Warehouse(spark, warehouse.root, f"{warehouse.namespace}_again")
    assert nightly.run_nights(reopened, *inputs, day(91), day(92)) == {
        day(91): [],
        day(92): ["snapshot", "counts"],
    }
    assert collect_sorted_rows(reopened.read(nightly.NIGHTLY_COUNTS)) == [
        (day(91), 1, 3, 3, 7),
        (day(92), 1, 4, 2, 7),
    ]
    assert stored_history(reopened).read().count() == 5

    raw_version = reopened.version(RAW)
    with pytest.raises(ValueError, match="is earlier"):
        nightly.run_nights(reopened, *inputs, day(90), day(92))
    assert reopened.version(RAW) == raw_version
