"""Tests that streaming jobs produce the same tables regardless of arrival order or mid-batch crashes."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import xxhash64

from skyledger.queries import streams
from skyledger.queries.common import RESPONSES_CTE
from skyledger.schemas import ARCHIVE_RESPONSES
from skyledger.sources.files import HadoopFileSystem
from skyledger.sources.inputs import read_input
from skyledger.sources.tables import VersionLog
from skyledger.streaming import ingest, landing, outages
from skyledger.streaming.runner import run_available_now
from tests.support import assert_matches_sql, day, collect_sorted_rows

STREAMS = [name for name in vars(streams) if name.startswith("stream_")]


def crash_at_second_commit(monkeypatch):
    """Allow one table commit or landing directory publish, then raise on any further attempt."""
    commits = []

    def fail_after_first(commit):
        def wrapper(*args):
            commits.append(args)
            if len(commits) > 1:
                raise RuntimeError("planted crash")
            commit(*args)

        return wrapper

    monkeypatch.setattr(VersionLog, "commit", fail_after_first(VersionLog.commit))
    monkeypatch.setattr(
        HadoopFileSystem,
        "publish_folder",
        fail_after_first(HadoopFileSystem.publish_folder),
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_after_out_of_order_arrival_and_crashes(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    landing_dir = str(tmp_path / "landing")
    batch_ids = []
    warehouses = []

    def replay_out_of_order(job, warehouse, source_df):
        def crash_between_commits_then_before_checkpoint(warehouse, batch_df, batch_id):
            batch_ids.append(batch_id)
            with monkeypatch.context() as patched:
                if batch_ids == [0, 1]:
                    crash_at_second_commit(patched)
                job.apply(warehouse, batch_df, batch_id)
            if batch_ids in ([0, 1], [0, 1, 1]):
                raise RuntimeError("planted crash")

        crashing_job = replace(job, apply=crash_between_commits_then_before_checkpoint)
        # Split by row position in the file, so duplicates can land in different micro-batches.
        in_first_batch = xxhash64("_metadata.row_index") > 0
        source_df.where(in_first_batch).write.parquet(landing_dir, "append")
        run_available_now(crashing_job, warehouse, landing_dir)
        source_df.where(~in_first_batch).write.parquet(landing_dir, "append")
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="planted crash"):
                run_available_now(crashing_job, warehouse, landing_dir)
        source_df.limit(0).write.parquet(landing_dir, "append")
        run_available_now(crashing_job, warehouse, landing_dir)
        warehouses.append(warehouse)

    monkeypatch.setattr(streams, "replay", replay_out_of_order)
    assert_matches_sql(
        getattr(streams, name)(spark, odd_dir),
        odd_dir,
        getattr(streams, f"{name.upper()}_SQL"),
    )
    assert batch_ids == [0, 1, 1, 1, 2]

    if name == "stream_ingest_responses":
        quarantined_df = (
            ingest.quarantined_answers(warehouses[0])
            .read()
            .select("response_id", "defect")
        )
        expected_sql = f"WITH {RESPONSES_CTE} SELECT response_id, defect FROM answers WHERE defect NOTNULL"
        assert_matches_sql(quarantined_df, odd_dir, expected_sql)


def test_landing_ignores_uncommitted_task_output_after_crash(
    spark, warehouse, odd_dir, monkeypatch
):
    loads_df = read_input(spark, odd_dir, "observation_loads")
    write_parquet = DataFrameWriter.parquet

    def crash_before_job_commit(writer, path):
        # Hadoop stages completed task output here, and any later job writing to the same directory would commit it.
        write_parquet(writer, f"{path}/_temporary/0/task_202401010000_0001_m_000000")
        raise RuntimeError("planted crash")

    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="planted crash"
    ):
        patched.setattr(DataFrameWriter, "parquet", crash_before_job_commit)
        landing.JOB.apply(warehouse, loads_df, 0)
    landing.JOB.apply(warehouse, loads_df, 0)
    assert_matches_sql(
        landing.landed_loads(warehouse), odd_dir, streams.STREAM_LAND_LOADS_ONCE_SQL
    )
    single_day_df = landing.landed_loads(warehouse, ["2025-09-03"])
    assert collect_sorted_rows(
        single_day_df.selectExpr("string(date(fetched_at))").distinct()
    ) == [("2025-09-03",)]


def test_long_outage_updates_without_reading_old_calls_or_closed_episodes(
    warehouse, table, tmp_path
):
    def apply_batch(*calls):
        rows = [
            (hash(call), call[0], day(1), day(1), *call[1:], None) for call in calls
        ]
        outages.JOB.apply(warehouse, table(rows, ARCHIVE_RESPONSES), 0)

    times = [
        datetime(2024, 1, 1, 12) + timedelta(minutes=9 * step) for step in range(500)
    ]
    apply_batch(
        *(("A", ts, 503) for ts in times[:-2]),
        ("B", times[0], 503),
        ("B", times[1], 200),
    )
    # Temporarily corrupt the first day's partitions so the next batch fails if it reads them.
    first_day_files = {
        file: file.read_bytes() for file in tmp_path.rglob("*_on=2024-01-01/*.parquet")
    }
    for file in first_day_files:
        file.write_bytes(b"unreadable")
    apply_batch(("A", times[-2], 503), ("A", times[-1], 200), ("B", times[-1], 200))
    for file, content in first_day_files.items():
        file.write_bytes(content)
    assert first_day_files and collect_sorted_rows(
        outages.read_episodes(warehouse)
    ) == [
        ("A", times[0], times[-2], 499, times[-1]),
        ("B", times[0], times[0], 1, times[1]),
    ]
