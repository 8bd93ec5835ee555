"""Tests that warehouse writes are atomic and durable, and overwrite only the specified partitions."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from skyledger.schemas import OBSERVATIONS
from skyledger.session import run_in_parallel
from skyledger.sources.scratch import materialize, get_shared_dir
from skyledger.sources.tables import BY_MONTH, Version, VersionLog
from skyledger.sources.warehouse import Warehouse
from tests.support import day, inject_task_failure, collect_sorted_rows

FIVE_ROWS = [("A", day(n), 20.0 + n, 15.0, 0.0) for n in range(1, 6)]
THREE_ROWS = [
    ("B", day(40), 1.0, None, 2.0),
    ("B", day(40), 1.0, None, 2.0),
    (None, None, None, None, None),
]


def test_full_refresh_overwrites_atomically(warehouse, table):
    warehouse.create_table("raw", OBSERVATIONS)
    for batch in (FIVE_ROWS, FIVE_ROWS, THREE_ROWS):
        assert warehouse.full_refresh("raw", table(batch, OBSERVATIONS)) == len(batch)
        assert collect_sorted_rows(warehouse.table_scan("raw")) == batch

    with pytest.raises(Exception, match="planted"):
        warehouse.full_refresh(
            "raw", inject_task_failure(table(FIVE_ROWS, OBSERVATIONS))
        )
    assert (
        collect_sorted_rows(warehouse.table_scan("raw"))
        == collect_sorted_rows(warehouse.read("raw"))
        == THREE_ROWS
    )

    assert warehouse.full_refresh("raw", table([], OBSERVATIONS)) == 0
    assert warehouse.table_scan("raw").schema == table([], OBSERVATIONS).schema
    assert warehouse.table_scan("raw").isEmpty()


def test_full_refresh_matches_columns_by_name(warehouse, table):
    warehouse.create_table("raw", OBSERVATIONS)
    batch_df = table(FIVE_ROWS, OBSERVATIONS)
    warehouse.full_refresh(
        "raw", batch_df.select(lit(1).alias("extra"), *reversed(batch_df.columns))
    )
    assert collect_sorted_rows(warehouse.read("raw")) == FIVE_ROWS
    with pytest.raises(Exception, match="temp_mean"):
        warehouse.full_refresh("raw", batch_df.drop("temp_mean"))


def test_create_table_in_new_namespace_preserves_existing_rows(spark, warehouse, table):
    warehouse.materialize_table("raw", table(FIVE_ROWS, OBSERVATIONS))
    reopened = Warehouse(spark, warehouse.root, f"{warehouse.namespace}_again")
    reopened.create_table("raw", OBSERVATIONS)
    assert collect_sorted_rows(reopened.table_scan("raw")) == FIVE_ROWS


def test_reader_keeps_snapshot_while_view_reads_latest_version(warehouse, table):
    warehouse.materialize_table("raw", table(FIVE_ROWS, OBSERVATIONS))
    warehouse.create_view(
        "size", f"SELECT count(*) AS n FROM {warehouse.publish('raw')}"
    )
    snapshot_df = warehouse.read("raw")
    warehouse.full_refresh("raw", snapshot_df.where("temp_max > 23"))
    assert snapshot_df.count() == 5
    assert collect_sorted_rows(warehouse.table_scan("size")) == [(2,)]


def test_materialize_table_allows_schema_change(warehouse, table):
    warehouse.materialize_table("result", table(FIVE_ROWS, OBSERVATIONS))
    warehouse.materialize_table("result", table([(1,)], "n INT"))
    assert collect_sorted_rows(warehouse.table_scan("result")) == [(1,)]


def test_rejects_unowned_catalog_entries_and_invalid_table_names(
    spark, warehouse, table
):
    spark.sql(f"CREATE VIEW {warehouse.namespace}.theirs AS SELECT 1 AS n")
    with pytest.raises(ValueError, match="does not belong"):
        warehouse.materialize_table("theirs", table(FIVE_ROWS, OBSERVATIONS))
    with pytest.raises(ValueError, match="lower-case name"):
        warehouse.read("../elsewhere")
    with pytest.raises(FileNotFoundError):
        warehouse.read("never_written")


def test_conflicting_commit_of_same_version_fails(spark, tmp_path):
    log = VersionLog(spark, str(tmp_path))
    log.commit(Version(1, "n INT", {"all": "first"}))
    with pytest.raises(FileExistsError):
        log.commit(Version(1, "n INT", {"all": "second"}))
    assert log.current().folders == {"all": "first"}


def test_partition_overwrite_preserves_other_partitions(warehouse, table):
    monthly_table = warehouse.partitioned("monthly", OBSERVATIONS, BY_MONTH)
    monthly_table.replace(table(FIVE_ROWS + THREE_ROWS, OBSERVATIONS))
    assert monthly_table.partitions() == ["2024-01", "2024-02", "undated"]
    february_files = monthly_table.read(["2024-02"]).inputFiles()

    monthly_table.replace(
        table(FIVE_ROWS[:1], OBSERVATIONS), partitions=["2024-01", "undated"]
    )
    assert collect_sorted_rows(monthly_table.read()) == FIVE_ROWS[:1] + THREE_ROWS[:2]
    assert monthly_table.read(["2024-02"]).inputFiles() == february_files

    with pytest.raises(ValueError, match="2024-02"):
        monthly_table.replace(
            table(THREE_ROWS[:1], OBSERVATIONS), partitions=["2024-01"]
        )
    with pytest.raises(Exception, match="planted"):
        monthly_table.replace(
            inject_task_failure(table(FIVE_ROWS, OBSERVATIONS)), partitions=["2024-01"]
        )
    assert collect_sorted_rows(monthly_table.read()) == FIVE_ROWS[:1] + THREE_ROWS[:2]


def test_backup_without_superseded_directories_is_complete(
    spark, warehouse, table, tmp_path
):
    monthly_table = warehouse.partitioned("monthly", OBSERVATIONS, BY_MONTH)
    monthly_table.replace(table(FIVE_ROWS + THREE_ROWS, OBSERVATIONS))
    monthly_table.replace(table(FIVE_ROWS[:1], OBSERVATIONS), partitions=["2024-01"])
    for batch in (THREE_ROWS, FIVE_ROWS):
        warehouse.materialize_table("raw", table(batch, OBSERVATIONS))
    superseded_dirs = warehouse.superseded()
    assert len(superseded_dirs) == 2

    def ignore_superseded(parent, names):
        return [name for name in names if f"file:{parent}/{name}" in superseded_dirs]

    root = shutil.copytree(
        tmp_path / "warehouse", tmp_path / "restored", ignore=ignore_superseded
    )
    restored = Warehouse(spark, str(root), f"{warehouse.namespace}_again")
    assert all("/restored/" in file for file in restored.read("raw").inputFiles())
    assert collect_sorted_rows(restored.read("raw")) == FIVE_ROWS
    assert (
        collect_sorted_rows(
            restored.partitioned("monthly", OBSERVATIONS, BY_MONTH).read()
        )
        == FIVE_ROWS[:1] + THREE_ROWS
    )


def test_materialize_writes_to_shared_dir(spark, table):
    files = materialize(table(FIVE_ROWS, OBSERVATIONS)).inputFiles()
    assert files and all(Path(get_shared_dir(spark)).name in file for file in files)


def test_cluster_requires_configured_shared_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_dir(configured_spark) == "hdfs:///shared"


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
