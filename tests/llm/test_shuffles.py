"""Tests for the skew-aware join, and for the file counts and cleanup of intermediate tables."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, count, count_if, expr, spark_partition_id

from skyledger.llm import shuffles
from skyledger.llm.shuffles import intermediate_tables, join_totals, materialize
from skyledger.session import settings_applied
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_spreads_hot_key_across_partitions_without_losing_rows(spark, how):
    skewed_df = spark.range(0, 900, numPartitions=6).selectExpr(
        "id", "IF(id % 3 = 0, -1, id DIV 2) AS key"
    )
    totals_df = (
        skewed_df.groupBy("key").agg(count("*").alias("n_rows")).where("n_rows > 1")
    )
    joined_df = join_totals(skewed_df, materialize(totals_df), ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(totals_df, "key", how)
    )
    with settings_applied(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_counts = (
            joined_df.groupBy(spark_partition_id())
            .agg(count_if(col("key") == -1))
            .collect()
        )
    assert max(n_hot_rows for _, n_hot_rows in partition_counts) < 150


@pytest.mark.parametrize("small", [True, False])
def test_materialize_compacts_only_small_inputs_when_aqe_coalescing_is_disabled(
    spark, monkeypatch, small
):
    if not small:
        monkeypatch.setattr(shuffles, "_INPUT_BYTES_PER_FILE", 1)
    n_cores = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 5 * n_cores,
    }
    with settings_applied(spark, settings):
        materialized_df = materialize(
            spark.range(200 * n_cores).groupBy(expr("id DIV 2").alias("pair")).count()
        )
    assert (len(materialized_df.inputFiles()) <= n_cores) == small
    assert collect_sorted_rows(materialized_df) == [
        (pair, 2) for pair in range(100 * n_cores)
    ]


def test_context_exit_deletes_intermediate_tables_and_keeps_materialized_results(spark):
    with intermediate_tables(spark) as store:
        intermediate_df = store(spark.range(3))
        files = intermediate_df.inputFiles()
        result_df = materialize(intermediate_df)
    assert files and not any(Path(urlsplit(file).path).exists() for file in files)
    assert result_df.count() == 3
